"""WARC round trip, stored-once payloads, and salvage of damaged archives."""

import base64
import gzip
import hashlib
import io

from paddock.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, record_type string"


def test_round_trip(spark, tmp_path):
    long = "é" * 60
    rows = [(2**62 + 1, "http://a/ %\n", long), (5, None, long), (5, None, long), (None, "x", long), (7, "u", None), (8, "u", "short"), (9, "u", "short"), (10, "u", "\r\n\r\nWARC/1.1\r\n" * 90_000)]
    pages = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    archives = warc.write_archives(warc.with_revisits(pages), f"{tmp_path}/warc", archive_bytes=300)
    got = warc.read_archives(archives).collect()
    assert len(got) == len(rows) and all(r.problem is None for r in got)
    full = {(i, u): (h or "").encode() for i, u, h in rows}
    for r in got:
        payload = full[r.page_id, r.url]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = payload == long.encode() and r.page_id != 5
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    assert warc.read_archives(warc.write_archives(warc.with_revisits(pages.limit(0)), f"{tmp_path}/none")).count() == 0


def members(n=30):
    """Sound records, each with an incompressible payload."""
    for i in range(n):
        payload = b"".join(hashlib.sha256(bytes([i, k])).digest() for k in range(20))
        yield warc.record(i, "u", payload, hashlib.sha256(payload).hexdigest(), None)


def test_salvage_loses_only_the_damaged_records():
    """Archives damaged on purpose: every sound record comes back and every lost byte is in a gap."""
    packed = list(members())
    for make in (lambda m: m, gzip.decompress):
        parts = [bytearray(make(m)) for m in packed]
        parts[3][-100] ^= 0xFF
        parts[4][-200] ^= 0xFF
        parts[10] = parts[10][:-90]
        parts[20][0] = 0
        parts.insert(25, bytearray(b"junk \x1f\x8b\x08 WARC/1. junk" * 9))
        parts[-1] = parts[-1][:300]
        data = b"".join(parts)
        rows = list(warc.salvage(io.BytesIO(data), len(data)))
        assert [r["page_id"] for r in rows if "problem" not in r] == [i for i in range(29) if i not in (3, 4, 10, 20)]
        assert [r["start"] for r in rows] == [0, *(r["start"] + r["size"] for r in rows[:-1])]
        assert rows[-1]["start"] + rows[-1]["size"] == len(data)
        assert sum("problem" in r for r in rows) == 5


def test_digests_of_other_writers():
    payload = b"<p>page</p>"
    sha1 = base64.b32encode(hashlib.sha1(payload).digest())
    own = b"sha256:" + hashlib.sha256(payload).hexdigest().encode()
    plain = gzip.decompress(warc.record(1, "u", payload, own[7:].decode(), None))
    # The third digest is wrong on purpose.
    labels = [b"sha1:" + sha1, b"SHA-1:" + hashlib.sha1(payload).hexdigest().encode(), b"sha1:" + sha1[::-1], b"blake9:abc", own]
    found = []
    for label in labels:
        data = gzip.compress(plain.replace(own, label))
        found.append([r.get("problem") for r in warc.salvage(io.BytesIO(data), len(data))])
    assert found == [[None], [None], ["payload digest does not match"], [None], [None]]
