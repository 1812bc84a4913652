"""WARC archives: a writer that stores equal payloads once, and a reader that salvages damaged files.

Every record is a gzip member of its own.  The reader checks each record's
member checksum, length and, where it knows the algorithm, payload digest.  Where a check fails it searches for
the next valid member or version line, goes on from there, and reports the bytes
between as a gap, so one damaged record never costs the ones behind it.

Defined results: a null html is an empty payload; a null URL leaves out the
target URI; rows that repeat the smallest page_id of a payload are all
responses; a row without a page_id never counts as the smallest; an empty table
gives an empty result; extra columns do not matter.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import work_dir
from paddock.llm.staging import staged, table

ARCHIVE_BYTES = 256 * 2**20
LEAST_SHARED = 100
CHUNK = 2**20
DIGESTS = ("md5", "sha1", "sha256", "sha384", "sha512")
GZIP, PLAIN = b"\x1f\x8b\x08", b"WARC/1."
RECORDS = (
    "archive string, start long, size long, problem string, record_type string, page_id long, url string, "
    "payload_bytes long, payload_digest string, refers_to long, payload binary"
)


class Damaged(Exception):
    """A record that fails a check."""


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record, compressed as a gzip member.  A revisit holds the HTTP header only."""
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>" if page_id is None else f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write WARC files below ``folder``; returns their paths and numbers of records.

    ``pages`` has page_id, url, html, digest and refers_to.  Every attempt of a
    task writes files of its own; only those of finished tasks are listed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        out, name, count = None, "", 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(name, compression=None)
                number = lambda x: None if pd.isna(x) else int(x)
                out.write(record(number(row.page_id), row.url, (row.html or "").encode(), row.digest, number(row.refers_to)))
                count += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [name], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [name], "records": [count]})

    ids = [F.col(c).cast("decimal(20,0)").alias(c) for c in ("page_id", "refers_to")]  # stays exact beside nulls
    return staged(pages.select(ids[0], "url", "html", "digest", ids[1]).mapInPandas(write, "archive string, records long"), "archives")


def _unpacked(file, start: int) -> tuple[bytes, int]:
    """The record text that starts at ``start`` and the place behind it."""
    file.seek(start)
    data = file.read(CHUNK)
    if data[:3] == GZIP:
        member, parts = zlib.decompressobj(31), []
        while data:
            try:
                parts.append(member.decompress(data))
            except zlib.error:
                raise Damaged("member is corrupt") from None
            if member.eof:
                return b"".join(parts), file.tell() - len(member.unused_data)
            data = file.read(CHUNK)
        raise Damaged("member is cut short")
    if data[: len(PLAIN)] != PLAIN:
        raise Damaged("no record starts here")
    while b"\r\n\r\n" not in data and len(data) < 4 * CHUNK and (more := file.read(CHUNK)):
        data += more
    head, _, rest = data.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d{1,15})", head)
    if not length:
        raise Damaged("header has no length")
    missing = int(length[1]) + 4 - len(rest)
    if missing > 0:
        data += file.read(missing)
    end = len(head) + 4 + int(length[1]) + 4
    return data[:end], start + end


def _digest_fits(payload: bytes, label: str) -> bool:
    """Whether a payload has the labelled digest, in hex or base32; true for algorithms not in DIGESTS."""
    name, _, value = label.partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in DIGESTS:
        return True
    digest = hashlib.new(name, payload).digest()
    return value.strip().lower().rstrip("=") in (digest.hex(), base64.b32encode(digest).decode().lower().rstrip("="))


def _parsed(text: bytes) -> dict:
    """The fields of a record that passes all checks."""
    head, _, rest = text.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    length = fields.get("content-length", "")
    if not head.startswith(PLAIN) or not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise Damaged("length does not match")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    size = len(payload)
    if kind == "revisit":
        full = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        size, payload = int(full[1]) if full else None, None
    elif not _digest_fits(payload, digest):
        raise Damaged("payload digest does not match")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    url = fields.get("warc-target-uri")
    url = url and re.sub(r"%([01][0-9A-F]|20|25)", lambda m: chr(int(m[1], 16)), url)
    return {"record_type": kind, "page_id": page("warc-record-id"), "url": url, "payload_bytes": size, "payload_digest": digest.removeprefix("sha256:"), "refers_to": page("warc-refers-to"), "payload": payload}


def _next_start(file, at: int) -> int:
    """The next place from ``at`` on where a member or version line may start, or the end of the file."""
    file.seek(at)
    data = file.read(CHUNK)
    while data:
        found = [i for mark in (GZIP, PLAIN) if (i := data.find(mark)) >= 0]
        if found:
            return at + min(found)
        more = file.read(CHUNK)
        if not more:
            return at + len(data)
        at += len(data) - len(PLAIN) + 1
        data = data[-len(PLAIN) + 1 :] + more
    return at


def salvage(file, size: int) -> Iterator[dict]:
    """All sound records of an open file, and a row with ``problem`` for every gap between them."""
    at, gap, why = 0, None, ""
    while at < size:
        try:
            text, end = _unpacked(file, at)
            fields = _parsed(text)
        except Damaged as problem:
            if gap is None:
                gap, why = at, str(problem)
            at = _next_start(file, at + 1)
            continue
        if gap is not None:
            yield {"start": gap, "size": at - gap, "problem": why}
            gap = None
        yield {"start": at, "size": end - at} | fields
        at = end
    if gap is not None:
        yield {"start": gap, "size": size - gap, "problem": why}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records and gaps (rows with ``problem``) of the files named in ``archive``."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        def frame(rows: list[dict]) -> pd.DataFrame:
            whole = {c: "Int64" for c in ("start", "size", "page_id", "payload_bytes", "refers_to")}
            return pd.DataFrame(rows, columns=names, dtype=object).astype(whole)

        for batch in batches:
            for archive in batch["archive"]:
                system, path = fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with system.open_input_file(path) as file:
                    for row in salvage(file, file.size()):
                        if not with_payload:
                            row["payload"] = None
                        rows.append(row | {"archive": archive})
                        held += len(row.get("payload") or b"") + 200
                        if held > 8 * CHUNK:
                            yield frame(rows)
                            rows, held = [], 0
                yield frame(rows)

    return archives.select("archive").mapInPandas(read, RECORDS)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Adds ``digest``, and ``refers_to`` for pages whose payload a page with a smaller page_id holds too."""
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    shared = hashed.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("first"))
    shared = staged(shared.where("n > 1 AND first IS NOT NULL").select(F.col("digest").alias("same"), "first"), "shared-payloads")
    later = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return hashed.join(shared, F.col("digest") == F.col("same"), "left").select("page_id", "url", "html", "digest", later.alias("refers_to"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    archives = write_archives(with_revisits(table(spark, source_dir, "pages")), work_dir(spark, "warc"))
    files = max(1, archives.count())
    records = read_archives(archives.repartition(files), with_payload=False).where("problem IS NULL")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
