"""URL rules against a plain matcher, and trust spread over a small web."""

import random
import re

from paddock.llm import url_filters

SCHEMA = "page_id long, url string, html string, host string, rule string"
RULES = dict(url_filters.RULES)


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == (h := r.split("/")[0]) or host.endswith("." + h)) and path.startswith(r[len(h) :])]
    return host, path, max(fits, key=len, default=None)


def test_rules_match_a_plain_matcher(spark):
    rng = random.Random(3)
    urls = [None, "", "example.org/es/", "://", "http://", "x://a://b/c", "http://ORG", "HTTP://É.Example.ORG/es/1", "http://org?/x", "http://notexample.org/es/a"]
    for _ in range(300):
        host = ".".join(rng.choices(["example", "org", "com", "A", "fr", ""], k=rng.randint(1, 4)))
        urls.append(f"http://{host}{rng.choice(['', '/', '/es/', '/en/1', '/en/', '/fr/x', '/de/', '?q=/de/', '#/fr/'])}{rng.choice(['', 'z', '/1'])}")
    pages = spark.createDataFrame([(i, u, None, "clash", "clash") for i, u in enumerate(urls)], SCHEMA)
    got = url_filters.judged(pages, spark.createDataFrame(url_filters.RULES, "rule string, verdict string")).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path, rule = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == RULES.get(rule, r.verdict) and r.verdict in ("allow", "block")


def test_distrust_flows_to_hosts_that_link_to_blocked_ones(spark):
    link = lambda *hosts: "".join(f'<a HREF="https://{h}/x">x</a>' for h in hosts)
    rows = [(1, "http://good.org/", link("Friend.net")), (2, "http://friend.net/a", link("good.org")), (3, "http://bad.com/de/", "")]
    rows += [(4, "http://farm.net/", link("bad.com")), (5, "http://far.net/", link("farm.net")), (6, "http://alone.net/", '<a href="/de/">')]
    pages = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    rules = spark.createDataFrame(url_filters.RULES, "rule string, verdict string")
    got = {r.page_id: r.verdict for r in url_filters.judged(pages, rules).collect()}
    assert got == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "block", 6: "allow"}
    assert url_filters.judged(pages.limit(0), rules).count() == 0
