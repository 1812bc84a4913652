"""URL filters: exact rules, and trust spread over links for all other pages.

A rule such as ``example.org/en/1`` fits its host and all subdomains where the
path starts with the rule's; the longest fitting rule decides.  Pages without a
rule are judged by their host: trust flows from allowed pages along links, as in
personalised PageRank, and distrust flows from blocked pages against them, to
the hosts that link there.  A host is blocked when distrust clearly outweighs
trust.  Everything is built-in Spark SQL.

Defined results: a null URL, or one without ``://``, has an empty host and path;
hosts that neither kind of mass reaches are allowed; repeated rows get equal
answers; an empty table gives an empty result; extra columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import staged, table

RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
#: Hosts in absolute links; links within a site say nothing about other hosts.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that may fit a host, longest first."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    split = rules.select(
        F.substring_index("rule", "/", 1).alias("suffix"),
        F.struct(F.length("rule").alias("size"), "rule", F.expr("substring(rule, locate('/', rule))").alias("start"), "verdict").alias("rule"),
    )
    fitting = hosts.select("host", F.explode(F.array_distinct(suffixes)).alias("suffix")).join(split, "suffix")
    return fitting.groupBy("host").agg(F.sort_array(F.collect_list("rule"), asc=False).alias("rules"))


def spread(seeds: DataFrame, links: DataFrame, tolerance: float = 1e-4, rounds: int = 40) -> DataFrame:
    """Trust along links and distrust against them, for every host.

    ``seeds`` has host, allowed and blocked (numbers of pages); ``links`` has
    a, b and n, the number of pages of host a that link to host b.  Runs until
    the masses change by less than ``tolerance`` of all seeds.
    """
    out = links.groupBy("a").agg(F.sum("n").alias("out"))
    into = links.groupBy("b").agg(F.sum("n").alias("into"))
    weighed = links.join(out, "a").join(into, "b")
    ways = weighed.select(F.col("a").alias("host"), F.col("b").alias("to"), (F.col("n") / F.col("out")).alias("t"), F.lit(0.0).alias("d"))
    back = weighed.select(F.col("b").alias("host"), F.col("a").alias("to"), F.lit(0.0).alias("t"), (F.col("n") / F.col("into")).alias("d"))
    ways = staged(ways.union(back), "link-weights")
    named = seeds.select("host").union(links.select("a")).union(links.select("b")).distinct()
    start = named.join(seeds, "host", "left").select(
        "host", *[(F.coalesce(c, F.lit(0)) * (1 - DAMPING)).alias(k) for c, k in (("allowed", "trust0"), ("blocked", "distrust0"))]
    )
    start = staged(start, "seed-masses")
    total = start.agg(F.sum(F.col("trust0") + F.col("distrust0"))).first()[0] or 0.0
    state = start.select("*", F.col("trust0").alias("trust"), F.col("distrust0").alias("distrust"))
    for _ in range(rounds):
        flow = state.join(ways, "host").groupBy(F.col("to").alias("host"))
        flow = flow.agg(F.sum(F.col("trust") * F.col("t")).alias("t"), F.sum(F.col("distrust") * F.col("d")).alias("d"))
        more = lambda first, gain: F.col(first) + DAMPING * F.coalesce(gain, F.lit(0.0))
        moved = state.join(flow, "host", "left").select(
            "host", "trust0", "distrust0", more("trust0", "t").alias("trust"), more("distrust0", "d").alias("distrust"),
            (F.abs(more("trust0", "t") - F.col("trust")) + F.abs(more("distrust0", "d") - F.col("distrust"))).alias("change"),
        )
        moved = staged(moved, "host-masses")
        change = moved.agg(F.sum("change")).first()[0] or 0.0
        state = moved.drop("change")
        if change <= tolerance * total:
            break
    return state.select("host", "trust", "distrust")


def judged(pages: DataFrame, rules: DataFrame, most_distrust: float = 2.0) -> DataFrame:
    """Page_id, host, path, rule, verdict, and the host's trust and distrust.

    A host without a rule for a page is blocked when its distrust exceeds
    ``most_distrust`` times its trust.
    """
    rest = F.when(F.contains("url", F.lit("://")), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    read = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest"), F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("links"))
    read = staged(
        read.select(
            "page_id",
            lower_ascii(F.regexp_extract("rest", "^[^/?#]*", 0)).alias("host"),
            F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"),
            "links",
        ),
        "page-urls",
    )
    host_rules = staged(_host_rules(read.select("host").distinct(), rules), "host-rules")
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    ruled = read.select("page_id", "host", "path").join(host_rules, "host", "left").withColumn("best", F.get(fits, F.lit(0))).drop("rules")
    named = F.col("best.verdict")
    seeds = ruled.groupBy("host").agg(F.count(F.when(named == "allow", 1)).alias("allowed"), F.count(F.when(named == "block", 1)).alias("blocked"))
    links = (
        read.select(F.col("host").alias("a"), F.explode("links").alias("b"))
        .select("a", lower_ascii(F.col("b")).alias("b"))
        .where("a <> b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"))
    )
    masses = staged(spread(staged(seeds, "seeds"), staged(links, "host-links")), "trusted-hosts")
    by_host = F.when(F.col("distrust") > most_distrust * F.col("trust"), "block").otherwise("allow")
    return ruled.join(masses, "host", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce(named, by_host).alias("verdict"), "trust", "distrust"
    )


def page_url_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judged(table(spark, source_dir, "pages"), spark.createDataFrame(RULES, "rule string, verdict string"))
