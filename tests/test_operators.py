"""Row-level change, ranking, history and column operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.columns import combine_date_time
from paddock.operators import changes
from paddock.operators.ranking import rank_desc, top_k_with_ties
from paddock.plans.presentation import standings_of
from paddock.streaming.tumbling import tumbling_batches


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


# ranking ------------------------------------------------------------------


def brute_rank(data):
    """1 + rows of the same group ordered ahead by (points, wins), both descending, NULL last."""

    def key(p, w):
        return (float("-inf") if p is None else p, w)

    return sorted(
        ((g, p, w, 1 + sum(1 for g2, p2, w2 in data if g2 == g and key(p2, w2) > key(p, w))) for g, p, w in data),
        key=repr,
    )


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 1, 2]),
            st.one_of(st.none(), st.sampled_from([0.0, 0.5, 12.5, 25.0])),
            st.sampled_from([0, 1, 2]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_rank_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "g int, p double, w int")
    got = rows(rank_desc(df, ["g"], ["p", "w"]), "g", "p", "w", "rank")
    assert got == brute_rank(data)


def test_global_rank_and_top_k_keep_ties(spark):
    df = spark.createDataFrame([(n, v) for n, v in [("a", 9.0), ("b", 8.0), ("c", 8.0), ("d", 7.0)]], "n string, v double")
    ranked = rank_desc(df, [], ["v"], "r")
    assert rows(ranked, "n", "r") == [("a", 1), ("b", 2), ("c", 2), ("d", 4)]
    assert sorted(r.n for r in top_k_with_ties(ranked, "r", 2).collect()) == ["a", "b", "c"]


def test_standings_rank_by_points_then_wins(spark):
    results = spark.createDataFrame(
        [
            (2020, "A", 1, 25.0), (2020, "A", None, 0.0),
            (2020, "B", 3, 15.0), (2020, "B", 5, 10.0),
            (2020, "C", 5, 10.0), (2020, "C", 3, 15.0),
            (2020, "D", 1, 12.5),
            (2020, "E", None, 0.0),
        ],
        "race_year int, team string, position int, points double",
    )
    got = rows(standings_of(results, ["team"]), "team", "total_points", "wins", "rank")
    assert got == [("A", 25.0, 1, 1), ("B", 25.0, 0, 2), ("C", 25.0, 0, 2), ("D", 12.5, 1, 4), ("E", 0.0, 0, 5)]


# row-level changes ----------------------------------------------------------


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k int, v string")
    got = rows(changes.upsert_all(target, source, ["k"]), "k", "v")
    # A NULL key never matches, so it is inserted beside the old one.
    assert got == sorted([(1, "a"), (2, "B"), (3, "C"), (None, "n"), (None, "N")], key=repr)


def test_upsert_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(changes.DuplicateSourceKey):
        changes.upsert_all(target, source, ["k"])


def test_upsert_columns_keeps_null_updates_and_first_values(spark):
    target = spark.createDataFrame([(1, "first", 5, None)], "k int, name string, score int, updated string")
    source = spark.createDataFrame([(1, "second", None), (2, "new", 7)], "k int, name string, score int")
    merged = changes.upsert_columns(
        target, source, ["k"],
        on_match={"score": F.col("score"), "updated": F.lit("yes")},
        on_insert={"name": F.col("name"), "score": F.col("score")},
    )
    assert rows(merged, "k", "name", "score", "updated") == [(1, "first", None, "yes"), (2, "new", 7, None)]


def test_insert_missing_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    source = spark.createDataFrame([(1, "new"), (2, "two")], "k int, v string")
    once = changes.insert_missing(target, source, ["k"])
    twice = changes.insert_missing(once, source, ["k"])
    assert rows(once, "k", "v") == rows(twice, "k", "v") == [(1, "old"), (2, "two")]


def test_update_and_delete_leave_null_predicates_alone(spark):
    df = spark.createDataFrame([(1, 25.0), (11, 0.0), (None, 3.0)], "position int, points double")
    updated = changes.update_where(df, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    assert rows(updated, "position", "points") == sorted([(1, 10.0), (11, 0.0), (None, 3.0)], key=repr)
    kept = changes.delete_where(df, F.col("position") > 10)
    assert rows(kept, "position") == sorted([(1,), (None,)], key=repr)


def test_three_day_merge(spark):
    # Made-up driver rows for the test.
    base = [(i, dt.date(1980, 1, i), f"f{i}", f"s{i}") for i in range(1, 21)]

    def day(ids, upper):
        picked = [(i, d, f.upper() if upper else f, s.upper() if upper else s) for i, d, f, s in base if i in ids]
        return spark.createDataFrame(picked, "driverId bigint, dob date, forename string, surname string")

    days = [
        ("2021-03-21", day(range(1, 11), False)),
        ("2021-03-28", day(range(6, 16), True)),
        ("2021-04-18", day([*range(1, 6), *range(16, 21)], True)),
    ]
    merged = changes.merge_daily_extracts(days, ["driverId"], ["dob", "forename", "surname"]).collect()
    by_id = {r.driverId: r for r in merged}
    assert len(by_id) == 20
    assert all(r.forename == r.forename.upper() for r in merged)
    d1, d2, d3 = (dt.date(2021, 3, 21), dt.date(2021, 3, 28), dt.date(2021, 4, 18))
    assert [by_id[i].updatedDate for i in (1, 6, 11, 16)] == [d3, d2, None, None]
    assert [by_id[i].createdDate for i in (1, 11, 16)] == [d1, d2, d3]


def test_day_with_repeated_id_fails(spark):
    rows_ = spark.createDataFrame([(1, "a"), (1, "b")], "driverId bigint, forename string")
    with pytest.raises(changes.DuplicateSourceKey):
        changes.merge_daily_extracts([("2021-03-21", rows_)], ["driverId"], ["forename"])


# history ----------------------------------------------------------------------


STATES = [
    [(1, "a"), (2, "b")],
    [(1, "a"), (2, "B"), (3, "c")],
    [(1, "a"), (3, "c")],
    [(1, None), (2, "B"), (3, "c")],
]


# columns and windows ------------------------------------------------------------------


def test_start_times_that_are_not_clock_times_give_null(spark):
    cases = ["13:05:09", "TBC", "25:10:00", "13:00", "14h10", "", " 13:00:00", "23:59:59", None]
    df = spark.createDataFrame([(dt.date(2021, 3, 21), t) for t in cases], "d date, t string")
    got = [r.ts for r in df.select(combine_date_time(F.col("d"), F.col("t")).alias("ts")).collect()]
    ok = [dt.datetime(2021, 3, 21, 13, 5, 9), dt.datetime(2021, 3, 21, 23, 59, 59)]
    assert [g for g in got if g is not None] == ok


def test_tumbling_windows_from_anchor(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2022, 7, 18, 0, 0)), (2, dt.datetime(2022, 7, 17, 23, 59)), (3, dt.datetime(1990, 5, 1, 12, 0))],
        "id int, ts timestamp",
    )
    out = {r.id: r for r in tumbling_batches(df, "ts").collect()}
    assert out[1].window_end == dt.datetime(2022, 7, 24, 22, 0) and out[1].file_date == "2022-07-24"
    assert out[2].window_end == dt.datetime(2022, 7, 18, 0, 0)
    length = dt.timedelta(hours=166)
    assert out[3].window_start <= dt.datetime(1990, 5, 1, 12, 0) < out[3].window_start + length
    assert (dt.datetime(2022, 7, 18) - out[3].window_start) % length == dt.timedelta(0)
