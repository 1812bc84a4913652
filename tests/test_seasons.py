"""Championship leaders over skipped, shared and tied rounds.  All results are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from paddock.operators.intervals import LEVELS, blocks_at, covering_blocks
from paddock.plans import championship
from paddock.plans.laps import lap_chart

RESULTS = "race_id long, race_year int, driver_name string, driver_nationality string, points double, position int"
RACES = "race_id long, race_year int, round int, file_date string"


def test_blocks_meet_exactly_where_ranges_hold(spark):
    rng = random.Random(2)
    ranges = [(a, rng.choice([None, a, a + 1, a + rng.randrange(300)])) for a in (*range(20), *(rng.randrange(2**LEVELS - 400) for _ in range(40)))]
    asked = sorted({p for a, b in ranges for p in (a - 1, a, a + 1, (b or a) - 1, b or a, 2**LEVELS - 1) if 0 <= p < 2**LEVELS})
    held = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(ranges)], "i int, a int, b int").select("i", F.explode(covering_blocks(F.col("a"), F.col("b"))).alias("b"))
    at = spark.createDataFrame([(p,) for p in asked], "p int").select("p", F.explode(blocks_at(F.col("p"))).alias("b"))
    found = sorted(tuple(r) for r in held.join(at, "b").select("i", "p").collect())
    assert found == [(i, p) for i, (a, b) in enumerate(ranges) for p in asked if a <= p < (2**LEVELS if b is None else b)]


def plain_title_race(results, rounds):
    out = []
    for year in {r[1] for r in results if r[1]}:
        own = [(rounds[r[0]], *r[2:]) for r in results if r[1] == year and rounds[r[0]]]
        for last in {r[0] for r in own}:
            totals = {}
            for at, name, nation, points, position in own:
                if at <= last:
                    total = totals.setdefault((name, nation), [0, 0])
                    total[0] += points
                    total[1] += position == 1
            best = max(totals.values())
            others = [t[0] for t in totals.values() if t != best]
            out += [(year, last, *who, *best, best[0] - max(others) if others else None) for who, t in totals.items() if t == best]
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_title_race_equals_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    rounds = {race: rng.choice([None, *range(1, 9)]) for race in range(40)}
    years = {race: rng.choice([None, 2019, 2020, 2021]) for race in rounds}
    drivers = [("A", "x"), ("A", None), ("B", "x"), (None, None)]
    results = [(race, years[race], *who, rng.choice([-1.0, 0.0, 1.0, 2.5]), rng.choice([1, 2, None])) for race in rounds for who in drivers if rng.random() < 0.5]
    results.append((0, 1999, "Only", "x", 1.0, 1))
    rounds[0] = 3
    races = [(race, years[race], number, "2021-04-01") for race, number in rounds.items()] + [(race, 1990, 99, "2021-03-01") for race in rounds]
    found = championship.title_race(spark.createDataFrame(results, RESULTS), spark.createDataFrame(races, RACES)).collect()
    assert sorted(map(tuple, found), key=repr) == plain_title_race(results, rounds)


def test_laps_after_a_gap_have_no_elapsed_time(spark):
    laps = [(1, 7, 1, "1", 100, None), (1, 7, 2, "2", 999, None), (1, 7, 2, "1", None, "1:00.050"), (1, 7, 4, "1", 100, None), (1, 8, 1, "1", 100, None), (1, 8, 2, "1", None, "60.1"), (1, 8, 0, "1", 5, None), (1, 8, 3, "1", 50, None), (1, 9, 1, "1", 90, None)]
    laps = spark.createDataFrame(laps, "race_id long, driver_id long, lap int, stop string, milliseconds int, duration string")
    stops = spark.createDataFrame([(1, 7, 2, 20), (1, 7, 2, 22), (1, 9, 5, 1)], "race_id long, driver_id long, lap int, milliseconds int")
    found = sorted((tuple(r)[1:] for r in lap_chart(laps, stops).collect()))
    assert found == [
        (7, 1, 100, 100, 2, 10, None), (7, 2, 60050, 60150, 1, 0, 42), (7, 4, 100, None, None, None, None),
        (8, 0, 5, None, None, None, None), (8, 1, 100, 100, 2, 10, None), (8, 2, None, None, None, None, None), (8, 3, 50, None, None, None, None),
        (9, 1, 90, 90, 1, 0, None),
    ]
