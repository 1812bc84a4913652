"""Driver and car strength against least squares, and what race forecasts may know.  All results are made up for the test."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.plans import strength
from paddock.plans.replay import Replay
from paddock.queries import seasons

RESULTS = "race_id long, driver_id long, constructor_id long, grid int, position int, result_id long, file_date string"
RACES = "race_id long, race_year int, round int, file_date string"


def invented(seed: int, races: int = 40):
    rng, rows = random.Random(seed), []
    calendar = {race: 2000 + race // 8 for race in range(races)}
    for race in calendar:
        field = [1, *rng.sample(range(2, 30), 11)]
        for place, driver in enumerate(sorted(field, key=lambda d: d + rng.gauss(0, 6)), 1):
            rows.append((race, driver, driver * 7 % 5 + calendar[race] % 2, rng.randrange(13), place if rng.random() < 0.9 else None, len(rows), "2021-03-21"))
    calendar[races - 1] = None
    return rows, calendar


def tables(spark, rows, calendar):
    races = [(race, year, 1, "2021-04-01") for race, year in calendar.items()] + [(race, 1950, 1, "2021-03-01") for race in calendar]
    return spark.createDataFrame(rows, RESULTS), spark.createDataFrame(races, RACES)


def test_strength_solves_the_penalised_least_squares(spark):
    rows, calendar = invented(1)
    # a later row of the same race and driver counts in place of the first
    rows.append((*rows[0][:4], 12, 10_000, "2021-03-28"))
    counted = {row[:2]: row for row in rows}.values()
    placed = [(d, (c, calendar[race]), max(0, 11 - p)) for race, d, c, _, p, *_ in counted if p and calendar[race]]
    groups = sorted({d for d, _, _ in placed}), sorted({c for _, c, _ in placed})
    names = [("driver", d, None) for d in groups[0]] + [("constructor", *c) for c in groups[1]]
    x = np.zeros((len(placed), len(names)))
    for i, (driver, car, _) in enumerate(placed):
        x[i, names.index(("driver", driver, None))] = x[i, names.index(("constructor", *car))] = 1
    y = np.array([score for *_, score in placed], float)
    effects = np.linalg.solve(x.T @ x + np.eye(len(names)), x.T @ (y - y.mean()))
    found = {(r.kind, r.id, r.race_year): r for r in strength.driver_car_strength(*tables(spark, rows, calendar)).collect()}
    assert found.keys() == set(names)
    for name, effect, member in zip(names, effects, x.T > 0):
        assert found[name].strength == pytest.approx(y.mean() + effect, abs=1e-8)
        assert (found[name].result_count, found[name].mean_score) == (member.sum(), pytest.approx(y[member].mean()))


def test_forecasts_sum_to_one_and_ignore_their_own_and_later_years(spark):
    rows, calendar = invented(2)
    forecast = lambda rows: {r[:3]: r[3:] for r in map(tuple, strength.win_forecast(*tables(spark, rows, calendar)).collect())}
    found = forecast(rows)
    assert found.keys() == {(race, calendar[race], d) for race, d, *_ in rows if calendar[race] and calendar[race] > 2000}
    sums = defaultdict(float)
    for (race, *_), (chance, _) in found.items():
        assert chance > 0
        sums[race] += chance
    assert all(total == pytest.approx(1) for total in sums.values())
    winners = {row[:2] for row in rows if row[4] == 1}
    assert all(won == ((race, driver) in winners) for (race, _, driver), (_, won) in found.items())
    # turn the order of all finishers from 2003 on around
    turned = forecast([(*r[:4], 13 - r[4] if r[4] and (calendar[r[0]] or 0) >= 2003 else r[4], *r[5:]) for r in rows])
    for key, (chance, _) in found.items():
        assert key[1] > 2003 or turned[key][0] == pytest.approx(chance, abs=1e-12)
    assert any(turned[key][0] != pytest.approx(chance, abs=1e-3) for key, (chance, _) in found.items() if key[1] > 2003)


def test_empty_and_odd_tables(spark, odd):
    rows, calendar = invented(3, races=2)
    results, races = tables(spark, rows, calendar)
    assert strength.driver_car_strength(results.limit(0), races).count() == 0
    assert strength.win_forecast(results.limit(0), races).count() == 0
    sums = seasons.win_forecast(spark, odd).groupBy("race_id").agg(F.sum("win_probability").alias("p"))
    assert sums.filter(F.abs(F.col("p") - 1) > 1e-9).count() == 0
    assert seasons.driver_car_strength(spark, odd).filter("strength IS NULL OR isnan(strength)").count() == 0


def test_forecasts_beat_the_record_of_the_grid_place(spark, tiny):
    """Mean surprise at the winner, against the share of earlier wins from each grid place."""
    folder = tiny.replace("sf0.001", "sf0.1")
    replay = Replay(spark, folder)
    grids = strength.season_results(replay.fact("results"), replay.dimension_rows("races"), ["grid", "position"])
    rows = seasons.win_forecast(spark, folder).join(grids.select("race_id", "driver_id", "grid"), ["race_id", "driver_id"]).collect()
    opening = grids.filter(F.col("race_year") == grids.agg(F.min("race_year")).first()[0]).collect()
    record, races = defaultdict(lambda: [1, 20]), defaultdict(list)
    for r in rows:
        races[r.race_year, r.race_id].append(r)
    learn = lambda grid, won: record.__setitem__(grid, [record[grid][0] + won, record[grid][1] + 1])
    for r in opening:
        learn(r.grid, r.position == 1)
    surprise, year, pending = [], None, []
    for (race_year, _), field in sorted(races.items()):
        if race_year != year:
            for r in pending:
                learn(r.grid, r.won)
            year, pending = race_year, []
        pending += field
        winners = [r for r in field if r.won]
        if len(winners) == 1:
            share = {r.driver_id: record[r.grid][0] / record[r.grid][1] for r in field}
            surprise.append((-math.log(winners[0].win_probability), -math.log(share[winners[0].driver_id] / sum(share.values()))))
    ours, plain = np.mean(surprise, axis=0)
    assert len(surprise) >= 500 and ours <= 0.9 * plain, (len(surprise), ours, plain)
