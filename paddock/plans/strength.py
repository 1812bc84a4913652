"""How good drivers are apart from their cars, and who is likely to win a race."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.operators.crossed_effects import crossed_effects
from paddock.plans.championship import calendar, counted_rows

#: What a forecast knows of an entry: the records, in earlier years, of its place on the grid, its driver and its team.
#: Each record starts from some wins in some results, which count less the more results there are.
RECORDS = {"grid": (1.0, 20.0), "driver_id": (0.25, 5.0), "constructor_id": (0.25, 5.0)}
#: Weights of the three records before any season has been learned from.
FIRST_WEIGHTS = (1.0, 0.5, 0.25)
LEARNING_PASSES = 6


def season_results(results: DataFrame, races: DataFrame, columns: list[str]) -> DataFrame:
    """One result per race and driver, with the year of the race; races without a year are left out."""
    years = calendar(races).select("race_id", "race_year").filter(F.col("race_year").isNotNull())
    return counted_rows(results, "result_id", columns).join(years, "race_id")


def driver_car_strength(results: DataFrame, races: DataFrame) -> DataFrame:
    """What a driver scores in an average car, and a team's car of one season with an average driver.

    Both are in points of the 10-to-1 scale, so drivers of different eras compare
    directly: drivers who change teams tie the cars, and so the eras, together.
    """
    placed = season_results(results, races, ["constructor_id", "position"]).filter(F.col("position").isNotNull())
    car = F.struct("constructor_id", "race_year").alias("car")
    scored = placed.select("driver_id", car, F.greatest(position_score(F.col("position")), F.lit(0)).cast("double").alias("score")).checkpoint()
    mean = scored.agg(F.avg("score")).first()[0] or 0.0
    drivers, cars = crossed_effects(scored.withColumn("above", F.col("score") - mean), "driver_id", "car", "above")

    def described(effects: DataFrame, key: str, kind: str, group: Column, year: Column) -> DataFrame:
        record = scored.groupBy(key).agg(F.count("*").alias("result_count"), F.avg("score").alias("mean_score"))
        strength = (F.col("effect") + mean).alias("strength")
        return record.join(effects, key).select(
            F.lit(kind).alias("kind"), group.alias("id"), year.cast("int").alias("race_year"), "result_count", "mean_score", strength
        )

    return described(drivers, "driver_id", "driver", F.col("driver_id"), F.lit(None)).union(
        described(cars, "car", "constructor", F.col("car.constructor_id"), F.col("car.race_year"))
    )


def record_before(entries: DataFrame, key: str) -> DataFrame:
    """The share of wins of every value of ``key`` in the years before each of its years, as a logarithm."""
    wins, starts = RECORDS[key]
    before = Window.partitionBy(key).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    years = entries.groupBy(key, "race_year").agg(F.sum(F.col("won").cast("int")).alias("wins"), F.count("*").alias("starts"))
    return years.select(key, "race_year", F.log((so_far("wins") + wins) / (so_far("starts") + starts)).alias(f"{key}_record"))


def _dot(weights: Column, records: list[Column]) -> Column:
    return sum((weights[i] * record for i, record in enumerate(records)), F.lit(0.0))


def _lessons(entries: DataFrame, records: list[Column]) -> DataFrame:
    """Slope and curvature of the log-likelihood of each year's winners, at the weights that forecast that year."""
    size = range(len(records))
    chance, won = F.exp(_dot(F.col("weights"), records)), F.col("won").cast("double")
    sums = [F.sum(chance).alias("all"), F.sum(won).alias("winners")]
    sums += [F.sum(won * records[i]).alias(f"w{i}") for i in size] + [F.sum(chance * records[i]).alias(f"m{i}") for i in size]
    sums += [F.sum(chance * records[i] * records[j]).alias(f"m{i}{j}") for i in size for j in size]
    races = entries.groupBy("race_year", "race_id").agg(*sums)
    mean = lambda name: F.col(f"m{name}") / F.col("all")
    slope = [F.sum(F.col(f"w{i}") - F.col("winners") * mean(i)) for i in size]
    curve = [F.sum(F.col("winners") * (mean(f"{i}{j}") - mean(i) * mean(j))) for i in size for j in size]
    return races.groupBy("race_year").agg(F.array(*slope).alias("slope"), F.array(*curve).alias("curve"))


def learned_weights(entries: DataFrame, records: list[Column]) -> DataFrame:
    """race_year and the weights for its forecasts, learned from earlier years only.

    Every pass reads the entries once.  A year's races are judged at the weights
    that forecast them, and each year's weights are then solved anew from the
    lessons of all years before it.  Only one small row per year leaves the
    executors.  Weights stay between 0 and 2: a better record never lowers a chance.
    """
    spark, first = entries.sparkSession, np.array(FIRST_WEIGHTS)
    years = sorted(r.race_year for r in entries.select("race_year").distinct().collect())
    weights = dict.fromkeys(years, first)
    table = lambda: F.broadcast(spark.createDataFrame([(y, w.tolist()) for y, w in weights.items()], "race_year int, weights array<double>"))
    for _ in range(LEARNING_PASSES if years else 0):
        lessons = {r.race_year: r for r in _lessons(entries.join(table(), "race_year"), records).collect()}
        curves, pulls, learned = np.eye(len(first)), first.copy(), {}
        for year in years:
            learned[year] = np.clip(np.linalg.solve(curves, pulls), 0, 2)
            curve = np.array(lessons[year].curve).reshape(curves.shape)
            curves, pulls = curves + curve, pulls + lessons[year].slope + curve @ weights[year]
        weights = learned
    return table()


def win_forecast(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every starter's chance of winning, for all races but those of the first year.

    Chances are in proportion to a product of three records, each raised to a
    learned weight.  They use nothing of the race's own year but who starts where.
    """
    entries = season_results(results, races, ["constructor_id", "grid", "position"])
    won = F.coalesce(F.col("position") == 1, F.lit(False)).alias("won")
    entries = entries.select("race_id", "race_year", "driver_id", "constructor_id", "grid", won).checkpoint()
    known = entries
    for key in RECORDS:
        known = known.join(record_before(entries, key), [key, "race_year"], "left")
    # an entry without a team or grid place has the record of a newcomer
    newcomer = {f"{key}_record": float(np.log(wins / starts)) for key, (wins, starts) in RECORDS.items()}
    known = known.fillna(newcomer).select("race_id", "race_year", "driver_id", "won", *newcomer).checkpoint()
    records = [F.col(name) for name in newcomer]
    chance = F.exp(_dot(F.col("weights"), records))
    forecast = known.join(learned_weights(known, records), "race_year").withColumn("chance", chance)
    opening = known.agg(F.min("race_year")).first()[0]
    share = F.col("chance") / F.sum("chance").over(Window.partitionBy("race_id"))
    return forecast.filter(F.col("race_year") > F.lit(opening)).select("race_id", "race_year", "driver_id", share.alias("win_probability"), "won")
