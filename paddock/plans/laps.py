"""Races reconstructed lap by lap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import duration_ms
from paddock.plans.championship import counted_rows


def lap_chart(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Every driver's lap and elapsed time, position, gap to the leader and time in the pits, per lap.

    Elapsed times need every lap since the first; after a lap that is missing or
    has no time, they and what follows from them are NULL.  All windows lie
    within a race, so one shuffle by race serves them.
    """
    laps = laps.select("race_id", "driver_id", "lap", "stop", F.coalesce(F.col("milliseconds").cast("long"), duration_ms(F.col("duration"))).alias("lap_ms"))
    first_stop = Window.partitionBy("race_id", "driver_id", "lap").orderBy("stop")
    laps = laps.repartition("race_id").withColumn("n", F.row_number().over(first_stop)).filter("n = 1")

    timed = F.when(F.col("lap") >= 1, F.col("lap_ms"))
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    complete = (F.col("lap") >= 1) & (F.count(timed).over(so_far) == F.col("lap"))
    laps = laps.withColumn("elapsed_ms", F.when(complete, F.sum(timed).over(so_far)))

    running = Window.partitionBy("race_id", "lap", F.col("elapsed_ms").isNull())
    known = F.col("elapsed_ms").isNotNull()
    in_pits = stops.groupBy("race_id", "driver_id", "lap").agg(F.sum(F.col("milliseconds").cast("long")).alias("pit_ms"))
    return (
        laps.withColumns(
            {
                "position": F.when(known, F.rank().over(running.orderBy("elapsed_ms"))),
                "gap_ms": F.col("elapsed_ms") - F.min("elapsed_ms").over(running),
            }
        )
        .join(in_pits, ["race_id", "driver_id", "lap"], "left")
        .select("race_id", "driver_id", "lap", "lap_ms", "elapsed_ms", "position", "gap_ms", "pit_ms")
    )


def overtakes(chart: DataFrame, stops: DataFrame) -> DataFrame:
    """Who passed whom on which lap of a ``lap_chart``, and whether the passed driver had just been in the pits.

    Drivers are paired lap by lap within their race.  Drivers level on a lap keep
    their previous order.
    """
    timed = chart.filter(F.col("elapsed_ms").isNotNull()).groupBy("race_id", "lap")
    field = timed.agg(F.sort_array(F.collect_list(F.struct("driver_id", "elapsed_ms"))).alias("d"))
    after = lambda i: F.slice("d", i + 2, F.size("d"))
    ahead = lambda a, b: F.signum(b.elapsed_ms - a.elapsed_ms).cast("int")
    pair = lambda a, b: F.struct(a.driver_id.alias("a"), b.driver_id.alias("b"), ahead(a, b).alias("order"))
    pairs = F.flatten(F.transform("d", lambda a, i: F.transform(after(i), lambda b: pair(a, b))))
    earlier = Window.partitionBy("race_id", "a", "b").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    passes = (
        field.select("race_id", "lap", F.explode(pairs).alias("p"))
        .select("race_id", "lap", "p.*")
        .withColumn("before", F.last(F.when(F.col("order") != 0, F.col("order")), ignorenulls=True).over(earlier))
        .filter((F.col("order") != 0) & (F.col("before") == -F.col("order")))
    )
    first_ahead = F.col("order") > 0
    passes = passes.select(
        "race_id", "lap", F.when(first_ahead, F.col("a")).otherwise(F.col("b")).alias("driver_id"),
        F.when(first_ahead, F.col("b")).otherwise(F.col("a")).alias("passed_driver_id"),
    )
    stopped = stops.select("race_id", F.col("driver_id").alias("passed_driver_id"), F.explode(F.array(F.col("lap"), F.col("lap") + 1)).alias("lap"))
    stopped = stopped.distinct().withColumn("stopped", F.lit(True))
    return passes.join(stopped, ["race_id", "passed_driver_id", "lap"], "left").select(
        "race_id", "lap", "driver_id", "passed_driver_id", F.coalesce("stopped", F.lit(False)).alias("in_pits")
    )


def feed_contradictions(results: DataFrame, qualifying: DataFrame, chart: DataFrame) -> DataFrame:
    """Values that a race result states and that the lap or qualifying feed holds differently.

    A value that is missing on either side contradicts nothing.
    """
    stated = counted_rows(results, "result_id", ["laps", "milliseconds", "fastest_lap_time", "constructor_id", "number"])
    qualified = counted_rows(qualifying, "qualifying_id", ["constructor_id", "number"]).withColumnsRenamed({"constructor_id": "its_constructor", "number": "its_number"})
    key = ["race_id", "driver_id"]
    driven = (
        chart.join(stated.select(*key, "laps"), key)
        .groupBy(*key)
        .agg(F.max("lap").alias("last_lap"), F.min("lap_ms").alias("best_ms"), F.max(F.when(F.col("lap") == F.col("laps"), F.col("elapsed_ms"))).alias("total_ms"))
    )
    checks = {
        "laps": (F.col("laps"), F.col("last_lap")),
        "race_time": (F.col("milliseconds"), F.col("total_ms")),
        "fastest_lap": (duration_ms(F.col("fastest_lap_time")), F.col("best_ms")),
        "constructor": (F.col("constructor_id"), F.col("its_constructor")),
        "car_number": (F.col("number"), F.col("its_number")),
    }
    rows = [F.struct(F.lit(name).alias("check_name"), a.cast("long").alias("stated"), b.cast("long").alias("found")) for name, (a, b) in checks.items()]
    compared = stated.join(driven, key, "left").join(qualified, key, "left").select(*key, F.explode(F.array(*rows)).alias("c"))
    return compared.select(*key, "c.*").filter(F.col("stated") != F.col("found"))
