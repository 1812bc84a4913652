"""Reports on how races and seasons unfold, over all deliveries.

Each function takes ``(spark, source_dir)`` (see ``paddock.queries.analyses``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import championship, laps, strength
from paddock.plans.presentation import DRIVER_GROUP, TEAM_GROUP
from paddock.plans.replay import Replay
from paddock.plans.standings_feed import standings_changes
from paddock.queries import replay_sql


def title_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drivers who led the championship after each round, and their lead in points."""
    replay = Replay(spark, source_dir)
    return championship.title_race(replay.race_results(), replay.dimension_rows("races"))


def team_mate_duels(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each of two team-mates finished and qualified ahead of the other, per season."""
    replay = Replay(spark, source_dir)
    return championship.team_mate_duels(replay.fact("results"), replay.fact("qualifying"), replay.dimension_rows("races"))


def lap_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, gap to the leader and time in the pits of every driver on every lap."""
    replay = Replay(spark, source_dir)
    return laps.lap_chart(replay.fact("lap_times"), replay.fact("pit_stops"))


def overtakes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every overtake of every race, and whether it happened through a pit stop."""
    replay = Replay(spark, source_dir)
    stops = replay.fact("pit_stops")
    return laps.overtakes(laps.lap_chart(replay.fact("lap_times"), stops), stops)


def feed_contradictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race results that contradict the lap and qualifying feeds."""
    replay = Replay(spark, source_dir)
    chart = laps.lap_chart(replay.fact("lap_times"), replay.fact("pit_stops"))
    return laps.feed_contradictions(replay.fact("results"), replay.fact("qualifying"), chart)


def standings_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery, the drivers and teams whose points, wins or rank in the standings are new or corrected."""
    rows = Replay(spark, source_dir).race_result_rows()
    drivers = standings_changes(rows, DRIVER_GROUP).withColumnRenamed("driver_name", "name").withColumn("standings", F.lit("driver"))
    teams = standings_changes(rows, TEAM_GROUP).withColumnRenamed("team", "name").withColumn("standings", F.lit("constructor"))
    teams = teams.withColumn("driver_nationality", F.lit(None).cast("string"))
    values = [f"{age}_{name}" for name in ("points", "wins", "rank") for age in ("old", "new")]
    return drivers.unionByName(teams).select("file_date", "standings", "race_year", "name", "driver_nationality", *values)


def driver_car_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """What drivers and each season's cars are worth apart from each other."""
    replay = Replay(spark, source_dir)
    return strength.driver_car_strength(replay.fact("results"), replay.dimension_rows("races"))


def win_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every starter's chance of winning each race, learned from earlier years."""
    replay = Replay(spark, source_dir)
    return strength.win_forecast(replay.fact("results"), replay.dimension_rows("races"))


# Expected-result SQL (DuckDB, over views named after the raw feeds).
CALENDAR = """
calendar AS (SELECT race_id, race_year, round FROM races_rows QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY file_date DESC) = 1)"""
TITLE_RACE_SQL = "WITH " + replay_sql.RACE_RESULTS + "," + CALENDAR + """,
scores AS (SELECT r.*, c.round FROM race_results r JOIN calendar c USING (race_id) WHERE r.race_year IS NOT NULL AND c.round IS NOT NULL),
rounds AS (SELECT DISTINCT race_year, round FROM scores),
totals AS (
    SELECT r.race_year, r.round, s.driver_name, s.driver_nationality, sum(s.points) AS total_points, count(*) FILTER (WHERE s.position = 1) AS wins
    FROM rounds r JOIN scores s ON s.race_year = r.race_year AND s.round <= r.round GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY race_year, round ORDER BY total_points DESC, wins DESC) AS place FROM totals)
SELECT race_year, round, driver_name, driver_nationality, total_points, CAST(wins AS BIGINT) AS wins,
       total_points - (SELECT max(o.total_points) FROM ranked o WHERE o.race_year = l.race_year AND o.round = l.round AND o.place > 1) AS lead
FROM ranked l WHERE place = 1"""
TEAM_MATE_DUELS_SQL = "WITH " + replay_sql.DELIVERY_ROWS + "," + replay_sql.RESULTS + "," + replay_sql.QUALIFYING + "," + CALENDAR + """,
finished AS (SELECT * FROM results_final QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC, result_id) = 1),
qualified AS (SELECT * FROM qualifying_final QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC, qualifying_id) = 1)
SELECT c.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.position < b.position) AS finish_a, count(*) FILTER (WHERE b.position < a.position) AS finish_b,
       count(*) FILTER (WHERE qa.position < qb.position) AS qualifying_a, count(*) FILTER (WHERE qb.position < qa.position) AS qualifying_b
FROM finished a
JOIN finished b ON b.race_id = a.race_id AND b.constructor_id = a.constructor_id AND a.driver_id < b.driver_id
JOIN calendar c ON c.race_id = a.race_id AND c.race_year IS NOT NULL
LEFT JOIN qualified qa ON qa.race_id = a.race_id AND qa.driver_id = a.driver_id
LEFT JOIN qualified qb ON qb.race_id = b.race_id AND qb.driver_id = b.driver_id
GROUP BY ALL"""
LAP_CHART = replay_sql.LAP_TIMES + "," + replay_sql.PIT_STOPS + """,
timed AS (
    SELECT race_id, driver_id, lap, coalesce(CAST(milliseconds AS BIGINT), CASE WHEN regexp_full_match(duration, '[0-9]+:[0-5][0-9]\\.[0-9]{3}')
           THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(duration, ':', 2), '.', '') AS BIGINT) END) AS lap_ms
    FROM lap_times_final QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY stop) = 1
),
elapsed AS (
    SELECT t.*, (SELECT CASE WHEN count(p.lap_ms) = t.lap THEN CAST(sum(p.lap_ms) AS BIGINT) END FROM timed p
                 WHERE p.race_id = t.race_id AND p.driver_id = t.driver_id AND p.lap BETWEEN 1 AND t.lap) AS elapsed_ms
    FROM timed t
)"""
LAP_CHART_SQL = "WITH " + LAP_CHART + """
SELECT e.race_id, e.driver_id, e.lap, e.lap_ms, e.elapsed_ms,
       CAST(CASE WHEN e.elapsed_ms IS NOT NULL THEN 1 + (SELECT count(*) FROM elapsed o WHERE o.race_id = e.race_id AND o.lap = e.lap AND o.elapsed_ms < e.elapsed_ms) END AS INTEGER) AS position,
       e.elapsed_ms - (SELECT min(o.elapsed_ms) FROM elapsed o WHERE o.race_id = e.race_id AND o.lap = e.lap) AS gap_ms,
       (SELECT CAST(sum(p.milliseconds) AS BIGINT) FROM pit_stops_final p WHERE p.race_id = e.race_id AND p.driver_id = e.driver_id AND p.lap = e.lap) AS pit_ms
FROM elapsed e"""

OVERTAKES_SQL = "WITH " + LAP_CHART + """,
pairs AS (
    SELECT a.race_id, a.lap, a.driver_id, b.driver_id AS passed_driver_id, sign(b.elapsed_ms - a.elapsed_ms) AS ahead
    FROM elapsed a JOIN elapsed b ON b.race_id = a.race_id AND b.lap = a.lap AND b.driver_id <> a.driver_id WHERE a.elapsed_ms <> b.elapsed_ms
),
ordered AS (SELECT *, lag(ahead) OVER (PARTITION BY race_id, driver_id, passed_driver_id ORDER BY lap) AS was_ahead FROM pairs)
SELECT race_id, lap, driver_id, passed_driver_id,
       EXISTS (SELECT 1 FROM pit_stops_final p WHERE p.race_id = o.race_id AND p.driver_id = o.passed_driver_id AND p.lap IN (o.lap, o.lap - 1)) AS in_pits
FROM ordered o WHERE ahead = 1 AND was_ahead = -1"""
FEED_CONTRADICTIONS_SQL = "WITH " + replay_sql.DELIVERY_ROWS + "," + replay_sql.RESULTS + "," + replay_sql.QUALIFYING + "," + LAP_CHART + """,
finished AS (SELECT * FROM results_final QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC, result_id) = 1),
qualified AS (SELECT * FROM qualifying_final QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC, qualifying_id) = 1),
compared AS (
    SELECT race_id, driver_id, 'laps' AS check_name, laps AS stated, max(lap) AS found FROM finished JOIN elapsed USING (race_id, driver_id) GROUP BY ALL
    UNION ALL SELECT f.race_id, f.driver_id, 'race_time', f.milliseconds, e.elapsed_ms
    FROM finished f JOIN elapsed e ON e.race_id = f.race_id AND e.driver_id = f.driver_id AND e.lap = f.laps
    UNION ALL SELECT race_id, driver_id, 'fastest_lap', CASE WHEN regexp_full_match(fastest_lap_time, '[0-9]+:[0-5][0-9]\\.[0-9]{3}')
           THEN CAST(split_part(fastest_lap_time, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(fastest_lap_time, ':', 2), '.', '') AS BIGINT) END, min(lap_ms)
    FROM finished JOIN elapsed USING (race_id, driver_id) GROUP BY race_id, driver_id, fastest_lap_time
    UNION ALL SELECT f.race_id, f.driver_id, 'constructor', f.constructor_id, q.constructor_id FROM finished f JOIN qualified q USING (race_id, driver_id)
    UNION ALL SELECT f.race_id, f.driver_id, 'car_number', f.number, q.number FROM finished f JOIN qualified q USING (race_id, driver_id)
)
SELECT race_id, driver_id, check_name, CAST(stated AS BIGINT) AS stated, CAST(found AS BIGINT) AS found FROM compared WHERE stated <> found"""


def _changes_sql(standings: str, template: str, name: str, nationality: str) -> str:
    group = name if standings == "constructor" else f"{name}, {nationality}"
    return f"""
SELECT * FROM (
    WITH {template},
    compared AS (
        SELECT t AS file_date, '{standings}' AS standings, race_year, {name} AS name, {nationality} AS driver_nationality,
               lag(total_points) OVER w AS old_points, total_points AS new_points, lag(wins) OVER w AS old_wins, wins AS new_wins,
               lag(rank) OVER w AS old_rank, rank AS new_rank
        FROM season_ranked WINDOW w AS (PARTITION BY race_year, {group} ORDER BY t)
    )
    SELECT * FROM compared WHERE old_rank IS NULL OR old_points <> new_points OR old_wins <> new_wins OR old_rank <> new_rank
)"""


STANDINGS_CHANGE_FEED_SQL = "UNION ALL".join(
    [
        _changes_sql("driver", replay_sql.DRIVER_STANDINGS, "driver_name", "driver_nationality"),
        _changes_sql("constructor", replay_sql.CONSTRUCTOR_STANDINGS, "team", "NULL"),
    ]
)
