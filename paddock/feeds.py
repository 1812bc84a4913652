"""The eight racing feeds: declared raw schemas and how each becomes a table.

A feed arrives once per dated delivery.  Dimensions (circuits, races,
constructors, drivers) are full snapshots that replace the processed table;
facts (results, pit stops, lap times, qualifying) are increments upserted by
their merge key.  Every spec here is data, read by one generic ingest job.
"""

from __future__ import annotations

from dataclasses import dataclass

#: Label of the upstream data provider, written to ``data_source`` when the caller gives none.
DEFAULT_DATA_SOURCE = "Ergast API"

#: Rows per stored race bucket: facts are stored split by ``race_id div`` this.
RACE_BUCKET_WIDTH = 100


@dataclass(frozen=True)
class FeedSpec:
    name: str
    kind: str  # "dimension" or "fact"
    file_format: str  # "csv" (header), "csv_folder" (no header), "json_lines", "json_multiline", "json_folder"
    file_name: str  # name of the file or folder inside a delivery folder
    raw_ddl: str  # declared schema of the raw feed, in delivered column order
    renames: dict[str, str]  # raw column -> processed column (unlisted columns keep their name)
    dropped: tuple[str, ...] = ()
    merge_key: tuple[str, ...] = ()  # processed names; facts only
    quarantine_null_keys: bool = False
    reject_conflicts: bool = False
    lowest_id_per: tuple[str, ...] = ()  # keep the lowest first-key value per these processed columns

    @property
    def shuffle_key(self) -> tuple[str, ...]:
        """Columns every load rule of the fact groups by: one partitioning serves them all.

        The merge key for most facts; for results, whose lowest-id rule groups by
        race and driver while the merge key is result and race, the race alone.
        """
        if self.lowest_id_per:
            return tuple(c for c in self.merge_key if c in self.lowest_id_per)
        return self.merge_key

    @property
    def raw_columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in _split_ddl(self.raw_ddl)]

    def processed_name(self, raw: str) -> str:
        return self.renames.get(raw, raw)


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, current = [], 0, []
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    if current:
        parts.append("".join(current))
    return [p.strip() for p in parts if p.strip()]


CIRCUITS = FeedSpec(
    name="circuits",
    kind="dimension",
    file_format="csv",
    file_name="circuits.csv",
    raw_ddl="circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude", "lng": "longitude", "alt": "altitude"},
    dropped=("url",),
    merge_key=("circuit_id",),
)

RACES = FeedSpec(
    name="races",
    kind="dimension",
    file_format="csv",
    file_name="races.csv",
    raw_ddl="raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING, url STRING",
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    dropped=("date", "time", "url"),
    merge_key=("race_id",),
)

CONSTRUCTORS = FeedSpec(
    name="constructors",
    kind="dimension",
    file_format="json_lines",
    file_name="constructors.json",
    raw_ddl="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    dropped=("url",),
    merge_key=("constructor_id",),
)

DRIVERS = FeedSpec(
    name="drivers",
    kind="dimension",
    file_format="json_lines",
    file_name="drivers.json",
    raw_ddl="driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    dropped=("url",),
    merge_key=("driver_id",),
)

RESULTS = FeedSpec(
    name="results",
    kind="fact",
    file_format="json_lines",
    file_name="results.json",
    raw_ddl="resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
    "position INT, positionText STRING, positionOrder INT, points DOUBLE, laps INT, time STRING, "
    "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed STRING, statusId STRING",
    renames={
        "resultId": "result_id",
        "raceId": "race_id",
        "driverId": "driver_id",
        "constructorId": "constructor_id",
        "positionText": "position_text",
        "positionOrder": "position_order",
        "fastestLap": "fastest_lap",
        "fastestLapTime": "fastest_lap_time",
        "fastestLapSpeed": "fastest_lap_speed",
    },
    dropped=("statusId",),
    merge_key=("result_id", "race_id"),
    lowest_id_per=("race_id", "driver_id"),
)

PIT_STOPS = FeedSpec(
    name="pit_stops",
    kind="fact",
    file_format="json_multiline",
    file_name="pit_stops.json",
    raw_ddl="raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, milliseconds INT",
    renames={"raceId": "race_id", "driverId": "driver_id"},
    merge_key=("race_id", "driver_id", "stop"),
    quarantine_null_keys=True,
    reject_conflicts=True,
)

LAP_TIMES = FeedSpec(
    name="lap_times",
    kind="fact",
    file_format="csv_folder",
    file_name="lap_times",
    raw_ddl="raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, milliseconds INT",
    renames={"raceId": "race_id", "driverId": "driver_id"},
    merge_key=("race_id", "driver_id", "lap", "stop"),
    quarantine_null_keys=True,
    reject_conflicts=True,
)

QUALIFYING = FeedSpec(
    name="qualifying",
    kind="fact",
    file_format="json_folder",
    file_name="qualifying",
    raw_ddl="qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, position INT, "
    "q1 STRING, q2 STRING, q3 STRING",
    renames={"qualifyId": "qualifying_id", "raceId": "race_id", "driverId": "driver_id", "constructorId": "constructor_id"},
    merge_key=("qualifying_id", "race_id", "driver_id", "constructor_id"),
    quarantine_null_keys=True,
    reject_conflicts=True,
)

DIMENSIONS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS)
FACTS = (RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
ALL_FEEDS = DIMENSIONS + FACTS
BY_NAME = {spec.name: spec for spec in ALL_FEEDS}

PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")
