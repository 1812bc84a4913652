"""A brute-force model of loading deliveries one at a time, for tests.

Plain pandas and dictionaries, written from the load rules directly: each
delivery is applied in date order to in-memory tables.  Only for small test
inputs; the library computes the same end state with Spark.
"""

from __future__ import annotations

import math

import pandas as pd

FACT_KEYS = {
    "results": ["result_id", "race_id"],
    "pit_stops": ["race_id", "driver_id", "stop"],
    "lap_times": ["race_id", "driver_id", "lap", "stop"],
    "qualifying": ["qualifying_id", "race_id", "driver_id", "constructor_id"],
}
RENAMES = {
    "resultId": "result_id", "raceId": "race_id", "driverId": "driver_id", "constructorId": "constructor_id",
    "positionText": "position_text", "positionOrder": "position_order", "fastestLap": "fastest_lap",
    "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed", "qualifyId": "qualifying_id",
    "circuitId": "circuit_id", "year": "race_year",
}


def _isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA or v is pd.NaT


def _norm(v):
    return None if _isnull(v) else v


def _records(df: pd.DataFrame) -> list[dict]:
    return [{k: _norm(v) for k, v in r.items()} for r in df.to_dict("records")]


def _distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        key = tuple(sorted((k, repr(v)) for k, v in r.items()))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out
