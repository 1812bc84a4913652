"""A landing zone of dated folders loaded in one pass.  All values are made up for the test."""

from __future__ import annotations

import csv
import json
import os

import pytest

from paddock.plans.replay import Replay
from paddock.queries.ingestion import load_landing_zone

NAMES = ['Circuit, "Old" Part', "line\nbreak", "carriage\r\nreturn", "  outer blanks  ", "Córdoba ß", 'a\\"b', '"', ",", "\\"]


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerows([header, *rows] if header else rows)


def write_json(path, rows, indent=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        if indent is None:
            out.writelines(json.dumps(r, ensure_ascii=False) + "\n" for r in rows)
        elif rows:
            json.dump(rows, out, indent=indent, ensure_ascii=False)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    for day, shift in (("2021-03-21", 0), ("2021-03-28", 1)):
        at = lambda *parts: os.path.join(root, day, *parts)
        os.makedirs(at("lap_times"))
        header = ["circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"]
        write_csv(at("circuits.csv"), header, [[i, "", name, "Town", None, 1.5, -2.25, "", "http://c.invalid"] for i, name in enumerate(NAMES)])
        header = ["raceId", "year", "round", "circuitId", "name", "date", "time", "url"]
        write_csv(at("races.csv"), header, [[7, 2020, 1, 3, NAMES[0], "2020-05-03", "13:10:00", ""], [8, 2020, 2, 3, "Late", "2020-05-10", " 13:10", ""]])
        write_json(at("constructors.json"), [{"constructorId": 1, "constructorRef": "t", "name": NAMES[3], "nationality": ""}])
        write_json(at("drivers.json"), [{"driverId": 1, "name": {"forename": " Zoë", "surname": NAMES[1]}, "dob": "1990-01-02", "number": None}])
        write_json(at("results.json"), [{"resultId": 5, "raceId": 7, "driverId": 1, "constructorId": 1, "points": 12.5 + shift, "position": 1}])
        write_json(at("pit_stops.json"), [{"raceId": 7, "driverId": 1, "stop": "1", "lap": 3 + shift}, {"raceId": 7, "driverId": None, "stop": "1"}], indent=2)
        write_csv(at("lap_times", "part_1.csv"), None, [[7, 1, "1", 1, "13:12:00", "1:40.000", 100000 + shift], [7, "", "1", 2, "", "", ""]])
        write_csv(at("lap_times", "part_2.csv"), None, [[7, 1, "1", 2, "", "1:39.000", ""], [7, 1, "", 9, "", "", 1]])
        write_json(at("qualifying", "part_1.json"), [{"qualifyId": 1, "raceId": 7, "driverId": 1, "constructorId": 1, "q1": ""}], indent=2)
        write_json(at("qualifying", "part_2.json"), [], indent=2)
    # the same key with two values: this feed of the second delivery is rejected
    write_json(os.path.join(root, "2021-03-28", "qualifying", "part_3.json"), [{"qualifyId": 1, "raceId": 7, "driverId": 1, "constructorId": 1, "q1": "x"}], indent=2)
    os.makedirs(os.path.join(root, "not-a-delivery"))
    return root


def test_values_survive_and_rules_apply(spark, landing):
    replay = Replay(spark, None, landing_root=landing)
    assert replay.dates == ["2021-03-21", "2021-03-28"]
    circuits = {r.circuit_id: r for r in replay.dimension("circuits").collect()}
    assert [circuits[i].name for i in range(len(NAMES))] == NAMES
    assert {(r.circuit_ref, r.country, r.altitude, r.latitude, r.file_date) for r in circuits.values()} == {(None, None, None, 1.5, "2021-03-28")}
    assert {r.race_id: str(r.race_timestamp) for r in replay.dimension("races").collect()} == {7: "2020-05-03 13:10:00", 8: "None"}
    assert [r.name for r in replay.dimension("drivers").collect()] == [" Zoë " + NAMES[1]]
    assert [(r.name, r.nationality) for r in replay.dimension("constructors").collect()] == [(NAMES[3], "")]
    assert [(r.points, r.file_date) for r in replay.fact("results").collect()] == [(13.5, "2021-03-28")]
    assert [(r.driver_id, r.lap) for r in replay.fact("pit_stops").collect()] == [(1, 4)]
    assert sorted((r.lap, r.time, r.milliseconds) for r in replay.fact("lap_times").collect()) == [(1, "13:12:00", 100001), (2, None, None)]
    assert [(r.q1, r.file_date) for r in replay.fact("qualifying").collect()] == [("", "2021-03-21")]
    assert replay.failed_dates() == ["2021-03-28"]


def test_profile_counts_what_was_stored(spark, landing):
    profile = {(r.table_name, r.column_name): tuple(r[2:]) for r in load_landing_zone(spark, landing).collect()}
    assert profile["circuits", "name"] == (len(NAMES), len(NAMES), len(NAMES))
    assert profile["circuits", "country"] == (len(NAMES), 0, 0)
    assert profile["lap_times", "duration"] == (2, 2, 2)
    assert profile["lap_times", "milliseconds"] == (2, 1, 1)
    assert profile["lap_times", "stop"] == (2, 2, 1)
    assert not any(column in ("ingestion_date", "race_bucket") for _, column in profile)
