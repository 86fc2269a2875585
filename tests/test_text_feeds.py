"""Text feeds keep every row and list each field that did not parse. The feeds are made up for the test."""

import json
from datetime import datetime

from plantlens.sources.readers import PlantTables
from plantlens.sources.schemas import SCHEMAS
from plantlens.sources.text_feeds import read_text_feed, unparsed_fields

ROWS = [
    {"reading_id": "1", "machine_id": "7", "signal": "temp_c", "ts": "2022-03-01 10:00:00", "value": "20.5", "unit": "degC",
     "received_at": "2022-03-01T12:00:00+02:00"},
    {"reading_id": "2", "machine_id": "seven", "signal": "temp_c", "ts": "2022-02-30 10:00:00", "value": "1,5", "unit": "degC",
     "received_at": "2022-03-01 10:00:00"},
    {"reading_id": "3", "machine_id": None, "signal": None, "ts": None, "value": None, "unit": None, "received_at": None},
]
NAMES = [f.name for f in SCHEMAS["telemetry"]]


def _check(spark, folder, fmt, broken):
    feed = read_text_feed(spark, f"file://{folder}/telemetry.{fmt}", SCHEMAS["telemetry"], fmt)
    got = {r["reading_id"]: r for r in feed.collect()}
    assert feed.count() == 4
    assert (got[1]["value"], got[1]["machine_id"], got[1]["bad_fields"]) == (20.5, 7, [])
    assert got[1]["ts"] == got[1]["received_at"] == datetime(2022, 3, 1, 10)
    assert got[3]["bad_fields"] == [] and got[3]["value"] is None
    bad = sorted((r["field"], r["text"]) for r in unparsed_fields(feed).collect())
    assert bad == [("*", broken), ("machine_id", "seven"), ("ts", "2022-02-30 10:00:00"), ("value", "1,5")]
    table = PlantTables(spark, f"file://{folder}", fmt).telemetry()
    assert table.schema == SCHEMAS["telemetry"] and table.count() == 4


def test_csv_feed_lists_bad_fields(spark, tmp_path):
    lines = [",".join(NAMES)] + [",".join("" if r[n] is None else f'"{r[n]}"' for n in NAMES) for r in ROWS] + ["4,7"]
    (tmp_path / "telemetry.csv").write_text("\n".join(lines) + "\n")
    _check(spark, tmp_path, "csv", "4,7")


def test_json_feed_lists_bad_fields(spark, tmp_path):
    (tmp_path / "telemetry.json").write_text("\n".join([*map(json.dumps, ROWS), '{"reading_id": 4,']) + "\n")
    _check(spark, tmp_path, "json", '{"reading_id": 4,')
