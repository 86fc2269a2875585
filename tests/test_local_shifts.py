"""Shifts on a wall clock with daylight saving, checked against Python's own time zones."""

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from plantlens.functions.time import production_day, shift_label, shift_start
from plantlens.operators.intervals import cut_intervals

ZONE = "Europe/Madrid"
INTERVALS = "event_id long, machine_id long, state string, start_ts timestamp_ntz, end_ts timestamp_ntz, dur_us long"


def _local(instant):
    return instant.replace(tzinfo=timezone.utc).astimezone(ZoneInfo(ZONE))


@pytest.mark.parametrize("day, hours", [("2023-03-25", 7), ("2023-10-28", 9), ("2023-06-10", 8)])
def test_night_shift_is_as_long_as_the_clock_change_makes_it(spark, day, hours):
    start = datetime.fromisoformat(day)
    iv = spark.createDataFrame([(1, 1, "RUN", start, start + timedelta(days=3), 0)], INTERVALS)
    pieces = cut_intervals(iv, "shift", ZONE).orderBy("start_ts").collect()
    assert sum(p["dur_us"] for p in pieces) == 3 * 86_400_000_000
    assert all(p["end_ts"] == q["start_ts"] for p, q in zip(pieces, pieces[1:]))
    assert all(_local(p["start_ts"]).hour in (6, 14, 22) for p in pieces[1:])
    night = [p for p in pieces if _local(p["shift"]).replace(tzinfo=None) == start.replace(hour=22)]
    assert [p["dur_us"] // 3_600_000_000 for p in night] == [hours]


def test_labels_and_days_follow_the_wall_clock(spark):
    instants = [datetime(2023, month, 25) + timedelta(minutes=30 * i) for month in (3, 10) for i in range(48 * 5)]
    rows = spark.createDataFrame([(i,) for i in instants], "ts timestamp_ntz").select(
        "ts", shift_label("ts", ZONE).alias("label"), production_day("ts", ZONE).alias("day"),
        shift_start("ts", ZONE).alias("start"), (shift_start("ts", "UTC") == shift_start("ts")).alias("same")).collect()
    for r in rows:
        wall = _local(r["ts"])
        label = "A" if 6 <= wall.hour < 14 else "B" if 14 <= wall.hour < 22 else "C"
        first = {"A": 6, "B": 14, "C": 22}[label]
        day = (wall - timedelta(days=1)).date() if wall.hour < 6 else wall.date()
        assert (r["label"], r["day"], r["same"]) == (label, day, True)
        assert _local(r["start"]).replace(tzinfo=None) == datetime(day.year, day.month, day.day, first)


def test_no_zone_keeps_utc_shifts(spark):
    df = spark.createDataFrame([(datetime(2023, 3, 26, 5, 59),)], "ts timestamp_ntz")
    assert df.select(shift_start("ts").alias("s")).first()["s"] == datetime(2023, 3, 25, 22)
    assert df.select(F.concat(shift_label("ts"))).first()[0] == "C"
