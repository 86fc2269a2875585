"""Operators against brute-force versions on small made-up rows, including ties, NULLs and empty groups."""

import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from plantlens.operators.intervals import cut_intervals
from plantlens.operators.joins import asof_join, range_join
from plantlens.operators.sequence import carry_forward, running_max_before, running_sum, with_next, with_previous

T0 = dt.datetime(2021, 1, 1)


def _sequence_rows(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice([1, 2, 2, 2, 3])  # key 2 is hot
        ts = T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 90))
        value = None if rnd.random() < 0.3 else rnd.randrange(100)
        rows.append((key, ts, i, value))
    return rows


def _brute(rows):
    df = pd.DataFrame(rows, columns=["k", "ts", "id", "v"]).sort_values(["k", "ts", "id"])
    out = {}
    for _, g in df.groupby("k"):
        vals = list(g["v"])
        ids = list(g["id"])
        last = None
        seen_max = None
        total = 0
        tss = list(g["ts"])
        for j, rid in enumerate(ids):
            v = vals[j]
            if v is not None and not pd.isna(v):
                last = int(v)
                total += int(v)
            out[rid] = {
                "next": int(vals[j + 1]) if j + 1 < len(vals) and not pd.isna(vals[j + 1]) else None,
                "prev": int(vals[j - 1]) if j > 0 and not pd.isna(vals[j - 1]) else None,
                "carry": last,
                "sum": total,
                "max_before": seen_max,
            }
            seen_max = tss[j] if seen_max is None else max(seen_max, tss[j])
    return out


def test_chunked_scans_match_brute_force(spark):
    rows = _sequence_rows()
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, id long, v long").withColumn(
        "b", F.trunc(F.to_date("ts"), "MM"))
    order = ["ts", "id"]
    got = with_next(df, ["k"], "b", order, F.col("v"), "next")
    got = with_previous(got, ["k"], "b", order, F.col("v"), "prev")
    got = carry_forward(got, ["k"], "b", order, F.col("v"), "carry")
    got = running_sum(got, ["k"], "b", order, F.coalesce(F.col("v"), F.lit(0)), "sum")
    got = running_max_before(got, ["k"], "b", order, F.col("ts"), "max_before")
    expected = _brute(rows)
    for r in got.collect():
        e = expected[r["id"]]
        assert (r["next"], r["prev"], r["carry"], r["sum"]) == (e["next"], e["prev"], e["carry"], e["sum"]), r
        assert r["max_before"] == e["max_before"], r


def test_cut_intervals_keeps_duration(spark):
    rows = [(1, T0 + dt.timedelta(hours=20), T0 + dt.timedelta(days=3, hours=1)),
            (2, T0, T0 + dt.timedelta(days=1)),
            (3, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=6))]
    df = spark.createDataFrame(rows, "event_id long, start_ts timestamp_ntz, end_ts timestamp_ntz")
    for unit, pieces in (("day", 6), ("hour", 78), ("month", 3)):
        cut = cut_intervals(df, unit)
        assert cut.count() == pieces, unit
        sums = {r["event_id"]: r["s"] for r in cut.groupBy("event_id").agg(F.sum("dur_us").alias("s")).collect()}
        for eid, start, end in rows:
            assert sums[eid] == int((end - start).total_seconds() * 1_000_000)


def test_range_join_matches_brute_force(spark):
    rnd = random.Random(9)
    iv = []
    for i in range(40):
        start = T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 10))
        iv.append((i, rnd.choice([1, 2]), start, start + dt.timedelta(minutes=rnd.randrange(1, 60 * 30))))
    pts = [(j, rnd.choice([1, 2]), T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 11))) for j in range(300)]
    pts.append((999, 1, iv[0][2]))  # exactly at an interval start
    ivs = spark.createDataFrame(iv, "iv long, machine_id long, start_ts timestamp_ntz, end_ts timestamp_ntz")
    ps = spark.createDataFrame(pts, "pt long, machine_id long, ts timestamp_ntz")
    got = sorted((r["pt"], r["iv"]) for r in range_join(ps, ivs, ["machine_id"], "ts", "start_ts", "end_ts").collect())
    expected = sorted((p, i) for p, pm, ts in pts for i, im, s, e in iv if pm == im and s <= ts < e)
    assert got == expected


def test_asof_join_ties_and_tolerance(spark):
    events = [(1, T0, 10, "IDLE"), (1, T0, 11, "RUN"), (1, T0 + dt.timedelta(hours=30), 12, "FAULT"),
              (2, T0 + dt.timedelta(hours=5), 13, "OFF")]
    readings = [(100, 1, T0), (101, 1, T0 + dt.timedelta(hours=20)), (102, 1, T0 + dt.timedelta(hours=25)),
                (103, 1, T0 + dt.timedelta(hours=30)), (104, 2, T0), (105, 3, T0)]
    e = spark.createDataFrame(events, "machine_id long, state_ts timestamp_ntz, event_id long, state string")
    r = spark.createDataFrame(readings, "reading_id long, machine_id long, ts timestamp_ntz")
    got = {row["reading_id"]: row["state"]
           for row in asof_join(r, e, "machine_id", "ts", "state_ts", "event_id", ["state"],
                                tolerance_us=24 * 3_600_000_000).collect()}
    assert got == {100: "RUN", 101: "RUN", 102: None, 103: "FAULT", 104: None, 105: None}


def _scored_rows(seed=9, n=300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.choice(["a", "b", "b", None])  # a NULL group key and a hot group
        label = None if rnd.random() < 0.1 else rnd.randrange(0, 50)
        pred = None if rnd.random() < 0.1 else rnd.random() * 50
        rows.append((g, label, pred))
    rows.append(("only_nulls", None, 1.0))  # a group with nothing to score
    return rows
