"""Streams that stop in the middle and start again, late rows and corrections; all feeds are made up for the tests."""

import datetime as dt

import pytest

from plantlens.sources.schemas import SCHEMAS
from plantlens.streaming import declarations, sinks, states, telemetry
from plantlens.streaming.feeds import run_to_end

NOON = dt.datetime(2024, 1, 10, 12)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def land(spark, folder, table, rows):
    """Append one feed file; columns that a row leaves out are NULL."""
    schema = SCHEMAS[table]
    full = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(folder)


def reading(number, minute, value, delay=1.0):
    return {"reading_id": number, "machine_id": 1, "signal": "temp_c", "ts": at(minute), "value": value, "unit": "degC",
            "received_at": at(minute + delay)}


def write_then_stop(rows, path, batch_id):
    sinks.write_batch(rows, path, batch_id)
    raise RuntimeError("stopped after the write, before the checkpoint")


def test_minutes_are_right_after_a_stop_between_write_and_checkpoint(spark, tmp_path, monkeypatch):
    landing, out, checkpoint = (f"file://{tmp_path}/{n}" for n in ("landing", "out", "checkpoint"))
    land(spark, landing, "telemetry", [reading(1, 0, 10.0), reading(2, 0.5, 20.0)])
    telemetry.stream_telemetry_minute(spark, landing, out, checkpoint)
    land(spark, landing, "telemetry", [reading(3, 0.2, 60.0, delay=90), reading(2, 0.5, 20.0), reading(4, 3, 5.0)])
    with monkeypatch.context() as m:
        m.setattr(telemetry, "write_batch", write_then_stop)
        with pytest.raises(Exception, match="stopped after the write"):
            telemetry.stream_telemetry_minute(spark, landing, out, checkpoint)
    table = telemetry.stream_telemetry_minute(spark, landing, out, checkpoint)
    got = {r["minute"]: (r["n"], r["mean"], r["min_value"], r["max_value"]) for r in table.collect()}
    assert got == {at(0): (3, 30.0, 10.0, 60.0), at(3): (1, 5.0, 5.0, 5.0)}


def test_overdue_readings_are_kept_apart(spark, tmp_path):
    landing, out, checkpoint = (f"file://{tmp_path}/{n}" for n in ("landing", "out", "checkpoint"))
    month = 30 * 24 * 60
    land(spark, landing, "telemetry", [reading(1, 0, 10.0), reading(2, 0, 20.0, delay=month), reading(2, 0, 20.0, delay=month)])
    run_to_end(telemetry.overdue_readings_stream(spark, landing, out, checkpoint))
    assert [r["reading_id"] for r in telemetry.overdue_table(spark, out).collect()] == [2]
    minutes = telemetry.stream_telemetry_minute(spark, landing, f"{out}-minutes", f"{checkpoint}-minutes")
    assert [r["n"] for r in minutes.collect()] == [1]


def test_compacted_minutes_give_way_to_a_replayed_batch(spark, tmp_path):
    rows = lambda n: spark.createDataFrame([(1, "temp_c", at(0), n, 1.0, 1.0, 1.0)], telemetry.MINUTE_SCHEMA)
    old, new = f"file://{tmp_path}/old", f"file://{tmp_path}/new"
    key = ["machine_id", "signal", "minute"]
    for batch, n in enumerate((1, 2, 3)):
        sinks.write_batch(rows(n), old, batch)
    sinks.write_compacted(spark, old, telemetry.MINUTE_SCHEMA, key, new)
    assert [r["n"] for r in telemetry.minute_table(spark, new).collect()] == [3]
    sinks.write_batch(rows(4), new, 2)
    assert [r["n"] for r in telemetry.minute_table(spark, new).collect()] == [4]


def test_current_state_after_a_stop(spark, tmp_path, monkeypatch):
    landing, out, checkpoint = (f"file://{tmp_path}/{n}" for n in ("landing", "out", "checkpoint"))
    event = lambda i, machine, minute, state: {"event_id": i, "machine_id": machine, "ts": at(minute), "state": state,
                                               "received_at": at(minute + 1)}
    land(spark, landing, "state_events", [event(1, 1, 0, "RUN"), event(2, 2, 0, "off ")])
    states.stream_machine_current_state(spark, landing, out, checkpoint)
    land(spark, landing, "state_events", [event(3, 1, 5, "FAULT"), event(4, 1, 2, "IDLE")])
    with monkeypatch.context() as m:
        m.setattr(states, "write_batch", write_then_stop)
        with pytest.raises(Exception, match="stopped after the write"):
            states.stream_machine_current_state(spark, landing, out, checkpoint)
    table = states.stream_machine_current_state(spark, landing, out, checkpoint)
    assert {r["machine_id"]: (r["state"], r["since"]) for r in table.collect()} == {1: ("FAULT", at(5)), 2: ("OFF", at(0))}


def test_corrections_move_pieces_between_hours_and_out_of_quarantine(spark, tmp_path):
    landing, out, checkpoint = (f"file://{tmp_path}/{n}" for n in ("landing", "out", "checkpoint"))
    machines = spark.createDataFrame([(1,)], "machine_id long")
    piece = lambda i, version, minute, total, scrap: {
        "decl_id": i, "version": version, "machine_id": 1, "ts": at(minute), "total_qty": total, "scrap_qty": scrap,
        "source": "plc", "received_at": at(minute + version)}
    land(spark, landing, "declarations", [piece(1, 1, 0, 10, 1), piece(2, 1, 5, 10, 11), piece(3, 1, 5, -4, 0)])
    first = declarations.stream_scrap_rate_hourly(spark, landing, machines, out, checkpoint)
    assert [(r["hour"], r["total_qty"], r["scrap_qty"]) for r in first.collect()] == [(at(0), 10, 1)]
    land(spark, landing, "declarations", [piece(1, 2, 70, 8, 2), piece(1, 1, 0, 10, 1), piece(2, 2, 5, 10, 5)])
    second = declarations.stream_scrap_rate_hourly(spark, landing, machines, out, checkpoint)
    assert {r["hour"]: (r["total_qty"], r["scrap_qty"], r["scrap_rate"]) for r in second.collect()} == {
        at(60): (8, 2, 0.25), at(0): (10, 5, 0.5)}
    rejected = declarations.quarantine_table(spark, out).collect()
    assert [(r["decl_id"], r["rule"]) for r in rejected] == [(3, "negative_quantity")]


def batches(tmp_path):
    return sum(f.name.isdigit() for f in (tmp_path / "checkpoint" / "commits").iterdir())


def test_minutes_take_a_backlog_of_small_files_together(spark, tmp_path):
    landing, out, checkpoint = (f"file://{tmp_path}/{n}" for n in ("landing", "out", "checkpoint"))
    for i in range(5):
        land(spark, landing, "telemetry", [reading(i, i, 10.0 + i)])
    table = telemetry.stream_telemetry_minute(spark, landing, out, checkpoint)
    assert {r["minute"]: (r["n"], r["mean"]) for r in table.collect()} == {at(i): (1, 10.0 + i) for i in range(5)}
    assert batches(tmp_path) <= 2


def test_current_state_takes_a_backlog_of_small_files_together(spark, tmp_path):
    landing, out, checkpoint = (f"file://{tmp_path}/{n}" for n in ("landing", "out", "checkpoint"))
    for i in range(5):
        land(spark, landing, "state_events", [{"event_id": i, "machine_id": 1, "ts": at(-i), "state": "RUN", "received_at": at(i)}])
    table = states.stream_machine_current_state(spark, landing, out, checkpoint)
    assert [(r["event_id"], r["since"]) for r in table.collect()] == [(0, at(0))]
    assert batches(tmp_path) <= 2


def test_alerts_take_a_backlog_of_small_files_together(spark, tmp_path):
    landing, out, checkpoint = (f"file://{tmp_path}/{n}" for n in ("landing", "out", "checkpoint"))
    machines = spark.createDataFrame([(1, "L1")], "machine_id long, line_code string")
    for i in (0, 1, 2, 3, 3):
        land(spark, landing, "telemetry", [reading(i, i, 93.0 + i)])
    table = telemetry.stream_threshold_alerts(spark, landing, machines, out, checkpoint)
    assert [(r["reading_id"], r["line_code"], r["value"]) for r in table.collect()] == [(3, "L1", 96.0)]
    assert batches(tmp_path) <= 2
