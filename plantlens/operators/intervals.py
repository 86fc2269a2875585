"""Machine state intervals, their cuts at calendar boundaries and downtime episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.config import ANALYSIS_PERIOD, DOWNTIME_STATES, MACHINE_STATES, SHIFT_STARTS, Period, ntz
from plantlens.functions.text import code_upper
from plantlens.functions.time import (
    add_micros,
    date_start,
    hour_start,
    local_time,
    micros_between,
    month_of,
    shift_start,
    utc_time,
)
from plantlens.operators.sequence import carry_forward, with_next, with_previous

INTERVAL_COLUMNS = ("event_id", "machine_id", "state", "reason_code", "start_ts", "end_ts", "dur_us")


def state_intervals(state_events: DataFrame, period: Period = ANALYSIS_PERIOD,
                    until: str | None = None) -> DataFrame:
    """Closed state intervals ``[start_ts, end_ts)`` per machine, clipped to ``period``.

    One event per ``event_id``; states trimmed and upper-cased, unknown states
    dropped.  Per machine, events are ordered by ``(ts, event_id)`` and each
    lasts until the next one; the last closes at ``until`` (the period end by
    default).  Intervals are built before clipping, so the state in force when
    the period opens is kept.  Empty intervals are dropped.

    Events are read and shuffled once, by machine and month: de-duplication,
    the next-event scan and its chunk repair all use that exchange.
    """
    until_ts = ntz(until or period.end)
    ev = (state_events
          .where(F.col("ts") < until_ts)
          .select("event_id", "machine_id", "ts",
                  code_upper("state").alias("state"),
                  code_upper("reason_code").alias("reason_code"))
          .where(F.col("state").isin(*MACHINE_STATES))
          .withColumn("_bucket", month_of("ts"))
          .repartition("machine_id", "_bucket")
          .dropDuplicates(["machine_id", "_bucket", "event_id"]))
    ev = with_next(ev, ["machine_id"], "_bucket", ["ts", "event_id"], F.col("ts"), "_next_ts")
    start = F.greatest(F.col("ts"), period.start_ts())
    end = F.least(F.coalesce(F.col("_next_ts"), until_ts), period.end_ts())
    return (ev.select("event_id", "machine_id", "state", "reason_code",
                      start.alias("start_ts"), end.alias("end_ts"))
              .where(F.col("start_ts") < F.col("end_ts"))
              .withColumn("dur_us", micros_between("start_ts", "end_ts")))


def _last_instant(end: Column) -> Column:
    return add_micros(end, -1)


def calendar_buckets(unit: str, start: Column, end: Column, zone: str | None = None) -> tuple[Column, Column, Column]:
    """The buckets that ``[start, end)`` touches, as an array, and the bounds of the one in column ``unit``.

    A bucket is a UTC ``day`` or ``month`` (a date), or an ``hour`` or ``shift``
    (the timestamp at which it starts).  Shifts follow the wall clock of
    ``zone`` if one is given.
    """
    if unit == "day":
        buckets = F.sequence(F.to_date(start), F.to_date(_last_instant(end)), F.expr("INTERVAL 1 DAY"))
        lo = date_start(F.col(unit))
        hi = date_start(F.date_add(F.col(unit), 1))
    elif unit == "month":
        buckets = F.sequence(month_of(start), month_of(_last_instant(end)), F.expr("INTERVAL 1 MONTH"))
        lo = date_start(F.col(unit))
        hi = date_start(F.add_months(F.col(unit), 1))
    elif unit == "hour":
        buckets = F.sequence(hour_start(start), hour_start(_last_instant(end)), F.expr("INTERVAL 1 HOUR"))
        lo = F.col(unit)
        hi = F.timestamp_add("HOUR", F.lit(1), F.col(unit))
    elif unit == "shift":
        hours = 24 // len(SHIFT_STARTS)
        first, last = (local_time(shift_start(t, zone), zone) for t in (start, _last_instant(end)))
        buckets = F.transform(F.sequence(first, last, F.expr(f"INTERVAL {hours} HOUR")), lambda wall: utc_time(wall, zone))
        lo = F.col(unit)
        hi = utc_time(F.timestamp_add("HOUR", F.lit(hours), local_time(unit, zone)), zone)
    else:
        raise ValueError(f"unknown unit {unit!r}")
    return buckets, lo, hi


def cut_intervals(intervals: DataFrame, unit: str, zone: str | None = None) -> DataFrame:
    """Cut intervals at every boundary of a :func:`calendar_buckets` unit inside them.

    Adds the bucket column and replaces ``start_ts``, ``end_ts`` and ``dur_us``
    with the piece's own; piece durations of an interval sum to its duration.
    """
    start, end = F.col("start_ts"), F.col("end_ts")
    buckets, lo, hi = calendar_buckets(unit, start, end, zone)
    pieces = intervals.withColumn(unit, F.explode(buckets))
    return (pieces.withColumn("start_ts", F.greatest(start, lo))
                  .withColumn("end_ts", F.least(end, hi))
                  .where(F.col("start_ts") < F.col("end_ts"))
                  .withColumn("dur_us", micros_between("start_ts", "end_ts")))


def downtime_episodes(intervals: DataFrame, states: tuple[str, ...] = DOWNTIME_STATES) -> DataFrame:
    """Merge adjacent intervals of one machine in the same downtime state into episodes.

    An interval opens a new episode unless the machine's previous interval has
    the same state and ends where it starts.  The episode id is carried forward
    with a chunked scan, then episodes are plain aggregates.  Returns
    ``machine_id, state, start_ts, end_ts, dur_us, n_events, reason_code``
    where ``reason_code`` is that of the earliest interval that has one.
    """
    iv = intervals.withColumn("_bucket", month_of("start_ts"))
    iv = with_previous(iv, ["machine_id"], "_bucket", ["start_ts", "event_id"],
                       F.struct(F.col("state").alias("s"), F.col("end_ts").alias("e")), "_prev")
    opens = (F.col("_prev").isNull() | (F.col("_prev.s") != F.col("state"))
             | (F.col("_prev.e") != F.col("start_ts")))
    iv = carry_forward(iv, ["machine_id"], "_bucket", ["start_ts", "event_id"],
                       F.when(opens, F.col("start_ts")), "_episode")
    reason_order = F.when(F.col("reason_code").isNotNull(), F.struct("start_ts", "event_id"))
    return (iv.where(F.col("state").isin(*states))
              .groupBy("machine_id", "state", "_episode")
              .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                   F.sum("dur_us").alias("dur_us"), F.count(F.lit(1)).alias("n_events"),
                   F.min_by("reason_code", reason_order).alias("reason_code"))
              .drop("_episode"))
