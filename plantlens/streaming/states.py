"""Streaming table of each machine's current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from plantlens.operators.cleaning import clean_state_events
from plantlens.streaming.feeds import BATCH_BYTES, read_feed, run_to_end, start
from plantlens.streaming.sinks import read_log, write_batch

CURRENT_STATE_SCHEMA = StructType([
    StructField("machine_id", LongType()), StructField("state", StringType()),
    StructField("since", TimestampNTZType()), StructField("reason_code", StringType()),
    StructField("event_id", LongType())])


def _latest(df: DataFrame) -> DataFrame:
    return (df.groupBy("machine_id")
            .agg(F.max(F.struct(F.col("since"), F.col("event_id"), F.col("state"), F.col("reason_code")))
                 .alias("_m"))
            .select("machine_id", "_m.state", "_m.since", "_m.reason_code", "_m.event_id"))


def current_state_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         trigger: str = "available", max_bytes_per_trigger: int = BATCH_BYTES):
    """Keep each machine's latest state event by ``(ts, event_id)``.

    The latest event is a maximum, so it is the same whatever the arrival
    order and however often an event arrives; a late event with an older
    time never replaces it.  The streaming state holds one row per machine,
    and each batch writes the machines it heard from.
    """
    events = clean_state_events(read_feed(spark, landing, "state_events", max_bytes_per_trigger), dedupe=False)
    latest = _latest(events.withColumnRenamed("ts", "since"))
    writer = (latest.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id))
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def current_state_table(spark: SparkSession, out: str) -> DataFrame:
    """One row per machine with its current state, since when, and why."""
    return _latest(read_log(spark, out, CURRENT_STATE_SCHEMA))


def stream_machine_current_state(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Run the current-state stream over everything that has landed and return the table."""
    run_to_end(current_state_stream(spark, landing, out, checkpoint))
    return current_state_table(spark, out)
