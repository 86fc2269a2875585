"""Streaming jobs over sensor readings: one-minute statistics and threshold alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from plantlens.config import ALERT_THRESHOLDS, MICROS_PER_DAY
from plantlens.functions.time import micros_between
from plantlens.operators.cleaning import clean_readings
from plantlens.streaming.feeds import BATCH_BYTES, event_time, read_feed, run_to_end, start, zoneless
from plantlens.streaming.sinks import newest_rows, read_log, read_table, write_batch

# Sensors deliver up to ten days late; minutes stay open a day longer.
LATENESS_DAYS = 11

MINUTE_SCHEMA = StructType([
    StructField("machine_id", LongType()), StructField("signal", StringType()),
    StructField("minute", TimestampNTZType()), StructField("n", LongType()), StructField("sum", DoubleType()),
    StructField("min_value", DoubleType()), StructField("max_value", DoubleType()),
])
OVERDUE_SCHEMA = StructType([
    StructField("reading_id", LongType()), StructField("machine_id", LongType()), StructField("signal", StringType()),
    StructField("ts", TimestampNTZType()), StructField("value", DoubleType()),
    StructField("received_at", TimestampNTZType()),
])


def _overdue(lateness_days: int) -> Column:
    return micros_between("ts", "received_at") > lateness_days * MICROS_PER_DAY


def telemetry_minute_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            lateness_days: int = LATENESS_DAYS, trigger: str = "available",
                            max_bytes_per_trigger: int = BATCH_BYTES):
    """Continuously aggregate readings into one-minute count, sum, min and max per machine and signal.

    Readings are cleaned as in the batch jobs, and repeated deliveries of a
    ``reading_id`` are dropped with state kept for ``lateness_days`` of event
    time.  Changed minutes are written with their full current values, and the
    newest values count.  Readings delivered later than that would find their
    minute closed; :func:`overdue_readings_stream` keeps them.
    """
    readings = clean_readings(read_feed(spark, landing, "telemetry", max_bytes_per_trigger), dedupe=False)
    readings = (readings.where(~_overdue(lateness_days)).withColumn("event_time", event_time("ts"))
                .withWatermark("event_time", f"{lateness_days} days")
                .dropDuplicatesWithinWatermark(["reading_id"]))
    minutes = (readings.groupBy("machine_id", "signal", F.window("event_time", "1 minute").alias("w"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum"),
                    F.min("value").alias("min_value"), F.max("value").alias("max_value")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("minute", zoneless(F.col("w.start")))
        write_batch(rows.select(*MINUTE_SCHEMA.fieldNames()), out, batch_id)

    writer = (minutes.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def overdue_readings_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            lateness_days: int = LATENESS_DAYS, trigger: str = "available",
                            max_bytes_per_trigger: int = BATCH_BYTES):
    """Append the readings that arrive too late for their minute, so that none is lost unseen."""
    readings = clean_readings(read_feed(spark, landing, "telemetry", max_bytes_per_trigger), dedupe=False)
    writer = (readings.where(_overdue(lateness_days)).select(*OVERDUE_SCHEMA.fieldNames())
              .writeStream.outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def overdue_table(spark: SparkSession, out: str) -> DataFrame:
    """The readings that came too late for the minute table, each once."""
    return read_table(spark, out, OVERDUE_SCHEMA).dropDuplicates(["reading_id"])


def minute_table(spark: SparkSession, out: str) -> DataFrame:
    """The one-minute statistics table written by :func:`telemetry_minute_stream`."""
    minutes = newest_rows(read_log(spark, out, MINUTE_SCHEMA), ["machine_id", "signal", "minute"])
    return minutes.select("machine_id", "signal", "minute", "n", (F.col("sum") / F.col("n")).alias("mean"),
                          "min_value", "max_value")


def stream_telemetry_minute(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Run the minute aggregation over everything that has landed and return the table."""
    run_to_end(telemetry_minute_stream(spark, landing, out, checkpoint))
    return minute_table(spark, out)


def threshold_alerts_stream(spark: SparkSession, landing: str, machines: DataFrame, out: str, checkpoint: str,
                            thresholds: dict[str, float] | None = None, trigger: str = "available",
                            max_bytes_per_trigger: int = BATCH_BYTES):
    """Append one alert per clean reading above its signal's safety threshold, exactly once.

    Only readings above a threshold are kept in the de-duplication state, so
    it grows with the number of alerts, not readings.  The file sink commits
    each batch through the checkpoint log, so a restart neither loses nor
    repeats alerts.
    """
    limits = thresholds or ALERT_THRESHOLDS
    readings = clean_readings(read_feed(spark, landing, "telemetry", max_bytes_per_trigger), dedupe=False)
    limit = F.coalesce(*[F.when(F.col("signal") == s, F.lit(v)) for s, v in limits.items()])
    alerts = (readings.withColumn("threshold", limit)
              .where(F.col("threshold").isNotNull() & (F.col("value") > F.col("threshold")))
              .dropDuplicates(["reading_id"])
              .join(machines.select("machine_id", "line_code"), "machine_id", "left")
              .select("reading_id", "machine_id", "line_code", "signal", "ts", "value", "threshold",
                      "received_at"))
    writer = (alerts.writeStream.outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


ALERT_SCHEMA = StructType([
    StructField("reading_id", LongType()), StructField("machine_id", LongType()),
    StructField("line_code", StringType()), StructField("signal", StringType()),
    StructField("ts", TimestampNTZType()), StructField("value", DoubleType()),
    StructField("threshold", DoubleType()), StructField("received_at", TimestampNTZType()),
])


def stream_threshold_alerts(spark: SparkSession, landing: str, machines: DataFrame, out: str,
                            checkpoint: str) -> DataFrame:
    """Run the alert stream over everything that has landed and return the alert table."""
    run_to_end(threshold_alerts_stream(spark, landing, machines, out, checkpoint))
    return read_table(spark, out, ALERT_SCHEMA)
