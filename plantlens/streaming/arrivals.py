"""Lateness of sensor readings against a near-real-time watermark, measured on the arrival log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.config import MICROS_PER_HOUR
from plantlens.functions.numeric import ratio
from plantlens.functions.time import add_micros, micros_between, minute_start
from plantlens.operators.sequence import running_max_before
from plantlens.sources.readers import PlantTables


def late_readings(telemetry: DataFrame, allowed_delay_hours: float = 1.0) -> DataFrame:
    """Readings that a monitoring stream with the given allowed delay would see as late, per machine.

    Replays the feed in arrival order ``(received_at, reading_id)``: the
    watermark at a reading is the greatest ``ts`` that arrived before it minus
    the allowed delay, and the reading is late when its ``ts`` is below it.
    Only the first arrival of a ``reading_id`` counts.  Readings are ordered
    within their arrival minute only; the greatest ``ts`` of earlier minutes is
    carried over the minutes of a day and then over the days.
    """
    first = telemetry.dropDuplicates(["reading_id"]).withColumn("_minute", minute_start("received_at"))
    minutes = (first.groupBy("_minute").agg(F.max("ts").alias("_top"))
               .withColumn("_day", F.to_date("_minute")))
    minutes = running_max_before(minutes, [], "_day", ["_minute"], F.col("_top"), "_earlier")
    arrived = (Window.partitionBy("_minute").orderBy("received_at", "reading_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    seen = (first.withColumn("_within", F.max("ts").over(arrived))
            .join(minutes.select("_minute", "_earlier"), "_minute", "left")
            .withColumn("_max_ts", F.greatest("_within", "_earlier")))
    delay = int(allowed_delay_hours * MICROS_PER_HOUR)
    late = F.col("ts") < add_micros(F.col("_max_ts"), -delay)
    per = seen.groupBy("machine_id").agg(
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, micros_between("ts", "received_at"))).alias("_delay_us"),
        F.count(F.lit(1)).alias("_readings"))
    return (per.where(F.col("late_rows") > 0)
            .select("machine_id", "late_rows", (F.col("_delay_us") / float(MICROS_PER_HOUR)).alias("max_delay_hours"),
                    ratio("late_rows", "_readings").alias("late_share")))


def stream_late_readings(spark: SparkSession, root: str, allowed_delay_hours: float = 1.0) -> DataFrame:
    """Late readings per machine for a one-hour allowed delay, from the telemetry arrival log."""
    return late_readings(PlantTables(spark, root).telemetry(), allowed_delay_hours)


# Reference SQL (DuckDB) of the job above.
STREAM_LATE_READINGS_SQL = """
WITH first AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1),
seen AS (SELECT *, max(ts) OVER (ORDER BY received_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 1 HOUR AS watermark FROM first)
SELECT machine_id, count(*) FILTER (WHERE ts < watermark) AS late_rows,
       max(epoch_us(received_at) - epoch_us(ts)) FILTER (WHERE ts < watermark) / 3600000000.0 AS max_delay_hours,
       (count(*) FILTER (WHERE ts < watermark))::DOUBLE / count(*) AS late_share
FROM seen GROUP BY 1 HAVING count(*) FILTER (WHERE ts < watermark) > 0"""
