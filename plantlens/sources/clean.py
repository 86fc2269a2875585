"""Clean tables that the loading jobs wrote, read in place of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.config import Period
from plantlens.functions.time import hour_start
from plantlens.operators.cleaning import clean_readings
from plantlens.sources.readers import PlantTables
from plantlens.sources.writers import table_path

#: Set this session setting to ``true`` once ``load_telemetry`` has run for a folder: jobs then read its table.
READ_CLEAN = "plantlens.read_clean_tables"

TELEMETRY_CLEAN = "telemetry_clean"

#: Tasks that group readings get about so many each; a larger feed makes more tasks, not larger ones.
READINGS_PER_TASK = 250_000


def readings_feed(spark: SparkSession, root: str) -> DataFrame:
    """The table that :func:`readings` reads: the clean one where the session asks for it, else the raw feed."""
    if spark.conf.get(READ_CLEAN, "false") == "true":
        return spark.read.parquet(table_path(spark, root, TELEMETRY_CLEAN))
    return PlantTables(spark, root).telemetry()


def readings(spark: SparkSession, root: str, signals: tuple[str, ...] | None = None, period: Period | None = None) -> DataFrame:
    """Usable sensor readings under ``root``, one per ``reading_id``, of some signals and days if given.

    The raw feed has to be de-duplicated each time, which shuffles every reading.  The
    clean table needs no shuffle, and only the days asked for are read from it.
    """
    if spark.conf.get(READ_CLEAN, "false") == "true":
        found = readings_feed(spark, root)
        if signals is not None:
            found = found.where(F.col("signal").isin(*signals))
        if period is not None:
            found = found.where(F.col("day").between(period.start_date(), period.end_date()) & period.contains("ts"))
        return found.drop("day")
    raw = readings_feed(spark, root)
    raw = raw if period is None else raw.where(period.contains("ts"))
    return _deal(clean_readings(raw, signals, dedupe=False), raw.count(), "reading_id").dropDuplicates(["reading_id"])


def readings_by_hour(spark: SparkSession, root: str, signals: tuple[str, ...] | None = None) -> DataFrame:
    """The rows of :func:`readings` with their ``hour``, dealt to tasks by machine and hour.

    Copies of a reading share both, so one shuffle serves to drop them and to group by machine and hour.
    """
    feed = readings_feed(spark, root)
    is_clean = spark.conf.get(READ_CLEAN, "false") == "true"
    found = readings(spark, root, signals) if is_clean else clean_readings(feed, signals, dedupe=False)
    dealt = _deal(found.withColumn("hour", hour_start("ts")), feed.count(), "machine_id", "hour")
    return dealt if is_clean else dealt.dropDuplicates(["reading_id", "machine_id", "hour"])


def _deal(found: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring rows of equal ``keys`` together, in more tasks than the session's setting if ``rows`` ask for it."""
    tasks = -(-rows // READINGS_PER_TASK)
    usual = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.repartition(tasks, *keys) if tasks > usual else found.repartition(*keys)
