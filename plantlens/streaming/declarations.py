"""Streaming ingest of piece declarations: corrections, quarantine and hourly scrap rates.

Declarations arrive as an append log; a correction re-sends a ``decl_id``
with a higher ``version``, sometimes days later, and rows arrive twice.  The
stream appends every row with the first validation rule it breaks.  Readers
take the highest version of each declaration: a correction replaces what it
corrects, wherever and whenever that was made, and repeats change nothing.
The stream keeps no state, and the file sink's log makes each row appear once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plantlens.functions.numeric import ratio
from plantlens.functions.time import hour_start
from plantlens.operators.cleaning import declaration_rule, latest_versions, machine_flags
from plantlens.sources.schemas import SCHEMAS
from plantlens.streaming.feeds import BATCH_BYTES, read_feed, run_to_end, start
from plantlens.streaming.sinks import read_table

CHECKED_SCHEMA = StructType([*SCHEMAS["declarations"].fields, StructField("rule", StringType())])


def declarations_stream(spark: SparkSession, landing: str, machines: DataFrame, out: str, checkpoint: str,
                        trigger: str = "available", max_bytes_per_trigger: int = BATCH_BYTES):
    """Append everything that lands, with the ``rule`` a row breaks (NULL when valid), to the table at ``out``."""
    raw = read_feed(spark, landing, "declarations", max_bytes_per_trigger)
    checked = (raw.join(machine_flags(machines), "machine_id", "left")
               .withColumn("rule", declaration_rule(F.col("_known")))
               .select(*CHECKED_SCHEMA.fieldNames()))
    writer = (checked.writeStream.outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def clean_table(spark: SparkSession, out: str) -> DataFrame:
    """Each declaration's highest version, if it is valid."""
    latest = latest_versions(read_table(spark, out, CHECKED_SCHEMA)).where(F.col("rule").isNull())
    return latest.select("decl_id", "version", "run_id", "machine_id", "product_id", "ts", "total_qty", "scrap_qty",
                         (F.col("total_qty") - F.col("scrap_qty")).alias("good_qty"), "received_at")


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """Each declaration's highest version, if it breaks a rule, with that ``rule``."""
    return latest_versions(read_table(spark, out, CHECKED_SCHEMA)).where(F.col("rule").isNotNull())


def hourly_table(spark: SparkSession, out: str) -> DataFrame:
    """Pieces and scrap rate per machine and hour of the clean declarations."""
    return (clean_table(spark, out).groupBy("machine_id", hour_start("ts").alias("hour"))
            .agg(F.sum("total_qty").alias("total_qty"), F.sum("scrap_qty").alias("scrap_qty"))
            .withColumn("scrap_rate", ratio("scrap_qty", "total_qty")))


def stream_declarations_ingest(spark: SparkSession, landing: str, machines: DataFrame, out: str,
                               checkpoint: str) -> DataFrame:
    """Ingest everything that has landed and return the clean declaration table."""
    run_to_end(declarations_stream(spark, landing, machines, out, checkpoint))
    return clean_table(spark, out)


def stream_scrap_rate_hourly(spark: SparkSession, landing: str, machines: DataFrame, out: str,
                             checkpoint: str) -> DataFrame:
    """Ingest everything that has landed and return hourly pieces and scrap rate per machine."""
    run_to_end(declarations_stream(spark, landing, machines, out, checkpoint))
    return hourly_table(spark, out)
