"""Change logs: every micro-batch writes its own folder, and readers take the newest row of each key.

A batch's rows go to ``<table>/batch=<id>`` and nothing older is rewritten, so
a late row costs no more than a fresh one.  A batch replayed after a stop
replaces its own folder, which leaves the table as if it had run once.  A log
belongs to one streaming checkpoint, since batches are numbered by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

COMPACTED = -1


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows, replacing what an earlier attempt of the same batch left."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table written by a stream; empty while nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a change log with the number of their ``batch``."""
    return read_table(spark, path, StructType([*schema.fields, StructField("batch", LongType())]))


def newest_rows(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row that the latest batch wrote for each key; filters on key columns still reach the scan."""
    values = [c for c in log.columns if c not in key and c != "batch"]
    return (log.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("_row"))
            .select(*key, "_row.*"))


def write_compacted(spark: SparkSession, path: str, schema: StructType, key: Sequence[str], target: str) -> None:
    """Write the newest row of each key to a new log at ``target``.

    Run it while the stream is stopped, then restart the stream with its old
    checkpoint and ``target`` as its table.  The compacted rows count as older
    than any batch, so a batch that the stream replays still wins.
    """
    write_batch(newest_rows(read_log(spark, path, schema), key), target, COMPACTED)
