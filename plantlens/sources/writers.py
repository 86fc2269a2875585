"""Idempotent table writers.

Tables are Parquet folders partitioned by a calendar column.  A rerun
replaces what it recomputes and nothing else: a full load overwrites the
table, an incremental batch overwrites only the partitions it holds (dynamic
partition overwrite).  A full load deletes the old table before it writes the
new one, so after a stop the table may be missing until the job is run again;
a rerun always gives the same table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantlens.session import shared_dir


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a job writes table ``name`` for the input folder ``root`` (one folder per input)."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, f"tables/{tag}/{name}")


def _clustered(df: DataFrame, partition_by: list[str], order: list[str] | None) -> DataFrame:
    """Range-partition rows by the table's partition columns (then ``order``) before writing.

    Each task then writes a few neighbouring partitions instead of every task
    writing a file into every partition, and a large partition value still
    spreads over several tasks because the range bounds also split ``order``.
    """
    return df.repartitionByRange(*partition_by, *(order or []))


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    order: list[str] | None = None) -> None:
    """Replace the whole table at ``path``."""
    if partition_by:
        df = _clustered(df, partition_by, order)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], order: list[str] | None = None) -> None:
    """Write ``df`` into the table at ``path``, replacing only the partitions present in ``df``."""
    (_clustered(df, partition_by, order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
