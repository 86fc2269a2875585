"""Helpers shared by the corpus operators: tables kept in the shared folder, filters of fixed size, running totals without hot tasks."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.session import shared_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the cluster's shared folder and read it back.

    Used for narrow intermediate tables that several later steps read: the texts
    are scanned once, and a lost executor costs a reread instead of a rerun.
    """
    path = f"{shared_dir(df.sparkSession, 'corpus')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of a key filter: 8 MB at most, however many keys it holds.
FILTER_BITS = 1 << 26


def key_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of the 64-bit hashes in column ``key``, as 64-bit words.

    Its size is fixed: from some ten million keys on more and more others pass it too.
    """
    two_bits = F.array(*[half.bitwiseAND(F.lit(FILTER_BITS - 1)) for half in (F.col("key"), F.shiftrightunsigned("key", 32))])
    marked = (keys.select(F.explode(two_bits).alias("bit")).groupBy(F.expr("bit div 64").alias("cell"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("marks"))).toArrow()
    words = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    words[marked["cell"].to_numpy()] = marked["marks"].to_numpy().view(np.uint64)
    return words


def may_hold(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (unsigned 64-bit) may be in the filter; those left out are not."""
    bits = (keys & np.uint64(FILTER_BITS - 1), (keys >> np.uint64(32)) & np.uint64(FILTER_BITS - 1))
    one, two = ((known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) for bit in bits)
    return (one & two).astype(bool)


def drop_keys(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is not in ``gone``; only rows that pass a filter of these keys are shuffled."""
    known = key_filter(gone.select("key"))

    @F.pandas_udf("boolean")
    def suspect(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(known, keys.to_numpy().view(np.uint64)))

    return (rows.where(~suspect("key"))
            .unionByName(rows.where(suspect("key")).join(gone.select("key").distinct(), "key", "left_anti")))


def shuffled_position(*keys: str | Column, seed: int = 0) -> Column:
    """A repeatable pseudo-random position in [0, 1) from the given keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def running_total(df: DataFrame, group: str, position: str, tie: str, value: Column, chunks: int) -> DataFrame:
    """Add ``running``: the sum of ``value`` over the rows of the same ``group`` up to this one, in order of position.

    ``position`` lies evenly in [0, 1), so it cuts each group into ``chunks``
    ranges of similar size.  Rows are summed within a range, ranges are summed
    within a group, and the two are added: with the square root of the row count
    as ``chunks``, no task sorts more than about that many rows of one group,
    even if a single group holds most of the table.
    """
    chunked = df.withColumn("_value", value).withColumn("_chunk", F.floor(F.col(position) * chunks))
    before = (chunked.groupBy(group, "_chunk").agg(F.sum("_value").alias("_sum"))
              .withColumn("_before", F.coalesce(F.sum("_sum").over(
                  Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_sum"))
    within = F.sum("_value").over(Window.partitionBy(group, "_chunk").orderBy(position, tie)
                                  .rowsBetween(Window.unboundedPreceding, 0))
    return (chunked.withColumn("_within", within).join(before, [group, "_chunk"])
            .withColumn("running", F.col("_within") + F.col("_before"))
            .drop("_value", "_chunk", "_within", "_before"))
