"""Ordered scans per key that stay parallel when one key holds much of the data.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends all rows of a key to one
task, so a machine that produces a third of the rows would make one task do a
third of the work.  These helpers split each key's sequence into chunks
(``bucket``, e.g. the month or day of the row), run the window per
``(key, bucket)``, and repair the chunk edges from a small per-chunk summary
table (one row per key and bucket) that is scanned in bucket order.

The rows and their summary come from one exchange by ``(key, bucket)``, so the
input is read and shuffled once.  Spark reuses an exchange only where both
readers ask for the same columns.  Both therefore order by every column: after
a total order the further columns change nothing.  Select the columns a job
needs before calling these helpers, since all of them are shuffled; map columns
cannot be ordered and have to be left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _shuffled(df: DataFrame, part: Sequence[str], order: Sequence[str | Column]) -> tuple[DataFrame, list[Column]]:
    """``df`` dealt by ``part``, and ``order`` followed by all other columns."""
    rest = [c for c in df.columns if c not in part and c not in [o for o in order if isinstance(o, str)]]
    return df.repartition(*part), [*_cols(order), *[F.col(f"`{c}`") for c in rest]]


def _chunks(keys: Sequence[str], bucket: str) -> WindowSpec:
    """The chunks of each key in order.

    Keys are wrapped in a struct, which stops Spark from moving the join's test for
    missing keys below the exchange on this side only; that would part the two readers.
    """
    return Window.partitionBy(*([F.struct(*keys)] if keys else [])).orderBy(bucket)


def with_next(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str | Column],
              value: Column, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same ``keys`` in ``order`` (NULL for the last row).

    ``order`` must be a total order, and ``bucket`` must not decrease along it.
    """
    part = [*keys, bucket]
    df, every = _shuffled(df, part, order)
    w = Window.partitionBy(*part).orderBy(*every)
    df = (df.withColumn("_seq_next", F.lead(value).over(w))
            .withColumn("_seq_last", F.lead(F.lit(1)).over(w).isNull()))
    firsts = df.groupBy(*part).agg(F.min_by(value, F.struct(*every)).alias("_seq_first"))
    wb = _chunks(keys, bucket)
    firsts = firsts.select(*part, F.lead("_seq_first").over(wb).alias("_seq_following"))
    return (df.join(firsts, part, "left")
              .withColumn(out, F.when(F.col("_seq_last"), F.col("_seq_following"))
                                .otherwise(F.col("_seq_next")))
              .drop("_seq_next", "_seq_last", "_seq_following"))


def with_previous(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str | Column],
                  value: Column, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same ``keys`` in ``order`` (NULL for the first)."""
    part = [*keys, bucket]
    df, every = _shuffled(df, part, order)
    w = Window.partitionBy(*part).orderBy(*every)
    df = (df.withColumn("_seq_prev", F.lag(value).over(w))
            .withColumn("_seq_first", F.lag(F.lit(1)).over(w).isNull()))
    lasts = df.groupBy(*part).agg(F.max_by(value, F.struct(*every)).alias("_seq_end"))
    wb = _chunks(keys, bucket)
    lasts = lasts.select(*part, F.lag("_seq_end").over(wb).alias("_seq_preceding"))
    return (df.join(lasts, part, "left")
              .withColumn(out, F.when(F.col("_seq_first"), F.col("_seq_preceding"))
                                .otherwise(F.col("_seq_prev")))
              .drop("_seq_prev", "_seq_first", "_seq_preceding"))


def carry_forward(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str | Column],
                  value: Column, out: str) -> DataFrame:
    """Add ``out`` = the last non-NULL ``value`` at or before each row of the same ``keys``."""
    part = [*keys, bucket]
    df, every = _shuffled(df, part, order)
    w = (Window.partitionBy(*part).orderBy(*every)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_seq_in", F.last(value, ignorenulls=True).over(w))
    ends = df.groupBy(*part).agg(
        F.max_by(value, F.when(value.isNotNull(), F.struct(*every))).alias("_seq_end"))
    wb = (_chunks(keys, bucket)
          .rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select(*part, F.last("_seq_end", ignorenulls=True).over(wb).alias("_seq_carry"))
    return (df.join(ends, part, "left")
              .withColumn(out, F.coalesce(F.col("_seq_in"), F.col("_seq_carry")))
              .drop("_seq_in", "_seq_carry"))


def running_sum(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str | Column],
                value: Column, out: str) -> DataFrame:
    """Add ``out`` = the sum of ``value`` over rows of the same ``keys`` up to and including this row."""
    part = [*keys, bucket]
    df, every = _shuffled(df, part, order)
    w = (Window.partitionBy(*part).orderBy(*every)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_seq_in", F.sum(value).over(w))
    totals = df.groupBy(*part).agg(F.max_by("_seq_in", F.struct(*every)).alias("_seq_total"))
    wb = (_chunks(keys, bucket)
          .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*part, F.coalesce(F.sum("_seq_total").over(wb), F.lit(0))
                           .alias("_seq_before"))
    return (df.join(totals, part, "left")
              .withColumn(out, F.col("_seq_in") + F.col("_seq_before"))
              .drop("_seq_in", "_seq_before"))


def running_max_before(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str | Column],
                       value: Column, out: str) -> DataFrame:
    """Add ``out`` = the largest ``value`` among rows of the same ``keys`` strictly before this row."""
    part = [*keys, bucket]
    df, every = _shuffled(df, part, order)
    w = (Window.partitionBy(*part).orderBy(*every)
         .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_seq_in", F.max(value).over(w))
    tops = df.groupBy(*part).agg(F.max(value).alias("_seq_top"))
    wb = (_chunks(keys, bucket)
          .rowsBetween(Window.unboundedPreceding, -1))
    tops = tops.select(*part, F.max("_seq_top").over(wb).alias("_seq_before"))
    return (df.join(tops, part, "left")
              .withColumn(out, F.greatest(F.col("_seq_in"), F.col("_seq_before")))
              .drop("_seq_in", "_seq_before"))
