"""Mix document sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.llm.shared import running_total, shuffled_position, store

WORD = r"[^\x20\x09-\x0D]+"

#: A source is repeated at most this many times to reach its target.
MAX_EPOCHS = 3


def word_count(text: str = "text") -> Column:
    """Number of words (runs of characters other than ASCII blanks); 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, budget_share: float = 1.0,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: ``source_no, source, source_size, target``.

    The budget is shared by weight.  A source whose share would exceed
    ``max_epochs`` times its size stops there and the excess goes to the others by
    weight, until none is above.  Sorted by how early they fill, the level at
    which the remaining sources stop is the largest of the levels met on the way.
    A source without a positive weight gets 0.
    """
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .join(weights.select(F.col("source").alias("_s"), "weight"), F.col("source").eqNullSafe(F.col("_s")), "left")
              .select("source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("w"))
              .withColumn("cap", F.when(F.col("w") > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)))
    order = Window.orderBy(F.try_divide("cap", "w").asc_nulls_first(), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(budget_share)
    return (totals.withColumn("level", F.try_divide(budget - filled, waiting))
            .withColumn("target", F.coalesce(F.least(F.col("cap"), F.max("level").over(everything) * F.col("w")), F.lit(0.0)))
            .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
            .select("source_no", "source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: DataFrame, budget_share: float = 1.0, max_epochs: int = MAX_EPOCHS,
                seed: int = 0) -> DataFrame:
    """How often each document enters the mix: ``doc_id, size, source_size, target, copies, taken, from_source, position``.

    Every source sends its documents in a shuffled order, again and again up to
    ``max_epochs`` times.  A document's virtual finish time is the number of words
    its source has sent by then over the source's target.  All sources are merged
    by finish time and cut where the next document would exceed the whole budget.

    ``weights`` holds ``source, weight``.  A null source is a source of its own.
    Empty documents have size 0 and take nothing; repeated rows queue one by one;
    an empty table gives an empty result.  Reruns give the same mix.
    """
    sizes = store(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    rows = sizes.count()
    targets = store(source_targets(sizes, weights, budget_share, max_epochs), "targets")
    chunks = max(1, math.isqrt(rows))
    sent = running_total(
        sizes.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
        .withColumn("position", shuffled_position("doc_id", seed=seed)),
        "source_no", "position", "doc_id", F.col("size"), chunks)
    queue = store(sent.select("doc_id", F.col("source").alias("from_source"), "position", "source_no", "size", "source_size", "target", "running"), "queue")

    finish = lambda epoch: (epoch * F.col("source_size") + F.col("running")) / F.col("target")
    last = _last_admitted(queue, finish, targets, chunks, max_epochs)
    admitted = lambda epoch: F.when((F.col("target") > 0) & (F.col("size") > 0) & (
        F.struct(finish(F.lit(epoch)).alias("t"), F.col("source_no").alias("s"))
        <= F.struct(F.lit(last[0]).alias("t"), F.lit(last[1]).alias("s"))), 1).otherwise(0)
    copies = sum((admitted(e) for e in range(max_epochs)), F.lit(0))
    return (queue.withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "from_source", "position"))


def _last_admitted(queue: DataFrame, finish, targets: DataFrame, chunks: int, max_epochs: int) -> tuple[float, int]:
    """Finish time and source of the last document admitted before the budget is spent.

    Finish times are cut into ranges; the ranges are summed first, then only the
    range in which the budget runs out is sorted.
    """
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    sends = (queue.where("size > 0 AND target > 0")
             .withColumn("epoch", F.explode(F.array(*[F.lit(e) for e in range(max_epochs)])))
             .select("source_no", "size", finish(F.col("epoch")).alias("finish"))
             .withColumn("range", F.least(F.floor(F.col("finish") * chunks), F.lit(4 * chunks))))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sends.groupBy("range").agg(F.sum("size").alias("size"))
              .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))))
    # A thousandth of a word allows for the rounding of the targets' sum.
    split = ranges.where(F.col("before") + F.col("size") > budget + 1e-3).orderBy("range").first()
    if split is None:
        return (math.inf, 0)
    so_far = Window.orderBy("finish", "source_no").rowsBetween(Window.unboundedPreceding, 0)
    inside = (sends.where(F.col("range") == split["range"])
              .withColumn("total", F.sum("size").over(so_far) + F.lit(split["before"]))
              .where(F.col("total") <= budget + 1e-3).orderBy(F.desc("finish"), F.desc("source_no")).first())
    return (inside["finish"], inside["source_no"]) if inside else (split["range"] / chunks, 0)


def repeat_documents(docs: DataFrame, mix: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` says, and none that it leaves out.

    A source's documents enter in shuffled order, so it is enough to know the last one
    sent once, twice and so on: whole texts are not shuffled for it.  ``seed`` is that
    of the mix.  Rows of one source that repeat a ``doc_id`` are repeated alike.
    """
    last = lambda times: F.max(F.when(F.col("copies") >= times, F.struct("position", "doc_id"))).alias(f"last_{times}")
    ends = store(mix.groupBy(F.col("from_source").alias("_source")).agg(*[last(e + 1) for e in range(max_epochs)]), "ends")
    here = F.struct(shuffled_position("doc_id", seed=seed).alias("position"), "doc_id")
    copies = sum((F.when(here <= F.col(f"last_{e + 1}"), 1).otherwise(0) for e in range(max_epochs)), F.lit(0))
    return (docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).join(ends, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))


def rotating_weights(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``source, weight``: the sources in order of code points, null last, take the given weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (docs.select("source").distinct()
            .withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), place % len(weights) + 1)))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents under ``root``, with source weights 1, 2, 3 in turn and the whole corpus as the budget."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix_sources(docs, rotating_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")
