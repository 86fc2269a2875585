"""Remove exact copies of texts with two passes and a Bloom filter of repeated fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.shared import store

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bits of the filter. It is broadcast as one 64-bit word per row, so this bounds its size (131,072 rows).
FILTER_BITS = 1 << 23


def fold_ascii(text: Column) -> Column:
    """The text with A to Z lower-cased and every other character unchanged.

    For texts that are ASCII throughout, ``lower`` does the same and is faster.
    """
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))


def group_copies(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Copies of each text: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A to Z.  Of equal
    texts the row with the largest ``doc_id`` stays.

    The first pass sets two bits per fingerprint and notes the bits set more than
    once.  Only rows whose two bits are both noted can have a copy; they alone are
    shuffled by fingerprint and grouped, all others pass straight through.  False
    alarms never change the result, but cost shuffling: the filter's size is fixed,
    so from some 5 million texts on about half of those without a copy are shuffled too.

    A null text counts as empty.  Rows repeating an id are one document and share
    its verdict.  An empty table gives an empty result.
    """
    prints = store(docs.select("doc_id", F.sha2(fold_ascii(F.coalesce("text", F.lit(""))), 256).alias("text_sha256")), "prints")
    bits = [F.pmod(F.xxhash64(F.lit(i), "text_sha256"), F.lit(filter_bits)) for i in range(2)]
    marked = lambda bit: F.expr(f"shiftleft(1L, cast({bit} % 64 AS int))")
    words = (prints.select(F.explode(F.array(*bits)).alias("bit")).groupBy("bit").count().where("count > 1")
             .groupBy(F.expr("bit div 64").alias("word")).agg(F.bit_or(marked("bit")).alias("marks")))
    words = store(words, "filter")
    tested = prints.select("*", bits[0].alias("_a"), bits[1].alias("_b"))
    for bit in ("_a", "_b"):
        table = F.broadcast(words.select(F.col("word").alias(f"{bit}_word"), F.col("marks").alias(f"{bit}_marks")))
        tested = tested.join(table, F.expr(f"{bit} div 64") == F.col(f"{bit}_word"), "left")
    maybe = F.coalesce((F.col("_a_marks").bitwiseAND(marked("_a")) != 0) & (F.col("_b_marks").bitwiseAND(marked("_b")) != 0),
                       F.lit(False))
    tested = tested.select("doc_id", "text_sha256", maybe.alias("maybe"))

    suspects = tested.where("maybe").drop("maybe")
    groups = suspects.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    alone = tested.where("NOT maybe").select("doc_id", "text_sha256", F.col("doc_id").alias("keep_id"),
                                             F.lit(1).cast("long").alias("group_size"))
    return (suspects.join(groups, "text_sha256").unionByName(alone)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of exact copies among all documents under ``root``."""
    return group_copies(spark.read.parquet(f"{root}/documents.parquet"))
