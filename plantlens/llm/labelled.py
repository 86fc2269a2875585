"""Labelled texts for fitting classifiers, and the split that keeps some of them unseen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for measuring: a third of all, by the CRC-32 of its id. Never null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[str, int]]:
    """At most ``most`` labelled whole texts that are not held out, picked by a hash of their id.

    The ids are picked from the narrow label table first, so only the picked texts are read out of ``docs``.
    """
    picked = (labels.where(~held_out() & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("_label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(picked, "doc_id")
            .dropDuplicates(["doc_id"]).select("doc_id", "text", "_label").collect())
    return [(r["text"], r["_label"]) for r in sorted(rows, key=lambda r: r["doc_id"])]
