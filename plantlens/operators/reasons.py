"""Mapping typed scrap reasons to the canonical reason codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.functions.text import canonical_reason_text

UNKNOWN_CAUSE = "UNKNOWN"
UNSPECIFIED_CAUSE = "UNSPECIFIED"


def reason_map(texts: DataFrame, scrap_reasons: DataFrame) -> DataFrame:
    """Map each distinct ``scrap_reason`` text to ``code``, ``category`` and ``counts_as_rework``.

    The text is NFKC-folded, stripped of white space and hyphens and
    upper-cased; ``code`` is that canonical text when it is a listed reason
    code and ``UNKNOWN`` otherwise.  The Python fold runs only on distinct
    texts, a small set, and the map joins back to the facts on the raw text
    (the planner broadcasts it when its measured size is small).
    """
    distinct = texts.select("scrap_reason").where(F.col("scrap_reason").isNotNull()).distinct()
    canon = distinct.withColumn("_canonical", canonical_reason_text("scrap_reason"))
    codes = scrap_reasons.select(F.col("reason_code").alias("_canonical"), "category", "counts_as_rework")
    return (canon.join(codes, "_canonical", "left")
            .select("scrap_reason",
                    F.when(F.col("category").isNotNull(), F.col("_canonical"))
                     .otherwise(F.lit(UNKNOWN_CAUSE)).alias("code"),
                    "category", "counts_as_rework"))


def with_cause(facts: DataFrame, scrap_reasons: DataFrame) -> DataFrame:
    """Add ``cause`` (canonical code, ``UNKNOWN`` or ``UNSPECIFIED`` for NULL), ``category`` and ``counts_as_rework``."""
    mapping = reason_map(facts, scrap_reasons)
    return (facts.join(mapping, "scrap_reason", "left")
            .withColumn("cause", F.coalesce(F.col("code"), F.lit(UNSPECIFIED_CAUSE)))
            .drop("code"))
