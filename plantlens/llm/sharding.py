"""Deal documents to shards by jump consistent hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.shared import running_total, shuffled_position, store

SHARDS = 16


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key.

    A key jumps forward over shard numbers by pseudo-random steps that depend on
    the key alone; its shard is the last one reached below ``shards``.  A further
    shard therefore only takes keys into itself.
    """
    state = keys.astype(np.uint64)
    at = np.full(len(keys), -1, dtype=np.int64)
    ahead = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        at[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[moving] = ((at[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return at.astype(np.int32)


def shard_of(key: str | Column, shards: int) -> Column:
    """Shard number of a key of any type; a null key has a fixed shard too."""
    @F.pandas_udf("int")
    def place(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in keys:
            yield pd.Series(jump(batch.to_numpy(), shards))

    return place(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place of every document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    The ``doc_id`` and the number of shards alone decide the shard (law ``key``);
    ``grown_shard`` is the shard with one more of them.  ``slot`` numbers a shard's
    documents from 0 without gaps, in a shuffled order.  ``size`` is the text's
    length in bytes plus 1.  A null text counts as empty; rows repeating an id
    share its shard and get slots of their own; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    placed = store(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of("doc_id", shards).alias("shard"), shard_of("doc_id", shards + 1).alias("grown_shard"),
        shuffled_position("doc_id").alias("position")), "shards")
    numbered = running_total(placed, "shard", "position", "doc_id", F.lit(1), max(1, math.isqrt(placed.count())))
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                           (F.col("running") - 1).cast("long").alias("slot"), "grown_shard")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` dealt to 16 shards."""
    return assign_shards(spark.read.parquet(f"{root}/documents.parquet"))
