"""Remove passages that occur more than once in the corpus, found by hashing every fixed-length window of words."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.tokens import find_words, text_blocks, window_hashes

WINDOW_WORDS = 35

#: Texts whose windows travel together, and window hashes that are counted together in one group.
BLOCK_BYTES = 4 << 20
GROUP_WINDOWS = 1 << 20

_PACKED = "bucket long, block long, part string, hashes binary, repeated binary"


def _bucket_type(bucket_bits: int) -> np.dtype:
    """The narrowest type for bucket numbers and one value more."""
    return np.min_scalar_type(1 << bucket_bits)


def _pack_windows(width: int, bucket_bits: int):
    """Cut each block of texts into windows and deal their hashes to buckets by the leading bits.

    A bucket gets each hash of a block once: those met once in the block in text
    order, those met several times (already known to repeat) apart.  An index row
    per block remembers which bucket each window went to.
    """
    known = 1 << bucket_bits
    number = _bucket_type(bucket_bits)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            keys = np.stack([batch.column("k1").to_numpy(), batch.column("k2").to_numpy()], axis=1)
            for at, to, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                words = find_words(data, offsets)
                each = [window_hashes(words.hash[a:b], width) for a, b in zip(words.first[:-1], words.first[1:])]
                counts = np.array([len(w) for w in each], dtype=np.int64)
                hashes = np.concatenate(each)
                if not len(hashes):
                    continue
                block = next(blocks)
                distinct, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
                bucket = (hashes >> np.uint64(64 - bucket_bits)).astype(number)
                bucket[times[place] > 1] = known
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(known + 1))
                once, several = hashes[order], distinct[times > 1]
                several_ends = np.searchsorted(several >> np.uint64(64 - bucket_bits), np.arange(known + 1))
                rows = [(-1, block, "index", bucket.tobytes(), np.column_stack([keys[at:to], counts]).tobytes())]
                rows += [(b, block, "windows", once[ends[b]:ends[b + 1]].tobytes(), several[several_ends[b]:several_ends[b + 1]].tobytes())
                         for b in np.flatnonzero((np.diff(ends) > 0) | (np.diff(several_ends) > 0)).tolist()]
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["bucket", "block", "part", "hashes", "repeated"]),
                                                 preserve_index=False)
    return pack


def _mark_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """For one bucket: which of each block's hashes occur again, in the same or another block."""
    if rows["part"].iat[0] == "index":
        return rows
    once = [np.frombuffer(x, dtype=np.uint64) for x in rows["hashes"]]
    several = np.concatenate([np.frombuffer(x, dtype=np.uint64) for x in rows["repeated"]])
    together = np.concatenate(once)
    distinct, place, times = np.unique(together, return_inverse=True, return_counts=True)
    marks = ((times > 1) | np.isin(distinct, several))[place]
    ends = np.cumsum([len(x) for x in once])
    return rows.assign(hashes=b"", repeated=[np.packbits(m).tobytes() + len(m).to_bytes(8, "little")
                                             for m in np.split(marks, ends[:-1])])


def _merge_windows(width: int, bucket_bits: int):
    """For one block of texts: the word ranges that its repeated windows cover, merged, per text."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        index = rows[rows["part"] == "index"]
        out = []
        marks = [np.unpackbits(np.frombuffer(x[:-8], dtype=np.uint8), count=int.from_bytes(x[-8:], "little"))
                 for x in rows[rows["part"] == "windows"].sort_values("bucket")["repeated"]]
        bucket = np.frombuffer(index["hashes"].iat[0], dtype=_bucket_type(bucket_bits))
        texts = np.frombuffer(index["repeated"].iat[0], dtype=np.int64).reshape(-1, 3)
        repeated = np.ones(len(bucket), dtype=bool)
        order = np.argsort(bucket, kind="stable")
        marks = np.concatenate([*marks, np.zeros(0, dtype=np.uint8)]).astype(bool)
        repeated[order[:len(marks)]] = marks
        first = np.concatenate(([0], np.cumsum(texts[:, 2])))
        for (k1, k2, _), a, b in zip(texts, first[:-1], first[1:]):
            at = np.flatnonzero(repeated[a:b])
            if len(at):
                gap = np.flatnonzero(np.diff(at) > width)
                out.append((k1, k2, at[np.concatenate(([0], gap + 1))], at[np.concatenate((gap, [len(at) - 1]))] + width))
        return pd.DataFrame(out, columns=["k1", "k2", "starts", "ends"])
    return merge


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the marked word ranges out of each text."""
    for batch in batches:
        texts, words_in, removed = [], [], []
        for text, starts, ends in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(),
                                      batch.column("ends").to_pylist()):
            words = (text or "").encode().split()
            words_in.append(len(words))
            gone = 0
            for a, b in zip(reversed(starts or ()), reversed(ends or ())):
                del words[a:b]
                gone += b - a
            removed.append(gone)
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(words_in, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_words", "n_removed"])


def cut_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Documents without repeated passages: ``doc_id, text, n_words, n_removed``.

    A word goes when some window of ``width`` consecutive words covering it occurs
    again, in another document or the same one, with identical words.  Windows are
    judged on the input, so every occurrence goes.  The remaining words are joined
    by one space.

    Every window's 64-bit Rabin-Karp hash is counted.  Hashes travel in packed
    groups, each once per block of texts, so a passage found in a third of all
    documents adds one entry per block to its group; only marks and word ranges
    travel back.  Two different windows share a hash with odds of n**2 / 2**65.

    A null or short text has no windows and keeps its words.  Rows repeating an id
    and text are copies of each other.  An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word and its blank take at least two bytes, about six as a rule.
    bucket_bits = max(6, math.ceil(math.log2(max(1, size / 6 / GROUP_WINDOWS))))
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64(F.lit(1), "doc_id", "text").alias("k2"))
    marked = (keyed.select("k1", "k2", "text").mapInArrow(_pack_windows(width, bucket_bits), _PACKED)
              .withColumn("spread", F.when(F.col("bucket") < 0, F.col("block")).otherwise(F.lit(0)))
              .groupBy("bucket", "spread").applyInPandas(lambda rows: _mark_repeats(rows.drop(columns="spread")), _PACKED))
    spans = (marked.groupBy("block").applyInPandas(_merge_windows(width, bucket_bits), "k1 long, k2 long, starts array<int>, ends array<int>")
             .dropDuplicates(["k1", "k2"]))
    return keyed.join(spans, ["k1", "k2"], "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        _cut_words, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of what stays, for every document under ``root``."""
    cut = cut_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
