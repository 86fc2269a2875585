"""Mine collocations: phrases whose words follow each other far more often than their parts would by chance.

Counts are kept as stripes: every phrase keys a counter of the words that follow it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.llm.shared import key_filter, may_hold, store
from plantlens.llm.tokens import Words, find_words, mix, text_blocks, window_hashes

#: Phrases count from so many occurrences, and have at most so many words.
MIN_COUNT = 100
MOST_WORDS = 5

#: Phrases reported for each language.
TOP = 2000

#: No phrase runs across these bytes: full stop, comma, semicolon, colon, exclamation and question mark, line breaks.
BREAKS = b".,;:!?\n\x0b\x0c\r"

#: Short phrases are counted by hash in blocks of so many bytes.
BLOCK_BYTES = 2 << 20

#: Phrases of up to so many words are counted by hash first.
SHORT = 3

#: A task sums its counts until it holds so many different ones.
HELD = 1 << 18

#: Once all cores are busy, a task takes the texts of so many input splits.
SPLITS = 8

ENTRY = ["lang", "prefix", "word", "n"]

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(BREAKS)] = True
_PARTED = np.arange(256, dtype=np.uint8)
_PARTED[_BREAK] = ord(" ")


def _lang_keys(langs: list[str]) -> np.ndarray:
    return mix(np.array([zlib.crc32(lang.encode()) for lang in langs], dtype=np.uint64) + np.uint64(1))


def _keyed_words(data: np.ndarray, offsets: np.ndarray, langs: list[str]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-case words of a block with, for each, the text it is in, the piece it is in and a hash of language and word."""
    words = find_words(_PARTED[data], offsets, fold_case=True)
    text = np.repeat(np.arange(len(langs)), np.diff(words.first))
    piece = text + np.concatenate(([0], np.cumsum(_BREAK[data])))[words.start]
    return words, text, piece, mix(words.hash ^ _lang_keys(langs)[text])


def _join_words(words: Words, first: np.ndarray, count: int) -> pa.Array:
    """The ``count`` words from each word in ``first`` on, joined by one space."""
    if not count:
        return pa.array([""] * len(first), pa.string())
    at = (first[:, None] + np.arange(count)).ravel()
    length = words.end[at] - words.start[at] + 1
    length[count - 1::count] -= 1
    ends = np.cumsum(length)
    data = words.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start[at] - ends + length, length)]
    data[np.delete(ends, np.s_[count - 1::count]) - 1] = ord(" ")
    offsets = np.concatenate(([0], ends[count - 1::count])).astype(np.int32)
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))


def _phrases(keys: np.ndarray, piece: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``size`` words in a row, and which of these phrases lie within one piece."""
    hashes = window_hashes(keys, size) if size > 1 else keys
    return hashes, piece[size - 1:] == piece[:len(hashes)]


def _count_short(sizes: range):
    """Upper halves of the hashes of all short phrases, with how often a block of texts holds each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for at, to, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                _, _, piece, keys = _keyed_words(data, offsets, langs[at:to])
                for size in sizes:
                    hashes, whole = _phrases(keys, piece, size)
                    half, times = np.unique((hashes[whole] >> np.uint64(32)).astype(np.uint32), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(half.view(np.int32)), pa.array(times.astype(np.int32))], names=["half", "n"])
    return count


def _filter_keys(hashes: np.ndarray) -> np.ndarray:
    """The upper halves of hashes, spread over the bits that a key filter reads."""
    half = hashes >> np.uint64(32)
    return half | (half >> np.uint64(6)) << np.uint64(32)


def _frequent_short(docs: DataFrame, min_count: int, most_words: int) -> np.ndarray:
    """A filter of the phrases of up to ``SHORT`` words that may occur ``min_count`` times."""
    counts = docs.mapInArrow(_count_short(range(1, min(SHORT, most_words) + 1)), "half int, n int")
    # Most phrases occur once in a task: summing them there again, before the shuffle, would cost more than it saves.
    counted = counts.repartition("half").groupBy("half").agg(F.sum("n").alias("n"))
    half = F.col("half").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return key_filter(counted.where(F.col("n") >= min_count).select(half.bitwiseOR(F.shiftleft(F.shiftright(half, 6), 32)).alias("key")))


def _sum_entries(tables: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(ENTRY[:3], use_threads=False).aggregate([("n", "sum")])
    return summed.select([*ENTRY[:3], "n_sum"]).rename_columns(ENTRY)


def _as_stripes(entries: pa.Table) -> Iterator[pa.RecordBatch]:
    stripes = entries.group_by(["lang", "prefix"], use_threads=False).aggregate([("word", "list"), ("n", "list")])
    yield from stripes.select(["lang", "prefix", "word_list", "n_list"]).rename_columns(["lang", "prefix", "words", "times"]).to_batches()


def _stripes(most_words: int, frequent: np.ndarray):
    """For every phrase that may be frequent: the words that follow it, and how often each does.

    A single word follows the empty phrase.  A longer phrase can only be frequent if
    all short phrases in it are.  The number of all words comes without a phrase.
    """
    def entries(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        langs = batch.column("lang").to_pylist()
        for at, to, data, offsets in text_blocks(batch.column("text")):
            words, text, piece, keys = _keyed_words(data, offsets, langs[at:to])
            if not len(keys):
                continue
            yield pa.table([pa.array(langs[at:to], pa.string()), pa.nulls(to - at, pa.string()), pa.array([""] * (to - at), pa.string()),
                            pa.array(np.diff(words.first), pa.int64())], names=ENTRY)
            for size in range(1, most_words + 1):
                hashes, whole = _phrases(keys, piece, size)
                likely = whole if size == 1 else likely[:-1] & likely[1:] & whole
                if size <= SHORT:
                    likely &= may_hold(frequent, _filter_keys(hashes))
                start = np.flatnonzero(likely)
                if not len(start):
                    break
                _, place, times = np.unique(hashes[start], return_index=True, return_counts=True)
                first = start[place]
                yield pa.table([pa.array(langs[at:to], pa.string()).take(pa.array(text[first])), _join_words(words, first, size - 1),
                                _join_words(words, first + size - 1, 1), pa.array(times.astype(np.int64))], names=ENTRY)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh = [], 0
        for batch in batches:
            for table in entries(batch):
                held.append(table)
                fresh += len(table)
                if fresh > HELD:
                    held = [_sum_entries(held)]
                    fresh = 0
                    if len(held[0]) > HELD:
                        yield from _as_stripes(held.pop())
        if held:
            yield from _as_stripes(_sum_entries(held))
    return count


def _sent_stripes(docs: DataFrame, min_count: int, most_words: int) -> DataFrame:
    """The stripes of all texts, summed within each task.

    Every task sends every frequent phrase it meets.  With a task for each input split, a
    larger corpus would multiply more frequent phrases by more tasks, so a task takes several
    splits.  It streams their texts and holds a bounded number of counts.
    """
    frequent = _frequent_short(docs, min_count, most_words)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions() // SPLITS)
    return docs.coalesce(tasks).mapInArrow(_stripes(most_words, frequent), "lang string, prefix string, words array<string>, times array<long>")


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """Phrases worth keeping as units: ``lang, phrase, a, l, r, n, score``.

    Texts are lower-cased (A to Z), cut into pieces at punctuation and line breaks
    and into words at blanks.  A phrase of 2 to ``most_words`` words counts if it
    occurs ``a >= min_count`` times in its language.  Cut in two, its parts occur
    ``l`` and ``r`` times among ``n`` words; ``score`` is the whole part of
    ``1000 * a * n / (l * r)`` for the cut where that is least (the first such cut).
    A phrase found only inside one longer phrase is left out.

    Stripes are summed before they leave a task, so a frequent phrase costs one entry
    per task, and tasks are few.  A first pass counts all phrases of up to three words by
    half a hash; only phrases all of whose short parts may be frequent get stripes.  Their
    counts are taken from the words themselves, so a false alarm changes nothing.

    A null text has no words; a null language counts as ``und``.  Repeated rows
    count each time.  Other columns are ignored.  An empty table gives an empty result.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    stripes = _sent_stripes(docs, min_count, most_words)
    counted = (stripes.select("lang", "prefix", F.explode(F.arrays_zip("words", "times")).alias("entry"))
               .groupBy("lang", "prefix", F.col("entry.words").alias("word")).agg(F.sum("entry.times").alias("f")))
    counted = store(counted.where(F.col("prefix").isNull() | (F.col("f") >= min_count)), "phrases")
    totals = counted.where("prefix IS NULL").select("lang", F.col("f").alias("n"))
    phrases = (counted.where("prefix IS NOT NULL").select("lang", F.concat_ws(" ", F.nullif("prefix", F.lit("")), "word").alias("phrase"), "f")
               .withColumn("size", F.size(F.split("phrase", " "))))

    head = lambda words: F.expr(f"substring_index(phrase, ' ', {words})")
    tail = lambda first: F.expr(f"substr(phrase, char_length({first}) + 2)")
    longer = phrases.where("size > 2").select("lang", "f", head("size - 1").alias("without_last"), head("1").alias("first"), "phrase")
    inside = (longer.select("lang", "f", F.explode(F.array("without_last", tail("first"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("longest")))
    cuts = (phrases.where("size > 1").join(inside, ["lang", "phrase"], "left").where("longest IS NULL OR longest < f")
            .select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .withColumn("left", head("k")).withColumn("right", tail("left")))
    parts = phrases.where(F.col("size") < most_words)
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
            .join(totals, "lang"))
    exact = F.expr("(1000 * cast(a AS decimal(38, 0)) * n) div (cast(l AS decimal(38, 0)) * r)")
    least = F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")
    return (cuts.groupBy("lang", "phrase", "a", "n").agg(least)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best-scored phrases of each language among all documents under ``root``, ranked."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = mine_collocations(spark.read.parquet(f"{root}/documents.parquet")).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= TOP).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
