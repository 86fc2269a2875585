"""Find benchmark texts inside training documents with spaced seeds, which see past substituted words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from plantlens.llm.shared import drop_keys, store
from plantlens.llm.tokens import Words, find_words, mix, text_blocks

#: Words that each seed compares (1) and ignores (0). Differently spaced seeds rarely fail together.
SEEDS = ("11011001", "101100011", "1110101")

#: Share of words that must match within an overlap.
LEAST_MATCH = 0.8

#: An overlap counts from so many matching words, or from ``LEAST_MATCH`` of a benchmark text with fewer.
LEAST_WORDS = 13

#: Parts of a benchmark text moved against each other by up to so many words, put in or left out, are one overlap.
MOST_SHIFT = 10

#: Benchmark texts of up to so many words get seeds for every choice of replaced words.
SHORT_TEXT = 10

#: Benchmark texts with fewer words are not looked for: they stand in clean documents by chance.
LEAST_ITEM_WORDS = 5

#: Benchmark texts are looked up in blocks, closed once they hold this many words (or 8 bytes for each), which bounds what a task holds.
BLOCK_WORDS = 1 << 21

#: A word as a regular expression: anything but ASCII characters other than letters and digits.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

FILTER_BITS = 22


def _words(column: pa.Array) -> Iterator[Words]:
    for _, _, data, offsets in text_blocks(column):
        yield find_words(data, offsets, punctuation=False)


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """Hash of the compared words at every position where the whole seed fits."""
    count = len(words) - len(seed) + 1
    total = np.zeros(max(0, count), dtype=np.uint64)
    for i, used in enumerate(seed):
        if used == "1" and count > 0:
            total += words[i:i + count] * mix(np.array([i + 1], dtype=np.uint64))
    return total


def words_needed(length: int, least_match: float) -> int:
    """How many words of a text of ``length`` words must match."""
    return max(1, min(LEAST_WORDS, int(np.ceil(length * least_match - 1e-9))))


def seeds_for(length: int, least_match: float = LEAST_MATCH) -> set[str]:
    """The seeds for a text of so many words.

    In a short text few seeds fit between replaced words, so it has one for every
    choice of words that may be replaced, and a run that fits on either side of a
    word put in.
    """
    seeds = {s for s in SEEDS if len(s) <= length}
    if length <= SHORT_TEXT:
        for replaced in combinations(range(length), length - words_needed(length, least_match)):
            seeds.add("".join("0" if i in replaced else "1" for i in range(length)).strip("0"))
    if 6 <= length < 2 * max(map(len, SEEDS)):
        seeds.add("1" * min(4, length // 2))
    return seeds


def best_overlap(same: np.ndarray, least_match: float) -> tuple[int, int]:
    """The range with the most matching words among those where at least ``least_match`` of the words match."""
    score = np.concatenate(([0.0], np.cumsum(same - least_match)))
    lowest = np.minimum.accumulate(score)
    begin = np.minimum(np.searchsorted(-lowest, -(score + 1e-6)), np.arange(len(score)))
    count = np.concatenate(([0], np.cumsum(same)))
    end = int((count - count[begin]).argmax())
    return int(begin[end]), end


@dataclass
class BenchmarkIndex:
    """Word hashes of some benchmark texts and, per seed, the sorted hashes with their text and position."""

    ids: list
    texts: list[np.ndarray]
    seeds: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @staticmethod
    def build(ids: list, texts: list[str], least_match: float = LEAST_MATCH) -> BenchmarkIndex:
        hashes = [w.hash[a:b] for w in _words(pa.array(texts, pa.string())) for a, b in zip(w.first[:-1], w.first[1:])]
        parts: dict[str, list] = {}
        for item, words in enumerate(hashes):
            for seed in seeds_for(len(words), least_match) if len(words) else ():
                found = seed_hashes(words, seed)
                parts.setdefault(seed, []).append((found, np.full(len(found), item), np.arange(len(found))))
        seeds = {}
        for seed, found in parts.items():
            keys, items, places = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(keys, kind="stable")
            known = np.zeros(1 << FILTER_BITS, dtype=bool)
            known[keys >> np.uint64(64 - FILTER_BITS)] = True
            seeds[seed] = keys[order], items[order], places[order], known
        return BenchmarkIndex(ids, hashes, seeds)

    def search(self, words: Words, least_match: float) -> Iterator[tuple[int, int, int, float]]:
        """``(text number, benchmark number, first matching word, share of matching words)`` of each leak in a block."""
        alignments = [np.zeros((0, 3), dtype=np.int64)]
        for seed, (keys, items, places, known) in self.seeds.items():
            found = seed_hashes(words.hash, seed)
            at = np.flatnonzero(known[found >> np.uint64(64 - FILTER_BITS)])
            text = np.searchsorted(words.first, at, side="right") - 1
            inside = at + len(seed) <= words.first[text + 1]
            at, text = at[inside], text[inside]
            low, high = np.searchsorted(keys, found[at], "left"), np.searchsorted(keys, found[at], "right")
            times = high - low
            entry = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            # Hits that agree on where the benchmark text would begin are one alignment.
            alignments.append(np.unique(np.stack([np.repeat(text, times), items[entry], np.repeat(at, times) - places[entry]], axis=1), axis=0))
        found = np.unique(np.concatenate(alignments), axis=0)
        apart = (found[1:, :2] != found[:-1, :2]).any(axis=1) | (np.diff(found[:, 2]) > MOST_SHIFT)
        for group in np.split(found, np.flatnonzero(apart) + 1) if len(found) else ():
            text, item = (int(x) for x in group[0, :2])
            first, last = int(words.first[text]), int(words.first[text + 1])
            at = self._matches(words.hash[first:last], item, (group[:, 2] - first).tolist())
            needed = words_needed(len(at), least_match)
            if (at >= 0).sum() >= needed:
                begin, end = best_overlap(at >= 0, least_match)
                matched = np.unique(at[begin:end][at[begin:end] >= 0])
                if len(matched) >= needed:
                    yield text, item, int(matched[0]), len(matched) / len(at)

    def _matches(self, words: np.ndarray, item: int, starts: list[int]) -> np.ndarray:
        """For each word of the benchmark text, the equal word of the document when laid over it at ``starts``, or -1."""
        wanted = self.texts[item]
        laid = []
        for start in starts:
            begin, end = max(start, 0), min(start + len(wanted), len(words))
            same = np.zeros(len(wanted), dtype=bool)
            same[begin - start:end - start] = words[begin:end] == wanted[begin - start:end - start]
            laid.append((int(same.sum()), start, same))
        laid.sort(key=lambda x: -x[0])
        at = np.where(laid[0][2], np.arange(len(wanted)) + laid[0][1], -1)
        for _, start, same in laid[1:]:
            # Beside the best place only runs of three words count, as single common words match anywhere.
            run = np.convolve(same, np.ones(3, dtype=int))[2:] == 3
            run = run | np.append(False, run[:-1]) | np.append([False, False], run[:-2])[:len(run)]
            at = np.where((at < 0) & run, np.arange(len(wanted)) + start, at)
        return at


def _benchmark_words() -> Column:
    return F.regexp_count(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD))


def skipped_items(benchmark: DataFrame) -> DataFrame:
    """The benchmark's rows that are too short to be looked for."""
    return benchmark.where(_benchmark_words() < LEAST_ITEM_WORDS)


def _blocks(benchmark: DataFrame, block_words: int, least_match: float) -> Iterator[BenchmarkIndex]:
    """The benchmark's texts in bounded pieces, read one partition at a time."""
    ids, texts, words = [], [], 0
    lowered = benchmark.where(_benchmark_words() >= LEAST_ITEM_WORDS).select("item_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    size = F.greatest(F.regexp_count("text", F.lit(WORD)), F.ceil(F.octet_length("text") / 8))
    for row in lowered.withColumn("size", size).toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        words += row["size"]
        if words >= block_words:
            yield BenchmarkIndex.build(ids, texts, least_match)
            ids, texts, words = [], [], 0
    if ids:
        yield BenchmarkIndex.build(ids, texts, least_match)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_match: float = LEAST_MATCH, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark texts found in documents: ``doc_id, item_id, first_word, matched``.

    Texts are compared as lower-case words without ASCII punctuation.  Seed hashes of
    the benchmark are looked up at every word of every document.  Around each hit the
    benchmark text is laid over the document to find the part that both share, in
    which at least ``least_match`` of the words match.  Parts moved against each other
    by a few words put in or left out are added up.  It is a leak from
    ``LEAST_WORDS`` matching words, or from ``least_match`` of a shorter text.

    ``first_word`` is the first matching word's place in the document, ``matched`` the
    share of the benchmark text's words found.  One row per document and benchmark
    text, for the best match; clean documents have no row.

    The benchmark is the query set: it goes to the tasks in blocks that are closed at
    ``block_words`` words, with one pass over the documents for each.

    Benchmark texts of fewer than ``LEAST_ITEM_WORDS`` words are left out;
    ``skipped_items`` lists them.  Null texts count as empty.  Rows
    repeating a ``doc_id`` are one document.  Empty tables give an empty result.
    """
    id_type, item_type = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = f"doc_id {id_type.simpleString()}, item_id {item_type.simpleString()}, first_word long, matched double"

    def scan(index: BenchmarkIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, found = 0, []
                for words in _words(batch.column("text")):
                    found += [(rows + t, index.ids[i], at, share) for t, i, at, share in index.search(words, least_match)]
                    rows += len(words.first) - 1
                taken, items, starts, shares = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(taken, pa.int64())), pa.array(items, item),
                     pa.array(starts, pa.int64()), pa.array(shares, pa.float64())],
                    names=["doc_id", "item_id", "first_word", "matched"])
        item = to_arrow_type(item_type)
        return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(search, schema)

    found = [store(scan(index), "leaks") for index in _blocks(benchmark, block_words, least_match)]
    everything = reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
    best = everything.groupBy("doc_id", "item_id").agg(F.max(F.struct("matched", (-F.col("first_word")).alias("minus"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.minus")).alias("first_word"), F.col("best.matched").alias("matched"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark text was found; each is judged by its own text, whatever its ``doc_id``."""
    whole = F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in docs.columns]).alias("row")
    rows = docs.select(F.xxhash64("text").alias("key"), whole)
    leaked = find_leaks(rows.select(F.col("key").alias("doc_id"), "row.text"), benchmark)
    return drop_keys(rows, store(leaked.select(F.col("doc_id").alias("key")), "leaked")).select("row.*")


def leaked_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark texts found in any document under ``root``."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
