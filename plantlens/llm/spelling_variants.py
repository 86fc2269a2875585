"""Group spelling variants of words: partition-and-enumerate signatures of their letters find words one edit apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.shared import store
from plantlens.llm.tokens import find_words, mix, text_blocks

#: Words count from this many code points and occurrences on.
MIN_CHARS = 5
MIN_COUNT = 3

#: A word is a variant of a near word that occurs at least this many times as often.
COMMONER = 2

#: Letters are dealt to so many parts. One edit changes at most two letters of a word, so all parts but two stay equal.
PARTS = 6

_BLANK = ord(" ")


def _letters_only(data: np.ndarray) -> np.ndarray:
    """The bytes with everything but A to Z, a to z and the letters U+00C0 to U+00FF turned into blanks."""
    ascii_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    accented = np.zeros(len(data), dtype=bool)
    lead = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80))
    accented[lead] = accented[lead + 1] = True
    return np.where(ascii_letter | accented, data, _BLANK).astype(np.uint8)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text"), 4 << 20):
            words = find_words(_letters_only(data), offsets, fold_case=True)
            _, first, times = np.unique(words.hash, return_index=True, return_counts=True)
            raw = words.data.tobytes()
            found = [raw[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(times.astype(np.int64))], names=["word", "n"])


def letter_signatures(words: pa.Array, parts: int, ends: int) -> np.ndarray:
    """Keys of each word: one for every choice of two parts to leave out, once with its first and once with its last letters.

    A word is the multiset of its letters, a part the sum of its letters' hashes.
    """
    text = "".join(words.to_pylist())
    letter = mix(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1))
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    last = np.cumsum(length)
    held = np.zeros((len(length), parts), dtype=np.uint64)
    np.add.at(held, (np.repeat(np.arange(len(length)), length), letter % np.uint64(parts)), letter)
    whole = held.sum(axis=1)
    order = np.arange(1, ends + 1, dtype=np.uint64)
    first_letters = (letter[(last - length)[:, None] + np.arange(ends)] * order).sum(axis=1)
    last_letters = (letter[last[:, None] - 1 - np.arange(ends)] * order).sum(axis=1)
    keys = []
    for i, (p, q) in enumerate(combinations(range(parts), 2)):
        rest = mix(whole - held[:, p] - held[:, q] + np.uint64(i))
        keys += [mix(rest ^ first_letters), mix(rest ^ ~last_letters)]
    return np.stack(keys, axis=1).view(np.int64)


def near_words(words: DataFrame, min_chars: int = MIN_CHARS, parts: int = PARTS) -> DataFrame:
    """Pairs ``a, b`` (``a < b``) of distinct words that differ by one inserted, deleted or replaced code point.

    ``words`` holds distinct words of at least ``min_chars`` (three or more) code points.
    """
    ends = (min_chars - 1) // 2  # one edit cannot touch both the first and the last so many letters

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = letter_signatures(batch.column("word"), parts, ends)
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                                             names=["word", "signatures"])

    signed = store(words.select("word").mapInArrow(sign, "word string, signatures array<long>"), "signatures")
    signed = signed.select("word", F.explode("signatures").alias("signature"))
    one, two = signed.withColumnRenamed("word", "a"), signed.withColumnRenamed("word", "b")
    close = F.expr("a < b AND abs(char_length(a) - char_length(b)) <= 1 AND levenshtein(a, b, 1) = 1")
    return one.join(two, "signature").where(close).select("a", "b").distinct()


def group_spellings(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, parts: int = PARTS) -> DataFrame:
    """Every word with its commoner spelling: ``word, form, root, n, n_near, form_n``.

    Words are runs of the letters A to Z and U+00C0 to U+00FF in ``text``, with A to
    Z lower-cased, of at least ``min_chars`` letters and ``min_count`` occurrences
    (``n``).  Words are near if one inserted, deleted or replaced letter parts them;
    ``n_near`` counts them.  ``form`` is the near word with most occurrences (the
    first in code-point order among equals), if it is at least twice as common.
    ``root`` is where following the forms ends, the word itself if it has none.

    1. The letters of a word are dealt to parts.  One edit changes at most two
       letters, so two near words agree in all parts but two, and in their first or
       their last letters: they share a signature.
    2. Words with a common signature are joined and compared in full.
    3. Counts at least double along a chain of forms, so few joins reach all roots.

    A null text has no words; repeated rows count each time.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    words = docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = store(words.where((F.col("n") >= min_count) & (F.char_length("word") >= min_chars)), "words")
    pairs = store(near_words(words, min_chars, parts), "near")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = (both.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b").groupBy(F.col("a").alias("word"))
               .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("minus"), "b")).alias("top")))
    common = -F.col("top.minus") >= COMMONER * F.col("n")
    known = store(words.join(nearest, "word", "left")
                  .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                          F.when(common, F.col("top.b")).alias("form"), F.when(common, -F.col("top.minus")).alias("form_n")), "forms")

    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the length of the chains that are followed.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
