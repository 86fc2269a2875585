"""Score text quality with supervised subword embeddings.

Every word and every short byte sequence inside a word has a learned vector,
found by hashing.  A document is the average of its vectors, and a softmax over
it gives the probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from plantlens.llm.labelled import held_out, training_texts
from plantlens.llm.tokens import blank_bytes, find_words, text_blocks

BUCKETS = 1 << 18
DIMENSIONS = 8
NGRAMS = (3,)

#: The model is fitted on at most this many labelled documents, which bounds what the driver holds.
TRAINING_DOCUMENTS = 6000
EPOCHS = 6

#: Texts are turned into features in small blocks while fitting, since the driver has less memory to spare than a task.
FITTING_BLOCK_BYTES = 1 << 16


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, hash bucket)`` of every feature in a block of texts.

    Features are whole words, byte sequences that do not run past a word's
    edges, and a marker for each word that repeats the one before it.
    """
    words = find_words(data, offsets)
    of_word = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    same = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (of_word[1:] == of_word[:-1]))
    texts, found = [of_word, of_word[same]], [words.hash % np.uint64(BUCKETS - 1), np.full(len(same), BUCKETS - 1)]
    of_byte = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    blank = blank_bytes(data)
    wide = np.where(blank, np.uint8(32), data).astype(np.uint64)
    for n in NGRAMS:
        count = len(data) - n + 1
        if count <= 0:
            continue
        value = np.full(count, n, dtype=np.uint64)
        inside = of_byte[:count] == of_byte[n - 1:]
        for i in range(n):
            value = (value << np.uint64(8)) | wide[i:i + count]
            if 0 < i < n - 1:
                inside &= ~blank[i:i + count]
        texts.append(of_byte[:count][inside])
        found.append((value[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(BUCKETS - 1))
    return np.concatenate(texts), np.concatenate(found).astype(np.int64)


@dataclass
class QualityModel:
    """Fitted vectors folded into one number per feature: averaging and the softmax's difference are linear."""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality for each text of a block; without features the bias alone decides."""
        texts, found = features(data, offsets)
        count = np.bincount(texts, minlength=len(offsets) - 1)
        total = np.bincount(texts, weights=self.weights[found], minlength=len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def fit_quality(texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = 4.0, seed: int = 0) -> QualityModel:
    """Fit vectors and softmax by stochastic gradient descent, one document at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    bags = []
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string()), FITTING_BLOCK_BYTES):
        owner, found = features(data, offsets)
        found = found[np.argsort(owner, kind="stable")]
        for part in np.split(found, np.cumsum(np.bincount(owner, minlength=len(offsets) - 1))[:-1]):
            ids, times = np.unique(part, return_counts=True)
            bags.append((ids.astype(np.int32), (times / max(1, len(part))).astype(np.float32)))
    steps = epochs * len(bags)
    for step, i in enumerate(np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)]) if bags else []):
        ids, share = bags[i]
        now = rate * (1 - step / steps)
        average = share @ vectors[ids]
        raised = np.exp(average @ output + bias - (average @ output + bias).max())
        error = raised / raised.sum()
        error[labels[i]] -= 1
        back = output @ error
        output -= now * 0.1 * np.outer(average, error)
        bias -= now * 0.01 * error
        vectors[ids] -= now * share[:, None] * back
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score_texts(docs: DataFrame, model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and the model's ``score`` of each whole text; a null text is scored as an empty one."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(data, offsets) for _, _, data, offsets in text_blocks(batch.column(len(keep)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(np.concatenate([*scores, np.zeros(0)]))],
                                             names=[*keep, "score"])

    columns = docs.select(*keep, F.col("text").alias("_text"))
    return columns.mapInArrow(scored, StructType([*columns.schema.fields[:len(keep)], StructField("score", DoubleType())]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """A model of ``labels.quality``, fitted without the held-out documents."""
    sample = training_texts(docs, labels, "quality", most)
    return fit_quality([t for t, _ in sample], [y for _, y in sample])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    ``score`` is the probability of label 1, ``predicted`` is 1 from 0.5 on.  Empty
    and null texts get the score of a text without features.  With no labels every
    score is 0.5.  Repeated rows are scored one by one; an empty table gives an
    empty result.
    """
    scores = score_texts(docs, fit_on_labels(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents under ``root``."""
    return quality_scores(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
