"""Score toxicity with a small convolutional network over hashed word embeddings.

Filters of several widths slide over the word vectors of the whole text; the
strongest answer of each filter feeds a logistic output.  One strong phrase thus
decides, however long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.labelled import held_out, training_texts
from plantlens.llm.quality import score_texts
from plantlens.llm.shared import store
from plantlens.llm.tokens import find_words, text_blocks

BUCKETS = 1 << 22
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6

#: The network is fitted on at most this many labelled documents, which bounds what the driver holds.
TRAINING_DOCUMENTS = 10000
EPOCHS = 2
MOST_REPEATS = 4
LEAST_DOCUMENTS = 8

#: Score from which a text counts as toxic where a language has no threshold of its own.
TOXIC_FROM = 0.7


def word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each text and the hash bucket of every word, without ASCII punctuation and upper case."""
    words = find_words(data, offsets, fold_case=True, punctuation=False)
    return words.first, (words.hash % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """``tables[k][j]`` holds what a word in place ``j`` adds to the filters of width ``k``.

    ``places`` gives the table row of each hash bucket; row 0 stands for all words that were too rare to learn.
    """

    places: np.ndarray
    tables: list[list[np.ndarray]]
    biases: list[np.ndarray]
    output: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of toxicity for each text of a block; without words only the bias speaks."""
        first, ids = word_ids(data, offsets)
        ids = self.places[ids]
        total = np.full(len(first) - 1, self.bias, dtype=np.float64)
        filled = np.flatnonzero(np.diff(first))
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for k, (tables, bias) in enumerate(zip(self.tables, self.biases)):
            answers = tables[0][ids] + bias
            for j, table in enumerate(tables[1:], 1):
                # A word past the end of its text adds nothing.
                inside = (owner[j:] == owner[:-j])[:, None]
                answers[:-j] += table[ids[j:]] * inside
            if len(filled):
                strongest = np.maximum(np.maximum.reduceat(answers, first[filled], axis=0), 0)
                total[filled] += strongest @ self.output[k]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_toxicity(texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = 0.05, seed: int = 0) -> ToxicityModel:
    """Fit embeddings, filters and output by stochastic gradient descent, one document at a time.

    A word vector starts with the word's log odds between toxic and clean texts in its
    first place.  Only the words under each filter's strongest answer receive a gradient.  Word
    vectors take steps that shrink with their own past gradients, so that rare words
    learn as much as common ones; words of fewer than ``LEAST_DOCUMENTS`` texts keep a
    zero vector, or each text would be learned by a word of its own.  Toxic texts are seen ``1 / share`` times as often,
    at most ``MOST_REPEATS`` times.
    """
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.2, (k, DIMENSIONS, FILTERS)).astype(np.float32) for k in WIDTHS]
    biases = [np.zeros(FILTERS, dtype=np.float32) for _ in WIDTHS]
    output = np.abs(rng.normal(0, 0.3, (len(WIDTHS), FILTERS))).astype(np.float32)
    positive = max(1, sum(labels))
    bias = float(np.log(positive / max(1, len(labels) - positive)))
    bags = []
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        first, ids = word_ids(data, offsets)
        bags += [ids[a:b] for a, b in zip(first[:-1], first[1:])]
    held = np.zeros((2, BUCKETS), dtype=np.int32)
    for ids, label in zip(bags, labels):
        held[label, np.unique(ids)] += 1
    common = np.flatnonzero(held.sum(0) >= LEAST_DOCUMENTS)
    places = np.zeros(BUCKETS, dtype=np.int32)
    places[common] = np.arange(1, len(common) + 1)
    bags = [places[ids] for ids in bags]
    held = held[:, common]
    vectors = rng.normal(0, 0.1, (len(common) + 1, DIMENSIONS)).astype(np.float32)
    travelled = np.full(len(vectors), 1e-6, dtype=np.float32)
    odds = np.log((held[1] + 0.5) / (positive + 1)) - np.log((held[0] + 0.5) / (len(labels) - positive + 1))
    vectors[1:, 0] = np.clip(odds, -4, 4) / 4
    vectors[0] = 0
    for width, weights in zip(WIDTHS, filters):
        weights[:, 0, :] = np.abs(weights[:, 0, :]) + 1 / width
    repeats = min(MOST_REPEATS, max(1, (len(labels) - positive) // positive))
    pool = np.repeat(np.arange(len(bags)), np.where(np.array(labels, dtype=int) == 1, repeats, 1))
    steps = epochs * len(pool)
    for step, i in enumerate(np.concatenate([rng.permutation(pool) for _ in range(epochs)])):
        ids = bags[i]
        if not len(ids):
            continue
        now, seen = rate * (1 - step / steps), vectors[ids]
        peaks, total = [], bias
        for k, width in enumerate(WIDTHS):
            answers = seen @ filters[k][0] + biases[k]
            for j in range(1, min(width, len(ids))):
                answers[:-j] += seen[j:] @ filters[k][j]
            at = answers.argmax(0)
            value = np.maximum(answers[at, np.arange(FILTERS)], 0)
            peaks.append((at, value))
            total += value @ output[k]
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[i]
        bias -= now * error
        for k, (width, (at, value)) in enumerate(zip(WIDTHS, peaks)):
            back = error * output[k] * (value > 0)
            output[k] -= now * error * value
            biases[k] -= now * back
            for j in range(width):
                here = at + j < len(ids)
                words = ids[(at + j)[here]]
                step_back = (filters[k][j] * back)[:, here].T * (words > 0)[:, None]
                filters[k][j][:, here] -= now * vectors[words].T * back[here]
                np.add.at(travelled, words, (step_back ** 2).mean(1))
                np.add.at(vectors, words, -now * step_back / np.sqrt(travelled[words])[:, None])
    return ToxicityModel(places, [[vectors @ f for f in filters[k]] for k in range(len(WIDTHS))], biases, output, bias)


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model of ``labels.toxic``, fitted without the held-out documents."""
    sample = training_texts(docs, labels, "toxic", most)
    return fit_toxicity([t for t, _ in sample], [y for _, y in sample])


def language_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang, threshold``: the score that parts the labelled, not held-out documents of a language best.

    Scores are counted in hundredths, so a language is a hundred rows at most.  The
    cut with the most right answers wins; among equals the one nearest to 0.7.
    """
    known = (scored.join(labels.select("doc_id", F.col("toxic").alias("_toxic")), "doc_id")
             .where(~held_out() & F.col("_toxic").isNotNull())
             .groupBy("lang", F.floor(F.col("score") * 100).alias("cell"))
             .agg(F.sum("_toxic").alias("toxic"), F.sum(1 - F.col("_toxic")).alias("clean")))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        toxic = np.bincount(rows["cell"], rows["toxic"], minlength=102)
        clean = np.bincount(rows["cell"], rows["clean"], minlength=102)
        right = np.concatenate(([0], np.cumsum(clean)))[:102] + np.cumsum(toxic[::-1])[::-1]
        cuts = np.flatnonzero(right == right.max())
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "threshold": [cuts[np.abs(cuts - 100 * TOXIC_FROM).argmin()] / 100]})

    return known.groupBy("lang").applyInPandas(best, "lang string, threshold double")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted, lang, lang_threshold, flagged``.

    ``score`` is the probability of label 1 and rests on the text alone;
    ``predicted`` is 1 from 0.7 on.  ``flagged`` compares the score with the
    threshold calibrated for the document's language (0.7 where it has no labels).

    Null and empty texts get the score of a text without words.  Repeated rows are
    scored one by one; an empty table gives an empty result.
    """
    scored = store(score_texts(docs, fit_on_labels(docs, labels), keep=("doc_id", "lang")), "toxicity")
    thresholds = language_thresholds(scored.join(labels.select("doc_id"), "doc_id", "left_semi"), labels.dropDuplicates(["doc_id"]))
    own = F.coalesce("threshold", F.lit(TOXIC_FROM))
    return (scored.join(thresholds.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
                    "lang", own.alias("lang_threshold"), (F.col("score") >= own).alias("flagged")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents under ``root``."""
    return toxicity_scores(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
