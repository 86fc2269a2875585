"""Group near copies of documents: min-max hashing finds candidates, full shingle sets confirm them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.llm.components import smallest_reachable
from plantlens.llm.shared import store
from plantlens.llm.tokens import find_words, mix, text_blocks, window_hashes

#: Words per shingle and the least share of common shingles, in percent of the union.
SHINGLE_WORDS = 5
MIN_PERCENT = 80

#: 64 permutations give 128 values, cut into 32 bands of 4. Two sets at the threshold then miss each
#: other in all bands with odds of about 5 in 100 million.
PERMUTATIONS = 64
BAND_VALUES = 4

#: Sizes of possible partners are treated in classes this much apart.
SIZE_STEP = 1.05
RARITY_CELLS = 1 << 18


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    runs = np.sort(window_hashes(words, min(width, len(words))))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def min_max_bands(shingles: np.ndarray) -> np.ndarray:
    """Band keys of a set: the least and the greatest value under each permutation, hashed four at a time.

    The minimum and the maximum of one permutation go to different bands.
    """
    factors = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
    low, high = np.full(PERMUTATIONS, ~np.uint64(0)), np.zeros(PERMUTATIONS, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        values = shingles[None, at:at + 4096] * factors[:, None]
        low, high = np.minimum(low, values.min(1)), np.maximum(high, values.max(1))
    bands = np.concatenate([low, high]).reshape(-1, BAND_VALUES)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_blocks(column):
        words = find_words(data, offsets, fold_case=True)
        for a, b in zip(words.first[:-1], words.first[1:]):
            yield shingle_set(words.hash[a:b], width)


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, s1, s2, bands = [], [], [], []
            for found in _sets(batch.column("text"), width):
                sizes.append(len(found))
                s1.append(int(found.sum().view(np.int64)) if len(found) else 0)
                s2.append(int(mix(found).sum().view(np.int64)) if len(found) else 0)
                bands.append(min_max_bands(found) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(s1, pa.int64()), pa.array(s2, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "s1", "s2", "bands"])
    return sketch


def _full_sets(width: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in _sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "shingles"])
    return full


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Those of the candidate pairs ``a, b`` whose full sets have enough in common."""
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            small, large = (x, y) if len(x) < len(y) else (y, x)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int((large[at] == small).sum())
            out.append(100 * common >= min_percent * (len(x) + len(y) - common))
        return pd.Series(out)

    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(one, "a").join(two, "b").where(alike("left", "right")).select("a", "b")


def _rare_first_prefixes(min_percent: int, rarity: np.ndarray):
    """The shingles of which a partner must hold at least one, each with the size classes of partners it counts for.

    With all sets in one order (rare shingles first), two sets with ``o`` shingles
    in common share one among the first ``size - o + 1`` of each.  The larger the
    partner, the fewer are needed, so a shingle counts from the smallest class up to one.
    """
    ratio = min_percent / 100

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own, low, high, keys = [], [], [], [], []
            for doc, raw in zip(batch.column("doc_id").to_pylist(), batch.column("shingles")):
                found = np.frombuffer(raw.as_buffer(), dtype=np.uint64)
                found = found[np.lexsort((found, rarity[found % np.uint64(RARITY_CELLS)]))].view(np.int64)
                size, smallest = len(found), int(math.log(max(1, len(found) * ratio), SIZE_STEP)) - 1
                partners = np.arange(smallest, int(math.log(size / ratio, SIZE_STEP)) + 2)
                least = np.maximum(SIZE_STEP ** partners * 0.999, size * ratio)
                taken = np.maximum(0, size - np.ceil(ratio / (1 + ratio) * (size + least) - 1e-6).astype(int) + 1)
                first = found[:taken[0]]
                ids.append(np.full(len(first), doc))
                own.append(np.full(len(first), int(math.log(size, SIZE_STEP))))
                low.append(np.full(len(first), smallest))
                high.append(smallest - 1 + np.searchsorted(-taken, -np.arange(len(first)), side="left"))
                keys.append(first)
            none = np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*ids, none])), *[pa.array(np.concatenate([*x, none]).astype(np.int32)) for x in (own, low, high)],
                 pa.array(np.concatenate([*keys, none]))], names=["id", "own", "low", "high", "shingle"])
    return prefixes


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Groups of near copies: ``doc_id, n_shingles, component_id, kept``.

    A document's set holds its distinct runs of ``shingle_words`` words, with A to
    Z lower-cased; a shorter text is one shingle.  Documents are linked when their
    common shingles make up ``min_percent`` of the union; a group is whatever links
    connect, named by its smallest ``doc_id``, and that document is kept.

    1. Equal sets form one class, so copies cost nothing further on.
    2. Each band of min-max hash values gathers candidates in buckets.  Every
       member is compared with one hub only: the member found in the fullest
       buckets, which is the text that the others were copied from.
    3. Where the members of a bucket are linked to different hubs, a link may run
       past them.  Such documents are joined once more on their rarest shingles, which finds
       every pair over the threshold and hardly any below it.

    Texts without words have no set and are linked with nothing.  Rows repeating a
    ``doc_id`` are one document.  Rows with a null ``doc_id`` are left out.  An
    empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    sketches = store(docs.mapInArrow(_sketch(shingle_words), "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>"),
                     "sketches")
    same = ["n_shingles", "s1", "s2"]
    classes = store(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.min("bands").alias("bands")),
                    "classes")
    members = classes.select("rep", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = store(members.join(crowded, "bucket"), "buckets")
    central = store(members.groupBy("rep").agg(F.sum("n").alias("weight")), "weights")
    weighed = members.join(central, "rep")
    hubs = weighed.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("rep")).alias("minus"))).alias("top"))
    pairs = (members.join(hubs.select("bucket", (-F.col("top.minus")).alias("hub")), "bucket").where("rep != hub")
             .select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct())
    sets = store(docs.join(central.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                 .mapInArrow(_full_sets(shingle_words), "doc_id long, shingles binary"), "sets")
    links = store(_confirmed(pairs, sets, min_percent), "links")

    groups = smallest_reachable(links.unionByName(_links_past_hubs(members, central, links, sets, min_percent)))

    named = classes.join(groups, F.col("rep") == F.col("node"), "left").select(*same, F.coalesce("component", "rep").alias("component_id"))
    return (sketches.join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _links_past_hubs(members: DataFrame, central: DataFrame, links: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links between documents of one bucket that are not linked to the same hub, found by their rarest shingles."""
    linked = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = (linked.join(central, F.col("b") == F.col("rep")).select(F.col("a").alias("rep"), "weight", F.col("b").alias("hub"))
            .unionByName(central.select("rep", "weight", F.col("rep").alias("hub"))))
    hubs = store(near.groupBy("rep").agg(F.max(F.struct("weight", "hub"))["hub"].alias("hub")), "hubs")
    placed = members.select("bucket", "rep").join(hubs, "rep")
    mixed = placed.groupBy("bucket").agg(F.min("hub").alias("low"), F.max("hub").alias("high")).where("low != high")
    sizes = hubs.groupBy("hub").agg(F.count(F.lit(1)).alias("size"))
    open_docs = placed.join(mixed.select("bucket"), "bucket", "left_semi").select("rep", "hub").distinct()
    open_docs = store(open_docs.join(sizes, "hub"), "open")
    open_sets = sets.join(open_docs.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_CELLS, dtype=np.int64)
        for batch in batches:
            for raw in batch.column("shingles"):
                np.add.at(counts, np.frombuffer(raw.as_buffer(), dtype=np.uint64) % np.uint64(RARITY_CELLS), 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["cell", "n"])

    # The order only has to be the same everywhere; counts per cell of a fixed table put rare shingles first.
    # They arrive as Arrow columns: a Python row per cell would take the driver some hundred bytes each.
    counted = open_sets.mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(RARITY_CELLS, dtype=np.int64)
    rarity[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    prefixes = (open_sets.mapInArrow(_rare_first_prefixes(min_percent, rarity), "id long, own int, low int, high int, shingle long")
                .join(open_docs, F.col("id") == F.col("rep")).drop("rep"))
    prefixes = store(prefixes, "prefixes")
    # The larger group of a pair is only looked up, so its members are never compared with each other.
    a, b = prefixes.alias("a"), prefixes.alias("b")
    pairs = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & F.col("a.own").between(F.col("b.low"), F.col("b.high"))
                    & F.col("b.own").between(F.col("a.low"), F.col("a.high"))
                    & (F.struct("a.size", "a.hub") < F.struct("b.size", "b.hub")))
             .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())
    return _confirmed(pairs, sets, min_percent)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents under ``root``, by runs of four words."""
    return group_near_copies(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=4)
