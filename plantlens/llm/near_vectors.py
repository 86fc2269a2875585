"""Group near copies of embeddings with a subspace pigeonhole join: no pair over the threshold is missed.

Unit vectors are rotated and cut into blocks of few dimensions.  If two vectors
lie within a squared distance, they lie within its proportional share in at least
one block.  A range join of each block finds all such candidates, and full vectors
in double precision decide.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.components import smallest_reachable
from plantlens.llm.shared import store

MIN_COSINE = 0.95

#: Dimensions of a block. With 16 of 64, hardly any pair below the threshold is near in one block.
BLOCK_DIMENSIONS = 16

#: Vectors that one task compares with each other; more vectors in one cell are dealt to several tasks.
CELL_ROWS = 32768

#: A cell of a block is cut along at most so many of its dimensions.
MOST_CUTS = 12

#: Vectors on either side that are compared at once, few enough for the processor's cache.
TILE = 256, 4096

#: What single precision may add to a squared distance of unit vectors.
ROUNDING = 1e-5

_MEMBERS = "cell long, home boolean, id long, vector binary"


@functools.cache
def _rotation(dimensions: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))[0]


def _unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors in double precision, for each length that occurs; the vectors must be usable."""
    flat, length = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), column.value_lengths().to_numpy()
    start = np.cumsum(length) - length
    for size in np.unique(length):
        rows = np.flatnonzero(length == size)
        vectors = flat[start[rows][:, None] + np.arange(size)]
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    return F.expr(f"coalesce(forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
                  f" AND exists({vector}, x -> x != 0), false)")


def _packed(vectors: np.ndarray) -> pa.Array:
    """Each row of an array as bytes."""
    width = vectors.shape[1] * vectors.itemsize
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * width
    return pa.BinaryArray.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(vectors))])


def _cells_within(places: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and cell number for every cell that a ball of squared radius ``reach`` around each point touches.

    A cell is told by the sides on which a point lies in each dimension.  Only cells
    numbered above the point's own are given: of two near points in different cells,
    the one in the lower cell is sent to the other.
    """
    home = (places > 0) @ (1 << np.arange(places.shape[1], dtype=np.int64)) if places.shape[1] else np.zeros(len(places), dtype=np.int64)
    row, cell, spent = np.arange(len(places)), home, np.zeros(len(places))
    for i in range(places.shape[1]):
        cost = spent + places[row, i] ** 2
        over = cost <= reach
        row, cell, spent = (np.concatenate(x) for x in ((row, row[over]), (cell, cell[over] ^ (1 << i)), (spent, cost[over])))
    other = (cell > home[row]) | (np.arange(len(row)) < len(places))
    return row[other], cell[other]


def _deal_to_cells(limit: float, cuts: int, centres: dict[int, np.ndarray]):
    """Each vector's part in every block, sent to its own cell and to those that a near vector may be in."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            for rows, vectors in _unit_vectors(batch.column("vector")):
                size = vectors.shape[1]
                turned = (vectors - centres[size]) @ _rotation(size)
                for block, at in enumerate(np.array_split(np.arange(size), math.ceil(size / BLOCK_DIMENSIONS))):
                    part = turned[:, at]
                    row, cell = _cells_within(part[:, :cuts], limit * len(at) / size + ROUNDING)
                    number = ((size << 16 | block) << MOST_CUTS) + cell
                    yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(np.arange(len(row)) < len(part)),
                                                      pa.array(ids[rows[row]]), _packed(part[row].astype(np.float32))],
                                                     names=["cell", "home", "id", "vector"])
    return deal


class _Groups:
    """Vectors of one cell, joined step by step as near pairs are found."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray, near: np.ndarray) -> Iterator[tuple[int, int]]:
        """Enough of the near pairs (one row for each of ``left``, one column for each of ``right``) to connect all of them."""
        while True:
            new = near & (self.parent[left][:, None] != self.parent[right])
            rows = np.flatnonzero(new.any(axis=1))
            if not len(rows):
                return
            for a, b in zip(left[rows].tolist(), right[new[rows].argmax(axis=1)].tolist()):
                low, high = sorted((self._root(a), self._root(b)))
                if low != high:
                    self.parent[high] = low
                    yield a, b
            while ((up := self.parent[self.parent]) != self.parent).any():
                self.parent = up

    def _root(self, node: int) -> int:
        while self.parent[node] != node:
            node = self.parent[node]
        return int(node)


def _compare(sides: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, float]], dtype: type):
    """Compare the left members of each cell with the right ones: connecting pairs, and the number of links of each left one.

    ``sides`` turns vectors into a left and a right form and the least product of the two for a near pair.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        cells, ids = table["cell"].to_numpy(), table["id"].to_numpy()
        is_left, is_right = table["is_left"].to_numpy(), table["is_right"].to_numpy()
        vectors = table["vector"].to_pylist()
        order = np.argsort(cells, kind="stable")
        found: list[tuple[int, int | None, int]] = []
        for rows in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
            own, groups = ids[rows], _Groups(len(rows))
            # A vector may be here on both sides of a split cell; it is one node all the same.
            _, first, place = np.unique(own, return_index=True, return_inverse=True)
            groups.parent = first[place]
            lefts, rights = np.flatnonzero(is_left[rows]), np.flatnonzero(is_right[rows])
            one, two, least = sides(np.frombuffer(b"".join(vectors[i] for i in rows), dtype=dtype).reshape(len(rows), -1))
            links = np.zeros(len(rows), dtype=np.int64)
            for at in range(0, len(lefts), TILE[0]):
                some = lefts[at:at + TILE[0]]
                for start in range(0, len(rights), TILE[1]):
                    others = rights[start:start + TILE[1]]
                    hits = one[some] @ two[others].T >= least
                    hit = np.flatnonzero(hits.any(axis=1))
                    if len(hit):
                        near = hits[hit] & (own[some[hit]][:, None] != own[others])
                        links[some[hit]] += near.sum(axis=1)
                        found += [(int(own[a]), int(own[b]), 0) for a, b in groups.join(some[hit], others, near)]
            linked = np.flatnonzero(links)
            found += [(i, None, n) for i, n in zip(own[linked].tolist(), links[linked].tolist())]
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64()),
                         "links": pa.array([x[2] for x in found], pa.int64())})
    return compare


def _join_cells(members: DataFrame, sides: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, float]], dtype: type) -> DataFrame:
    """``a, b, links`` of all cells, compared in tasks of bounded size.

    Small cells share a task.  A cell with more than ``CELL_ROWS`` members is cut into
    chunks, and every chunk is compared with every other in a task of its own.
    """
    sizes = members.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).withColumn("chunks", F.ceil(F.col("n") / CELL_ROWS))
    small = sizes.where("chunks = 1").agg(F.sum("n")).first()[0] or 0
    copy = "named_struct('task', {}, 'i', {}, 'j', {}, 'is_left', {}, 'is_right', {})".format
    alone = copy(f"pmod(xxhash64(cell), {small // CELL_ROWS + 1})", "-1L", "-1L", "home", "true")
    spread = F.expr(f"""CASE WHEN chunks = 1 THEN array({alone})
                        ELSE concat(transform(filter(others, x -> home), x -> {copy("cell", "own", "x", "true", "false")}),
                                    transform(others, x -> {copy("cell", "x", "own", "false", "true")})) END""")
    dealt = (members.join(sizes, "cell").withColumn("own", F.pmod(F.xxhash64("id"), "chunks"))
             .withColumn("others", F.expr("sequence(0L, chunks - 1)")).select("cell", "id", "vector", F.explode(spread).alias("to")))
    return (dealt.select("cell", "id", "vector", "to.*").groupBy("task", "i", "j")
            .applyInArrow(_compare(sides, dtype), "a long, b long, links long"))


def _centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean unit vector for each length, so that cutting cells there halves them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in _unit_vectors(batch.column("vector")):
                size = found.shape[1]
                yield pa.RecordBatch.from_arrays([pa.array([size] * size), pa.array(range(size)), pa.array(found.sum(axis=0)),
                                                  pa.array([len(found)] * size)], names=["size", "at", "total", "n"])

    sums = vectors.mapInArrow(add, "size long, at long, total double, n long").groupBy("size", "at").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("size", "at").toPandas()
    return {int(size): (rows["total"] / rows["n"]).to_numpy() for size, rows in sums.groupby("size")}


def group_near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Groups of near vectors: ``vec_id, n_links, component_id, kept``.

    ``vectors`` holds ``vec_id`` and an array ``embedding``.  Two vectors are linked
    when their cosine, in double precision, is at least ``min_cosine``; ``n_links``
    counts the others linked directly.  A group is whatever links connect, named by
    its smallest ``vec_id``, and that vector is kept.

    1. Unit vectors at that cosine lie within a squared distance of ``2 - 2 * min_cosine``.
       They are rotated at random, which spreads distances evenly, and cut into blocks.
    2. Each block is cut into cells.  A vector goes to its own cell and to those within
       reach of its share of the distance; near ones are found cell by cell.  Only as many
       pairs leave a task as connect them, so a large group costs its size, not its square.
    3. All links lie within the groups of candidates found so.  Full vectors are compared there.

    The work still grows with the square of the number of vectors, as for any exact
    join of vectors with many dimensions; one core compares about a billion pairs in some seconds.

    Vectors that are null, all zero or hold a null or non-finite component are linked
    with nothing, and so are vectors of different length.  A null ``vec_id`` has no
    group and is not kept.  Rows repeating a ``vec_id`` count as one vector, the
    smallest usable array among them.  An empty table gives an empty result.
    """
    good = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).where(F.col("vec_id").isNotNull() & usable("vector"))
    limit, centres = 2 - 2 * min_cosine, _centres(good)
    # A quarter of a cell's room is for its own vectors, the rest for those sent from cells nearby.
    cuts = min(MOST_CUTS, max(0, math.ceil(math.log2(4 * max(1, good.count()) / CELL_ROWS))))

    def within_block(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """The product of the two forms is minus half the squared distance."""
        half, one = -(parts ** 2).sum(axis=1, keepdims=True) / 2, np.ones((len(parts), 1), dtype=parts.dtype)
        reach = limit * block_share[parts.shape[1]] + ROUNDING
        return np.hstack([parts, half, one]), np.hstack([parts, one, half]), -reach / 2

    # Blocks of one width may belong to vectors of several lengths: the largest share serves all, the full comparison decides.
    block_share = {}
    for size in centres:
        for at in np.array_split(np.arange(size), math.ceil(size / BLOCK_DIMENSIONS)):
            block_share[len(at)] = max(block_share.get(len(at), 0), len(at) / size)
    parts = store(good.mapInArrow(_deal_to_cells(limit, cuts, centres), _MEMBERS), "vector-parts")
    maybe = smallest_reachable(_join_cells(parts, within_block, np.float32).where("b IS NOT NULL").select("a", "b"))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in _unit_vectors(batch.column("vector")):
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays([batch.column("component").take(take), pa.array([True] * len(rows)),
                                                  batch.column("vec_id").take(take), _packed(found)], names=["cell", "home", "id", "vector"])

    together = (good.join(maybe, F.col("vec_id") == F.col("node")).groupBy("vec_id", "component").agg(F.min("vector").alias("vector"))
                .mapInArrow(full, _MEMBERS))
    links = store(_join_cells(store(together, "candidates"), lambda found: (found, found, min_cosine), np.float64), "links")
    groups = smallest_reachable(links.where("b IS NOT NULL").select("a", "b"))
    counts = links.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    found = groups.join(counts, "node").withColumnRenamed("node", "vec_id")
    return (vectors.select(F.col("vec_id").cast("long")).join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all embeddings under ``root``."""
    return group_near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
