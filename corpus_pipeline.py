"""Prepare a training corpus in five stages, each written before the next one reads it.

Documents of poor quality go first, so that the costlier comparisons see fewer
texts.  One document of each group of near copies stays, documents that hold
benchmark texts are taken out, the rest is mixed to the sources' target weights
and dealt to shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm import benchmark_leaks, mixing, near_copies, quality, sharding
from plantlens.llm.shared import drop_keys, store
from plantlens.session import shared_dir


def _rows(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents as ``key, doc_id, text, source`` (if there) and ``rest``, and the columns that turn these back.

    ``key`` is the row's place in the files that ``docs`` is read from: an id may be
    null or repeated.  All other columns travel in ``rest``, so no name can clash.
    """
    place = docs.metadataColumn("_metadata")
    used = [c for c in docs.columns if c in ("doc_id", "text", "source")]
    others = [c for c in docs.columns if c not in used]
    rest = F.struct(F.lit(0).alias("c"), *[docs[_quoted(c)].alias(f"c{i}") for i, c in enumerate(others)])
    rows = docs.select(F.xxhash64(place["file_path"], place["row_index"]).alias("key"), *used, rest.alias("rest"))
    back = [F.col("rest")[f"c{others.index(c)}"].alias(c) if c in others else F.col(c) for c in docs.columns]
    return rows, back


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject."""
    model = quality.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows, back = _rows(docs)
    return quality.score_texts(rows, model, keep=tuple(rows.columns)).where("score >= 0.5").select(*back)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, compared by runs of five words.

    A document without an id stays only if no copy has one.
    """
    rows, back = _rows(docs)
    groups = near_copies.group_near_copies(rows.select(F.col("key").alias("doc_id"), "text"))
    grouped = groups.select(F.col("doc_id").alias("key"), "component_id")
    members = store(grouped.join(rows.select("key", "doc_id"), "key"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.key")
    copies = store(members.select("key").join(kept, "key", "left_anti"), "copies")
    return drop_keys(rows, copies).select(*back)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark text."""
    rows, back = _rows(docs)
    leaks = benchmark_leaks.find_leaks(rows.select(F.col("key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return drop_keys(rows, store(leaks.select(F.col("doc_id").alias("key")), "leaked")).select(*back)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to source weights 1, 2, 3 in turn; some appear up to three times, some not at all."""
    rows, back = _rows(docs)
    return mixing.repeat_documents(rows, mixing.mix_sources(rows, mixing.rotating_weights(rows))).select(*back)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the ``shard`` they belong to, in a column named ``_shard`` if they have a ``shard`` of their own."""
    name, taken = "shard", {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return docs.withColumn(name, sharding.shard_of("doc_id", sharding.SHARDS))


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``sf_dir``; each result is kept as a table in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark, 'corpus')}/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
