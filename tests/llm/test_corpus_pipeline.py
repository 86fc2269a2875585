"""All stages in a row, on documents whose other columns have names that the stages might use themselves."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantlens.llm import benchmark_leaks

EXTRA = ["score", "shard", "_id", "_text", "_copies", "key", "rest", "a.b", "label"]


def sentence(rng, n):
    return " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(400)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented texts: good and shouted ones, a copy with one word changed, a benchmark leak, repeated and missing ids."""
    root, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(7)
    texts = [sentence(rng, 80) for _ in range(300)]
    rows = [(i, t.upper().replace(" ", "!! ") if i % 5 == 0 else t, f"s{i % 4}") for i, t in enumerate(texts)]
    question = sentence(rng, 20)
    rows += [(900, " ".join("changed" if i == 40 else w for i, w in enumerate(texts[1].split())), "s1"), (901, f"{texts[2]} {question}", "s2"),
             (None, sentence(rng, 70), "s3"), (None, f"{question} {sentence(rng, 60)}", "s3"), (3, sentence(rng, 75), None), (902, None, "s1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    frame = frame.select("*", *[F.concat(F.lit(f"{name} "), F.xxhash64("text").cast("string")).alias(name) for name in EXTRA])
    frame.repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(0, question), (1, "ba1"), (2, None)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, rows, question


def test_stages_leave_other_columns_alone(spark, corpus):
    root, rows, question = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = corpus_pipeline.run(spark, root)
    assert out.columns == [*docs.columns, "_shard"]
    kept = {tuple(r) for r in out.drop("_shard").collect()}
    assert kept <= {tuple(r) for r in docs.collect()}
    ids = {r[0] for r in kept}
    assert 1 in ids and 900 not in ids and 901 not in ids
    assert not any(question in (r[1] or "") for r in kept)
    assert sum("!!" in (r[1] or "") for r in kept) == 0


def test_leaks_take_only_their_own_row_along(spark, corpus):
    root, rows, question = corpus
    docs, benchmark = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    clean = sorted(str(r[:2]) for r in rows if question not in (r[1] or ""))
    for kept in (corpus_pipeline.drop_benchmark_leaks(spark, docs, root), benchmark_leaks.without_leaks(docs, benchmark)):
        assert kept.columns == docs.columns
        assert sorted(str((r[0], r[1])) for r in kept.collect()) == clean
    assert [r["item_id"] for r in benchmark_leaks.skipped_items(benchmark).orderBy("item_id").collect()] == [1, 2]
