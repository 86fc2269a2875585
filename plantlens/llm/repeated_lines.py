"""Remove lines that many documents share, such as menus, notices and page furniture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.exact_copies import fold_ascii
from plantlens.llm.shared import store

BLANKS = " \t\n\x0b\x0c\r"

#: A line counts from this many code points on, and is dropped when this many documents hold it.
MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Documents without the lines they share: ``doc_id, text, n_lines, n_dropped``.

    Lines are compared after stripping ASCII blanks at both ends and lower-casing
    A to Z.  A line of at least ``min_chars`` characters found in at least
    ``min_documents`` documents stays only in the largest ``doc_id`` holding it.
    ``n_lines`` counts the lines before dropping.

    Line positions and 128-bit hashes are written once; documents per hash are
    counted from them, and only the positions to drop travel back to the texts.

    A null or empty text is one empty line.  A null ``doc_id`` counts as no
    document when lines are counted.  Rows repeating an id and text are treated
    alike, each on its own row.  An empty table gives an empty result.
    """
    lines_of = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    row = [F.col("doc_id"), F.xxhash64("text").alias("text_key")]
    lines = (docs.select(*row, F.posexplode(lines_of).alias("position", "line"))
             .withColumn("line", F.trim("line", F.lit(BLANKS))).where(F.char_length("line") >= min_chars)
             .withColumn("line", fold_ascii(F.col("line")))
             .select("doc_id", "text_key", "position", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))
    lines = store(lines, "lines")
    shared = (lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2").agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
              .where(F.col("documents") >= min_documents).drop("documents"))
    dropped = (lines.join(shared, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
               .agg(F.sort_array(F.collect_set("position")).alias("gone")))
    split = docs.select(*row, lines_of.alias("lines"))
    # Between two dropped positions all lines stay: slices of the line array keep the work linear in its length.
    kept = F.expr("""flatten(zip_with(concat(array(-1), gone), concat(gone, array(size(lines))),
                                      (a, b) -> slice(lines, a + 2, b - a - 1)))""")
    return (split.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped")))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of what stays, for every document under ``root``."""
    cleaned = drop_shared_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
