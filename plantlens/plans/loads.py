"""Loading the raw feeds into clean tables, with quarantine, partitioning and idempotent reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.config import MACHINE_STATES
from plantlens.functions.text import code_upper
from plantlens.functions.time import micros_between, month_of
from plantlens.operators.cleaning import (
    clean_declarations,
    clean_readings,
    clean_state_events,
    latest_versions,
    is_valid_declaration,
    machine_flags,
    runs_with_cycle,
)
from plantlens.plans.quality import rejected_declarations
from plantlens.plans.reference_sql import CLEAN_DECL_CTE, CLEAN_READINGS_CTE, with_ctes
from plantlens.session import materialize
from plantlens.sources.clean import TELEMETRY_CLEAN
from plantlens.sources.readers import PlantTables
from plantlens.sources.writers import overwrite_table, replace_partitions, table_path

CLEAN_DECLARATION_COLUMNS = ("decl_id", "version", "run_id", "machine_id", "product_id", "ts", "total_qty",
                             "scrap_qty", "good_qty", "scrap_reason", "source", "received_at", "month")


def load_declarations(spark: SparkSession, root: str, out: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Validate raw declarations, quarantine rejects and write the clean table partitioned by month.

    The clean table holds the latest valid version of each declaration.  Both
    tables are overwritten as a whole, so a rerun or a restart after a stop
    yields the same rows, none twice.  Returns the clean table as written.
    """
    t = PlantTables(spark, root)
    out = out or table_path(spark, root, "declarations_clean")
    quarantine = quarantine or table_path(spark, root, "declarations_quarantine")
    clean = clean_declarations(t.declarations(), t.machines()).withColumn("month", month_of("ts"))
    overwrite_table(clean.select(*CLEAN_DECLARATION_COLUMNS), out, ["month"], order=["decl_id"])
    overwrite_table(rejected_declarations(t.declarations(), t.machines()), quarantine)
    return spark.read.parquet(out).select(*CLEAN_DECLARATION_COLUMNS)


def load_runs(spark: SparkSession, root: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Check run times and machines, attach the effective ideal cycle and write the clean run table."""
    t = PlantTables(spark, root)
    out = out or table_path(spark, root, "runs_clean")
    quarantine = quarantine or table_path(spark, root, "runs_quarantine")
    runs = runs_with_cycle(t.runs(), t.products()).join(machine_flags(t.machines()), "machine_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_machine"))
               .when(F.col("end_ts").isNotNull() & (F.col("end_ts") <= F.col("start_ts")), F.lit("ends_before_start")))
    runs = runs.withColumn("rule", reason)
    clean = runs.where(F.col("rule").isNull()).select(
        "run_id", "machine_id", "product_id", "order_id", "start_ts", "end_ts", "cycle_us",
        F.col("end_ts").isNull().alias("is_open"),
        micros_between("start_ts", "end_ts").alias("dur_us"))
    overwrite_table(clean, out)
    overwrite_table(runs.where(F.col("rule").isNotNull()).drop("_known", "cycle_us"), quarantine)
    return spark.read.parquet(out)


def load_state_events(spark: SparkSession, root: str, out: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Normalise states, drop repeats, quarantine unknown states and machines, write by month of ``ts``."""
    t = PlantTables(spark, root)
    out = out or table_path(spark, root, "state_events_clean")
    quarantine = quarantine or table_path(spark, root, "state_events_quarantine")
    known_state = F.coalesce(code_upper("state").isin(*MACHINE_STATES), F.lit(False))
    rule = F.when(~known_state, F.lit("unknown_state")).when(F.col("_known").isNull(), F.lit("unknown_machine"))
    flagged = (t.state_events().dropDuplicates(["event_id"]).join(machine_flags(t.machines()), "machine_id", "left")
               .withColumn("rule", rule))
    clean = (clean_state_events(flagged.where(F.col("rule").isNull()), dedupe=False)
             .withColumn("month", month_of("ts")))
    cols = ["event_id", "machine_id", "ts", "state", "reason_code", "received_at"]
    overwrite_table(clean.select(*cols, "month"), out, ["month"], order=["machine_id", "ts"])
    overwrite_table(flagged.where(F.col("rule").isNotNull()).drop("_known"), quarantine)
    return spark.read.parquet(out).select(*cols)


def load_telemetry(spark: SparkSession, root: str, out: str | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """Drop repeated readings, quarantine NULL and sentinel values, harmonise units, write by day of ``ts``."""
    t = PlantTables(spark, root)
    out = out or table_path(spark, root, TELEMETRY_CLEAN)
    quarantine = quarantine or table_path(spark, root, "telemetry_quarantine")
    clean = clean_readings(t.telemetry()).withColumn("day", F.to_date("ts"))
    cols = ["reading_id", "machine_id", "signal", "ts", "value", "unit", "received_at"]
    overwrite_table(clean.select(*cols, "day"), out, ["day"], order=["machine_id", "ts"])
    bad = (t.telemetry().where(F.col("value").isNull() | (F.col("value") == -9999.0))
           .dropDuplicates(["reading_id"])
           .withColumn("rule", F.when(F.col("value").isNull(), F.lit("missing_value"))
                       .otherwise(F.lit("sentinel_value"))))
    overwrite_table(bad, quarantine)
    return spark.read.parquet(out).select(*cols)


MERGE_COLUMNS = ("decl_id", "version", "machine_id", "run_id", "product_id", "ts", "total_qty", "scrap_qty",
                 "received_at")


HOME = "home"


def _with_home(declarations: DataFrame) -> DataFrame:
    """Add the month a declaration is stored under: that of its time, or of its arrival when the time is missing."""
    return declarations.withColumn(HOME, month_of(F.coalesce("ts", "received_at")))


def create_store(declarations: DataFrame, store: str) -> None:
    """Write the latest version of each declaration to a new store, partitioned by home month."""
    overwrite_table(_with_home(latest_versions(declarations)), store, [HOME], order=["decl_id"])


def upsert_declarations(spark: SparkSession, store: str, batch: DataFrame) -> None:
    """Merge ``batch`` into the store by ``decl_id``: a row replaces the stored one only with a higher version.

    A declaration stays in the month it was first stored under, even when a
    correction moves its time, so no partition has to give rows away.  The
    store's ids, versions and months serve as the map from keys to partitions:
    only these columns are read to find the months that change, and only those
    months are read in full and rewritten.  Repeats and older versions change
    nothing, so merging a batch twice rewrites nothing.
    """
    stored = spark.read.parquet(store)
    places = stored.select("decl_id", F.col("version").alias("_stored"), F.col(HOME).alias("_home"))
    news = _with_home(latest_versions(batch)).join(places, "decl_id", "left")
    news = (news.where(F.col("_stored").isNull() | (F.col("version") > F.col("_stored")))
            .withColumn(HOME, F.coalesce("_home", HOME)).select(*stored.columns))
    news = materialize(news)
    months = {r[HOME] for r in news.select(HOME).distinct().collect()}  # one row per calendar month at most
    if months:
        changed = F.col(HOME).isin(months - {None})
        touched = stored.where(changed | F.col(HOME).isNull() if None in months else changed)
        replace_partitions(latest_versions(touched.unionByName(news)), store, [HOME], order=["decl_id"])


def merge_late_declarations(spark: SparkSession, root: str, cutoff: str = "2023-01-01 00:00:00",
                            store: str | None = None) -> DataFrame:
    """Load declarations received before ``cutoff``, then upsert the later batch; return the clean table.

    The store keeps the latest raw version of every declaration (valid or
    not, since a later correction may fix it).  Clean rules apply to the merged
    store.
    """
    t = PlantTables(spark, root)
    store = store or table_path(spark, root, "declarations_store")
    raw = t.declarations()
    late = F.coalesce(F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    create_store(raw.where(~late), store)
    upsert_declarations(spark, store, raw.where(late))
    clean = (spark.read.parquet(store).where(is_valid_declaration())
             .join(t.machines().select("machine_id"), "machine_id", "left_semi"))
    return clean.select(*MERGE_COLUMNS)


# Reference SQL (DuckDB) of the loaded tables.

LOAD_TELEMETRY_SQL = with_ctes(CLEAN_READINGS_CTE) + """
SELECT reading_id, machine_id, signal, ts, value, unit, received_at FROM clean_readings"""

LOAD_RUNS_SQL = """
SELECT run_id, machine_id, product_id, order_id, start_ts, end_ts, coalesce(r.ideal_cycle_us, p.ideal_cycle_us) AS cycle_us,
       end_ts IS NULL AS is_open, epoch_us(end_ts) - epoch_us(start_ts) AS dur_us
FROM runs r LEFT JOIN products p USING (product_id)
WHERE machine_id IN (SELECT machine_id FROM machines) AND (end_ts IS NULL OR end_ts > start_ts)"""

MERGE_LATE_DECLARATIONS_SQL = with_ctes(CLEAN_DECL_CTE) + """
SELECT decl_id, version, machine_id, run_id, product_id, ts, total_qty, scrap_qty, received_at FROM clean_decl"""
