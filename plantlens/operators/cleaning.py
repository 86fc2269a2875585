"""Validation and de-duplication of the raw feeds.

The feeds are append logs: declarations are re-sent as corrections with a
higher ``version``, rows arrive twice, and controllers send unknown states,
missing values and sentinel readings.  These operators define what a clean
row is; every job starts from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.config import MACHINE_STATES, SENTINEL_VALUE
from plantlens.functions.text import code_upper, signal_name

# Validation rules of a declaration, in the order they are checked.
DECLARATION_RULES = ("missing_time", "negative_quantity", "missing_scrap", "scrap_out_of_range",
                     "unknown_machine")


def declaration_rule(known_machine: Column) -> Column:
    """The first validation rule a declaration row breaks, or NULL when it is valid."""
    ts, total, scrap = F.col("ts"), F.col("total_qty"), F.col("scrap_qty")
    return (F.when(ts.isNull(), F.lit("missing_time"))
             .when(total < 0, F.lit("negative_quantity"))
             .when(scrap.isNull(), F.lit("missing_scrap"))
             .when((scrap < 0) | (scrap > total), F.lit("scrap_out_of_range"))
             .when(~F.coalesce(known_machine, F.lit(False)), F.lit("unknown_machine")))


def is_valid_declaration() -> Column:
    """Row-level checks of a declaration, without the machine lookup."""
    ts, total, scrap = F.col("ts"), F.col("total_qty"), F.col("scrap_qty")
    return (ts.isNotNull() & (total >= 0) & scrap.isNotNull() & (scrap >= 0) & (scrap <= total))


def machine_flags(machines: DataFrame) -> DataFrame:
    """``machine_id`` with a ``_known`` flag, for left joins that must keep unknown machines."""
    return machines.select("machine_id", F.lit(True).alias("_known")).dropDuplicates(["machine_id"])


def latest_versions(declarations: DataFrame) -> DataFrame:
    """The highest version of each ``decl_id``; copies of one version are identical, so any one is kept.

    ``row_number() == 1`` lets Spark insert a per-partition top-1 before the
    shuffle, so re-sent versions are mostly dropped map-side.
    """
    w = Window.partitionBy("decl_id").orderBy(F.col("version").desc())
    return (declarations.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def clean_declarations(declarations: DataFrame, machines: DataFrame) -> DataFrame:
    """Clean declarations: the highest version of each ``decl_id`` when that row is valid.

    Valid means a time, ``total_qty >= 0``, a ``scrap_qty`` within
    ``[0, total_qty]`` and a machine listed in ``machines``.  Adds ``good_qty``.
    """
    latest = latest_versions(declarations).where(is_valid_declaration())
    known = machines.select("machine_id")
    return (latest.join(known, "machine_id", "left_semi")
            .withColumn("good_qty", F.col("total_qty") - F.col("scrap_qty")))


def clean_state_events(state_events: DataFrame, dedupe: bool = True) -> DataFrame:
    """State events with trimmed upper-case ``state`` and ``reason_code``, known states only."""
    ev = state_events.select(
        "event_id", "machine_id", "ts",
        code_upper("state").alias("state"),
        code_upper("reason_code").alias("reason_code"),
        "received_at",
    ).where(F.col("state").isin(*MACHINE_STATES))
    return ev.dropDuplicates(["event_id"]) if dedupe else ev


def clean_readings(telemetry: DataFrame, signals: tuple[str, ...] | None = None,
                   dedupe: bool = True) -> DataFrame:
    """Usable sensor readings, one per ``reading_id``.

    NULL values and the -9999.0 sentinel are dropped before de-duplication
    (copies are identical, so the order does not matter and the shuffle is
    smaller); the signal is trimmed and lower-cased; Fahrenheit temperatures
    become Celsius.
    """
    raw = telemetry.where(F.col("value").isNotNull() & (F.col("value") != F.lit(SENTINEL_VALUE)))
    fahrenheit = F.col("unit") == F.lit("degF")
    clean = raw.select(
        "reading_id", "machine_id",
        signal_name("signal").alias("signal"),
        "ts",
        F.when(fahrenheit, (F.col("value") - 32.0) * 5.0 / 9.0).otherwise(F.col("value")).alias("value"),
        F.when(fahrenheit, F.lit("degC")).otherwise(F.col("unit")).alias("unit"),
        "received_at",
    )
    if signals is not None:
        clean = clean.where(F.col("signal").isin(*signals))
    return clean.dropDuplicates(["reading_id"]) if dedupe else clean


def valid_runs(runs: DataFrame) -> DataFrame:
    """Closed runs whose end is after their start."""
    return runs.where(F.col("end_ts").isNotNull() & (F.col("end_ts") > F.col("start_ts")))


def runs_with_cycle(runs: DataFrame, products: DataFrame) -> DataFrame:
    """Runs with ``cycle_us``: the run's own ideal cycle, else its product's."""
    cycles = products.select("product_id", F.col("ideal_cycle_us").alias("_product_cycle"))
    return (runs.join(cycles, "product_id", "left")
            .withColumn("cycle_us", F.coalesce(F.col("ideal_cycle_us"), F.col("_product_cycle")))
            .drop("_product_cycle"))


def run_pieces(clean_decl: DataFrame) -> DataFrame:
    """Total, scrap and good pieces per ``run_id`` from clean declarations."""
    return (clean_decl.where(F.col("run_id").isNotNull())
            .groupBy("run_id")
            .agg(F.sum("total_qty").alias("run_total"), F.sum("scrap_qty").alias("run_scrap"))
            .withColumn("run_good", F.col("run_total") - F.col("run_scrap")))
