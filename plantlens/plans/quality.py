"""Data quality: rejected declarations and rule failure counts per feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.config import MACHINE_STATES, SENTINEL_VALUE
from plantlens.functions.text import code_upper
from plantlens.functions.time import month_of
from plantlens.operators.cleaning import declaration_rule, machine_flags
from plantlens.sources.readers import PlantTables


def _superseded() -> Column:
    return F.col("version") < F.max("version").over(Window.partitionBy("decl_id"))


def rejected_declarations(declarations: DataFrame, machines: DataFrame) -> DataFrame:
    """Every raw declaration row that fails a rule, with the first rule it breaks (``rule``).

    Rules, in order: missing_time, negative_quantity, missing_scrap,
    scrap_out_of_range, unknown_machine, superseded.  Copies of a row are each
    reported.
    """
    cols = declarations.columns
    d = declarations.join(machine_flags(machines), "machine_id", "left")
    rule = F.coalesce(declaration_rule(F.col("_known")), F.when(_superseded(), F.lit("superseded")))
    return d.withColumn("rule", rule).where(F.col("rule").isNotNull()).select(*cols, "rule")


def declaration_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of raw declarations that fail validation."""
    t = PlantTables(spark, root)
    return rejected_declarations(t.declarations(), t.machines())


def _copy_number(key: str) -> Column:
    return F.row_number().over(Window.partitionBy(key).orderBy("received_at"))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows failing each quality rule per feed and month of arrival."""
    t = PlantTables(spark, root)
    known = machine_flags(t.machines())

    d = t.declarations().join(known, "machine_id", "left")
    copies = F.row_number().over(Window.partitionBy("decl_id", "version").orderBy("received_at"))
    d_rule = (F.when(copies > 1, F.lit("repeated_row"))
               .when(_superseded(), F.lit("superseded"))
               .otherwise(declaration_rule(F.col("_known"))))
    decl = d.select(F.lit("declarations").alias("feed"), d_rule.alias("rule"), "received_at")

    e = t.state_events().join(known, "machine_id", "left")
    e_rule = (F.when(_copy_number("event_id") > 1, F.lit("repeated_row"))
               .when(~code_upper("state").isin(*MACHINE_STATES), F.lit("unknown_state"))
               .when(F.col("_known").isNull(), F.lit("unknown_machine")))
    events = e.select(F.lit("state_events").alias("feed"), e_rule.alias("rule"), "received_at")

    r = t.telemetry()
    r_rule = (F.when(_copy_number("reading_id") > 1, F.lit("repeated_row"))
               .when(F.col("value").isNull(), F.lit("missing_value"))
               .when(F.col("value") == F.lit(SENTINEL_VALUE), F.lit("sentinel_value")))
    readings = r.select(F.lit("telemetry").alias("feed"), r_rule.alias("rule"), "received_at")

    failures = decl.unionByName(events).unionByName(readings).where(F.col("rule").isNotNull())
    return (failures.groupBy("feed", "rule", month_of("received_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


# Reference SQL (DuckDB) of the jobs above.

_DECLARATION_RULE_SQL = """CASE WHEN ts IS NULL THEN 'missing_time' WHEN total_qty < 0 THEN 'negative_quantity'
     WHEN scrap_qty IS NULL THEN 'missing_scrap' WHEN scrap_qty < 0 OR scrap_qty > total_qty THEN 'scrap_out_of_range'
     WHEN machine_id NOT IN (SELECT machine_id FROM machines) THEN 'unknown_machine' END"""

DECLARATION_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT decl_id, version, run_id, machine_id, product_id, ts, total_qty, scrap_qty, scrap_reason, operator_code,
         source, received_at,
         coalesce({_DECLARATION_RULE_SQL},
                  CASE WHEN version < max(version) OVER (PARTITION BY decl_id) THEN 'superseded' END) AS rule
  FROM declarations) d
WHERE rule IS NOT NULL"""

DATA_QUALITY_REPORT_SQL = f"""
WITH d AS (
  SELECT 'declarations' AS feed, received_at,
         CASE WHEN row_number() OVER (PARTITION BY decl_id, version ORDER BY received_at) > 1 THEN 'repeated_row'
              WHEN version < max(version) OVER (PARTITION BY decl_id) THEN 'superseded'
              ELSE {_DECLARATION_RULE_SQL} END AS rule
  FROM declarations),
e AS (
  SELECT 'state_events' AS feed, received_at,
         CASE WHEN row_number() OVER (PARTITION BY event_id ORDER BY received_at) > 1 THEN 'repeated_row'
              WHEN upper(trim(state)) NOT IN ('RUN', 'IDLE', 'SETUP', 'FAULT', 'OFF') THEN 'unknown_state'
              WHEN machine_id NOT IN (SELECT machine_id FROM machines) THEN 'unknown_machine' END AS rule
  FROM state_events),
t AS (
  SELECT 'telemetry' AS feed, received_at,
         CASE WHEN row_number() OVER (PARTITION BY reading_id ORDER BY received_at) > 1 THEN 'repeated_row'
              WHEN value IS NULL THEN 'missing_value' WHEN value = -9999.0 THEN 'sentinel_value' END AS rule
  FROM telemetry)
SELECT feed, rule, date_trunc('month', received_at)::DATE AS month, count(*)::BIGINT AS n_rows
FROM (SELECT * FROM d UNION ALL SELECT * FROM e UNION ALL SELECT * FROM t) x
WHERE rule IS NOT NULL GROUP BY 1, 2, 3"""
