"""Savings potential against peers and the actions recommended for the largest savings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.config import ANALYSIS_PERIOD, MICROS_PER_HOUR, Period
from plantlens.functions.numeric import exact, ratio
from plantlens.operators.intervals import state_intervals
from plantlens.plans.common import clean_decl
from plantlens.plans.reference_sql import CLEAN_DECL_CTE, INTERVALS_CTE, in_period, with_ctes
from plantlens.sources.readers import PlantTables


def machine_losses(t: PlantTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Per machine and loss type ('scrap', 'downtime'): ``rate`` and exact ``cost`` in cents (double).

    Scrap: scrap / total pieces and scrap pieces at unit cost.  Downtime:
    (planned - run) / planned time and downtime hours at the hourly cost;
    machines without an hourly cost are left out of it.
    """
    d = clean_decl(t, period).join(t.products().select("product_id", "unit_cost_cents"), "product_id", "left")
    scrap = d.groupBy("machine_id").agg(
        F.sum("total_qty").alias("_total"), F.sum("scrap_qty").alias("_scrap"),
        F.coalesce(F.sum(exact("scrap_qty") * F.col("unit_cost_cents")), F.lit(0)).alias("_cost"))
    scrap = scrap.select("machine_id", F.lit("scrap").alias("loss_type"), ratio("_scrap", "_total").alias("rate"),
                         F.col("_cost").cast("double").alias("cost"))
    iv = state_intervals(t.state_events(), period)
    s = F.col("state")
    time = iv.groupBy("machine_id").agg(
        F.sum(F.when(s != "OFF", F.col("dur_us")).otherwise(0)).alias("_planned"),
        F.sum(F.when(s.isin("IDLE", "SETUP", "FAULT"), F.col("dur_us")).otherwise(0)).alias("_down"))
    down = (time.join(t.machines().select("machine_id", "hourly_cost_cents"), "machine_id")
            .where(F.col("hourly_cost_cents").isNotNull())
            .select("machine_id", F.lit("downtime").alias("loss_type"), ratio("_down", "_planned").alias("rate"),
                    (exact("_down") * F.col("hourly_cost_cents") / MICROS_PER_HOUR).cast("double").alias("cost")))
    return scrap.unionByName(down).where(F.col("rate").isNotNull())


def _half_up(x: F.Column) -> F.Column:
    return F.floor(x + 0.5).cast("long")


def savings_potential(spark: SparkSession, root: str, q: float = 0.5,
                      period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Cost each machine would avoid at its line's ``q`` quantile loss rate, per loss type.

    ``saving = cost * max(0, 1 - target / rate)``: an estimate of the gap to
    peers, not a causal effect.
    """
    t = PlantTables(spark, root)
    losses = machine_losses(t, period).join(t.machines().select("machine_id", "line_code"), "machine_id", "left")
    peers = Window.partitionBy("line_code", "loss_type")
    out = losses.withColumn("target_rate", F.percentile("rate", q).over(peers))
    factor = F.greatest(F.lit(0.0), 1 - F.col("target_rate") / F.col("rate"))
    saving = F.when(F.col("rate") == 0, F.lit(0)).otherwise(_half_up(F.col("cost") * factor))
    return out.select("machine_id", "line_code", "loss_type", "rate", "target_rate",
                      _half_up(F.col("cost")).alias("cost_cents"), saving.alias("saving_cents"))


def recommended_actions(spark: SparkSession, root: str, k: int = 20,
                        period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """The ``k`` largest savings matched to the caller's action rules, with the owner to act."""
    t = PlantTables(spark, root)
    savings = savings_potential(spark, root, period=period)
    rules = t.action_rules()
    cond = ((savings["loss_type"] == rules["loss_type"]) & (rules["min_rate"] <= savings["rate"])
            & (rules["max_rate"].isNull() | (savings["rate"] < rules["max_rate"])))
    cands = savings.join(rules, cond).select(
        savings["machine_id"], savings["line_code"], savings["loss_type"], savings["rate"],
        savings["saving_cents"], rules["rule_id"], rules["action"], rules["owner_role"])
    order = [F.col("saving_cents").desc(), F.col("machine_id"), F.col("rule_id")]
    top = cands.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "machine_id", "line_code", "loss_type", "rate", "saving_cents", "rule_id", "action",
                    "owner_role"))


# Reference SQL (DuckDB) of the savings potential.

SAVINGS_POTENTIAL_SQL = with_ctes(INTERVALS_CTE, CLEAN_DECL_CTE) + f""",
s AS (SELECT machine_id, 'scrap' AS loss_type, sum(scrap_qty)::DOUBLE / nullif(sum(total_qty), 0) AS rate,
             coalesce(sum(scrap_qty * unit_cost_cents), 0)::DOUBLE AS cost
      FROM clean_decl LEFT JOIN products USING (product_id) WHERE {in_period('ts')} GROUP BY 1),
d AS (SELECT machine_id, 'downtime' AS loss_type,
             sum(dur_us) FILTER (WHERE state NOT IN ('RUN', 'OFF'))::DOUBLE / sum(dur_us) FILTER (WHERE state <> 'OFF') AS rate,
             sum(dur_us) FILTER (WHERE state NOT IN ('RUN', 'OFF')) / 3600000000.0 * any_value(hourly_cost_cents) AS cost
      FROM intervals JOIN machines USING (machine_id) WHERE hourly_cost_cents IS NOT NULL GROUP BY 1),
l AS (SELECT x.*, line_code, quantile_cont(rate, 0.5) OVER (PARTITION BY line_code, loss_type) AS target_rate
      FROM (SELECT * FROM s UNION ALL SELECT * FROM d) x LEFT JOIN machines USING (machine_id) WHERE rate IS NOT NULL)
SELECT machine_id, line_code, loss_type, rate, target_rate, floor(cost + 0.5)::BIGINT AS cost_cents,
       CASE WHEN rate = 0 THEN 0 ELSE floor(cost * greatest(0, 1 - target_rate / rate) + 0.5) END::BIGINT AS saving_cents
FROM l"""
