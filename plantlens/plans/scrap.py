"""Scrap: rates, costs, causes, shifts, operators and control charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.config import ANALYSIS_PERIOD, Period
from plantlens.functions.numeric import exact, ratio
from plantlens.functions.text import code_upper, family_label
from plantlens.functions.time import month_of, production_day, shift_label, week_start
from plantlens.operators.reasons import reason_map, with_cause
from plantlens.operators.stats import linear_trend, welch_test
from plantlens.plans.common import clean_decl, with_line
from plantlens.plans.reference_sql import CLEAN_DECL_CTE, in_period, with_ctes
from plantlens.sources.readers import PlantTables


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumn("scrap_rate", ratio("scrap_qty", "total_qty"))


def _piece_sums() -> list:
    return [F.sum("total_qty").alias("total_qty"), F.sum("scrap_qty").alias("scrap_qty")]


def scrap_rate_by_machine(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Scrap rate and yield per machine over the period, with the sums behind them."""
    d = clean_decl(PlantTables(spark, root), period)
    return (_rates(d.groupBy("machine_id").agg(*_piece_sums()))
            .withColumn("yield_rate", 1 - F.col("scrap_rate")))


def _scrap_cost(d: DataFrame, t: PlantTables) -> DataFrame:
    """Adds ``_cost`` (scrap pieces times unit cost, NULL when the cost is unknown) and ``family``."""
    products = t.products().select("product_id", family_label("family").alias("family"), "unit_cost_cents")
    return (d.join(products, "product_id", "left")
            .withColumn("_cost", exact("scrap_qty") * F.col("unit_cost_cents")))


def scrap_cost_by_family(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Money lost to scrap per product family and month; scrap without a known cost is counted apart."""
    t = PlantTables(spark, root)
    d = _scrap_cost(clean_decl(t, period), t)
    return (d.groupBy("family", month_of("ts").alias("month"))
            .agg(*_piece_sums(),
                 F.coalesce(F.sum("_cost"), F.lit(0)).cast("long").alias("scrap_cost_cents"),
                 F.sum(F.when(F.col("unit_cost_cents").isNull(), F.col("scrap_qty")).otherwise(0))
                  .alias("unknown_cost_scrap")))


def top_scrap_cost_machines(spark: SparkSession, root: str, k: int = 10,
                            period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """The ``k`` machines losing the most money to scrap (ties by machine id)."""
    t = PlantTables(spark, root)
    d = _scrap_cost(clean_decl(t, period), t)
    per_machine = d.groupBy("machine_id").agg(
        F.sum("scrap_qty").alias("scrap_qty"),
        F.coalesce(F.sum("_cost"), F.lit(0)).cast("long").alias("scrap_cost_cents"))
    top = per_machine.orderBy(F.col("scrap_cost_cents").desc(), F.col("machine_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("scrap_cost_cents").desc(), F.col("machine_id"))))
    return with_line(ranked, t).select("rank", "machine_id", "line_code", "scrap_qty", "scrap_cost_cents")


def operator_scrap_rate(spark: SparkSession, root: str, min_pieces: int = 1000,
                        period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Scrap rate per operator and machine type against the machine type's rate."""
    t = PlantTables(spark, root)
    d = (with_line(clean_decl(t, period).where(F.col("operator_code").isNotNull()), t, "machine_type")
         .withColumn("operator_code", code_upper("operator_code")))
    per_op = d.groupBy("operator_code", "machine_type").agg(*_piece_sums())
    per_type = (d.groupBy("machine_type").agg(*_piece_sums())
                .select("machine_type", ratio("scrap_qty", "total_qty").alias("type_rate")))
    return (_rates(per_op.where(F.col("total_qty") >= min_pieces))
            .join(per_type, "machine_type", "left")
            .withColumn("ratio", ratio("scrap_rate", "type_rate"))
            .select("operator_code", "machine_type", "total_qty", "scrap_qty", "scrap_rate", "type_rate",
                    "ratio"))


def scrap_by_shift(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD,
                   zone: str | None = None) -> DataFrame:
    """Scrap rate per line and shift (in UTC or on the wall clock of ``zone``) against the line's overall rate."""
    t = PlantTables(spark, root)
    d = with_line(clean_decl(t, period), t)
    per_shift = _rates(d.groupBy("line_code", shift_label("ts", zone).alias("shift")).agg(*_piece_sums()))
    line = Window.partitionBy("line_code")
    return (per_shift.withColumn("line_rate", ratio(F.sum("scrap_qty").over(line),
                                                    F.sum("total_qty").over(line)))
            .withColumn("delta", F.col("scrap_rate") - F.col("line_rate")))


def night_vs_day_scrap(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Welch t-test of machine-shift scrap rates, night (C) against morning (A), per line."""
    t = PlantTables(spark, root)
    d = with_line(clean_decl(t, period), t)
    samples = (d.groupBy("line_code", "machine_id", production_day("ts").alias("prod_day"),
                         shift_label("ts").alias("shift"))
               .agg(*_piece_sums())
               .where(F.col("total_qty") > 0)
               .withColumn("rate", F.col("scrap_qty") / F.col("total_qty")))
    out = welch_test(samples, ["line_code"], "shift", "C", "A", "rate")
    return out.select("line_code", F.col("n_a").alias("n_night"), F.col("n_b").alias("n_morning"),
                      F.col("mean_a").alias("mean_night"), F.col("mean_b").alias("mean_morning"),
                      "diff", "t_stat", "df")


def _daily_machine(d: DataFrame) -> DataFrame:
    return d.groupBy("machine_id", F.to_date("ts").alias("day")).agg(*_piece_sums())


def rolling_scrap_rate_7d(spark: SparkSession, root: str, days: int = 7,
                          period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Scrap rate over each machine's trailing calendar days, for every day it declared pieces.

    The window runs over per-day sums, a table bounded by machines x days.
    """
    daily = _daily_machine(clean_decl(PlantTables(spark, root), period))
    w = (Window.partitionBy("machine_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return (daily.select("machine_id", "day",
                         F.sum("total_qty").over(w).alias("total_7d"),
                         F.sum("scrap_qty").over(w).alias("scrap_7d"),
                         F.count(F.lit(1)).over(w).cast("int").alias("active_days"))
            .withColumn("rate_7d", ratio("scrap_7d", "total_7d"))
            .select("machine_id", "day", "total_7d", "scrap_7d", "rate_7d", "active_days"))


def scrap_trend_by_machine(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Least-squares trend of each machine's daily scrap rate: slope per day, intercept, R² and t."""
    daily = (_daily_machine(clean_decl(PlantTables(spark, root), period))
             .where(F.col("total_qty") > 0)
             .select("machine_id",
                     F.date_diff("day", period.start_date()).cast("double").alias("x"),
                     (F.col("scrap_qty") / F.col("total_qty")).alias("y")))
    return linear_trend(daily, ["machine_id"], "x", "y")


def scrap_p_chart_weekly(spark: SparkSession, root: str, k: float = 3.0,
                         period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Weeks whose scrap rate lies outside ``p ± k·sqrt(p(1-p)/n)`` around the machine's pooled rate."""
    d = clean_decl(PlantTables(spark, root), period)
    weekly = (d.groupBy("machine_id", week_start("ts").alias("week")).agg(*_piece_sums())
              .where(F.col("total_qty") > 0))
    machine = Window.partitionBy("machine_id")
    p = F.sum("scrap_qty").over(machine) / F.sum("total_qty").over(machine)
    sigma = F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("n"))
    chart = (weekly.select("machine_id", "week", F.col("total_qty").alias("n"), "scrap_qty",
                           (F.col("scrap_qty") / F.col("total_qty")).alias("rate"), p.alias("p"))
             .withColumn("lcl", F.greatest(F.lit(0.0), F.col("p") - k * sigma))
             .withColumn("ucl", F.least(F.lit(1.0), F.col("p") + k * sigma)))
    return (chart.withColumn("direction", F.when(F.col("rate") > F.col("ucl"), F.lit("high"))
                             .when(F.col("rate") < F.col("lcl"), F.lit("low")))
            .where(F.col("direction").isNotNull()))


def normalize_scrap_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct typed scrap reason with its canonical code and how many raw rows carry it."""
    t = PlantTables(spark, root)
    d = t.declarations().where(F.col("scrap_reason").isNotNull())
    counts = d.groupBy("scrap_reason").agg(F.count(F.lit(1)).alias("rows"))
    mapping = reason_map(counts, t.scrap_reasons())
    return (counts.join(mapping, "scrap_reason")
            .select(F.col("scrap_reason").alias("raw_text"), "code", "rows"))


def _scrapped(t: PlantTables, period: Period) -> DataFrame:
    return with_cause(clean_decl(t, period).where(F.col("scrap_qty") > 0), t.scrap_reasons())


def scrap_pareto_by_line(spark: SparkSession, root: str, cut: float = 0.8,
                         period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Scrap causes per line by descending scrap, with cumulative share and a major-cause flag."""
    t = PlantTables(spark, root)
    d = with_line(_scrapped(t, period), t)
    per_cause = d.groupBy("line_code", "cause").agg(F.sum("scrap_qty").alias("scrap_qty"))
    order = Window.partitionBy("line_code").orderBy(F.col("scrap_qty").desc(), F.col("cause"))
    line = Window.partitionBy("line_code")
    return (per_cause
            .withColumn("rank", F.row_number().over(order).cast("long"))
            .withColumn("share", F.col("scrap_qty") / F.sum("scrap_qty").over(line))
            .withColumn("cum_share", F.sum("scrap_qty").over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                / F.sum("scrap_qty").over(line))
            .withColumn("is_major", (F.col("cum_share") - F.col("share")) < cut))


def scrap_reason_monthly(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Scrap pieces per canonical cause and month with the change on the previous month."""
    t = PlantTables(spark, root)
    monthly = (_scrapped(t, period).groupBy("cause", month_of("ts").alias("month"))
               .agg(F.sum("scrap_qty").alias("scrap_qty")))
    prev = monthly.select("cause", F.add_months("month", 1).alias("month"),
                          F.col("scrap_qty").alias("prev_qty"))
    return (monthly.join(prev, ["cause", "month"], "left")
            .withColumn("change", F.col("scrap_qty") - F.col("prev_qty")))


def scrap_by_category(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Scrap pieces per month, cause category and rework flag, with the share of the month's scrap."""
    t = PlantTables(spark, root)
    d = _scrapped(t, period)
    per = (d.groupBy(month_of("ts").alias("month"),
                     F.coalesce(F.col("category"), F.lit("unclassified")).alias("category"),
                     "counts_as_rework")
           .agg(F.sum("scrap_qty").alias("scrap_qty")))
    month = Window.partitionBy("month")
    return per.withColumn("share", F.col("scrap_qty") / F.sum("scrap_qty").over(month))


# Reference SQL (DuckDB) of the jobs above.

SCRAP_RATE_BY_MACHINE_SQL = with_ctes(CLEAN_DECL_CTE) + f"""
SELECT machine_id, sum(total_qty)::BIGINT AS total_qty, sum(scrap_qty)::BIGINT AS scrap_qty,
       sum(scrap_qty)::DOUBLE / nullif(sum(total_qty), 0) AS scrap_rate,
       1 - sum(scrap_qty)::DOUBLE / nullif(sum(total_qty), 0) AS yield_rate
FROM clean_decl WHERE {in_period('ts')} GROUP BY machine_id"""

SCRAP_COST_BY_FAMILY_SQL = with_ctes(CLEAN_DECL_CTE) + f"""
SELECT upper(substr(trim(p.family), 1, 1)) || lower(substr(trim(p.family), 2)) AS family,
       date_trunc('month', d.ts)::DATE AS month, sum(d.total_qty)::BIGINT AS total_qty,
       sum(d.scrap_qty)::BIGINT AS scrap_qty, coalesce(sum(d.scrap_qty * p.unit_cost_cents), 0)::BIGINT AS scrap_cost_cents,
       sum(CASE WHEN p.unit_cost_cents IS NULL THEN d.scrap_qty ELSE 0 END)::BIGINT AS unknown_cost_scrap
FROM clean_decl d LEFT JOIN products p USING (product_id) WHERE {in_period('d.ts')} GROUP BY 1, 2"""

TOP_SCRAP_COST_MACHINES_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
per AS (SELECT d.machine_id, sum(d.scrap_qty)::BIGINT AS scrap_qty,
               coalesce(sum(d.scrap_qty * p.unit_cost_cents), 0)::BIGINT AS scrap_cost_cents
        FROM clean_decl d LEFT JOIN products p USING (product_id) WHERE {in_period('d.ts')} GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY scrap_cost_cents DESC, machine_id)::INTEGER AS rank FROM per)
SELECT rank, r.machine_id, m.line_code, scrap_qty, scrap_cost_cents
FROM ranked r LEFT JOIN machines m USING (machine_id) WHERE rank <= 10"""

OPERATOR_SCRAP_RATE_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
d AS (SELECT upper(trim(operator_code)) AS operator_code, m.machine_type, total_qty, scrap_qty
      FROM clean_decl c JOIN machines m USING (machine_id)
      WHERE {in_period('c.ts')} AND operator_code IS NOT NULL),
per AS (SELECT operator_code, machine_type, sum(total_qty)::BIGINT AS total_qty, sum(scrap_qty)::BIGINT AS scrap_qty
        FROM d GROUP BY 1, 2),
typ AS (SELECT machine_type, sum(scrap_qty)::DOUBLE / nullif(sum(total_qty), 0) AS type_rate FROM d GROUP BY 1)
SELECT operator_code, machine_type, total_qty, scrap_qty, scrap_qty::DOUBLE / nullif(total_qty, 0) AS scrap_rate,
       type_rate, (scrap_qty::DOUBLE / nullif(total_qty, 0)) / nullif(type_rate, 0) AS ratio
FROM per JOIN typ USING (machine_type) WHERE total_qty >= 1000"""

_SHIFT_SQL = ("CASE WHEN hour(ts) >= 6 AND hour(ts) < 14 THEN 'A' WHEN hour(ts) >= 14 AND hour(ts) < 22 THEN 'B' "
              "ELSE 'C' END")

SCRAP_BY_SHIFT_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
per AS (SELECT m.line_code, {_SHIFT_SQL} AS shift, sum(total_qty)::BIGINT AS total_qty,
               sum(scrap_qty)::BIGINT AS scrap_qty
        FROM clean_decl d JOIN machines m USING (machine_id) WHERE {in_period('d.ts')} GROUP BY 1, 2)
SELECT line_code, shift, total_qty, scrap_qty, scrap_qty::DOUBLE / nullif(total_qty, 0) AS scrap_rate,
       sum(scrap_qty) OVER l::DOUBLE / nullif(sum(total_qty) OVER l, 0) AS line_rate,
       scrap_qty::DOUBLE / nullif(total_qty, 0) - sum(scrap_qty) OVER l::DOUBLE / nullif(sum(total_qty) OVER l, 0)
         AS delta
FROM per WINDOW l AS (PARTITION BY line_code)"""

NIGHT_VS_DAY_SCRAP_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
samples AS (
  SELECT m.line_code, {_SHIFT_SQL} AS shift, sum(scrap_qty)::DOUBLE / sum(total_qty) AS rate
  FROM clean_decl d JOIN machines m USING (machine_id) WHERE {in_period('d.ts')}
  GROUP BY m.line_code, d.machine_id, CASE WHEN hour(ts) < 6 THEN CAST(ts AS DATE) - 1 ELSE CAST(ts AS DATE) END, 2
  HAVING sum(total_qty) > 0),
s AS (SELECT line_code,
             count(rate) FILTER (WHERE shift = 'C') AS n_c, avg(rate) FILTER (WHERE shift = 'C') AS m_c,
             var_samp(rate) FILTER (WHERE shift = 'C') AS v_c,
             count(rate) FILTER (WHERE shift = 'A') AS n_a, avg(rate) FILTER (WHERE shift = 'A') AS m_a,
             var_samp(rate) FILTER (WHERE shift = 'A') AS v_a
      FROM samples WHERE shift IN ('A', 'C') GROUP BY 1)
SELECT line_code, n_c::BIGINT AS n_night, n_a::BIGINT AS n_morning, m_c AS mean_night, m_a AS mean_morning,
       m_c - m_a AS diff,
       CASE WHEN n_c >= 2 AND n_a >= 2 AND v_c / n_c + v_a / n_a > 0
            THEN (m_c - m_a) / sqrt(v_c / n_c + v_a / n_a) END AS t_stat,
       CASE WHEN n_c >= 2 AND n_a >= 2 AND v_c / n_c + v_a / n_a > 0
            THEN power(v_c / n_c + v_a / n_a, 2) / (power(v_c / n_c, 2) / (n_c - 1) + power(v_a / n_a, 2) / (n_a - 1))
       END AS df
FROM s"""

_DAILY_MACHINE_SQL = f"""daily AS (
  SELECT machine_id, CAST(ts AS DATE) AS day, sum(total_qty) AS total_qty, sum(scrap_qty) AS scrap_qty
  FROM clean_decl WHERE {in_period('ts')} GROUP BY 1, 2)"""

ROLLING_SCRAP_RATE_7D_SQL = with_ctes(CLEAN_DECL_CTE, _DAILY_MACHINE_SQL) + """
SELECT machine_id, day, sum(total_qty) OVER w::BIGINT AS total_7d, sum(scrap_qty) OVER w::BIGINT AS scrap_7d,
       sum(scrap_qty) OVER w::DOUBLE / nullif(sum(total_qty) OVER w, 0) AS rate_7d,
       count(*) OVER w::INTEGER AS active_days
FROM daily WINDOW w AS (PARTITION BY machine_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

SCRAP_TREND_BY_MACHINE_SQL = with_ctes(CLEAN_DECL_CTE, _DAILY_MACHINE_SQL) + """,
pts AS (SELECT machine_id, (day - DATE '2018-09-10')::DOUBLE AS x, scrap_qty::DOUBLE / total_qty AS y
        FROM daily WHERE total_qty > 0),
s AS (SELECT machine_id, count(*)::BIGINT AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy,
             covar_pop(x, y) AS cxy FROM pts GROUP BY 1),
f AS (SELECT machine_id, n, mx, my,
             CASE WHEN n >= 3 AND vx > 0 THEN cxy / vx END AS slope,
             CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2 FROM s)
SELECT machine_id, n, slope, my - slope * mx AS intercept, r2,
       CASE WHEN r2 < 1 THEN sign(slope) * sqrt(r2) * sqrt((n - 2) / (1 - r2)) END AS t_stat FROM f"""

SCRAP_P_CHART_WEEKLY_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
weekly AS (SELECT machine_id, (CAST(ts AS DATE) - CAST(isodow(CAST(ts AS DATE)) - 1 AS INTEGER))::DATE AS week,
                  sum(total_qty)::BIGINT AS n, sum(scrap_qty)::BIGINT AS scrap_qty
           FROM clean_decl WHERE {in_period('ts')} GROUP BY 1, 2 HAVING sum(total_qty) > 0),
c AS (SELECT *, scrap_qty::DOUBLE / n AS rate,
             sum(scrap_qty) OVER (PARTITION BY machine_id)::DOUBLE / sum(n) OVER (PARTITION BY machine_id) AS p
      FROM weekly),
l AS (SELECT *, greatest(0.0, p - 3 * sqrt(p * (1 - p) / n)) AS lcl, least(1.0, p + 3 * sqrt(p * (1 - p) / n)) AS ucl
      FROM c)
SELECT machine_id, week, n, scrap_qty, rate, p, lcl, ucl, CASE WHEN rate > ucl THEN 'high' ELSE 'low' END AS direction
FROM l WHERE rate < lcl OR rate > ucl"""
