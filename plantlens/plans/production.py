"""Production output: clean declaration tables, daily and monthly output, trends and mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.config import ANALYSIS_PERIOD, Period
from plantlens.functions.numeric import ratio
from plantlens.functions.text import family_label
from plantlens.functions.time import iso_weekday, month_of, production_day, shift_label, week_start
from plantlens.plans.common import clean_decl, with_line
from plantlens.plans.reference_sql import CLEAN_DECL_CTE, in_period, with_ctes
from plantlens.sources.readers import PlantTables


def declarations_in_period(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Clean declarations whose time lies in the analysis period."""
    t = PlantTables(spark, root)
    return clean_decl(t, period).select("decl_id", "machine_id", "product_id", "run_id", "ts",
                                        "total_qty", "scrap_qty")


def latest_declarations(spark: SparkSession, root: str) -> DataFrame:
    """The last version of each declaration before any validation, with how many versions were seen."""
    d = PlantTables(spark, root).declarations()
    w = Window.partitionBy("decl_id")
    ranked = (d.withColumn("_rank", F.row_number().over(w.orderBy(F.col("version").desc())))
               .withColumn("versions_seen", F.size(F.collect_set("version").over(w)).cast("long")))
    return (ranked.where(F.col("_rank") == 1)
            .select("decl_id", "version", "versions_seen", "machine_id", "ts", "total_qty", "scrap_qty",
                    "received_at"))


def enriched_declarations(spark: SparkSession, root: str) -> DataFrame:
    """Clean declarations with line, machine type, hourly cost, product family and unit cost."""
    t = PlantTables(spark, root)
    products = t.products().select("product_id", family_label("family").alias("family"), "unit_cost_cents")
    d = with_line(clean_decl(t), t, "line_code", "machine_type", "hourly_cost_cents")
    return (d.join(products, "product_id", "left")
            .select("decl_id", "machine_id", "product_id", "ts", "total_qty", "scrap_qty", "line_code",
                    "machine_type", "hourly_cost_cents", "family", "unit_cost_cents"))


def declaration_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Shift, production day, ISO week start and month of each clean declaration (UTC shifts)."""
    d = clean_decl(PlantTables(spark, root))
    day = production_day("ts")
    return d.select("decl_id", "ts", shift_label("ts").alias("shift"), day.alias("prod_day"),
                    week_start(day).alias("week_start"), month_of(day).alias("month"))


def production_summary_daily(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Total, good and scrap pieces and declaring machines per line and UTC day."""
    t = PlantTables(spark, root)
    d = with_line(clean_decl(t, period), t)
    return (d.groupBy("line_code", F.to_date("ts").alias("day"))
            .agg(F.sum("total_qty").alias("total_qty"), F.sum("scrap_qty").alias("scrap_qty"),
                 F.sum("good_qty").alias("good_qty"),
                 F.count_distinct("machine_id").cast("long").alias("machines")))


def _monthly_good(d: DataFrame, key: str) -> DataFrame:
    return d.groupBy(key, month_of("ts").alias("month")).agg(F.sum("good_qty").alias("good_qty"))


def _compare_with_earlier(cur: DataFrame, key: str, months_back: int, prev_name: str) -> DataFrame:
    """Join each period with the one ``months_back`` earlier; a missing period gives NULL, not a bridge."""
    prev = cur.select(key, F.add_months("month", months_back).alias("month"),
                      F.col("good_qty").alias(prev_name))
    return (cur.join(prev, [key, "month"], "left")
            .withColumn("change", F.col("good_qty") - F.col(prev_name))
            .withColumn("rel_change", ratio("change", prev_name)))


def output_month_over_month(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Each machine's good output per month with the change on the previous calendar month."""
    monthly = _monthly_good(clean_decl(PlantTables(spark, root), period), "machine_id")
    return _compare_with_earlier(monthly, "machine_id", 1, "prev_good").select(
        "machine_id", "month", "good_qty", "prev_good", "change", "rel_change")


def output_year_over_year(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Each line's good output per month against the same month a year earlier."""
    t = PlantTables(spark, root)
    monthly = _monthly_good(with_line(clean_decl(t, period), t), "line_code")
    return _compare_with_earlier(monthly, "line_code", 12, "prev_year_good").select(
        "line_code", "month", "good_qty", "prev_year_good", "change", "rel_change")


def product_mix_monthly(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Each product family's share of a line's good output per month ('Unknown' for unlisted products)."""
    t = PlantTables(spark, root)
    products = t.products().select("product_id", family_label("family").alias("family"))
    d = with_line(clean_decl(t, period), t).join(products, "product_id", "left")
    mix = (d.groupBy("line_code", month_of("ts").alias("month"),
                     F.coalesce(F.col("family"), F.lit("Unknown")).alias("family"))
           .agg(F.sum("good_qty").alias("good_qty")))
    line_month = Window.partitionBy("line_code", "month")
    return mix.withColumn("share", ratio(F.col("good_qty"), F.sum("good_qty").over(line_month)))


def cumulative_output_month_to_date(spark: SparkSession, root: str,
                                    period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Daily good output per line with its running total since the first of the month."""
    t = PlantTables(spark, root)
    daily = (with_line(clean_decl(t, period), t)
             .groupBy("line_code", F.to_date("ts").alias("day"))
             .agg(F.sum("good_qty").alias("good_qty")))
    mtd = (Window.partitionBy("line_code", month_of("day")).orderBy("day")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("month_to_date", F.sum("good_qty").over(mtd))


def output_weekday_profile(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Mean daily good output per line and ISO weekday, relative to the line's mean daily output."""
    t = PlantTables(spark, root)
    daily = (with_line(clean_decl(t, period), t)
             .groupBy("line_code", F.to_date("ts").alias("day"))
             .agg(F.sum("good_qty").alias("good")))
    per_day = daily.groupBy("line_code", iso_weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("good").alias("_good"))
    line = Window.partitionBy("line_code")
    overall = F.sum("_good").over(line) / F.sum("n_days").over(line)
    return (per_day.withColumn("mean_good", F.col("_good") / F.col("n_days"))
            .withColumn("index", ratio(F.col("mean_good"), overall))
            .select("line_code", "weekday", "n_days", "mean_good", "index"))


def output_season_profile(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Mean daily good output per line in each hour of the day and each calendar month, relative to the line's mean.

    An hour's output is averaged over all the line's days and its index scaled
    by 24, so that 1 means an average hour; a month's is averaged over its own days.
    """
    t = PlantTables(spark, root)
    hourly = (with_line(clean_decl(t, period), t)
              .groupBy("line_code", F.to_date("ts").alias("day"), F.hour("ts").alias("slot"))
              .agg(F.sum("good_qty").alias("good")))
    daily = hourly.groupBy("line_code", "day").agg(F.sum("good").alias("good"))
    months = (daily.groupBy("line_code", F.month("day").alias("slot"))
              .agg(F.count(F.lit(1)).alias("n_days"), F.sum("good").alias("good")))
    lines = months.groupBy("line_code").agg(
        F.sum("n_days").alias("line_days"), (F.sum("good") / F.sum("n_days")).alias("line_mean"))
    hours = (lines.select("line_code", F.col("line_days").alias("n_days"),
                          F.explode(F.sequence(F.lit(0), F.lit(23))).alias("slot"))
             .join(hourly.groupBy("line_code", "slot").agg(F.sum("good").alias("good")), ["line_code", "slot"], "left"))
    slots = (hours.select("line_code", F.lit("hour").alias("season"), "slot", "n_days", "good", F.lit(24).alias("scale"))
             .union(months.select("line_code", F.lit("month"), "slot", "n_days", "good", F.lit(1))))
    return (slots.join(lines, "line_code")
            .withColumn("mean_good", F.coalesce("good", F.lit(0)) / F.col("n_days"))
            .select("line_code", "season", "slot", "n_days", "mean_good",
                    ratio(F.col("mean_good") * F.col("scale"), "line_mean").alias("index")))


def approx_distinct_products(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD,
                             rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products per line and month (HyperLogLog++, relative error ``rsd``)."""
    t = PlantTables(spark, root)
    d = with_line(clean_decl(t, period).where(F.col("product_id").isNotNull()), t)
    return (d.groupBy("line_code", month_of("ts").alias("month"))
            .agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("products")))


# Reference SQL (DuckDB) of the jobs above.

_FAMILY_SQL = "upper(substr(trim(p.family), 1, 1)) || lower(substr(trim(p.family), 2))"

DECLARATIONS_IN_PERIOD_SQL = with_ctes(CLEAN_DECL_CTE) + f"""
SELECT decl_id, machine_id, product_id, run_id, ts, total_qty, scrap_qty FROM clean_decl WHERE {in_period('ts')}"""

LATEST_DECLARATIONS_SQL = """
SELECT decl_id, version, versions_seen, machine_id, ts, total_qty, scrap_qty, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY decl_id ORDER BY version DESC) AS rn_,
         (count(DISTINCT version) OVER (PARTITION BY decl_id))::BIGINT AS versions_seen
  FROM declarations) d WHERE rn_ = 1"""

ENRICHED_DECLARATIONS_SQL = with_ctes(CLEAN_DECL_CTE) + f"""
SELECT d.decl_id, d.machine_id, d.product_id, d.ts, d.total_qty, d.scrap_qty, m.line_code, m.machine_type,
       m.hourly_cost_cents, {_FAMILY_SQL} AS family, p.unit_cost_cents
FROM clean_decl d JOIN machines m USING (machine_id) LEFT JOIN products p USING (product_id)"""

DECLARATION_CALENDAR_SQL = with_ctes(CLEAN_DECL_CTE) + """
SELECT decl_id, ts, shift, prod_day, (prod_day - CAST(isodow(prod_day) - 1 AS INTEGER))::DATE AS week_start,
       date_trunc('month', prod_day)::DATE AS month
FROM (SELECT decl_id, ts,
             CASE WHEN hour(ts) >= 6 AND hour(ts) < 14 THEN 'A' WHEN hour(ts) >= 14 AND hour(ts) < 22 THEN 'B'
                  ELSE 'C' END AS shift,
             CASE WHEN hour(ts) < 6 THEN CAST(ts AS DATE) - 1 ELSE CAST(ts AS DATE) END::DATE AS prod_day
      FROM clean_decl) x"""

PRODUCTION_SUMMARY_DAILY_SQL = with_ctes(CLEAN_DECL_CTE) + f"""
SELECT m.line_code, CAST(d.ts AS DATE) AS day, sum(total_qty)::BIGINT AS total_qty,
       sum(scrap_qty)::BIGINT AS scrap_qty, sum(good_qty)::BIGINT AS good_qty,
       count(DISTINCT d.machine_id)::BIGINT AS machines
FROM clean_decl d JOIN machines m USING (machine_id) WHERE {in_period('d.ts')} GROUP BY 1, 2"""

OUTPUT_MONTH_OVER_MONTH_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
monthly AS (SELECT machine_id, date_trunc('month', ts)::DATE AS month, sum(good_qty)::BIGINT AS good_qty
            FROM clean_decl WHERE {in_period('ts')} GROUP BY 1, 2)
SELECT c.machine_id, c.month, c.good_qty, p.good_qty AS prev_good, c.good_qty - p.good_qty AS change,
       (c.good_qty - p.good_qty)::DOUBLE / nullif(p.good_qty, 0) AS rel_change
FROM monthly c LEFT JOIN monthly p ON p.machine_id = c.machine_id AND p.month + INTERVAL 1 MONTH = c.month"""

OUTPUT_YEAR_OVER_YEAR_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
monthly AS (SELECT m.line_code, date_trunc('month', d.ts)::DATE AS month, sum(good_qty)::BIGINT AS good_qty
            FROM clean_decl d JOIN machines m USING (machine_id) WHERE {in_period('d.ts')} GROUP BY 1, 2)
SELECT c.line_code, c.month, c.good_qty, p.good_qty AS prev_year_good, c.good_qty - p.good_qty AS change,
       (c.good_qty - p.good_qty)::DOUBLE / nullif(p.good_qty, 0) AS rel_change
FROM monthly c LEFT JOIN monthly p ON p.line_code = c.line_code AND p.month + INTERVAL 12 MONTH = c.month"""

PRODUCT_MIX_MONTHLY_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
mix AS (SELECT m.line_code, date_trunc('month', d.ts)::DATE AS month, coalesce({_FAMILY_SQL}, 'Unknown') AS family,
               sum(good_qty)::BIGINT AS good_qty
        FROM clean_decl d JOIN machines m USING (machine_id) LEFT JOIN products p USING (product_id)
        WHERE {in_period('d.ts')} GROUP BY 1, 2, 3)
SELECT *, good_qty::DOUBLE / nullif(sum(good_qty) OVER (PARTITION BY line_code, month), 0) AS share FROM mix"""

CUMULATIVE_OUTPUT_MONTH_TO_DATE_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
daily AS (SELECT m.line_code, CAST(d.ts AS DATE) AS day, sum(good_qty)::BIGINT AS good_qty
          FROM clean_decl d JOIN machines m USING (machine_id) WHERE {in_period('d.ts')} GROUP BY 1, 2)
SELECT *, (sum(good_qty) OVER (PARTITION BY line_code, date_trunc('month', day) ORDER BY day))::BIGINT
          AS month_to_date FROM daily"""

OUTPUT_WEEKDAY_PROFILE_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
daily AS (SELECT m.line_code, CAST(d.ts AS DATE) AS day, sum(good_qty) AS good
          FROM clean_decl d JOIN machines m USING (machine_id) WHERE {in_period('d.ts')} GROUP BY 1, 2),
per AS (SELECT line_code, isodow(day)::INTEGER AS weekday, count(*)::BIGINT AS n_days, avg(good) AS mean_good
        FROM daily GROUP BY 1, 2),
overall AS (SELECT line_code, avg(good) AS line_mean FROM daily GROUP BY 1)
SELECT per.line_code, weekday, n_days, mean_good, mean_good / nullif(line_mean, 0) AS index
FROM per JOIN overall USING (line_code)"""

OUTPUT_SEASON_PROFILE_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
d AS (SELECT line_code, ts, good_qty FROM clean_decl JOIN machines USING (machine_id) WHERE {in_period('ts')}),
l AS (SELECT line_code, count(DISTINCT ts::DATE) AS days, sum(good_qty) / count(DISTINCT ts::DATE) AS mean FROM d GROUP BY 1),
h AS (SELECT l.line_code, 'hour' AS season, s.slot::INTEGER AS slot, any_value(l.days) AS n_days,
             coalesce(sum(d.good_qty), 0) / any_value(l.days) AS mean_good, 24 AS scale
      FROM l CROSS JOIN range(24) s(slot) LEFT JOIN d ON d.line_code = l.line_code AND hour(d.ts) = s.slot GROUP BY 1, 2, 3),
m AS (SELECT line_code, 'month' AS season, month(ts)::INTEGER AS slot, count(DISTINCT ts::DATE) AS n_days,
             sum(good_qty) / count(DISTINCT ts::DATE) AS mean_good, 1 AS scale FROM d GROUP BY 1, 2, 3)
SELECT line_code, season, slot, n_days, mean_good, mean_good * scale / nullif(l.mean, 0) AS index
FROM (SELECT * FROM h UNION ALL SELECT * FROM m) x JOIN l USING (line_code)"""
