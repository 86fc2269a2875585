"""Machine efficiency: state time, OEE, downtime episodes, reliability, downtime cost and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.config import ANALYSIS_PERIOD, MICROS_PER_HOUR, Period
from plantlens.functions.numeric import div_round_half_up, exact, ratio
from plantlens.functions.text import code_upper
from plantlens.functions.time import add_micros, iso_weekday, month_of, shift_label
from plantlens.operators.intervals import cut_intervals, downtime_episodes, state_intervals
from plantlens.operators.joins import range_join
from plantlens.operators.oee import oee_sums, state_time, with_oee_ratios
from plantlens.operators.stats import linear_trend
from plantlens.plans.common import clean_decl
from plantlens.plans.reference_sql import (
    CLEAN_DECL_CTE,
    CLEAN_READINGS_CTE,
    DAY_PIECES_CTE,
    EPISODES_CTE,
    INTERVALS_CTE,
    OEE_RATIOS,
    in_period,
    oee_cte,
    with_ctes,
)
from plantlens.sources.clean import readings
from plantlens.sources.readers import PlantTables

MICRO_STOP_US = 300 * 1_000_000


def _hours(c) -> F.Column:
    return (F.col(c) if isinstance(c, str) else c) / F.lit(float(MICROS_PER_HOUR))


def _intervals(t: PlantTables, period: Period) -> DataFrame:
    return state_intervals(t.state_events(), period)


def clipped_state_intervals(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Closed state intervals per machine, clipped to the analysis period."""
    return _intervals(PlantTables(spark, root), period).select(
        "event_id", "machine_id", "state", "reason_code", "start_ts", "end_ts", "dur_us")


def state_intervals_by_day(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """State intervals cut at UTC midnights, one piece per interval and day."""
    pieces = cut_intervals(_intervals(PlantTables(spark, root), period), "day")
    return pieces.select("event_id", "machine_id", "day", "state", "start_ts", "end_ts", "dur_us")


def time_in_state_daily(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Microseconds per state, planned time and availability per machine and UTC day."""
    daily = state_time(_intervals(PlantTables(spark, root), period))
    return daily.select("machine_id", "day", "run_us", "idle_us", "setup_us", "fault_us", "off_us",
                        "planned_us", ratio("run_us", "planned_us").alias("availability"))


def downtime_episode_list(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Downtime episodes: adjacent intervals of one machine in the same downtime state, merged."""
    return downtime_episodes(_intervals(PlantTables(spark, root), period)).select(
        "machine_id", "state", "start_ts", "end_ts", "dur_us", "n_events", "reason_code")


def micro_stops(spark: SparkSession, root: str, limit_s: int = 300,
                period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """IDLE and FAULT episodes shorter than ``limit_s`` per machine and month, and their share of stop time."""
    ep = (downtime_episodes(_intervals(PlantTables(spark, root), period), ("IDLE", "FAULT"))
          .withColumn("month", month_of("start_ts")))
    short = F.col("dur_us") < limit_s * 1_000_000
    per = ep.groupBy("machine_id", "month").agg(
        F.count(F.when(short, 1)).alias("n_stops"),
        F.sum(F.when(short, F.col("dur_us")).otherwise(0)).alias("total_us"),
        F.sum("dur_us").alias("_all_us"))
    return (per.where(F.col("n_stops") > 0)
            .withColumn("share", ratio("total_us", "_all_us")).drop("_all_us"))


def reliability_by_machine(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Fault episodes, MTBF (run hours per fault) and MTTR (fault minutes per fault) per machine."""
    t = PlantTables(spark, root)
    iv = _intervals(t, period)
    time = iv.groupBy("machine_id").agg(
        F.sum(F.when(F.col("state") == "RUN", F.col("dur_us")).otherwise(0)).alias("_run_us"),
        F.sum(F.when(F.col("state") == "FAULT", F.col("dur_us")).otherwise(0)).alias("_fault_us"))
    faults = (downtime_episodes(iv, ("FAULT",)).groupBy("machine_id")
              .agg(F.count(F.lit(1)).alias("_faults")))
    out = (t.machines().select("machine_id")
           .join(time, "machine_id", "left").join(faults, "machine_id", "left")
           .select("machine_id",
                   F.coalesce("_faults", F.lit(0)).cast("long").alias("faults"),
                   _hours(F.coalesce("_run_us", F.lit(0))).alias("run_hours"),
                   _hours(F.coalesce("_fault_us", F.lit(0))).alias("fault_hours")))
    return (out.withColumn("mtbf_hours", ratio("run_hours", "faults"))
            .withColumn("mttr_minutes", ratio(F.col("fault_hours") * 60, F.col("faults"))))


def mtbf_trend_monthly(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Run hours per fault of each machine and month, preventive orders closed in it, and the trend over the months.

    A fault counts in the month it starts.  ``trend_hours`` is the least-squares
    slope over the machine's months with faults: hours gained per month, NULL
    below three such months.
    """
    t = PlantTables(spark, root)
    iv = _intervals(t, period)
    run_us = F.sum(F.when(F.col("state") == "RUN", F.col("dur_us")).otherwise(0))
    time = cut_intervals(iv, "month").groupBy("machine_id", "month").agg(_hours(run_us).alias("run_hours"))
    faults = (downtime_episodes(iv, ("FAULT",)).groupBy("machine_id", month_of("start_ts").alias("month"))
              .agg(F.count(F.lit(1)).alias("_faults")))
    orders = (t.maintenance().where((code_upper("kind") == "PREVENTIVE") & F.col("closed_at").isNotNull())
              .groupBy("machine_id", month_of("closed_at").alias("month")).agg(F.count(F.lit(1)).alias("_orders")))
    months = (time.join(faults, ["machine_id", "month"], "left").join(orders, ["machine_id", "month"], "left")
              .select("machine_id", "month", F.coalesce("_faults", F.lit(0)).alias("faults"), "run_hours",
                      ratio("run_hours", F.coalesce("_faults", F.lit(0))).alias("mtbf_hours"),
                      F.coalesce("_orders", F.lit(0)).alias("preventive_orders")))
    points = (months.where(F.col("mtbf_hours").isNotNull())
              .withColumn("_x", (F.year("month") * 12 + F.month("month")).cast("double")))
    trend = linear_trend(points, ["machine_id"], "_x", "mtbf_hours")
    return months.join(trend.select("machine_id", F.col("slope").alias("trend_hours")), "machine_id", "left")


def downtime_cost_by_reason(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Downtime hours and their cost per line, state and reason; hours of machines without a cost apart."""
    t = PlantTables(spark, root)
    iv = (_intervals(t, period).where(F.col("state").isin("IDLE", "SETUP", "FAULT"))
          .join(t.machines().select("machine_id", "line_code", "hourly_cost_cents"), "machine_id", "left"))
    known = F.col("hourly_cost_cents").isNotNull()
    per = iv.groupBy("line_code", "state", "reason_code").agg(
        F.sum("dur_us").alias("_us"),
        F.sum(F.when(known, exact("dur_us") * F.col("hourly_cost_cents"))).alias("_cost_us"),
        F.sum(F.when(~known, F.col("dur_us")).otherwise(0)).alias("_unknown_us"))
    return per.select(
        "line_code", "state", "reason_code", _hours("_us").alias("hours"),
        div_round_half_up(F.coalesce(F.col("_cost_us"), F.lit(0)), MICROS_PER_HOUR).alias("cost_cents"),
        _hours("_unknown_us").alias("unknown_cost_hours"))


def utilization_heatmap(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Share of planned time spent running per machine type, ISO weekday and hour of day."""
    t = PlantTables(spark, root)
    pieces = (cut_intervals(_intervals(t, period), "hour")
              .join(t.machines().select("machine_id", "machine_type"), "machine_id", "left"))
    s = F.col("state")
    per = pieces.groupBy("machine_type", iso_weekday("hour").alias("weekday"),
                         F.hour("hour").alias("hour")).agg(
        F.sum(F.when(s != "OFF", F.col("dur_us")).otherwise(0)).alias("planned_us"),
        F.sum(F.when(s == "RUN", F.col("dur_us")).otherwise(0)).alias("run_us"))
    return per.withColumn("utilization", ratio("run_us", "planned_us"))


def _oee_parts(t: PlantTables, period: Period, unit: str = "day", zone: str | None = None) -> DataFrame:
    return oee_sums(_intervals(t, period), t.runs(), t.products(), clean_decl(t), period, unit, zone)


def oee_by_machine_day(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """OEE and its three factors per machine and UTC day with planned time."""
    days = with_oee_ratios(_oee_parts(PlantTables(spark, root), period))
    return days.select("machine_id", "day", "planned_us", "run_us", "total_qty", "good_qty", "availability",
                       "performance", "quality", "oee", (F.col("performance") > 1).alias("perf_flag"))


_OEE_SUMS = ("planned_us", "run_us", "ideal_total_us", "ideal_good_us")


def oee_by_line_month(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """OEE per production line and month, recomputed from the summed times."""
    t = PlantTables(spark, root)
    days = _oee_parts(t, period).join(t.machines().select("machine_id", "line_code"), "machine_id", "left")
    sums = days.groupBy("line_code", month_of("day").alias("month")).agg(
        *[F.sum(c).alias(c) for c in _OEE_SUMS])
    return (with_oee_ratios(sums.where(F.col("planned_us") > 0))
            .select("line_code", "month", "planned_us", "run_us", "availability", "performance", "quality",
                    "oee"))


def oee_by_shift(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD,
                 zone: str | None = None) -> DataFrame:
    """OEE per production line and shift, from the sums of each machine's single shifts with planned time.

    Shifts start at fixed UTC hours, or on the wall clock of ``zone`` (e.g. ``Europe/Madrid``).
    """
    t = PlantTables(spark, root)
    shifts = _oee_parts(t, period, "shift", zone).join(t.machines().select("machine_id", "line_code"), "machine_id", "left")
    sums = shifts.groupBy("line_code", shift_label("shift", zone).alias("shift")).agg(
        *[F.sum(c).alias(c) for c in _OEE_SUMS])
    return with_oee_ratios(sums).select("line_code", "shift", "planned_us", "run_us", "availability", "performance",
                                        "quality", "oee")


def oee_loss_breakdown(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Planned hours per machine and month split into availability, performance and quality losses."""
    days = _oee_parts(PlantTables(spark, root), period)
    s = days.groupBy("machine_id", month_of("day").alias("month")).agg(
        *[F.sum(c).alias(c) for c in _OEE_SUMS])
    return s.where(F.col("planned_us") > 0).select(
        "machine_id", "month", _hours("planned_us").alias("planned_hours"),
        _hours(F.col("planned_us") - F.col("run_us")).alias("availability_loss"),
        _hours(F.col("run_us") - F.col("ideal_total_us")).alias("performance_loss"),
        _hours(F.col("ideal_total_us") - F.col("ideal_good_us")).alias("quality_loss"),
        _hours("ideal_good_us").alias("valuable"))


def machine_oee(t: PlantTables, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Each machine's period sums and OEE factors (machines with planned time)."""
    days = _oee_parts(t, period)
    sums = days.groupBy("machine_id").agg(*[F.sum(c).alias(c) for c in _OEE_SUMS])
    return with_oee_ratios(sums.where(F.col("planned_us") > 0))


def worst_machines_by_line(spark: SparkSession, root: str, k: int = 3,
                           period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """The ``k`` lowest-OEE machines per line (ties share a rank) with their gap to the line median."""
    t = PlantTables(spark, root)
    m = machine_oee(t, period).join(t.machines().select("machine_id", "line_code"), "machine_id", "left")
    line = Window.partitionBy("line_code")
    ranked = (m.withColumn("rank", F.rank().over(line.orderBy("oee")))
              .withColumn("line_median", F.percentile("oee", 0.5).over(line)))
    return (ranked.where(F.col("rank") <= k)
            .select("line_code", "machine_id", "oee", "rank", "line_median",
                    (F.col("oee") - F.col("line_median")).alias("gap")))


def idle_energy_waste(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Power drawn while IDLE per machine and month: idle hours, mean kW of idle readings, kWh."""
    t = PlantTables(spark, root)
    idle = (cut_intervals(_intervals(t, period).where(F.col("state") == "IDLE"), "month")
            .select("machine_id", "month", "start_ts", "end_ts", "dur_us"))
    hours = idle.groupBy("machine_id", "month").agg(_hours(F.sum("dur_us")).alias("idle_hours"))
    power = readings(spark, root, ("power_kw",), period).select("machine_id", "ts", "value")
    inside = range_join(power, idle, ["machine_id"], "ts", "start_ts", "end_ts")
    drawn = inside.groupBy("machine_id", "month").agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_kw"))
    return (hours.join(drawn, ["machine_id", "month"], "left")
            .select("machine_id", "month", "idle_hours",
                    F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"), "mean_kw",
                    (F.col("mean_kw") * F.col("idle_hours")).alias("idle_kwh")))


def maintenance_cost_by_machine(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Maintenance orders, labour hours and parts cost per machine and year, by kind of order."""
    m = (PlantTables(spark, root).maintenance().where(period.contains("opened_at"))
         .withColumn("kind", code_upper("kind")))
    k = F.col("kind")
    per = m.groupBy("machine_id", F.year("opened_at").alias("year")).agg(
        F.count(F.when(k == "CORRECTIVE", 1)).alias("corrective"),
        F.count(F.when(k == "PREVENTIVE", 1)).alias("preventive"),
        F.count(F.when(k == "INSPECTION", 1)).alias("inspection"),
        F.count(F.when(F.col("closed_at").isNull(), 1)).alias("open_orders"),
        (F.sum("labor_minutes") / 60.0).alias("labor_hours"),
        F.coalesce(F.sum("parts_cost_cents"), F.lit(0)).alias("parts_cost_cents"),
        F.count(F.lit(1)).alias("_orders"))
    return per.withColumn("corrective_share", ratio("corrective", "_orders")).drop("_orders")


def faults_around_maintenance(spark: SparkSession, root: str, window_days: int = 30,
                              period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Fault episodes in the ``window_days`` before opening and after closing each preventive order."""
    t = PlantTables(spark, root)
    orders = (t.maintenance().where(period.contains("opened_at") & F.col("closed_at").isNotNull())
              .where(code_upper("kind") == "PREVENTIVE")
              .select("mwo_id", "machine_id", "opened_at", "closed_at"))
    span = window_days * 86_400_000_000
    windows = orders.select(
        "mwo_id", "machine_id",
        F.explode(F.array(
            F.struct(F.lit("before").alias("side"), add_micros(F.col("opened_at"), -span).alias("w_start"),
                     F.col("opened_at").alias("w_end")),
            F.struct(F.lit("after").alias("side"), F.col("closed_at").alias("w_start"),
                     add_micros(F.col("closed_at"), span).alias("w_end")))).alias("w"))
    windows = windows.select("mwo_id", "machine_id", "w.*")
    faults = (downtime_episodes(_intervals(t, period), ("FAULT",))
              .select("machine_id", F.col("start_ts").alias("fault_ts")))
    hits = range_join(faults, windows, ["machine_id"], "fault_ts", "w_start", "w_end", bin_hours=24)
    counts = hits.groupBy("mwo_id").agg(
        F.count(F.when(F.col("side") == "before", 1)).alias("faults_before"),
        F.count(F.when(F.col("side") == "after", 1)).alias("faults_after"))
    return (orders.join(counts, "mwo_id", "left")
            .select("mwo_id", "machine_id", "opened_at", "closed_at",
                    F.coalesce("faults_before", F.lit(0)).alias("faults_before"),
                    F.coalesce("faults_after", F.lit(0)).alias("faults_after"))
            .withColumn("change", F.col("faults_after") - F.col("faults_before")))


# Reference SQL (DuckDB) of the jobs above.

STATE_INTERVALS_SQL = with_ctes(INTERVALS_CTE) + """
SELECT event_id, machine_id, state, reason_code, start_ts, end_ts, dur_us FROM intervals"""

STATE_INTERVALS_BY_DAY_SQL = with_ctes(DAY_PIECES_CTE) + """
SELECT event_id, machine_id, day, state, start_ts, end_ts, dur_us FROM day_pieces WHERE dur_us > 0"""

_DAY_SUMS = with_ctes(INTERVALS_CTE, CLEAN_DECL_CTE, oee_cte(24, "2018-09-10 00:00:00"))

OEE_BY_MACHINE_DAY_SQL = _DAY_SUMS + f"""
SELECT machine_id, b::DATE AS day, sum(planned_us)::BIGINT AS planned_us, sum(run_us)::BIGINT AS run_us,
       sum(total_qty)::BIGINT AS total_qty, sum(good_qty)::BIGINT AS good_qty, {OEE_RATIOS},
       sum(ideal_total_us)::DOUBLE / nullif(sum(run_us), 0) > 1 AS perf_flag
FROM oee_sums GROUP BY 1, 2"""

OEE_BY_LINE_MONTH_SQL = _DAY_SUMS + f"""
SELECT line_code, date_trunc('month', b)::DATE AS month, sum(planned_us)::BIGINT AS planned_us,
       sum(run_us)::BIGINT AS run_us, {OEE_RATIOS}
FROM oee_sums LEFT JOIN machines USING (machine_id) GROUP BY 1, 2"""

OEE_LOSS_BREAKDOWN_SQL = _DAY_SUMS + """
SELECT machine_id, date_trunc('month', b)::DATE AS month, sum(planned_us) / 3600000000.0 AS planned_hours,
       (sum(planned_us) - sum(run_us)) / 3600000000.0 AS availability_loss,
       (sum(run_us) - sum(ideal_total_us)) / 3600000000.0 AS performance_loss,
       (sum(ideal_total_us) - sum(ideal_good_us)) / 3600000000.0 AS quality_loss,
       sum(ideal_good_us) / 3600000000.0 AS valuable
FROM oee_sums GROUP BY 1, 2"""

WORST_MACHINES_BY_LINE_SQL = _DAY_SUMS + """,
m AS (SELECT machine_id, sum(ideal_good_us)::DOUBLE / sum(planned_us) AS oee FROM oee_sums GROUP BY 1),
r AS (SELECT line_code, machine_id, oee, rank() OVER (PARTITION BY line_code ORDER BY oee)::INTEGER AS rank,
             quantile_cont(oee, 0.5) OVER (PARTITION BY line_code) AS line_median
      FROM m LEFT JOIN machines USING (machine_id))
SELECT *, oee - line_median AS gap FROM r WHERE rank <= 3"""

OEE_BY_SHIFT_SQL = with_ctes(INTERVALS_CTE, CLEAN_DECL_CTE, oee_cte(8, "2018-09-09 22:00:00")) + f"""
SELECT line_code, CASE hour(b) WHEN 6 THEN 'A' WHEN 14 THEN 'B' ELSE 'C' END AS shift,
       sum(planned_us)::BIGINT AS planned_us, sum(run_us)::BIGINT AS run_us, {OEE_RATIOS}
FROM oee_sums LEFT JOIN machines USING (machine_id) GROUP BY 1, 2"""

_STATE_SUMS = ", ".join(f"sum(CASE WHEN state = '{s}' THEN dur_us ELSE 0 END)::BIGINT AS {s.lower()}_us"
                        for s in ("RUN", "IDLE", "SETUP", "FAULT", "OFF"))

TIME_IN_STATE_DAILY_SQL = with_ctes(DAY_PIECES_CTE) + f""",
per AS (SELECT machine_id, day, {_STATE_SUMS} FROM day_pieces WHERE dur_us > 0 GROUP BY 1, 2)
SELECT *, run_us + idle_us + setup_us + fault_us AS planned_us,
       run_us::DOUBLE / nullif(run_us + idle_us + setup_us + fault_us, 0) AS availability FROM per"""

DOWNTIME_EPISODES_SQL = with_ctes(EPISODES_CTE) + """
SELECT machine_id, state, start_ts, end_ts, dur_us, n_events, reason_code FROM episodes"""

MICRO_STOPS_SQL = with_ctes(EPISODES_CTE) + """,
per AS (SELECT machine_id, date_trunc('month', start_ts)::DATE AS month,
               count(*) FILTER (WHERE dur_us < 300000000)::BIGINT AS n_stops,
               coalesce(sum(dur_us) FILTER (WHERE dur_us < 300000000), 0)::BIGINT AS total_us,
               sum(dur_us) AS all_us
        FROM episodes WHERE state IN ('IDLE', 'FAULT') GROUP BY 1, 2)
SELECT machine_id, month, n_stops, total_us, total_us::DOUBLE / nullif(all_us, 0) AS share FROM per WHERE n_stops > 0"""

RELIABILITY_BY_MACHINE_SQL = with_ctes(EPISODES_CTE) + """,
t AS (SELECT machine_id, sum(CASE WHEN state = 'RUN' THEN dur_us ELSE 0 END) AS run_us,
             sum(CASE WHEN state = 'FAULT' THEN dur_us ELSE 0 END) AS fault_us FROM intervals GROUP BY 1),
f AS (SELECT machine_id, count(*) AS faults FROM episodes WHERE state = 'FAULT' GROUP BY 1),
r AS (SELECT m.machine_id, coalesce(f.faults, 0)::BIGINT AS faults, coalesce(t.run_us, 0) / 3600000000.0 AS run_hours,
             coalesce(t.fault_us, 0) / 3600000000.0 AS fault_hours
      FROM machines m LEFT JOIN t USING (machine_id) LEFT JOIN f USING (machine_id))
SELECT *, run_hours / nullif(faults, 0) AS mtbf_hours, 60 * fault_hours / nullif(faults, 0) AS mttr_minutes FROM r"""

MTBF_TREND_MONTHLY_SQL = with_ctes(EPISODES_CTE) + """,
cut AS (
  SELECT machine_id, state, m::DATE AS month,
         epoch_us(least(end_ts, m + INTERVAL 1 MONTH)) - epoch_us(greatest(start_ts, m)) AS dur_us
  FROM (SELECT *, unnest(generate_series(date_trunc('month', start_ts)::TIMESTAMP, end_ts - INTERVAL 1 MICROSECOND,
                                         INTERVAL 1 MONTH)) AS m FROM intervals) x),
t AS (SELECT machine_id, month, sum(CASE WHEN state = 'RUN' THEN dur_us ELSE 0 END) / 3600000000.0 AS run_hours
      FROM cut GROUP BY 1, 2),
f AS (SELECT machine_id, date_trunc('month', start_ts)::DATE AS month, count(*) AS n FROM episodes WHERE state = 'FAULT' GROUP BY 1, 2),
o AS (SELECT machine_id, date_trunc('month', closed_at)::DATE AS month, count(*) AS n FROM maintenance
      WHERE upper(trim(kind)) = 'PREVENTIVE' AND closed_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT t.machine_id, t.month, coalesce(f.n, 0)::BIGINT AS faults, run_hours, run_hours / f.n AS mtbf_hours,
             coalesce(o.n, 0)::BIGINT AS preventive_orders
      FROM t LEFT JOIN f USING (machine_id, month) LEFT JOIN o USING (machine_id, month)),
s AS (SELECT machine_id, regr_slope(mtbf_hours, year(month) * 12 + month(month)) AS slope FROM r
      WHERE mtbf_hours IS NOT NULL GROUP BY 1 HAVING count(*) >= 3)
SELECT r.*, s.slope AS trend_hours FROM r LEFT JOIN s USING (machine_id)"""

DOWNTIME_COST_BY_REASON_SQL = with_ctes(INTERVALS_CTE) + """,
d AS (SELECT m.line_code, i.state, i.reason_code, i.dur_us, m.hourly_cost_cents
      FROM intervals i LEFT JOIN machines m USING (machine_id) WHERE i.state IN ('IDLE', 'SETUP', 'FAULT'))
SELECT line_code, state, reason_code, sum(dur_us) / 3600000000.0 AS hours,
       floor((2 * coalesce(sum(dur_us::HUGEINT * hourly_cost_cents), 0) + 3600000000) / 7200000000)::BIGINT AS cost_cents,
       coalesce(sum(dur_us) FILTER (WHERE hourly_cost_cents IS NULL), 0) / 3600000000.0 AS unknown_cost_hours
FROM d GROUP BY 1, 2, 3"""

UTILIZATION_HEATMAP_SQL = with_ctes(INTERVALS_CTE) + """,
pieces AS (
  SELECT machine_id, state, h,
         epoch_us(least(end_ts, h + INTERVAL 1 HOUR)) - epoch_us(greatest(start_ts, h)) AS dur_us
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', start_ts), date_trunc('hour', end_ts - INTERVAL 1 MICROSECOND),
                                         INTERVAL 1 HOUR)) AS h FROM intervals) x)
SELECT m.machine_type, isodow(h)::INTEGER AS weekday, hour(h)::INTEGER AS hour,
       sum(CASE WHEN state <> 'OFF' THEN dur_us ELSE 0 END)::BIGINT AS planned_us,
       sum(CASE WHEN state = 'RUN' THEN dur_us ELSE 0 END)::BIGINT AS run_us,
       sum(CASE WHEN state = 'RUN' THEN dur_us ELSE 0 END)::DOUBLE
         / nullif(sum(CASE WHEN state <> 'OFF' THEN dur_us ELSE 0 END), 0) AS utilization
FROM pieces p LEFT JOIN machines m USING (machine_id) WHERE dur_us > 0 GROUP BY 1, 2, 3"""

IDLE_ENERGY_WASTE_SQL = with_ctes(INTERVALS_CTE, CLEAN_READINGS_CTE) + """,
i AS (SELECT machine_id, m::DATE AS month, greatest(start_ts, m) AS a, least(end_ts, m + INTERVAL 1 MONTH) AS b
      FROM (SELECT *, unnest(generate_series(date_trunc('month', start_ts)::TIMESTAMP, end_ts - INTERVAL 1 MICROSECOND,
                                             INTERVAL 1 MONTH)) AS m FROM intervals WHERE state = 'IDLE') x),
h AS (SELECT machine_id, month, sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS idle_hours FROM i GROUP BY 1, 2),
p AS (SELECT i.machine_id, month, count(*) AS n_readings, avg(value) AS mean_kw
      FROM clean_readings r JOIN i ON r.machine_id = i.machine_id AND r.ts >= i.a AND r.ts < i.b
      WHERE signal = 'power_kw' GROUP BY 1, 2)
SELECT machine_id, month, idle_hours, coalesce(n_readings, 0)::BIGINT AS n_readings, mean_kw, mean_kw * idle_hours AS idle_kwh
FROM h LEFT JOIN p USING (machine_id, month)"""

MAINTENANCE_COST_BY_MACHINE_SQL = f"""
SELECT machine_id, year(opened_at)::INTEGER AS year,
       count(*) FILTER (WHERE upper(trim(kind)) = 'CORRECTIVE')::BIGINT AS corrective,
       count(*) FILTER (WHERE upper(trim(kind)) = 'PREVENTIVE')::BIGINT AS preventive,
       count(*) FILTER (WHERE upper(trim(kind)) = 'INSPECTION')::BIGINT AS inspection,
       count(*) FILTER (WHERE closed_at IS NULL)::BIGINT AS open_orders,
       sum(labor_minutes) / 60.0 AS labor_hours, coalesce(sum(parts_cost_cents), 0)::BIGINT AS parts_cost_cents,
       (count(*) FILTER (WHERE upper(trim(kind)) = 'CORRECTIVE'))::DOUBLE / count(*) AS corrective_share
FROM maintenance WHERE {in_period('opened_at')} GROUP BY 1, 2"""

FAULTS_AROUND_MAINTENANCE_SQL = with_ctes(EPISODES_CTE) + f""",
o AS (SELECT mwo_id, machine_id, opened_at, closed_at FROM maintenance
      WHERE upper(trim(kind)) = 'PREVENTIVE' AND closed_at IS NOT NULL AND {in_period('opened_at')}),
f AS (SELECT machine_id, start_ts FROM episodes WHERE state = 'FAULT')
SELECT o.mwo_id, o.machine_id, o.opened_at, o.closed_at,
       count(f.start_ts) FILTER (WHERE f.start_ts >= o.opened_at - INTERVAL 30 DAY AND f.start_ts < o.opened_at)::BIGINT
         AS faults_before,
       count(f.start_ts) FILTER (WHERE f.start_ts >= o.closed_at AND f.start_ts < o.closed_at + INTERVAL 30 DAY)::BIGINT
         AS faults_after,
       (count(f.start_ts) FILTER (WHERE f.start_ts >= o.closed_at AND f.start_ts < o.closed_at + INTERVAL 30 DAY)
        - count(f.start_ts) FILTER (WHERE f.start_ts >= o.opened_at - INTERVAL 30 DAY AND f.start_ts < o.opened_at))::BIGINT
         AS change
FROM o LEFT JOIN f ON f.machine_id = o.machine_id GROUP BY 1, 2, 3, 4"""
