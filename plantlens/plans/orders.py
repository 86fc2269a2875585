"""Work orders and runs: fulfilment, lateness, changeovers and cycle times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.config import ANALYSIS_PERIOD, MICROS_PER_HOUR, Period
from plantlens.functions.numeric import ratio
from plantlens.functions.text import code_upper
from plantlens.functions.time import micros_between, month_of
from plantlens.operators.cleaning import run_pieces, runs_with_cycle, valid_runs
from plantlens.operators.reasons import with_cause
from plantlens.operators.sequence import with_previous
from plantlens.plans.common import clean_decl
from plantlens.plans.reference_sql import CLEAN_DECL_CTE, in_period, with_ctes
from plantlens.sources.readers import PlantTables


def _finished(t: PlantTables) -> DataFrame:
    return (valid_runs(t.runs()).where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.max("end_ts").alias("finished_at")))


def work_order_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """Planned against good quantity of each work order, its finish time and whether it was late."""
    t = PlantTables(spark, root)
    runs = t.runs().where(F.col("order_id").isNotNull()).select("run_id", "order_id")
    good = (run_pieces(clean_decl(t)).join(runs, "run_id")
            .groupBy("order_id").agg(F.sum("run_good").alias("_good")))
    late = F.col("finished_at") > F.col("due_at")
    return (t.work_orders().join(good, "order_id", "left").join(_finished(t), "order_id", "left")
            .select("order_id", "product_id", code_upper("status").alias("status"), "planned_qty",
                    F.coalesce("_good", F.lit(0)).alias("good_qty"),
                    ratio(F.coalesce("_good", F.lit(0)), "planned_qty").alias("fill_rate"),
                    "finished_at", "due_at", late.alias("is_late")))


def first_pass_yield_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Each work order's pieces: good on the first pass, scrapped for rework and discarded.

    Scrap counts as rework when its reason is a listed one that allows it, and
    as a discard otherwise.
    """
    t = PlantTables(spark, root)
    runs = t.runs().where(F.col("order_id").isNotNull()).select("run_id", "order_id")
    rework = F.when(F.col("counts_as_rework"), F.col("scrap_qty")).otherwise(0)
    # Summed per run and reason first, so the reason texts meet few rows.
    by_reason = (clean_decl(t).groupBy("run_id", "scrap_reason")
                 .agg(F.sum("total_qty").alias("total_qty"), F.sum("scrap_qty").alias("scrap_qty")))
    sums = (with_cause(by_reason, t.scrap_reasons()).join(runs, "run_id").groupBy("order_id")
            .agg(F.sum("total_qty").alias("_total"), F.sum("scrap_qty").alias("_scrap"), F.sum(rework).alias("_rework")))
    total, scrap, again = (F.coalesce(c, F.lit(0)) for c in ("_total", "_scrap", "_rework"))
    return (t.work_orders().select("order_id").join(sums, "order_id", "left")
            .select("order_id", total.alias("total_qty"), (total - scrap).alias("first_pass_qty"),
                    again.alias("rework_qty"), (scrap - again).alias("discard_qty"),
                    ratio(total - scrap, total).alias("first_pass_yield")))


def work_order_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Closed work orders finished after their due time, with the hours late."""
    t = PlantTables(spark, root)
    closed = t.work_orders().where((code_upper("status") == "CLOSED") & F.col("due_at").isNotNull())
    return (closed.join(_finished(t), "order_id")
            .where(F.col("finished_at") > F.col("due_at"))
            .select("order_id", "product_id", "priority", "due_at", "finished_at",
                    (micros_between("due_at", "finished_at") / float(MICROS_PER_HOUR)).alias("late_hours")))


def changeover_times(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between consecutive runs of a machine that switch product (negative when runs overlap)."""
    runs = (valid_runs(PlantTables(spark, root).runs())
            .select("run_id", "machine_id", "product_id", "start_ts", "end_ts")
            .withColumn("_bucket", month_of("start_ts")))
    runs = with_previous(runs, ["machine_id"], "_bucket", ["start_ts", "run_id"],
                         F.struct(F.col("run_id").alias("id"), F.col("product_id").alias("product"),
                                  F.col("end_ts").alias("end")), "_prev")
    return (runs.where(F.col("_prev").isNotNull() & (F.col("_prev.product") != F.col("product_id")))
            .select("machine_id", F.col("_prev.id").alias("prev_run_id"), F.col("run_id").alias("next_run_id"),
                    F.col("_prev.product").alias("from_product"), F.col("product_id").alias("to_product"),
                    micros_between(F.col("_prev.end"), F.col("start_ts")).alias("gap_us")))


def schedule_adherence(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """How far each run started and ended from its plan, and whether it was made on another machine.

    The plan in force is the last one issued by the time the run started; later ones
    only record what had happened.  Runs without a plan stay, with nulls.  Delays are
    in microseconds, negative when early.
    """
    t = PlantTables(spark, root)
    runs = t.runs().where(period.contains("start_ts")).select("run_id", "machine_id", "start_ts", "end_ts")
    plans = t.run_plans().where("run_id IS NOT NULL").withColumnRenamed("machine_id", "planned_machine")
    in_force = (runs.select("run_id", "start_ts").join(plans, "run_id").where("issued_at <= start_ts").groupBy("run_id")
                .agg(F.count(F.lit(1)).alias("n_plans"),
                     F.max(F.struct("issued_at", "plan_id", "planned_machine", "planned_start", "planned_end")).alias("plan")))
    ended = F.when(F.col("end_ts") > F.col("start_ts"), F.col("end_ts"))
    return runs.join(in_force, "run_id", "left").select(
        "run_id", "machine_id", "plan.plan_id", "plan.planned_start", "plan.planned_end",
        F.coalesce("n_plans", F.lit(0)).cast("long").alias("n_plans"),
        micros_between(F.col("plan.planned_start"), F.col("start_ts")).alias("start_delay_us"),
        micros_between(F.col("plan.planned_end"), ended).alias("end_delay_us"),
        (F.col("plan.planned_machine") != F.col("machine_id")).alias("moved"))


def cycle_time_by_product(spark: SparkSession, root: str, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Actual seconds per piece, pieces per hour and actual over ideal time per product."""
    t = PlantTables(spark, root)
    runs = (runs_with_cycle(valid_runs(t.runs()).where(period.contains("start_ts")), t.products())
            .join(run_pieces(clean_decl(t)), "run_id")
            .where(F.col("run_total") > 0)
            .withColumn("_us", micros_between("start_ts", "end_ts")))
    per = runs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("run_total").alias("pieces"), F.sum("_us").alias("_us"),
        F.sum(F.col("run_total") * F.col("cycle_us")).alias("_ideal_us"))
    return per.select(
        "product_id", "runs", "pieces", (F.col("_us") / float(MICROS_PER_HOUR)).alias("run_hours"),
        ratio(F.col("_us") / 1e6, "pieces").alias("sec_per_piece"),
        ratio(F.col("pieces") * float(MICROS_PER_HOUR), "_us").alias("pieces_per_hour"),
        ratio("_us", "_ideal_us").alias("time_ratio"))


# Reference SQL (DuckDB) of the jobs above.

_FINISHED_SQL = """finished AS (SELECT order_id, max(end_ts) AS finished_at FROM runs
             WHERE order_id IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts GROUP BY 1)"""

WORK_ORDER_FULFILMENT_SQL = with_ctes(CLEAN_DECL_CTE, _FINISHED_SQL) + """,
good AS (SELECT r.order_id, sum(d.good_qty) AS good FROM clean_decl d JOIN runs r USING (run_id)
         WHERE r.order_id IS NOT NULL GROUP BY 1)
SELECT w.order_id, w.product_id, upper(trim(w.status)) AS status, w.planned_qty,
       coalesce(g.good, 0)::BIGINT AS good_qty, coalesce(g.good, 0)::DOUBLE / nullif(w.planned_qty, 0) AS fill_rate,
       f.finished_at, w.due_at, f.finished_at > w.due_at AS is_late
FROM work_orders w LEFT JOIN good g USING (order_id) LEFT JOIN finished f USING (order_id)"""

WORK_ORDER_LATENESS_SQL = with_ctes(_FINISHED_SQL) + """
SELECT w.order_id, w.product_id, w.priority, w.due_at, f.finished_at,
       (epoch_us(f.finished_at) - epoch_us(w.due_at)) / 3600000000.0 AS late_hours
FROM work_orders w JOIN finished f USING (order_id)
WHERE upper(trim(w.status)) = 'CLOSED' AND w.due_at IS NOT NULL AND f.finished_at > w.due_at"""

CHANGEOVER_TIMES_SQL = """
WITH r AS (SELECT *, lag(run_id) OVER w AS prev_run_id, lag(product_id) OVER w AS prev_product,
                  lag(end_ts) OVER w AS prev_end
           FROM runs WHERE end_ts IS NOT NULL AND end_ts > start_ts
           WINDOW w AS (PARTITION BY machine_id ORDER BY start_ts, run_id))
SELECT machine_id, prev_run_id, run_id AS next_run_id, prev_product AS from_product, product_id AS to_product,
       epoch_us(start_ts) - epoch_us(prev_end) AS gap_us
FROM r WHERE prev_run_id IS NOT NULL AND prev_product <> product_id"""

CYCLE_TIME_BY_PRODUCT_SQL = with_ctes(CLEAN_DECL_CTE) + f""",
q AS (SELECT run_id, sum(total_qty) AS pieces FROM clean_decl WHERE run_id IS NOT NULL GROUP BY 1),
r AS (SELECT r.product_id, q.pieces, epoch_us(r.end_ts) - epoch_us(r.start_ts) AS us,
             coalesce(r.ideal_cycle_us, p.ideal_cycle_us) AS cycle
      FROM runs r JOIN q USING (run_id) LEFT JOIN products p USING (product_id)
      WHERE r.end_ts IS NOT NULL AND r.end_ts > r.start_ts AND {in_period('r.start_ts')} AND q.pieces > 0)
SELECT product_id, count(*)::BIGINT AS runs, sum(pieces)::BIGINT AS pieces, sum(us) / 3600000000.0 AS run_hours,
       sum(us) / 1e6 / nullif(sum(pieces), 0) AS sec_per_piece,
       sum(pieces) * 3600000000.0 / nullif(sum(us), 0) AS pieces_per_hour,
       sum(us)::DOUBLE / nullif(sum(pieces * cycle), 0) AS time_ratio
FROM r GROUP BY 1"""

# Needs a function ``nfkc(text)`` for the compatibility form of Unicode texts, which DuckDB lacks.
FIRST_PASS_YIELD_BY_ORDER_SQL = with_ctes(CLEAN_DECL_CTE) + """,
p AS (SELECT r.order_id, d.total_qty, d.scrap_qty, CASE WHEN s.counts_as_rework THEN d.scrap_qty ELSE 0 END AS rework
      FROM clean_decl d JOIN runs r USING (run_id)
      LEFT JOIN scrap_reasons s ON s.reason_code = upper(regexp_replace(nfkc(d.scrap_reason), '[\\s-]', '', 'g'))),
q AS (SELECT order_id, sum(total_qty) AS total, sum(scrap_qty) AS scrap, sum(rework) AS rework FROM p GROUP BY 1)
SELECT o.order_id, coalesce(total, 0)::BIGINT AS total_qty, coalesce(total - scrap, 0)::BIGINT AS first_pass_qty,
       coalesce(rework, 0)::BIGINT AS rework_qty, coalesce(scrap - rework, 0)::BIGINT AS discard_qty,
       (total - scrap)::DOUBLE / nullif(total, 0) AS first_pass_yield
FROM work_orders o LEFT JOIN q USING (order_id)"""

SCHEDULE_ADHERENCE_SQL = f"""
SELECT r.run_id, r.machine_id, p.plan_id, p.planned_start, p.planned_end,
       (SELECT count(*) FROM run_plans q WHERE q.run_id = r.run_id AND q.issued_at <= r.start_ts) AS n_plans,
       epoch_us(r.start_ts) - epoch_us(p.planned_start) AS start_delay_us,
       CASE WHEN r.end_ts > r.start_ts THEN epoch_us(r.end_ts) - epoch_us(p.planned_end) END AS end_delay_us,
       p.machine_id <> r.machine_id AS moved
FROM runs r LEFT JOIN run_plans p ON p.plan_id = (
    SELECT q.plan_id FROM run_plans q WHERE q.run_id = r.run_id AND q.issued_at <= r.start_ts
    ORDER BY q.issued_at DESC, q.plan_id DESC LIMIT 1)
WHERE {in_period('r.start_ts')}"""
