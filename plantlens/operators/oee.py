"""Overall equipment effectiveness (OEE) sums per machine and day or shift.

OEE = availability x performance x quality, each a ratio of sums:

* availability = run time / planned time (planned = every state but OFF)
* performance  = ideal time of all pieces / run time
* quality      = ideal time of good pieces / ideal time of all pieces
* OEE          = ideal time of good pieces / planned time

Pieces are declared per run; a run that crosses midnight gives each day
``floor(q * f_end) - floor(q * f_start)`` of its quantity ``q``, where ``f`` is
the share of the run elapsed at the day's bounds, so totals are preserved.
Shifts are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.config import ANALYSIS_PERIOD, Period
from plantlens.functions.numeric import exact, floor_div, ratio
from plantlens.functions.time import micros_between
from plantlens.operators.cleaning import run_pieces, runs_with_cycle, valid_runs
from plantlens.operators.intervals import calendar_buckets, cut_intervals


def state_time(intervals: DataFrame, unit: str = "day", zone: str | None = None) -> DataFrame:
    """Microseconds per machine, UTC ``unit`` and state, as columns ``run_us .. off_us`` and ``planned_us``."""
    pieces = cut_intervals(intervals, unit, zone)
    s = F.col("state")

    def state_us(name: str) -> F.Column:
        return F.sum(F.when(s == name, F.col("dur_us")).otherwise(F.lit(0))).alias(f"{name.lower()}_us")

    return (pieces.groupBy("machine_id", unit)
            .agg(state_us("RUN"), state_us("IDLE"), state_us("SETUP"), state_us("FAULT"), state_us("OFF"))
            .withColumn("planned_us", F.col("run_us") + F.col("idle_us") + F.col("setup_us")
                        + F.col("fault_us")))


def _share(q: str, elapsed: F.Column) -> F.Column:
    return floor_div(exact(F.col(q)) * elapsed, exact(F.col("_dur")))


def spread_run_pieces(runs: DataFrame, products: DataFrame, clean_decl: DataFrame,
                      period: Period = ANALYSIS_PERIOD, unit: str = "day", zone: str | None = None) -> DataFrame:
    """Each run's clean pieces spread over the UTC days or shifts it spans, clipped to ``period``, with ideal times.

    Returns ``machine_id, <unit>, total_qty, scrap_qty, good_qty, ideal_total_us,
    ideal_good_us``, summed per machine and unit.  Runs without an ideal cycle
    are skipped.
    """
    r = (runs_with_cycle(valid_runs(runs), products)
         .where(F.col("cycle_us").isNotNull())
         .select("run_id", "machine_id", "start_ts", "end_ts", "cycle_us"))
    r = r.join(run_pieces(clean_decl), "run_id")
    buckets, lo, hi = calendar_buckets(unit, F.col("start_ts"), F.col("end_ts"), zone)
    lo, hi = F.greatest(lo, period.start_ts()), F.least(hi, period.end_ts())
    r = (r.withColumn("_dur", micros_between("start_ts", "end_ts"))
          .withColumn(unit, F.explode(buckets)).where(lo < hi))

    def elapsed(bound: F.Column) -> F.Column:
        return F.least(F.greatest(micros_between(F.col("start_ts"), bound), F.lit(0)), F.col("_dur"))

    total = _share("run_total", elapsed(hi)) - _share("run_total", elapsed(lo))
    scrap = _share("run_scrap", elapsed(hi)) - _share("run_scrap", elapsed(lo))
    parts = r.select("machine_id", unit, "cycle_us", total.alias("t"), scrap.alias("s"))
    return (parts.groupBy("machine_id", unit)
            .agg(F.sum("t").alias("total_qty"), F.sum("s").alias("scrap_qty"),
                 F.sum(F.col("t") - F.col("s")).alias("good_qty"),
                 F.sum(F.col("t") * F.col("cycle_us")).alias("ideal_total_us"),
                 F.sum((F.col("t") - F.col("s")) * F.col("cycle_us")).alias("ideal_good_us")))


def machine_sums(intervals: DataFrame, runs: DataFrame, products: DataFrame, clean_decl: DataFrame,
                 period: Period = ANALYSIS_PERIOD, unit: str = "day", zone: str | None = None) -> DataFrame:
    """Per machine and UTC day or shift with any state time: the time and ideal-time sums behind OEE.

    ``intervals`` are state intervals clipped to ``period``.  Columns:
    ``machine_id, <unit>, planned_us, run_us, idle_us, setup_us, fault_us,
    off_us, total_qty, scrap_qty, good_qty, ideal_total_us, ideal_good_us``
    (missing sums are 0).  Run pieces without state time are not counted.
    Shifts follow the wall clock of ``zone`` if one is given.
    """
    time = state_time(intervals, unit, zone)
    pieces = spread_run_pieces(runs, products, clean_decl, period, unit, zone)
    filled = [F.coalesce(F.col(c), F.lit(0)).alias(c)
              for c in ("total_qty", "scrap_qty", "good_qty", "ideal_total_us", "ideal_good_us")]
    return (time.join(pieces, ["machine_id", unit], "left")
            .select("machine_id", unit, "planned_us", "run_us", "idle_us", "setup_us", "fault_us",
                    "off_us", *filled))


def oee_sums(intervals: DataFrame, runs: DataFrame, products: DataFrame, clean_decl: DataFrame,
             period: Period = ANALYSIS_PERIOD, unit: str = "day", zone: str | None = None) -> DataFrame:
    """:func:`machine_sums` for the days or shifts with planned time."""
    return machine_sums(intervals, runs, products, clean_decl, period, unit, zone).where(F.col("planned_us") > 0)


def with_oee_ratios(sums: DataFrame) -> DataFrame:
    """Add ``availability, performance, quality, oee`` from summed ``planned_us, run_us, ideal_*``."""
    return (sums.withColumn("availability", ratio("run_us", "planned_us"))
                .withColumn("performance", ratio("ideal_total_us", "run_us"))
                .withColumn("quality", ratio("ideal_good_us", "ideal_total_us"))
                .withColumn("oee", ratio("ideal_good_us", "planned_us")))
