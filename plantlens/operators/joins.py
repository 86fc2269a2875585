"""Joins Spark has no operator for: range (interval containment) and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.config import MICROS_PER_HOUR
from plantlens.functions.time import add_micros, micros_between
from plantlens.operators.sequence import carry_forward

_EPOCH = "1970-01-01 00:00:00"


def hour_number(ts) -> F.Column:
    """Whole hours since the epoch of a zoneless instant."""
    return F.floor(micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), ts) / MICROS_PER_HOUR)


def range_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str], ts: str,
               start: str, end: str, how: str = "inner", bin_hours: int = 1) -> DataFrame:
    """Pair each point with the intervals of the same ``keys`` that contain it, ``start <= ts < end``.

    A plain non-equi join would compare every point with every interval of the
    key.  Instead each interval is exploded into the epoch hours it covers and
    each point gets its hour, so the join is an equi-join on ``(keys, hour)``
    plus the range check; a key's rows spread over many hours, so a busy
    machine does not become one hot join key.  ``how='left'`` keeps points
    without a containing interval.  ``bin_hours`` widens the bins for long
    intervals with few points.
    """
    def bin_of(c):
        return F.floor(hour_number(c) / bin_hours)

    iv = intervals.withColumn(
        "_bin", F.explode(F.sequence(bin_of(F.col(start)), bin_of(add_micros(F.col(end), -1)))))
    pt = points.withColumn("_bin", bin_of(F.col(ts)))
    cond = [pt[k] == iv[k] for k in keys] + [
        pt["_bin"] == iv["_bin"], iv[start] <= pt[ts], pt[ts] < iv[end]]
    joined = pt.join(iv, cond, how)
    return joined.select(pt["*"], *[iv[c] for c in intervals.columns if c not in keys]).drop("_bin")


def asof_join(left: DataFrame, right: DataFrame, key: str, ts: str, right_ts: str, tie: str,
              payload: Sequence[str], bucket_unit: str = "day",
              tolerance_us: int | None = None) -> DataFrame:
    """Attach to each ``left`` row the latest ``right`` row of the same ``key`` with ``right_ts <= ts``.

    Ties on ``right_ts`` go to the highest ``tie``.  Both sides are unioned
    and the right row's payload is carried forward in time order with a
    chunked scan (chunks are days of the key), so no row is compared with
    more than its neighbours.  With ``tolerance_us``, matches older than that
    become NULL.  Adds ``payload`` columns and ``right_ts``; ``left`` columns
    must not clash with them.
    """
    bucket = F.to_date(F.col("_t")) if bucket_unit == "day" else F.trunc(F.to_date(F.col("_t")), "MM")
    l_rows = left.select(F.col(key).alias("_k"), F.col(ts).alias("_t"), F.lit(1).alias("_side"),
                         F.lit(None).cast("long").alias("_tie"),
                         F.struct(*left.columns).alias("_left"))
    r_rows = right.select(F.col(key).alias("_k"), F.col(right_ts).alias("_t"), F.lit(0).alias("_side"),
                          F.col(tie).cast("long").alias("_tie"),
                          F.struct(*[F.col(c) for c in payload], F.col(right_ts).alias("_rts")).alias("_right"))
    both = l_rows.unionByName(r_rows, allowMissingColumns=True).withColumn("_bucket", bucket)
    both = carry_forward(both, ["_k"], "_bucket", ["_t", "_side", "_tie"], F.col("_right"), "_match")
    out = both.where(F.col("_side") == 1)
    if tolerance_us is not None:
        fresh = F.col("_match._rts") >= add_micros(F.col("_t"), -tolerance_us)
        out = out.withColumn("_match", F.when(fresh, F.col("_match")))
    return out.select("_left.*", *[F.col(f"_match.{c}").alias(c) for c in payload],
                      F.col("_match._rts").alias(right_ts))
