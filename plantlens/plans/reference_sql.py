"""Building blocks of the jobs' reference SQL (DuckDB dialect, raw tables registered as views).

Each job that plain SQL can state has a ``*_SQL`` constant beside it; tests
run that SQL with DuckDB over the same tables and compare the results.
These are the shared parts: the analysis period and the cleaning rules.
"""

# Analysis period bounds, [start, end).
PERIOD_START = "TIMESTAMP '2018-09-10 00:00:00'"
PERIOD_END = "TIMESTAMP '2024-02-12 00:00:00'"


def in_period(col: str) -> str:
    return f"({col} >= {PERIOD_START} AND {col} < {PERIOD_END})"


# Highest version per decl_id, kept when valid; adds good_qty.
CLEAN_DECL_CTE = """
clean_decl AS (
  SELECT decl_id, version, run_id, machine_id, product_id, ts, total_qty, scrap_qty, scrap_reason,
         operator_code, source, received_at, total_qty - scrap_qty AS good_qty
  FROM (SELECT *, row_number() OVER (PARTITION BY decl_id ORDER BY version DESC) AS rn_ FROM declarations) d
  WHERE rn_ = 1 AND ts IS NOT NULL AND total_qty >= 0 AND scrap_qty IS NOT NULL
    AND scrap_qty >= 0 AND scrap_qty <= total_qty
    AND machine_id IN (SELECT machine_id FROM machines)
)"""

# One reading per reading_id; trimmed lower-case signal; NULL and sentinel dropped; Fahrenheit converted.
CLEAN_READINGS_CTE = """
clean_readings AS (
  SELECT reading_id, machine_id, lower(trim(signal)) AS signal, ts,
         CASE WHEN unit = 'degF' THEN (value - 32) * 5 / 9 ELSE value END AS value,
         CASE WHEN unit = 'degF' THEN 'degC' ELSE unit END AS unit, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn_ FROM telemetry) t
  WHERE rn_ = 1 AND value IS NOT NULL AND value <> -9999.0
)"""

# One event per event_id with trimmed upper-case state and reason, known states only.
CLEAN_EVENTS_CTE = """
clean_events AS (
  SELECT event_id, machine_id, ts, state, reason_code, received_at FROM (
    SELECT event_id, machine_id, ts, upper(trim(state)) AS state, upper(trim(reason_code)) AS reason_code,
           received_at, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn_
    FROM state_events) e
  WHERE rn_ = 1 AND state IN ('RUN', 'IDLE', 'SETUP', 'FAULT', 'OFF')
)"""

# Clipped state intervals: each event lasts until the machine's next one, the last until the period end.
INTERVALS_CTE = CLEAN_EVENTS_CTE + f""",
intervals_ AS (
  SELECT event_id, machine_id, state, reason_code,
         greatest(ts, {PERIOD_START}) AS start_ts,
         least(coalesce(lead(ts) OVER (PARTITION BY machine_id ORDER BY ts, event_id), {PERIOD_END}),
               {PERIOD_END}) AS end_ts
  FROM clean_events
),
intervals AS (
  SELECT *, epoch_us(end_ts) - epoch_us(start_ts) AS dur_us FROM intervals_ WHERE start_ts < end_ts
)"""

# Intervals cut at UTC midnights.
DAY_PIECES_CTE = INTERVALS_CTE + """,
day_pieces AS (
  SELECT event_id, machine_id, state, reason_code, day,
         greatest(start_ts, day::TIMESTAMP) AS start_ts, least(end_ts, day::TIMESTAMP + INTERVAL 1 DAY) AS end_ts,
         epoch_us(least(end_ts, day::TIMESTAMP + INTERVAL 1 DAY)) - epoch_us(greatest(start_ts, day::TIMESTAMP))
           AS dur_us
  FROM (SELECT *, unnest(generate_series(CAST(start_ts AS DATE),
                                         CAST(end_ts - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY))::DATE AS day
        FROM intervals) x
)"""

# Episodes: adjacent intervals of a machine in the same state, merged (gaps and islands).
EPISODES_CTE = INTERVALS_CTE + """,
flagged_ AS (
  SELECT *, CASE WHEN lag(state) OVER w = state AND lag(end_ts) OVER w = start_ts THEN 0 ELSE 1 END AS opens
  FROM intervals WINDOW w AS (PARTITION BY machine_id ORDER BY start_ts, event_id)
),
numbered_ AS (
  SELECT *, sum(opens) OVER (PARTITION BY machine_id ORDER BY start_ts, event_id) AS episode_no FROM flagged_
),
episodes AS (
  SELECT machine_id, any_value(state) AS state, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
         sum(dur_us)::BIGINT AS dur_us, count(*)::BIGINT AS n_events,
         arg_min(reason_code, start_ts) FILTER (WHERE reason_code IS NOT NULL) AS reason_code
  FROM numbered_ WHERE state IN ('IDLE', 'SETUP', 'FAULT') GROUP BY machine_id, episode_no
)"""


def oee_cte(hours: int, first: str) -> str:
    """Sums behind OEE per machine and bucket ``b`` of ``hours`` hours, counted from the instant ``first``.

    Follows ``INTERVALS_CTE`` and ``CLEAN_DECL_CTE``; buckets without planned time are left out.
    """
    width = f"INTERVAL {hours} HOUR"
    buckets = (f"unnest(generate_series(time_bucket({width}, start_ts, TIMESTAMP '{first}'), "
               f"end_ts - INTERVAL 1 MICROSECOND, {width})) AS b")
    return f"""
state_parts AS (
  SELECT machine_id, b, state, epoch_us(least(end_ts, b + {width})) - epoch_us(greatest(start_ts, b)) AS us
  FROM (SELECT *, {buckets} FROM intervals) i
),
state_sums AS (
  SELECT machine_id, b, coalesce(sum(us) FILTER (WHERE state <> 'OFF'), 0)::BIGINT AS planned_us,
         coalesce(sum(us) FILTER (WHERE state = 'RUN'), 0)::BIGINT AS run_us
  FROM state_parts GROUP BY 1, 2
),
counted AS (SELECT run_id, sum(total_qty)::HUGEINT AS total, sum(scrap_qty)::HUGEINT AS scrap FROM clean_decl GROUP BY 1),
run_parts AS (
  SELECT machine_id, b, coalesce(r.ideal_cycle_us, p.ideal_cycle_us) AS cycle, total, scrap,
         epoch_us(end_ts) - epoch_us(start_ts) AS us,
         epoch_us(least(greatest(b, {PERIOD_START}, start_ts), end_ts)) - epoch_us(start_ts) AS u0,
         epoch_us(greatest(least(b + {width}, {PERIOD_END}, end_ts), start_ts)) - epoch_us(start_ts) AS u1
  FROM (SELECT *, {buckets} FROM runs WHERE end_ts > start_ts) r
  JOIN counted USING (run_id) LEFT JOIN products p USING (product_id)
),
piece_sums AS (
  SELECT machine_id, b, sum(t) AS total_qty, sum(t - s) AS good_qty, sum(t * cycle) AS ideal_total_us,
         sum((t - s) * cycle) AS ideal_good_us
  FROM (SELECT *, total * u1 // us - total * u0 // us AS t, scrap * u1 // us - scrap * u0 // us AS s
        FROM run_parts WHERE cycle IS NOT NULL AND u1 > u0) q GROUP BY 1, 2
),
oee_sums AS (
  SELECT machine_id, b, planned_us, run_us, coalesce(total_qty, 0)::BIGINT AS total_qty,
         coalesce(good_qty, 0)::BIGINT AS good_qty, coalesce(ideal_total_us, 0)::BIGINT AS ideal_total_us,
         coalesce(ideal_good_us, 0)::BIGINT AS ideal_good_us
  FROM state_sums LEFT JOIN piece_sums USING (machine_id, b) WHERE planned_us > 0
)"""


# OEE and its factors from summed times.
OEE_RATIOS = """sum(run_us)::DOUBLE / sum(planned_us) AS availability,
       sum(ideal_total_us)::DOUBLE / nullif(sum(run_us), 0) AS performance,
       sum(ideal_good_us)::DOUBLE / nullif(sum(ideal_total_us), 0) AS quality,
       sum(ideal_good_us)::DOUBLE / sum(planned_us) AS oee"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
