"""Declared schemas of the raw plant tables.

Feeds are read with these schemas and never inferred, so a malformed file
fails loudly instead of silently changing a column's type.  Timestamps are
zoneless (``timestamp_ntz``) microsecond instants, read as UTC.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MACHINES = _schema(
    ("machine_id", LongType()), ("machine_code", StringType()), ("line_code", StringType()),
    ("machine_type", StringType()), ("nominal_power_kw", DoubleType()),
    ("hourly_cost_cents", LongType()), ("installed_on", DateType()), ("retired_on", DateType()),
)
PRODUCTS = _schema(
    ("product_id", LongType()), ("product_code", StringType()), ("family", StringType()),
    ("description", StringType()), ("unit_cost_cents", LongType()),
    ("ideal_cycle_us", LongType()), ("weight_g", DoubleType()),
)
SCRAP_REASONS = _schema(
    ("reason_code", StringType()), ("description", StringType()), ("category", StringType()),
    ("counts_as_rework", BooleanType()),
)
ACTION_RULES = _schema(
    ("rule_id", LongType()), ("loss_type", StringType()), ("min_rate", DoubleType()),
    ("max_rate", DoubleType()), ("action", StringType()), ("owner_role", StringType()),
)
WORK_ORDERS = _schema(
    ("order_id", LongType()), ("product_id", LongType()), ("planned_qty", LongType()),
    ("released_at", TimestampNTZType()), ("due_at", TimestampNTZType()), ("status", StringType()),
    ("priority", IntegerType()),
)
RUNS = _schema(
    ("run_id", LongType()), ("machine_id", LongType()), ("product_id", LongType()),
    ("order_id", LongType()), ("start_ts", TimestampNTZType()), ("end_ts", TimestampNTZType()),
    ("ideal_cycle_us", LongType()), ("operator_code", StringType()),
)
DECLARATIONS = _schema(
    ("decl_id", LongType()), ("version", IntegerType()), ("run_id", LongType()),
    ("machine_id", LongType()), ("product_id", LongType()), ("ts", TimestampNTZType()),
    ("total_qty", LongType()), ("scrap_qty", LongType()), ("scrap_reason", StringType()),
    ("operator_code", StringType()), ("source", StringType()), ("received_at", TimestampNTZType()),
)
STATE_EVENTS = _schema(
    ("event_id", LongType()), ("machine_id", LongType()), ("ts", TimestampNTZType()),
    ("state", StringType()), ("reason_code", StringType()), ("received_at", TimestampNTZType()),
)
TELEMETRY = _schema(
    ("reading_id", LongType()), ("machine_id", LongType()), ("signal", StringType()),
    ("ts", TimestampNTZType()), ("value", DoubleType()), ("unit", StringType()),
    ("received_at", TimestampNTZType()),
)
MAINTENANCE = _schema(
    ("mwo_id", LongType()), ("machine_id", LongType()), ("kind", StringType()),
    ("opened_at", TimestampNTZType()), ("closed_at", TimestampNTZType()),
    ("labor_minutes", LongType()), ("parts_cost_cents", LongType()), ("note", StringType()),
)

RUN_PLANS = _schema(
    ("plan_id", LongType()), ("run_id", LongType()), ("machine_id", LongType()), ("issued_at", TimestampNTZType()),
    ("planned_start", TimestampNTZType()), ("planned_end", TimestampNTZType()),
)
SCHEMAS: dict[str, StructType] = {
    "machines": MACHINES,
    "products": PRODUCTS,
    "scrap_reasons": SCRAP_REASONS,
    "action_rules": ACTION_RULES,
    "work_orders": WORK_ORDERS,
    "runs": RUNS,
    "run_plans": RUN_PLANS,
    "declarations": DECLARATIONS,
    "state_events": STATE_EVENTS,
    "telemetry": TELEMETRY,
    "maintenance": MAINTENANCE,
}
