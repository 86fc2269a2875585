"""Readers for the plant tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlens.sources.schemas import SCHEMAS
from plantlens.sources.text_feeds import BAD_FIELDS, read_text_feed


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read ``{root}/{table}.{fmt}`` with the table's declared schema.

    Parquet is the default; CSV and JSON feeds use the same schema, and a field
    that does not parse becomes NULL so validation rules can report it instead
    of the read failing.  ``text_feeds.read_text_feed`` also keeps its text.
    """
    path = f"{root.rstrip('/')}/{table}.{fmt}"
    if fmt in ("csv", "json"):
        return read_text_feed(spark, path, SCHEMAS[table], fmt, options).drop(BAD_FIELDS)
    return spark.read.schema(SCHEMAS[table]).options(**(options or {})).format(fmt).load(path)


class PlantTables:
    """The raw tables under one root folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def _read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.root, table, self.fmt)

    def machines(self) -> DataFrame:
        return self._read("machines")

    def products(self) -> DataFrame:
        return self._read("products")

    def scrap_reasons(self) -> DataFrame:
        return self._read("scrap_reasons")

    def action_rules(self) -> DataFrame:
        return self._read("action_rules")

    def work_orders(self) -> DataFrame:
        return self._read("work_orders")

    def runs(self) -> DataFrame:
        return self._read("runs")

    def run_plans(self) -> DataFrame:
        return self._read("run_plans")

    def declarations(self) -> DataFrame:
        return self._read("declarations")

    def state_events(self) -> DataFrame:
        return self._read("state_events")

    def telemetry(self) -> DataFrame:
        return self._read("telemetry")

    def maintenance(self) -> DataFrame:
        return self._read("maintenance")
