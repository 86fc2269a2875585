"""Inputs shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.config import Period
from plantlens.operators.cleaning import clean_declarations
from plantlens.sources.readers import PlantTables


def clean_decl(t: PlantTables, period: Period | None = None) -> DataFrame:
    """Clean declarations, optionally only those with ``ts`` in ``period``."""
    d = clean_declarations(t.declarations(), t.machines())
    return d.where(period.contains("ts")) if period is not None else d


def with_line(df: DataFrame, t: PlantTables, *cols: str) -> DataFrame:
    """Attach machine attributes (``line_code`` by default); unknown machines get NULLs."""
    wanted = cols or ("line_code",)
    return df.join(t.machines().select("machine_id", *wanted), "machine_id", "left")
