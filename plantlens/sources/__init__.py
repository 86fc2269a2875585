"""Declared schemas, table readers and idempotent writers."""

from plantlens.sources.readers import PlantTables, read_table
from plantlens.sources.schemas import SCHEMAS

__all__ = ["PlantTables", "SCHEMAS", "read_table"]
