"""CSV and JSON feeds, read so that the text of each field that does not parse is kept with its row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

#: Column with the fields of a row that did not parse: their names and their text as sent.
BAD_FIELDS = "bad_fields"

#: Name under which a line is listed that could not be split into fields.
WHOLE_LINE = "*"

_BROKEN = "_broken_line"
_TIME_WITH_OFFSET = r":\d\d(\.\d+)?\s*(Z|[+-]\d\d(:?\d\d)?)$"


def _parsed(field: StructField) -> Column:
    """A field's text as its declared type, NULL where it does not parse.

    Times are zoneless UTC instants; one sent with an offset is moved to UTC.
    """
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return text
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, TimestampNTZType):
        micros = F.unix_micros(text.try_cast("timestamp"))
        moved = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        value = F.when(F.trim(text).rlike(_TIME_WITH_OFFSET), moved).otherwise(value)
    return value


def read_text_feed(spark: SparkSession, path: str, schema: StructType, fmt: str,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV (with header) or JSON-lines feed as ``schema`` plus :data:`BAD_FIELDS`.

    Every row is kept.  A field that does not parse is NULL in its column and
    listed in ``bad_fields`` as ``(field, text)``; a line with a wrong number of
    CSV fields, or that is no JSON object, is listed whole under ``*``.  A row
    without faults has an empty list.
    """
    raw = StructType([StructField(f.name, StringType()) for f in schema] + [StructField(_BROKEN, StringType())])
    reader = spark.read.schema(raw).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _BROKEN)
    if fmt == "csv":
        reader = reader.option("header", "true")
    lines = reader.options(**(options or {})).format(fmt).load(path)

    def fault(name: str, text: Column, broken: Column) -> Column:
        return F.when(broken, F.struct(F.lit(name).alias("field"), text.alias("text")))

    faults = [fault(f.name, F.col(f"`{f.name}`"), F.col(f"`{f.name}`").isNotNull() & _parsed(f).isNull())
              for f in schema if not isinstance(f.dataType, StringType)]
    faults.append(fault(WHOLE_LINE, F.col(_BROKEN), F.col(_BROKEN).isNotNull()))
    return lines.select(*[_parsed(f).alias(f.name) for f in schema], F.array_compact(F.array(*faults)).alias(BAD_FIELDS))


def unparsed_fields(feed: DataFrame) -> DataFrame:
    """One row per field that did not parse: the row's columns as read, then ``field`` and ``text``."""
    return feed.select("*", F.inline(BAD_FIELDS)).drop(BAD_FIELDS)
