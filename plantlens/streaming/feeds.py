"""Streaming readers and helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantlens.functions.time import micros_between
from plantlens.sources.schemas import SCHEMAS

_EPOCH = "1970-01-01 00:00:00"

#: A micro-batch takes so much of a backlog: enough to outweigh its fixed cost, and the state it adds still fits in memory.
BATCH_BYTES = 64 << 20


def read_feed(spark: SparkSession, landing: str, table: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Read a landing folder of Parquet feed files as a stream, with the feed's declared schema.

    Files are taken oldest first, up to ``max_bytes_per_trigger`` per micro-batch but at least one,
    so the number of batches follows the size of a backlog and not its number of files.
    """
    return (spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", max_bytes_per_trigger)
            .option("latestFirst", "false").parquet(landing))


def event_time(ts: Column | str) -> Column:
    """A zoneless instant as a zoned ``timestamp`` at the same UTC instant, for watermarks and windows."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), t))


def zoneless(ts: Column | str) -> Column:
    """Inverse of :func:`event_time`: the UTC wall time of a zoned timestamp as ``timestamp_ntz``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(t), F.lit(_EPOCH).cast("timestamp_ntz"))


def start(writer, trigger: str) -> StreamingQuery:
    """Start a stream: ``available`` processes what has landed and stops; otherwise a processing-time interval."""
    if trigger == "available":
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish, raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
