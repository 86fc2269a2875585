"""Constants shared by the jobs: the analysis period and the plant vocabularies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A half-open time range ``[start, end)`` of zoneless (UTC) instants.

    ``start`` and ``end`` are ISO dates or date-times.  Columns built from them
    are ``timestamp_ntz`` literals, so filters on bare columns fold to constants
    and reach the Parquet scan as pushed filters.
    """

    start: str
    end: str

    def start_ts(self) -> Column:
        return ntz(self.start)

    def end_ts(self) -> Column:
        return ntz(self.end)

    def start_date(self) -> Column:
        return F.to_date(F.lit(self.start[:10]))

    def end_date(self) -> Column:
        return F.to_date(F.lit(self.end[:10]))

    def contains(self, ts: Column | str) -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        return (ts >= self.start_ts()) & (ts < self.end_ts())


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal; casting from text does not depend on the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


# The analysed period: 10 September 2018 up to and including 11 February 2024.
ANALYSIS_PERIOD = Period("2018-09-10 00:00:00", "2024-02-12 00:00:00")

# Machine states reported by the controllers; planned time is every state but OFF.
MACHINE_STATES = ("RUN", "IDLE", "SETUP", "FAULT", "OFF")
DOWNTIME_STATES = ("IDLE", "SETUP", "FAULT")

# Sensor signals, in the order report columns list them.
SIGNALS = ("power_kw", "temp_c", "vibration_mm_s", "pressure_bar", "air_flow_m3h")

# Sensor value that controllers send when a reading failed.
SENTINEL_VALUE = -9999.0

# Shift starts in UTC hours and their labels: morning, afternoon, night.
SHIFT_STARTS = ((6, "A"), (14, "B"), (22, "C"))

# Safety thresholds for streaming alerts, in the clean units (degC, mm/s, bar).
ALERT_THRESHOLDS = {"temp_c": 95.0, "vibration_mm_s": 11.2, "pressure_bar": 250.0}

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
