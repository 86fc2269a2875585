"""Calendar helpers on zoneless (UTC) timestamps.

All of them keep ``timestamp_ntz`` values zoneless: floors are built from
``to_date`` and ``timestamp_add`` rather than ``date_trunc``, which returns a
zoned timestamp and would make results depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantlens.config import SHIFT_STARTS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    return F.timestamp_add("MICROSECOND", micros if isinstance(micros, Column) else F.lit(micros), _col(ts))


def date_start(d: Column | str) -> Column:
    """Midnight at the start of a date, as ``timestamp_ntz``."""
    return _col(d).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def month_of(ts_or_date: Column | str) -> Column:
    """First day of the month."""
    return F.trunc(F.to_date(_col(ts_or_date)), "MM")


def year_of(ts: Column | str) -> Column:
    return F.year(_col(ts))


def week_start(ts_or_date: Column | str) -> Column:
    """The Monday on or before the date."""
    d = F.to_date(_col(ts_or_date))
    return F.date_sub(d, F.weekday(d))


def iso_weekday(ts_or_date: Column | str) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return F.weekday(F.to_date(_col(ts_or_date))) + 1


def hour_start(ts: Column | str) -> Column:
    t = _col(ts)
    return F.timestamp_add("HOUR", F.hour(t), date_start(F.to_date(t)))


def minute_start(ts: Column | str) -> Column:
    t = _col(ts)
    return F.timestamp_add("MINUTE", F.hour(t) * 60 + F.minute(t), date_start(F.to_date(t)))


def local_time(ts: Column | str, zone: str | None) -> Column:
    """The wall clock of ``zone`` (e.g. ``Europe/Madrid``) at a UTC instant; the instant itself without a zone."""
    return _col(ts) if zone is None else F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def utc_time(wall: Column | str, zone: str | None) -> Column:
    """The UTC instant at which the wall clock of ``zone`` shows ``wall``."""
    return _col(wall) if zone is None else F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(wall))


def shift_label(ts: Column | str, zone: str | None = None) -> Column:
    """Shift of an instant: 'A' from 06:00, 'B' from 14:00, 'C' from 22:00 to 06:00, in UTC or ``zone``."""
    h = F.hour(local_time(ts, zone))
    (a_start, a), (b_start, b), (c_start, c) = SHIFT_STARTS
    return (F.when((h >= a_start) & (h < b_start), F.lit(a))
            .when((h >= b_start) & (h < c_start), F.lit(b))
            .otherwise(F.lit(c)))


def shift_start(ts: Column | str, zone: str | None = None) -> Column:
    """The UTC instant at which an instant's shift starts.

    Shifts are equally long on the wall clock.  In a ``zone`` with daylight
    saving, the night shift of a change day lasts an hour less or more.
    """
    first, length = SHIFT_STARTS[0][0], 24 // len(SHIFT_STARTS)
    t = F.timestamp_add("HOUR", F.lit(-first), local_time(ts, zone))
    wall = F.timestamp_add("HOUR", F.floor(F.hour(t) / length).cast("int") * length + first, date_start(F.to_date(t)))
    return utc_time(wall, zone)


def production_day(ts: Column | str, zone: str | None = None) -> Column:
    """The day the instant's shift starts: the night shift before 06:00 belongs to the previous day."""
    t = local_time(ts, zone)
    first_shift = SHIFT_STARTS[0][0]
    return F.when(F.hour(t) < first_shift, F.date_sub(F.to_date(t), 1)).otherwise(F.to_date(t))
