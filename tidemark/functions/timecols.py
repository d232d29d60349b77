"""Time expressions on epoch seconds, independent of the session time zone.

Sites keep a fixed offset from UTC, so local wall-clock time is plain integer arithmetic on
epoch seconds. Everything stays a built-in expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

# 1970-01-01 was a Thursday; with Monday = 0 that is weekday 3.
_EPOCH_WEEKDAY = 3


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_seconds(epoch_s, offset_s: int = DEFAULT.utc_offset_s) -> Column:
    return _c(epoch_s) + F.lit(offset_s)


def epoch_to_local(epoch_s, offset_s: int = DEFAULT.utc_offset_s) -> Column:
    """Epoch seconds -> local wall-clock time as TIMESTAMP_NTZ, whole seconds."""
    return F.timestamp_add("SECOND", local_seconds(epoch_s, offset_s), _epoch_ntz())


def date_to_epoch(date_col, offset_s: int = DEFAULT.utc_offset_s) -> Column:
    """A local calendar date -> epoch seconds of its local midnight."""
    return F.unix_date(_c(date_col)).cast("bigint") * 86400 - F.lit(offset_s)


def local_day_index(epoch_s, offset_s: int = DEFAULT.utc_offset_s) -> Column:
    return F.floor(local_seconds(epoch_s, offset_s) / 86400).cast("int")


def local_date(epoch_s, offset_s: int = DEFAULT.utc_offset_s) -> Column:
    return F.date_from_unix_date(local_day_index(epoch_s, offset_s))


def second_of_day(epoch_s, offset_s: int = DEFAULT.utc_offset_s) -> Column:
    return F.pmod(local_seconds(epoch_s, offset_s), F.lit(86400)).cast("int")


def local_hour(epoch_s, offset_s: int = DEFAULT.utc_offset_s) -> Column:
    return (second_of_day(epoch_s, offset_s) / 3600).cast("int")


def local_minute(epoch_s, offset_s: int = DEFAULT.utc_offset_s) -> Column:
    return (F.pmod(second_of_day(epoch_s, offset_s), F.lit(3600)) / 60).cast("int")


def local_weekday(epoch_s, offset_s: int = DEFAULT.utc_offset_s) -> Column:
    """Local weekday, Monday = 0 ... Sunday = 6."""
    return F.pmod(local_day_index(epoch_s, offset_s) + F.lit(_EPOCH_WEEKDAY), F.lit(7)).cast("int")


def time_of_day(epoch_s, offset_s: int = DEFAULT.utc_offset_s) -> Column:
    """'HH:MM:SS' of the local wall-clock time, exact seconds."""
    return clock(second_of_day(epoch_s, offset_s))


def clock(second) -> Column:
    """'HH:MM:SS' of a second of the day."""
    sod = _c(second)
    return F.format_string("%02d:%02d:%02d", (sod / 3600).cast("int"),
                           (F.pmod(sod, F.lit(3600)) / 60).cast("int"), F.pmod(sod, F.lit(60)))


def slot_of_day(epoch_s, slot_s: int = DEFAULT.slot_s, offset_s: int = DEFAULT.utc_offset_s) -> Column:
    return (second_of_day(epoch_s, offset_s) / slot_s).cast("int")


def calendar_columns(epoch_s, offset_s: int = DEFAULT.utc_offset_s) -> dict[str, Column]:
    """The calendar parts the baseline regresses on, as integer columns."""
    day = local_date(epoch_s, offset_s)
    weekday = local_weekday(epoch_s, offset_s)
    return {
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": local_hour(epoch_s, offset_s),
        "minute": local_minute(epoch_s, offset_s),
        "weekday": weekday,
        "workday": (weekday < 5).cast("int"),
    }
