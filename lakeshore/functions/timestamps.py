"""Time handling that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "Asia/Ho_Chi_Minh"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_millis(col: Column | str, mode: str = "round") -> Column:
    """Reduce a timestamp to millisecond precision.

    ``round`` rounds half a millisecond up (.123500 -> .124, 23:59:59.999500 -> next
    midnight); ``truncate`` drops the sub-millisecond part. Works on the epoch
    microsecond count, so it is exact and independent of the session zone.
    """
    micros = F.unix_micros(_c(col))
    if mode == "round":
        micros = micros + 500
    elif mode != "truncate":
        raise ValueError(f"unknown mode {mode!r}")
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1000)))


def utc_wall_time(col: Column | str) -> Column:
    """The UTC wall-clock reading of an instant as a zone-less timestamp.

    Built from the epoch microsecond count by interval arithmetic, so no session
    zone takes part (casting to timestamp_ntz would read the session zone).
    """
    seconds = (F.unix_micros(_c(col)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def local_time(col: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Wall-clock time of an instant in ``zone`` as a zone-less timestamp, microseconds kept."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_time(col))


def instant(value: str | dt.datetime) -> Column:
    """A literal instant; strings are ISO-8601 and read as UTC unless they carry an offset."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        micros = int(value.timestamp()) * 1_000_000 + value.microsecond
        return F.timestamp_micros(F.lit(micros))
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return instant(parsed)


def audit_stamp(at: str | dt.datetime | None = None) -> Column:
    """The load stamp ``etl_at``: the query start instant, or a fixed instant if given."""
    return F.current_timestamp() if at is None else instant(at)
