"""Epoch-second and timestamp helpers, all in UTC.

Jobs pin ``spark.sql.session.timeZone`` to UTC (see :func:`threadlens.session.use_utc`),
so truncation, dates and rendered texts are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Layout of the creation time carried by metric points.
POINT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Layout of the creation time shown in the post preview.
PREVIEW_TIME_FORMAT = "yyyy-MM-dd, HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(epoch: Column | str) -> Column:
    """Epoch seconds cut toward minus infinity, as a long."""
    return F.floor(_col(epoch)).cast("long")


def epoch_to_timestamp(epoch: Column | str) -> Column:
    """Whole-second UTC instant of an epoch-seconds double (fraction cut off)."""
    return F.timestamp_seconds(whole_seconds(epoch))


def format_epoch(epoch: Column | str, fmt: str) -> Column:
    """Render the whole-second instant of ``epoch`` in a layout."""
    return F.date_format(epoch_to_timestamp(epoch), fmt)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` for two timestamps, in seconds as double (microsecond exact)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def epoch_seconds(ts: Column | str) -> Column:
    """A timestamp as epoch seconds (double, with microseconds)."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)
