"""Instants and calendar parts.

Period ends arrive as ISO-8601 text: ``...Z``, a ``+hh:mm``/``-hh:mm`` offset, or no
zone, which means UTC. Everything else (empty text, words such as ``yesterday``,
impossible dates) is not an instant. Spark's cast also accepts special words and bare
dates, so text is first held to the ISO shape and only then parsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)

ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
_OFFSET = r"[+-]\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(instant: dt.datetime) -> int:
    """Microseconds since 1970 of a Python instant; one without a zone is UTC."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (instant - EPOCH) // dt.timedelta(microseconds=1)


def utc_instant(micros: int) -> dt.datetime:
    """The UTC instant (without a zone) that many microseconds after 1970."""
    return EPOCH + dt.timedelta(microseconds=micros)


def utc_lit(instant: dt.datetime) -> Column:
    """A timestamp literal that doesn't depend on the machine's time zone, as ``lit`` of a datetime does."""
    return F.timestamp_micros(F.lit(epoch_micros(instant)))


def is_iso_instant(text: Column | str) -> Column:
    """True when ``text`` has the ISO-8601 instant shape (the date may still be impossible)."""
    return _col(text).rlike(ISO_INSTANT)


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; null for null, empty or invalid text.

    Needs the session time zone set to UTC so that text without a zone reads as UTC.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(t))


def instant_format(text: Column | str) -> Column:
    """How a period end is written: null, utc_z, utc_offset, other_offset, no_zone or invalid."""
    t = _col(text)
    valid = parse_instant(t).isNotNull()
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(~valid, F.lit("invalid"))
        .when(t.endswith("Z"), F.lit("utc_z"))
        .when(t.endswith("+00:00") | t.endswith("-00:00"), F.lit("utc_offset"))
        .when(t.rlike(_OFFSET), F.lit("other_offset"))
        .otherwise(F.lit("no_zone"))
    )


def floor_hour(ts: Column | str) -> Column:
    """The instant truncated to its hour."""
    return F.date_trunc("hour", _col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour 0..23."""
    return F.hour(_col(ts)).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """UTC weekday with Monday 0 through Sunday 6 (not ``dayofweek``, where Sunday is 1)."""
    return F.weekday(_col(ts)).cast("int")
