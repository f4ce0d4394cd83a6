"""Time text in the formats the tools print and parse (all UTC)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?\z"
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"


def iso_text(ts: Column) -> Column:
    """``2026-03-07T21:05:01.000Z``: ISO-8601 with milliseconds, as ``toISOString`` writes."""
    return F.date_format(ts, ISO_MILLIS)


def locale_datetime_text(ts: Column) -> Column:
    """``3/7/2026, 9:05:01 PM``: the en-US default date-time text, without zero padding."""
    return F.date_format(ts, "M/d/yyyy, h:mm:ss a")


def parse_iso(text: Column) -> Column:
    """ISO-8601 text to a timestamp: a date alone (UTC midnight) or date, time, seconds,
    optional fraction and ``Z``.  Anything else, impossible dates included, is null."""
    trimmed_z = F.regexp_replace(text, "Z$", "")
    return (
        F.when(text.rlike(_DATE_ONLY), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
        .when(text.rlike(_DATE_TIME), F.try_to_timestamp(trimmed_z, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]")))
    )


def typed_time(text: Column) -> Column:
    """A time as people type it to a timestamp: a date alone (UTC midnight), or date and time
    parted by ``T`` or a blank, with optional seconds, fraction, and ``Z`` or an offset.
    Anything else, impossible dates included, is null."""
    seconds = F.regexp_replace(text, r"^(.{16})(?=[Z+-]|$)", "$1:00")
    full = F.regexp_replace(seconds, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.coalesce(parse_iso(text), F.when(text.rlike(_TYPED), F.try_to_timestamp(full)))
