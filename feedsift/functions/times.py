"""Convert Unix epoch seconds to timestamps, dates and strings, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    rint,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_seconds,
    when,
)

# Epoch seconds for 0001-01-01 (inclusive) and 10000-01-01 (exclusive): the range of four-digit years.
MIN_EPOCH_SECONDS = -62_135_596_800
END_EPOCH_SECONDS = 253_402_300_800

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN."""
    return F.abs(value) < float("inf")


def truncate_to_seconds(epoch: Column) -> Column:
    """Round ``epoch`` down to whole seconds, returning null outside the years 1 to 9999."""
    return when(
        (epoch >= MIN_EPOCH_SECONDS) & (epoch < END_EPOCH_SECONDS), floor(epoch)
    )


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert ``epoch`` to a timestamp, rounded to the nearest microsecond."""
    seconds = truncate_to_seconds(epoch)
    micros = rint((epoch - seconds) * MICROS_PER_SECOND).cast("long")
    return timestamp_micros(seconds * MICROS_PER_SECOND + micros)


def format_utc_datetime(epoch: Column) -> Column:
    """Format ``epoch`` as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    origin = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", truncate_to_seconds(epoch), origin).cast("string")


def utc_day(epoch: Column) -> Column:
    """Convert ``epoch`` to a UTC date."""
    return date_from_unix_date(
        floor(truncate_to_seconds(epoch) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_month(epoch: Column) -> Column:
    """Format ``epoch`` as ``YYYY-MM`` in UTC."""
    return substring(utc_day(epoch).cast("string"), 1, len("YYYY-MM"))


def format_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour and format it as ``YYYY-MM-DD HH:00:00``."""
    seconds = unix_seconds(timestamp)
    return format_utc_datetime(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))
