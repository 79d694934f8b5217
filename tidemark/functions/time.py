"""Time conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import EXPORT_TIME_PATTERN, INTEGER_PATTERN

# The last millisecond of the year 9999; larger numbers are no times.
LAST_MILLISECOND = 253_402_300_799_999
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def millis_text_to_second(c: Column) -> Column:
    """Epoch-milliseconds text (or number) to a UTC timestamp truncated to whole seconds; null if not an integer or out of range."""
    text = c.cast("string")
    ms = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    return F.date_trunc("second", F.timestamp_millis(F.when(F.abs(ms) <= LAST_MILLISECOND, ms)))


def export_time(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with an optional fraction, read as UTC; null for any other text."""
    return F.when(c.rlike(EXPORT_TIME_PATTERN), c.try_cast("timestamp"))


def message_time(c: Column) -> Column:
    """Text that starts with a full date, read as UTC; null for any other text, such as a time of day alone."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), c.try_cast("timestamp"))


def age_unit(token: Column) -> Column:
    """The unit rule for relative ages: the first of 'h', 'd', 'm' contained in the unit token.

    So 'months' counts hours, 'seconds' counts days and 'weeks' has no unit.
    """
    return (F.when(token.contains("h"), F.lit("hours"))
            .when(token.contains("d"), F.lit("days"))
            .when(token.contains("m"), F.lit("minutes")))


def minus_age(base: Column, count: Column, unit: Column) -> Column:
    """``base`` minus ``count`` units; ``base`` itself when there is no unit."""
    micros_per = (F.when(unit == "hours", F.lit(3_600_000_000))
                  .when(unit == "days", F.lit(86_400_000_000))
                  .when(unit == "minutes", F.lit(60_000_000)))
    shifted = F.try_subtract(F.unix_micros(base), F.try_multiply(count, micros_per))
    return F.when(unit.isNull(), base).otherwise(F.timestamp_micros(shifted))
