"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks, tabs, carriage returns and line feeds around a market-list line.
_EDGE_WHITESPACE = r"^[\s]+|[\s]+$"

UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
EXPORT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def strip_whitespace(c: Column) -> Column:
    """Remove surrounding whitespace of any kind (``trim`` only removes blanks)."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def pair_to_symbol(c: Column) -> Column:
    """Market name to coin symbol: every 'USDT' removed; inverse markets are not inverted."""
    return F.replace(c, F.lit("USDT"), F.lit(""))


def is_uuid(c: Column) -> Column:
    return c.rlike(UUID_PATTERN)


def number(c: Column) -> Column:
    """Decimal text as a double; null for any other text, such as 'NaN' or a number with a type suffix."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
