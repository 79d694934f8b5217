"""Deterministic keys, so replays and concurrent writers derive the same ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dimension_key(natural: Column) -> Column:
    """64-bit surrogate key of a dimension's natural key (coin symbol, platform domain); null stays null."""
    return F.when(natural.isNotNull(), F.xxhash64(natural))


def text_key(*parts: Column) -> Column:
    """A 128-bit hex key for fact rows, where 64 bits could collide at scale."""
    return F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))


def uuid_from(c: Column) -> Column:
    """A lower-case 8-4-4-4-12 UUID text derived only from ``c`` (the MD5 of it, reformatted)."""
    h = F.md5(c.cast("string"))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
