"""A filter of fixed size that keeps rows out of a join's shuffle when their key has no partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MB, whatever the size of the tables.
BITS = 1 << 26


def _position(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits)) + 1


def possibly_listed(rows: DataFrame, key: str, listed: DataFrame, bits: int = BITS) -> DataFrame:
    """Rows whose ``key`` may be in the first column of ``listed``; a join has to settle it.

    No listed row is lost. Of n listed keys, about a share n / ``bits`` of the other rows stays too, so with very
    many keys the filter only stops helping. Both sides have to hold the same type.
    """
    place = _position(F.col(listed.columns[0]), bits)
    # One row of 4 KB per 32,768 bits.
    marks = (listed.groupBy(F.bitmap_bucket_number(place).alias("_part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks")))
    bit = F.bitmap_bit_position(_position(F.col(key), bits))
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.join(F.broadcast(marks), F.bitmap_bucket_number(_position(F.col(key), bits)) == F.col("_part"))
    return joined.where(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1).select(*rows.columns)
