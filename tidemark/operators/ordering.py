"""First-wins and last-wins selection by an explicit order.

Both use one aggregate over a packed struct, so Spark combines map-side before
the shuffle and a hot key never sends all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], agg) -> DataFrame:
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    picked = df.groupBy(*keys).agg(agg(packed).alias("_pick"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_pick.o{i}").alias(c) for i, c in enumerate(order) if c not in keys]
    out += [F.col(f"_pick.v{i}").alias(v) for i, v in enumerate(values) if v not in keys and v not in order]
    return picked.select(*out)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: ``order`` and ``values`` of the row that comes first in ``order``."""
    return _pick(df, keys, order, values, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: ``order`` and ``values`` of the row that comes last in ``order``."""
    return _pick(df, keys, order, values, F.max)


def partition_firsts(messages: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key and topic partition, the message with the lowest offset."""
    return first_per_key(messages, [*keys, "partition"], ["offset"], ["msg_time", *values])


def first_arrivals(messages: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the message that arrived first, with its ``partition``, ``offset`` and ``msg_time``.

    Within a partition offsets tell the order, whatever the senders' clocks say. Between
    partitions it is the earliest time, then the lowest partition, of each one's first message.
    """
    return first_per_key(partition_firsts(messages, keys, values), keys, ["msg_time", "partition"], ["offset", *values])


def rank_in_blocks(df: DataFrame, groups: Sequence[str], block, order: Sequence[str], name: str = "n") -> DataFrame:
    """Exact 1-based rank of rows by ``order`` within ``groups``, without sending a whole group to one task.

    ``block`` is a column expression that never decreases along ``order`` (such
    as the day of a time, or an offset divided by a block size).  Each
    (group, block) is ranked by its own window, and the row counts of earlier
    blocks (one row per block) are added from a running sum over that small
    per-block table.
    """
    blocked = df.withColumn("_blk", block)
    keys = [*groups, "_blk"]
    counts = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_blk") if not groups else Window.partitionBy(*groups).orderBy("_blk")
    starts = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(
        before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_cnt")
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (blocked.withColumn("_in", within).join(starts, keys)
            .withColumn(name, (F.col("_before") + F.col("_in")).cast("bigint"))
            .drop("_blk", "_in", "_before"))


def rank_in_group(df: DataFrame, group: str, order: str, name: str = "n", block: int = 1 << 20) -> DataFrame:
    """Exact 1-based rank of a numeric ``order`` (unique within ``group``), in blocks of ``block`` values."""
    return rank_in_blocks(df, [group], F.floor(F.col(order) / F.lit(block)), [order], name)
