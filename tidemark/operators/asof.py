"""As-of join: for each left row, the nearest right row of the same key in time.

Spark has no as-of join, and a plain equi-join on the key would pair every
left row with every right row of that key.  Instead, both sides are cut into
(key, time bucket) groups and one running window per group carries the latest
right row forward to each left row.  Left rows whose bucket has no match take
the latest right row of an earlier bucket, found by a second running window
over one summary row per (key, bucket).  A hot key is therefore spread over
its buckets, and the second pass sees at most one row per bucket, bounded by
the time span rather than by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              right_values: Sequence[str], *, direction: str = "backward",
              tiebreak: Sequence[str] = (), bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
              match: str = "match") -> DataFrame:
    """Add struct column ``match`` (the right row's ``right_time`` and ``right_values``) to every left row.

    ``backward`` picks the right row with the greatest time at or before the
    left time; ``forward`` the least time at or after it.  Among right rows with
    equal times the least numeric ``tiebreak`` wins for ``forward`` and the
    greatest for ``backward``.  Left rows with a null key or time, or without a
    match, get a null ``match``; no left row is dropped or repeated.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    sign = 1 if direction == "backward" else -1
    bucket_us = bucket_seconds * 1_000_000

    def ordered(c: str):
        return F.unix_micros(F.col(c)) * F.lit(sign)

    def bucket(t):
        return F.floor(t / F.lit(bucket_us))

    payload = F.struct(F.col(right_time).alias(right_time), *[F.col(v) for v in right_values])
    tb = F.struct(*[(F.col(t) * F.lit(sign)).alias(t) for t in tiebreak]) if tiebreak else F.lit(0)
    r = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
         .select(F.col(key).alias("_k"), ordered(right_time).alias("_t"), tb.alias("_tb"), payload.alias("_p"))
         .withColumn("_b", bucket(F.col("_t"))))
    p_type = r.schema["_p"].dataType
    tb_type = r.schema["_tb"].dataType
    l_cols = left.columns
    l_part = left.select(F.col(key).alias("_k"), ordered(left_time).alias("_t"),
                         F.struct(*[F.col(c) for c in l_cols]).alias("_l")).withColumn("_b", bucket(F.col("_t")))
    l_type = l_part.schema["_l"].dataType

    # Pass 1: within (key, bucket), a right row sorts before a left row at an equal time.
    union = (r.select("_k", "_b", "_t", F.lit(0).alias("_kind"), "_tb", "_p", F.lit(None).cast(l_type).alias("_l"))
             .unionByName(l_part.select("_k", "_b", "_t", F.lit(1).alias("_kind"), F.lit(None).cast(tb_type).alias("_tb"),
                                        F.lit(None).cast(p_type).alias("_p"), "_l")))
    running = Window.partitionBy("_k", "_b").orderBy("_t", "_kind", "_tb").rowsBetween(Window.unboundedPreceding, 0)
    in_bucket = (union.withColumn("_m", F.last("_p", ignorenulls=True).over(running))
                 .where(F.col("_kind") == 1).select("_k", "_b", "_l", "_m"))

    # Pass 2: the latest right row of an earlier bucket, per (key, bucket) holding left rows.
    latest = r.groupBy("_k", "_b").agg(F.max(F.struct("_t", "_tb", "_p")).getField("_p").alias("_p"))
    wanted = l_part.where(F.col("_k").isNotNull() & F.col("_b").isNotNull()).select("_k", "_b").distinct()
    summary = (latest.select("_k", "_b", F.lit(1).alias("_kind"), "_p")
               .unionByName(wanted.select("_k", "_b", F.lit(0).alias("_kind"), F.lit(None).cast(p_type).alias("_p"))))
    carried = Window.partitionBy("_k").orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carry_in = (summary.withColumn("_c", F.last("_p", ignorenulls=True).over(carried))
                .where(F.col("_kind") == 0).select("_k", "_b", "_c"))

    return (in_bucket.join(carry_in, ["_k", "_b"], "left")
            .select(*[F.col(f"_l.{c}").alias(c) for c in l_cols], F.coalesce("_m", "_c").alias(match)))
