"""Landed input tables, stored as one Parquet dataset per name under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The landed tables this library reads.
TABLE_NAMES = (
    "price_messages", "post_messages", "user_messages",
    "candle_responses", "kline_frames", "listing_responses", "profile_responses",
    "index_pages", "article_pages", "merged_posts", "coin_catalog", "pair_list",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def with_file_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Add the 1-based row number of each row in file order.

    File order is the order of file paths, then the row index inside each file,
    both taken from the scan's hidden ``_metadata`` column, so the number is the
    same however the scan is split into tasks.  Rows are numbered without a
    global sort: per-file row counts (one row per file) are turned into start
    offsets with a window over that small table and joined back by path.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_fp"), F.col("_metadata.row_index").alias("_ri"))
    starts = (
        meta.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(
            Window.orderBy("_fp").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("_fp", "_start")
    )
    return (
        meta.join(starts, "_fp")
        .withColumn(name, (F.col("_start") + F.col("_ri") + 1).cast("bigint"))
        .drop("_fp", "_ri", "_start")
    )


def with_file_order(df: DataFrame, name: str = "position") -> DataFrame:
    """Add each row's place in file order for comparisons, as (file path, row index); cheaper than a row number."""
    return df.withColumn(name, F.struct("_metadata.file_path", "_metadata.row_index"))


def once_per_payload(df: DataFrame) -> DataFrame:
    """Landed responses sometimes land twice as identical rows; keep one per payload_id."""
    return df.dropDuplicates(["payload_id"])


def empty_as_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)
