"""Scans of the original flat files: the coin catalog CSV, the market list and the post export CSV.

Positions follow file order: file path, then the order rows are read within a
file.  A CSV file read with ``multiLine`` is one task per file, so the read
order is the file order; rows are numbered per file in blocks and per-file
counts become start offsets, without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ordering import rank_in_group

CATALOG_CSV_SCHEMA = T.StructType([
    T.StructField("coinID", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("market_cap", T.DecimalType(38, 2)),
    T.StructField("circulating_supply", T.DecimalType(38, 2)),
])

EXPORT_COLUMNS = ["platform_name", "domain", "title", "url", "content", "timestamp", "name", "symbol",
                  "market_cap", "circulating_supply"]


def with_scan_position(df: DataFrame, name: str = "position") -> DataFrame:
    """1-based row number in file order for any file scan (read order within a file)."""
    scanned = df.select("*", F.col("_metadata.file_path").alias("_fp"), F.monotonically_increasing_id().alias("_mid"))
    ranked = rank_in_group(scanned, "_fp", "_mid", "_in_file")
    starts = (ranked.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(
                  Window.orderBy("_fp").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("_fp", "_start"))
    return (ranked.join(starts, "_fp").withColumn(name, (F.col("_start") + F.col("_in_file")).cast("bigint"))
            .drop("_fp", "_mid", "_in_file", "_start"))


def _csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("escape", '"').option("mode", "PERMISSIVE").csv(path))


def coin_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The coin catalog CSV (coinID, name, symbol, market_cap, circulating_supply) with its position."""
    return with_scan_position(_csv(spark, path, CATALOG_CSV_SCHEMA))


def pair_list_text(spark: SparkSession, path: str) -> DataFrame:
    """The market list, one line per row in column ``value`` (clean it with ``markets.valid_pairs``)."""
    return spark.read.text(path)


def export_cells(spark: SparkSession, path: str) -> DataFrame:
    """The flat post export as text cells; quoted empty cells are empty text, others null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true").option("escape", '"')
            .option("emptyValue", "").option("nullValue", "\0").csv(path))


def merged_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """The flat post export as text cells with its position."""
    return with_scan_position(export_cells(spark, path))


def write_merged_posts_csv(rows: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows of the post export as CSV files with a header, so that ``export_cells`` reads the same cells.

    Empty text is written as ``""`` and null as nothing. A file with line breaks in its cells can only be
    read by one task, so files are kept to ``rows_per_file`` rows.
    """
    cells = rows.select(*[F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS])
    (cells.write.option("header", "true").option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("maxRecordsPerFile", rows_per_file).csv(path))
