"""Publishing encoded records to a topic, and exporting the warehouse to a relational database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.encode import as_messages
from tidemark.sources.topics import ENVELOPE_SCHEMA
from tidemark.streaming import views
from tidemark.streaming.store import Warehouse


def publish_to_kafka(encoded: DataFrame, servers: str, topic: str) -> None:
    """Send (…, value) records as keyless UTF-8 messages (requires the Kafka connector)."""
    (as_messages(encoded).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def _next_offset(spark: SparkSession, folder: str) -> int:
    """The offset after the largest one in a message folder."""
    try:
        last = spark.read.schema(ENVELOPE_SCHEMA).parquet(folder).agg(F.max("offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return 0 if last is None else last + 1


def publish_in_order(encoded: DataFrame, folder: str, topic: str, key: Sequence[str], order: Sequence[str],
                     partitions: int = 64) -> None:
    """Append keyless messages so that those of one ``key`` lie in one partition, in the given order.

    Whoever reads the topic then meets them in that order, however many tasks published them. Rows of
    different keys spread over all partitions. A folder takes one publisher at a time.
    """
    start = _next_offset(encoded.sparkSession, folder)
    dealt = encoded.withColumn("partition", F.pmod(F.xxhash64(*key), F.lit(partitions)).cast("int"))
    place = F.row_number().over(Window.partitionBy("partition").orderBy(*order)) - 1 + F.lit(start)
    (dealt.select(F.lit(topic).alias("topic"), "partition", place.cast("bigint").alias("offset"),
                  F.current_timestamp().alias("msg_time"), F.col("value").cast("binary").alias("value"))
     .write.mode("append").parquet(folder))


def publish_to_files(encoded: DataFrame, folder: str, topic: str) -> None:
    """Append keyless messages, with their positions and the current time, as files that a file stream can read.

    Offsets go on after the largest one in the folder, so a folder takes one publisher at a time.
    """
    start = _next_offset(encoded.sparkSession, folder)
    # The low 33 bits number the rows of a partition.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    (as_messages(encoded).select(
        F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
        (row + F.lit(start)).alias("offset"), F.current_timestamp().alias("msg_time"), "key", "value")
     .write.mode("append").parquet(folder))


def export_jdbc(wh: Warehouse, url: str, properties: dict, batchsize: int = 10000) -> None:
    """Append the current warehouse tables to a relational database over JDBC.

    The target tables should carry the same unique keys (coin.symbol,
    platform.domain, price(coin_id, timestamp), post_coin(post_id, coin_id),
    created_users.id); rows are written in parallel batches.
    """
    tables = {
        "coin": views.coins(wh),
        "platform": views.platforms(wh),
        "price": views.prices(wh).drop("symbol"),
        "post": wh.read("post").drop("partition", "offset"),
        "post_coin": wh.read("post_coin"),
        "created_users": views.created_users(wh),
    }
    for name, df in tables.items():
        df.write.option("batchsize", str(batchsize)).jdbc(url, name, mode="append", properties=properties)
