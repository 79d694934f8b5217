"""Topics as tables or unbounded tables: a Kafka topic, or landed message files with the same envelope."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The message envelope kept from a topic: position, sender time and value bytes.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def _kafka(reader, servers: str, topic: str):
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic))


def kafka_stream(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic from its earliest offset (requires the Kafka connector on the classpath).

    Progress is kept in the query's checkpoint, so messages sent while the
    query is down are read after the restart.
    """
    reader = _kafka(spark.readStream, servers, topic).option("startingOffsets", "earliest")
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().selectExpr("topic", "partition", "offset", "timestamp AS msg_time", "value")


def kafka_history(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A topic's whole retained history as a batch table (requires the Kafka connector)."""
    return (_kafka(spark.read, servers, topic).option("startingOffsets", "earliest")
            .option("endingOffsets", "latest").load()
            .selectExpr("topic", "partition", "offset", "timestamp AS msg_time", "value"))


def _is_file(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether a path, local or remote, that is named like a Parquet file is one; tables may be folders of that name."""
    if not path.endswith(".parquet"):
        return False
    return any(file.endswith(f"/{os.path.basename(path)}") for file in spark.read.schema(schema).parquet(path).inputFiles())


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: T.StructType = ENVELOPE_SCHEMA) -> DataFrame:
    """Landed Parquet files as an unbounded table, by default message files with their envelope.

    ``path`` is a folder or a single file; new files in the folder are picked up as they land, and
    progress is kept in the checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path, schema):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path).select(*schema.fieldNames())
