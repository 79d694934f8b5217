"""Intermediate results in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once and read it back.

    Later steps then start from files that every executor reaches: a lost
    executor costs only its own tasks, and no step repeats the work before it.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession, megabytes: int = 16) -> None:
    """Cap the Arrow batches that reach Python by bytes, so long texts can't fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes * 1024 * 1024))
