"""Prepares a document table for training: stages that run one after another, each on what the last one kept.

``run`` applies them to the ``documents`` table of a folder. Each stage takes (spark, documents, folder),
and its result is written to the shared checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, jobs, toxicity
from tidemark.llm.mixing import mix_sources, source_epochs
from tidemark.llm.shingle_join import near_duplicate_components
from tidemark.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, trained on the folder's labels, doesn't find toxic."""
    model = toxicity.train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_severity(docs, model).where(~F.col("toxic")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id of every group of near duplicates.

    Rows are compared by their texts alone: of identical rows one stays, and rows that share an id are
    judged one by one. A row without an id stays only where no row of its group has one, and then alone.
    """
    # Stored, so that every reader sees the same keys.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicate_components(rows, "_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the folder's benchmark; each row is judged by its own text."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once; those of small sources up to twice, for more even weights.

    Rows lie in the order of the mixture, in which sources take turns at their weights.
    """
    mixed = mix_sources(docs, source_epochs(docs, max_repeats=2.0))
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents in the order they are stored in; one row per document with place, length and checksum."""
    place = F.concat_ws(":", "_metadata.file_name", F.lpad(F.col("_metadata.row_index").cast("string"), 12, "0"))
    return jobs.documents_in_token_files(spark, docs.withColumn("_place", place), "_place")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
