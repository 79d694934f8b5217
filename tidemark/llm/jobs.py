"""The operators applied to a folder of tables: each function takes (spark, folder) and returns a DataFrame.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality, toxic). Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontaminate, licenses, mixing, pseudonyms, quality, repeats, secrets, shingle_join, token_counts, token_files, toxicity)
from tidemark.llm.storage import new_folder, stored

MODEL_LIMIT = 4096


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the size of its shingle set and the component of near duplicates it belongs to."""
    return shingle_join.near_duplicate_components(_table(spark, root, "documents"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files, reads them back and gives each one's place, length and checksum."""
    return documents_in_token_files(spark, _table(spark, root, "documents"))


def documents_in_token_files(spark: SparkSession, docs: DataFrame, order: str | None = None) -> DataFrame:
    """``docs`` as written to and read back from token files, one row per document, by default in order of id."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    files = token_files.write_token_files(docs, new_folder(spark, "token-files"), tokenizer, order_column=order)
    read = token_files.read_token_files(spark, files, docs.schema["doc_id"].dataType)
    return read.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                       F.crc32("tokens").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the words that repeat benchmark passages and the items they come from."""
    found = decontaminate.find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items", "spans")


def toxicity_severity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the expected severity of its toxicity and whether it is toxic."""
    docs = _table(spark, root, "documents")
    model = toxicity.train_on_labels(docs, _table(spark, root, "labels"))
    return toxicity.score_severity(docs.select("doc_id", "text"), model).select("doc_id", "severity", "toxic")


def token_lengths(spark: SparkSession, root: str, limit: int = MODEL_LIMIT) -> DataFrame:
    """Per document: bytes, tokens, and whether it is too long for a model's context."""
    with open(_tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    counted = token_counts.count_tokens(_table(spark, root, "documents").select("doc_id", "text"), model)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: text measures, the fixed base rule, and the verdict of the rules with guaranteed risk."""
    docs = _table(spark, root, "documents")
    measured = stored(quality.measure_quality(docs.select("doc_id", "text", "lang")), "quality-measures")
    labels = _table(spark, root, "labels").where("quality > 0").select("doc_id").distinct()
    cutoffs = stored(quality.fit_cutoffs(measured.join(labels, "doc_id", "left_semi"), F.lit(True), "lang"),
                     "quality-cutoffs")
    judged = quality.apply_cutoffs(measured, cutoffs, "lang")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (~base & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced by linked pseudonyms.

    The key comes from PSEUDONYM_KEY; without it, pseudonyms are consistent but anyone can recompute them.
    """
    key = os.environ.get("PSEUDONYM_KEY", "tidemark").encode()[:64]
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key).select("doc_id", "text", "private", F.size("private").alias("n_private"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: what is left after cutting passages of 100 bytes or more that occur earlier."""
    found = repeats.remove_repeats(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts and places of secrets found by patterns and by entropy."""
    found = secrets.find_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    base = F.col("pattern_spans")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(secrets.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.concat(base, "entropy_spans")).alias("spans"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a training run, sources mixed as evenly as two epochs of any source allow."""
    docs = _table(spark, root, "documents")
    plan = mixing.source_epochs(docs, max_repeats=2.0)
    return mixing.mix_sources(docs.select("doc_id", "source"), plan)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the licenses it names or quotes, the places of three fixed phrases, and how sure the finds are."""
    found = licenses.find_licenses(_table(spark, root, "documents").select("doc_id", "text"))

    def joined(*lists: str) -> Column:
        labels = F.concat(*[F.transform(c, lambda d: d["label"]) for c in lists])
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    sure = F.transform(F.concat("phrases", "licenses"), lambda d: d["confidence"])
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        joined("phrases").alias("base_labels"), joined("phrases", "licenses").alias("labels"),
                        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"), "licenses")
