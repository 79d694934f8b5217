"""Records encoded as keyless topic messages: UTF-8 JSON with every key present, nulls kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import MESSAGE_TIME_FORMAT

PRICE_MESSAGE_KEYS = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]
POST_MESSAGE_KEYS = ["symbol", "title", "url", "content", "time", "source"]
USER_MESSAGE_KEYS = ["id", "first_name", "last_name", "gender", "address", "post_code", "email", "username",
                     "dob", "registered_date", "phone", "picture"]

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": MESSAGE_TIME_FORMAT}


def json_value(keys: Sequence[str]) -> Column:
    """One JSON object text holding ``keys`` in order; times as 'yyyy-MM-dd HH:mm:ss' UTC."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]), JSON_OPTIONS)


def encode(records: DataFrame, ids: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """(ids..., value) with value as JSON text; ``as_messages`` turns it into publishable bytes."""
    return records.select(*ids, json_value(keys).alias("value"))


def as_messages(encoded: DataFrame) -> DataFrame:
    """Keyless messages for a topic sink: a null key and the value as UTF-8 bytes."""
    return encoded.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
