"""Decoding of topic messages into typed records, and the checks that quarantine bad ones.

Decoders are permissive, as the consumers they replace: a missing, null or
wrongly typed field is null and nothing is dropped.  A value that is null,
empty or not one JSON object (truncated, or with more text after it) decodes to all nulls.
The reject functions then name the first failed check of each message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import json_text, parse_json, with_parsed
from tidemark.functions.text import is_uuid
from tidemark.functions.time import message_time

PRICE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

POST_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()),
])

# Birth date is sent but not consumed; a numeric post_code decodes as its digits.
USER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("picture", T.StringType()),
    T.StructField("post_code", T.StringType()),
    T.StructField("registered_date", T.TimestampType()),
    T.StructField("username", T.StringType()),
])

ENVELOPE = ["topic", "partition", "offset", "msg_time"]


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text (null stays null)."""
    return value.cast("string")


def _decode(messages: DataFrame, schema: T.StructType, any_text: bool = False) -> DataFrame:
    """Envelope, raw text, the object-shape flag and the record fields.

    Numbers are read only from JSON numbers, and text and times only from JSON strings;
    with ``any_text``, values of other types count as their text.
    """
    def sent_as(field: T.StructField) -> T.DataType:
        if isinstance(field.dataType, T.DoubleType):
            return field.dataType
        return T.StringType() if any_text else T.VariantType()

    sent = T.StructType([T.StructField(f.name, sent_as(f)) for f in schema.fields])
    rows = messages.select(*ENVELOPE, message_text(F.col("value")).alias("raw"))
    rows = with_parsed(rows, parse_json(F.col("raw"), sent), "_record")

    def read(field: T.StructField) -> Column:
        value = F.col("_record").getField(field.name)
        if isinstance(field.dataType, T.DoubleType):
            return value
        text = value if any_text else json_text(value)
        return message_time(text) if isinstance(field.dataType, T.TimestampType) else text

    return rows.select(*ENVELOPE, "raw", F.col("_record").isNotNull().alias("is_object"),
                       *[read(f).alias(f.name) for f in schema.fields])


def decode_prices(messages: DataFrame) -> DataFrame:
    """Price messages to (partition, offset, msg_time, raw, is_object, symbol, timestamp, open..volume)."""
    return _decode(messages, PRICE_SCHEMA)


def decode_posts(messages: DataFrame) -> DataFrame:
    """Post messages to (envelope, raw, is_object, title, url, content, time, source, symbol)."""
    return _decode(messages, POST_SCHEMA)


def decode_users(messages: DataFrame) -> DataFrame:
    """User messages to (envelope, raw, is_object, id ... username); extra keys such as dob are dropped."""
    return _decode(messages, USER_SCHEMA, any_text=True)


def arrival() -> Column:
    """Arrival order of a message: sender time, then partition, then offset."""
    return F.struct(F.col("msg_time"), F.col("partition"), F.col("offset"))


def _first_failed(required: list[str], reasons: list[str]) -> Column:
    """'unparsable', or the first missing field's reason; null for records with every required field."""
    reason = F.when(~F.col("is_object"), F.lit("unparsable"))
    for c, r in zip(required, reasons):
        reason = reason.when(F.col(c).isNull(), F.lit(r))
    return reason


def price_reject_reason() -> Column:
    return _first_failed(["symbol", "timestamp"], ["missing_symbol", "missing_timestamp"])


def post_reject_reason() -> Column:
    return _first_failed(["url", "source", "symbol"], ["missing_url", "missing_source", "missing_symbol"])


def user_shape_reason() -> Column:
    """The per-message user checks; repeated ids need the other messages and are found in ``user_reject_reasons``."""
    return (F.when(~F.col("is_object"), F.lit("unparsable"))
            .when(F.col("id").isNull(), F.lit("missing_id"))
            .when(~is_uuid(F.col("id")), F.lit("bad_id")))


def with_reason(decoded: DataFrame, reason: Column) -> DataFrame:
    return decoded.withColumn("reason", reason)


def rejects(flagged: DataFrame) -> DataFrame:
    """Quarantine rows: (partition, offset, reason, value text) of every flagged message."""
    return flagged.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", F.col("raw").alias("value"))


def _has_value() -> Column:
    """Messages without a value can never be valid; saying so lets the scan skip them."""
    return F.col("raw").isNotNull()


def valid_prices(decoded: DataFrame) -> DataFrame:
    return decoded.where(_has_value() & F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())


def valid_posts(decoded: DataFrame) -> DataFrame:
    return decoded.where(_has_value() & F.col("url").isNotNull() & F.col("source").isNotNull()
                         & F.col("symbol").isNotNull())
