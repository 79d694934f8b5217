"""Coin listings: flattening, the provider's top-N cut, last-wins per symbol, and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import parse_json, with_parsed
from tidemark.operators.ordering import last_per_key
from tidemark.sources.tables import once_per_payload

# Entries requested per listings call; later entries are never used for updates.
LISTING_LIMIT = 400
QUOTE_CURRENCY = "USD"

# Numbers are read as their JSON text and rounded to cents when cast to decimal.
LISTING_BODY = T.StructType([
    T.StructField("status", T.StructType([
        T.StructField("error_code", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ])),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("circulating_supply", T.StringType()),
        T.StructField("quote", T.MapType(T.StringType(), T.StructType([
            T.StructField("market_cap", T.StringType()),
        ]))),
    ]))),
])

MONEY = T.DecimalType(38, 2)
LISTING_COLUMNS = ["payload_id", "seq", "pos", "name", "symbol", "market_cap", "circulating_supply"]


def _parsed(responses: DataFrame) -> DataFrame:
    rows = responses.select("payload_id", "seq", "fetched_at", "body")
    return with_parsed(rows, parse_json(F.col("body"), LISTING_BODY), "doc").drop("body")


def flatten_listings(responses: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per entry of every response with a data array, with its 0-based position.

    A response landed twice yields its entries once (``distinct``, on
    (payload_id, pos) after flattening); last-wins consumers pass False, as
    repeats do not change them.
    """
    exploded = _parsed(responses).select("payload_id", "seq", F.posexplode(F.col("doc.data")).alias("pos", "e"))
    quote = F.try_element_at(F.col("e.quote"), F.lit(QUOTE_CURRENCY))
    entries = exploded.select(
        "payload_id", "seq", F.col("pos").cast("int").alias("pos"),
        F.col("e.name").alias("name"), F.col("e.symbol").alias("symbol"),
        quote.getField("market_cap").try_cast(MONEY).alias("market_cap"),
        F.col("e.circulating_supply").try_cast(MONEY).alias("circulating_supply"))
    return entries.dropDuplicates(["payload_id", "pos"]) if distinct else entries


def top_listings(responses: DataFrame, limit: int = LISTING_LIMIT, distinct: bool = True) -> DataFrame:
    """The first ``limit`` entries of each response in provider order."""
    top = flatten_listings(responses, distinct=False).where(F.col("pos") < limit)
    return top.dropDuplicates(["payload_id", "pos"]) if distinct else top


def last_listing_per_symbol(listings: DataFrame) -> DataFrame:
    """Within each response, the last entry of each symbol (updates run in response order)."""
    rows = listings.where(F.col("symbol").isNotNull())
    return last_per_key(rows, ["payload_id", "symbol"], ["pos"], ["seq", "name", "market_cap", "circulating_supply"]).select(
        "payload_id", "symbol", "seq", "pos", "name", "market_cap", "circulating_supply")


def listings_for_seen(listings: DataFrame, seen: DataFrame) -> DataFrame:
    """Entries whose symbol has appeared in the price stream (exact text); each entry once."""
    return listings.join(seen.select("symbol").distinct(), "symbol", "left_semi").select(*LISTING_COLUMNS)


def refresh_values(listings: DataFrame, seen: DataFrame) -> DataFrame:
    """Per seen symbol, the winning entry: latest response by seq, and in it the last entry."""
    candidates = listings_for_seen(listings, seen)
    return last_per_key(candidates, ["symbol"], ["seq", "payload_id", "pos"], ["name", "market_cap", "circulating_supply"]).select(
        "symbol", "name", "market_cap", "circulating_supply")


def coin_attribute_history(responses: DataFrame) -> DataFrame:
    """Every version of a coin's name, market cap and supply, with the time it held (``valid_to`` null for the last).

    A version starts with a symbol's first entry, or with one that differs from the entry before; a value that
    returns is a new version. Responses that fail or lack the symbol end none. Of entries fetched at the
    same time the last response's counts.
    """
    values = ["name", "market_cap", "circulating_supply"]
    fetched = responses.select("payload_id", "fetched_at").distinct()
    entries = last_listing_per_symbol(top_listings(responses, distinct=False)).join(fetched, "payload_id")
    entries = last_per_key(entries, ["symbol", "fetched_at"], ["seq", "payload_id"], values)
    in_time = Window.partitionBy("symbol").orderBy("fetched_at")
    before = F.lag(F.struct(*values)).over(in_time)
    starts = entries.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*values)))
    return starts.select("symbol", F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(in_time).alias("valid_to"), *values)


def listing_failures(responses: DataFrame) -> DataFrame:
    """Responses that carry no coin data, with the provider's error code and message."""
    p = _parsed(responses)
    return once_per_payload(p.where(F.col("doc.data").isNull()).select(
        "payload_id", "seq", "fetched_at",
        F.col("doc.status.error_code").try_cast("bigint").alias("error_code"),
        F.col("doc.status.error_message").alias("error_message")))
