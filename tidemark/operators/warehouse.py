"""Normalization into the warehouse tables: first-wins loads, placeholder and refreshed coins, and the export backfill.

The tables and their keys:

* coin (coin_id, name, symbol, market_cap, circulating_supply), unique symbol
* platform (platform_id, platform_name, domain), unique domain
* price (coin_id, timestamp, high, low, volume, price), unique (coin_id, timestamp)
* post (post_id, platform_id, title, url, content, timestamp)
* post_coin (post_id, coin_id), unique pair
* created_users (id, first_name, last_name, gender, address, post_code, email, username,
  registered_date, phone, picture), unique id

Keys are derived from natural keys (see ``tidemark.functions.keys``), so a
replayed batch or a second writer computes the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.keys import dimension_key, text_key
from tidemark.functions.text import DECIMAL_PATTERN
from tidemark.functions.time import export_time
from tidemark.operators.decode import user_shape_reason, valid_posts, valid_prices
from tidemark.operators.ordering import first_arrivals, first_per_key
from tidemark.sources.tables import empty_as_null

MONEY = T.DecimalType(38, 2)
ARRIVAL = ["msg_time", "partition", "offset"]
CANDLE_VALUES = ["high", "low", "volume", "price"]
PRICE_COLUMNS = ["symbol", "timestamp", *CANDLE_VALUES]
COIN_COLUMNS = ["symbol", "name", "market_cap", "circulating_supply"]
USER_COLUMNS = ["id", "first_name", "last_name", "gender", "address", "post_code", "email", "username",
                "registered_date", "phone", "picture"]


# ---- price stream -------------------------------------------------------------

def first_candles(decoded_prices: DataFrame) -> DataFrame:
    """One row per (symbol, timestamp) of valid records: the first arrival's values, close stored as price."""
    return first_arrivals(stored_candles(decoded_prices), ["symbol", "timestamp"], CANDLE_VALUES)


def stored_candles(decoded_prices: DataFrame) -> DataFrame:
    """Valid records as the price table holds them: close is the price, ``open`` is left out."""
    return valid_prices(decoded_prices).select("symbol", "timestamp", *ARRIVAL, "high", "low", "volume",
                                               F.col("close").alias("price"))


def price_rows(decoded_prices: DataFrame) -> DataFrame:
    return first_candles(decoded_prices).select(*PRICE_COLUMNS)


def placeholder_coins(symbols: DataFrame) -> DataFrame:
    """Coins for symbols not yet known: name = symbol, zero cap and supply."""
    zero = F.lit(0).cast(MONEY)
    return symbols.select("symbol").distinct().select(
        "symbol", F.col("symbol").alias("name"), zero.alias("market_cap"), zero.alias("circulating_supply"))


def seen_price_symbols(decoded_prices: DataFrame) -> DataFrame:
    return valid_prices(decoded_prices).select("symbol").distinct()


def refresh_coins(coins: DataFrame, refresh: DataFrame) -> DataFrame:
    """Overwrite name, cap and supply of coins with a refresh entry, nulls included; never insert."""
    r = refresh.select("symbol", *[F.col(c).alias(f"_r_{c}") for c in ("name", "market_cap", "circulating_supply")],
                       F.lit(True).alias("_matched"))
    joined = coins.join(r, "symbol", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(
        "symbol", *[F.when(matched, F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c)
                    for c in ("name", "market_cap", "circulating_supply")])


# ---- post stream --------------------------------------------------------------

def post_rows(decoded_posts: DataFrame) -> DataFrame:
    """One row per valid post message; repeated URLs and resent messages are separate posts."""
    return valid_posts(decoded_posts).select(
        "topic", "partition", "offset", "msg_time", "url", "title", "content", F.col("time").alias("timestamp"),
        F.col("source").alias("domain"), "symbol")


def stream_post_id(topic: Column, partition: Column, offset: Column) -> Column:
    """A post's id from its message position, so a replayed message writes the same post."""
    return text_key(topic, partition, offset)


def first_platforms(posts: DataFrame) -> DataFrame:
    """Platforms named by the post source: one per exact source text, located at its first arrival."""
    firsts = first_per_key(posts.select("domain", *ARRIVAL), ["domain"], ARRIVAL, [])
    return firsts.select("domain", F.col("domain").alias("platform_name"),
                         F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset"))


# ---- user stream --------------------------------------------------------------

def user_checks(decoded_users: DataFrame, by_time: bool = False) -> DataFrame:
    """Every user message with ``reason`` null when accepted, else the first failed check.

    A well-formed id is repeated when an earlier well-formed message has the same id after
    lower-casing. Earlier means an earlier arrival at the reader, or, with ``by_time``, an
    earlier message time, as for a report on the senders.  The first arrival per id is
    aggregated map-side and joined back to every message; adaptive execution
    splits a hot id's partition in that join.
    """
    shaped = decoded_users.withColumn("reason", user_shape_reason()).withColumn("uid", F.lower("id"))
    formed = shaped.where(F.col("reason").isNull())
    first = first_per_key(formed, ["uid"], ARRIVAL, []) if by_time else first_arrivals(formed, ["uid"], [])
    firsts = first.select(
        "uid", F.struct(*[F.col(c) for c in ARRIVAL]).alias("_first"))
    repeated = F.col("reason").isNull() & (F.struct(*[F.col(c) for c in ARRIVAL]) != F.col("_first"))
    return (shaped.join(firsts, "uid", "left")
            .withColumn("reason", F.when(repeated, F.lit("repeated_id")).otherwise(F.col("reason")))
            .drop("_first"))


def user_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(F.col("uid").alias("id"), *USER_COLUMNS[1:])


# ---- export backfill ----------------------------------------------------------

def _money(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(MONEY))


def typed_export_rows(merged: DataFrame) -> DataFrame:
    """The flat export (all text cells, with ``position``) typed: empty cells null, times and decimals parsed.

    ``_bad`` marks rows whose non-null time or number cell does not parse;
    such a row makes the whole backfill fail.
    """
    cells = merged.select("position", *[empty_as_null(F.col(c)).alias(c) for c in
                                        ("platform_name", "domain", "title", "url", "content", "timestamp", "name",
                                         "symbol", "market_cap", "circulating_supply")])
    ts = export_time(F.col("timestamp"))
    cap = _money(F.col("market_cap"))
    supply = _money(F.col("circulating_supply"))
    bad = ((F.col("timestamp").isNotNull() & ts.isNull())
           | (F.col("market_cap").isNotNull() & cap.isNull())
           | (F.col("circulating_supply").isNotNull() & supply.isNull()))
    return cells.select("position", "platform_name", "domain", "title", "url", "content", ts.alias("timestamp"),
                        "name", "symbol", cap.alias("market_cap"), supply.alias("circulating_supply"),
                        bad.alias("_bad"))


def validated(typed: DataFrame) -> DataFrame:
    """The typed rows, or no rows at all when any row fails validation (all or nothing).

    The bad-row count is a scalar subquery evaluated once, so nothing is
    collected to the driver and no writer sees a partial input.
    """
    n_bad = typed.agg(F.count_if(F.col("_bad")).alias("n_bad"))
    return typed.where(n_bad.scalar() == 0).drop("_bad")


def backfill_platforms(rows: DataFrame) -> DataFrame:
    """One platform per domain over all rows; the first row's name wins (the text 'NULL' is a name)."""
    r = rows.where(F.col("domain").isNotNull())
    return first_per_key(r, ["domain"], ["position"], ["platform_name"]).select("domain", "platform_name")


def backfill_coins(rows: DataFrame) -> DataFrame:
    """One coin per exact symbol; the first row's name and numbers win."""
    r = rows.where(F.col("symbol").isNotNull())
    return first_per_key(r, ["symbol"], ["position"], ["name", "market_cap", "circulating_supply"]).select(*COIN_COLUMNS)


def backfill_posts(rows: DataFrame) -> DataFrame:
    """One post per URL from its first row, with the platform name of its domain and its coin count."""
    first = F.min(F.struct("position", "title", "content", "timestamp", "domain"))
    # A set of symbols is small, and counting it here saves a second pass over the rows.
    posts = rows.where(F.col("url").isNotNull()).groupBy("url").agg(
        first.alias("_first"), F.size(F.collect_set("symbol")).cast("long").alias("n_coins"))
    return (posts.select("url", "_first.*", "n_coins").join(backfill_platforms(rows), "domain", "left")
            .select("url", "title", "content", "timestamp", "domain", "platform_name", "n_coins"))


def backfill_links(rows: DataFrame) -> DataFrame:
    """Each URL linked once to every exact symbol it was exported with."""
    return rows.where(F.col("url").isNotNull() & F.col("symbol").isNotNull()).select("url", "symbol").distinct()


# ---- table shapes -------------------------------------------------------------

def coin_table(coins: DataFrame) -> DataFrame:
    return coins.select(dimension_key(F.col("symbol")).alias("coin_id"), "name", "symbol", "market_cap",
                        "circulating_supply")


def platform_table(platforms: DataFrame) -> DataFrame:
    return platforms.select(dimension_key(F.col("domain")).alias("platform_id"), "platform_name", "domain")


def backfill_post_table(posts: DataFrame) -> DataFrame:
    return posts.select(text_key(F.col("url")).alias("post_id"), dimension_key(F.col("domain")).alias("platform_id"),
                        "title", "url", "content", "timestamp")


def backfill_post_coin_table(links: DataFrame) -> DataFrame:
    return links.select(text_key(F.col("url")).alias("post_id"), dimension_key(F.col("symbol")).alias("coin_id"))


# ---- clean-up and export of the tables ------------------------------------------

def same_platforms(platforms: DataFrame, posts: DataFrame) -> DataFrame:
    """Which platform each one belongs to when domains differ only in case or surrounding white space.

    ``platforms`` have platform_id, domain and platform_name, ``posts`` a platform_id. The one with the most posts is kept
    (of equals, the least domain). Returns every platform with n_posts, kept_id and kept_domain.
    """
    counts = posts.groupBy("platform_id").agg(F.count("*").alias("n_posts"))
    counted = (platforms.where(F.col("domain").isNotNull()).join(counts, "platform_id", "left")
               .withColumn("n_posts", F.coalesce("n_posts", F.lit(0).cast("long")))
               .withColumn("_same", F.lower(F.btrim("domain", F.lit(" \t\r\n")))))
    kept = counted.groupBy("_same").agg(F.min(F.struct(-F.col("n_posts"), "domain", "platform_id")).alias("_kept"))
    return counted.join(kept, "_same").select(
        "platform_id", "domain", "platform_name", "n_posts", F.col("_kept.platform_id").alias("kept_id"),
        F.col("_kept.domain").alias("kept_domain"))


def flat_posts(posts: DataFrame, platforms: DataFrame, coins: DataFrame) -> DataFrame:
    """One row per post and coin in the columns of the flat export.

    ``posts`` have a symbol, null for a post without a coin. A domain that ``platforms`` lack is named by itself.
    """
    named = platforms.select("domain", "platform_name", F.lit(True).alias("_named"))
    return (posts.join(named, "domain", "left").join(coins, "symbol", "left")
            .select(F.when(F.col("_named"), F.col("platform_name")).otherwise(F.col("domain")).alias("platform_name"), "domain",
                    "title", "url", "content", "timestamp", "name", "symbol", "market_cap", "circulating_supply"))
