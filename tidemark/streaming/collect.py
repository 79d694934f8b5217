"""Whole collections: landed responses and pages become topic messages, and the topic's stream fills the tables.

Each function works in a folder of its own and returns the warehouse it filled. Running one again in the
same folder publishes everything again, as a repeated collection would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import encode, markets, news, profiles, warehouse
from tidemark.plans.inputs import Inputs
from tidemark.sources.tables import table_path
from tidemark.sources.topics import file_stream
from tidemark.streaming.jobs import start_listing_stream, start_post_stream, start_price_stream, start_user_stream
from tidemark.streaming.loaders import load_export_backfill, load_post_batch
from tidemark.streaming.sinks import publish_in_order
from tidemark.streaming.store import Warehouse


def _load(spark: SparkSession, start, folder: str, topic: str) -> Warehouse:
    """Stream what was published since the last run into the folder's warehouse."""
    wh = Warehouse(spark, f"{folder}/warehouse")
    query = start(file_stream(spark, f"{folder}/{topic}"), wh, f"{folder}/{topic}-progress", available_now=True)
    query.awaitTermination()
    return wh


def collect_prices(spark: SparkSession, root: str, folder: str) -> Warehouse:
    """Landed candle responses -> price topic -> price table; of one coin's candles, the one that landed first stays."""
    records = markets.candle_records(Inputs(spark, root).table("candle_responses"))
    encoded = records.select("symbol", "timestamp", "seq", "payload_id", encode.json_value(encode.PRICE_MESSAGE_KEYS).alias("value"))
    publish_in_order(encoded, f"{folder}/prices", "prices", ["symbol", "timestamp"], ["seq", "payload_id"])
    return _load(spark, start_price_stream, folder, "prices")


def collect_news(spark: SparkSession, root: str, folder: str) -> Warehouse:
    """The first post of every stored crawl -> post topic -> post tables."""
    inputs = Inputs(spark, root)
    posts = news.post_records(inputs.table("index_pages"), inputs.table("article_pages")).where("post_rank = 1")
    encoded = posts.select("url", "crawl_fetched_at", "symbol", encode.json_value(encode.POST_MESSAGE_KEYS).alias("value"))
    publish_in_order(encoded, f"{folder}/posts", "posts", ["url", "crawl_fetched_at", "symbol"], ["crawl_fetched_at", "value"])
    return _load(spark, start_post_stream, folder, "posts")


def collect_users(spark: SparkSession, root: str, folder: str) -> Warehouse:
    """Landed profile responses -> user topic -> created users."""
    records = profiles.profile_sweep(Inputs(spark, root).table("profile_responses"))
    encoded = records.select("id", "payload_id", encode.json_value(encode.USER_MESSAGE_KEYS).alias("value"))
    publish_in_order(encoded, f"{folder}/users", "users", ["id"], ["payload_id"])
    return _load(spark, start_user_stream, folder, "users")


def load_posts(spark: SparkSession, root: str, folder: str) -> Warehouse:
    """The flat export, then the post topic as one batch -> post tables."""
    wh = Warehouse(spark, f"{folder}/warehouse")
    inputs = Inputs(spark, root)
    load_export_backfill(wh, inputs.export_rows())
    load_post_batch(wh, inputs.table("post_messages"), "posts")
    return wh


def refresh_traded_coins(spark: SparkSession, root: str, folder: str) -> Warehouse:
    """Landed listings responses as a stream, next to the coins that the price topic has delivered."""
    wh = Warehouse(spark, f"{folder}/warehouse")
    inputs = Inputs(spark, root)
    landed = inputs.table("listing_responses").select("payload_id", "seq", "fetched_at", "body").schema
    stream = file_stream(spark, table_path(root, "listing_responses"), schema=landed)
    query = start_listing_stream(stream, wh, f"{folder}/listings-progress", available_now=True)
    wh.write_batch("seen_symbols", warehouse.seen_price_symbols(inputs.prices()), "prices")
    query.awaitTermination()
    return wh


def stored_news(wh: Warehouse) -> DataFrame:
    """Every stored post with its coin and its publisher."""
    coins = wh.read("coin").select("coin_id", "symbol").distinct()
    domains = wh.read("platform").select("platform_id", "domain").distinct()
    return (wh.read("post").join(wh.read("post_coin"), "post_id").join(coins, "coin_id").join(domains, "platform_id")
            .select("symbol", "title", "url", "content", F.col("timestamp"), "domain"))
