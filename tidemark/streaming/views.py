"""Current contents of the warehouse tables, read from what the loaders stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import dimension_key
from tidemark.operators import warehouse
from tidemark.operators.ordering import first_arrivals, first_per_key, last_per_key
from tidemark.operators.warehouse import CANDLE_VALUES, USER_COLUMNS, refresh_coins
from tidemark.streaming.store import Warehouse

ARRIVAL = ["msg_time", "partition", "offset"]


def prices(wh: Warehouse) -> DataFrame:
    """One row per (symbol, timestamp): the first arrival."""
    return first_arrivals(wh.read("price"), ["symbol", "timestamp"], ["coin_id", *CANDLE_VALUES]).select(
        "coin_id", "symbol", "timestamp", "high", "low", "volume", "price")


def coin_listings(wh: Warehouse) -> DataFrame:
    """Per listed symbol, its entry in the newest response that lists it, and the number of such responses."""
    stored = wh.read("coin_listing")
    newest = last_per_key(stored, ["symbol"], ["seq", "payload_id"], ["fetched_at", "name", "market_cap", "circulating_supply"])
    return newest.join(stored.groupBy("symbol").agg(F.sum("n_responses").alias("n_responses")), "symbol")


def traded_coins(wh: Warehouse) -> DataFrame:
    """Coins of the price stream with their newest listing; placeholder values where no response lists them."""
    coins = warehouse.placeholder_coins(wh.read("seen_symbols"))
    listed = coin_listings(wh)
    return warehouse.refresh_coins(coins, listed).join(
        listed.select("symbol", F.col("fetched_at").alias("refreshed_at"), "n_responses"), "symbol", "left").select(
        "symbol", "name", "market_cap", "circulating_supply", "refreshed_at", F.coalesce("n_responses", F.lit(0)).alias("n_responses"))


def coins(wh: Warehouse) -> DataFrame:
    """First insert per symbol, overlaid with the newest listing of seen symbols."""
    inserted = first_per_key(wh.read("coin"), ["symbol"], ["inserted_at", "coin_id"],
                             ["name", "market_cap", "circulating_supply"])
    current = refresh_coins(inserted.select("symbol", "name", "market_cap", "circulating_supply"),
                            coin_listings(wh).join(wh.read("seen_symbols"), "symbol", "left_semi"))
    return current.select(dimension_key(F.col("symbol")).alias("coin_id"), "name", "symbol", "market_cap", "circulating_supply")


def platforms(wh: Warehouse) -> DataFrame:
    return first_per_key(wh.read("platform"), ["domain"], ["msg_time", "partition", "offset"],
                         ["platform_id", "platform_name"]).select("platform_id", "platform_name", "domain")


def created_users(wh: Warehouse) -> DataFrame:
    return first_per_key(wh.read("created_users"), ["id"], ARRIVAL, USER_COLUMNS[1:]).select(*USER_COLUMNS)
