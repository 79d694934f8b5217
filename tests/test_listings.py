import datetime as dt
import json
from decimal import Decimal

from tidemark.operators import listings, warehouse


# Listings, including the provider error text, are made up for these tests.


def _listing_responses(spark, bodies):
    return spark.createDataFrame(
        [(f"p{i}", i, "listings", dt.datetime(2026, 1, 1 + i), b) for i, b in enumerate(bodies)],
        "payload_id string, seq bigint, request_key string, fetched_at timestamp, body string")


def _entry(symbol, name, cap, supply=1.0, currency="USD"):
    return {"id": 1, "name": name, "symbol": symbol, "circulating_supply": supply,
            "quote": {currency: {"price": 1.0, "market_cap": cap}}}


def test_flatten_top_and_last_wins(spark):
    body = json.dumps({"status": {"error_code": 0}, "data": [
        _entry("AAA", "first", 1.005), _entry("AAA", "second", None), _entry("BBB", "eur", 3.0, currency="EUR")]})
    failed = json.dumps({"status": {"error_code": 1002, "error_message": "API key missing"}})
    resp = _listing_responses(spark, [body, failed, "not json"])
    flat = listings.flatten_listings(resp).orderBy("pos").collect()
    assert [(r["pos"], r["symbol"]) for r in flat] == [(0, "AAA"), (1, "AAA"), (2, "BBB")]
    assert flat[0]["market_cap"] == Decimal("1.01") and flat[2]["market_cap"] is None
    assert listings.top_listings(resp, limit=2).count() == 2
    last = {r["symbol"]: (r["pos"], r["name"], r["market_cap"])
            for r in listings.last_listing_per_symbol(listings.top_listings(resp)).collect()}
    assert last["AAA"] == (1, "second", None)
    fails = {r["payload_id"]: (r["error_code"], r["error_message"]) for r in listings.listing_failures(resp).collect()}
    assert fails == {"p1": (1002, "API key missing"), "p2": (None, None)}


def test_refresh_overwrites_seen_coins_only_and_never_inserts(spark):
    resp = _listing_responses(spark, [
        json.dumps({"data": [_entry("AAA", "old", 5.0)]}),
        json.dumps({"data": [_entry("AAA", "new", 7.0), _entry("CCC", "unseen", 1.0), _entry("AAA", "newest", None)]}),
    ])
    seen = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string")
    coins = warehouse.placeholder_coins(seen)
    out = {r["symbol"]: (r["name"], r["market_cap"])
           for r in warehouse.refresh_coins(coins, listings.refresh_values(listings.top_listings(resp), seen)).collect()}
    assert out == {"AAA": ("newest", None), "BBB": ("BBB", Decimal("0.00"))}
