import datetime as dt
from decimal import Decimal

import pytest

from tidemark.operators import analytics, listings, markets, warehouse
from tidemark.operators.ordering import first_arrivals


def at(text):
    return dt.datetime.fromisoformat(f"2026-01-{text}")


def test_offsets_tell_the_order_within_a_partition_and_times_between_them(spark):
    rows = [("a", 0, 7, at("01 10:00"), "earlier clock, later offset"), ("a", 0, 3, at("01 12:00"), "first of 0"),
            ("a", 1, 9, at("01 11:00"), "first of 1"), ("b", 2, 1, at("01 09:00"), "higher partition"), ("b", 1, 5, at("01 09:00"), "tie")]
    messages = spark.createDataFrame(rows, "key string, partition int, offset long, msg_time timestamp, text string")
    found = first_arrivals(messages, ["key"], ["text"])
    assert {r.key: (r.partition, r.offset, r.text) for r in found.collect()} == {"a": (1, 9, "first of 1"), "b": (1, 5, "tie")}


def test_versions_of_coin_attributes(spark):
    def body(*coins):
        entries = [f'{{"name":"{name}","symbol":"AAA","circulating_supply":1,"quote":{{"USD":{{"market_cap":{cap}}}}}}}' for name, cap in coins]
        return f'{{"data":[{",".join(entries)}]}}'

    rows = [("p1", 1, at("01"), body(("x", 5))), ("p2", 2, at("02"), body(("x", 5))), ("p3", 3, at("03"), body(("old", 6), ("x", "null"))),
            ("p4", 4, at("04"), '{"status":{"error_code":500}}'), ("p5", 5, at("05"), body(("x", "null"))),
            ("p6", 6, at("06"), body(("x", 5))), ("p7", 7, at("06"), body(("y", 5))), ("p7", 7, at("06"), body(("y", 5)))]
    responses = spark.createDataFrame(rows, "payload_id string, seq long, fetched_at timestamp, body string")
    found = sorted(tuple(r)[1:5] for r in listings.coin_attribute_history(responses).collect())
    assert found == [(at("01"), at("03"), "x", Decimal("5.00")), (at("03"), at("06"), "x", None), (at("06"), None, "y", Decimal("5.00"))]


def test_overlap_of_news(spark):
    links = [("u1", "A"), ("u1", "B"), ("u1", "a"), ("u2", "A"), ("u2", "B"), ("u3", "B"), ("u4", "C")]
    found = analytics.coin_news_overlap(spark.createDataFrame(links, "url string, symbol string")).collect()
    assert sorted(map(tuple, found)) == [("A", "B", 2, 3, 2 / 3), ("A", "a", 1, 2, 0.5), ("B", "a", 1, 3, 1 / 3)]


def test_correlation_of_returns(spark):
    prices = {"A": [1, 2, 2, 3, 3], "B": [10, 30, 30, 60, 60], "flat": [5, 5, 5, 5, 5], "gap": [1, 2, 0, 4, 8]}
    rows = [(symbol, at(f"0{day + 1} {hour}:00"), price if hour == 20 else 99.0) for symbol, listed in prices.items()
            for day, price in enumerate(map(float, listed)) for hour in (10, 20) if price or hour == 20]
    found = analytics.coin_return_correlation(spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double"))
    by_pair = {(r.symbol_a, r.symbol_b): (r.n_days, r.correlation) for r in found.collect()}
    assert by_pair.keys() == {("A", "B"), ("A", "flat"), ("B", "flat")}
    assert by_pair["A", "B"] == (4, pytest.approx(1.0))
    assert by_pair["A", "flat"] == (4, None)


def test_price_reaction_within_a_day(spark):
    posts = [("x", 0, "A", at("02 12:00")), ("x", 1, "A", at("04 12:00")), ("x", 2, "A", None), ("y", 3, "B", at("02 12:00")),
             ("x", 4, "A", at("02 12:00"))]
    posts = spark.createDataFrame([("t", 0, o, d, s, t) for d, o, s, t in posts],
                                  "topic string, partition int, offset long, domain string, symbol string, timestamp timestamp")
    # The first price is at the time of the post, the second just 24 hours later, the third a second too late.
    prices = [("A", at("02 12:00"), 10.0), ("A", at("03 12:00"), 15.0), ("A", at("03 12:00:01"), 1.0), ("A", at("05 12:00:01"), 1.0),
              ("A", at("03 11:00"), 0.0), ("B", at("02 12:01"), 3.0)]
    prices = spark.createDataFrame(prices, "symbol string, timestamp timestamp, price double")
    found = sorted(map(tuple, analytics.publisher_price_reaction(posts, prices).collect()))
    assert found == [("x", 4, 2, 2, 0, 0.5), ("y", 1, 0, 0, 0, None)]


def test_news_targets_keep_every_catalog_row(spark):
    catalog = spark.createDataFrame([(1, 7, "AbC"), (2, 8, "AbC"), (3, 9, " x/y")], "position long, coinID long, symbol string")
    assert [r.path for r in markets.news_targets(catalog).orderBy("position").collect()] == ["/news/AbC", "/news/AbC", "/news/ x/y"]


def test_empty_tables(spark):
    prices = spark.createDataFrame([], "symbol string, timestamp timestamp, price double")
    posts = spark.createDataFrame([], "topic string, partition int, offset long, domain string, symbol string, timestamp timestamp")
    assert analytics.coin_return_correlation(prices).collect() == []
    assert analytics.publisher_price_reaction(posts, prices).collect() == []
    assert warehouse.placeholder_coins(prices).collect() == []
