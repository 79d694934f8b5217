"""Whole collections, repeated collections, and compaction of what they stored."""

import datetime as dt

from tidemark.plans import jobs
from tidemark.streaming import collect, loaders, views

CANDLE = ["symbol", "timestamp", "high", "low", "volume", "price"]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_collecting_prices_again_changes_nothing(spark, small, scratch):
    first = rows(views.prices(collect.collect_prices(spark, small, scratch)), *CANDLE)
    wh = collect.collect_prices(spark, small, scratch)
    assert first and rows(views.prices(wh), *CANDLE) == first
    loaders.compact_prices(wh)
    assert rows(views.prices(wh), *CANDLE) == first and wh.read("price").count() == len(first)


def test_news_history_keeps_a_post_per_crawl(spark, small):
    published = jobs.post_records(spark, small).where("post_rank = 1").selectExpr(
        "symbol", "title", "url", "content", "date_trunc('second', time) AS timestamp", "source AS domain")
    columns = published.columns
    assert rows(jobs.news_history_load(spark, small), *columns) == rows(published, *columns)


def candle(partition, offset, minute, price):
    arrived = dt.datetime(2026, 1, 5, 10, minute)
    return ("A", dt.datetime(2026, 1, 5, 10), arrived, partition, offset, 1.0, 1.0, 1.0, price)


def stored(spark, wh, batch, *candles):
    schema = ("symbol string, timestamp timestamp, msg_time timestamp, partition int, offset long, high double, low double, "
              "volume double, price double")
    loaders.store_prices(wh, spark.createDataFrame(candles, schema), batch)
