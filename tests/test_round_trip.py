"""Encoded topic messages decode back to the records they were made from."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import decode
from tidemark.plans import jobs


def _as_messages(encoded, id_col):
    return encoded.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                          F.col(id_col).alias("id_"), F.lit(dt.datetime(2026, 1, 1)).alias("msg_time"),
                          F.col("value").cast("binary").alias("value")).withColumn("offset", F.lit(0).cast("bigint"))


def test_price_messages_round_trip(spark, medium):
    records = {r["payload_id"]: r for r in jobs.candle_sweep(spark, medium).collect()}
    msgs = _as_messages(jobs.price_message_encode(spark, medium), "payload_id")
    decoded = decode.decode_prices(msgs.drop("id_")).select("raw", "symbol", "timestamp", "open", "close")
    back = msgs.select("id_", F.col("value").cast("string").alias("raw")).join(decoded, "raw")
    got = {r["id_"]: (r["symbol"], r["timestamp"], r["open"], r["close"]) for r in back.collect()}
    assert got == {k: (r["symbol"], r["timestamp"], r["open"], r["close"]) for k, r in records.items()}


def test_post_messages_round_trip(spark, medium):
    records = {r["position"]: r for r in jobs.news_sweep(spark, medium).collect()}
    msgs = _as_messages(jobs.post_message_encode(spark, medium), "position")
    decoded = decode.decode_posts(msgs.drop("id_"))
    back = msgs.select("id_", F.col("value").cast("string").alias("raw")).join(decoded, "raw")
    got = {r["id_"]: (r["symbol"], r["title"], r["url"], r["content"], r["source"], r["time"]) for r in back.collect()}
    expected = {k: (r["symbol"], r["title"], r["url"], r["content"], r["source"], r["time"].replace(microsecond=0))
                for k, r in records.items()}
    assert got == expected


def test_user_messages_round_trip(spark, medium):
    records = {r["payload_id"]: r for r in jobs.profile_sweep(spark, medium).collect()}
    msgs = _as_messages(jobs.user_message_encode(spark, medium), "payload_id")
    decoded = decode.decode_users(msgs.drop("id_"))
    back = msgs.select("id_", F.col("value").cast("string").alias("raw")).join(decoded, "raw")
    got = {r["id_"]: (r["id"], r["address"], r["post_code"], r["email"], r["registered_date"]) for r in back.collect()}
    expected = {k: (r["id"], r["address"], r["post_code"], r["email"],
                    dt.datetime.strptime(r["registered_date"], "%Y-%m-%dT%H:%M:%S.%fZ"))
                for k, r in records.items()}
    assert got == expected


def test_published_messages_have_positions_and_decode_back(spark, small, scratch):
    import os

    from tidemark.__main__ import main

    folder = os.path.join(scratch, "price_topic")
    for _ in range(2):
        assert main(["publish", "price", small, folder]) == 0
    messages = spark.read.parquet(folder)
    expected = {(r["symbol"], r["timestamp"], r["close"]) for r in jobs.candle_sweep(spark, small).collect()}
    decoded = decode.decode_prices(messages).collect()
    assert {(r["symbol"], r["timestamp"], r["close"]) for r in decoded} == expected
    assert len({(r["partition"], r["offset"]) for r in decoded}) == len(decoded)
    assert messages.where("key IS NOT NULL OR msg_time IS NULL").count() == 0
