import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import decode, warehouse


# Messages, ids and names below are made up for these tests; some are corrupted on purpose.


def _messages(spark, values, times=None):
    base = dt.datetime(2026, 1, 1)
    rows = [("t", 0, i, (times[i] if times else base + dt.timedelta(seconds=i)),
             None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, msg_time timestamp, value binary")


def test_price_decode_is_permissive(spark):
    msgs = _messages(spark, [
        '{"symbol": "AAA", "timestamp": "2026-01-01 00:43:00", "close": 1.5}',
        '{"symbol": "AAA", "timestamp": "2026-01-01T00:44:00Z", "close": "1.5", "extra": 1}',
        '{"symbol": "aaa", "timestamp": "n/a", "close": 2}',
        '{"symbol": "AAA", "timestamp": "2026-01-01 00:4',
        "not json", "", None, "[1, 2]",
    ])
    rows = decode.decode_prices(msgs).orderBy("offset").collect()
    assert rows[0]["close"] == 1.5 and rows[0]["timestamp"] == dt.datetime(2026, 1, 1, 0, 43)
    assert rows[1]["close"] is None and rows[1]["timestamp"] == dt.datetime(2026, 1, 1, 0, 44)
    assert rows[2]["symbol"] == "aaa" and rows[2]["timestamp"] is None
    for r in rows[3:]:
        assert not r["is_object"]
        assert all(r[c] is None for c in ("symbol", "timestamp", "close"))
    reasons = [r["reason"] for r in decode.rejects(decode.with_reason(decode.decode_prices(msgs),
                                                                      decode.price_reject_reason()))
               .orderBy("offset").collect()]
    assert reasons == ["missing_timestamp"] + ["unparsable"] * 5


def test_user_decode_and_checks(spark):
    good = "3fd42208-b082-4fbb-b537-000000000000"
    msgs = _messages(spark, [
        '{"id": null}',
        '{"id": "usr-12345"}',
        '{"id": "%s", "post_code": 12345, "dob": "1961-05-07T05:16:27.546Z"}' % good,
        '{"id": "%s", "first_name": "resent"}' % good.upper(),
        '{"id": "%s", "first_name": "late"}' % good,
        "not json",
    ])
    decoded = decode.decode_users(msgs)
    assert "dob" not in decoded.columns
    assert decoded.orderBy("offset").collect()[2]["post_code"] == "12345"
    checked = warehouse.user_checks(decoded)
    reasons = {r["offset"]: r["reason"] for r in checked.collect()}
    assert reasons == {0: "missing_id", 1: "bad_id", 2: None, 3: "repeated_id", 4: "repeated_id", 5: "unparsable"}
    users = warehouse.user_rows(checked).collect()
    assert [u["id"] for u in users] == [good]


def test_upper_case_uuid_is_accepted_and_lower_cased(spark):
    upper = "3FD42208-B082-4FBB-B537-00000000000A"
    msgs = _messages(spark, ['{"id": "%s"}' % upper])
    users = warehouse.user_rows(warehouse.user_checks(decode.decode_users(msgs))).collect()
    assert users[0]["id"] == upper.lower()


def test_post_rejects_order_of_checks(spark):
    msgs = _messages(spark, [
        '{"url": null, "source": null, "symbol": "A"}',
        '{"url": "u", "source": null, "symbol": null}',
        '{"url": "u", "source": "s", "symbol": null}',
        '{"url": "u", "source": "s ", "symbol": "A", "title": null}',
    ])
    out = decode.rejects(decode.with_reason(decode.decode_posts(msgs), decode.post_reject_reason()))
    assert {r["offset"]: r["reason"] for r in out.collect()} == {0: "missing_url", 1: "missing_source",
                                                                  2: "missing_symbol"}


def test_lowest_offset_of_a_partition_wins_whatever_its_message_time(spark):
    t = dt.datetime(2026, 1, 2)
    msgs = _messages(spark, [
        '{"symbol": "A", "timestamp": "2026-01-01 00:00:00", "close": 11}',
        '{"symbol": "A", "timestamp": "2026-01-01 00:00:00", "close": 10}',
        '{"symbol": "A", "timestamp": "2025-12-01 00:00:00", "close": 1}',
    ], times=[t + dt.timedelta(seconds=5), t, t + dt.timedelta(seconds=9)])
    rows = {r["timestamp"]: r["price"] for r in warehouse.price_rows(decode.decode_prices(msgs)).collect()}
    assert rows == {dt.datetime(2026, 1, 1): 11.0, dt.datetime(2025, 12, 1): 1.0}
    assert "open" not in warehouse.price_rows(decode.decode_prices(msgs)).columns


def test_daily_bars_roll_up_minute_candles(spark):
    from tidemark.operators import analytics

    prices = spark.createDataFrame([
        ("A", dt.datetime(2026, 1, 1, 0, 5), 3.0, 1.0, 10.0, 2.0),
        ("A", dt.datetime(2026, 1, 1, 0, 1), 5.0, 0.5, 1.0, None),
        ("A", dt.datetime(2026, 1, 1, 23, 59), 4.0, 2.0, None, 3.5),
        ("A", dt.datetime(2026, 1, 2, 0, 0), 1.0, 1.0, 2.0, 1.0),
    ], "symbol string, timestamp timestamp, high double, low double, volume double, price double")
    bars = {r["day"]: r for r in analytics.coin_daily_candles(prices).collect()}
    first = bars[dt.date(2026, 1, 1)]
    assert (first["open"], first["high"], first["low"], first["close"], first["volume"], first["n_candles"]) == (
        None, 5.0, 0.5, 3.5, 11.0, 3)
    assert bars[dt.date(2026, 1, 2)]["open"] == 1.0


def test_fields_of_another_json_type_are_null(spark):
    msgs = _messages(spark, [
        '{"symbol": 123, "timestamp": 1700000000, "close": "NaN"}',
        '{"symbol": {"a": 1}, "timestamp": "10:30", "open": 3}',
        '{"symbol": "AAA", "timestamp": "2026-01-01 00:43:00", "close": 1} trailing',
        '{"symbol": "AAA", "timestamp": "2026-01-01 00:43:00", "close": NaN}',
        '{"symbol": "AAA"},{}',
        '{"symbol": "AAA", "symbol": "BBB", "timestamp": "2026-01-01 00:43:00"}',
    ])
    decoded = decode.decode_prices(msgs)
    rows = decode.with_reason(decoded, decode.price_reject_reason()).orderBy("offset").collect()
    assert [(r["symbol"], r["timestamp"], r["open"], r["close"]) for r in rows[:5]] == [
        (None, None, None, None), (None, None, 3.0, None), *[(None, None, None, None)] * 3]
    assert [r["reason"] for r in rows] == ["missing_symbol"] * 2 + ["unparsable"] * 3 + [None]
    assert decode.valid_prices(decoded).count() == 1


def test_users_with_text_after_the_object_are_unparsable(spark):
    msgs = _messages(spark, ['{"id": "3fd42208-b082-4fbb-b537-000000000000"} {"id": 1}'])
    row = decode.decode_users(msgs).first()
    assert row["id"] is None and not row["is_object"]
