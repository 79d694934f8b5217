from tidemark.operators import listings, markets, profiles

# Response bodies below are made up for these tests; some are corrupted on purpose.


def _responses(spark, bodies):
    rows = [(str(i), i, "AAAUSDT", body) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "payload_id string, seq bigint, request_key string, body string")
    return df.selectExpr("*", "timestamp'2026-01-01 00:00:00' AS fetched_at")


def test_only_the_first_candle_counts(spark):
    candle = '[1700000000999, "1", "2", "0.5", "1.5", "10"]'
    responses = _responses(spark, [f"[{candle}, 5]", f"[{candle}] trailing", '{"a": 1, "a": 2}', "[]", "[5]", "7", None])
    assert [(r["payload_id"], r["open"], r["volume"]) for r in markets.candle_sweep(responses).collect()] == [("0", 1.0, 10.0)]
    reasons = {r["payload_id"]: r["reason"] for r in markets.candle_rejects(responses).collect()}
    assert reasons == {"1": "unparsable", "2": "error", "3": "empty", "4": "not_candle", "5": "not_candle", "6": "unparsable"}


def test_only_the_first_profile_counts(spark):
    responses = _responses(spark, ['{"results": [{"gender": "x", "location": {"postcode": 12}}, 7]}',
                                   '{"results": [{"gender": "x"}]} trailing', '{"results": []}', '{"error": 1}'])
    assert [(r["payload_id"], r["gender"], r["post_code"]) for r in profiles.profile_sweep(responses).collect()] == [("0", "x", "12")]
    reasons = {r["payload_id"]: r["reason"] for r in profiles.profile_rejects(responses).collect()}
    assert reasons == {"1": "unparsable", "2": "empty", "3": "error"}


def test_bodies_with_trailing_text_yield_nothing(spark):
    listing = '{"data": [{"name": "A", "symbol": "AAA"}]}'
    assert listings.flatten_listings(_responses(spark, [listing, listing + " x"])).count() == 1
    frame = '{"data": {"k": {"s": "AAAUSDT", "t": 1700000000000, "c": "1"}}}'
    assert markets.socket_candles(_responses(spark, [frame, frame + " x"])).count() == 1
