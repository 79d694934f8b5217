import datetime as dt

from tidemark.operators import markets


def _catalog(spark, symbols):
    return spark.createDataFrame([(i + 1, 100 + i, s) for i, s in enumerate(symbols)],
                                 "position bigint, coinID bigint, symbol string")


def _pairs(spark, lines):
    return markets.valid_pairs(spark.createDataFrame([(v,) for v in lines], "value string"))


def test_valid_pairs_strip_all_whitespace(spark):
    pairs = _pairs(spark, ["AAAUSDT", " AAAUSDT\r", "\tBBBUSDT ", "", "  ", "abcUSDT", "ABCUSDT"])
    assert sorted(r["pair"] for r in pairs.collect()) == ["AAAUSDT", "ABCUSDT", "BBBUSDT", "abcUSDT"]


def test_resolve_direct_then_inverse_keeping_order_and_duplicates(spark):
    targets = markets.fetch_targets(_catalog(spark, ["AAA", "BBB", "CCC", "AAA", "AAa"]),
                                    _pairs(spark, ["AAAUSDT", "USDTAAA", "USDTBBB"]))
    rows = targets.orderBy("position").collect()
    assert [(r["position"], r["pair"], r["is_inverse"]) for r in rows] == [
        (1, "AAAUSDT", False), (2, "USDTBBB", True), (4, "AAAUSDT", False)]
    assert rows[1]["channel"] == "usdtbbb@kline_5m"
    unresolved = markets.unresolved_coins(_catalog(spark, ["AAA", "BBB", "CCC", "AAA", "AAa"]),
                                          _pairs(spark, ["AAAUSDT", "USDTAAA", "USDTBBB"]))
    assert [r["symbol"] for r in unresolved.orderBy("position").collect()] == ["CCC", "AAa"]


# Response bodies and frames below are made up for these tests; some are corrupted on purpose.


def _responses(spark, rows):
    return spark.createDataFrame(
        [(f"p{i}", i, key, dt.datetime(2026, 1, 1), body) for i, (key, body) in enumerate(rows)],
        "payload_id string, seq bigint, request_key string, fetched_at timestamp, body string")


def test_candle_sweep_and_rejects(spark):
    candle = '[[1732096800999,"1","3","0.5","2","9",1732096859999]]'
    resp = _responses(spark, [("TUSDUSDT", candle), ("TUSDT", candle), ("USDTDAI", candle),
                              ("AAAUSDT", "[]"), ("AAAUSDT", '{"code": -1121}'), ("AAAUSDT", "[[1,2"),
                              ("AAAUSDT", '[[1, "2"]]'), ("BBBUSDT", '[["x","a","3","0.5","2","9"]]')])
    out = {r["payload_id"]: r for r in markets.candle_sweep(resp).collect()}
    assert [out[p]["symbol"] for p in ("p0", "p1", "p2")] == ["TUSD", "T", "DAI"]
    assert out["p0"]["timestamp"] == dt.datetime(2024, 11, 20, 10, 0, 0)
    assert (out["p0"]["open"], out["p0"]["high"], out["p0"]["low"], out["p0"]["close"], out["p0"]["volume"]) == (
        1.0, 3.0, 0.5, 2.0, 9.0)
    assert out["p7"]["timestamp"] is None and out["p7"]["open"] is None and out["p7"]["high"] == 3.0
    reasons = {r["payload_id"]: r["reason"] for r in markets.candle_rejects(resp).collect()}
    assert reasons == {"p3": "empty", "p4": "error", "p5": "unparsable", "p6": "not_candle"}


def _frame(symbol, t, close="1.5"):
    return ('{"stream":"x","data":{"e":"kline","s":"%s","k":{"t":%d,"T":%d,"s":"%s","i":"5m",'
            '"o":"1","c":"%s","h":"2","l":"1","v":"10"}}}' % (symbol, t, t + 299999, symbol, close))


def test_kline_snapshot_first_good_frame_per_target_and_completion(spark):
    frames = _responses(spark, [
        ("ws-1", '{"result":null,"id":1}'),
        ("ws-1", _frame("AAAUSDT", 1767226200000, "bad")),
        ("ws-1", _frame("AAAUSDT", 1767226200000)),
        ("ws-1", _frame("CCCUSDT", 1767226200000)),
        ("ws-1", _frame("AAAUSDT", 1767226500000)),
        ("ws-1", _frame("BBBUSDT", 1767226200000)),
        ("ws-2", _frame("AAAUSDT", 1767226200000)),
        ("ws-1", '{"stream":"x","data":{"k":{}}}'),
    ])
    targets = markets.fetch_targets(_catalog(spark, ["AAA", "BBB"]), _pairs(spark, ["AAAUSDT", "BBBUSDT"]))
    snap = {(r["session"], r["symbol"]): r["payload_id"] for r in markets.kline_snapshot(frames, targets).collect()}
    assert snap == {("ws-1", "AAA"): "p2", ("ws-1", "BBB"): "p5", ("ws-2", "AAA"): "p6"}
    cov = {r["session"]: (r["processed"], r["targets"], r["complete"])
           for r in markets.snapshot_coverage(frames, targets).collect()}
    assert cov == {"ws-1": (2, 2, True), "ws-2": (1, 2, False)}
    kept = {r["payload_id"] for r in markets.socket_candles(frames).collect()}
    assert kept == {"p1", "p2", "p3", "p4", "p5", "p6"}


def test_symbol_collisions_in_catalog_order(spark):
    cat = spark.createDataFrame([(1, 10, "Mantle", "MNT"), (2, 11, "Other", "ABC"), (3, 12, "Mynt", "MNT"),
                                 (4, 13, "abc", "abc")],
                                "position bigint, coinID bigint, name string, symbol string")
    rows = markets.symbol_collisions(cat).collect()
    assert [(r["symbol"], r["n_rows"], r["coin_ids"], r["names"]) for r in rows] == [
        ("MNT", 2, [10, 12], ["Mantle", "Mynt"])]


def test_responses_landed_twice_yield_once(spark):
    from tidemark.operators import listings, profiles

    candle = '[[1732096800999,"1","3","0.5","2","9"]]'
    rows = [("p0", 0, "AAAUSDT", dt.datetime(2026, 1, 1), candle)] * 2 + [
        ("p1", 1, "AAAUSDT", dt.datetime(2026, 1, 1), "[]")] * 2
    resp = spark.createDataFrame(rows, "payload_id string, seq bigint, request_key string, fetched_at timestamp, body string")
    assert markets.candle_sweep(resp).count() == 1
    assert markets.candle_rejects(resp).count() == 1
    assert markets.latest_candle(resp).count() == 1
    frames = spark.createDataFrame([("f0", 0, "ws-1", dt.datetime(2026, 1, 1), _frame("AAAUSDT", 1767226200000))] * 2,
                                   "payload_id string, seq bigint, request_key string, fetched_at timestamp, body string")
    assert markets.socket_candles(frames).count() == 1
    listing = '{"data": [{"name": "A", "symbol": "AAA", "quote": {"USD": {"market_cap": 1}}}]}'
    lresp = spark.createDataFrame([("l0", 0, "k", dt.datetime(2026, 1, 1), listing)] * 2,
                                  "payload_id string, seq bigint, request_key string, fetched_at timestamp, body string")
    assert listings.flatten_listings(lresp).count() == 1 and listings.top_listings(lresp).count() == 1
    profile = '{"results": [{"name": {"first": "A", "last": "B"}, "email": "a@b.example"}]}'
    presp = spark.createDataFrame([("u0", 0, "k", dt.datetime(2026, 1, 1), profile)] * 2,
                                  "payload_id string, seq bigint, request_key string, fetched_at timestamp, body string")
    assert profiles.profile_sweep(presp).count() == 1


def test_collection_requests_and_socket_subscription(spark):
    targets = markets.fetch_targets(_catalog(spark, ["BBB", "AAA", "CCC"]), _pairs(spark, ["AAAUSDT", "USDTBBB"]))
    requests = [(r["market"], r["interval"], r["limit"]) for r in markets.rest_requests(targets).orderBy("position").collect()]
    assert requests == [("USDTBBB", "1m", 1), ("AAAUSDT", "1m", 1)]
    sub = markets.socket_subscription(targets).collect()[0]
    assert (sub["streams"], sub["n_channels"]) == ("usdtbbb@kline_5m/aaausdt@kline_5m", 2)


def test_watchlist_replaces_the_catalog_unless_empty(spark):
    catalog, pairs = _catalog(spark, ["AAA", "BBB"]), _pairs(spark, ["AAAUSDT", "BBBUSDT", "NEWUSDT"])
    watched = spark.createDataFrame([("NEW",), ("BBB",), ("BBB",)], "symbol string")
    rows = markets.fetch_targets(catalog, pairs, watched).collect()
    assert {(r["symbol"], r["position"]) for r in rows} == {("NEW", None), ("BBB", 2)} and len(rows) == 2
    assert markets.fetch_targets(catalog, pairs, watched.limit(0)).count() == 2


def test_one_bad_value_leaves_other_candles_unchanged(spark):
    rows = markets.candle_sweep(_responses(spark, [
        ("AAAUSDT", '[[9223372036854775807,"1","2","1","2","5"]]'), ("AAAUSDT", '[[1767225600000,"NaN","1d","0x1p3","1e2","5"]]'),
    ])).orderBy("payload_id").collect()
    assert rows[0]["timestamp"] is None and rows[0]["close"] == 2.0
    assert rows[1]["timestamp"] == dt.datetime(2026, 1, 1)
    assert (rows[1]["open"], rows[1]["high"], rows[1]["low"], rows[1]["close"]) == (None, None, None, 100.0)
