"""Jobs against straightforward Python readings of the same rules over the sf0.01 tables."""

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from tidemark.plans import jobs


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _num(x):
    try:
        return float(x)
    except (TypeError, ValueError):
        return None


def _json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _readable_time(text):
    if not isinstance(text, str):
        return False
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%dT%H:%M:%S.%fZ", "%Y-%m-%d %H:%M:%S.%f"):
        try:
            dt.datetime.strptime(text, fmt)
            return True
        except ValueError:
            pass
    return False


def _targets(root):
    pairs = {re.sub(r"^\s+|\s+$", "", r["value"]) for r in _table(root, "pair_list")} - {""}
    out = set()
    for c in _table(root, "coin_catalog"):
        s = c["symbol"]
        if s + "USDT" in pairs:
            out.add(s + "USDT")
        elif "USDT" + s in pairs:
            out.add("USDT" + s)
    return out


def test_kline_snapshot(spark, medium):
    targets = _targets(medium)
    frames = {r["payload_id"]: r for r in _table(medium, "kline_frames")}
    expected = {}
    for r in sorted(frames.values(), key=lambda r: r["seq"]):
        body = _json(r["body"])
        data = body.get("data") if isinstance(body, dict) else None
        k = data.get("k") if isinstance(data, dict) else None
        if not isinstance(k, dict) or not k or k.get("s") not in targets:
            continue
        t = k.get("t")
        if not re.match(r"^[+-]?\d+$", str(t)) or _num(k.get("c")) is None:
            continue
        key = (r["request_key"], k["s"].replace("USDT", ""))
        expected.setdefault(key, (r["payload_id"], dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(t) // 1000),
                                  _num(k.get("c"))))
    got = {(r["session"], r["symbol"]): (r["payload_id"], r["timestamp"], r["price"])
           for r in jobs.kline_snapshot(spark, medium).collect()}
    assert got == expected


def test_coin_dimension_from_prices(spark, medium):
    def money(x):
        return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    seen = set()
    for m in _table(medium, "price_messages"):
        d = _json(m["value"].decode("utf-8")) if m["value"] is not None else None
        if isinstance(d, dict) and isinstance(d.get("symbol"), str) and _readable_time(d.get("timestamp")):
            seen.add(d["symbol"])
    best = {}
    for r in {r["payload_id"]: r for r in _table(medium, "listing_responses")}.values():
        body = _json(r["body"])
        data = body.get("data") if isinstance(body, dict) else None
        if not isinstance(data, list):
            continue
        for pos, e in enumerate(data[:400]):
            if e.get("symbol") in seen and (e["symbol"] not in best or (r["seq"], pos) > best[e["symbol"]][0]):
                usd = (e.get("quote") or {}).get("USD") or {}
                best[e["symbol"]] = ((r["seq"], pos), (e.get("name"), money(usd.get("market_cap")),
                                                       money(e.get("circulating_supply"))))
    zero = Decimal("0.00")
    expected = {s: best[s][1] if s in best else (s, zero, zero) for s in seen}
    got = {r["symbol"]: (r["name"], r["market_cap"], r["circulating_supply"])
           for r in jobs.coin_dimension_from_prices(spark, medium).collect()}
    assert got == expected


def test_profile_sweep(spark, medium):
    expected = {}
    for r in {r["payload_id"]: r for r in _table(medium, "profile_responses")}.values():
        body = _json(r["body"])
        results = body.get("results") if isinstance(body, dict) else None
        if not isinstance(results, list) or not results:
            continue
        u = results[0]
        loc = u.get("location") or {}
        street = loc.get("street") or {}
        parts = [street.get("number"), street.get("name"), loc.get("city"), loc.get("state"), loc.get("country")]
        address = None if any(p is None for p in parts) else "{} {}, {}, {}, {}".format(*parts)
        postcode = loc.get("postcode")
        expected[r["payload_id"]] = (address, None if postcode is None else str(postcode), u.get("email"),
                                     (u.get("registered") or {}).get("date"))
    got = {r["payload_id"]: (r["address"], r["post_code"], r["email"], r["registered_date"])
           for r in jobs.profile_sweep(spark, medium).collect()}
    assert got == expected
