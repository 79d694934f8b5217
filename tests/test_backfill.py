from decimal import Decimal

from tidemark.operators import warehouse

COLUMNS = ["platform_name", "domain", "title", "url", "content", "timestamp", "name", "symbol", "market_cap",
           "circulating_supply"]


# Export rows are made up for these tests; one carries a corrupted time on purpose.


def _export(spark, rows):
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "position bigint, " + ", ".join(f"{c} string" for c in COLUMNS))


def _row(domain, url, symbol, name="Coin", platform="Plat", ts="2026-01-01 10:00:00", cap="1.5", supply=""):
    return (platform, domain, "title " + url, url, "content", ts, name, symbol, cap, supply)


def test_one_post_per_url_links_to_all_coins(spark):
    typed = warehouse.typed_export_rows(_export(spark, [
        _row("a.example", "u1", "AAA", platform="First"), _row("b.example", "u1", "BBB"),
        _row("a.example", "u1", "AAA", platform="Second", name="Other"), _row("b.example", "u2", "aaa", platform="NULL"),
    ]))
    rows = warehouse.validated(typed)
    posts = {r["url"]: r for r in warehouse.backfill_posts(rows).collect()}
    assert set(posts) == {"u1", "u2"}
    assert (posts["u1"]["domain"], posts["u1"]["platform_name"], posts["u1"]["n_coins"]) == ("a.example", "First", 2)
    assert posts["u2"]["platform_name"] == "Plat"
    links = sorted((r["url"], r["symbol"]) for r in warehouse.backfill_links(rows).collect())
    assert links == [("u1", "AAA"), ("u1", "BBB"), ("u2", "aaa")]
    coins = {r["symbol"]: (r["name"], r["market_cap"], r["circulating_supply"])
             for r in warehouse.backfill_coins(rows).collect()}
    assert coins["AAA"] == ("Coin", Decimal("1.50"), None) and set(coins) == {"AAA", "BBB", "aaa"}
    platforms = {r["domain"]: r["platform_name"] for r in warehouse.backfill_platforms(rows).collect()}
    assert platforms == {"a.example": "First", "b.example": "Plat"}


def test_one_bad_row_cancels_everything(spark):
    typed = warehouse.typed_export_rows(_export(spark, [
        _row("a.example", "u1", "AAA"), _row("a.example", "u2", "BBB", ts="20/01/2026")]))
    assert warehouse.validated(typed).count() == 0
    typed = warehouse.typed_export_rows(_export(spark, [_row("a.example", "u1", "AAA", cap="1e5")]))
    assert warehouse.validated(typed).count() == 0
