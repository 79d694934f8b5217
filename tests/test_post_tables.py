"""The flat export of the post tables, merged platforms and the words of coin news."""

import datetime as dt
import math
import re

from tidemark.operators import analytics, keywords
from tidemark.operators.warehouse import flat_posts
from tidemark.plans import jobs
from tidemark.sources import files
from tidemark.streaming import collect, loaders, views

# All posts, platforms, prices and texts below are made up for these tests.

NOON = dt.datetime(2026, 1, 5, 12)


def test_flat_export_survives_its_file(spark, scratch):
    texts = ['', None, '"', '""', 'a,b', 'a\nb', 'a\r\nb', '\r', ' padded ', '\\', '\\"', 'NULL', 'é😀 ', "'"]
    rows = [(text, text, f"u{i}", text, str(NOON), text, text, "1.50", None, text) for i, text in enumerate(texts)]
    order = ["platform_name", "domain", "url", "title", "timestamp", "content", "symbol", "market_cap", "circulating_supply", "name"]
    written = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in order)).select(*files.EXPORT_COLUMNS)
    files.write_merged_posts_csv(written, f"{scratch}/export", rows_per_file=5)
    read = files.export_cells(spark, f"{scratch}/export")
    assert sorted(read.collect(), key=repr) == sorted(written.collect(), key=repr)


def test_flat_posts_keep_every_post(spark):
    posts = spark.createDataFrame([("u1", "t", "c", NOON, "a", "X"), ("u1", "t", "c", NOON, "a", "X"), ("u2", "t", "", NOON, "b", None),
                                   ("u3", "t", None, None, None, "Y"), ("u4", "t", None, None, "n", "X")],
                                  "url string, title string, content string, timestamp timestamp, domain string, symbol string")
    platforms = spark.createDataFrame([("a", "Daily A"), ("n", None)], "domain string, platform_name string")
    coins = spark.createDataFrame([("X", "Coin X"), ("Y", "Coin Y")], "symbol string, name string").selectExpr(
        "*", "CAST(1 AS decimal(38,2)) AS market_cap", "CAST(NULL AS decimal(38,2)) AS circulating_supply")
    flat = flat_posts(posts, platforms, coins)
    assert flat.columns == files.EXPORT_COLUMNS
    assert sorted((r.url, r.platform_name, r.name) for r in flat.collect()) == [
        ("u1", "Daily A", "Coin X"), ("u1", "Daily A", "Coin X"), ("u2", "b", None), ("u3", None, "Coin Y"), ("u4", None, "Coin X")]


def test_exported_rows_load_again(spark, small):
    flat = jobs.warehouse_flat_export(spark, small)
    posts = jobs.post_backfill(spark, small)
    links = jobs.backfill_post_links(spark, small)
    unlinked = posts.join(links, "url", "left_anti").count()
    assert flat.count() == links.count() + unlinked + jobs.post_stream_load(spark, small).count()
    assert flat.schema["timestamp"].dataType.typeName() == "timestamp" and flat.schema["market_cap"].dataType.scale == 2


def test_no_post_is_lost_in_a_merge(spark, small, scratch):
    wh = collect.load_posts(spark, small, scratch)
    before = wh.read("post").count()
    report = loaders.merge_platforms(wh)
    assert wh.read("post").count() == before
    kept = {r.kept_domain for r in report.collect()}
    assert {r.domain for r in views.platforms(wh).collect()} == kept


def test_keywords_score_by_hand(spark):
    links = spark.createDataFrame([("u1", "X"), ("u2", "X"), ("u3", "Y"), ("u4", "Y"), ("u1", "Z")], "url string, symbol string")
    texts = spark.createDataFrame([
        ("u1", "Mint MINT", "the éclair"), ("u1", None, "mint again"), ("u2", "mint2the", None), ("u3", "the", keywords.NO_CONTENT),
        ("u4", "", "fork-the"), ("unlinked", "mint", "mint")], "url string, title string, content string")
    found = {(r.symbol, r["rank"]): (r.word, r.n_articles, r.score) for r in keywords.coin_news_keywords(links, texts).collect()}
    # All 2 articles of X and no other have the word.
    assert found["X", 1][:2] == ("mint", 2) and math.isclose(found["X", 1][2], 2 * (2 * math.log(2) + 2 * math.log(2)))
    assert found["Y", 1][:2] == ("fork", 1) and ("Y", 2) not in found
    assert [found["X", rank][0] for rank in (2, 3)] == ["again", "éclair"]
    assert not any(word in ("the", "content", "available") for word, _, _ in found.values())
    assert keywords.coin_news_keywords(links.limit(0), texts).count() == 0


def test_keywords_of_odd_articles(spark):
    links = spark.createDataFrame([("u1", "X"), ("u1", "Y"), ("u2", "Y"), ("u3", None), (None, "X"), ("silent", "Y")], "url string, symbol string")
    texts = spark.createDataFrame([("u1", "mint", None), ("u1", "mint", None), ("u2", None, None), ("u2", "", "fork"), ("u3", "mint", "fork"),
                                   (None, "lost", "lost"), ("silent", "12", None)], "url string, title string, content string")
    found = {(r.symbol, r.word): (r["rank"], r.n_articles, r.score) for r in keywords.coin_news_keywords(links, texts).collect()}
    # There are 5 articles: one without url, and one without coin, whose words count all the same.
    assert {key: row[:2] for key, row in found.items()} == {("X", "mint"): (1, 1)}
    expected = math.log(1 / (2 * 2 / 5)) + math.log(1 / (2 * 3 / 5)) + math.log(1 / (3 * 2 / 5)) + 2 * math.log(2 / (3 * 3 / 5))
    assert math.isclose(found["X", "mint"][2], 2 * expected)


def test_keywords_shuffle_each_article_once(spark):
    links = spark.createDataFrame([("u1", "X")], "url string, symbol string")
    texts = spark.createDataFrame([("u1", "mint", "fork")], "url string, title string, content string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = keywords.coin_news_keywords(links, texts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    keys = [re.sub(r"#\d+", "", k) for k in re.findall(r"[-:] (?:\*\(\d+\) )?Exchange hashpartitioning\((.*?), \d+\)", plan)]
    assert not {"url, word", "article, word"} & {*keys} and keys.count("article") and keys.count("symbols, word") == 1


def test_market_index_weighs_by_what_was_known_at_midnight(spark):
    def at(day, hour=12):
        return dt.datetime(2026, 1, day, hour)

    prices = spark.createDataFrame([("A", at(1), 10.0), ("A", at(2), 11.0), ("A", at(3), 22.0), ("B", at(1), 10.0), ("B", at(2), 10.0),
                                    ("B", at(3, 1), 5.0), ("B", at(3, 2), 0.0), ("C", at(2), 1.0), ("C", at(3), 9.0)],
                                   "symbol string, timestamp timestamp, price double")
    history = spark.createDataFrame([("A", at(1), 100), ("A", at(3, 0), 300), ("B", at(1), 300), ("B", at(3, 1), 9), ("C", at(1), None)],
                                    "symbol string, valid_from timestamp, cap int").selectExpr(
        "symbol", "valid_from", "CAST(cap AS decimal(38,2)) AS market_cap")
    days = analytics.market_index(prices, history).orderBy("day").collect()
    assert [(r.day.day, r.n_coins, int(r.total_cap)) for r in days] == [(2, 2, 400), (3, 2, 600)]
    # A gains 10% and then 100%, B nothing and then loses 50%.
    assert math.isclose(days[0].change, 0.025) and math.isclose(days[1].change, 0.25)
    assert math.isclose(days[1].index_value, 100 * 1.025 * 1.25)
