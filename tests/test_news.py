import datetime as dt

from tidemark.operators import news
from tidemark.operators.pages import absolute_link, parse_article, parse_index

# Pages below are made up for these tests.
INDEX = """<div class="news">
  <div class="news-row news-row-link"><a class="click-area" href="/news/1"></a></div>
  <div class="news-row news-row-reddit"><a class="click-area" href="/news/2"></a></div>
  <div class="news-row"><a class="click-area" href="/not-selected"></a></div>
  <div class="news-row news-row-link"><a class="click-area" href="/news/1"></a></div>
</div>"""


def _article(title="TITLE", age="3 hours ago", source="example.com", body=None, tweet=False):
    head = '<h1 class="post-title"><a><span class="text">%s</span></a><a href="https://example.com/t/1"></a></h1>' % title \
        if title is not None else ""
    age_el = "<time>%s</time>" % age if age is not None else ""
    src = '<span class="text-nowrap"><span class="text">%s</span></span>' % source if source is not None else ""
    loader = '<div class="tweet-container"><span class="loader loader-sm"></span></div>' if tweet else ""
    return ('<html><head><script>var x = "<p>";</script></head><body><div id="detail_pane"><div>%s'
            '<span class="post-source">%s %s</span>%s%s</div></div></body></html>' % (head, age_el, src, body or "", loader))


def test_index_links_selected_rows_in_order():
    assert parse_index(INDEX) == ["/news/1", "/news/2", "/news/1"]
    assert parse_index("<html><body>Error 500</body></html>") == []


def test_article_fields_and_content_fallbacks():
    first_p = '<div class="description"><div class="description-body"><p>  A &amp;\n B </p><p>ignored</p></div></div>'
    assert parse_article(_article(body=first_p)) == {"title": "TITLE", "age": "3 hours ago", "source": "example.com",
                                                     "content": "A & B"}
    empty_p = '<div class="description"><div class="description-body"><p></p><p>x</p></div></div>'
    assert parse_article(_article(body=empty_p))["content"] == ""
    plain = '<div class="description"><div class="description-body">BODY <b>text</b></div></div>'
    assert parse_article(_article(body=plain))["content"] == "BODY text"
    forum = '<a class="reddit-post"><div class="post-body"><span class="post-body-inner">FORUM</span></div></a>'
    assert parse_article(_article(body=forum))["content"] == "FORUM"
    assert parse_article(_article(tweet=True))["content"] == "https://example.com/t/1"
    assert parse_article(_article())["content"] == "Content not available"
    missing = parse_article(_article(title=None, age=None))
    assert missing["title"] is None and missing["age"] is None and missing["source"] == "example.com"


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, html string")


def test_age_unit_rule(spark):
    t = dt.datetime(2026, 1, 10, 12, 0, 0)
    ages = ["3 hours ago", "2 days ago", "15 minutes ago", "2 months ago", "30 seconds ago", "1 week ago",
            "just now", "5h ago", "5h", "an hour ago", "", "-2 hours ago", "+1 days ago"]
    pages = _pages(spark, [(f"u{i}", t, _article(age=a)) for i, a in enumerate(ages)])
    got = {r["url"]: (r["time"], r["ok"]) for r in news.article_time(pages).collect()}
    h, d, m = dt.timedelta(hours=1), dt.timedelta(days=1), dt.timedelta(minutes=1)
    expected = [(t - 3 * h, True), (t - 2 * d, True), (t - 15 * m, True), (t - 2 * h, True), (t - 30 * d, True),
                (t, True), (t, True), (t, True), (None, False), (None, False), (None, False), (t + 2 * h, True),
                (t - d, True)]
    assert [got[f"u{i}"] for i in range(len(ages))] == expected
    reasons = {r["url"]: r["reason"] for r in news.article_rejects(pages).collect()}
    assert reasons == {"u8": "bad_age", "u9": "bad_age", "u10": "bad_age"}


def test_post_records_follow_links_to_next_fetch_and_limit_counts_successes(spark):
    crawl_t = dt.datetime(2026, 1, 5, 10, 0)
    index = spark.createDataFrame([("abc", "https://n.example/news/ABC/", crawl_t, INDEX)],
                                  "symbol string, url string, fetched_at timestamp, html string")
    pages = _pages(spark, [
        ("https://n.example/news/1", crawl_t - dt.timedelta(days=3), _article(title="stale")),
        ("https://n.example/news/1", crawl_t + dt.timedelta(minutes=1), _article(title=None)),
        ("https://n.example/news/1", crawl_t + dt.timedelta(minutes=9), _article(title="later")),
        ("https://n.example/news/2", crawl_t + dt.timedelta(days=2), _article(title="second")),
    ])
    posts = news.post_records(index, pages).orderBy("pos").collect()
    assert [(p["pos"], p["post_rank"], p["title"], p["symbol"]) for p in posts] == [(2, 1, "second", "ABC")]
    catalog = spark.createDataFrame([(1, 1, "abc"), (2, 2, "zzz")], "position bigint, coinID bigint, symbol string")
    lists = {r["position"]: r["posts"] for r in news.posts_by_coin(catalog, index, pages).collect()}
    assert [p["title"] for p in lists[1]] == ["second"] and lists[2] == []
    sweep = news.news_sweep(catalog, index, pages).collect()
    assert [(r["position"], r["symbol"], r["url"]) for r in sweep] == [(1, "ABC", "https://n.example/news/2")]


def test_parser_nesting_scripts_and_presence():
    nested = ('<div class="news-row news-row-reddit"><div><span><a class="click-area" href="a/b?x=1"></a></span>'
              '</div></div><div class="news-row news-row-link"><a class="other" href="/no"></a></div>')
    assert parse_index(nested) == ["a/b?x=1"]
    body = ('<div class="description"><div class="description-body">Visible <script>var hidden = 1;</script>'
            '<style>.x{}</style>text&nbsp;&lt;ok&gt;</div></div>')
    assert parse_article(_article(body=body))["content"] == "Visible text <ok>"
    empty_body = '<div class="description"><div class="description-body"></div></div>'
    assert parse_article(_article(body=empty_body))["content"] == ""
    not_in_description = '<div class="description-body"><p>orphan</p></div>'
    assert parse_article(_article(body=not_in_description))["content"] == "Content not available"


def test_links_resolve_against_the_page_url(spark):
    index = spark.createDataFrame(
        [("ABC", "https://n.example/news/ABC/", dt.datetime(2026, 1, 1),
          '<div class="news-row news-row-link"><a class="click-area" href="../1/x/"></a>'
          '<a class="click-area" href="https://other.example/y"></a></div>')],
        "symbol string, url string, fetched_at timestamp, html string")
    links = [(r["pos"], r["link"]) for r in news.news_links(index).orderBy("pos").collect()]
    assert links == [(1, "https://n.example/news/1/x/"), (2, "https://other.example/y")]


def test_a_malformed_link_stays_as_written():
    assert absolute_link("https://site.example/news", "http://[bad") == "http://[bad"
    assert absolute_link("https://site.example/news", "/a") == "https://site.example/a"
