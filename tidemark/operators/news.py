"""News collection from stored index and article pages.

A crawl is one stored index page of a coin; its followed links point at
article pages, which are matched to the earliest stored fetch at or after the
crawl.  Articles become posts when title, age and source are present and the
age text is readable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import INTEGER_PATTERN
from tidemark.functions.time import age_unit, minus_age
from tidemark.operators.asof import asof_join
from tidemark.operators.ordering import last_per_key
from pyspark import cloudpickle

from tidemark.operators import pages as _pages
from tidemark.operators.pages import ARTICLE_SCHEMA, INDEX_LINK_SCHEMA, article_batches, index_links_batches
from tidemark.session import checkpoint_root

# The page parser depends only on the standard library and pandas; shipping it
# by value lets Python workers run it without this package installed on them.
cloudpickle.register_pickle_by_value(_pages)

POST_FIELDS = ["symbol", "title", "url", "content", "time", "source"]
# Posts kept per coin, as the collector's default limit.
DEFAULT_POST_LIMIT = 1


def crawls(index_pages: DataFrame) -> DataFrame:
    """Index pages with a ``crawl_id``; identical stored rows stay separate crawls.

    The id is the page row's file and row index when the input is a file scan,
    otherwise its position in the scan; either is stable for a given input.
    """
    try:
        rid = index_pages.select(F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("crawl_id"),
                                 "symbol", "url", "fetched_at", "html")
    except AnalysisException:
        rid = index_pages.select(F.monotonically_increasing_id().alias("crawl_id"), "symbol", "url", "fetched_at", "html")
    return rid


def crawl_links(crawl_rows: DataFrame) -> DataFrame:
    """(crawl_id, symbol, page_url, fetched_at, pos, link) for every followed link of every crawl."""
    return crawl_rows.mapInPandas(index_links_batches, INDEX_LINK_SCHEMA)


def news_links(index_pages: DataFrame) -> DataFrame:
    """Followed article links of each stored index page, in document order, made absolute."""
    return crawl_links(crawls(index_pages)).select("symbol", "page_url", "fetched_at", "pos", "link")


def _with_time(fields: DataFrame) -> DataFrame:
    tokens = F.split(F.col("age"), r"\s+")
    n_tokens = F.when(F.col("age").isNull() | (F.trim(F.col("age")) == ""), F.lit(0)).otherwise(F.size(tokens))
    unit = age_unit(F.get(tokens, 1))
    count_text = F.get(tokens, 0)
    readable = (n_tokens >= 2) & (unit.isNull() | count_text.rlike(INTEGER_PATTERN))
    count = count_text.try_cast("bigint")
    time = F.when(readable, minus_age(F.col("fetched_at"), count, unit))
    return fields.withColumn("time", time).withColumn("time_ok", F.coalesce(readable, F.lit(False)))


def article_id() -> Column:
    """Tells the stored fetches of one URL apart; equal for rows that were stored twice."""
    return F.xxhash64("url", "fetched_at", "html")


def articles(article_pages: DataFrame) -> DataFrame:
    """Every stored article page with its extracted title, age, source, content and post time.

    The HTML is parsed once per page; the page text never leaves the task that
    parsed it.
    """
    pages = article_pages.select(article_id().alias("article_id"), "url", "fetched_at", "html")
    joined = pages.mapInPandas(article_batches, ARTICLE_SCHEMA)
    return _with_time(joined).withColumn(
        "fields_ok", F.col("title").isNotNull() & F.col("age").isNotNull() & F.col("source").isNotNull())


def article_fields(article_pages: DataFrame) -> DataFrame:
    return articles(article_pages).select("url", "fetched_at", "title", "age", "source", F.col("fields_ok").alias("ok"))


def article_content(article_pages: DataFrame) -> DataFrame:
    return articles(article_pages).select("url", "fetched_at", "content")


def article_time(article_pages: DataFrame) -> DataFrame:
    return articles(article_pages).select("url", "fetched_at", "age", "time", F.col("time_ok").alias("ok"))


def article_rejects(article_pages: DataFrame) -> DataFrame:
    reason = (F.when(F.col("title").isNull(), F.lit("missing_title"))
              .when(F.col("age").isNull(), F.lit("missing_age"))
              .when(F.col("source").isNull(), F.lit("missing_source"))
              .when(~F.col("time_ok"), F.lit("bad_age")))
    return (articles(article_pages).withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select("url", "fetched_at", "reason"))


def post_records(index_pages: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Every successfully extracted post of every crawl, with its link position and rank among successes.

    Each link is matched to the earliest stored fetch of its URL at or after the
    crawl time (an as-of join on the URL).  A link fails when there is no such
    fetch or the article lacks a field or has an unreadable age.
    """
    return crawled_posts(crawls(index_pages), article_pages)


def crawled_posts(crawl_rows: DataFrame, article_pages: DataFrame) -> DataFrame:
    """``post_records`` of the given crawls. Each page is parsed once: links are matched to fetches before articles are read."""
    checkpoint_root(crawl_rows.sparkSession)
    links = crawl_links(crawl_rows).select(
        "crawl_id", F.col("symbol").alias("crawl_symbol"), F.col("fetched_at").alias("crawl_fetched_at"), "pos", "link").checkpoint()
    fetches = article_pages.select(F.col("url").alias("link"), "fetched_at", article_id().alias("article_id"))
    matched = asof_join(links, fetches, key="link", left_time="crawl_fetched_at", right_time="fetched_at",
                        right_values=["article_id"], direction="forward", tiebreak=["article_id"], bucket_seconds=86400, match="a")
    # Pages stored twice give the same article.
    read = articles(article_pages).where("fields_ok AND time_ok").select(
        "article_id", F.col("url").alias("link"), F.struct("title", "source", "content", "time").alias("post"))
    successes = matched.withColumn("article_id", F.col("a.article_id")).join(
        read.dropDuplicates(["article_id", "link"]), ["article_id", "link"])
    ranked = successes.withColumn(
        "post_rank", F.row_number().over(Window.partitionBy("crawl_id").orderBy("pos")).cast("int"))
    return ranked.select(
        "crawl_id", "crawl_symbol", "crawl_fetched_at", "pos", "post_rank",
        F.upper(F.col("crawl_symbol")).alias("symbol"), "post.title", F.col("link").alias("url"), "post.content", "post.time",
        "post.source")


def latest_crawls(catalog: DataFrame, crawl_rows: DataFrame) -> DataFrame:
    """Per catalog row, the latest stored crawl of its exact symbol (``crawl_id`` null when none)."""
    c = crawl_rows.select("crawl_id", "symbol", "fetched_at")
    latest = last_per_key(c, ["symbol"], ["fetched_at", "crawl_id"], [])
    return catalog.join(latest.select("symbol", "crawl_id"), "symbol", "left")


def posts_by_coin(catalog: DataFrame, index_pages: DataFrame, article_pages: DataFrame,
                  limit: int = DEFAULT_POST_LIMIT) -> DataFrame:
    """One ordered list of up to ``limit`` posts per catalog row; empty when the coin has none.

    Lists are collected per catalog row and hold at most ``limit`` posts.
    """
    crawl_rows = crawls(index_pages)
    rows = latest_crawls(catalog, crawl_rows)
    # At most one crawl per catalog row, so the list is small; older crawls aren't parsed.
    latest = crawl_rows.join(F.broadcast(rows.select("crawl_id")), "crawl_id", "left_semi")
    posts = (crawled_posts(latest, article_pages).where(F.col("post_rank") <= limit)
             .select("crawl_id", "post_rank", F.struct(*POST_FIELDS).alias("post")))
    per_crawl = posts.groupBy("crawl_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("post_rank", "post"))), lambda x: x["post"]).alias("posts"))
    empty = F.array().cast(per_crawl.schema["posts"].dataType)
    return (rows.join(per_crawl, "crawl_id", "left")
            .select("position", "symbol", F.coalesce(F.col("posts"), empty).alias("posts")))


def news_sweep(catalog: DataFrame, index_pages: DataFrame, article_pages: DataFrame) -> DataFrame:
    """The lead post of each catalog coin with news: the latest crawl's first successful post."""
    lists = posts_by_coin(catalog, index_pages, article_pages, limit=1)
    lead = F.get(F.col("posts"), 0)
    return (lists.where(F.size("posts") > 0)
            .select("position", F.upper(F.col("symbol")).alias("symbol"),
                    *[lead.getField(f).alias(f) for f in POST_FIELDS if f != "symbol"]))
