"""The library's jobs, one function per result, each taking (spark, root) of the landed tables.

Every job reads whole tables; filters, projections and joins are left to
Catalyst so that scans read only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import analytics, decode, encode, keywords, listings, markets, news, profiles, replay, warehouse
from tidemark.functions.keys import dimension_key
from tidemark.plans.inputs import Inputs
from tidemark.session import run_folder
from tidemark.sources import files
from tidemark.streaming import collect, loaders, views

# ---- topics: decode, quarantine, replay --------------------------------------


def decode_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every price message decoded permissively into the seven-field price record."""
    return Inputs(spark, root).prices().select("partition", "offset", "symbol", "timestamp", "open", "high", "low",
                                               "close", "volume")


def decode_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every post message decoded permissively into the six-field post record."""
    return Inputs(spark, root).posts().select("partition", "offset", "title", "url", "content", "time", "source",
                                              "symbol")


def decode_users(spark: SparkSession, root: str) -> DataFrame:
    """Every user message decoded permissively into the eleven-field user record."""
    return Inputs(spark, root).users().select("partition", "offset", *[f.name for f in decode.USER_SCHEMA.fields])


def price_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Price messages that cannot be stored, with the first failed check."""
    return decode.rejects(decode.with_reason(Inputs(spark, root).prices(), decode.price_reject_reason()))


def post_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Post messages that cannot be stored, with the first failed check."""
    return decode.rejects(decode.with_reason(Inputs(spark, root).posts(), decode.post_reject_reason()))


def user_rejects(spark: SparkSession, root: str) -> DataFrame:
    """User messages with a missing, malformed or already taken id."""
    return decode.rejects(warehouse.user_checks(Inputs(spark, root).users(), by_time=True))


def price_topic_replay(spark: SparkSession, root: str) -> DataFrame:
    """The price topic's history as decoded text with a per-partition counter."""
    return replay.topic_replay(Inputs(spark, root).table("price_messages"))


def post_topic_replay(spark: SparkSession, root: str) -> DataFrame:
    """The post topic's history as decoded text with a per-partition counter."""
    return replay.topic_replay(Inputs(spark, root).table("post_messages"))


def user_topic_replay(spark: SparkSession, root: str) -> DataFrame:
    """The user topic's history as decoded text with a per-partition counter."""
    return replay.topic_replay(Inputs(spark, root).table("user_messages"))


# ---- stream loads (the batch form of what each stream writes) ----------------


def price_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """The price table: one row per symbol and candle time, first arrival wins, close stored as price."""
    return Inputs(spark, root).stored_prices()


def post_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """The posts the post stream writes: one per valid message, repeated URLs kept."""
    return Inputs(spark, root).stored_posts().select("partition", "offset", "url", "title", "content", "timestamp",
                                                     "domain", "symbol")


def user_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """The created_users table: the first message of each valid UUID id, id lower-cased."""
    return warehouse.user_rows(warehouse.user_checks(Inputs(spark, root).users()))


def seen_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Distinct symbols of valid price records, ranked by first arrival."""
    return analytics.seen_symbols(Inputs(spark, root).prices())


def seen_symbols_stream(spark: SparkSession, root: str) -> DataFrame:
    """The set of symbols the price stream has delivered (final state)."""
    return warehouse.seen_price_symbols(Inputs(spark, root).prices())


def stream_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Platforms the post stream adds: one per exact source text."""
    return warehouse.first_platforms(Inputs(spark, root).stored_posts())


# ---- coin dimension -----------------------------------------------------------


def _refresh(inp: Inputs) -> DataFrame:
    seen = warehouse.seen_price_symbols(inp.prices())
    return listings.refresh_values(listings.top_listings(inp.table("listing_responses"), distinct=False), seen)


def coin_dimension_from_prices(spark: SparkSession, root: str) -> DataFrame:
    """Coins the price stream leaves behind: placeholders for seen symbols, overwritten by the winning listing."""
    inp = Inputs(spark, root)
    placeholders = warehouse.placeholder_coins(warehouse.seen_price_symbols(inp.prices()))
    return warehouse.refresh_coins(placeholders, _refresh(inp))


def stream_coin_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder coins the streams add for symbols the export backfill never provided."""
    inp = Inputs(spark, root)
    existing = warehouse.backfill_coins(inp.valid_export_rows()).select("symbol")
    stream = analytics.stream_symbols(inp.prices(), inp.posts())
    return warehouse.placeholder_coins(stream.join(existing, "symbol", "left_anti"))


def coin_dimension_current(spark: SparkSession, root: str) -> DataFrame:
    """The coin table after the backfill and both streams, refreshed for price-stream symbols."""
    inp = Inputs(spark, root)
    backfilled = warehouse.backfill_coins(inp.valid_export_rows())
    stream = analytics.stream_symbols(inp.prices(), inp.posts())
    added = warehouse.placeholder_coins(stream.join(backfilled.select("symbol"), "symbol", "left_anti"))
    return warehouse.refresh_coins(backfilled.unionByName(added), _refresh(inp))


def symbol_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Catalog symbols shared by more than one coin."""
    return markets.symbol_collisions(Inputs(spark, root).catalog())


# ---- export backfill ----------------------------------------------------------


def backfill_rows_typed(spark: SparkSession, root: str) -> DataFrame:
    """The flat post export with types, one row per export row in file order."""
    return Inputs(spark, root).export_rows().drop("_bad")


def post_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Posts of the export backfill: one per URL, empty when any row fails validation."""
    return warehouse.backfill_posts(Inputs(spark, root).valid_export_rows())


def backfill_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Platforms of the export backfill: one per domain, first name wins."""
    return warehouse.backfill_platforms(Inputs(spark, root).valid_export_rows())


def backfill_coins(spark: SparkSession, root: str) -> DataFrame:
    """Coins of the export backfill: one per symbol, first row wins."""
    return warehouse.backfill_coins(Inputs(spark, root).valid_export_rows())


def backfill_post_links(spark: SparkSession, root: str) -> DataFrame:
    """The post-coin bridge of the export backfill."""
    return warehouse.backfill_links(Inputs(spark, root).valid_export_rows())


# ---- markets -------------------------------------------------------------------


def valid_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned market list."""
    return Inputs(spark, root).pairs()


def fetch_targets(spark: SparkSession, root: str) -> DataFrame:
    """The market to collect for each resolvable catalog row, with its socket channel."""
    return Inputs(spark, root).targets()


def unresolved_coins(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows no listed market resolves."""
    inp = Inputs(spark, root)
    return markets.unresolved_coins(inp.catalog(), inp.pairs())


def candle_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Price records from landed REST candle responses."""
    return markets.candle_sweep(Inputs(spark, root).table("candle_responses"))


def candle_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed candle responses that yield no price record, with the reason."""
    return markets.candle_rejects(Inputs(spark, root).table("candle_responses"))


def price_message_encode(spark: SparkSession, root: str) -> DataFrame:
    """candle_sweep records as price-topic message values."""
    return encode.encode(candle_sweep(spark, root), ["payload_id"], encode.PRICE_MESSAGE_KEYS)


def latest_candle(spark: SparkSession, root: str) -> DataFrame:
    """Newest landed REST candle per market."""
    return markets.latest_candle(Inputs(spark, root).table("candle_responses"))


def socket_candles(spark: SparkSession, root: str) -> DataFrame:
    """Every socket frame that carries a candle, decoded."""
    return markets.socket_candles(Inputs(spark, root).table("kline_frames")).drop("_t", "_c")


def kline_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per socket session, the first good candle of each target coin."""
    inp = Inputs(spark, root)
    return markets.kline_snapshot(inp.table("kline_frames"), inp.targets())


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per socket session, covered target coins, the target count and completeness."""
    inp = Inputs(spark, root)
    return markets.snapshot_coverage(inp.table("kline_frames"), inp.targets())


# ---- listings ------------------------------------------------------------------


def flatten_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every successful listings response."""
    return listings.flatten_listings(Inputs(spark, root).table("listing_responses"))


def top_listings(spark: SparkSession, root: str) -> DataFrame:
    """The first 400 entries of each listings response."""
    return listings.top_listings(Inputs(spark, root).table("listing_responses"))


def last_listing_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Within each response, the last entry per symbol."""
    return listings.last_listing_per_symbol(
        listings.top_listings(Inputs(spark, root).table("listing_responses"), distinct=False))


def listings_for_seen(spark: SparkSession, root: str) -> DataFrame:
    """Listing entries of symbols seen in the price stream."""
    inp = Inputs(spark, root)
    return listings.listings_for_seen(listings.top_listings(inp.table("listing_responses")),
                                      warehouse.seen_price_symbols(inp.prices()))


def listing_failures(spark: SparkSession, root: str) -> DataFrame:
    """Listings responses without coin data, with the provider's error."""
    return listings.listing_failures(Inputs(spark, root).table("listing_responses"))


# ---- profiles ------------------------------------------------------------------


def profile_sweep(spark: SparkSession, root: str) -> DataFrame:
    """User records flattened from landed profile responses."""
    return profiles.profile_sweep(Inputs(spark, root).table("profile_responses"))


def profile_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed profile responses that yield no user, with the reason."""
    return profiles.profile_rejects(Inputs(spark, root).table("profile_responses"))


def user_message_encode(spark: SparkSession, root: str) -> DataFrame:
    """profile_sweep records as user-topic message values."""
    return encode.encode(profile_sweep(spark, root), ["payload_id"], encode.USER_MESSAGE_KEYS)


# ---- news ----------------------------------------------------------------------


def news_links(spark: SparkSession, root: str) -> DataFrame:
    """Followed article links of the stored index pages."""
    return news.news_links(Inputs(spark, root).table("index_pages"))


def article_fields(spark: SparkSession, root: str) -> DataFrame:
    """Title, age text and source of each stored article page."""
    return news.article_fields(Inputs(spark, root).table("article_pages"))


def article_content(spark: SparkSession, root: str) -> DataFrame:
    """Content of each stored article page by the fixed fallback order."""
    return news.article_content(Inputs(spark, root).table("article_pages"))


def article_time(spark: SparkSession, root: str) -> DataFrame:
    """Post time of each stored article from its relative age text."""
    return news.article_time(Inputs(spark, root).table("article_pages"))


def article_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stored article pages that cannot become posts, with the first missing piece."""
    return news.article_rejects(Inputs(spark, root).table("article_pages"))


def post_records(spark: SparkSession, root: str) -> DataFrame:
    """Every successfully extracted post of every crawl."""
    inp = Inputs(spark, root)
    return news.post_records(inp.table("index_pages"), inp.table("article_pages")).drop("crawl_id")


def posts_by_coin(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog row, its list of collected posts (at most one)."""
    inp = Inputs(spark, root)
    return news.posts_by_coin(inp.catalog(), inp.table("index_pages"), inp.table("article_pages"))


def news_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The lead post of each catalog coin with news."""
    inp = Inputs(spark, root)
    return news.news_sweep(inp.catalog(), inp.table("index_pages"), inp.table("article_pages"))


def post_message_encode(spark: SparkSession, root: str) -> DataFrame:
    """news_sweep records as post-topic message values."""
    return encode.encode(news_sweep(spark, root), ["position"], encode.POST_MESSAGE_KEYS)


# ---- reports -------------------------------------------------------------------


def coin_candle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per coin: stored candles and the highest stored price."""
    return analytics.coin_candle_summary(Inputs(spark, root).stored_prices())


def latest_price_per_coin(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored price per coin with its current name and market cap."""
    return analytics.latest_price_per_coin(Inputs(spark, root).stored_prices(),
                                           coin_dimension_from_prices(spark, root))


def posts_with_price_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Each stored post with its coin's latest price at or before the post time."""
    inp = Inputs(spark, root)
    return analytics.posts_with_price_at_time(inp.stored_posts(), inp.stored_prices())


def coin_news_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per coin: posts, distinct URLs and distinct platforms of the post stream."""
    return analytics.coin_news_counts(Inputs(spark, root).stored_posts())


def platform_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per platform: posts, distinct coins and distinct URLs of the post stream."""
    return analytics.platform_post_counts(Inputs(spark, root).stored_posts())


def coin_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per coin and UTC day: stored candles and posts side by side."""
    inp = Inputs(spark, root)
    return analytics.coin_daily_activity(inp.stored_prices(), inp.stored_posts())


def candle_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Candles polled with different closes: what first-wins kept and what it dropped."""
    return analytics.candle_conflicts(Inputs(spark, root).prices())


def post_url_reposts(spark: SparkSession, root: str) -> DataFrame:
    """URLs the post stream stored more than once."""
    return analytics.post_url_reposts(Inputs(spark, root).stored_posts())


# ---- the warehouse tables after the export backfill and both streams ---------


def _stream_platforms_after_backfill(inp: Inputs) -> DataFrame:
    backfilled = warehouse.backfill_platforms(inp.valid_export_rows())
    streamed = warehouse.first_platforms(inp.stored_posts()).select("domain", "platform_name")
    return backfilled.unionByName(streamed.join(backfilled.select("domain"), "domain", "left_anti"))


def warehouse_coin(spark: SparkSession, root: str) -> DataFrame:
    """The coin table with its surrogate key, after the export backfill, both streams and the listing refresh."""
    return warehouse.coin_table(coin_dimension_current(spark, root))


def warehouse_platform(spark: SparkSession, root: str) -> DataFrame:
    """The platform table: export domains first (first name wins), then sources the post stream adds."""
    return warehouse.platform_table(_stream_platforms_after_backfill(Inputs(spark, root)))


def warehouse_price(spark: SparkSession, root: str) -> DataFrame:
    """The price table keyed by (coin_id, timestamp)."""
    prices = Inputs(spark, root).stored_prices()
    return prices.select(dimension_key(F.col("symbol")).alias("coin_id"), "timestamp", "high", "low", "volume", "price")


def warehouse_post(spark: SparkSession, root: str) -> DataFrame:
    """The post table: one post per exported URL, then one per valid post message."""
    inp = Inputs(spark, root)
    exported = warehouse.backfill_post_table(warehouse.backfill_posts(inp.valid_export_rows()))
    streamed = inp.stored_posts().select(
        warehouse.stream_post_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("post_id"),
        dimension_key(F.col("domain")).alias("platform_id"), "title", "url", "content", "timestamp")
    return exported.unionByName(streamed)


def warehouse_post_coin(spark: SparkSession, root: str) -> DataFrame:
    """The post-coin bridge: exported URL-coin pairs, then one link per valid post message."""
    inp = Inputs(spark, root)
    exported = warehouse.backfill_post_coin_table(warehouse.backfill_links(inp.valid_export_rows()))
    streamed = inp.stored_posts().select(
        warehouse.stream_post_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("post_id"),
        dimension_key(F.col("symbol")).alias("coin_id"))
    return exported.unionByName(streamed)


def warehouse_created_users(spark: SparkSession, root: str) -> DataFrame:
    """The created_users table."""
    return user_stream_load(spark, root)


def coin_daily_candles(spark: SparkSession, root: str) -> DataFrame:
    """Per coin and UTC day: open, high, low, close and volume rolled up from the stored minute candles."""
    return analytics.coin_daily_candles(Inputs(spark, root).stored_prices())


def candle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per coin, each stretch longer than one minute without a stored candle, with the minutes missing."""
    return analytics.candle_gaps(Inputs(spark, root).stored_prices())


def coin_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a coin's name, market cap and supply, with the time it held."""
    return listings.coin_attribute_history(Inputs(spark, root).table("listing_responses"))


def _coin_links(inp: Inputs) -> DataFrame:
    return warehouse.backfill_links(inp.valid_export_rows()).union(inp.stored_posts().select("url", "symbol")).distinct()


def coin_news_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of coins in the same news: shared articles, articles of either, and their ratio."""
    return analytics.coin_news_overlap(_coin_links(Inputs(spark, root)))


def coin_news_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Per coin: the ten words that set its articles apart from all other news."""
    inp = Inputs(spark, root)
    text = ["url", "title", "content"]
    texts = warehouse.backfill_posts(inp.valid_export_rows()).select(*text).union(inp.stored_posts().select(*text))
    return keywords.coin_news_keywords(_coin_links(inp), texts)


def market_index(spark: SparkSession, root: str) -> DataFrame:
    """Per day: the whole market's price change, weighted by the market cap known at midnight, and its index."""
    return analytics.market_index(Inputs(spark, root).stored_prices(), coin_attribute_history(spark, root))


def coin_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of coins: the correlation of their daily price changes over common days."""
    return analytics.coin_return_correlation(Inputs(spark, root).stored_prices())


def publisher_price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: how the price of the coin in the news moved in the 24 hours after each post."""
    inp = Inputs(spark, root)
    return analytics.publisher_price_reaction(inp.stored_posts(), inp.stored_prices())


def news_targets(spark: SparkSession, root: str) -> DataFrame:
    """The news page to collect for each catalog row."""
    return markets.news_targets(Inputs(spark, root).catalog())


def warehouse_flat_export(spark: SparkSession, root: str) -> DataFrame:
    """All stored posts with their platforms and coins, written as CSV in a new shared folder and read from there."""
    inp = Inputs(spark, root)
    rows = inp.valid_export_rows()
    columns = ["url", "title", "content", "timestamp", "domain", "symbol"]
    exported = warehouse.backfill_posts(rows).join(warehouse.backfill_links(rows), "url", "left")
    posts = exported.select(*columns).union(inp.stored_posts().select(*columns))
    flat = warehouse.flat_posts(posts, warehouse.backfill_platforms(rows), coin_dimension_current(spark, root))
    folder = run_folder(spark, "flat-export")
    files.write_merged_posts_csv(flat, folder)
    return files.export_cells(spark, folder).select(*[F.col(f.name).cast(f.dataType) for f in flat.schema])


def platform_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every platform before the spellings of one domain are merged, with its posts and the platform it belongs to then."""
    return loaders.merge_platforms(collect.load_posts(spark, root, run_folder(spark, "platform-merge")))


# ---- whole collections: publish to a topic and stream it into the tables, in a new shared folder ----


def collected_price_load(spark: SparkSession, root: str) -> DataFrame:
    """The price table that the landed candle responses give by way of the price topic."""
    wh = collect.collect_prices(spark, root, run_folder(spark, "price-collection"))
    return views.prices(wh).drop("coin_id")


def news_history_load(spark: SparkSession, root: str) -> DataFrame:
    """The posts that all stored crawls give by way of the post topic."""
    return collect.stored_news(collect.collect_news(spark, root, run_folder(spark, "news-collection")))


def collected_user_load(spark: SparkSession, root: str) -> DataFrame:
    """The created users that the landed profile responses give by way of the user topic."""
    return views.created_users(collect.collect_users(spark, root, run_folder(spark, "user-collection")))


def coin_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Traded coins with the newest listing of each, from a stream of listings responses."""
    return views.traded_coins(collect.refresh_traded_coins(spark, root, run_folder(spark, "coin-refresh")))
