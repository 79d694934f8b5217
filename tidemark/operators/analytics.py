"""Reports over the loaded tables: coverage, conflicts, activity and prices at post time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.asof import asof_join
from tidemark.operators.decode import valid_posts, valid_prices
from tidemark.operators.ordering import first_per_key, last_per_key, rank_in_blocks

ARRIVAL = ["msg_time", "partition", "offset"]


def coin_candle_summary(prices: DataFrame) -> DataFrame:
    """Per symbol: stored candles and the highest stored price."""
    return prices.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_candles"), F.max("price").alias("max_price"))


def latest_price_per_coin(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Per coin: its latest stored price next to its current name and market cap."""
    latest = last_per_key(prices, ["symbol"], ["timestamp"], ["price"])
    return (coins.select("symbol", "name", "market_cap").join(latest, "symbol")
            .select("symbol", "name", "market_cap", "timestamp", "price"))


def posts_with_price_at_time(posts: DataFrame, prices: DataFrame) -> DataFrame:
    """Each post with its coin's latest stored price at or before the post time (as-of join by symbol)."""
    left = posts.select("partition", "offset", "symbol", "timestamp")
    right = prices.select("symbol", F.col("timestamp").alias("price_timestamp"), "price")
    joined = asof_join(left, right, key="symbol", left_time="timestamp", right_time="price_timestamp",
                       right_values=["price"], direction="backward", match="m")
    return joined.select("partition", "offset", "symbol", "timestamp",
                         F.col("m.price_timestamp").alias("price_timestamp"), F.col("m.price").alias("price"))


def coin_news_counts(posts: DataFrame) -> DataFrame:
    return posts.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("url").alias("n_urls"),
        F.count_distinct("domain").alias("n_platforms"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def platform_post_counts(posts: DataFrame) -> DataFrame:
    return posts.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("symbol").alias("n_coins"),
        F.count_distinct("url").alias("n_urls"))


def coin_daily_activity(prices: DataFrame, posts: DataFrame) -> DataFrame:
    """Per (symbol, UTC day): stored candles, stored posts and the day's mean price."""
    candles = (prices.groupBy("symbol", F.to_date("timestamp").alias("day"))
               .agg(F.count(F.lit(1)).alias("n_candles"), F.avg("price").alias("avg_price")))
    daily_posts = (posts.where(F.col("timestamp").isNotNull())
                   .groupBy("symbol", F.to_date("timestamp").alias("day"))
                   .agg(F.count(F.lit(1)).alias("n_posts")))
    return (candles.join(daily_posts, ["symbol", "day"], "full")
            .select("symbol", "day", F.coalesce("n_candles", F.lit(0)).alias("n_candles"),
                    F.coalesce("n_posts", F.lit(0)).alias("n_posts"), "avg_price"))


def candle_conflicts(decoded_prices: DataFrame) -> DataFrame:
    """Candles polled with two or more distinct closes: what first-wins kept and what came last."""
    v = valid_prices(decoded_prices)
    arrival_close = F.struct(*[F.col(c) for c in ARRIVAL], F.col("close"))
    grouped = v.groupBy("symbol", "timestamp").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("close").alias("n_closes"),
        F.min(arrival_close).getField("close").alias("kept_price"),
        F.max(arrival_close).getField("close").alias("last_close"))
    return grouped.where(F.col("n_closes") >= 2)


def post_url_reposts(posts: DataFrame) -> DataFrame:
    """URLs stored as two or more posts, with their first arrival."""
    counts = posts.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("symbol").alias("n_symbols"),
        F.count_distinct("title").alias("n_titles"),
        F.min(F.struct(*[F.col(c) for c in ARRIVAL])).alias("_first"))
    return counts.where(F.col("n_posts") >= 2).select(
        "url", "n_posts", "n_symbols", "n_titles",
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"))


def seen_symbols(decoded_prices: DataFrame) -> DataFrame:
    """Distinct valid symbols in first-seen order.

    First arrivals are aggregated map-side per symbol, then ranked by arrival in
    blocks of one UTC day with a running count of earlier days, so no single
    task ranks every symbol.
    """
    firsts = first_per_key(valid_prices(decoded_prices), ["symbol"], ARRIVAL, [])
    ranked = rank_in_blocks(firsts, [], F.to_date("msg_time"), ARRIVAL, "rank")
    return ranked.select("symbol", "rank", F.col("partition").alias("first_partition"),
                         F.col("offset").alias("first_offset"))


def stream_symbols(decoded_prices: DataFrame, decoded_posts: DataFrame) -> DataFrame:
    """Symbols both streams deliver: valid price records and valid post records."""
    return (valid_prices(decoded_prices).select("symbol")
            .union(valid_posts(decoded_posts).select("symbol")).distinct())


def coin_daily_candles(prices: DataFrame) -> DataFrame:
    """Daily bars per coin rolled up from the stored minute candles.

    Per (symbol, UTC day): open and close are the prices of the day's first and
    last stored candle (null when that candle's price is null), high and low
    the extremes of the candles' highs and lows, volume their sum, and
    n_candles the stored candles.  One aggregate, combined map-side.
    """
    by_time = F.struct(F.col("timestamp"), F.col("price"))
    return (prices.groupBy("symbol", F.to_date("timestamp").alias("day"))
            .agg(F.min(by_time).getField("price").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max(by_time).getField("price").alias("close"),
                 F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_candles")))


def candle_gaps(prices: DataFrame, expected_seconds: int = 60) -> DataFrame:
    """Stretches without stored candles: each pair of consecutive candles of a coin more than one interval apart.

    The previous candle of every candle is found with the as-of join (the latest
    candle strictly before it), so a coin's candles are never ranked in one
    task.  missing = whole intervals between the two candles.
    """
    candles = prices.select("symbol", "timestamp").withColumn(
        "_before", F.col("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))
    previous = prices.select("symbol", F.col("timestamp").alias("prev_timestamp"))
    paired = asof_join(candles, previous, key="symbol", left_time="_before", right_time="prev_timestamp",
                       right_values=[], direction="backward", match="prev")
    gap_seconds = F.unix_seconds(F.col("timestamp")) - F.unix_seconds(F.col("prev.prev_timestamp"))
    return (paired.where(F.col("prev").isNotNull() & (gap_seconds > expected_seconds))
            .select("symbol", F.col("prev.prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
                    (F.floor(gap_seconds / expected_seconds) - 1).cast("bigint").alias("missing")))


def coin_news_overlap(links: DataFrame) -> DataFrame:
    """For each pair of coins that share an article: articles of both, of either, and their ratio.

    ``links`` are distinct (url, symbol) pairs. Articles about the same set of coins are counted first and paired once
    with their number, so an article type that recurs a million times costs no more than one that occurs once.
    """
    sets = links.groupBy("url").agg(F.array_sort(F.collect_set("symbol")).alias("symbols"))
    sets = sets.groupBy("symbols").agg(F.count("*").alias("n"))
    totals = sets.select(F.explode("symbols").alias("symbol"), "n").groupBy("symbol").agg(F.sum("n").alias("total"))
    # Each symbol with those that follow it in the sorted set.
    first = sets.where(F.size("symbols") > 1).select("symbols", "n", F.posexplode("symbols").alias("at", "symbol_a"))
    later = F.slice("symbols", F.col("at") + 2, F.size("symbols"))
    shared = (first.select("symbol_a", "n", F.explode(later).alias("symbol_b"))
              .groupBy("symbol_a", "symbol_b").agg(F.sum("n").alias("n_shared")))
    either = F.col("total_a") + F.col("total_b") - F.col("n_shared")
    return (shared.join(totals.select(F.col("symbol").alias("symbol_a"), F.col("total").alias("total_a")), "symbol_a")
            .join(totals.select(F.col("symbol").alias("symbol_b"), F.col("total").alias("total_b")), "symbol_b")
            .select("symbol_a", "symbol_b", "n_shared", either.alias("n_either"), (F.col("n_shared") / either).alias("overlap")))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Per (symbol, UTC day): the change of its last price against the day before; none without a price on both days."""
    closes = last_per_key(prices.where("price > 0").withColumn("day", F.to_date("timestamp")), ["symbol", "day"],
                          ["timestamp"], ["price"])
    in_time = Window.partitionBy("symbol").orderBy("day")
    before = closes.select("symbol", "day", "price", F.lag("day").over(in_time).alias("_day"), F.lag("price").over(in_time).alias("_price"))
    return before.where(F.date_add("_day", 1) == F.col("day")).select(
        "symbol", "day", (F.col("price") / F.col("_price") - 1).alias("change"))


def coin_return_correlation(prices: DataFrame, least_days: int = 3) -> DataFrame:
    """Pearson correlation of the daily changes of every pair of coins, over the days that both have.

    Sums are kept as means and deviations from them, which stay exact however many days there are. The correlation is
    null when a coin's changes on those days are all equal.
    """
    returns = daily_returns(prices)
    a = returns.select("day", F.col("symbol").alias("symbol_a"), F.col("change").alias("x"))
    b = returns.select("day", F.col("symbol").alias("symbol_b"), F.col("change").alias("y"))
    constant = (F.min("x") == F.max("x")) | (F.min("y") == F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (a.join(b, (a["day"] == b["day"]) & (F.col("symbol_a") < F.col("symbol_b"))).groupBy("symbol_a", "symbol_b")
            .agg(F.count("*").alias("n_days"), F.when(~constant, correlation).alias("correlation"))
            .where(F.col("n_days") >= least_days))


def publisher_price_reaction(posts: DataFrame, prices: DataFrame, hours: int = 24) -> DataFrame:
    """Per publisher: how the price of a post's coin moved between the post and the last price ``hours`` later.

    The price before is the latest at or before the post, the price after the latest within the time. A post
    counts as priced when it has both.
    """
    timed = posts.where(F.col("timestamp").isNotNull())
    # Both prices are the latest one before some time: the post's own, and the end of the period.
    ends = F.array(F.col("timestamp"), F.col("timestamp") + F.make_dt_interval(hours=F.lit(hours)))
    asked = timed.select("topic", "partition", "offset", "domain", "symbol", "timestamp", F.explode(ends).alias("until"))
    right = prices.where("price > 0").select("symbol", F.col("timestamp").alias("at"), "price")
    found = asof_join(asked, right, key="symbol", left_time="until", right_time="at", right_values=["price"], match="m")
    own = F.col("until") == F.col("timestamp")
    pairs = found.groupBy("topic", "partition", "offset").agg(
        F.first("domain").alias("domain"), F.max(F.when(own, F.col("m.price"))).alias("before"),
        F.max(F.when(~own & (F.col("m.at") > F.col("timestamp")), F.col("m.price"))).alias("after"))
    moved = pairs.where("before IS NOT NULL AND after IS NOT NULL").groupBy("domain").agg(
        F.count("*").alias("n_priced"), F.count_if(F.col("after") > F.col("before")).alias("n_up"),
        F.count_if(F.col("after") < F.col("before")).alias("n_down"),
        F.avg(F.col("after") / F.col("before") - 1).alias("avg_change"))
    zero = F.lit(0).cast("long")
    return posts.groupBy("domain").agg(F.count("*").alias("n_posts")).join(moved, "domain", "left").select(
        "domain", "n_posts", *[F.coalesce(c, zero).alias(c) for c in ("n_priced", "n_up", "n_down")], "avg_change")


def market_index(prices: DataFrame, history: DataFrame, start: float = 100.0) -> DataFrame:
    """Per UTC day: the mean price change of all coins, weighted by market cap, and the index that it moves.

    ``history`` holds the versions of each coin's market cap (``coin_attribute_history``). A coin weighs what was known
    at midnight, so later listings don't change a day; without a weight above 0 it doesn't count. The index chains the
    days that have any coin, from ``start``.
    """
    returns = daily_returns(prices).withColumn("midnight", F.col("day").cast("timestamp"))
    known = asof_join(returns, history, key="symbol", left_time="midnight", right_time="valid_from",
                      right_values=["market_cap"], match="m", bucket_seconds=86_400)
    counted = known.select("day", "change", F.col("m.market_cap").alias("cap")).where("cap > 0")
    weight = F.col("cap").cast("double")
    days = counted.groupBy("day").agg(F.count("*").alias("n_coins"), F.sum("cap").cast("decimal(38,2)").alias("total_cap"),
                                      (F.sum(weight * F.col("change")) / F.sum(weight)).alias("change"))
    # One row per day is left.
    chained = F.product(1 + F.col("change")).over(Window.orderBy("day"))
    return days.select("day", "n_coins", "total_cap", "change", (start * chained).alias("index_value"))
