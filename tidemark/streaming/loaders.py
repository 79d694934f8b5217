"""Per-batch table loaders, used by ``foreachBatch`` and by batch backfills alike.

Each loader takes one batch of messages, quarantines the bad ones with a
reason, and appends what is new to the warehouse tables in dimension-first
order (coins and platforms, then facts, then the bridge).  Replaying a batch
rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import dimension_key
from tidemark.operators import decode, listings, warehouse
from tidemark.operators.ordering import first_arrivals, first_per_key, last_per_key, partition_firsts
from tidemark.streaming import views
from tidemark.streaming.store import Warehouse

ARRIVAL = ["msg_time", "partition", "offset"]


def ensure_coins(wh: Warehouse, symbols: DataFrame, batch: str) -> None:
    """Add placeholder coins for symbols the coin table does not hold; existing coins stay as they are."""
    known = wh.read("coin", exclude_batch=batch).select("symbol")
    new = warehouse.placeholder_coins(symbols.join(known, "symbol", "left_anti"))
    wh.write_batch("coin", warehouse.coin_table(new).withColumn("inserted_at", F.current_timestamp()), batch)


def store_prices(wh: Warehouse, candidates: DataFrame, batch: str) -> None:
    """Append the candles of topic partitions that had none for their (symbol, timestamp) yet.

    A partition's later messages never count, so a stored row remembers all partitions it has settled; which
    partition's message came first is left to the reader (``merge_prices``). Only the UTC days that
    this batch touches are read back.
    """
    key = ["symbol", "timestamp"]
    days = candidates.select(F.to_date("timestamp").cast("string").alias("day")).distinct()
    settled = wh.read("price", exclude_batch=batch, days=days).select(*key, F.explode("settled").alias("partition"))
    firsts = partition_firsts(candidates, key, warehouse.CANDLE_VALUES)
    new = firsts.join(settled, [*key, "partition"], "left_anti").select(
        "*", F.array("partition").alias("settled"), F.lit(1).cast("long").alias("n_stored"))
    wh.write_batch("price", merge_prices(new, []), batch)


def merge_prices(rows: DataFrame, apart: list[str]) -> DataFrame:
    """One price row per (symbol, timestamp): the first arrival's, with all partitions and rows it stands for."""
    key = [*apart, "symbol", "timestamp"]
    sums = rows.groupBy(*key).agg(F.array_distinct(F.flatten(F.collect_set("settled"))).alias("settled"),
                                  F.sum("n_stored").alias("n_stored"))
    return (first_arrivals(rows, key, warehouse.CANDLE_VALUES).join(sums, key)
            .withColumn("coin_id", dimension_key(F.col("symbol"))))


def compact_prices(wh: Warehouse) -> None:
    """Rewrite the stored price partitions to one row per candle; readers see the same candles before and after."""
    wh.compact("price", merge_prices)


def merge_platforms(wh: Warehouse) -> DataFrame:
    """Merge platforms whose domains differ only in case or surrounding white space, and move their posts.

    Posts move first, so a run that stops half-way leaves no post without its platform, and the next run
    ends the work; merging again changes nothing. Let no post stream write meanwhile. Returns the platforms as
    they were before, each with its number of posts and the platform it now belongs to.
    """
    before = warehouse.same_platforms(views.platforms(wh), wh.read("post"))
    moved = before.where("kept_id != platform_id").select("platform_id", "kept_id")
    wh.compact("post", lambda posts, _: posts.join(moved, "platform_id", "left").withColumn(
        "platform_id", F.coalesce("kept_id", "platform_id")))
    wh.compact("platform", lambda platforms, _: platforms.join(moved, "platform_id", "left_anti"))
    return before.select("domain", "platform_name", "n_posts", "kept_domain")


def apply_listings(wh: Warehouse, responses: DataFrame, batch: str) -> None:
    """Take in the listings responses that were not applied before; others are not parsed again.

    Per symbol, a batch stores its newest entry and the number of responses that list it. Which coins it
    refreshes is left to the reader, so listings may land before a coin's first price. Failed responses change nothing.
    """
    new = responses.join(wh.read("applied_listing", exclude_batch=batch), "payload_id", "left_anti")
    entries = (listings.last_listing_per_symbol(listings.top_listings(new, distinct=False))
               .join(new.select("payload_id", "fetched_at").distinct(), "payload_id"))
    counts = entries.groupBy("symbol").agg(F.count("*").alias("n_responses"))
    wh.write_batch("coin_listing", last_per_key(entries, ["symbol"], ["seq", "payload_id"], [
        "fetched_at", "name", "market_cap", "circulating_supply"]).join(counts, "symbol"), batch)
    wh.write_batch("applied_listing", new.select("payload_id").distinct(), batch)


def load_price_batch(wh: Warehouse, messages: DataFrame, batch: str,
                     listing_responses: DataFrame | Callable[[], DataFrame] | None = None) -> None:
    """One price batch: quarantine, placeholder coins, first-arrival candles, the seen set, then the coin refresh.

    As a function, ``listing_responses`` is called for every batch, and so finds what landed since the last one.
    """
    decoded = decode.decode_prices(messages).persist()
    try:
        wh.write_batch("price_rejects",
                       decode.rejects(decode.with_reason(decoded, decode.price_reject_reason())), batch)
        candidates = warehouse.stored_candles(decoded).persist()
        symbols = candidates.select("symbol").distinct()
        ensure_coins(wh, symbols, batch)
        store_prices(wh, candidates, batch)
        seen_before = wh.read("seen_symbols", exclude_batch=batch)
        wh.write_batch("seen_symbols", symbols.join(seen_before, "symbol", "left_anti"), batch)
        candidates.unpersist()
        if listing_responses is not None:
            apply_listings(wh, listing_responses() if callable(listing_responses) else listing_responses, batch)
    finally:
        decoded.unpersist()


def load_post_batch(wh: Warehouse, messages: DataFrame, batch: str) -> None:
    """One post batch: quarantine, new platforms, placeholder coins, one post and one link per valid message."""
    decoded = decode.decode_posts(messages).persist()
    try:
        wh.write_batch("post_rejects",
                       decode.rejects(decode.with_reason(decoded, decode.post_reject_reason())), batch)
        posts = warehouse.post_rows(decoded).persist()
        known_domains = wh.read("platform", exclude_batch=batch).select("domain")
        platforms = first_per_key(posts.select("domain", *ARRIVAL), ["domain"], ARRIVAL, [])
        new_platforms = platforms.join(known_domains, "domain", "left_anti").withColumn("platform_name", F.col("domain"))
        wh.write_batch("platform", new_platforms.withColumn("platform_id", dimension_key(F.col("domain"))), batch)
        ensure_coins(wh, posts.select("symbol").distinct(), batch)
        post_id = warehouse.stream_post_id(F.col("topic"), F.col("partition"), F.col("offset"))
        wh.write_batch("post", posts.select(
            post_id.alias("post_id"), dimension_key(F.col("domain")).alias("platform_id"), "title", "url", "content",
            "timestamp", "partition", "offset"), batch)
        wh.write_batch("post_coin", posts.select(post_id.alias("post_id"),
                                                 dimension_key(F.col("symbol")).alias("coin_id")).distinct(), batch)
        posts.unpersist()
    finally:
        decoded.unpersist()


def load_user_batch(wh: Warehouse, messages: DataFrame, batch: str) -> None:
    """One user batch: the first message per valid id is stored; other ids are quarantined with a reason.

    An id already stored by an earlier batch makes the message a repeated id.
    """
    first_checks = warehouse.user_checks(decode.decode_users(messages)).persist()
    try:
        stored_ids = wh.read("created_users", exclude_batch=batch).select(F.col("id").alias("uid"), F.lit(True).alias("_taken"))
        checked = (first_checks.join(stored_ids, "uid", "left")
                   .withColumn("reason", F.when(F.col("reason").isNull() & F.col("_taken"), F.lit("repeated_id"))
                               .otherwise(F.col("reason"))).drop("_taken"))
        wh.write_batch("user_rejects", decode.rejects(checked), batch)
        accepted = checked.where(F.col("reason").isNull()).select(F.col("uid").alias("id"), *warehouse.USER_COLUMNS[1:],
                                                                  *ARRIVAL)
        wh.write_batch("created_users", accepted, batch)
    finally:
        first_checks.unpersist()


def load_export_backfill(wh: Warehouse, typed_rows: DataFrame, batch: str = "export-backfill") -> bool:
    """Normalize the flat export into platform, coin, post and post_coin; all or nothing, rerunnable.

    Every row is validated before anything is written; one bad row cancels the
    load and returns False.  Dimensions take the first row per key over all
    rows; posts are one per URL; existing keys are left as they are, so a
    rerun adds nothing.
    """
    if typed_rows.where(F.col("_bad")).limit(1).count() > 0:
        return False
    rows = typed_rows.drop("_bad").persist()
    try:
        known_domains = wh.read("platform", exclude_batch=batch).select("domain")
        platforms = warehouse.backfill_platforms(rows).join(known_domains, "domain", "left_anti")
        wh.write_batch("platform", warehouse.platform_table(platforms).select(
            "*", F.lit(None).cast("timestamp").alias("msg_time"), F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset")), batch)
        known_symbols = wh.read("coin", exclude_batch=batch).select("symbol")
        coins = warehouse.backfill_coins(rows).join(known_symbols, "symbol", "left_anti")
        wh.write_batch("coin", warehouse.coin_table(coins).withColumn("inserted_at", F.current_timestamp()), batch)
        # A streamed post of the same URL is another post: only the export's own ids count as stored.
        stored_posts = wh.read("post", exclude_batch=batch).select("post_id").distinct()
        posts = warehouse.backfill_post_table(warehouse.backfill_posts(rows)).join(stored_posts, "post_id", "left_anti")
        wh.write_batch("post", posts.select(
            "*", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset")), batch)
        stored_links = wh.read("post_coin", exclude_batch=batch)
        links = warehouse.backfill_post_coin_table(warehouse.backfill_links(rows)).join(
            stored_links, ["post_id", "coin_id"], "left_anti")
        wh.write_batch("post_coin", links, batch)
    finally:
        rows.unpersist()
    return True


def load_snapshot_batch(wh: Warehouse, frames: DataFrame, targets: DataFrame, batch: str) -> bool:
    """One batch of socket frames: emit the first good candle per (session, target coin) not yet emitted.

    Frames of sessions that already cover every target are ignored.  Emitted
    candles go to the price table through the same first-arrival rule as the
    price stream (arrival = fetch time, then frame order).  Returns True when
    there are sessions and each one seen so far covers all targets, so the caller can stop.
    """
    from tidemark.functions.text import pair_to_symbol
    from tidemark.operators import markets

    emitted_before = wh.read("snapshot_emitted", exclude_batch=batch)
    n_targets = targets.select(pair_to_symbol(F.col("pair")).alias("symbol")).distinct().agg(F.count(F.lit(1)).alias("n"))
    done = (emitted_before.groupBy("session").agg(F.count_distinct("symbol").alias("k"))
            .where(F.col("k") == n_targets.scalar()).select("session"))
    good = markets.good_target_frames(frames, targets).join(done, "session", "left_anti")
    firsts = first_per_key(good, ["session", "symbol"], ["seq"],
                           ["payload_id", "timestamp", "high", "low", "volume", "price"])
    new = firsts.join(emitted_before.select("session", "symbol"), ["session", "symbol"], "left_anti").persist()
    try:
        wh.write_batch("snapshot_emitted", new, batch)
        candles = (new.join(frames.select("payload_id", "fetched_at").distinct(), "payload_id")
                   .select("symbol", "timestamp", F.col("fetched_at").alias("msg_time"),
                           F.lit(-1).alias("partition"), F.col("seq").alias("offset"),
                           "high", "low", "volume", "price")
                   .where(F.col("timestamp").isNotNull()))
        ensure_coins(wh, candles.select("symbol").distinct(), batch)
        store_prices(wh, candles, batch)
    finally:
        new.unpersist()
    coverage = wh.read("snapshot_emitted").groupBy("session").agg(F.count_distinct("symbol").alias("k"))
    sessions = coverage.agg(F.count("*").alias("seen"), F.count_if(F.col("k") < n_targets.scalar()).alias("open")).first()
    return sessions["seen"] > 0 and sessions["open"] == 0
