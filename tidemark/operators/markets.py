"""Market lists, collection targets, REST candles and socket frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import json_kind, parse_json, with_parsed
from tidemark.functions.text import number, pair_to_symbol, strip_whitespace
from tidemark.functions.time import millis_text_to_second
from tidemark.operators.ordering import first_per_key, last_per_key
from tidemark.sources.tables import once_per_payload

SOCKET_INTERVAL = "5m"

#: Where the news site lists a coin's articles; the symbol follows as it is.
NEWS_PATH = "/news/"


def valid_pairs(pair_list: DataFrame) -> DataFrame:
    """Clean market list: whitespace stripped, blank lines and repeats dropped, case kept."""
    cleaned = pair_list.select(strip_whitespace(F.col("value")).alias("pair"))
    return cleaned.where(F.col("pair") != "").distinct()


def resolve_pairs(catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Attach the market to collect for each catalog row: '<symbol>USDT' if listed, else 'USDT<symbol>'.

    Matching is exact and case-sensitive.  Rows without a market keep a null
    ``pair``.  ``pairs`` is the cleaned market list (one row per market); the
    market list is small, which Spark sees from its size when it plans these joins.
    """
    direct = pairs.select(F.col("pair").alias("_direct"))
    inverse = pairs.select(F.col("pair").alias("_inverse"))
    joined = (catalog
              .join(direct, F.concat(F.col("symbol"), F.lit("USDT")) == F.col("_direct"), "left")
              .join(inverse, F.concat(F.lit("USDT"), F.col("symbol")) == F.col("_inverse"), "left"))
    return (joined
            .withColumn("pair", F.coalesce("_direct", "_inverse"))
            .withColumn("is_inverse", F.col("_direct").isNull() & F.col("_inverse").isNotNull())
            .drop("_direct", "_inverse"))


def socket_channel(pair) -> F.Column:
    return F.concat(F.lower(pair), F.lit(f"@kline_{SOCKET_INTERVAL}"))


def fetch_targets(catalog: DataFrame, pairs: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """Markets to collect, one per resolvable catalog row (position order and duplicates kept).

    ``catalog`` carries ``position``; a non-empty ``watchlist`` (column
    ``symbol``) replaces the catalog's symbols for market selection: its symbols outside
    the catalog have neither position nor coin id. An empty one means the whole catalog.
    """
    rows = catalog
    if watchlist is not None and not watchlist.isEmpty():
        rows = watchlist.select("symbol").distinct().join(catalog, "symbol", "left")
    resolved = resolve_pairs(rows, pairs)
    return (resolved.where(F.col("pair").isNotNull())
            .select("position", "coinID", "symbol", "pair", "is_inverse", socket_channel(F.col("pair")).alias("channel")))


def rest_requests(targets: DataFrame, interval: str = "1m", limit: int = 1) -> DataFrame:
    """Candle request parameters per target market: the market, the bar interval and how many bars."""
    return targets.select("position", "symbol", F.col("pair").alias("market"),
                          F.lit(interval).alias("interval"), F.lit(limit).alias("limit"))


def socket_subscription(targets: DataFrame) -> DataFrame:
    """One row: every target's kline channel joined with '/', in catalog order, as one combined stream path.

    The list holds one entry per target market, bounded by the fixed-size
    catalog, so it is collected into a single row.
    """
    channels = targets.groupBy().agg(F.array_sort(F.collect_list(F.struct("position", "channel"))).alias("_c"))
    return channels.select(
        F.array_join(F.transform("_c", lambda c: c["channel"]), "/").alias("streams"),
        F.size("_c").alias("n_channels"))


def unresolved_coins(catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Catalog rows no listed market resolves."""
    return resolve_pairs(catalog, pairs).where(F.col("pair").isNull()).select("position", "coinID", "symbol")


def symbol_collisions(catalog: DataFrame) -> DataFrame:
    """Symbols held by two or more catalog rows, with their ids and names in catalog order.

    Groups hold one entry per catalog row sharing a symbol; the catalog is a
    fixed-size lookup list, so the collected lists are bounded by it.
    """
    grouped = catalog.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list(F.struct("position", "coinID", "name"))).alias("_rows"))
    return (grouped.where(F.col("n_rows") >= 2)
            .select("symbol", "n_rows",
                    F.transform("_rows", lambda r: r["coinID"]).alias("coin_ids"),
                    F.transform("_rows", lambda r: r["name"]).alias("names")))


# ---- REST candles -------------------------------------------------------------

CANDLE_BODY = T.ArrayType(T.VariantType())


def _candle_parts(responses: DataFrame) -> DataFrame:
    """One row per response with its first candle, or the reason it has none.

    The body is parsed once; the shape test that names a failure only runs for
    bodies without a usable candle.
    """
    body = F.col("body")
    rows = with_parsed(responses, parse_json(body, CANDLE_BODY), "_candles")
    parsed = F.col("_candles")
    first = F.try_variant_get(F.get(parsed, 0), "$", "array<string>")
    kind = json_kind(body)
    reason = (F.when(first.isNotNull() & (F.size(first) >= 6), F.lit(None).cast("string"))
              .when(kind.isNull(), F.lit("unparsable"))
              .when(kind == "object", F.lit("error"))
              .when((kind == "array") & (F.coalesce(F.size(parsed), F.lit(-1)) == 0), F.lit("empty"))
              .otherwise(F.lit("not_candle")))
    return rows.select("payload_id", "seq", "request_key", "fetched_at", reason.alias("reason"), first.alias("candle"))


def candle_records(responses: DataFrame, distinct: bool = True) -> DataFrame:
    """REST candle responses to price records: the first candle of each response that has one.

    ``timestamp`` is the open time truncated to whole seconds; prices are read
    from quoted decimal text; symbol is the upper-cased market without 'USDT'.
    A response that landed twice yields one record (``distinct``); the
    de-duplication shuffles the small records, not the response bodies.
    """
    parts = _candle_parts(responses).where(F.col("reason").isNull())
    c = F.col("candle")
    records = parts.select(
        "payload_id", "seq", F.col("request_key").alias("market"),
        pair_to_symbol(F.upper(F.col("request_key"))).alias("symbol"),
        millis_text_to_second(F.get(c, 0)).alias("timestamp"),
        *[number(F.get(c, i)).alias(name)
          for i, name in enumerate(["open", "high", "low", "close", "volume"], start=1)])
    return once_per_payload(records) if distinct else records


def news_targets(catalog: DataFrame) -> DataFrame:
    """The news page to collect for each catalog row; coins without a market have one too."""
    return catalog.select("position", "coinID", "symbol", F.concat(F.lit(NEWS_PATH), F.col("symbol")).alias("path"))


def candle_sweep(responses: DataFrame) -> DataFrame:
    return candle_records(responses).select("payload_id", "symbol", "timestamp", "open", "high", "low", "close", "volume")


def candle_rejects(responses: DataFrame) -> DataFrame:
    return once_per_payload(
        _candle_parts(responses).where(F.col("reason").isNotNull()).select("payload_id", "request_key", "reason"))


def latest_candle(responses: DataFrame) -> DataFrame:
    """Newest candle per market; ties on time go to the later landing (greater seq).

    A response landed twice gives identical candidates, so no de-duplication is needed.
    """
    records = candle_records(responses, distinct=False).where(F.col("timestamp").isNotNull())
    return last_per_key(records, ["market"], ["timestamp", "seq"],
                        ["symbol", "payload_id", "open", "high", "low", "close", "volume"]).select(
        "market", "symbol", "payload_id", "timestamp", "open", "high", "low", "close", "volume")


# ---- socket frames ------------------------------------------------------------

# The kline object is read as a map from field name to text: map keys are
# case-sensitive, so 't' (open time) and 'T' (close time) stay distinct, and an
# empty or non-object 'k' gives an empty or null map.
FRAME_BODY = T.StructType([T.StructField("data", T.StructType([
    T.StructField("k", T.MapType(T.StringType(), T.StringType())),
]))])


def socket_candles(frames: DataFrame, distinct: bool = True) -> DataFrame:
    """Frames that carry a candle, decoded to market, symbol, time, high, low, volume and price (no open).

    A frame landed twice yields one row (``distinct``), de-duplicated after decoding.
    """
    k_map = parse_json(F.col("body"), FRAME_BODY).getField("data").getField("k")
    rows = with_parsed(frames, k_map, "_k")
    k = F.col("_k")

    def field(name):
        return F.try_element_at(k, F.lit(name))

    decoded = (rows.where(F.coalesce(F.size(k), F.lit(0)) > 0)
               .select("payload_id", F.col("request_key").alias("session"), "seq",
                       field("s").alias("market"),
                       pair_to_symbol(field("s")).alias("symbol"),
                       millis_text_to_second(field("t")).alias("timestamp"),
                       number(field("h")).alias("high"),
                       number(field("l")).alias("low"),
                       number(field("v")).alias("volume"),
                       number(field("c")).alias("price"),
                       field("t").alias("_t"), field("c").alias("_c")))
    return once_per_payload(decoded) if distinct else decoded


def good_target_frames(frames: DataFrame, targets: DataFrame) -> DataFrame:
    """Socket candles of target markets with an integer open time and a numeric close.

    Frames landed twice are kept twice: callers take first frames or distinct
    coins, which repeats do not change.
    """
    candles = socket_candles(frames, distinct=False)
    good = candles.where(F.col("_t").rlike(r"^[+-]?[0-9]+$") & F.col("price").isNotNull())
    # At most one target market per catalog row: bounded by the fixed-size catalog.
    target_pairs = targets.select(F.col("pair").alias("market")).distinct()
    return good.join(target_pairs, "market", "left_semi").drop("_t", "_c")


def kline_snapshot(frames: DataFrame, targets: DataFrame) -> DataFrame:
    """Per session, the first good candle of each target coin.

    A session stops after the frame that completes the target set; by then every
    target coin has had its first good frame, so the stop never changes which
    frames are emitted and the result is the first good frame per
    (session, symbol) in ``seq`` order.
    """
    good = good_target_frames(frames, targets)
    return first_per_key(good, ["session", "symbol"], ["seq"],
                         ["payload_id", "timestamp", "high", "low", "volume", "price"]).select(
        "session", "symbol", "payload_id", "timestamp", "high", "low", "volume", "price")


def snapshot_coverage(frames: DataFrame, targets: DataFrame) -> DataFrame:
    """Per session: distinct target coins with a good candle, the number of target coins, and completeness."""
    n_targets = targets.select(pair_to_symbol(F.col("pair")).alias("symbol")).distinct().agg(
        F.count(F.lit(1)).alias("targets"))
    processed = (good_target_frames(frames, targets).groupBy("session")
                 .agg(F.count_distinct("symbol").alias("processed")))
    sessions = frames.select(F.col("request_key").alias("session")).distinct()
    return (sessions.join(processed, "session", "left")
            .select("session", F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"),
                    n_targets.scalar().cast("bigint").alias("targets"))
            .withColumn("complete", F.col("processed") == F.col("targets")))
