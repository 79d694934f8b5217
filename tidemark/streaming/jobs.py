"""Streaming queries: topic in, warehouse tables out, one ``foreachBatch`` loader per topic.

All use append mode with a checkpoint and read from the earliest offset.  No
watermark is set: late candles are stored like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming import loaders
from tidemark.streaming.store import Warehouse, batch_name


def _start(stream: DataFrame, checkpoint: str, handler, available_now: bool, name: str) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).foreachBatch(handler).outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_listing_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, writer: str = "listing",
                         available_now: bool = False) -> StreamingQuery:
    """Listings responses as they land -> the newest entry of every listed coin."""
    def handler(batch_df: DataFrame, batch_id: int) -> None:
        loaders.apply_listings(wh, batch_df, batch_name(writer, batch_id))
    return _start(stream, checkpoint, handler, available_now, f"{writer}_stream")


def start_price_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, writer: str = "price",
                       listing_responses: DataFrame | Callable[[], DataFrame] | None = None,
                       available_now: bool = False) -> StreamingQuery:
    """Price topic -> quarantine, coin placeholders, price table, seen symbols and coin refresh."""
    def handler(batch_df: DataFrame, batch_id: int) -> None:
        loaders.load_price_batch(wh, batch_df, batch_name(writer, batch_id), listing_responses)
    return _start(stream, checkpoint, handler, available_now, f"{writer}_stream")


def start_post_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, writer: str = "post",
                      available_now: bool = False) -> StreamingQuery:
    """Post topic -> quarantine, platforms, coin placeholders, posts and post-coin links."""
    def handler(batch_df: DataFrame, batch_id: int) -> None:
        loaders.load_post_batch(wh, batch_df, batch_name(writer, batch_id))
    return _start(stream, checkpoint, handler, available_now, f"{writer}_stream")


def start_user_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, writer: str = "user",
                      available_now: bool = False) -> StreamingQuery:
    """User topic -> quarantine and created_users."""
    def handler(batch_df: DataFrame, batch_id: int) -> None:
        loaders.load_user_batch(wh, batch_df, batch_name(writer, batch_id))
    return _start(stream, checkpoint, handler, available_now, f"{writer}_stream")


def run_snapshot_stream(stream: DataFrame, targets: DataFrame, wh: Warehouse, checkpoint: str,
                        writer: str = "snapshot", available_now: bool = True) -> bool:
    """Socket frames -> first good candle per session and target coin.

    Stops once every session is complete and no frames are waiting, so a session that starts after
    another one has finished is still stored.

    Returns whether the snapshot completed.
    """
    state = {"complete": False}

    def handler(batch_df: DataFrame, batch_id: int) -> None:
        state["complete"] = loaders.load_snapshot_batch(wh, batch_df, targets, batch_name(writer, batch_id))

    query = _start(stream, checkpoint, handler, available_now, f"{writer}_stream")
    while query.isActive and (available_now or not state["complete"] or query.status["isDataAvailable"]):
        query.awaitTermination(5)
    if query.isActive:
        query.stop()
    return state["complete"]


def start_seen_symbols_stream(stream: DataFrame, output: str, checkpoint: str,
                              available_now: bool = False) -> StreamingQuery:
    """Price topic -> the growing set of symbols seen in valid records, one Parquet row per new symbol.

    Streaming ``dropDuplicates`` keeps the seen symbols in the state store under
    the checkpoint, so the set survives restarts and only grows; the file sink
    writes each new symbol exactly once.
    """
    from tidemark.operators import decode

    symbols = decode.valid_prices(decode.decode_prices(stream)).select("symbol").dropDuplicates(["symbol"])
    writer = (symbols.writeStream.queryName("seen_symbols_stream").format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
