"""Every job over the odd tables (nulls, repeated rows, repeated keys): it runs and its key stays unique."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import jobs

KEYS = {
    "decode_prices": ["partition", "offset"], "decode_posts": ["partition", "offset"],
    "decode_users": ["partition", "offset"], "price_rejects": ["partition", "offset"],
    "post_rejects": ["partition", "offset"], "user_rejects": ["partition", "offset"],
    "price_topic_replay": ["partition", "offset"], "post_topic_replay": ["partition", "offset"],
    "user_topic_replay": ["partition", "offset"], "price_stream_load": ["symbol", "timestamp"],
    "post_stream_load": ["partition", "offset"], "user_stream_load": ["id"], "seen_symbols": ["symbol"],
    "seen_symbols_stream": ["symbol"], "stream_platforms": ["domain"], "coin_dimension_from_prices": ["symbol"],
    "stream_coin_placeholders": ["symbol"], "coin_dimension_current": ["symbol"], "symbol_collisions": ["symbol"],
    "backfill_rows_typed": ["position"], "post_backfill": ["url"], "backfill_platforms": ["domain"],
    "backfill_coins": ["symbol"], "backfill_post_links": ["url", "symbol"], "valid_pairs": ["pair"],
    "fetch_targets": ["position"], "unresolved_coins": ["position"], "candle_sweep": ["payload_id"],
    "candle_rejects": ["payload_id"], "price_message_encode": ["payload_id"], "latest_candle": ["market"],
    "socket_candles": ["payload_id"], "kline_snapshot": ["session", "symbol"], "snapshot_coverage": ["session"],
    "flatten_listings": ["payload_id", "pos"], "top_listings": ["payload_id", "pos"],
    "last_listing_per_symbol": ["payload_id", "symbol"], "listings_for_seen": ["payload_id", "pos"],
    "listing_failures": ["payload_id"], "profile_sweep": ["payload_id"], "profile_rejects": ["payload_id"],
    "user_message_encode": ["payload_id"], "posts_by_coin": ["position"], "news_sweep": ["position"],
    "post_message_encode": ["position"], "coin_candle_summary": ["symbol"], "latest_price_per_coin": ["symbol"],
    "posts_with_price_at_time": ["partition", "offset"], "coin_news_counts": ["symbol"],
    "platform_post_counts": ["domain"], "coin_daily_activity": ["symbol", "day"],
    "candle_conflicts": ["symbol", "timestamp"], "post_url_reposts": ["url"], "warehouse_coin": ["symbol"],
    "coin_daily_candles": ["symbol", "day"], "candle_gaps": ["symbol", "gap_end"],
    "warehouse_platform": ["domain"], "warehouse_price": ["coin_id", "timestamp"], "warehouse_post": ["post_id"],
    "warehouse_post_coin": ["post_id", "coin_id"], "warehouse_created_users": ["id"],
}

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == jobs.__name__)


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_and_key_is_unique(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    keys = KEYS.get(name)
    if keys is None:
        df.count()
        return
    assert df.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
