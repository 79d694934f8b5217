"""Physical plans: no Python outside page extraction, pruned scans, partitioned windows over facts."""

import contextlib
import io
import re

import pytest

from tidemark.plans import jobs

PAGE_JOBS = {"news_links", "article_fields", "article_content", "article_time", "article_rejects", "post_records",
             "posts_by_coin", "news_sweep", "post_message_encode"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["price_stream_load", "post_stream_load", "user_stream_load", "candle_sweep",
                                  "socket_candles", "flatten_listings", "profile_sweep", "posts_with_price_at_time",
                                  "coin_dimension_current", "post_backfill", "price_topic_replay"])
def test_no_python_outside_page_extraction(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_page_jobs_use_arrow_batches(spark, small):
    plan = _plan(jobs.news_links(spark, small))
    assert "MapInPandas" in plan or "MapInArrow" in plan


def test_price_scan_is_pruned_and_filtered(spark, small):
    plan = _plan(jobs.price_stream_load(spark, small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "topic" not in schema
    assert "IsNotNull(value)" in plan


def test_fact_windows_are_partitioned(spark, small):
    for name in ("price_topic_replay", "posts_with_price_at_time", "user_rejects", "post_records"):
        plan = _plan(getattr(jobs, name)(spark, small))
        for spec in re.findall(r"Window \[[^\]]*\], \[([^\]]*)\]", plan):
            assert spec.strip(), f"{name} has a window without partition columns"
