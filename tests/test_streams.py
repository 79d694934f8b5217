"""Streams over landed message files: several batches and a restart give the batch result."""

import os

import pyarrow.parquet as pq
import pytest

from tidemark.operators import decode, warehouse
from tidemark.plans import jobs
from tidemark.sources.topics import file_stream
from tidemark.streaming.jobs import start_post_stream, start_price_stream, start_user_stream


def _split_topic(src: str, folder: str, parts: int) -> list[str]:
    """Write the topic's messages as ``parts`` files in offset order per partition (message arrival)."""
    table = pq.read_table(src).sort_by([("offset", "ascending"), ("partition", "ascending")])
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _run(spark, start, landing, wh, checkpoint, **kw):
    q = start(file_stream(spark, landing, max_files_per_trigger=1), wh, checkpoint, available_now=True, **kw)
    q.awaitTermination()
    assert q.exception() is None


def test_seen_symbols_stream_survives_restart(spark, small, scratch):
    from tidemark.streaming.jobs import start_seen_symbols_stream

    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    files = _split_topic(os.path.join(small, "price_messages.parquet"), staged, 2)
    out, checkpoint = os.path.join(scratch, "seen"), os.path.join(scratch, "seen-checkpoint")
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))
        q = start_seen_symbols_stream(file_stream(spark, landing), out, checkpoint, available_now=True)
        q.awaitTermination()
    stored = [r["symbol"] for r in spark.read.parquet(out).collect()]
    assert len(stored) == len(set(stored))
    assert set(stored) == {r["symbol"] for r in jobs.seen_symbols_stream(spark, small).collect()}
