"""Command line: run a job into Parquet, run a stream into the warehouse, or load the export backfill.

    python -m tidemark list
    python -m tidemark run <job> <landed root> <output folder>
    python -m tidemark publish {price,post,user} <landed root> <message folder>
    python -m tidemark stream {price,post,user} <message folder> <warehouse root> [--listings <file>] [--once]
    python -m tidemark backfill <landed root> <warehouse root>

Stream checkpoints live under ``spark.checkpoint.dir`` (a shared folder on a
cluster), one folder per stream name.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from tidemark.plans import jobs
from tidemark.session import build_session, checkpoint_root


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("output")
    publish = sub.add_parser("publish")
    publish.add_argument("topic", choices=["price", "post", "user"])
    publish.add_argument("root")
    publish.add_argument("folder")
    stream = sub.add_parser("stream")
    stream.add_argument("topic", choices=["price", "post", "user"])
    stream.add_argument("source")
    stream.add_argument("warehouse")
    stream.add_argument("--listings")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    backfill = sub.add_parser("backfill")
    backfill.add_argument("root")
    backfill.add_argument("warehouse")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = build_session()
    if args.command == "run":
        _jobs()[args.job](spark, args.root).write.mode("overwrite").parquet(args.output)
        return 0

    if args.command == "publish":
        from tidemark.streaming.sinks import publish_to_files

        publish_to_files(_jobs()[f"{args.topic}_message_encode"](spark, args.root), args.folder, args.topic)
        return 0

    from tidemark.streaming.store import Warehouse

    wh = Warehouse(spark, args.warehouse)
    if args.command == "backfill":
        from tidemark.plans.inputs import Inputs
        from tidemark.streaming.loaders import load_export_backfill

        ok = load_export_backfill(wh, Inputs(spark, args.root).export_rows())
        print("export backfill loaded" if ok else "export backfill rejected: a row failed validation")
        return 0 if ok else 1

    from tidemark.sources.topics import file_stream
    from tidemark.streaming import jobs as streams

    source = file_stream(spark, args.source)
    checkpoint = os.path.join(checkpoint_root(spark), f"{args.topic}_stream")
    if args.topic == "price":
        # Read anew for every batch, so that responses that land meanwhile are found.
        listings = (lambda: spark.read.parquet(args.listings)) if args.listings else None
        query = streams.start_price_stream(source, wh, checkpoint, listing_responses=listings, available_now=args.once)
    elif args.topic == "post":
        query = streams.start_post_stream(source, wh, checkpoint, available_now=args.once)
    else:
        query = streams.start_user_stream(source, wh, checkpoint, available_now=args.once)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
