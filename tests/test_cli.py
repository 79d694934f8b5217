import os

import pyarrow.parquet as pq

from tidemark.__main__ import main


def test_list_and_run(spark, small, scratch, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "price_stream_load:" in listed and "posts_with_price_at_time:" in listed
    out = os.path.join(scratch, "summary")
    assert main(["run", "coin_candle_summary", small, out]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["symbol", "n_candles", "max_price"]
    from tidemark.plans import jobs

    assert table.num_rows == jobs.coin_candle_summary(spark, small).count()


def test_backfill_rejects_a_bad_export(spark, scratch):
    # A made-up export with a corrupted time cell.
    root = os.path.join(scratch, "landed")
    os.makedirs(root)
    rows = spark.createDataFrame(
        [("P", "a.example", "t", "u1", "c", "not a time", "Coin", "AAA", "1", "2")],
        "platform_name string, domain string, title string, url string, content string, timestamp string, "
        "name string, symbol string, market_cap string, circulating_supply string")
    rows.coalesce(1).write.parquet(os.path.join(root, "merged_posts.parquet"))
    assert main(["backfill", root, os.path.join(scratch, "warehouse")]) == 1
