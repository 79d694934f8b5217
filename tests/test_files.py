import os

from tidemark.operators import markets, warehouse
from tidemark.sources.files import coin_catalog_csv, merged_posts_csv, pair_list_text


def test_flat_files_scan_in_file_order(spark, scratch):
    # Files below are made up for this test.
    catalog = os.path.join(scratch, "coin.csv")
    with open(catalog, "w") as f:
        f.write("coinID,name,symbol,market_cap,circulating_supply\n")
        for i in range(30):
            f.write(f"{100 + i},Coin {i},S{i % 7},{i}.505,\n")
    rows = coin_catalog_csv(spark, catalog).orderBy("position").collect()
    assert [r["coinID"] for r in rows] == list(range(100, 130))
    assert [r["position"] for r in rows] == list(range(1, 31))
    pairs = os.path.join(scratch, "valid_pairs.txt")
    with open(pairs, "w") as f:
        f.write("S1USDT\r\n  USDTS2\t\n\nS1USDT\n")
    assert sorted(r["pair"] for r in markets.valid_pairs(pair_list_text(spark, pairs)).collect()) == ["S1USDT", "USDTS2"]
    export = os.path.join(scratch, "merged.csv")
    with open(export, "w") as f:
        f.write("platform_name,domain,title,url,content,timestamp,name,symbol,market_cap,circulating_supply\n")
        f.write('NULL,a.example,"Title, with comma",u1,"line one\nline two",2026-01-01 10:00:00,Coin,AAA,1.5,\n')
        f.write("P,b.example,T2,u2,,2026-01-02 10:00:00,Coin,BBB,,2\n")
    typed = warehouse.typed_export_rows(merged_posts_csv(spark, export)).orderBy("position").collect()
    assert [r["url"] for r in typed] == ["u1", "u2"]
    assert typed[0]["platform_name"] == "NULL" and typed[0]["content"] == "line one\nline two"
    assert typed[1]["content"] is None and typed[1]["market_cap"] is None and not any(r["_bad"] for r in typed)
