from tidemark.llm.filters import possibly_listed


def test_keeps_all_listed_rows_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("id", "'x' AS text")
    listed = spark.range(0, 20_000, 40).withColumnRenamed("id", "node")
    kept = {r.id for r in possibly_listed(rows, "id", listed).collect()}
    assert kept >= set(range(0, 20_000, 40)) and len(kept) < 520
    crowded = {r.id for r in possibly_listed(rows, "id", listed, bits=1024).collect()}
    assert set(range(0, 20_000, 40)) <= crowded and 500 < len(crowded) < 12_000


def test_empty_sides(spark):
    rows = spark.range(5)
    assert possibly_listed(rows, "id", rows.limit(0)).collect() == []
    assert possibly_listed(rows.limit(0), "id", rows).collect() == []
