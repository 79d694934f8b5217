from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing


def documents(spark, sizes):
    rows = [(f"s{s}" if s else None, s * 100_000 + i, "x" * (40 + i % 400)) for s, n in enumerate(sizes) for i in range(n)]
    return spark.createDataFrame(rows, "source string, doc_id long, text string")


def test_small_sources_repeat_up_to_the_limit(spark):
    docs = documents(spark, [3000, 1000, 300])
    plan = mixing.source_epochs(docs, max_repeats=2.0, block_tokens=5_000)
    rows = mixing.mix_sources(docs, plan).withColumn("tokens", F.expr(mixing.TOKENS)).collect()
    times = Counter(r.doc_id for r in rows)
    assert set(times) == {r.doc_id for r in docs.collect()} and max(times.values()) == 2
    tokens, weights = defaultdict(int), {r.source: r.weight for r in plan.collect()}
    for row in rows:
        tokens[row.source] += row.tokens
    for source, weight in weights.items():
        assert tokens[source] / sum(tokens.values()) == pytest.approx(weight, abs=0.003)
    # The weights hold in the first half of the order too.
    half = Counter()
    for row in rows:
        half[row.source] += row.tokens * (row.position < 0.5)
    assert all(half[s] / sum(half.values()) == pytest.approx(w, abs=0.03) for s, w in weights.items())


def test_exponent_meets_the_target(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10), ("d", 0)], "source string, tokens long")
    exponent, _ = mixing.fit_exponent(sources, entropy=0.8)
    powers = [t ** exponent for t in (900, 90, 10)]
    assert -sum(p / sum(powers) * log(p / sum(powers)) for p in powers) == pytest.approx(0.8, abs=1e-4)
    exponent, budget = mixing.fit_exponent(sources, max_repeats=3.0)
    assert 90 ** (1 - exponent) == pytest.approx(3.0, abs=1e-4)
    assert budget == pytest.approx(sum(p ** exponent for p in (0.9, 0.09, 0.01)) * 0.9 ** (1 - exponent) * 1000)
    exponent, _ = mixing.fit_exponent(sources, max_repeats=4.0, budget_tokens=2000)
    powers = [t ** exponent for t in (900, 90, 10)]
    assert powers[2] / sum(powers) * 2000 / 10 == pytest.approx(4.0, abs=1e-3)


def test_one_source_is_used_once(spark):
    docs = documents(spark, [50])
    rows = mixing.mix_sources(docs, mixing.source_epochs(docs, max_repeats=2.0)).collect()
    assert len(rows) == 50 and {r.epoch for r in rows} == {0}


def test_odd_rows_and_empty_table(spark, odd_documents):
    rows = mixing.mix_sources(odd_documents, mixing.source_epochs(odd_documents, max_repeats=2.0)).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in odd_documents.collect()}
    empty = odd_documents.limit(0)
    assert mixing.mix_sources(empty, mixing.source_epochs(empty, max_repeats=2.0)).count() == 0
