import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from text_samples import ODD_TEXTS, sentences

from tidemark.llm import quality
from tidemark.llm.hashing import WordHashes


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_equal_brute_force():
    for text in ODD_TEXTS + [f"{t}\n{t} #|\n{t}" for t in sentences(9, 30, 20)]:
        assert quality.measure_text(text, WordHashes()) == brute_force(text)


def test_binomial_bound():
    assert quality.chance_of_at_most(0, 100, 0.02) == pytest.approx(0.98 ** 100)
    assert quality.chance_of_at_most(1, 3, 0.5) == pytest.approx(0.5)
    assert quality.accepted_cutoffs([0, 0, 3, 90], 1000, 0.02, 0.01) == 3
    assert quality.accepted_cutoffs([0], 10, 0.02, 0.01) == 0 and quality.accepted_cutoffs([0], 0, 0.02, 0.01) == 0


def test_cutoffs_reject_junk_and_keep_good_texts(spark):
    rows = [(i, "good words here " * 5 + str(i), "en" if i % 2 else None, 1) for i in range(4000)]
    rows += [(i, "b%d## w$$$ o*** " * 5, "en", 0) for i in range(4000, 4050)] + [(5000, "b### w$$$ o*** " * 5, "rare", 1)]
    measured = quality.measure_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, good int"))
    cutoffs = quality.fit_cutoffs(measured, F.col("good") > 0, "lang")
    failed = {r.doc_id: r.failed_rules for r in quality.apply_cutoffs(measured, cutoffs, "lang").collect()}
    assert len(failed) == len(rows) and not any(failed[i] for i in range(4000)) and failed[5000] == []
    assert all("symbols" in failed[i] for i in range(4000, 4050))


def test_odd_rows_and_empty_tables(spark, odd_documents):
    measured = quality.measure_quality(odd_documents)
    for good in (F.lit(True), F.lit(False)):
        judged = quality.apply_cutoffs(measured, quality.fit_cutoffs(measured, good, "lang"), "lang")
        assert judged.count() == odd_documents.count()
    assert quality.measure_quality(odd_documents.limit(0)).count() == 0
