import re

import numpy as np
import pyarrow as pa

from text_samples import sentences

from tidemark.llm import decontaminate, hashing


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    """(words, hit words, items found) by comparing every window with every position."""
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        passage = words(item_text)
        size = min(10, len(passage))
        for w in range(len(passage) - size + 1) if size else ():
            for i in range(len(doc) - size + 1):
                if doc[i:i + size] == passage[w:w + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_hits_equal_brute_force(spark):
    items = list(enumerate(sentences(6, 12, 40))) + [(100, "two words"), (101, None), (102, "!!"), (103, "Só Três Únicas")]
    pieces = [(text or "").split() for _, text in items]
    texts = sentences(7, 80, 80)
    for i in range(0, 80, 2):
        passage = pieces[i % len(pieces)]
        texts[i] += " " + ", ".join(passage[i % 3:i % 3 + 8 + i % 7]).upper() + " " + texts[i + 1]
    docs = spark.createDataFrame(list(enumerate(texts + [None, ""])), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: brute_force(text, items) for i, text in enumerate(texts + [None, ""])}
    assert sum(e[1] > 0 for e in expected.values()) > 20
    for block_words in (1_000_000, 60):
        rows = decontaminate.find_benchmark_passages(docs, benchmark, block_words=block_words).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected


def test_winnowing_keeps_one_hash_in_every_stretch():
    grams = np.random.default_rng(1).integers(0, 9, 500).astype(np.uint64)
    kept = decontaminate.winnow(grams, 6)
    assert np.diff(np.r_[-1, kept, 500]).max() <= 6


def test_smallest_hashes_are_those_of_winnowing():
    grams = np.random.default_rng(2).integers(0, 50, 500).astype(np.uint64)
    for count in (0, 5, 6, 500):
        part = grams[:count]
        assert set(decontaminate.smallest(part, 6)) == set(part[decontaminate.winnow(part, 6)])


def test_texts_searched_together_stay_apart(monkeypatch):
    passage = "one two three four five six seven eight nine ten".split()
    block = decontaminate.BenchmarkBlock([("a", " ".join(passage)), ("b", "short item"), (None, "unnamed")])
    texts = [" ".join(passage[:6]), " ".join(passage[6:]), None, "short", "item", "", "a short item", "unnamed", " ".join(passage), "short item x"]
    expected = [(6, [], set()), (4, [], set()), (0, [], set()), (1, [], set()), (1, [], set()), (0, [], set()), (3, [(1, 3)], {"b"}),
                (1, [(0, 1)], set()), (10, [(0, 10)], {"a"}), (3, [(0, 2)], {"b"})]
    for words in (1, 8, 10_000):
        monkeypatch.setattr(decontaminate, "SEARCHED_WORDS", words)
        assert list(block.search(texts)) == expected


def test_only_words_of_the_benchmark_are_hashed(spark, monkeypatch):
    hashed = []
    monkeypatch.setattr(hashing, "blake2b", lambda word, digest_size, f=hashing.blake2b: hashed.append(word) or f(word, digest_size=digest_size))
    scan = decontaminate._clean_rows(spark.sparkContext.broadcast(decontaminate.BenchmarkBlock([("a", "short item")])), 0)
    kept = list(scan([pa.record_batch([pa.array(["a short item", "words that no item has"])], names=["text"])]))
    assert kept[0].column(0).to_pylist() == ["words that no item has"] and sorted(hashed) == [b"item", b"short"]


def test_odd_rows_and_empty_tables(spark, odd_documents):
    benchmark = spark.createDataFrame([(1, "one two three four"), (None, "a row without an id"), (1, "one")],
                                      "item_id long, text string")
    for block_words in (1_000_000, 1):
        rows = decontaminate.find_benchmark_passages(odd_documents, benchmark, block_words=block_words).collect()
        assert len(rows) == odd_documents.count()
        found = {r.doc_id: (r.n_hit, r["items"]) for r in rows}
        assert found[0] == (0, []) and found[4] == (4, ["1"]) and found[None] == (5, [])
    assert decontaminate.find_benchmark_passages(odd_documents.limit(0), benchmark).count() == 0
    rows = decontaminate.find_benchmark_passages(odd_documents, benchmark.limit(0)).collect()
    assert len(rows) == odd_documents.count() and not any(r.n_hit for r in rows)
