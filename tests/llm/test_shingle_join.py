import re
from collections import defaultdict

from text_samples import edited, sentences

from tidemark.llm import shingle_join
from tidemark.llm.components import connected_components


def brute_force(docs):
    """(n_shingles, component) per id, comparing every pair of texts."""
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    component = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and 100 * len(x & y) >= 80 * len(x | y) and component[a] != component[b]:
                    low, high = sorted((component[a], component[b]))
                    component = {d: low if c == high else c for d, c in component.items()}
                    changed = True
    return {d: (len(sets[d]), component[d]) for d in sets}


def test_components_equal_all_pairs(spark):
    texts = sentences(1, 60, 120)
    near = [edited(text, i, 1 + i % 4) for i, text in enumerate(texts * 3)]
    # A chain: each text differs from the one before by one more word.
    chain = [texts[0] + " start of a chain of texts " * 3]
    for i in range(12):
        chain.append(edited(chain[-1], 100 + i, 1))
    docs = list(enumerate(texts + near + texts[:20] + chain + [None, "", " ", "a b", "A B", "a b c", "a b c d e", "a b c d e f"]))
    found = shingle_join.near_duplicate_components(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(docs)


def test_one_passage_in_many_texts_links_none_of_them(spark):
    passage = " ".join(f"licence{i}" for i in range(30))
    docs = [(i, f"{text} {passage}") for i, text in enumerate(sentences(2, 300, 200)) if len(text.split()) > 60]
    found = shingle_join.near_duplicate_components(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found)


def test_pairs_left_apart_by_the_pivots_are_compared(spark):
    base = " ".join(f"w{i}" for i in range(100))
    docs = [(i, edited(edited(base, i % 9, 3), i, i % 3)) for i in range(60)]
    found = shingle_join.near_duplicate_components(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(docs)


def test_odd_rows(spark, odd_documents):
    rows = shingle_join.near_duplicate_components(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert found[0] == (0, 0) and found[1] == (0, 1) and found[2] == (0, 2)
    assert found[5] == (1, 4) and found[None][1] is None


def test_empty_table(spark, odd_documents):
    assert shingle_join.near_duplicate_components(odd_documents.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (7, 7)]
    found = defaultdict(set)
    for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        found[row.component].add(row.node)
    assert found == {0: set(range(51)), 100: set(range(100, 130)), 200: {200, 201}}
