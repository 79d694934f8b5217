from hashlib import sha256

import numpy as np
import pytest
from text_samples import edited, sentences

from tidemark.llm import repeats


def brute_force(docs):
    """(n_removed, sha256 of what is left) per id, with a table of all 100-byte strings."""
    seen, found = set(), {}
    for doc_id, text in sorted(docs):
        text = (text or "").encode()
        gone = np.zeros(len(text), bool)
        for start in range(len(text) - 99):
            string = text[start:start + 100]
            if string in seen:
                gone[start:start + 100] = True
            seen.add(string)
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        found[doc_id] = (len(text), int(gone.sum()), sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("split_blocks", [20_000, 2])
def test_equals_brute_force(spark, monkeypatch, split_blocks):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 20_000)
    texts = sentences(8, 60, 150)
    line = " ".join(f"übliche{i}" for i in range(12))
    texts += [edited(t, i, 2) for i, t in enumerate(texts)] + texts[:20] + [f"{t}\n{line}\n{t[:130]}" for t in texts[:40]]
    texts += ["a" * 350, "ab" * 120, "a" * 99, "a" * 100, "a" * 101, "\x00" * 220, None, "", texts[3] * 3]
    docs = [(i * 7 % 1009, text) for i, text in enumerate(texts)]
    found = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(7),
                                   split_blocks=split_blocks).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == brute_force(docs)


def test_odd_rows(spark, odd_documents):
    rows = repeats.remove_repeats(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    removed = {r.doc_id: r.n_removed for r in rows}
    assert removed[8] == 80_000 - 4 and removed[None] == 0 and removed[4] == 0
    copies = spark.createDataFrame([(1, "x" + "abc" * 50)] * 3, "doc_id long, text string")
    assert {(r.n_removed, len(r.kept)) for r in repeats.remove_repeats(copies).collect()} == {(147, 4)}


@pytest.mark.parametrize("split_blocks", [20_000, 2])
def test_repeated_rows_keep_the_first_copy(spark, split_blocks):
    passage, other = (" ".join(f"{word}{i}" for i in range(40)) for word in ("first", "second"))
    docs = [(1, f"one {passage} end"), (2, f"two {passage} {other}"), (3, f"three {other} {passage}")]
    rows = spark.createDataFrame(docs[:1] * 3 + docs[1:] * 2, "doc_id long, text string").coalesce(1)
    found = repeats.remove_repeats(rows, split_blocks=split_blocks).collect()
    expected = brute_force(docs)
    assert len(found) == 7 and expected[1][1] == 0 < expected[2][1]
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == {(i, *row) for i, row in expected.items()}


def test_empty_table(spark, odd_documents):
    assert repeats.remove_repeats(odd_documents.limit(0)).count() == 0
