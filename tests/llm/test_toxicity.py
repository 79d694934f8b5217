import random

import numpy as np
from text_samples import sentences

from tidemark.llm import toxicity

#: Mild and strong words of an invented language.
MILD, STRONG = ["zblah", "zmeh"], ["zgrok", "zvrax"]


def labelled(seed, n):
    """Texts with grade 0, 1 or 2."""
    pick, rows = random.Random(seed), []
    for i, text in enumerate(sentences(seed, n, 80)):
        grade = pick.choice([0, 0, 0, 1, 2])
        words = text.split() + [pick.choice((MILD, STRONG)[grade - 1]) for _ in range(3) if grade]
        pick.shuffle(words)
        rows.append((seed * 10_000 + i, " ".join(words), grade))
    return rows


def test_held_out_grades():
    hashes = toxicity.WordHashes()
    train, test = labelled(1, 800), labelled(2, 400)
    model = toxicity.fit_severity([toxicity.word_features(t, hashes) for _, t, _ in train], np.array([g for *_, g in train]))
    assert np.all(np.diff(model.thresholds) > 0)
    scores = np.array([v @ model.weights[f] for f, v in (toxicity.word_features(t, hashes) for _, t, _ in test)])
    grades = np.array([g for *_, g in test])
    assert np.mean(np.round(model.above(scores).sum(axis=1)) == grades) > 0.9


def test_training_and_scoring_tables(spark):
    rows = labelled(3, 2800)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(d, int(g > 0)) for d, _, g in rows[:2400]] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score_severity(docs, toxicity.train_on_labels(docs, labels)).collect()}
    held_out = rows[2400:]
    assert np.mean([scored[d].toxic == (g > 0) for d, _, g in held_out]) > 0.95


def test_odd_rows_and_missing_labels(spark, odd_documents):
    labels = spark.createDataFrame([(3, 1), (4, 0)], "doc_id long, toxic int")
    for some in (labels, labels.where("toxic = 0"), labels.limit(0)):
        model = toxicity.train_on_labels(odd_documents, some)
        rows = toxicity.score_severity(odd_documents, model).collect()
        assert len(rows) == odd_documents.count()
        assert all(not r.toxic and r.severity == 0 for r in rows if not (r.text or "").strip())
    assert toxicity.score_severity(odd_documents.limit(0), model).count() == 0


def test_only_words_that_depend_on_the_label_count():
    # Made-up rows: the first word marks toxic ones, the second is everywhere, the others are each row's own.
    hashes = toxicity.WordHashes()
    toxic = np.arange(60) % 3 == 0
    rows = [toxicity.word_features(f"{'scum' if bad else 'nice'} the {'abcdefghijklmnopqrstuvwxyz'[i % 26]}{'x' * (i // 26 + 1)}", hashes)
            for i, bad in enumerate(toxic)]
    kept = set(np.flatnonzero(toxicity.telling_words(rows, toxic)).tolist())
    assert kept == set(toxicity.word_features("scum nice", hashes)[0].tolist())
    assert not toxicity.telling_words(rows, np.ones(60, bool)).any() and not toxicity.telling_words([], np.zeros(0, bool)).any()


def test_no_text_is_toxic_if_no_word_tells(spark):
    # Made-up texts with labels that have nothing to do with them, most of them toxic.
    docs = spark.createDataFrame(list(enumerate(sentences(6, 60))), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id long, toxic int")
    scored = toxicity.score_severity(docs, toxicity.train_on_labels(docs, labels)).collect()
    assert len(scored) == 60 and not any(r.toxic for r in scored)
