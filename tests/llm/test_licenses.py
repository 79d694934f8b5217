import re

from text_samples import ODD_TEXTS
from tidemark.llm import jobs, licenses

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
TEXTS = [*ODD_TEXTS, "Licensed under the Apache License, Version 2.0.", "CC BY-NC CC-BY-NC 4.0, under the MIT license",
         "under the mitlicense under the MIT licenses", "été: Under_the MIT-License\x00 apache license version 20",
         "Released under the MIT License.\n" * 3000, "cc by nc"]


def brute_force(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_equal_brute_force(spark, scratch):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in jobs.license_scan(spark, scratch).collect()}
    for doc_id, text in rows:
        row = found[doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == brute_force(text), text
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_the_more_specific_license_stays(spark):
    expected = {
        "SPDX-License-Identifier: LGPL-2.1-or-later": [(0, 8, "lgpl-2.1")],
        "under the terms of the GNU Lesser General Public License v3 or GPLv2": [(5, 11, "lgpl-3"), (12, 13, "gpl-2")],
        "Creative Commons Attribution-ShareAlike": [(0, 4, "cc-by-sa")],
        "License: BSD 3-Clause": [(0, 4, "bsd-3")],
        "redistribute it and/or modify it under the terms of the GNU General Public License": [(0, 15, "gpl")],
        "die Schule mit Python und Ruby, by the boost of apache": [],
        "This is free and unencumbered software released into the public domain.": [(0, 11, "unlicense")],
        "see the Unlicense": [(2, 3, "unlicense")],
    }
    found = licenses.find_licenses(spark.createDataFrame([(text,) for text in expected], "text string"))
    assert {r.text: [(d.start, d.end, d.label) for d in r.licenses] for r in found.collect()} == expected


def test_every_signature_can_be_tried():
    rules = licenses.signatures()
    assert len(rules) > 300
    for rule in rules:
        assert re.search(rf"\b{rule.keyword}\b", rule.pattern), rule
        re.compile(rule.pattern)


def test_odd_rows_and_empty_table(spark, odd_documents):
    clashing = odd_documents.withColumnRenamed("kind", "licenses").withColumnRenamed("n_tokens", "n_words")
    assert licenses.find_licenses(clashing).count() == odd_documents.count()
    assert licenses.find_licenses(clashing.limit(0)).collect() == []
