"""Finds licenses named or quoted in texts, with SQL functions only.

Texts are reduced to words: lower case, one space between words. Signatures are ordered regular expressions over
them, a more specific one before a more general one. Each is tried only on texts that hold its keyword as a
word, and the letters that its form needs. A match is fenced in the text, and later signatures match neither within a fence nor
across one, so of overlapping detections the one of the highest priority stays.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import with_parsed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Label -> names, as words. <2.1> stands for a version in any notation.
NAMES = {
    "agpl-3": ["agpl <3>", "agplv3", "(?:gnu )?affero general public license <3>"],
    "lgpl-2.1": ["lgpl <2.1>", "lgplv2 1", "(?:gnu )?lesser general public license <2.1>"],
    "lgpl-3": ["lgpl <3>", "lgplv3", "(?:gnu )?lesser general public license <3>"],
    "lgpl-2": ["lgpl <2>", "lgplv2", "(?:gnu )?library general public license <2>"],
    "gpl-3": ["gpl <3>", "gplv3", "(?:gnu )?general public license <3>", "gnu gpl <3>"],
    "gpl-2": ["gpl <2>", "gplv2", "(?:gnu )?general public license <2>", "gnu gpl <2>"],
    "gfdl": ["gfdl", "gnu free documentation license"],
    "agpl": ["agpl", "(?:gnu )?affero general public license"],
    "lgpl": ["lgpl", "(?:gnu )?lesser general public license"],
    "gpl": ["gpl", "gnu general public license", "gnu gpl"],
    "apache-2": ["apache(?: software)? license <2>", "apache <2>"],
    "apache-1.1": ["apache(?: software)? license <1.1>"],
    "mpl-2": ["mozilla public license <2>", "mpl <2>"],
    "mpl-1.1": ["mozilla public license <1.1>", "mpl <1.1>"],
    "epl-2": ["eclipse public license <2>", "epl <2>"],
    "epl-1": ["eclipse public license <1>", "epl <1>"],
    "eupl": ["european union public license", "eupl"],
    "cddl": ["common development and distribution license", "cddl"],
    "cecill": ["cecill"],
    "cc-by-nc-sa": ["cc by nc sa", "creative commons attribution non ?commercial share ?alike"],
    "cc-by-nc-nd": ["cc by nc nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"],
    "cc-by-nc": ["cc by nc", "creative commons attribution non ?commercial"],
    "cc-by-sa": ["cc by sa", "creative commons attribution share ?alike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution no ?deriv(?:ative)?s"],
    "cc-by": ["cc by <4>", "cc by <3>", "creative commons attribution"],
    "cc0": ["cc0", "creative commons zero"],
    "odbl": ["open (?:data commons open )?database license", "odbl"],
    "pddl": ["public domain dedication and license", "pddl"],
    "ofl": ["sil open font license", "open font license"],
    "ms-pl": ["microsoft public license"],
    "ms-rl": ["microsoft reciprocal license"],
    "sspl": ["server side public license", "sspl"],
    "busl": ["business source license", "busl"],
    "elastic": ["elastic license"],
    "polyform-nc": ["polyform noncommercial"],
    "openrail": ["openrail(?: m)?", "bigscience (?:open ?)?rail"],
    "unlicense": ["unlicense"],
    "wtfpl": ["wtfpl"],
    "artistic-2": ["artistic license <2>"],
    "upl": ["universal permissive license"],
    "osl": ["open software license"],
    "afl": ["academic free license"],
    "ecl": ["educational community license"],
    "zpl": ["zope public license"],
    "blueoak": ["blue oak model license"],
    "mulan": ["mulan (?:permissive software|psl)"],
    "public-domain": ["dedicated to the public domain", "released into the public domain"],
}
# Names that are also common words or shared by other things: the word "license" has to stand beside them.
SHARED_NAMES = {
    "bsd-2": ["2 clause bsd", "two clause bsd", "bsd 2 clause", "simplified bsd", "freebsd"],
    "bsd-3": ["3 clause bsd", "three clause bsd", "bsd 3 clause", "new bsd", "revised bsd", "modified bsd"],
    "bsd-4": ["4 clause bsd", "four clause bsd", "bsd 4 clause", "original bsd"],
    "0bsd": ["0bsd", "zero clause bsd", "bsd zero clause"],
    "bsd": ["bsd(?: style)?"],
    "mit": ["mit(?: x11| expat)?", "expat"],
    "apache": ["apache(?: software)?"],
    "artistic": ["artistic"], "boost": ["boost(?: software)?"], "isc": ["isc"], "zlib": ["zlib(?: libpng)?"],
    "x11": ["x11"], "ncsa": ["ncsa"], "php": ["php"], "python": ["python(?: software foundation)?", "psf"], "ruby": ["ruby"],
    "postgresql": ["postgresql"], "openssl": ["openssl"], "curl": ["curl"], "unicode": ["unicode"], "w3c": ["w3c"],
    "vim": ["vim"], "tcl": ["tcl"], "json": ["json"], "sleepycat": ["sleepycat"], "beerware": ["beerware"],
}
# Sentences that license texts and notices hold word for word.
SENTENCES = {
    "boost": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy",
    "isc": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "apache-2": "you may not use this file except in compliance with the license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license <2>",
    "lgpl": "redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license",
    "agpl": "redistribute it and or modify it under the terms of the gnu affero general public license",
    "gpl": "redistribute it and or modify it under the terms of the gnu general public license",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "zlib": "altered source versions must be plainly marked as such and must not be misrepresented",
    "artistic": "the intent of this document is to state the conditions under which a package may be copied",
}
#: Ways to name a license, surest first: pattern, letters that every match holds, how sure a detection is.
_LICENSE = r"licen[cs]es?"
_GRANT = rf"(?:{_LICENSE[:-2]}d|released|distributed|available|published|provided|shared) under (?:the )?(?:terms of )?(?:the |an? )?"
FORMS = {
    "tag": (rf"spdx {_LICENSE} identifier %s(?: only| or later)?", "spdx", 1.0),
    "grant": (rf"{_GRANT}%s(?: {_LICENSE})?", " under ", 0.9),
    "field": (rf"{_LICENSE} (?:is |type )?%s", "licen", 0.8),
}


class Signature(NamedTuple):
    """A pattern over words, the word and the letters without which it can't match, and what a match means."""

    label: str
    keyword: str
    letters: str
    pattern: str
    confidence: float


def _expanded(name: str) -> str:
    def version(found: re.Match) -> str:
        major, _, minor = found[1].partition(".")
        return rf"(?:version |v )?v?{major}" + (f" {minor}" if minor else "(?: 0)?")

    return re.sub(r"<([0-9.]+)>", version, re.sub(r"\blicense\b", _LICENSE, name))


def _keyword(name: str) -> str:
    """The longest word that every match holds: not in brackets, not optional, and of one spelling."""
    fixed = re.sub(r"\([^)]*\)\??|<[^>]*>|\w+ \?\w+|\blicense\b", " ", name).split()
    return max(fixed, key=len)


def signatures() -> list[Signature]:
    """All signatures in order of priority: sentences, then every form of every name, then names alone."""
    found = [Signature(label, _keyword(text), "", _expanded(text), 1.0) for label, text in SENTENCES.items()]
    names = [(label, _keyword(name), _expanded(name), alone) for table, alone in ((NAMES, True), (SHARED_NAMES, False))
             for label, listed in table.items() for name in listed]
    for form, letters, confidence in FORMS.values():
        found += [Signature(label, keyword, letters, form % f"(?:{name})", confidence) for label, keyword, name, _ in names]
    return found + [Signature(label, keyword, "" if alone else "licen", name if alone else rf"(?:{name}) {_LICENSE}", 0.6)
                    for label, keyword, name, alone in names]


#: Phrases whose every place is reported, whatever else is found there.
PHRASES = [Signature("mit", "mit", "under", "under the mit license", 0.9),
           Signature("apache-2", "apache", "version", "apache license version 2", 0.9),
           Signature("cc-by-nc", "cc", "", "cc by nc", 0.6)]

# Fences around a match: opened before its number, closed after its last word. Words hold no such characters.
_OPEN, _NAMED, _CLOSE = "\x01", "\x03", "\x02"
# Whole words, and not within a fence. No signature is longer than this.
_WHOLE = r"(?<![^ ])(?:%s)(?![^ ])(?![^\x01\x02]{0,500}\x02)"
_SPANS = "array<struct<start: int, end: int, label: string, confidence: double>>"


def detections(words: Column, listed: Column, rules: list[Signature]) -> Column:
    """Matches of the rules in ``words`` as (start, end, label, confidence), in words, the end exclusive.

    ``listed`` holds the text's words that are keywords.
    """
    by_keyword: dict[str, list[Column]] = {}
    for number, rule in enumerate(rules):
        entry = F.struct(F.lit(number).alias("number"), F.lit(rule.letters).alias("letters"),
                         F.lit(_WHOLE % rule.pattern).alias("pattern"), F.lit(f"{_OPEN}{number}{_NAMED}$0{_CLOSE}").alias("fenced"))
        by_keyword.setdefault(rule.keyword, []).append(entry)
    gated = F.create_map(*[c for keyword, entries in by_keyword.items() for c in (F.lit(keyword), F.array(*entries))])
    tried = F.flatten(F.filter(F.transform(listed, lambda k: F.try_element_at(gated, k)), F.isnotnull))
    tried = F.array_sort(F.filter(tried, lambda rule: words.contains(rule["letters"])))

    def places(fenced: Column, mark: str) -> Column:
        at = F.transform(F.split(fenced, " "), lambda word, i: F.when(word.contains(mark), F.struct(i.alias("at"), word.alias("word"))))
        return F.filter(at, F.isnotnull)

    labels = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.confidence).alias("confidence")) for r in rules])

    def span(opened: Column, closed: Column) -> Column:
        number = F.substring_index(F.substring_index(opened["word"], _NAMED, 1), _OPEN, -1).cast("int")
        rule = F.get(labels, number)
        return F.struct(opened["at"].alias("start"), (closed["at"] + 1).alias("end"), rule["label"].alias("label"),
                        rule["confidence"].alias("confidence"))

    fenced = F.aggregate(tried, words, lambda text, rule: F.regexp_replace(text, rule["pattern"], rule["fenced"]))
    # As the item of a list, the fenced text is computed once for both its uses.
    found = F.transform(F.array(fenced), lambda text: F.when(
        text.contains(_OPEN), F.zip_with(places(text, _OPEN), places(text, _CLOSE), span)))
    return F.coalesce(F.get(found, 0), F.array().cast(_SPANS))


def find_licenses(docs: DataFrame, text: str = "text", phrases: list[Signature] | None = None,
                  rules: list[Signature] | None = None) -> DataFrame:
    """Add ``n_words``, ``phrases`` (every place of the fixed phrases) and ``licenses`` (what the signatures find).

    Both lists hold (start, end, label, confidence) in order of place; ``licenses`` don't overlap each other. Words
    count from 0. Null and empty texts have no words and no licenses. Columns of these names are replaced.
    """
    phrases = PHRASES if phrases is None else phrases
    rules = signatures() if rules is None else rules
    names = [c for c in docs.columns if c not in ("n_words", "phrases", "licenses")]
    lower = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), UPPER, LOWER)
    # Each step is computed once per row, however often later ones use it.
    reduced = with_parsed(docs.select(*names), F.trim(F.regexp_replace(lower, NO_WORD, " ")), "_words")
    words = F.col("_words")
    keywords = F.array(*[F.lit(k) for k in sorted({rule.keyword for rule in [*phrases, *rules]})])
    listed = with_parsed(reduced, F.array_intersect(F.split(words, " "), keywords), "_keywords")
    n_words = F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)
    found = F.struct(n_words.cast("long").alias("n_words"), detections(words, F.col("_keywords"), phrases).alias("phrases"),
                     detections(words, F.col("_keywords"), rules).alias("licenses"))
    return with_parsed(listed, found, "_found").select(*names, "_found.*")
