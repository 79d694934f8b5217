"""Quality rules whose cutoffs come from labelled holdouts with a guaranteed risk.

A rule rejects texts on which a measure exceeds a cutoff. For every stratum and rule, the
cutoffs are tried from lenient to strict on the texts labelled good. A cutoff is accepted
while the exact binomial test shows that it rejects less than the allowed share of good
texts; the first failure ends the search, so trying many cutoffs needs no correction, and
the error budget is divided over all strata and rules (Bonferroni). The allowed share is
divided over the rules too, so all rules together stay within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import WordHashes, runs
from tidemark.llm.storage import bounded_batches

_BLANKS = " \t\n\r\x0b\x0c"
_SYMBOLS = "#*$%&|<>"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Rule name -> (measure, cutoffs from lenient to strict).
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05)),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2)),
    "long_words": ("word_chars / greatest(n_words, 1)", (40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0)),
}


def measure_text(text: str | None, hashes: WordHashes) -> tuple[int, ...]:
    """The values of ``measure_quality`` for one text."""
    text = text or ""
    words = text.encode().split()
    lines = text.split("\n")
    seen: set[str] = set()
    filled = repeated = 0
    for line in lines:
        if line.strip(_BLANKS):
            filled += 1
            repeated += line in seen
            seen.add(line)
    windows = runs(hashes.array(words), 5)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    n_repeat = 0
    if len(twice):
        starts = np.flatnonzero(np.isin(windows, twice))
        edges = np.zeros(len(words) + 1, np.int64)
        edges[starts] += 1
        edges[starts + 5] -= 1
        n_repeat = int((np.cumsum(edges) > 0).sum())
    return (len(words), len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, _SYMBOLS)), filled, repeated,
            n_repeat)


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace a text by its measures; a null or empty text has zeros.

    n_words and word_chars: words between blanks and their characters. n_symbols: characters of
    ``#*$%&|<>``. n_lines: lines with a word; n_dup_lines: those equal to an earlier one.
    n_repeat_words: words in runs of five words that occur twice or more, the first included.
    Other columns stay; those named like a measure are replaced.
    """
    bounded_batches(docs.sparkSession)

    @F.pandas_udf("struct<" + ", ".join(f"{name}: long" for name in _MEASURES) + ">")
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            found = np.array([measure_text(text, hashes) for text in texts], np.int64)
            yield pd.DataFrame(found.reshape(-1, len(_MEASURES)), columns=list(_MEASURES))

    names = [c for c in docs.columns if c != text and c not in _MEASURES]
    return docs.select(*names, measures(F.col(text).cast("string")).alias("_measures")).select(*names, "_measures.*")


def chance_of_at_most(k: int, n: int, share: float) -> float:
    """Chance of at most ``k`` hits in ``n`` independent trials that hit with ``share``."""
    logs = [lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(share) + (n - i) * log1p(-share)
            for i in range(k + 1)]
    top = max(logs)
    return min(1.0, exp(top) * sum(exp(value - top) for value in logs))


def accepted_cutoffs(rejected: list[int], n: int, share: float, error: float) -> int:
    """How many cutoffs, lenient to strict, reject provably less than ``share`` of good texts.

    ``rejected`` holds each cutoff's rejections among ``n`` good texts. A true share of ``share``
    or more would give so few rejections with a chance of at most ``error``.
    """
    for place, count in enumerate(rejected):
        if n == 0 or count >= share * n or chance_of_at_most(count, n, share) > error:
            return place
    return len(rejected)


def fit_cutoffs(measured: DataFrame, good: Column | str, stratum: str, share: float = 0.02, error: float = 0.05,
                rules: dict = RULES) -> DataFrame:
    """One row per stratum with labelled good texts: the stratum and one cutoff per rule.

    A cutoff is null where the good texts are too few to prove any. A null stratum is one of its own.
    """
    counted = measured.where(good).groupBy(F.col(stratum).alias("stratum")).agg(
        F.count("*").alias("n"),
        *[F.array(*[F.count_if(F.expr(measure) > cut) for cut in cuts]).alias(name)
          for name, (measure, cuts) in rules.items()])
    budget = error / max(1, counted.count() * len(rules))
    names = list(rules)

    @F.pandas_udf("array<double>")
    def choose(n: pd.Series, rejected: pd.DataFrame) -> pd.Series:
        chosen = []
        for total, counts in zip(n, rejected.itertuples(index=False)):
            passed = [accepted_cutoffs(list(c), total, share / len(names), budget) for c in counts]
            chosen.append([rules[name][1][p - 1] if p else None for name, p in zip(names, passed)])
        return pd.Series(chosen)

    cutoffs = counted.select("stratum", choose("n", F.struct(*names)).alias("chosen"))
    return cutoffs.select("stratum", *[F.col("chosen")[i].alias(name) for i, name in enumerate(names)])


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str, rules: dict = RULES) -> DataFrame:
    """Add ``failed_rules``, the names of the rules whose cutoff a text exceeds; strata without cutoffs fail none."""
    renamed = cutoffs.select(F.col("stratum").alias("_stratum"), *[F.col(name).alias(f"_{name}") for name in rules])
    joined = measured.join(renamed, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    failed = F.array_compact(F.array(*[F.when(F.expr(measure) > F.col(f"_{name}"), F.lit(name))
                                       for name, (measure, _) in rules.items()]))
    return joined.withColumn("failed_rules", failed).drop("_stratum", *[f"_{name}" for name in rules])
