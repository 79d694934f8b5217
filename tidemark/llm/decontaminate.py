"""Finds benchmark passages in training documents by winnowed fingerprints.

Texts are sequences of words: runs of ASCII letters and digits and of all characters
beyond ASCII, A-Z lower-cased. Both sides keep the smallest hash of 5 words in every
stretch of 10 words, so any 10 words they share hold a common fingerprint. Each hit is
then extended: the 10-word windows around it are looked up among the benchmark's. An
item of fewer than 10 words is a single window and is looked up by its whole sequence.
Words of documents that no item has can't lie in a window and are never hashed.

The benchmark is read in blocks of a bounded number of words, each broadcast in turn, so
a large benchmark costs more passes and not more memory; the documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import WordHashes, runs
from tidemark.llm.storage import bounded_batches, stored

WINDOW = 10
GRAM = 5
BLOCK_WORDS = 500_000
#: Short texts are searched together until they have this many words.
SEARCHED_WORDS = 10_000

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_WORD_BYTES = bytes(c if c >= 0x80 or c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def winnow(grams: np.ndarray, stretch: int) -> np.ndarray:
    """Positions of the smallest (leftmost if tied) hash in every ``stretch`` consecutive hashes."""
    if len(grams) < stretch:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, stretch)
    chosen = views.argmin(axis=1) + np.arange(len(views))
    return chosen[np.r_[True, chosen[1:] != chosen[:-1]]]


def smallest(grams: np.ndarray, stretch: int) -> np.ndarray:
    """The smallest hash in every ``stretch`` consecutive hashes."""
    count = max(0, len(grams) - stretch + 1)
    lowest = grams[:count]
    for offset in range(1, stretch):
        lowest = np.minimum(lowest, grams[offset:offset + count])
    return lowest


class BenchmarkBlock:
    """Words, fingerprints and windows of some benchmark items, with the items each window occurs in."""

    def __init__(self, items: Iterable[tuple[str, str | None]]):
        hashes = WordHashes()
        owners: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        prints = [np.empty(0, np.uint64)]
        self.words: dict[bytes, int] = {}
        for item, text in items:
            item_words = words_of(text)
            words = hashes.array(item_words)
            self.words.update(zip(item_words, words.tolist()))
            size = min(len(words), WINDOW)
            if size == 0:
                continue
            for window in runs(words, size).tolist():
                owners[size][window].update([] if item is None else [item])
            if size == WINDOW:
                grams = runs(words, GRAM)
                prints.append(grams[winnow(grams, WINDOW - GRAM + 1)])
        self.prints = np.unique(np.concatenate(prints))
        self.windows = {size: np.array(sorted(found), np.uint64) for size, found in owners.items()}
        self.items = {size: [sorted(found[w]) for w in sorted(found)] for size, found in owners.items()}

    def search(self, texts: Iterable[str | None]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text: its number of words, the spans of those in an occurrence of a window, and the items of those windows."""
        held, n_words = [], 0
        for text in texts:
            held.append(self._hashes(text))
            n_words += len(held[-1])
            if n_words >= SEARCHED_WORDS:
                yield from self._found(held)
                held, n_words = [], 0
        if held:
            yield from self._found(held)

    def _hashes(self, text: str | None) -> np.ndarray:
        """The hash of each word, or 0 if no item has it; one more 0 at the end, so that nothing is found across two texts."""
        words = words_of(text)
        words.append(b"")
        return np.fromiter(map(self.words.get, words, repeat(0)), np.uint64, len(words))

    def _found(self, held: list[np.ndarray]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        words = np.concatenate(held)
        counts = [len(hashes) - 1 for hashes in held]
        begins = np.cumsum([0] + [len(hashes) for hashes in held[:-1]])
        edges = np.zeros(len(words) + 1, np.int64)
        spans: list[list[tuple[int, int]]] = [[] for _ in counts]
        items: list[set[str]] = [set() for _ in counts]
        for size, known in self.windows.items():
            starts = self._candidates(words) if size == WINDOW else np.arange(max(0, len(words) - size + 1))
            if len(starts) == 0:
                continue
            found = runs(words, size)[starts]
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hit = known[at] == found
            np.add.at(edges, starts[hit], 1)
            np.add.at(edges, starts[hit] + size, -1)
            texts = np.searchsorted(begins, starts[hit], "right") - 1
            for text, window in set(zip(texts.tolist(), at[hit].tolist())):
                items[text].update(self.items[size][window])
        turns = np.flatnonzero(np.diff(np.r_[False, np.cumsum(edges[:-1]) > 0, False])).reshape(-1, 2)
        texts = np.searchsorted(begins, turns[:, 0], "right") - 1
        for text, (first, past) in zip(texts.tolist(), (turns - begins[texts, None]).tolist()):
            spans[text].append((first, past))
        return zip(counts, spans, items)

    def _candidates(self, words: np.ndarray) -> np.ndarray:
        """Starts of the windows whose fingerprint the benchmark has."""
        lowest = smallest(runs(words, GRAM), WINDOW - GRAM + 1)
        if len(lowest) == 0 or len(self.prints) == 0:
            return np.empty(0, np.int64)
        # Neighbouring windows mostly share their fingerprint: look each up once.
        changes = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
        at = np.minimum(np.searchsorted(self.prints, lowest[changes]), len(self.prints) - 1)
        shared = self.prints[at] == lowest[changes]
        return np.flatnonzero(np.repeat(shared, np.diff(np.r_[changes, len(lowest)])))


def benchmark_blocks(benchmark: DataFrame, item_column: str, text_column: str, block_words: int) -> Iterator[list]:
    """The benchmark's rows on the driver, at most about ``block_words`` words (or one item) at a time."""
    rows, held = [], 0
    for row in benchmark.select(F.col(item_column).cast("string"), F.col(text_column).cast("string")).toLocalIterator():
        rows.append((row[0], row[1]))
        held += len(words_of(row[1])) + 1
        if held >= block_words:
            yield rows
            rows, held = [], 0
    yield rows


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_column: str = "doc_id",
                            text_column: str = "text", item_column: str = "item_id",
                            item_text_column: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, spans (hit words, ``past`` exclusive) and items (ids as sorted strings).

    Null or empty texts have no words and no hits; so do all documents of an empty benchmark. Items
    without an id still count as hits but name no item. Repeated documents give repeated rows.
    """
    bounded_batches(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    narrow = docs.select(F.col(doc_column).alias("doc_id"), F.xxhash64(F.col(text_column)).alias("text_hash"),
                         F.col(text_column).cast("string").alias("text"))
    schema = (f"doc_id {docs.schema[doc_column].dataType.simpleString()}, text_hash long, n_words long, "
              "spans array<struct<first: int, past: int>>, items array<string>")
    passes = [narrow.mapInArrow(_scanner(context.broadcast(BenchmarkBlock(rows))), schema)
              for rows in benchmark_blocks(benchmark, item_column, item_text_column, block_words)]
    found = passes[0] if len(passes) == 1 else _merged([stored(one, "benchmark-hits") for one in passes])
    hit_words = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["past"] - 1))))
    return found.select("doc_id", "n_words", F.size(hit_words).cast("long").alias("n_hit"), "spans", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                      item_text_column: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text repeats no passage of the benchmark, each judged by its own text.

    Rows pass through whole and in place, without a join, whatever their ids. Null and empty texts stay.
    """
    bounded_batches(docs.sparkSession)
    at = docs.columns.index(text_column)
    for rows in benchmark_blocks(benchmark, item_column, item_text_column, block_words):
        docs = docs.mapInArrow(_clean_rows(docs.sparkSession.sparkContext.broadcast(BenchmarkBlock(rows)), at), docs.schema)
    return docs


def _clean_rows(block, at: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = block.value.search(text.as_py() for text in batch.column(at))
            yield batch.filter(pa.array([not spans for _, spans, _ in found], pa.bool_()))
    return keep


def _merged(passes: list[DataFrame]) -> DataFrame:
    """One row per document from one result per benchmark block; rows that repeat stay as many."""
    together = passes[0]
    for found in passes[1:]:
        together = together.unionByName(found)
    merged = together.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.count("*").alias("rows"))
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("rows") / len(passes)).cast("int")))).drop("copy", "rows")


def _scanner(block):
    span_type = pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            for n_words, hits, found in block.value.search(text.as_py() for text in batch.column(2)):
                counts.append(n_words)
                spans.append([{"first": first, "past": past} for first, past in hits])
                items.append(sorted(found))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                                   pa.array(spans, span_type), pa.array(items, pa.list_(pa.string()))],
                                  names=["doc_id", "text_hash", "n_words", "spans", "items"])
    return scan
