"""Removes bytes that repeat an earlier passage of 100 bytes or more, keeping the first copy.

The criterion is that of a longest-previous-factor array: a byte goes when it lies in a string of 100
bytes whose longest match with a string that starts earlier is all of it. Suffix sorting a whole corpus
is out of reach, so texts are first cut where repeats can be recognised by hash:

1. Every 100-byte string has an anchor: its 32-byte substring with the smallest hash. Strings that
   follow each other and share their anchor form a block. Equal blocks are equal strings, so a later
   copy of a block needs no further look.
2. What is left are the blocks at the edges of repeats: first copies whose anchor also lies in another
   block. Only their text is gathered, by anchor, and its strings are put into suffix order. Among
   those that agree on 100 bytes, the previous smaller position gives the earlier match.

Anchors with very many edge blocks (around a line that countless texts hold) are split: their strings
are dealt by their own hashes instead. A task first drops repeats within its own batch, so a passage
found everywhere reaches the next step once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.hashing import scramble
from tidemark.llm.storage import bounded_batches, stored

LENGTH = 100
ANCHOR = 32
#: Edge blocks of one anchor beyond which its strings are dealt by their own hashes.
SPLIT_BLOCKS = 20_000
CHUNK_BYTES = 2_000_000

_BYTE_HASHES = scramble(np.arange(1, 257, dtype=np.uint64))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INDEX = np.uint64(0xFFFFFFFF)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    value = (left * _MULTIPLIER ^ right) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def substring_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all substrings of 32 and of 64 bytes."""
    value, size = _BYTE_HASHES[text], 1
    while size < 32:
        value, size = _join(value[:-size], value[size:]), size * 2
    return value, _join(value[:-32], value[32:])


def string_hashes(long: np.ndarray, first: np.ndarray, past: np.ndarray) -> np.ndarray:
    """Hashes of the strings [first, past) of 64 to 192 bytes, from three overlapping parts."""
    size = past - first
    whole = _join(_join(long[first], long[first + (size - 64) // 2]), long[past - 64])
    return scramble(whole ^ size.astype(np.uint64))


def blocks_of(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, block hash, first and past start of the 100-byte strings of every block."""
    short, long = substring_hashes(text)
    # The smallest hash in each stretch of anchors; equal ones are told apart by position.
    least = (short & ~_INDEX) | np.arange(len(short), dtype=np.uint64)
    width, size = LENGTH - ANCHOR + 1, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if width > size:
        least = np.minimum(least[:size - width], least[width - size:])
    anchors = (least & _INDEX).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    past = np.append(first[1:], len(anchors))
    at = anchors[first]
    block = scramble(string_hashes(long, first, past - 1 + LENGTH) ^ (at - first).astype(np.uint64))
    return short[at], block, first, past


def _bytes(value: pa.Scalar) -> np.ndarray:
    buffer = value.as_buffer()
    return np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)


def repeated_in(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which entries repeat the key of an entry at an earlier place."""
    order = np.lexsort((starts, docs, keys))
    key, doc, start = keys[order], docs[order], starts[order]
    new = np.r_[True, key[1:] != key[:-1]]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    repeated = np.zeros(len(keys), bool)
    repeated[order] = (doc != doc[lead]) | (start != start[lead])
    return repeated


def merged(docs: np.ndarray, firsts: np.ndarray, pasts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs of spans that follow each other without a gap."""
    new = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (firsts[1:] != pasts[:-1])][:len(docs)])
    last = np.append(new[1:], len(docs)) - 1
    return docs[new], firsts[new], pasts[last] if len(new) else pasts


_BLOCKS = "anchor long, block long, doc_id long, first int, past int"
_SPANS = "doc_id long, first int, past int"


def _record(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    kinds = {"long": np.int64, "int": np.int32}
    fields = [field.split() for field in names.split(", ")]
    return pa.record_batch([pa.array(column.view(np.int64) if column.dtype == np.uint64 else column.astype(kinds[kind]))
                            for column, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All blocks; those that repeat one of the same batch are merged into spans with block 0."""
    for batch in batches:
        found = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = _bytes(text)
            if len(text) >= LENGTH:
                anchor, block, first, past = blocks_of(text)
                found.append((anchor, block, np.full(len(first), doc_id, np.int64), first, past))
        if not found:
            continue
        anchor, block, doc, first, past = (np.concatenate(column) for column in zip(*found))
        again = repeated_in(block, doc, first)
        yield _record(_BLOCKS, *(column[~again] for column in (anchor, block, doc, first, past)))
        spans = merged(doc[again], first[again], past[again])
        own = scramble(spans[0].astype(np.uint64) ^ (spans[1].astype(np.uint64) << np.uint64(40)))
        yield _record(_BLOCKS, own, np.zeros(len(own), np.int64), *spans)


def _edge_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of edge blocks by anchor; of split anchors, each string by its own hash."""
    for batch in batches:
        keys, docs, starts, texts = [], [], [], []
        split = []
        for doc_id, text, edges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            text = _bytes(text)
            for edge in edges:
                first, past = edge["first"], edge["past"]
                piece = text[first:past - 1 + LENGTH]
                if edge["split"]:
                    at = np.arange(past - first)
                    hashes = string_hashes(substring_hashes(piece)[1], at, at + LENGTH)
                    split.append((hashes, doc_id, first, piece))
                else:
                    keys.append(edge["anchor"])
                    docs.append(doc_id)
                    starts.append(first)
                    texts.append(piece.tobytes())
        # In order of place, the first string of a batch stands for all; those at later places are known to repeat.
        # Rows that repeat an id have the same strings at the same place, which don't repeat each other.
        seen: dict[int, tuple[int, int]] = {}
        for hashes, doc_id, first, piece in sorted(split, key=lambda edge: edge[1:3]):
            for at, key in enumerate(hashes.view(np.int64).tolist()):
                new, place = key not in seen, (doc_id, first + at)
                if not new and seen[key] == place:
                    continue
                keys.append(key if new else doc_id * 31 + at)
                docs.append(doc_id)
                starts.append(first + at)
                texts.append(piece[at:at + LENGTH].tobytes() if new else None)
                seen.setdefault(key, place)
        yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int32()),
                               pa.array(texts, pa.binary())], names=["key", "doc_id", "first", "text"])


def earlier_matches(texts: list[bytes], docs: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(doc, start) of the 100-byte strings of ``texts`` that match one at an earlier place.

    Suffixes are sorted by their first 100 bytes; the sort keeps places in order, so among equal ones
    the previous smaller position is the neighbour and the first has none.
    """
    if not texts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = np.array([len(text) for text in texts])
    whole = np.frombuffer(b"".join(texts), np.uint8)
    counts = sizes - LENGTH + 1
    owners = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(whole, LENGTH)[(np.cumsum(sizes) - sizes)[owners] + inside]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{LENGTH}").ravel(), kind="stable")
    doc, start = docs[owners[order]], (firsts[owners] + inside)[order]
    ranked = suffixes[order]
    new = np.r_[True, (ranked[1:] != ranked[:-1]).any(axis=1)]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = (doc != doc[lead]) | (start != start[lead])
    return doc[later], start[later]


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of strings with an earlier match, from edge texts sorted by key and place.

    A row without text is a string already known to have one.
    """
    held: list[pa.RecordBatch] = []

    def compare(rows: pa.Table) -> pa.RecordBatch:
        known = rows.filter(pc.is_null(rows["text"]))
        rows = rows.filter(pc.is_valid(rows["text"]))
        doc, start = earlier_matches(rows["text"].to_pylist(), rows["doc_id"].to_numpy(), rows["first"].to_numpy())
        doc, start = np.r_[doc, known["doc_id"].to_numpy()], np.r_[start, known["first"].to_numpy()]
        order = np.lexsort((start, doc))
        return _record(_SPANS, *merged(doc[order], start[order], start[order] + 1))

    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        if sum(b.nbytes for b in held) < CHUNK_BYTES:
            continue
        rows = pa.Table.from_batches(held)
        keys = rows["key"].to_numpy()
        whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        if whole:
            yield compare(rows[:whole])
            held = rows[whole:].to_batches()
    if held:
        yield compare(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the strings of the spans out of each text."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
            text = _bytes(text)
            edges = np.zeros(len(text) + 1, np.int64)
            for span in spans or ():
                edges[span["first"]] += 1
                edges[min(span["past"] - 1 + LENGTH, len(text))] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2).tolist()
            kept = text[~gone].tobytes()
            rows.append((len(text), int(gone.sum()), [{"first": a, "past": b} for a, b in turns], kept,
                         sha256(kept).hexdigest()))
        n_bytes, n_removed, removed, kept, digests = zip(*rows) if rows else ((),) * 5
        yield pa.record_batch(
            [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())]))),
             pa.array(kept, pa.binary()), pa.array(digests, pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "removed", "kept", "kept_sha256"])


def repeated_spans(docs: DataFrame, split_blocks: int = SPLIT_BLOCKS) -> DataFrame:
    """Spans (doc_id, first, past) of starts of 100-byte strings that match one at an earlier place.

    ``docs`` has a whole-number doc_id, never null, and the text as bytes.
    """
    by_anchor = Window.partitionBy("anchor").orderBy("block", "doc_id", "first")
    all_blocks = by_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("doc_id", "first")
    found = docs.mapInArrow(_find_blocks, _BLOCKS).select(
        "*", (F.lag("block").over(by_anchor) == F.col("block")).alias("repeats"), F.lag(place).over(by_anchor).alias("before"),
        (F.first("block").over(all_blocks) != F.last("block").over(all_blocks)).alias("shared"))
    repeats = (F.col("block") == 0) | (F.coalesce("repeats", F.lit(False)) & (F.col("before") != place))
    found = stored(found.select("anchor", "doc_id", "first", "past", repeats.alias("repeats"), "shared")
                   .where("repeats or shared"), "repeated-blocks")

    edges = found.where("not repeats")
    # At most one row per ``split_blocks`` edges; stored, so that its join is planned by its known size.
    many = stored(edges.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > split_blocks)
                  .select("anchor", F.lit(True).alias("split")), "split-anchors")
    per_doc = (edges.join(many, "anchor", "left").groupBy("doc_id").agg(F.collect_list(
        F.struct("anchor", "first", "past", F.coalesce("split", F.lit(False)).alias("split"))).alias("edges")))
    strings = (docs.join(per_doc, "doc_id").select("doc_id", "text", "edges")
               .mapInArrow(_edge_strings, "key long, doc_id long, first int, text binary"))
    matched = strings.repartition("key").sortWithinPartitions("key", "doc_id", "first").mapInArrow(_compare_edges, _SPANS)
    return found.where("repeats").select("doc_id", "first", "past").union(matched)


def remove_repeats(docs: DataFrame, doc_column: str = "doc_id", text_column: str = "text",
                   split_blocks: int = SPLIT_BLOCKS) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, removed (byte runs), kept (bytes left) and kept_sha256.

    Texts are UTF-8 bytes and a null text is empty. Earlier means a smaller id, or the same document and
    an earlier start; all strings are judged on the input. Rows that repeat an id are copies of one
    document and don't repeat each other; rows without an id are kept whole and compared with nothing.
    """
    bounded_batches(docs.sparkSession)
    narrow = docs.select(F.col(doc_column).cast("long").alias("doc_id"),
                         F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text"))
    spans = stored(repeated_spans(narrow.where("doc_id is not null"), split_blocks), "repeated-spans")
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "past")).alias("spans"))
    removed = "array<struct<first: int, past: int>>"
    return narrow.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id long, n_bytes long, n_removed long, removed {removed}, kept binary, kept_sha256 string")
