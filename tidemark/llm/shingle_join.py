"""Links documents whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

Shingles are ordered by their 64-bit hashes, and that order is cut into fragments (vertical
partitions), so every fragment of a document's set can be handled apart from the others.

* Candidates: the smallest shingle of a fragment agrees between two sets with a chance equal to
  their similarity. Keys made of five fragments' smallest shingles bring similar sets together; a
  pair at 0.8 misses all 48 keys with a chance of 5e-9, and texts that only share a passage hardly
  ever meet, however common the passage.
* Counting: for candidate pairs, the overlap is counted in every fragment separately and summed per
  pair, which gives the exact similarity.

Documents with equal sets are one candidate. Within a key, first only the set that shares most keys with
others is paired with the rest, which joins a large group of copies at one comparison each. Pairs that
this leaves in different components are then compared too, so components are those of all links; pairs
that differ in too many fragments to be similar are dismissed before their shingles are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.filters import possibly_listed
from tidemark.llm.hashing import WordHashes, runs, scramble
from tidemark.llm.storage import bounded_batches, stored

SHINGLE_WORDS = 5
KEYS = 48
FRAGMENTS_PER_KEY = 5
COUNTED_FRAGMENTS = 16

_N = KEYS * FRAGMENTS_PER_KEY
_EDGES = np.array([(i << 64) // _N for i in range(1, _N)], np.uint64)
_SEEDS = scramble(np.arange(1, _N + 1, dtype=np.uint64))
_COUNT_EDGES = np.array([(i << 64) // COUNTED_FRAGMENTS for i in range(1, COUNTED_FRAGMENTS)], np.uint64)

_MARK_EDGES = np.arange(1, 256, dtype=np.uint64) << np.uint64(56)


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, a text without words none."""
    words = hashes.array((text or "").encode().lower().split())
    return np.unique(runs(words, min(len(words), SHINGLE_WORDS))) if len(words) else words


def candidate_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per group of fragments, from the fragments' smallest shingles.

    A fragment without shingles takes the set's smallest shingle in an order of its own, which
    agrees between sets with the same chance.
    """
    first = np.concatenate([[0], np.searchsorted(shingles, _EDGES)])
    filled = np.diff(np.append(first, len(shingles))) > 0
    smallest = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    for part in np.array_split(empty, max(1, len(empty) * len(shingles) // 1_000_000)):
        smallest[part] = shingles[scramble(shingles[None, :] ^ _SEEDS[part, None]).argmin(axis=1)]
    key = np.arange(1, KEYS + 1, dtype=np.uint64)
    for column in smallest.reshape(KEYS, FRAGMENTS_PER_KEY).T:
        key = scramble(key ^ column)
    return key


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, n_shingles, digest of the set, and the keys of each set's first row in a batch."""
    hashes = WordHashes()
    for batch in batches:
        counts, digests, keys, seen = [], [], [], set()
        for text in batch.column(1):
            shingles = shingle_set(text.as_py(), hashes)
            digest = _digest(shingles) if len(shingles) else None
            keys.append(None if digest is None or digest in seen else candidate_keys(shingles).view(np.int64))
            seen.add(digest)
            counts.append(len(shingles))
            digests.append(digest)
        yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                               pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "keys"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (node, digest, text, partners): every fragment of the node's set, once per partner."""
    hashes = WordHashes()
    for batch in batches:
        for node, digest, text, partners in zip(*(column.to_pylist() for column in batch.columns)):
            shingles = shingle_set(text, hashes)
            if _digest(shingles) != digest:
                continue
            parts = [part.view(np.int64) for part in np.split(shingles, np.searchsorted(shingles, _COUNT_EDGES))]
            numbers = [number for number, part in enumerate(parts) if len(part)]
            shared = pa.array([parts[number] for number in numbers], pa.list_(pa.int64()))
            for partner in partners:
                yield pa.record_batch([pa.array([node] * len(numbers), pa.int64()),
                                       pa.array([partner] * len(numbers), pa.int64()),
                                       pa.array([len(shingles)] * len(numbers), pa.int64()),
                                       pa.array(numbers, pa.int32()), shared],
                                      names=["node", "partner", "n", "fragment", "shingles"])


def fragment_marks(shingles: np.ndarray) -> np.ndarray:
    """Four bits per fragment that depend on all its shingles; sets differ wherever their bits do.

    The 256 fragments' first bits fill four 64-bit numbers, then their second bits, and so on.
    """
    sums = np.concatenate([[np.uint64(0)], np.cumsum(scramble(shingles), dtype=np.uint64)])
    at = np.concatenate([[0], np.searchsorted(shingles, _MARK_EDGES), [len(shingles)]])
    marks = scramble(sums[at[1:]] - sums[at[:-1]])
    bits = (marks[None, :] >> np.arange(60, 64, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def differing_fragments(left: Column, right: Column) -> Column:
    """In how many fragments the marks differ: at most the number of shingles that only one set has."""
    words = []
    for word in range(4):
        planes = [left[word + 4 * bit].bitwiseXOR(right[word + 4 * bit]) for bit in range(4)]
        words.append(F.bit_count(planes[0].bitwiseOR(planes[1]).bitwiseOR(planes[2]).bitwiseOR(planes[3])))
    return words[0] + words[1] + words[2] + words[3]


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        rows = [(node, shingle_set(text, hashes), digest) for node, digest, text in
                zip(*(column.to_pylist() for column in batch.columns))]
        rows = [(node, fragment_marks(shingles)) for node, shingles, digest in rows if _digest(shingles) == digest]
        yield pa.record_batch([pa.array([node for node, _ in rows], pa.int64()),
                               pa.array([marks for _, marks in rows], pa.list_(pa.int64()))], names=["node", "marks"])


def verified_links(pairs: DataFrame, texts: DataFrame, percent: int = 80) -> DataFrame:
    """Of distinct pairs (a, b), those whose sets are similar enough; ``texts`` has node, digest and text."""
    schema = "node long, partner long, n long, fragment int, shingles array<long>"
    partners = pairs.groupBy(F.col("a").alias("node")).agg(F.collect_set("b").alias("partners"))
    left = texts.join(partners, "node").select("node", "digest", "text", "partners").mapInArrow(_segments, schema)
    own = pairs.select(F.col("b").alias("node")).distinct().withColumn("partners", F.array("node"))
    right = texts.join(own, "node").select("node", "digest", "text", "partners").mapInArrow(_segments, schema)
    right = right.select("partner", "fragment", F.col("n").alias("n_partner"), F.col("shingles").alias("others"))
    partial = left.join(right, ["partner", "fragment"]).select(
        "node", "partner", "n", "n_partner", F.size(F.array_intersect("shingles", "others")).alias("shared"))
    summed = partial.groupBy("node", "partner", "n", "n_partner").agg(F.sum("shared").alias("shared"))
    return (summed.where(100 * F.col("shared") >= percent * (F.col("n") + F.col("n_partner") - F.col("shared")))
            .select(F.col("node").alias("a"), F.col("partner").alias("b")))


def near_duplicate_components(docs: DataFrame, doc_column: str = "doc_id", text_column: str = "text",
                              percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (smallest id reachable by links).

    Texts without words are linked with nothing. Rows that repeat an id count as one document: they
    share a component, and the set with the smallest digest is compared with others. Ids are whole numbers.
    """
    bounded_batches(docs.sparkSession)
    narrow = docs.select(F.col(doc_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketches = stored(narrow.mapInArrow(_sketch, "doc_id long, n_shingles long, digest binary, keys array<long>"),
                      "shingle-sketches")
    sets = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
            .agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n"), F.max("keys").alias("keys")))
    sets = stored(sets, "shingle-sets")

    keyed = sets.select("node", F.explode("keys").alias("key"))
    shared_keys = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"),
                                           F.count("*").alias("size")).where("first != last").select("key", "size")
    members = stored(keyed.join(shared_keys, "key"), "shared-shingle-keys")
    weights = stored(members.groupBy("node").agg(F.sum("size").alias("weight")), "key-members")
    # Rows that repeat an id may differ in text: the set with the smallest digest stands for them.
    nodes = sets.join(weights, "node").groupBy("node").agg(F.min(F.struct("digest", "n")).alias("set"))
    nodes = stored(nodes.select("node", "set.*"), "candidate-sets")
    # Few texts are candidates: most others stay out of the join's shuffle.
    texts = (possibly_listed(narrow, "doc_id", nodes.select("node")).join(nodes, F.col("doc_id") == F.col("node"))
             .dropDuplicates(["doc_id", "text"]).select("node", "digest", "text"))
    texts = stored(texts, "candidate-texts")

    pivots = members.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("pivot"))
    tested = stored(members.join(pivots.select("key", F.col("pivot.node").alias("b")), "key").where("node != b")
                    .select(F.col("node").alias("a"), "b").distinct(), "pivot-pairs")
    links = stored(verified_links(tested, texts, percent), "pivot-links")
    components = stored(connected_components(links), "pivot-components")

    # What the pivots left apart: the pairs of a key's sets in different components.
    placed = members.select("key", "node").join(components, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = stored(placed.join(split, "key", "left_semi"), "split-shingle-keys")
    placed = placed.join(nodes.select("node", "n"), "node")
    marks = (texts.join(placed.select("node").distinct(), "node", "left_semi").select("node", "digest", "text")
             .mapInArrow(_mark, "node long, marks array<long>"))
    # Sets that share several keys meet once, at the smallest of them.
    details = placed.groupBy("node").agg(F.collect_set("key").alias("keys")).join(marks, "node")
    placed = stored(placed.join(stored(details, "fragment-marks"), "node"), "sets-left-apart")
    x, y = placed.alias("x"), placed.alias("y")
    total = F.col("x.n") + F.col("y.n")
    # Sets with d shingles that only one of them has share (total - d) / 2.
    near = ((100 + percent) * (total - differing_fragments(F.col("x.marks"), F.col("y.marks"))) >= 2 * percent * total)
    once = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
    rest = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component")) & near & once)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    rest = rest.join(tested.union(tested.select("b", "a")), ["a", "b"], "left_anti")
    rest = stored(rest, "other-pairs")
    rest_links = stored(verified_links(rest, texts, percent), "other-links")
    if not rest_links.isEmpty():
        components = stored(connected_components(links.union(rest_links)), "components")

    placed_sets = (sets.select("digest", "node").join(components, "node", "left")
                   .select("digest", F.coalesce("component", "node").alias("component_id")))
    joined = sketches.select("doc_id", "n_shingles", "digest").join(placed_sets, "digest", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
