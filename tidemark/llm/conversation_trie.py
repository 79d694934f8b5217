"""The tree of beginnings that conversations share.

A node is a distinct sequence of first turns. Equal conversations are collapsed into one sequence with a
weight and the list of their ids; a sequence is a leaf unless it begins another one, which an anti-join
finds. Nodes are then aggregated from the beginnings of weighted sequences, so a conversation that occurs
a million times costs no more than one that occurs once.

Beginnings are named by chained 128-bit hashes. What a subtree holds follows from sums over the sequences
that pass its top: the words after the top, weighted, and for distinct nodes the words after the point
where a leaf parts from all leaves with smaller ids. So no pairs of a node and its ancestors are built,
however long the conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import bounded_batches, stored

#: Beginnings of one conversation that share a row.
BLOCK = 1024
#: Conversation ids whose list is put together at once.
IDS_PER_PIECE = 65_536
#: Parts that the children of one node are dealt to when they look up their parent.
PARTS = 32

ROOT = bytes(16)
_BLOCKS = ("conv_id long, start long, prefixes array<binary>, parents array<binary>, before array<long>, "
           "sequence binary, length long, total long")
_BLOCK_TYPES = pa.schema([("conv_id", pa.int64()), ("start", pa.int64()), ("prefixes", pa.list_(pa.binary())),
                          ("parents", pa.list_(pa.binary())), ("before", pa.list_(pa.int64())), ("sequence", pa.binary()),
                          ("length", pa.int64()), ("total", pa.int64())])


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each conversation's beginnings; the last one also names the whole sequence.

    ``before`` counts the words of the turns before a beginning's last one, ``total`` those of all turns.
    """
    current, start, depth, words, prefixes, parents, before = None, 0, 0, 0, [], [], []
    rows: list[tuple] = []

    def close(last: bool) -> None:
        end = (prefixes[-1], depth, words) if last else (None, None, None)
        rows.append((current, start, prefixes, parents, before, *end))

    for batch in batches:
        for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if role is None:  # the row that starts a conversation
                if prefixes:
                    close(True)
                current, start, depth, words, prefixes, parents, before = conv_id, 0, 0, 0, [ROOT], [None], [0]
                continue
            parent = prefixes[-1]
            if len(prefixes) == BLOCK:
                close(False)
                start, prefixes, parents, before = depth + 1, [], [], []
            role, text = role.encode(), text.encode()
            depth += 1
            prefixes.append(blake2b(parent + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest())
            parents.append(parent)
            before.append(words)
            words += len(text.split())
        if rows:
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), _BLOCK_TYPES)],
                                  schema=_BLOCK_TYPES)
            rows.clear()
    if prefixes:
        close(True)
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), _BLOCK_TYPES)],
                              schema=_BLOCK_TYPES)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's pieces of id lists, joined by commas."""
    current, digest = None, None
    for batch in batches:
        done = []
        for sequence, piece in zip(*(column.to_pylist() for column in batch.columns)):
            if sequence == current:
                digest.update(b"," + piece.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = sequence, sha256(piece.encode())
        yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                              names=["prefix", "ends"])
    if current is not None:
        yield pa.record_batch([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], names=["prefix", "ends"])


def _end_lists(ended: DataFrame) -> DataFrame:
    """(prefix, ends): the hash of the ids of all conversations that end at a node, in ascending order.

    Lists are put together in pieces of a bounded range of ids, so no task gathers all copies of a conversation.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ended.groupBy("sequence", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(ids.alias("ids"))
    return (pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").select("sequence", "ids")
            .mapInArrow(_hash_lists, "prefix binary, ends string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: each distinct sequence of first turns (role, text) of ``turns``, the empty one included.

    Columns: conv_id (smallest conversation that begins so), depth (turns), parent_conv_id, n_convs
    (conversations that begin so), n_children, n_leaves (nodes below or here without children), saved_tokens
    (words in repeated turns of the subtree: each node's last turn counts once for every conversation but the
    first) and ends_sha256 (hash of the ids of conversations that end here, ascending, comma-joined).

    ``turns`` has conv_id, turn, role and text; turns are taken in order of ``turn`` (nulls first), then role and
    text. A null role or text is an empty one; repeated rows are turns of their own. ``conversations`` names
    (in conv_id) those that may have no turns. Without any conversation there are no nodes.
    """
    bounded_batches(turns.sparkSession)
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id"))).distinct()
    starts = ids.select(F.col("conv_id").cast("long"), F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                        F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("part"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    ordered = starts.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    blocks = stored(ordered.select("conv_id", "role", "text").mapInArrow(_beginnings, _BLOCKS), "conversation-beginnings")

    ended = blocks.where("sequence is not null").select("conv_id", "sequence", "length", "total")
    sequences = ended.groupBy("sequence").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"),
                                              F.max("length").alias("length"), F.max("total").alias("total"))
    beginnings = blocks.select("conv_id", "start", "prefixes", "parents", "before").join(sequences, "conv_id")
    beginnings = beginnings.select(
        "conv_id", "weight", "length", "total", "start",
        F.posexplode(F.arrays_zip("prefixes", "parents", "before")).alias("at", "node")).select(
        "conv_id", "weight", "length", "total", (F.col("start") + F.col("at")).alias("depth"),
        F.col("node.prefixes").alias("prefix"), F.col("node.parents").alias("parent"), F.col("node.before").alias("before"))

    inner = beginnings.where("depth < length").select(F.col("prefix").alias("sequence")).distinct()
    leaves = sequences.join(inner, "sequence", "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    beginnings = stored(beginnings.join(leaves, "conv_id", "left"), "weighted-beginnings")

    nodes = stored(beginnings.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("before").alias("before"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner"),
        F.sum(F.col("weight") * F.col("total")).alias("words")), "conversation-nodes")

    # A node's words belong to its leaf with the smallest id; each leaf owns the nodes from some point to its end.
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("before").alias("owned_from"))
    distinct = beginnings.where("leaf").join(owned, "conv_id").select(
        "prefix", (F.col("total") - F.greatest("before", "owned_from")).alias("distinct_words"))
    facts = (distinct.groupBy("prefix").agg(F.sum("distinct_words").alias("distinct_words"))
             .unionByName(nodes.where("parent is not null").groupBy(F.col("parent").alias("prefix"))
                          .agg(F.count("*").alias("n_children")), allowMissingColumns=True)
             .unionByName(_end_lists(ended), allowMissingColumns=True)
             .groupBy("prefix").agg(F.max("distinct_words").alias("distinct_words"),
                                    F.coalesce(F.max("n_children"), F.lit(0)).alias("n_children"), F.max("ends").alias("ends")))

    # A node may have very many children: they look up their parent in parts.
    part = F.pmod(F.xxhash64("prefix"), F.lit(PARTS)).alias("part")
    dealt = nodes.select("*", part)
    parents = (dealt.select("parent", "part").distinct()
               .join(nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"))
    found = dealt.join(parents, ["parent", "part"], "left").join(facts, "prefix")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("words") - F.col("n_convs") * F.col("before") - F.col("distinct_words")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
