"""Token ids in seekable binary files.

A file is a series of independent zstandard frames followed by a seek table in the
public "seekable format": a skippable frame with each frame's compressed size, size
and checksum (the low 32 bits of XXH64 over its content). Frames hold whole
documents in ascending order of id, so a reader decompresses only the frames of the
documents it wants. Ids are little-endian unsigned 32-bit integers. Before the seek
table a further skippable frame lists the documents (an Arrow stream of id and
token count); ordinary zstandard tools skip both and decompress to plain ids.
"""

from __future__ import annotations

import itertools
import os
import re
import string
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.storage import bounded_batches, stored

SEEK_TABLE_MAGIC = 0x184D2A5E
DOCUMENTS_MAGIC = 0x184D2A50
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
FRAME_TOKENS = 65_536
PART_BYTES = 1_048_576

GAPS, STOPS = " \n", ".,;:!?"
_SPACES = bytes([*range(9, 14), *range(28, 33)])
# The first two bytes of blanks beyond ASCII (and of some other characters, at which texts are then not cut either).
_WIDE_SPACES = np.array([0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380], np.uint16)


class CorruptFrame(ValueError):
    """A frame whose content does not match its checksum."""


class Frame(NamedTuple):
    offset: int
    compressed: int
    size: int
    checksum: int


def _table(characters: str | bytes) -> np.ndarray:
    """Which byte values are among the characters."""
    return np.isin(np.arange(256), list(characters.encode() if isinstance(characters, str) else characters))


class Encoder:
    """Token ids of whole texts as bytes; a piece that recurs in a batch of texts is encoded once.

    Texts are cut where the tokenizer always starts a new piece: at a blank between two other characters. A tokenizer
    that splits words and works on bytes also starts one at such a line end and at a stop after a letter. Its tokens'
    lengths tell which piece they belong to, so up to ``limit`` bytes of pieces are handed to it in one call.
    """

    def __init__(self, tokenizer: str, limit: int = 16_384):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.limit = limit
        splitter = self.tokenizer.pre_tokenizer
        self.on_bytes = (isinstance(splitter, ByteLevel) and splitter.use_regex and not splitter.add_prefix_space
                         and self.tokenizer.normalizer is None)
        added = {number: token.content for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        inside = set("".join(added.values()))
        self.gaps = _table("".join(c for c in (GAPS if self.on_bytes else " ") if c not in inside))
        self.stops = _table("".join(c for c in STOPS if self.on_bytes and c not in inside))
        self.spaces, self.letters = _table(_SPACES), _table(string.ascii_letters)
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int32)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for number, content in added.items():
            self.sizes[number] = len(content.encode())

    def encode(self, text: str) -> bytes:
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null text is an empty one."""
        texts = texts.cast(pa.string()).fill_null("")
        if len(texts) == 0:
            return
        # Part by part, so that only the pieces' ends and numbers are held for all texts at once.
        groups = _offsets(texts)[:-1] // PART_BYTES
        heads = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
        pieces, firsts = zip(*[self._cut(texts[start:end]) for start, end in itertools.pairwise([*heads, len(texts)])])
        coded = pa.chunked_array(pieces).dictionary_encode().chunks  # all with the same dictionary
        del pieces
        # What starts a text could merge with a piece before it.
        apart = np.zeros(len(coded[0].dictionary), bool)
        for part, first in zip(coded, firsts):
            apart[part.indices.to_numpy()[first]] = True
        known = self._encode_pieces(coded[0].dictionary, apart)
        for part, first in zip(coded, firsts):
            ids = known.take(part.indices)
            ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)
            for start, end in itertools.pairwise([*ends[first].tolist(), int(ends[-1])]):
                yield ids.buffers()[2][start:end].to_pybytes() if end > start else b""

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """The pieces of all texts in order, and the number of each text's first one."""
        offsets, content = _offsets(texts), texts.buffers()[2] or pa.py_buffer(b"")
        data, starts = np.frombuffer(content, np.uint8)[offsets[0]:offsets[-1]], offsets[:-1] - offsets[0]

        def begins_wide(places: np.ndarray) -> np.ndarray:
            return np.isin(data[places].astype(np.uint16) << 8 | data[places + 1], _WIDE_SPACES)

        gaps = np.flatnonzero(self.gaps[data])
        gaps = gaps[(gaps > 2) & (gaps < len(data) - 2)]
        gaps = gaps[~(self.spaces[data[gaps - 1]] | self.spaces[data[gaps + 1]])]
        beyond = np.flatnonzero((data[gaps - 1] > 127) | (data[gaps + 1] > 127))
        near = gaps[beyond]
        gaps = np.delete(gaps, beyond[begins_wide(near - 3) | begins_wide(near - 2) | begins_wide(near + 1)])
        stops = np.flatnonzero(self.stops[data])
        stops = stops[stops > 0]
        stops = stops[self.letters[data[stops - 1]]]
        cuts = np.sort(np.concatenate([gaps, stops]))
        edges = np.zeros(len(data) + 1, bool)
        edges[starts] = True
        cuts = cuts[~(edges[cuts] | edges[cuts + 1])]
        before = np.searchsorted(cuts, starts)
        places = np.append(np.insert(cuts, before, starts), len(data)) + offsets[0]
        pieces = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int32)), content)
        return pieces, before + np.arange(len(starts))

    def _encode_pieces(self, pieces: pa.StringArray, apart: np.ndarray) -> pa.LargeBinaryArray:
        """The ids of each piece; those set ``apart``, and those that start with a stop, aren't handed over behind others."""
        offsets = _offsets(pieces)
        content = (pieces.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        if self.on_bytes:
            leading = np.frombuffer(content + b"\0", np.uint8)[offsets[:-1]]
            heads = apart | self.stops[leading] | (np.diff(offsets[:-1] // self.limit, prepend=-1) > 0)
            ids, _ = self._call(content, np.append(offsets[:-1][heads], offsets[-1]))
            ends = np.zeros(len(ids) + 1, np.int32)
            np.cumsum(self.sizes[ids], out=ends[1:])
            places = np.searchsorted(ends, offsets)
            if ends[-1] == offsets[-1] and np.array_equal(ends[places], offsets):
                return _slices(places * 4, pa.py_buffer(ids))
        ids, counts = self._call(content, offsets)
        return _slices(np.append(0, np.cumsum(counts)) * 4, pa.py_buffer(ids))

    def _call(self, content: bytes, offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The ids of the parts between the offsets, and how many each part has."""
        found = []
        for start, end in itertools.pairwise(offsets.tolist()):
            part = self.tokenizer.encode_batch_fast([content[start:end].decode()], add_special_tokens=False)[0]
            found.append(np.array(part.ids, "<u4"))
        return np.concatenate(found), [len(ids) for ids in found]


def _offsets(texts: pa.StringArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)


def _slices(offsets: np.ndarray, content: pa.Buffer) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), content])


class FileWriter:
    """Writes documents' ids into one file; ``close`` adds the document list and the seek table."""

    def __init__(self, stream, id_type: pa.DataType, frame_tokens: int = FRAME_TOKENS):
        self.stream, self.id_type, self.frame_bytes = stream, id_type, frame_tokens * 4
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.entries: list[tuple[int, int, int]] = []
        self.ids: list = []
        self.lengths: list[int] = []
        self.held: list[bytes] = []
        self.held_bytes = 0

    def add(self, doc_id, tokens: bytes) -> None:
        self.ids.append(doc_id)
        self.lengths.append(len(tokens) // 4)
        self.held.append(tokens)
        self.held_bytes += len(tokens)
        if self.held_bytes >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        content = b"".join(self.held)
        packed = self.compressor.compress(content)
        self.stream.write(packed)
        self.entries.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.held, self.held_bytes = [], 0

    def close(self) -> None:
        if self.held:
            self._end_frame()
        batch = pa.record_batch([pa.array(self.ids, self.id_type), pa.array(self.lengths, pa.int64())],
                                names=["doc_id", "n_tokens"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        listed = self.compressor.compress(sink.getvalue().to_pybytes())
        self.stream.write(struct.pack("<II", DOCUMENTS_MAGIC, len(listed)) + listed)
        self.entries.append((len(listed) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = b"".join(struct.pack("<III", *entry) for entry in self.entries)
        footer = struct.pack("<IBI", len(self.entries), CHECKSUM_FLAG, FOOTER_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.stream.close()


class FileReader:
    """Reads the documents of one file, decompressing only the frames they lie in."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        source.seek(end - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != FOOTER_MAGIC or not flags & CHECKSUM_FLAG:
            raise CorruptFrame("no seek table with checksums at the end of the file")
        source.seek(end - 9 - 12 * count)
        table = source.read(12 * count)
        self.frames, offset = [], 0
        for entry in struct.iter_unpack("<III", table):
            self.frames.append(Frame(offset, *entry))
            offset += entry[0]
        listed = self.frames.pop()
        source.seek(listed.offset + 8)
        documents = zstandard.ZstdDecompressor().decompress(source.read(listed.compressed - 8))
        documents = pa.ipc.open_stream(documents).read_all()
        self.ids = documents["doc_id"]
        lengths = documents["n_tokens"].to_numpy()
        self.starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        self.frame_starts = np.cumsum([0] + [frame.size // 4 for frame in self.frames])

    def frame(self, number: int) -> bytes:
        frame = self.frames[number]
        self.source.seek(frame.offset)
        content = zstandard.ZstdDecompressor().decompress(self.source.read(frame.compressed), frame.size)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != frame.checksum:
            raise CorruptFrame(f"frame {number} does not match its checksum")
        return content

    def documents(self, wanted: set | None = None) -> Iterator[tuple[object, int, bytes]]:
        """(id, tokens before it in the file, ids as bytes) of the wanted documents, or of all."""
        number, content = -1, b""
        for row, doc_id in enumerate(self.ids.to_pylist()):
            if wanted is not None and doc_id not in wanted:
                continue
            start, end = int(self.starts[row]), int(self.starts[row + 1])
            if start == end:
                yield doc_id, start, b""
                continue
            inside = int(np.searchsorted(self.frame_starts, start, side="right")) - 1
            if inside != number:
                number, content = inside, self.frame(inside)
            first = (start - int(self.frame_starts[number])) * 4
            yield doc_id, start, content[first:first + (end - start) * 4]


def _location(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" in uri:
        # Spark's names for S3 folders.
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))
    return fs.LocalFileSystem(), uri.removeprefix("file:")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, partitions: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text",
                      frame_tokens: int = FRAME_TOKENS, order_column: str | None = None) -> DataFrame:
    """Encode every text with ``tokenizer`` (its JSON definition), add ``end_id``, and write the ids.

    Documents lie in ascending order of id across the files (rows without an id first, repeated
    ids side by side); a null text is an empty one and holds the end id alone. An empty table
    gives no files. With ``order_column`` they lie in ascending order of that column instead. Returns one row per file, in order: path, n_documents, n_tokens and ``start``,
    the tokens of all files before it. A task that is run again writes a file of a new name, and
    only files of finished tasks are listed.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    order_type = docs.schema[order_column or id_column].dataType
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, first, path = None, None, ""
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if writer is None:
                os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
                encoder = Encoder(tokenizer)  # freed with the task
                system, base = _location(folder)
                system.create_dir(base, recursive=True)
                path = f"tokens-{uuid.uuid4().hex}.zst"
                writer = FileWriter(system.open_output_stream(f"{base}/{path}", compression=None), batch.column(0).type, frame_tokens)
                first = batch.column(2)[:1]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            pa.default_memory_pool().release_unused()  # later work in this process needs the memory
            yield pa.record_batch([first, pa.array([f"{folder}/{path}"]), pa.array([len(writer.ids)], pa.int64()),
                                   pa.array([sum(writer.lengths)], pa.int64())],
                                  names=["first", "path", "n_documents", "n_tokens"])

    schema = T.StructType([T.StructField("first", order_type), T.StructField("path", T.StringType()),
                           T.StructField("n_documents", T.LongType()), T.StructField("n_tokens", T.LongType())])
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                         F.col(order_column or id_column).alias("place"))
    dealt = narrow.repartitionByRange(partitions, "place") if partitions else narrow.repartitionByRange("place")
    files = stored(dealt.sortWithinPartitions("place").mapInArrow(write, schema), "token-file-list")
    # One row per file: the driver only adds up their token counts.
    rows = sorted(files.collect(), key=lambda r: (r.first is not None, r.first))
    listed, start = [], 0
    for row in rows:
        listed.append((row.path, row.n_documents, row.n_tokens, start))
        start += row.n_tokens
    return spark.createDataFrame(listed, "path string, n_documents long, n_tokens long, start long")


def read_token_files(spark: SparkSession, files: DataFrame, id_type: T.DataType | None = None,
                     wanted: set | None = None) -> DataFrame:
    """The documents of the listed files: doc_id, start (tokens before it in all files), tokens (bytes).

    ``wanted`` names a few documents; only their frames are then decompressed. A damaged frame raises.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, place = _location(path)
                with system.open_input_file(place) as source:
                    reader = FileReader(source)
                    rows, held = [], 0
                    for doc_id, start, tokens in reader.documents(wanted):
                        rows.append((doc_id, before + start, tokens))
                        held += len(tokens)
                        if held > 8_388_608:
                            yield _rows(rows, reader.ids.type)
                            rows, held = [], 0
                    yield _rows(rows, reader.ids.type)

    schema = T.StructType([T.StructField("doc_id", id_type or T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("tokens", T.BinaryType())])
    paths = files.select("path", "start")
    return paths.repartition(max(1, files.count())).mapInArrow(read, schema)


def _rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, starts, tokens = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(ids, id_type), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())],
                           names=["doc_id", "start", "tokens"])
