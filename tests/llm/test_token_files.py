import gc
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from text_samples import ODD_TEXTS, sentences
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tidemark.llm import token_files


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_encode_like_whole_texts(definition):
    encoder, whole = token_files.Encoder(definition, limit=50), Tokenizer.from_str(definition)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from(" \n\t 　ab1'sé漢.<|endoftext|>\x1c\x85"), max_size=40))
    def check(text):
        assert encoder.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    check()


@pytest.mark.parametrize("part_bytes", [10, 1_048_576])
def test_batches_encode_like_whole_texts(definition, monkeypatch, part_bytes):
    monkeypatch.setattr(token_files, "PART_BYTES", part_bytes)
    encoders, whole = [token_files.Encoder(definition, limit=n) for n in (20, 65_536)], Tokenizer.from_str(definition)
    texts = st.text(st.sampled_from(" \n\tab1'sé漢»“ \xa0\u2003\u3000.,!<|>\x1c\x85\0"), max_size=30) | st.sampled_from(["a.<|endoftext|> b", "b a. a"])

    @settings(max_examples=1000, deadline=None)
    @given(st.lists(texts | st.none(), max_size=8), st.integers(0, 3))
    def check(batch, skipped):
        expected = [np.array(whole.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in batch]
        for encoder in encoders:
            assert list(encoder.encode_all(pa.array(batch, pa.string())[skipped:])) == expected[skipped:]

    check()


def test_new_words_reach_the_tokenizer_together(definition):
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.inputs = tokenizer, 0

        def encode_batch_fast(self, inputs, **options):
            self.inputs += len(inputs)
            return self.tokenizer.encode_batch_fast(inputs, **options)

    encoder = token_files.Encoder(definition)
    encoder.tokenizer = Counting(encoder.tokenizer)
    encoder.encode(" ".join(f"word{n}" for n in range(1000)))
    assert encoder.tokenizer.inputs <= 2


def test_tokenizers_that_do_not_work_on_bytes():
    words = Tokenizer(models.WordLevel({"[UNK]": 0, "a": 1, "b": 2, ".": 3, "é": 4}, unk_token="[UNK]"))
    words.normalizer, words.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    texts = ["A b. a\nc é", "", " b  a.", "É.a"]
    expected = [np.array(words.encode(text).ids, "<u4").tobytes() for text in texts]
    assert list(token_files.Encoder(words.to_str()).encode_all(pa.array(texts))) == expected


def test_round_trip_in_order(spark, definition, scratch):
    texts = sentences(3, 200) + [t for t in ODD_TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts))[::-1], "doc_id long, text string").repartition(5)
    files = token_files.write_token_files(docs, scratch + "/a", definition, partitions=3, frame_tokens=100)
    rows = sorted(token_files.read_token_files(spark, files).collect())
    whole, start = Tokenizer.from_str(definition), 0
    assert files.count() == 3 and [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert (row.start, zlib.crc32(row.tokens)) == (start, zlib.crc32(ids))
        start += len(ids) // 4


def test_memory_of_the_encoder_is_freed(spark, definition, scratch):
    docs = spark.createDataFrame(list(enumerate(sentences(6, 100))), "doc_id long, text string")
    token_files.write_token_files(docs, scratch + "/f", definition, partitions=4)

    def encoders(batches):
        gc.collect()
        for _ in batches:
            yield pa.record_batch([pa.array([sum(type(o).__name__ == "Encoder" for o in gc.get_objects())], pa.int64())], names=["n"])

    assert {r.n for r in spark.range(8, numPartitions=8).mapInArrow(encoders, "n long").collect()} == {0}


def test_reads_only_the_frames_of_wanted_documents(spark, definition, scratch):
    docs = spark.createDataFrame(list(enumerate(sentences(4, 100))), "doc_id long, text string")
    files = token_files.write_token_files(docs, scratch + "/b", definition, partitions=1, frame_tokens=50)
    path = files.first().path
    with fs.LocalFileSystem().open_input_file(path) as source:
        reader = token_files.FileReader(source)
        read = []
        original = reader.frame
        reader.frame = lambda number: read.append(number) or original(number)
        assert [d for d, _, _ in reader.documents({70})] == [70] and len(read) == 1
    # Ordinary zstandard tools skip the tables and see plain ids.
    with open(path, "rb") as file:
        plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert len(plain) == 4 * files.first().n_tokens


def test_damage_is_noticed(spark, definition, scratch):
    docs = spark.createDataFrame(list(enumerate(sentences(5, 50))), "doc_id long, text string")
    path = token_files.write_token_files(docs, scratch + "/c", definition, partitions=1).first().path
    with open(path, "r+b") as file:
        file.seek(40)
        byte = file.read(1)
        file.seek(40)
        file.write(bytes([byte[0] ^ 1]))
    with fs.LocalFileSystem().open_input_file(path) as source, pytest.raises((token_files.CorruptFrame, zstandard.ZstdError)):
        list(token_files.FileReader(source).documents())


def test_odd_rows_and_empty_table(spark, definition, scratch, odd_documents):
    files = token_files.write_token_files(odd_documents, scratch + "/d", definition)
    rows = token_files.read_token_files(spark, files).collect()
    assert len(rows) == odd_documents.count()
    assert [len(r.tokens) for r in rows if r.doc_id in (0, 1)] == [4, 4] and min(r.start for r in rows) == 0
    empty = token_files.write_token_files(odd_documents.limit(0), scratch + "/e", definition)
    assert empty.count() == 0 and token_files.read_token_files(spark, empty).count() == 0
