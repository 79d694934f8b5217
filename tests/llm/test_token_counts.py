import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import token_counts


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_parts_count_like_whole_texts(model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from(" \n\tabe.é漢▁<s>　\x00"), max_size=60), st.integers(1, 10))
    def check(text, part):
        parts = list(token_counts.safe_parts(text, part))
        assert sum(len(processor.encode(p)) for p in parts) == len(processor.encode(text))

    check()


def test_odd_rows(spark, model, odd_documents):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = token_counts.count_tokens(odd_documents, model, part_chars=1000).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert (row.n_bytes, row.n_tokens) == (len((row.text or "").encode()), len(processor.encode(row.text or "")))
        assert row.kind == "mine"


def test_empty_table(spark, model, odd_documents):
    assert token_counts.count_tokens(odd_documents.limit(0), model).count() == 0
