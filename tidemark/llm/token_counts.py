"""Token counts of whole texts with a SentencePiece model.

Texts reach Python in Arrow batches and only lengths go back. A batch is encoded
in groups of about equal bytes, and a long text is cut first, so the memory of a
call does not depend on the longest text. A cut is made only at a single blank
between two other characters: the model starts a piece at every blank and none
of its pieces reaches across one, so the parts' counts add up to the count of
the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import bounded_batches

# U+2581 stands for a blank inside the model, so it is no safe neighbour either.
_SAFE_BLANK = re.compile("(?<=[^ ▁]) (?=[^ ▁])")
PART_CHARS = 32_768
GROUP_BYTES = 1_048_576


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at the first safe blank after every ``part_chars`` characters, dropping that blank."""
    start = 0
    while len(text) - start > part_chars:
        cut = _SAFE_BLANK.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each text, without begin or end marks.

    A null text counts as empty: zero bytes and tokens. Columns of the same names are replaced.
    """
    bounded_batches(docs.sparkSession)
    if any("▁" in piece.lstrip("▁") for piece in _pieces(model)):
        raise ValueError("the model has pieces that reach across a blank, so texts can't be cut")

    @F.pandas_udf("struct<n_bytes: long, n_tokens: long>")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for texts in batches:
            n_bytes = np.zeros(len(texts), np.int64)
            n_tokens = np.zeros(len(texts), np.int64)
            owners, parts, held = [], [], 0
            for row, value in enumerate(texts):
                if not value:
                    continue
                for part in safe_parts(value, part_chars):
                    owners.append(row)
                    parts.append(part)
                    held += len(part)
                    if held >= GROUP_BYTES:
                        np.add.at(n_tokens, owners, [len(ids) for ids in processor.encode(parts, num_threads=1)])
                        owners, parts, held = [], [], 0
                n_bytes[row] = len(value.encode())
            if parts:
                np.add.at(n_tokens, owners, [len(ids) for ids in processor.encode(parts, num_threads=1)])
            yield pd.DataFrame({"n_bytes": n_bytes, "n_tokens": n_tokens})

    names = [c for c in docs.columns if c not in ("n_bytes", "n_tokens")]
    counted = docs.select(*names, lengths(F.col(text)).alias("_lengths"))
    return counted.select(*names, "_lengths.n_bytes", "_lengths.n_tokens")


def _pieces(model: bytes) -> Iterator[str]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return (processor.id_to_piece(i) for i in range(processor.vocab_size()))
