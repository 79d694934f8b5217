import pytest
from text_samples import ODD_TEXTS


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with null ids, sources and texts, repeated rows, and columns whose names operators use."""
    rows = [(i, text, "en", "a" if i % 2 else None, i) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[5], (None, "a row without an id", None, None, None)]
    return spark.createDataFrame(
        [r + ("mine", 7) for r in rows],
        "doc_id long, text string, lang string, source string, n_chars long, kind string, n_tokens int")
