import corpus_pipeline
import pytest
from text_samples import sentences


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    copied, clean, unnamed, other = (" ".join(f"{name}{i}" for i in range(40)) for name in ("copied", "clean", "unnamed", "other"))
    rows = [(5, copied), (2, copied), (5, clean), (7, other), (7, other), (None, unnamed), (None, unnamed), (None, other),
            (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(2, copied), (5, clean), (7, other), (None, unnamed), (8, None), (9, "")], key=str)


@pytest.fixture()
def folder(spark, scratch):
    """A folder of small tables, all made up: 300 documents of three sources, a benchmark and labels."""
    texts = sentences(11, 300, 80, 3000)
    passage = " ".join(f"quiz{i}" for i in range(15))
    texts[7], texts[8] = f"before {passage} after", f"{texts[9]}"
    docs = [(i, text, "en", "abc"[i % 3 if i % 5 else 0], len(text)) for i, text in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string"),
        "labels": spark.createDataFrame([(i, 1, i % 2) for i in range(0, 300, 3)], "doc_id long, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_contaminated_rows_go_whatever_their_ids(spark, folder):
    passage = " ".join(f"Quiz{i}," for i in range(15))
    rows = [(None, passage), (None, "clean"), (4, f"x {passage}"), (4, "clean too"), (5, None), (6, "")]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, "clean"), (4, "clean too"), (5, None), (6, "")], key=str)


def test_token_files_follow_the_mixture(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.mix(spark, docs, folder).write.parquet(f"{folder}/mixed")
    mixed = spark.read.parquet(f"{folder}/mixed")
    assert {r.doc_id for r in mixed.collect()} == set(range(300)) and mixed.columns == docs.columns
    written = corpus_pipeline.write_tokens(spark, mixed, folder).orderBy("start").collect()
    assert [r.doc_id for r in written] == [r.doc_id for r in mixed.orderBy("_metadata.file_name", "_metadata.row_index").collect()]
    sources = {r.doc_id: r.source for r in mixed.collect()}
    early = [sources[r.doc_id] for r in written[:100]]
    assert {"a", "b", "c"} == set(early) and early != sorted(early)


def test_all_stages_together(spark, folder):
    ids = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert ids and 7 not in ids and len(ids & {8, 9}) <= 1


def test_no_documents(spark, folder, scratch):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/empty/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").collect() == []
