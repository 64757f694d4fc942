"""All stages together on small tables. All texts are made up for the tests."""

import pytest

import corpus_pipeline
from idlewatch.llm.jobs import MIX_SHARE, MIX_WEIGHTS
from idlewatch.llm.mixing import mix_sources
from tests.llm.conftest import SCHEMA, prose


def _tables(spark, folder, docs):
    labels = [(i, int(i % 4 > 0), 0) for i in range(0, 60, 2)]
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture
def small_docs(spark):
    rows = [(i, prose(i, 30 + i), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100 + i, prose(5, 35), "en", "s2", 1) for i in range(10)] + [(200, None, None, None, None)]
    return spark.createDataFrame([(*r, f"row{r[0]}", 7) for r in rows], f"{SCHEMA}, row_number string, row_hash int")


def test_copies_go_and_other_columns_stay(spark, small_docs):
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, small_docs, "")
        assert kept.columns == small_docs.columns
        rows = kept.collect()
        assert len(rows) == 61 and all(r.row_number == f"row{r.doc_id}" and r.row_hash == 7 for r in rows)


def test_run_packs_what_the_stages_keep(spark, small_docs, tmp_path):
    pieces = corpus_pipeline.run(spark, _tables(spark, tmp_path, small_docs)).collect()
    assert {"doc_id", "sequence_id", "ids"} <= set(pieces[0].asDict())
    assert len({p.doc_id for p in pieces} & {5, *range(100, 110)}) <= 1
    assert all(4 * p.length == len(p.ids) for p in pieces)


def test_run_on_an_empty_table(spark, small_docs, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, small_docs.limit(0))).count() == 0


def test_no_document_is_taken_more_often_than_allowed(spark):
    """The second source gets twice its size, and has documents without words."""
    rows = [(i, prose(i, 100), "en", "a", 1) for i in range(20)]
    rows += [(100 + i, text, "en", "b", 1) for i, text in enumerate(["one two", "", None, " "])]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), (1, 1), 1.5).collect()
    assert max(r.passes for r in mixed) <= 2
    assert mix_sources(spark.createDataFrame(rows, SCHEMA), MIX_WEIGHTS, MIX_SHARE).count() == 24
