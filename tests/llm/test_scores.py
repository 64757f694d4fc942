"""Quality, language and toxicity: accuracy on rows held out, and odd rows."""

from __future__ import annotations

import numpy as np

from idlewatch.llm import jobs
from idlewatch.llm.language import identify_language, sample_dictionaries
from idlewatch.llm.quality import fit_quality, quality_score
from idlewatch.llm.toxicity import fit_ordinal, fit_severity, score_severity
from tests.conftest import data_dir
from tests.llm.conftest import prose


def held_out(spark, folder: str, scored, label: str):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    return scored.where("held_out").join(labels, "doc_id").toPandas()


def test_quality_on_held_out_rows(spark):
    folder = data_dir("sf0.1")
    rows = held_out(spark, folder, jobs.quality_scores(spark, folder), "quality")
    assert rows.score.between(0, 1).all()
    assert (rows.predicted == rows.quality).mean() > 0.97


def test_toxicity_on_held_out_rows(spark):
    folder = data_dir("sf0.1")
    rows = held_out(spark, folder, jobs.toxicity_severity(spark, folder), "toxic")
    assert rows[rows.toxic == 1].predicted.mean() > 0.85
    assert rows[rows.toxic == 0].predicted.mean() < 0.02
    assert rows[rows.toxic == 1].severity.mean() > 10 * rows[rows.toxic == 0].severity.mean()


def test_languages_on_held_out_rows(spark):
    folder = data_dir("sf0.1")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, folder).where("held_out").join(langs, "doc_id").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97
    assert (rows.lang == rows.lang_pred)[rows.confident].mean() > 0.99


def test_odd_rows_get_scores(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(30)] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    total = odd_docs.count()
    model = fit_quality(odd_docs, labels)
    scores = [r[0] for r in odd_docs.select(quality_score(model)).collect()]
    assert len(scores) == total and all(0 <= s <= 1 for s in scores)
    rated = score_severity(odd_docs, fit_severity(odd_docs, labels)).collect()
    assert len(rated) == total and all(0 <= r.severity <= 3 for r in rated)
    found = {r.doc_id: r for r in identify_language(odd_docs, sample_dictionaries(odd_docs)).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {300, 301, 302}
    assert {r.lang_pred for r in found.values()} <= {"en", "fr", "und"}


def test_nothing_to_learn_from(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r[0] for r in odd_docs.select(quality_score(fit_quality(no_docs, labels))).collect()} == {0.5}
    assert all(r.severity < 0.01 for r in score_severity(odd_docs, fit_severity(odd_docs, labels)).collect())
    assert {r.lang_pred for r in identify_language(odd_docs, {}).collect()} == {"und"}
    assert identify_language(no_docs, {"en": b"some text"}).count() == 0


def test_ordinal_weights_and_thresholds():
    draw = np.random.RandomState(4)
    present = (draw.rand(3000, 6) < 0.4).astype(np.float32)
    weights, bounds = np.array([3.0, 2.0, 1.0, 0.0, 0.0, -1.0]), np.array([1.0, 3.0, 4.5])
    noise = draw.logistic(size=3000)
    grades = ((present @ weights + noise)[:, None] > bounds).sum(axis=1)
    got, thresholds = fit_ordinal(present, grades, 3)
    assert np.abs(got - weights).max() < 0.5 and np.abs(thresholds - bounds).max() < 0.5


def test_dictionaries_hold_more_than_a_common_opening(spark):
    opening = prose(0, 400)
    texts = [(i, opening + f" own{i} " + prose(i, 1200), "en") for i in range(1, 60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    sample = sample_dictionaries(docs)["en"].decode()
    assert len(sample) > 20 * 1200
    assert len(sample_dictionaries(docs.where("doc_id = 1"), excerpt=100_000)["en"].decode()) == len(texts[0][1])
