"""Toxicity severity by cumulative-link ordinal regression.

Features are words and word beginnings that occur more often in toxic
documents. One set of weights places a document on a line; ordered thresholds
on that line separate the severity grades, so a term moves all grades alike.
The result is the expected grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlewatch.llm.labelled import labelled_texts
from idlewatch.llm.words import as_text, slices, split_words
from idlewatch.runtime import materialize

_letters = re.compile(r"[^\W\d_]+").findall
_PREFIXES = range(4, 9)


def terms_of(word: str) -> list[str]:
    """Letter runs of a word in lower case, and their first letters marked with a star."""
    runs = _letters(word.lower())
    return runs + [run[:n] + "*" for run in runs for n in _PREFIXES if len(run) >= n]


def term_presence(texts: pa.Array, numbers: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and number for the terms in ``numbers``."""
    rows, terms = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for first, part in slices(texts):
        words = split_words(part)
        known = {}
        for code, word in enumerate(words.distinct):
            hits = [numbers[t] for t in terms_of(word) if t in numbers]
            if hits:
                known[code] = hits
        if not known:
            continue
        has_hit = np.zeros(len(words.distinct), dtype=bool)
        has_hit[list(known)] = True
        at = np.flatnonzero(has_hit[words.codes])
        owner = np.searchsorted(words.offsets, at, side="right") - 1
        pairs = {(first + o, t) for o, c in zip(owner.tolist(), words.codes[at].tolist()) for t in known[c]}
        found = np.array(sorted(pairs), dtype=np.int64)
        rows.append(found[:, 0])
        terms.append(found[:, 1])
    return np.concatenate(rows), np.concatenate(terms)


@dataclass
class SeverityModel:
    """Terms with their weights, the thresholds between grades in order, and the
    probability of any toxicity from which on a document is flagged."""

    terms: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray
    cutoff: float = 0.5

    def at_least(self, position: np.ndarray) -> np.ndarray:
        """Per document the probability of each grade from 1 on, or a higher one."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - position[:, None], -30, 30)))


def fit_ordinal(present: np.ndarray, grades: np.ndarray, levels: int, steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ``levels`` ordered thresholds by Adam on the cumulative-link likelihood."""
    rows, width = present.shape
    # Most documents have no term at all; equal rows are fitted once, by their number.
    distinct, times = np.unique(np.column_stack([present, grades]), axis=0, return_counts=True)
    present, grades = distinct[:, :-1].astype(np.float32), distinct[:, -1].astype(np.int64)
    share_of_rows = times / rows
    # The first threshold and the logarithms of the gaps after it keep the order.
    params = np.concatenate([np.zeros(width), [2.0], np.zeros(levels - 1)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, gaps = params[:width], np.exp(params[width + 1 :])
        bounds = params[width] + np.concatenate([[0.0], np.cumsum(gaps)])
        edges = np.concatenate([[-30.0], bounds, [60.0]])
        position = present @ weights.astype(present.dtype)
        below, above = (1 / (1 + np.exp(-np.clip(edges[grades + k] - position, -30, 30))) for k in (0, 1))
        share = np.maximum(above - below, 1e-9)
        low, high = (p * (1 - p) / share * share_of_rows for p in (below, above))
        slope_bounds = np.array([low[grades == k + 1].sum() - high[grades == k].sum() for k in range(levels)])
        later = np.cumsum(slope_bounds[::-1])[::-1]
        slope = np.concatenate([present.T @ (high - low).astype(present.dtype) + 1e-4 * weights, later[:1], later[1:] * gaps])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return params[:width], params[width] + np.concatenate([[0.0], np.cumsum(np.exp(params[width + 1 :]))])


def fit_severity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", levels: int = 3, limit: int = 20_000, features: int = 512
) -> SeverityModel:
    """Fit on at most ``limit`` labelled documents and ``features`` terms.

    ``labels`` has ``doc_id`` and an integer column ``label``. A label that
    only says toxic or not is graded from 1 to ``levels`` by how many telling terms
    a toxic document has; a label with higher grades is taken as it is. Without
    a toxic example every document has severity near 0.
    """
    sample = materialize(labelled_texts(docs, labels, label, limit), "toxicity_sample")

    def list_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, grade in zip(as_text(batch.column("text")).to_pylist(), batch.column("label").to_pylist()):
                terms = list({t for w in set(text.split()) for t in terms_of(w)})
                toxic = np.full(len(terms), int(grade > 0), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(toxic)], ["term", "toxic"])

    size, toxic_size = sample.agg(F.count(F.lit(1)), F.sum((F.col("label") > 0).cast("long"))).first()
    if not toxic_size:
        return SeverityModel({}, np.zeros(0), np.arange(10.0, 10.0 + levels))
    share = toxic_size / size
    counts = sample.select("text", "label").mapInArrow(list_terms, "term string, toxic long").groupBy("term")
    # How far the toxic count exceeds its expectation, in standard deviations.
    excess = (F.col("toxic") - F.col("docs") * share) / F.sqrt(F.col("docs") * share * (1 - share) + F.lit(1.0))
    chosen = (
        counts.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("docs"))
        .where("docs >= 3")
        .select("term", excess.alias("excess"))
        .where("excess > 3")
        .orderBy(F.desc("excess"), "term")
        .limit(features)
        .collect()
    )
    numbers = {row.term: i for i, row in enumerate(chosen)}

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            present = np.zeros((batch.num_rows, len(numbers)), dtype=np.uint8)
            present[term_presence(as_text(batch.column("text")), numbers)] = 1
            rows = pa.array([r.tobytes() for r in present], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), rows], ["doc_id", "label", "row"])

    rows = sorted(sample.mapInArrow(mark, "doc_id long, label int, row binary").collect())
    present = np.frombuffer(b"".join(r.row for r in rows), dtype=np.uint8).reshape(len(rows), -1).astype(np.float32)
    grades = np.array([r.label for r in rows], dtype=np.int64)
    if grades.max() == 1 and levels > 1:
        amount = present.sum(axis=1)
        cuts = np.quantile(amount[grades == 1], np.arange(1, levels) / levels)
        grades = np.where(grades == 1, 1 + np.searchsorted(cuts, amount, side="left"), 0)
    else:
        levels = int(grades.max())
    weights, thresholds = fit_ordinal(present, np.maximum(grades, 0), levels)
    model = SeverityModel(numbers, weights, thresholds)
    model.cutoff = _best_cutoff(model.at_least(present @ weights)[:, 0], grades > 0)
    return model


def _best_cutoff(scores: np.ndarray, toxic: np.ndarray) -> float:
    """Halfway between neighbouring scores where the F1 of the flagged documents is best."""
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    ends = np.append(ranked[1:] < ranked[:-1], True)
    at = int(np.argmax(np.where(ends, f1, -1)))
    return float((ranked[at] + (ranked[at + 1] if at + 1 < len(ranked) else 0)) / 2)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The expected severity of every row of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    severity`` (from 0 to the highest grade), ``score`` (the probability of any
    toxicity), ``grade`` (how many thresholds the document has passed with a
    probability of one half) and ``flagged`` (the score reaches the model's cutoff).
    Whole texts count; null and empty ones have no term.
    """

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = np.zeros(batch.num_rows)
            rows, terms = term_presence(as_text(batch.column("text")), model.terms)
            np.add.at(position, rows, model.weights[terms])
            chance = model.at_least(position)
            columns = [chance.sum(axis=1), chance[:, 0], (chance >= 0.5).sum(axis=1).astype(np.int32)]
            columns.append(chance[:, 0] >= model.cutoff)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "severity", "score", "grade", "flagged"]
            )

    schema = "doc_id long, severity double, score double, grade int, flagged boolean"
    return docs.select("doc_id", "text").mapInArrow(rate, schema)
