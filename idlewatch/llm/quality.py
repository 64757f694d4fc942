"""Quality classifier on random-indexing word vectors.

Every word falls in two buckets, one for its letters and one for its shape
(case, digits, punctuation). A bucket's vector is the sum of fixed sparse
random vectors of the buckets seen next to it anywhere in the corpus, so it
needs no vocabulary and has a fixed size. A document is the mean over its
words; a network with one hidden layer turns that into a probability, whose
temperature is set on rows the network has not seen.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlewatch.llm.labelled import labelled_texts
from idlewatch.llm.words import WordBatch, as_text, slices, split_words, sum_by_text

_LETTERS, _SHAPES, _DIMS = 1536, 512, 32
_BUCKETS = _LETTERS + _SHAPES
_HIDDEN = 32
# Text that is split at a time; what this takes in memory is many times as large.
_SLICE_BYTES = 2 << 20
# Bytes by kind: lower case and non-ASCII letters, upper case, digits, the rest as they are.
_KINDS = bytes(
    ord("a") if chr(b).islower() or b > 127 else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b
    for b in range(256)
)
_shorten = re.compile(rb"(.)\1+", re.DOTALL).sub


def index_vectors() -> np.ndarray:
    """A sparse ternary vector for every bucket, the same in every process."""
    random = np.random.RandomState(7)
    return random.choice([-1.0, 0.0, 1.0], p=[0.1, 0.8, 0.1], size=(_BUCKETS, _DIMS))


def word_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letter bucket and the shape bucket of each word."""
    raw = [w.encode("utf-8", "surrogatepass") for w in words]
    letters = [zlib.crc32(b.lower().strip(b".,;:!?\"'()")) % _LETTERS for b in raw]
    shapes = [_LETTERS + zlib.crc32(_shorten(rb"\1", b.translate(_KINDS))) % _SHAPES for b in raw]
    return np.array(letters, dtype=np.int64), np.array(shapes, dtype=np.int64)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Random-indexing vectors of all buckets from all texts of ``docs``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_BUCKETS * _BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, part in slices(as_text(batch.column("text")), _SLICE_BYTES):
                words = split_words(part)
                owner = words.text_of_word()
                adjacent = owner[1:] == owner[:-1]
                kinds = [b[words.codes] for b in word_buckets(words.distinct)]
                for left in kinds:
                    for right in kinds:
                        pairs = left[:-1][adjacent] * _BUCKETS + right[1:][adjacent]
                        seen += np.bincount(pairs, minlength=len(seen))
        near = seen.reshape(_BUCKETS, _BUCKETS)
        sums = (near + near.T) @ index_vectors()
        used = np.flatnonzero(np.abs(sums).sum(axis=1))
        columns = [pa.array(used, pa.int32()), *(pa.array(sums[used, d]) for d in range(_DIMS))]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", *(f"d{d}" for d in range(_DIMS))])

    schema = "bucket int, " + ", ".join(f"d{d} double" for d in range(_DIMS))
    sums = docs.select("text").mapInArrow(count, schema).groupBy("bucket").agg(*(F.sum(f"d{d}") for d in range(_DIMS)))
    vectors = np.zeros((_BUCKETS, _DIMS))
    for bucket, *vector in sums.collect():
        vectors[bucket] = vector
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(words: WordBatch, vectors: np.ndarray) -> np.ndarray:
    """Per text the mean vector of letters and of shapes, its length and how often a word follows itself."""
    count = np.diff(words.offsets)
    letters, shapes = word_buckets(words.distinct)
    per_word = np.concatenate([vectors[letters], vectors[shapes]], axis=1)
    out = np.zeros((len(count), 2 * _DIMS + 2), dtype=np.float32)
    again = np.zeros(len(words.codes), dtype=np.float32)
    again[1:] = words.codes[1:] == words.codes[:-1]
    # A long text is summed in steps, which bounds the table of word vectors.
    for start in range(0, len(words.codes), 1 << 18):
        stop = min(start + (1 << 18), len(words.codes))
        offsets = np.clip(words.offsets, start, stop) - start
        out[:, :-2] += sum_by_text(per_word[words.codes[start:stop]], offsets)
    out[:, -1] = sum_by_text(again, words.offsets)
    out /= np.maximum(count, 1)[:, None]
    out[:, -2] = np.log1p(count)
    return out


@dataclass
class QualityModel:
    """Word vectors, feature scaling, network weights and temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def features(self, texts: pa.Array) -> np.ndarray:
        parts = [pool(split_words(part), self.vectors) for _, part in slices(texts, _SLICE_BYTES)]
        return np.concatenate(parts) if parts else np.zeros((0, 2 * _DIMS + 2), dtype=np.float32)

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.spread @ w1 + b1) @ w2 + b2[0]

    def probability(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.features(texts)) / self.temperature, -30, 30)))


def _train(features: np.ndarray, labels: np.ndarray, epochs: int = 40, rate: float = 3e-3) -> list[np.ndarray]:
    """Two layers by Adam on shuffled batches, with a little weight decay."""
    random = np.random.RandomState(11)
    inputs = features.shape[1]
    layers = [random.randn(inputs, _HIDDEN) / inputs**0.5, np.zeros(_HIDDEN), random.randn(_HIDDEN) * 0.1, np.zeros(1)]
    mean, square, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(labels)), len(labels) // 256 + 1):
            w1, b1, w2, b2 = layers
            hidden = np.tanh(features[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -30, 30))) - labels[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden**2)
            slopes = [features[rows].T @ back, back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
            step += 1
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * layers[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                layers[k] = layers[k] - rate * (mean[k] / (1 - 0.9**step)) / (
                    np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                )
    return layers


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = 20_000) -> QualityModel:
    """Fit on all texts of ``docs`` for word vectors and ``limit`` labelled ones for the network.

    ``labels`` has ``doc_id`` and a 0/1 column ``label``. Without any labelled
    text the model answers one half for everything.
    """
    model = QualityModel(context_vectors(docs), np.zeros(1), np.ones(1), [])

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = model.features(as_text(batch.column("text"))).astype(np.float32)
            rows = pa.array([r.tobytes() for r in pooled], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), rows], ["doc_id", "label", "row"])

    sample = labelled_texts(docs, labels, label, limit).mapInArrow(features, "doc_id long, label int, row binary")
    rows = sorted(sample.collect())
    width = 2 * _DIMS + 2
    if not rows:
        model.layers = [np.zeros((width, _HIDDEN)), np.zeros(_HIDDEN), np.zeros(_HIDDEN), np.zeros(1)]
        return model
    inputs = np.frombuffer(b"".join(r.row for r in rows), dtype=np.float32).reshape(-1, width)
    answers = np.array([r.label for r in rows], dtype=np.float64)
    model.centre, model.spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    unseen = np.random.RandomState(5).rand(len(rows)) < 0.2
    model.layers = _train((inputs[~unseen] - model.centre) / model.spread, answers[~unseen])
    if unseen.any():
        logits = model.logits(inputs[unseen])
        grid = np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.where(answers[unseen] == 1, -1, 1) * logits / t).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The probability that a text is good, from the whole text; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(as_text(texts)).astype(np.float64))

    return score(F.col(text))
