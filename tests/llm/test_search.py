"""Secrets and nearest vectors against plain Python versions. All keys here are made up."""

from __future__ import annotations

import random
import re
import string
import time

import numpy as np
from pyspark.sql import functions as F

from idlewatch.llm import vector_search
from idlewatch.llm.secret_scan import KINDS, scan_secrets
from idlewatch.llm.vector_search import search_nearest
from tests.conftest import data_dir
from tests.llm.conftest import prose

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known_spans(text: str) -> list[tuple]:
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_known_formats(spark, odd_docs, no_docs):
    hexa = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
    texts = [
        f'😀 Token = "{hexa}" and {hexa}', "password=token: abcdefgh", "api_key:'a' secret : x.y=z-1", "AKIAAKIA" + "A1" * 9,
        "AKIASHORT AKIA" + "Q" * 16, hexa * 40_000, "passwd=" * 300 + "abcdef", "", None, "é" * 30 + "SECRET==a/b+c=d", "ſecret=abcdefgh",
    ]
    rows = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = rows.unionByName(odd_docs.select("doc_id", "text"))
    for r in rows.join(scan_secrets(rows), "doc_id").collect():
        assert [tuple(s) for s in r.spans if s.kind < 3] == known_spans(r.text or "")
    assert scan_secrets(no_docs).count() == 0


def test_long_texts_with_many_matches(spark):
    """Each made-up line of a long log holds a hexadecimal string, and some an assignment."""
    draw = random.Random(3)
    lines = [("token=" if i % 3 == 0 else "id ") + f"{draw.getrandbits(128):032x}" + " /var/log/some/path" for i in range(30_000)]
    text = "\n".join(lines)
    started = time.monotonic()
    spans = scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert time.monotonic() - started < 60
    assert [tuple(s) for s in spans if s.kind < 3] == known_spans(text)


def test_random_strings_are_found_and_ordinary_ones_left(spark):
    draw = random.Random(6)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=n)) for n in [32, 40, 40, 48, 64] * 8]
    ordinary = ["antermolinkaouresti" * 2, "path/to/some-long_directory/name", string.ascii_lowercase + string.digits, "A" * 40, "=" * 40]
    texts = [f"made up key {k} here" for k in keys] + [f"see {o} there" for o in ordinary] * 8
    texts = [f"{t} {prose(i, 200)}" for i, t in enumerate(texts)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    flagged = {r.doc_id: r.spans for r in scan_secrets(rows).where(F.size("spans") > 0).collect()}
    assert all(s.kind == KINDS.index("random") for spans in flagged.values() for s in spans)
    assert sum(i in flagged for i in range(len(keys))) >= 0.95 * len(keys)
    assert not [i for i in flagged if i >= len(keys)]
    assert all(texts[i][s.start : s.end] == keys[i] for i, spans in flagged.items() for s in spans)


def test_random_keys_of_every_encoding_are_found(spark):
    digits, upper, lower = string.digits, string.ascii_uppercase, string.ascii_lowercase
    encodings = [digits, digits + "ABCDEF", upper + "234567", lower + "234567", digits + upper, digits + lower]
    encodings += [digits + upper + lower, digits + upper + lower + "+/"]
    draw = random.Random(7)
    drawn = [(e, n) for e in range(len(encodings)) for n in (40, 64, 128) for _ in range(20)]
    # Made-up keys in made-up prose, which is long enough to keep digits as rare as in ordinary text.
    texts = [f"{prose(i, 400)} {''.join(draw.choices(encodings[e], k=n))} here" for i, (e, n) in enumerate(drawn)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    flagged = {r.doc_id for r in scan_secrets(rows).where(F.size("spans") > 0).collect()}
    for case in sorted(set(drawn)):
        assert sum(i in flagged for i, d in enumerate(drawn) if d == case) >= 18, case


def test_short_random_keys_are_found(spark):
    draw = random.Random(9)
    # Made-up keys in made-up prose; the rows after them hold ordinary strings of the same length.
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=n)) for n in (16, 17, 18, 19) for _ in range(25)]
    ordinary = ["antermolinkaourest", "path/to/some-file", "SOME_LONG_SETTING", "2024-01-15-report", "SomeLongSettingName"] * 5
    texts = [f"{prose(i, 300)} {k} here" for i, k in enumerate(keys + ordinary)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    flagged = {r.doc_id for r in scan_secrets(rows).where(F.size("spans") > 0).collect()}
    assert sum(i in flagged for i in range(len(keys))) >= 0.9 * len(keys)
    assert not [texts[i][-30:] for i in flagged if i >= len(keys)]


def plain_nearest(rows: dict, k: int) -> dict:
    ids = np.array(sorted(rows))
    points = np.array([rows[i] for i in ids])
    norms = np.sqrt((points**2).sum(axis=1))
    out = {}
    for q in ids[ids % 50 == 0]:
        score = (points * rows[q]).sum(axis=1) / (norms * np.sqrt((rows[q] ** 2).sum()))
        score[ids == q] = -np.inf
        out[q] = [(int(ids[i]), float(score[i])) for i in np.lexsort((ids, -score))[:k] if score[i] > -np.inf]
    return out


def test_exact_with_one_part_and_odd_vectors(spark):
    draw = np.random.RandomState(8)
    rows = {i: draw.randn(8) for i in range(400)}
    rows |= {i: rows[7] for i in range(400, 700)}
    odd = [(1000, None), (1050, [0.0] * 8), (1100, [None] * 8), (1150, [float("nan")] * 8), (1200, [float("inf")] * 8), (1250, [1.0]), (None, [1.0] * 8)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()] + odd, "vec_id long, vector array<double>")
    found = search_nearest(frame.withColumn("part", F.lit("x")), F.col("vec_id") % 50 == 0, parts=1, block=150).orderBy("query_id", "rank").collect()
    want = plain_nearest(rows, 5)
    assert [(r.query_id, r.vec_id) for r in found] == [(q, i) for q in sorted(want) for i, _ in want[q]]
    assert np.allclose([r.score for r in found], [s for q in sorted(want) for _, s in want[q]], atol=1e-14)
    assert search_nearest(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_repeated_ids_are_one_neighbour(spark):
    draw = np.random.RandomState(4)
    rows = {i: draw.randn(8) for i in range(200)}
    want = plain_nearest(rows, 5)
    # The nearest id of every query has six more rows, and others with opposite vectors.
    repeats = [(near[0][0], v) for near in want.values() for v in [rows[near[0][0]]] * 6]
    repeats += [(near[0][0], -rows[q]) for q, near in want.items()]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in [*rows.items(), *repeats]], "vec_id long, vector array<double>")
    found = search_nearest(frame, F.col("vec_id").isin([int(q) for q in want])).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(q, i) for q in sorted(want) for i, _ in want[q]]


def test_recall_over_learned_parts(spark):
    draw = np.random.RandomState(5)
    centres = draw.randn(40, 16)
    rows = {i: centres[i % 40] + 0.5 * draw.randn(16) for i in range(6000)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id long, vector array<double>")
    found = {(r.query_id, r.vec_id) for r in search_nearest(frame, F.col("vec_id") % 50 == 0, parts=8).collect()}
    want = {(q, i) for q, near in plain_nearest(rows, 5).items() for i, _ in near}
    assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)


def test_small_and_larger_tables_have_several_parts(spark, monkeypatch):
    fitted = []
    fit = vector_search.fit_router
    monkeypatch.setattr(vector_search, "fit_router", lambda points, parts: fitted.append(parts) or fit(points, parts))
    whole = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").selectExpr("vec_id", "embedding AS vector")
    for frame in (whole.where("vec_id < 600"), whole):
        found = {(r.query_id, r.vec_id) for r in search_nearest(frame, F.col("vec_id") % 50 == 0).collect()}
        rows = {r.vec_id: np.array(r.vector, dtype=float) for r in frame.collect() if r.vector and None not in r.vector}
        rows = {i: v for i, v in rows.items() if np.isfinite(v).all() and v.any()}
        want = {(q, i) for q, near in plain_nearest(rows, 5).items() for i, _ in near}
        assert len(found & want) >= 0.9 * len(want)
    assert 1 < fitted[0] < fitted[1]
