"""Nearest neighbours by cosine over learned partitions.

A neighbour graph of a sample is cut into balanced parts that keep neighbours
together. A small network learns to tell from a vector in which parts its
neighbours lie. Every vector is filed under its most probable part; a query
visits its most probable ones and ranks all their vectors exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlewatch.runtime import materialize

_HIDDEN = 64


@dataclass
class Router:
    """The network from unit vectors to parts, and how many parts a query visits."""

    layers: list[np.ndarray]
    visits: int

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        logits = np.maximum(vectors @ w1 + b1, 0) @ w2 + b2
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """The nearest rows of each row of unit vectors, itself left out."""
    out = np.empty((len(vectors), neighbours), dtype=np.int64)
    for start in range(0, len(vectors), 1024):
        near = vectors[start : start + 1024] @ vectors.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        out[start : start + 1024] = np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, slack: float = 1.1, rounds: int = 12) -> np.ndarray:
    """A part for every row such that few graph edges cross, none over ``slack`` times its share.

    Starts from equal halves along the widest direction, over and over, then
    moves rows to the part most of their neighbours are in, best moves first.
    """
    part = np.zeros(len(vectors), dtype=np.int64)
    for _ in range(parts.bit_length() - 1):
        halved = np.zeros_like(part)
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            centred = vectors[rows] - vectors[rows].mean(axis=0)
            widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halved[rows[np.argsort(centred @ widest, kind="stable")[len(rows) // 2 :]]] = 1
        part = 2 * part + halved
    most = int(np.ceil(slack * len(part) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(part), parts), dtype=np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(part)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        wish = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(part)), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[wish[row]] < most:
                sizes[part[row]] -= 1
                sizes[wish[row]] += 1
                part[row] = wish[row]
                moved += 1
        if not moved:
            break
    return part


def _train(vectors: np.ndarray, goals: np.ndarray, epochs: int = 30, rate: float = 3e-3) -> list[np.ndarray]:
    random = np.random.RandomState(3)
    width, parts = vectors.shape[1], goals.shape[1]
    layers = [random.randn(width, _HIDDEN) * (2 / width) ** 0.5 * 3, np.zeros(_HIDDEN)]
    layers += [random.randn(_HIDDEN, parts) * 0.1, np.zeros(parts)]
    mean, square, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(vectors)), len(vectors) // 256 + 1):
            hidden = np.maximum(vectors[rows] @ layers[0] + layers[1], 0)
            error = (Router(layers, 1).chances(vectors[rows]) - goals[rows]) / len(rows)
            back = (error @ layers[2].T) * (hidden > 0)
            step += 1
            for k, slope in enumerate([vectors[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                layers[k] = layers[k] - rate * (mean[k] / (1 - 0.9**step)) / (
                    np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                )
    return layers


def fit_router(vectors: np.ndarray, parts: int, neighbours: int = 10, recall: float = 0.95) -> Router:
    """Fit on a sample; a query visits as many parts as find ``recall`` of a held-out fifth's neighbours."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = neighbour_graph(vectors, min(neighbours, len(vectors) - 1))
    part = balanced_parts(vectors, graph, parts)
    goals = np.zeros((len(vectors), parts))
    np.add.at(goals, (np.repeat(np.arange(len(part)), graph.shape[1]), part[graph].ravel()), 1 / graph.shape[1])
    unseen = np.random.RandomState(9).rand(len(vectors)) < 0.2
    router = Router(_train(vectors[~unseen], goals[~unseen]), parts)
    chances = router.chances(vectors)
    filed = chances.argmax(axis=1)
    order = np.argsort(-chances[unseen], axis=1)
    place = np.argsort(order, axis=1)
    needed = np.take_along_axis(place, filed[graph[unseen]], axis=1)
    reached = [(needed < v).mean() for v in range(1, parts + 1)]
    router.visits = 1 + int(np.argmax(np.array(reached) >= min(recall, reached[-1])))
    return router


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Exact ``(query, id, cosine)`` of the ``k`` nearest ids of each query but its own.

    An id that several rows have is as near as the nearest of them.
    """
    by_id = np.argsort(ids, kind="stable")
    rows, ids = rows[by_id], ids[by_id]
    firsts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    most = min(k, len(firsts))
    lengths = np.sqrt((rows * rows).sum(axis=1))
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        near = part @ rows.T / lengths
        near[query_ids[start : start + 256, None] == ids[None, :]] = -np.inf
        nearest_rows = near if len(firsts) == len(ids) else np.maximum.reduceat(near, firsts, axis=1)
        last = np.partition(nearest_rows, -most, axis=1)[:, -most]
        norms = np.sqrt((part * part).sum(axis=1))
        for i, query in enumerate(part):
            # Products of blocks may differ in the last digits between equal vectors.
            close = np.flatnonzero((near[i] >= last[i] - 1e-9 * norms[i]) & (near[i] > -np.inf))
            exact = (rows[close] * query).sum(axis=1) / (lengths[close] * norms[i])
            best = np.lexsort((ids[close], -exact))
            best = best[np.sort(np.unique(ids[close][best], return_index=True)[1])][:k]
            yield np.full(len(best), query_ids[start + i]), ids[close][best], exact[best]


def search_nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    sample: int = 16_384,
    parts: int | None = None,
    block: int = 16_384,
) -> DataFrame:
    """The ``k`` nearest rows of every row of ``vectors`` that ``is_query`` selects.

    Reads ``vec_id`` and ``vector``; other columns are ignored. Returns
    ``query_id, rank, vec_id, score``: cosines of the original vectors in double
    precision, nearest first, ties to the smaller id. A row is no neighbour of
    its own id, and rows that repeat an id count once. Vectors that are null,
    zero, or hold a null or non-finite component take no part, nor do those of
    another length than most of the sample. An empty table gives an empty result.

    There are ``parts`` parts, a power of two. By default their number grows with the
    square root of the table, from 2 at 256 rows to 64 at 262,144 and more. The router
    is fitted on at most ``sample`` vectors, chosen by the hash of their id. Parts of more than ``block`` rows or queries are searched block by block.
    """
    usable = vectors.where(_usable("vector") & F.col("vec_id").isNotNull())
    usable = usable.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks"))
    drawn = usable.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    lengths = [len(row.vector) for row in drawn]
    width = max(set(lengths), key=lambda n: (lengths.count(n), n)) if lengths else 0
    points = np.array([row.vector for row in drawn if len(row.vector) == width])
    if parts is None:
        parts = 1 << (min(64, max(1, isqrt(vectors.count()) // 8)).bit_length() - 1)
    router = fit_router(points, parts) if 1 < parts <= len(points) // 32 else None

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column("vector"))
            if router is None:
                order = np.zeros((len(rows), 1), dtype=np.int32)
            else:
                chances = router.chances(rows / np.linalg.norm(rows, axis=1, keepdims=True))
                order = np.argsort(-chances, axis=1, kind="stable")[:, : router.visits].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(order))], [*batch.schema.names, "parts"])

    schema = "vec_id long, vector array<double>, asks boolean, parts array<int>"
    filed = materialize(usable.where(F.size("vector") == width).mapInArrow(file, schema), "vector_parts")
    rows = filed.select("vec_id", "vector", F.col("parts")[0].alias("part"))
    asked = filed.where("asks").select("vec_id", "vector", F.explode("parts").alias("part"))
    # Both sides of a part are cut into blocks that meet pairwise.
    row_blocks = rows.groupBy("part").agg(F.floor((F.count(F.lit(1)) - 1) / block).alias("last_row_block"))
    ask_blocks = asked.groupBy("part").agg(F.floor((F.count(F.lit(1)) - 1) / block).alias("last_ask_block"))
    blocks = F.broadcast(row_blocks.join(ask_blocks, "part"))

    def cut(side: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(f"last_{own}_block") + 1)
        theirs = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"last_{other}_block")))
        names = [F.col("vec_id").alias(f"{own}_id"), F.col("vector").alias(f"{own}_vector"), F.col("part").alias("part")]
        return side.join(blocks, "part").select(*names, mine.alias(own), theirs.alias(other))

    def rank(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and rows.num_rows:
            queries, candidates = _matrix(asked["ask_vector"]), _matrix(rows["row_vector"])
            found = list(nearest(queries, asked["ask_id"].to_numpy(), candidates, rows["row_id"].to_numpy(), k))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, columns))))

    keys = ["part", "row", "ask"]
    found = (
        cut(asked, "ask", "row")
        .groupBy(*keys)
        .cogroup(cut(rows, "row", "ask").groupBy(*keys))
        .applyInArrow(rank, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
