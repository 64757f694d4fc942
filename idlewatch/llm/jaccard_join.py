"""Near-duplicate texts by an exact Jaccard join of their shingles.

Two sets whose similarity reaches the threshold share a token among the first
few of each, whatever order all tokens are put in. Here that is asked of several
orders at once: frequent tokens come last in all of them, and equally frequent
ones come in a different order each time. Only pairs that pass under every order
have their whole sets compared.

Equal sets are folded first. Sets that meet the same others form clusters, whose
members are compared inside a task, so the many pairs of a group of near copies are
never listed. Pairs between clusters are listed and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlewatch.llm.components import connected_components, spanning_links
from idlewatch.llm.words import as_text, slices, split_words
from idlewatch.runtime import materialize

ORDERS = 3
# Tokens are counted in so many cells; cells of a block travel together.
_CELLS, _BLOCK = 1 << 20, 1 << 14
_ALL_ORDERS = (1 << ORDERS) - 1
# What a cluster may hold before it is cut, and how many tokens are compared at a time.
_SETS_AT_ONCE, _SHINGLES_AT_ONCE, _COLUMNS = 1024, 1 << 19, 4096
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PRINTS = "doc_id long, n_shingles long, set_id long, parity array<long>, block int, counts binary"


def _mix(values: np.ndarray, seed: int) -> np.ndarray:
    """Another 64-bit hash of 64-bit hashes, different for every ``seed``."""
    mixed = (values ^ np.uint64(xxhash.xxh64_intdigest(b"", seed))) * _ODD
    mixed ^= mixed >> np.uint64(32)
    return mixed * _ODD


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Of every text the sorted 64-bit hashes of its distinct shingles.

    A-Z count as lower case. Words lie between ASCII white space; a text with
    fewer than ``shingle_words`` is one shingle, and one without any has none.
    """
    for _, part in slices(texts):
        words = split_words(pc.ascii_lower(part))
        hashes = np.array([xxhash.xxh64_intdigest(w.encode()) for w in words.distinct], dtype=np.uint64)
        filled = np.array([bool(w) for w in words.distinct], dtype=bool)[words.codes]
        offsets = np.concatenate([[0], np.cumsum(filled)])[words.offsets]
        codes = hashes[words.codes[filled]]
        whole = codes[: max(len(codes) - shingle_words + 1, 0)].copy()
        for k in range(1, shingle_words):
            whole = _mix(whole, 0) + codes[k : len(whole) + k]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if end - start >= shingle_words:
                yield np.unique(whole[start : end - shingle_words + 1])
            else:
                short = codes[start:end]
                yield np.array([xxhash.xxh64_intdigest(short.tobytes(), 1)][: len(short)], dtype=np.uint64)


def _set_id(shingles: np.ndarray) -> int | None:
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Bits of which no more differ between two sets than tokens do, a power of two near the size of the set.

    Each says whether an odd number of tokens falls on it.
    """
    bits = max(64, 1 << len(shingles).bit_length())
    places = (shingles >> np.uint64(32)).astype(np.int64) & (bits - 1)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(bool)).view(np.int64)


def _differing_bits(a: str, b: str) -> Column:
    """How many parity bits differ; the longer column is folded first, and 0 stands for sizes further apart."""
    xor = lambda x, y: x.bitwiseXOR(y)

    def fitted(bits: str, other: str) -> Column:
        half = (F.size(bits) / 2).cast("int")
        folded = F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), xor)
        return F.when(F.size(bits) == 2 * F.size(other), folded).otherwise(F.col(bits))

    differing = F.zip_with(fitted(a, b), fitted(b, a), lambda x, y: F.bit_count(xor(x, y)))
    return F.coalesce(F.aggregate(differing, F.lit(0), lambda total, bits: total + bits), F.lit(0))


def _set_prints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Size, id and parity bits of every row's set, and how often the tokens of each cell occur."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_id": pa.int64(), "parity": pa.list_(pa.int64()), "block": pa.int32(), "counts": pa.binary()}
        schema = pa.schema(list(kinds.items()))
        cells = np.zeros(_CELLS, dtype="<u4")
        for batch in batches:
            sizes, ids, parity = [], [], []
            for shingles in shingle_sets(as_text(batch.column("text")), shingle_words):
                np.add.at(cells, (shingles % _CELLS).astype(np.int64), 1)
                sizes.append(len(shingles))
                ids.append(_set_id(shingles))
                parity.append(_parity(shingles))
            none = pa.nulls(len(ids))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(parity, kinds["parity"])]
            yield pa.RecordBatch.from_arrays([*columns, none.cast(pa.int32()), none.cast(pa.binary())], schema=schema)
        if cells.any():
            blocks = [{"block": i, "counts": part.tobytes()} for i, part in enumerate(cells.reshape(-1, _BLOCK))]
            yield pa.RecordBatch.from_pylist(blocks, schema=schema)

    return docs.select("doc_id", "text").mapInArrow(compute, _PRINTS)


def _frequencies(prints: DataFrame) -> np.ndarray:
    """How frequent the tokens of each cell are, from 0 to 255 in equal ratios."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, dtype="<u4").astype(np.int64)
        if totals:
            classes = [(8 * np.log2(t + 1)).astype(np.uint8).tobytes() for t in totals.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(classes, pa.binary())], ["block", "classes"])

    blocks = prints.where("block IS NOT NULL").select("block", "counts").repartition("block")
    out = np.zeros((_CELLS // _BLOCK, _BLOCK), dtype=np.uint8)
    for block, classes in blocks.mapInArrow(add, "block int, classes binary").collect():
        out[block] = np.frombuffer(classes, dtype=np.uint8)
    return out.ravel()


def _first_tokens(docs: DataFrame, shingle_words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """``set_id, token, orders``: what comes first in each distinct set, and under which orders (as bits)."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for shingles in shingle_sets(as_text(batch.column("text")), shingle_words):
                set_id = _set_id(shingles)
                if set_id is None or set_id in found:
                    continue
                first = len(shingles) - -(-percent * len(shingles) // 100) + 1
                late = frequencies[shingles % _CELLS].astype(np.uint64) << np.uint64(56)
                orders = np.zeros(len(shingles), dtype=np.uint64)
                for order in range(ORDERS):
                    rank = late | (_mix(shingles, order + 1) >> np.uint64(8))
                    orders[np.argpartition(rank, first - 1)[:first]] |= np.uint64(1 << order)
                chosen = orders > 0
                found[set_id] = ((shingles[chosen] & ~np.uint64(_ALL_ORDERS)) | orders[chosen]).view(np.int64)
            tokens = pa.array(list(found.values()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), tokens], ["set_id", "tokens"])

    sets = docs.select("text").mapInArrow(compute, "set_id long, tokens array<long>").dropDuplicates(["set_id"])
    # The lowest bits of a token say under which orders it is among the first.
    both = sets.select("set_id", F.explode("tokens").alias("both"))
    orders = F.col("both").bitwiseAND(_ALL_ORDERS).cast("int")
    return both.select("set_id", F.col("both").bitwiseAND(~_ALL_ORDERS).alias("token"), orders.alias("orders"))


def _under_all_orders(pairs: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that meet under every order, and how often (``shared``)."""
    met = pairs.groupBy("a", "b").agg(F.bit_or("orders").alias("met"), F.sum(F.bit_count("orders")).alias("shared"))
    return met.where(F.col("met") == _ALL_ORDERS).select("a", "b", "shared")


def _clusters(met: DataFrame) -> DataFrame:
    """``set_id, cluster``: sets that meet the same others under every order.

    Each set follows the one it shares most tokens with among the first of every
    token, so a group of near copies ends up together, whether they are linked or not.
    """
    common = F.col("orders").bitwiseAND(F.col("first.orders")).alias("orders")
    pairs = met.where("set_id <> first.set_id").select(F.col("set_id").alias("a"), F.col("first.set_id").alias("b"), common)
    follows = _under_all_orders(pairs).groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))
    return connected_components(follows).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))


def _pairs_between(met: DataFrame, clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different clusters that meet under every order and may be similar by size and parity."""
    token = Window.partitionBy("token")
    placed = met.join(clusters, "set_id", "left").withColumn("cluster", F.coalesce("cluster", "set_id"))
    placed = placed.withColumns({"usual": F.min_by("cluster", "set_id").over(token), "low": F.min("cluster").over(token), "high": F.max("cluster").over(token)})
    placed = materialize(placed.where("low <> high").select("set_id", "token", "orders", "cluster", "usual"), "jaccard_mixed")
    # Of two clusters one at least is not the usual one, so a large cluster never meets itself.
    left, right = placed.alias("l"), placed.where("cluster <> usual").alias("r")
    common = F.col("l.orders").bitwiseAND(F.col("r.orders"))
    apart = (F.col("l.token") == F.col("r.token")) & (F.col("l.cluster") != F.col("r.cluster"))
    both = left.join(right, apart & (common > 0))
    ends = [f("l.set_id", "r.set_id").alias(name) for f, name in ((F.least, "a"), (F.greatest, "b"))]
    pairs = _under_all_orders(both.select(*ends, common.alias("orders"))).select("a", "b")
    sized = lambda side: sets.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}"))
    pairs = pairs.join(sized("a"), "a").join(sized("b"), "b")
    pairs = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    differing = _differing_bits("parity_a", "parity_b")
    # Two sets with d different tokens have (n_a + n_b - d) / 2 in common.
    return pairs.where((100 - percent) * (F.col("n_a") + F.col("n_b")) >= (100 + percent) * differing).select("a", "b")


def _whole_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``cell, set_id, shingles`` for each of the ``cells`` that ``wanted`` has for a ``set_id``.

    ``least_id`` there is a row of ``docs`` with that set.
    """

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids, cells = (batch.column(c) for c in ("text", "set_id", "cells"))
            rows = {"cell": [], "set_id": [], "shingles": []}
            for shingles, set_id, to in zip(shingle_sets(as_text(texts), shingle_words), ids.to_pylist(), cells.to_pylist()):
                # Another row may have the same id and not the same text.
                if _set_id(shingles) == set_id:
                    rows["cell"] += to
                    rows["set_id"] += [set_id] * len(to)
                    rows["shingles"] += [shingles.tobytes()] * len(to)
            kinds = (pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(rows.values(), kinds)], list(rows))

    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("least_id")))
    return texts.select("text", "set_id", "cells").mapInArrow(compute, "cell long, set_id long, shingles binary")


def _links_of_pairs(pairs: DataFrame, docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` whose whole sets are similar enough."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets, "set_id")
    asked = asked.select("set_id", "least_id", F.array(F.lit(0).cast("long")).alias("cells"))
    # Few sets are asked for as a rule; once stored, Spark knows how many and need not shuffle all texts for them.
    whole = _whole_sets(docs, materialize(asked, "jaccard_asked"), shingle_words)
    whole = materialize(whole, "jaccard_sets")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.join(whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
    sides = sides.join(whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
    return sides.mapInArrow(compare, "a long, b long")


def _similar_rows(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``sets`` that are similar enough."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    rows, token = rows[shared[token]], (np.cumsum(shared) - 1)[token[shared[token]]]
    order = np.argsort(token, kind="stable")
    rows, token = rows[order], token[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        low, high = np.searchsorted(token, [start, start + _COLUMNS])
        has = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        has[rows[low:high], token[low:high] - start] = 1
        both += has @ has.T
    near = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    return np.nonzero(np.triu(near, 1))


def _links_in_clusters(clusters: DataFrame, docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that connect all similar sets of the same cluster.

    Sets of a cluster are compared in a task, which passes on one link for each
    set at most. A large cluster is cut into parts that meet pairwise.
    """
    sized = clusters.join(sets, "set_id")
    parts = sized.groupBy("cluster").agg(
        F.greatest(F.floor(F.count(F.lit(1)) / _SETS_AT_ONCE), F.floor(F.sum("n_shingles") / _SHINGLES_AT_ONCE)).alias("last")
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("last") + 1)
    cell = lambda other: F.xxhash64("cluster", F.least(own, other), F.greatest(own, other))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), "last"), cell).alias("cells")
    whole = _whole_sets(docs, sized.join(parts, "cluster").select("set_id", "least_id", cells), shingle_words)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist()))
        for _, own in groupby(rows, key=itemgetter(0)):
            _, ids, shingles = zip(*own)
            near = _similar_rows([np.frombuffer(s, dtype=np.uint64) for s in shingles], percent)
            ids = np.array(ids, dtype=np.int64)
            links = spanning_links(*(ids[side] for side in near))
            if len(links[0]):
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in links], ["a", "b"])

    return whole.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def similar_texts(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar texts that every row of ``docs`` belongs to.

    Two texts are linked if their sets of shingles have at least ``percent``
    hundredths of their union in common. Reads ``doc_id`` and ``text``; other
    columns are ignored. Returns ``doc_id, n_shingles, component_id``, the last
    being the smallest id that can be reached over links, the row's own included.
    A text without words, or null, has no shingles and is linked with nothing. Rows
    that repeat an id are linked through each of their texts; a row without an id has
    the group's smallest id, or none. An empty table gives an empty result.

    Sets and shingles are told apart by 64-bit hashes.
    """
    prints = materialize(_set_prints(docs, shingle_words), "jaccard_prints")
    rows = prints.where("block IS NULL").select("doc_id", "n_shingles", "set_id", "parity")
    sets = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity"))
    sets = materialize(sets, "jaccard_distinct")

    token = Window.partitionBy("token")
    tokens = _first_tokens(docs, shingle_words, percent, _frequencies(prints))
    met = tokens.withColumns({"first": F.min(F.struct("set_id", "orders")).over(token), "last_id": F.max("set_id").over(token)})
    met = materialize(met.where("first.set_id <> last_id").drop("last_id"), "jaccard_tokens")
    clusters = materialize(_clusters(met), "jaccard_clusters")
    pairs = materialize(_pairs_between(met, clusters, sets, percent), "jaccard_pairs")

    links = _links_in_clusters(clusters, docs, sets, shingle_words, percent)
    links = links.unionByName(_links_of_pairs(pairs, docs, sets, shingle_words, percent))

    found = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group_id"))
    grouped = sets.drop("parity").join(found, "set_id", "left").withColumn("group_id", F.coalesce("group_id", "set_id"))
    grouped = materialize(grouped, "jaccard_groups")
    least = grouped.groupBy("group_id").agg(F.min("least_id").alias("component_id"))
    answers = grouped.join(least, "group_id").select("set_id", "component_id")
    return rows.join(answers, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
