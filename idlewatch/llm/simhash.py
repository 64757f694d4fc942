"""SimHash near-duplicate detection by the generalised pigeonhole principle.

A fingerprint is the bitwise majority over the hashes of a text's shingles. Two
fingerprints that differ in at most ``t`` bits, cut into parts with thresholds
``t_i`` that add up to ``t - parts + 1``, agree within ``t_i`` bits on some
part. Bits that go together share a part, and the thresholds are chosen by
dynamic programming on the candidates and probes they are expected to cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlewatch.llm.components import connected_components, spanning_links
from idlewatch.llm.words import as_text
from idlewatch.runtime import materialize

_SEED = 42
_SHINGLES_AT_ONCE = 1 << 20
# A probe that travels to its block costs about as much as comparing this many pairs.
_PROBE_COST = 200
_LINKS_AT_ONCE = 1 << 20
# Byte value -> its eight bits, highest first, each in a byte of its own.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def _add_bits(hashes: np.ndarray, counts: np.ndarray) -> None:
    """Add to ``counts`` how many of the 64-bit ``hashes`` have each bit, highest first."""
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    for start in range(0, len(octets), 255):
        lanes = _SPREAD[octets[start : start + 255]].sum(axis=0)
        counts += lanes.view(np.uint8)


def fingerprint(text: str, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of a text; zero if it has no word.

    A-Z count as lower case. Words lie between ASCII white space; shingles are
    ``shingle_words`` consecutive ones joined by a space, repeats included, or
    the whole text if it has fewer.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    counts, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    shingles = len(words) - size + 1
    for start in range(0, shingles, _SHINGLES_AT_ONCE):
        part = words[start : min(start + _SHINGLES_AT_ONCE, shingles) + size - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part])
        starts = np.concatenate(([0], ends[:-1]))
        ends = (ends - 1).tolist()[size - 1 :]
        hashes = [digest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), ends)]
        _add_bits(np.array(hashes, dtype=np.uint64), counts)
    return int.from_bytes(np.packbits(counts * 2 > shingles).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row of ``docs``."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [fingerprint(t, shingle_words) for t in as_text(b.column("text")).to_pylist()]
            signed = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), signed], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _bit_pairs(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits ``i`` and ``j`` both set, 64 by 64."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64))
        for b in batches:
            octets = b.column("fingerprint").to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1).astype(np.float32)
            total += bits.T @ bits
        i, j = np.nonzero(np.triu(total))
        columns = [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["i", "j", "both"])

    both = np.zeros((64, 64))
    for i, j, n in prints.mapInArrow(count, "i int, j int, both long").groupBy("i", "j").agg(F.sum("both")).collect():
        both[i, j] = both[j, i] = n
    return both


def _correlated_parts(share: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the 64 bits into equal parts; bits that go together share one."""
    alone = share.diagonal()
    spread = np.sqrt(np.maximum(alone * (1 - alone), 1e-9))
    related = np.abs(share - np.outer(alone, alone)) / np.outer(spread, spread)
    free, out = set(range(64)), []
    for k in range(parts):
        part = [min(free)]
        free.discard(part[0])
        while free and len(part) < (64 * (k + 1)) // parts - (64 * k) // parts:
            nearest = max(sorted(free), key=lambda b: related[b, part].sum())
            part.append(nearest)
            free.discard(nearest)
        out.append(part)
    return out


def _part_cost(share: np.ndarray, part: list[int], masked: int, count: int) -> float:
    """Expected cost of blocks that agree on ``part`` but for any ``masked`` bits.

    Agreement of two random fingerprints is followed from bit to bit as a
    chain, so correlated bits do not count twice.
    """
    chance, previous = [], None
    for b in part:
        one = share[b, b]
        agree = one**2 + (1 - one) ** 2
        if previous is not None:
            before = share[previous, previous]
            cells = [share[b, previous], one - share[b, previous], before - share[b, previous]]
            cells.append(1 - sum(cells))
            agree = sum(c * c for c in cells) / (before**2 + (1 - before) ** 2)
        chance.append(min(max(agree, 1e-9), 1.0))
        previous = b
    # Leaving a bit out divides by its chance; sum that over all choices of bits.
    left_out = [1.0] + [0.0] * masked
    for p in chance:
        for k in range(masked, 0, -1):
            left_out[k] += left_out[k - 1] / p
    pairs = count**2 / 2 * float(np.prod(chance)) * left_out[masked]
    return pairs + _PROBE_COST * count * comb(len(part), masked)


def plan_parts(both: np.ndarray, count: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits with their thresholds, cheapest in expectation.

    The thresholds plus one add up to ``max_bits + 1``; a part that gets none is
    not probed. Dynamic programming spends that sum over the parts.
    """
    share = both / max(count, 1)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, max_bits + 2):
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for part in _correlated_parts(share, parts):
            costs = [_part_cost(share, part, t, count) for t in range(max_bits + 1)]
            grown = dict(plans)
            for spent, (cost, chosen) in plans.items():
                for t in range(max_bits + 1 - spent):
                    option = (cost + costs[t], [*chosen, (part, t)])
                    grown[spent + t + 1] = min(grown.get(spent + t + 1, (float("inf"),)), option, key=lambda o: o[0])
            plans = grown
        best = min(best, plans[max_bits + 1], key=lambda o: o[0])
    return best[1]


def near_links(prints: DataFrame, max_bits: int, block_rows: int = 4096) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct values in ``fingerprint``. Every part of the plan
    is probed with each choice of its threshold's bits masked; fingerprints that
    meet in a block are compared in full. A task passes on at most one link
    for each fingerprint it has seen, never all pairs. A block of over
    ``block_rows`` is cut into chunks that meet pairwise, each pair on its own.
    """
    plan = plan_parts(_bit_pairs(prints), max(prints.count(), 2), max_bits)
    masks = []
    for part, threshold in plan:
        for free in combinations(part, threshold):
            mask = sum(1 << (63 - b) for b in part if b not in free)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    probes = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(m) for m in masks])).alias("mask", "value")
    blocks = prints.select("fingerprint", probes)
    chunks = F.floor(F.col("count") / block_rows) + 1
    crowded = blocks.groupBy("mask", "value").count().where(F.col("count") > block_rows)
    sized = blocks.join(crowded.select("mask", "value", chunks.alias("chunks")), ["mask", "value"], "left")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    other = F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    cells = sized.select("mask", "value", "fingerprint", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
    cells = cells.select("mask", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
    cell = F.xxhash64("mask", "value", "i", "j").alias("cell")
    gathered = cells.select(cell, "fingerprint").repartition("cell").sortWithinPartitions("cell")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        kept_cells = kept_prints = np.zeros(0, dtype=np.int64)

        def links() -> Iterator[pa.RecordBatch]:
            if waiting:
                ends = spanning_links(*(np.concatenate(side) for side in zip(*waiting)))
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])
                waiting.clear()

        for b in batches:
            keys = np.concatenate([kept_cells, b.column("cell").to_numpy()])
            values = np.concatenate([kept_prints, b.column("fingerprint").to_numpy()])
            # Rows already compared with each other meet only what is new.
            new = len(kept_cells)
            step = 1
            while step < len(keys):
                first = max(0, new - step)
                same = np.flatnonzero(keys[first:-step] == keys[first + step :]) + first
                if not len(same):
                    break
                near = same[np.bitwise_count((values[same] ^ values[same + step]).view(np.uint64)) <= max_bits]
                if len(near):
                    waiting.append((values[near], values[near + step]))
                    held += len(near)
                if held > _LINKS_AT_ONCE:
                    waiting[:] = [spanning_links(*(np.concatenate(side) for side in zip(*waiting)))]
                    held = 0
                step += 1
            if len(keys):
                last = keys == keys[-1]
                kept_cells, kept_prints = keys[last], values[last]
        yield from links()

    return gathered.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    fingerprint, component_id``: 16 hexadecimal digits and the smallest id that
    can be reached over fingerprints at most ``max_bits`` apart, the row's own
    included. Null texts and texts without a word have fingerprint zero and are
    linked like any other. Rows that repeat an id are linked through each of
    their texts. An empty table gives an empty result.
    """
    prints = materialize(add_fingerprints(docs, shingle_words), "simhash_prints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "simhash_distinct")
    found = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    grouped = materialize(
        distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
        ),
        "simhash_groups",
    )
    smallest = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
