"""Exact and near duplicates against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

from corpus_pipeline import drop_exact_copies, drop_near_copies
from idlewatch.llm.components import connected_components
from idlewatch.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, grow_directory
from idlewatch.llm.jobs import exact_duplicate_groups
from idlewatch.llm.simhash import fingerprint, near_duplicates, near_links, plan_parts
from tests.conftest import assert_same_rows, data_dir
from tests.llm.conftest import prose


def test_exact_duplicates_match_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(exact_duplicate_groups(spark, folder), EXACT_DUPLICATES_SQL, folder)


def test_exact_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, keep, len(ids), i == keep, sha) for i in ids]
    # Small buckets make the directory double several times; every copied text is hot.
    found = exact_duplicates(odd_docs, bucket_bytes=20_000, hot_share=0.02)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert exact_duplicates(no_docs).count() == 0


def test_directory_covers_all_keys_once(spark):
    sizes = spark.range(4000).selectExpr("id * 1000003 % 4294967296 AS slot", "100L AS bytes")
    buckets = grow_directory(sizes, 5000)
    ends = [(p << (32 - d), (p + 1) << (32 - d)) for d, p in buckets]
    assert ends[0][0] == 0 and ends[-1][1] == 1 << 32
    assert all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    slots = [r.slot for r in sizes.collect()]
    assert max(100 * sum(a <= s < b for s in slots) for a, b in ends) <= 5000
    # Where buckets would be too many they get larger instead.
    assert len(buckets) > 64 >= len(grow_directory(sizes, 5000, max_buckets=64)) > 16


def plain_fingerprint(text: str) -> int:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: np.ndarray, max_bits: int) -> list[int]:
    root = list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[i] ^ values[i + 1 :]) <= max_bits):
            root[find(i)] = find(i + 1 + int(j))
    return [find(i) for i in range(len(values))]


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs, 3, 3).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.select("doc_id", "text").collect()}
    assert len(found) == odd_docs.count()
    for r in found:
        assert int(r.fingerprint, 16) == fingerprint(texts[r.doc_id], 3)
    for r in found[:40]:
        if len(texts[r.doc_id]) < 5000:
            assert int(r.fingerprint, 16) == plain_fingerprint(texts[r.doc_id])
    roots = plain_components(np.array([int(r.fingerprint, 16) for r in found], dtype=np.uint64), 3)
    least = {}
    for root, r in zip(roots, found):
        if r.doc_id is not None:
            least[root] = min(least.get(root, r.doc_id), r.doc_id)
    assert [r.component_id for r in found] == [least.get(root) for root in roots]
    assert near_duplicates(no_docs).count() == 0


def test_crowded_blocks_lose_no_link(spark):
    """Thousands of prints around a few centres; blocks far above the limit meet chunk by chunk."""
    draw = np.random.RandomState(1)
    centres = draw.randint(0, 1 << 62, size=5, dtype=np.int64)
    values = {int(c) for c in centres}
    for _ in range(1500):
        flips = sum(1 << int(b) for b in set(draw.randint(0, 63, size=2)))
        values.add(int(draw.choice(centres)) ^ flips)
    values = np.array(sorted(values), dtype=np.int64)
    prints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long").repartition(3)
    found = {r.node: r.component for r in connected_components(near_links(prints, 3, block_rows=100)).collect()}
    got, want = defaultdict(set), defaultdict(set)
    for v, root in zip(values.tolist(), plain_components(values.view(np.uint64), 3)):
        got[found.get(v, v)].add(v)
        want[root].add(v)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_thresholds_spend_the_pigeonhole_sum():
    both = np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    for count in (10**3, 10**7, 10**10):
        plan = plan_parts(both * count / 1000, count, 3)
        assert sum(t + 1 for _, t in plan) == 4
        bits = [b for part, _ in plan for b in part]
        assert len(bits) == len(set(bits))
    assert len(plan_parts(both * 1e7, 10**10, 3)) < len(plan_parts(both, 10**3, 3))


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(100, 101)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_stages_keep_one_row_of_each_group(spark):
    a, b, c, d = (prose(i, 60) for i in range(4))
    # A repeated row, an id with two texts, equal rows without an id, and one of them beside an id.
    rows = [(1, a), (1, a), (2, b), (2, c), (3, b), (None, d), (None, d), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    exact = sorted(map(tuple, drop_exact_copies(spark, docs, "").collect()), key=str)
    assert exact == sorted([(1, a), (3, b), (2, c), (None, d)], key=str)
    near = sorted(map(tuple, drop_near_copies(spark, docs, "").collect()), key=str)
    assert near == sorted([(1, a), (2, b), (2, c), (None, d)], key=str)
