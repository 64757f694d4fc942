"""The Jaccard join against a plain comparison of all pairs. All texts are made up for the tests."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from idlewatch.llm import jobs
from idlewatch.llm.jaccard_join import _differing_bits, _parity, shingle_sets, similar_texts
from tests.conftest import data_dir
from tests.llm.conftest import SCHEMA, clash, prose


def plain_shingles(text, size):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[\x20\x09-\x0d]+", lower) if w]
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def plain_groups(rows, size, percent):
    """Number of shingles and smallest reachable id by (id, text)."""
    sets = [plain_shingles(text, size) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        both, union = len(sets[i] & sets[j]), len(sets[i] | sets[j])
        if rows[i][0] == rows[j][0] and both == union or union and 100 * both >= percent * union:
            parent[max(root(i), root(j))] = min(root(i), root(j))
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted(((d, len(sets[i]), least.get(root(i))) for i, (d, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, odd_docs, size, percent):
    draw = random.Random(5)
    near = []
    for i in range(60):
        words = prose(i % 4 + 50, 120).split()
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(len(words))] = draw.choice(["New", "OLD", "odd"])
        near.append((1000 + i, " ".join(words[draw.randint(0, 9) :]), "en", "s", 1))
    docs = odd_docs.unionByName(clash(spark.createDataFrame(near, SCHEMA)))
    got = sorted((tuple(r) for r in similar_texts(docs, size, percent).collect()), key=str)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert got == plain_groups(rows, size, percent)
    assert len({r[2] for r in got}) < len(got) - 40


def test_large_groups_of_near_copies_stay_whole(spark):
    """Each copy differs in a word, and all end with a passage that other texts have too."""
    passage = prose(7, 30)
    rows = [(i, f"{prose(1, 80)} copy{i} {prose(2, 80)} {passage}", "en", "s", 1) for i in range(400)]
    rows += [(1000 + i, f"{prose(100 + i, 60)} {passage}", "en", "s", 1) for i in range(200)]
    got = {r.doc_id: r.component_id for r in similar_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: 0 for i in range(400)} | {1000 + i: 1000 + i for i in range(200)}


def test_empty_table(no_docs):
    assert similar_texts(no_docs).collect() == []


def test_short_texts_are_one_shingle():
    found = list(shingle_sets(pa.array(["A b c", " a\tB  c ", "b a c", "", "a b c d e", None]).fill_null(" "), 4))
    assert [len(s) for s in found] == [1, 1, 1, 0, 2, 0]
    assert found[0] == found[1] and found[0] != found[2]


def test_job_covers_a_whole_table(spark):
    folder = data_dir("odd")
    rows = [tuple(r) for r in jobs.read_documents(spark, folder).select("doc_id", "text").collect()]
    got = sorted((tuple(r) for r in jobs.similar_text_groups(spark, folder).collect()), key=str)
    assert got == plain_groups(rows, 4, 85)


def test_no_more_parity_bits_differ_than_tokens(spark):
    """Sets of 1 to 600 tokens against ones that lack some of them and have others, so bits are often folded."""
    draw = np.random.default_rng(8)
    rows, apart = [], []
    for size in range(1, 600, 3):
        tokens = np.unique(draw.integers(0, 1 << 63, size + 90, dtype=np.uint64) * np.uint64(2))
        low, high = draw.integers(0, 1 + size // 8), draw.integers(0, 90)
        left, right = tokens[:size], tokens[low : size + high]
        rows.append((len(rows), _parity(left).tolist(), _parity(right).tolist()))
        apart.append(len(np.setxor1d(left, right)))
    pairs = spark.createDataFrame(rows, "i int, a array<long>, b array<long>")
    got = [r[0] for r in pairs.orderBy("i").select(_differing_bits("a", "b")).collect()]
    assert all(bits <= tokens and (tokens - bits) % 2 == 0 for bits, tokens in zip(got, apart) if bits)
    assert sum(got) > sum(apart) / 2
    assert sum(len(a) != len(b) for _, a, b in rows) > 10
