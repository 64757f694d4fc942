"""Sharding, mixing and packing: exact sums, round trips and odd rows."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from idlewatch.llm.mixing import mix_sources, mixed_documents, source_targets
from idlewatch.llm.packing import encode_texts, pack_documents, pack_lengths
from idlewatch.llm.sharding import shard_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shards_are_even_and_gapless(spark, no_docs):
    # A third of the rows are copies of one text.
    docs = spark.range(6000).selectExpr("id AS doc_id", "if(id % 3 = 0, repeat('copy ', 20), repeat('x', int(id % 190))) AS text")
    rows = shard_documents(docs, 16, bytes_per_block=20_000).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        assert r.size == len(r.text) + 16
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert len(rows) == 6000 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / 16
    assert len(sizes) == 16 and max(abs(s - mean) for s in sizes.values()) <= 250
    assert shard_documents(no_docs, 16).count() == 0


def test_shards_of_odd_rows(odd_docs):
    rows = shard_documents(odd_docs, 4).collect()
    assert len(rows) == odd_docs.count()
    assert {r.size for r in rows if r.text is None} == {16}


def plain_targets(sizes: dict, weights, share: float, passes: float) -> dict:
    """Hand out the budget by weight and reshare what full sources leave, round by round."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_names = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_names:
        total, extra = sum(weight[s] for s in open_names), 0.0
        for s in list(open_names):
            target[s] += left * weight[s] / total
            if target[s] >= passes * sizes[s]:
                extra += target[s] - passes * sizes[s]
                target[s] = passes * sizes[s]
                open_names.discard(s)
        left = extra
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 900, "c": 40, None: 60}, {"a": 5}, {"a": 0, "b": 10}, {"x": 1, "y": 10**6, "z": 3}])
def test_targets_match_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, source_size long, docs long")
    found = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert found == pytest.approx(plain_targets(sizes, (3, 1, 2), 1.5, 2.0))


def test_mix_meets_targets(spark):
    # One source holds most rows, so its boundary bucket is refined.
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('w ', int(id % 97)) AS text", "if(id % 50 < 47, 'big', concat('s', id % 50)) AS source")
    mixed = mix_sources(docs, (1, 3), 1.2, final_docs=64)
    sums = mixed.groupBy(F.round("target", 3)).agg(F.sum(F.col("size") * F.col("passes")), F.max("passes")).collect()
    for target, taken, most in sums:
        assert taken == pytest.approx(target, rel=0.01) and most <= 2
    again = mix_sources(docs.repartition(5), (1, 3), 1.2, final_docs=64)
    assert mixed.exceptAll(again).count() == 0


def test_mix_of_odd_rows(odd_docs, no_docs):
    passes = {r.doc_id: r.passes for r in mix_sources(odd_docs, (3, 1, 2), 1.5).collect()}
    mixed = mixed_documents(odd_docs, (3, 1, 2), 1.5)
    assert mixed.columns == odd_docs.columns
    counts = defaultdict(int)
    for r in mixed.collect():
        counts[r.doc_id] += 1
    assert all(counts[i] == n * (2 if i == 304 else 1) for i, n in passes.items())
    assert mix_sources(no_docs, (3, 1), 1.5).count() == 0


def test_packing_round_trip(spark, odd_docs, no_docs):
    special = ["one<|endoftext|>two <|endoftext|>, three", "<|startoftext|>"]
    special = spark.createDataFrame([(400 + i, t) for i, t in enumerate(special)], "doc_id long, text string")
    odd_docs = odd_docs.select("doc_id", "text").unionByName(special)
    pieces = pack_documents(odd_docs, TOKENIZER, capacity=512, pool_tokens=20_000).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = defaultdict(int)
    for r in odd_docs.collect():
        want[r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (2,)] += 1
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc[p.doc_id].append((p.start, ids))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for (doc, ids), times in want.items():
        assert sum(len(part) for _, part in by_doc[doc]) == times * len(ids)
        for start, part in by_doc[doc]:
            assert tuple(part) == ids[start : start + len(part)]
    for parts in by_sequence.values():
        upto = 0
        for offset, length in sorted(parts):
            assert offset == upto
            upto += length
        assert upto <= 512 and upto & (upto - 1) == 0
    assert pack_documents(no_docs, TOKENIZER).count() == 0


def test_known_words_need_no_tokenizer():
    texts = pa.array(["One word, two words. one", "", "two Words."])
    cache = {}
    ids, counts = encode_texts(texts, Tokenizer.from_file(TOKENIZER), cache)
    again, counts_again = encode_texts(texts, None, cache)
    assert len(ids) and ids.tolist() == again.tolist() and counts.tolist() == counts_again.tolist()


def test_packing_balances_cost():
    lengths = np.random.RandomState(2).randint(1, 300, size=2000)
    cost = defaultdict(float)
    for _, _, length, sequence in pack_lengths(lengths, 1024, 1 / 1024):
        cost[sequence] += length + length**2 / 1024
    full = sorted(cost.values())[12:]
    assert max(full) <= 1.25 * min(full)
