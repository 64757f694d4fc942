"""Repairs against a search through all edits. All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from idlewatch.llm.conversation_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_repair, plan_repairs, repair_digests, repair_turns

PATTERN = re.compile("(s?(ua)+)?")
FAULTS = (SOUND, BLANK, DUPLICATE, TRUNCATED)


def searched_repair(turns):
    """Cheapest edits, found by trying all in the order of their cost and letters."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and PATTERN.fullmatch(roles):
            return cost, edits
        if len(roles) > len(turns) + 2 or not any(PATTERN.fullmatch(roles + end) for end in ("", "a", "ua")):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, edits + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles))
            if fault in (SOUND, TRUNCATED):
                extra = 3 * (fault == TRUNCATED)
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, roles + role))


def test_parses_find_the_cheapest_edits():
    draw = random.Random(2)
    for _ in range(300):
        turns = [(draw.choice("suuaat"), draw.choice(FAULTS + (SOUND, SOUND))) for _ in range(draw.randint(0, 5))]
        assert cheapest_repair(turns) == searched_repair(turns), turns


def test_long_conversations_take_linear_time():
    cost, edits = cheapest_repair([("u", SOUND), ("a", SOUND)] * 50_000)
    assert (cost, edits) == (0, "K" * 100_000)


TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hello!"),
    (1, 1, "user", "Hello!"),
    (1, 4, "assistant", "and so"),
    (2, None, None, None),
    (2, 3, "tool", "It is so."),
    (2, 7, "assistant", " \t\n"),
    (3, 0, "user", "Why?"),
    (3, 1, "assistant", "Because. "),
    (None, 0, "assistant", "Lost."),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def _odd(spark):
    return spark.createDataFrame(TURNS, SCHEMA).withColumns({"position": F.lit("x"), "audit": F.lit("x")}).repartition(4)


def test_faults_and_repairs_of_odd_conversations(spark):
    plan = {r.conv_id: tuple(r)[1:] for r in plan_repairs(_odd(spark)).collect()}
    assert plan[1] == (2, 0, 1, 1, 1, 7, "KKDK")
    assert plan[2] == (3, 2, 0, 0, 2, 12, "DDD")
    assert plan[3] == (0, 0, 0, 0, 0, 0, "KK")
    assert plan[None] == (0, 0, 0, 0, 0, 3, "IK")


def test_repaired_turns_and_their_digest(spark):
    turns = _odd(spark)
    fixed = sorted((tuple(r) for r in repair_turns(turns, plan_repairs(turns)).collect()), key=str)
    assert [r for r in fixed if r[0] is None] == [(None, 0, "user", ""), (None, 1, "assistant", "Lost.")]
    assert [r[2] for r in fixed if r[0] == 1] == ["system", "user", "assistant"]
    asked = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_digests(turns, asked).collect()}
    assert set(got) == {1, 2, 9, None}
    text = "system:Be brief.\nuser:Hello!\nassistant:and so"
    assert got[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[2].repaired_sha256 == got[9].repaired_sha256 == hashlib.sha256().hexdigest()
    assert tuple(got[9])[1:-1] == (0, 0, 0, 0, 0, 0, "")


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_digests(none, none).collect() == []
