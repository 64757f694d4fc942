"""Repair the structure of conversations by weighted interval parsing.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn. Turns can be kept, given another role, deleted, or
inserted without a text; the cheapest such edits are found by parsing.

The repair grammar is in Chomsky normal form. Its non-terminals say how a span
of turns leads from one place in the pattern to another (``A[p,q] -> A[p,r]
A[r,q]``), and those of single turns are closed under insertions on both sides.
A cell holds the least (cost, edits) of every non-terminal. Spans are combined
bottom-up, each length from cells of half its size: places meet wherever a span
is split, so one split is as good as all, and a parse takes linear time.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlewatch.runtime import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# An incomplete turn that stays in the conversation costs this much more.
TRUNCATED_COST = 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

_ROWS_AT_ONCE = 2048
_WHITE = " \t\n\v\f\r"
_LEGAL = {"su", "ua", "au"}
# Places in the pattern: at the start, after the system, a user, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STEPS = {
    (_START, "s"): _SYSTEM,
    (_START, "u"): _USER,
    (_SYSTEM, "u"): _USER,
    (_USER, "a"): _ASSISTANT,
    (_ASSISTANT, "u"): _USER,
}
_PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

Cell = dict[tuple[int, int], tuple[int, str]]


def _combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s:
                found = (cost + more, edits + rest)
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cell:
    """The empty span: nothing, or as many inserted turns as lead from one place to another."""
    closure: Cell = {(p, p): (0, "") for p in range(4)}
    once = {(p, q): (COSTS[INSERT], INSERT) for (p, role), q in _STEPS.items() if role != "s"}
    while True:
        longer = _combine(closure, once)
        fresh = {k: v for k, v in longer.items() if k not in closure or v < closure[k]}
        if not fresh:
            return closure
        closure |= fresh


_INSERTED = _insertions()


@cache
def _turn_cell(initial: str, fault: int) -> Cell:
    """The cell of a single turn, closed under insertions."""
    options = [(p, p, COSTS[DELETE], DELETE) for p in range(4)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for (p, role), q in _STEPS.items():
            if role == initial:
                options.append((p, q, COSTS[KEEP] + extra, KEEP))
            if role != "s":
                options.append((p, q, COSTS[REROLE] + extra, REROLE))
    cell: Cell = {}
    for p, q, cost, edit in options:
        cell[p, q] = min(cell.get((p, q), (cost, edit)), (cost, edit))
    return _combine(_combine(_INSERTED, cell), _INSERTED)


def cheapest_repair(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits that repair turns given as (role initial, fault).

    Of equally cheap repairs the one whose letters come first in ASCII.
    """
    cells = [_turn_cell(initial, fault) for initial, fault in turns] or [_INSERTED]
    while len(cells) > 1:
        cells = [_combine(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return min(cells[0][_START, end] for end in (_START, _ASSISTANT) if (_START, end) in cells[0])


def _fault(role: str, text: str, seen: set[bytes]) -> int:
    """The first fault of a turn; ``seen`` has the digests of those before it and gets this one."""
    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    known = digest in seen
    seen.add(digest)
    end = text.rstrip(_WHITE)[-1:]
    if not end:
        return BLANK
    if known:
        return DUPLICATE
    return SOUND if end in ".!?" else TRUNCATED


def _repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Apply edits to turns (role, text)."""
    place = _START
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if place == _USER else "user"
        place = _STEPS[place, role[0]]
        yield role, text


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _tables(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, _ROWS_AT_ONCE)):
        columns = [pa.array(values, field.type) for values, field in zip(zip(*some), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _stream(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """Run ``work`` over the rows of every partition of ``df``, whose first column is ``conv_id``.

    It yields rows of ``conv_id`` and ``columns``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for first in batches:
            types = {"long": pa.int64(), "string": pa.string()}
            fields = [(name, types[kind]) for name, kind in map(str.split, columns.split(", "))]
            schema = pa.schema([("conv_id", first.schema.field(0).type), *fields])
            yield from _tables(work(_rows(chain([first], batches))), schema)

    return df.mapInArrow(run, f"conv_id {df.schema[0].dataType.simpleString()}, {columns}")


def _in_order(turns: DataFrame) -> DataFrame:
    """Conversations side by side, what has no ``turn`` first."""
    order = [F.asc_nulls_first(c) for c in turns.columns]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def _readable(turns: DataFrame) -> DataFrame:
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", F.lit(1).alias("is_turn"), F.col("turn").cast("long").alias("turn"), *texts)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns``.

    Reads ``conv_id, turn, role, text``; other columns are ignored. Turns count in
    the order of ``turn``, nulls first, equal ones by role and text. Returns
    ``conv_id``; ``gaps`` (numbers missing between the first and last turn);
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault: no
    text, role and text of an earlier turn, no full stop, exclamation or
    question mark at the end); ``illegal`` (neighbours whose roles do not follow
    each other); ``cost`` and ``audit`` (a letter for every edit). A null role or text
    counts as empty, rows without ``conv_id`` as one conversation. An empty table
    gives an empty result.

    A task reads its conversations as a stream and keeps some bytes for each turn
    of the present one, not its texts.
    """

    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=itemgetter(0)):
            codes, seen, distinct, low, high, illegal = [], set(), 0, None, None, 0
            for _, _, turn, role, text in own:
                if turn is not None and turn != high:
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
                illegal += bool(codes) and codes[-1][0] + role[:1] not in _LEGAL
                codes.append((role[:1], _fault(role, text, seen)))
            gaps = high - low + 1 - distinct if distinct else 0
            counts = Counter(fault for _, fault in codes)
            yield conv_id, gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegal, *cheapest_repair(codes)

    return _stream(_in_order(_readable(turns)), plan, _PLAN)


def repair_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns that stay or are inserted, ``conv_id, position, role, text``, by the plan for them.

    ``plan`` is what ``plan_repairs`` gave for the same turns. The turns of a
    conversation follow each other in one partition.
    """
    audits = plan.select("conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=itemgetter(0)):
            audit = next(own)[4]
            kept = _repaired(audit, (row[3:] for row in own))
            yield from ((conv_id, position, *turn) for position, turn in enumerate(kept))

    return _stream(_in_order(audits.unionByName(_readable(turns))), repair, "position long, role string, text string")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What ``plan_repairs`` says of each of ``conversations`` and the SHA-256 of its repair.

    ``conversations`` has the ``conv_id`` of all to report; one without turns has no
    faults and an empty repair. ``repaired_sha256`` is over the lines
    ``role:text`` of the repaired turns, joined by line feeds.
    """
    plan = materialize(plan_repairs(turns), "conversation_repairs")

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=itemgetter(0)):
            sha = hashlib.sha256()
            for _, position, role, text in own:
                line = f"{role}:{text}" if position == 0 else f"\n{role}:{text}"
                sha.update(line.encode("utf-8", "surrogatepass"))
            yield conv_id, sha.hexdigest()

    digests = _stream(repair_turns(turns, plan), digest, "repaired_sha256 string")
    nothing = {c: "" if c == "audit" else 0 for c in plan.columns[1:]}
    nothing["repaired_sha256"] = hashlib.sha256().hexdigest()
    digests = digests.withColumnRenamed("conv_id", "digest_of")
    found = plan.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of")), "left").drop("digest_of")
    asked = conversations.select(F.col("conv_id").alias("asked")).distinct()
    every = asked.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
    return every.select(F.col("asked").alias("conv_id"), *found.columns[1:]).fillna(nothing)
