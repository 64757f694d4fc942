"""Secret scan: known key formats, and strings that pass tests of randomness.

Known formats are assignments to names like ``password``, access keys and long
hexadecimal strings. Beyond those, every long run of key characters goes
through a battery of tests for its inferred encoding: chi-squared for an even
use of the alphabet, the number of runs, and serial correlation. A string that
passes them can still be an ordinary word, the more easily the shorter it is.
So it also needs a likelihood against the corpus's own mix of characters that
survives false-discovery control over all strings tested. Everything is built
from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlewatch.runtime import materialize

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
LONG_HEX = "[0-9a-f]{24,}"
KEY_RUN = "[A-Za-z0-9+/_-]{16,}"
# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_"
# Pattern, number of symbols, and the place in the alphabet of the last one in their lower
# half. A key is in the first encoding it matches. Lower case without a digit is left to the
# last: words look like that.
_ENCODINGS = (
    ("^[0-9]+$", 10, 5),
    ("^([0-9a-f]+|[0-9A-F]+)$", 16, 8),
    ("^([A-Z2-7]+|(?=[a-z]*[2-7])[a-z2-7]+)$", 32, 20),
    ("^([A-Z0-9]+|(?=[a-z]*[0-9])[a-z0-9]+)$", 36, 18),
    ("^(?=.*[0-9])[A-Za-z0-9]+$", 62, 31),
    ("", 64, 32),
)
_CLASSES = {"digits": ("[0-9]", 10), "upper": ("[A-Z]", 26), "lower": ("[a-z]", 26)}
# The chance that a character of a name or date is of the same class as the one before.
_STAYS = 0.8
# Running totals are built in blocks of this many: Spark copies what was gathered at every step.
_BLOCK = 256
_SPAN = "struct<start:int,end:int,value:string>"
_NO_SPANS = f"array<{_SPAN}>"


def _named(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of counts from zero on; ``join`` adds two or takes the larger.

    Totals within blocks come first, then the totals of the blocks before.
    """

    def totals(block: Column) -> Column:
        return F.aggregate(
            block, F.array(F.lit(0)), lambda seen, x: F.array_append(seen, join(F.element_at(seen, -1), x))
        )

    def cut(every: Column) -> Column:
        last = F.floor(F.size(every) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: totals(F.slice(every, b * _BLOCK + 1, F.lit(_BLOCK))))

    def carry(blocks: Column) -> Column:
        before = totals(F.transform(blocks, lambda b: F.element_at(b, -1)))
        added = lambda block, total: F.transform(F.slice(block, 2, _BLOCK), lambda x: join(x, total))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), added))

    return _named(_named(values, cut), carry)


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of ``pattern`` from the left as ``start, end, value``, in code points.

    ``value`` is what ``group`` matched. The text between matches gives the
    positions, as SQL functions return none.
    """
    regex = F.lit(pattern)
    columns = [F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match")]
    if group:
        columns.append(F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))

    def place(parts: Column) -> Column:
        # The text after the last match has no match beside it.
        size = lambda p: F.length(p["before"]) + F.coalesce(F.length(p["match"]), F.lit(0))
        span = lambda p, end: F.struct(
            (end - F.length(p["match"])).alias("start"), end.alias("end"), p["value" if group else "match"].alias("value")
        )
        return F.zip_with(parts, running(F.transform(parts, size), add), span)

    found = F.filter(_named(F.arrays_zip(*columns), place), lambda s: s["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_NO_SPANS))


def outside(runs: Column, known: Column) -> Column:
    """The ``runs`` (``start, end, value``, apart from each other) that touch no span of ``known``.

    Both are put in one order: runs by their end, known spans by their start.
    A run is clear if no span that starts before its end reaches beyond its start.
    """
    event = lambda at, reach, run: F.struct(at.alias("at"), reach.alias("reach"), run.alias("run"))
    events = F.sort_array(
        F.concat(
            F.transform(runs, lambda r: event(r["end"], F.lit(0), r)),
            F.transform(known, lambda k: event(k["start"], k["end"], F.lit(None).cast(_SPAN))),
        )
    )

    def clear(events: Column) -> Column:
        reached = running(F.transform(events, lambda e: e["reach"]), F.greatest)
        return F.zip_with(events, reached, lambda e, reach: F.when(reach <= e["run"]["start"], e["run"]))

    return F.filter(_named(events, clear), lambda r: r.isNotNull())


def _normal_tail(z: Column) -> Column:
    """Two-sided normal p-value, to within 0.0002, from a logistic fit."""
    size = F.least(F.abs(z), F.lit(8.0))
    return 2 / (1 + F.exp(1.5976 * size + 0.07056 * size * size * size))


def _encoding(token: Column) -> tuple[Column, Column]:
    """How many symbols the inferred encoding of ``token`` has, and where their lower half ends."""
    *others, (_, symbols, middle) = _ENCODINGS
    symbols, middle = F.lit(symbols), F.lit(middle)
    for pattern, count, half in reversed(others):
        matches = token.rlike(pattern)
        symbols, middle = F.when(matches, count).otherwise(symbols), F.when(matches, half).otherwise(middle)
    return symbols, middle


def randomness(token: Column) -> Column:
    """The smallest p-value of the battery: low when ``token`` is not random in its encoding."""
    size = F.length(token).cast("double")
    symbols, middle = _encoding(token)
    squares = F.aggregate(
        F.split(F.lit(_ALPHABET), ""),
        F.lit(0.0),
        lambda total, symbol: total + F.pow(size - F.length(F.replace(token, symbol, F.lit(""))), 2),
    )
    # Wilson and Hilferty's cube root makes chi-squared nearly normal.
    freedom = symbols - 1
    ratio = F.greatest(squares * symbols / size - size, F.lit(0.0)) / freedom
    evenness = (F.pow(ratio, 1 / 3) - 1 + 2 / (9 * freedom)) / F.sqrt(2 / (9 * freedom))
    uneven = F.when(evenness > 0, _normal_tail(evenness)).otherwise(1.0)

    folded = F.when(symbols <= 36, F.upper(token)).otherwise(token)
    start = {k: F.lit(0.0) for k in ("last", "high", "runs", "sum", "squares", "products", "first")}

    def step(seen: Column, symbol: Column) -> Column:
        at = F.instr(F.lit(_ALPHABET), symbol).cast("double")
        begun = seen["last"] > 0
        turned = (seen["last"] > middle) != (at > middle)
        return F.struct(
            at.alias("last"),
            (seen["high"] + (at > middle).cast("double")).alias("high"),
            (seen["runs"] + (~begun | turned).cast("double")).alias("runs"),
            (seen["sum"] + at).alias("sum"),
            (seen["squares"] + at * at).alias("squares"),
            (seen["products"] + seen["last"] * at).alias("products"),
            F.when(begun, seen["first"]).otherwise(at).alias("first"),
        )

    def judge(seen: Column) -> Column:
        high, low = seen["high"], size - seen["high"]
        expected = 2 * high * low / size + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (size - 1), F.lit(1e-9)))
        runs = F.when((high > 0) & (low > 0), _normal_tail((seen["runs"] - expected) / spread)).otherwise(0.0)
        mean = seen["sum"] / size
        around = seen["products"] - mean * (2 * seen["sum"] - seen["first"] - seen["last"]) + (size - 1) * mean * mean
        variance = F.greatest(seen["squares"] - size * mean * mean, F.lit(1e-9))
        serial = _normal_tail((around / variance + 1 / size) * F.sqrt(size))
        return F.least(uneven, runs, serial)

    return F.aggregate(F.split(folded, ""), F.struct(*[v.alias(k) for k, v in start.items()]), step, judge)


def _ordinary(token: Column, shares: dict[str, float]) -> Column:
    """Natural logarithm of a bound on the chance that ordinary text looks this random.

    The likelihood of evenly drawn symbols over that of the corpus's mix of
    characters exceeds ``x`` in ordinary text with a chance of ``1 / x`` at most.
    Names and dates keep to one class of characters for a while, however rare it is
    in the corpus, so the likelihood of such runs counts where it is the larger one.
    Numbers are a single run whether random or not and are left to the mix.
    """
    size = F.length(token)
    symbols, _ = _encoding(token)
    mixed, inside, others = F.lit(0.0), F.lit(0.0), size
    for name, (pattern, width) in _CLASSES.items():
        count = F.regexp_count(token, F.lit(pattern))
        mixed, inside, others = mixed + count * log(shares[name]), inside - count * log(width), others - count
    mixed = mixed + others * log(shares["others"])
    runs = F.regexp_count(token, F.lit("[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"))
    in_runs = F.when(symbols > 10, (size - runs) * log(_STAYS) + runs * log((1 - _STAYS) / 3))
    return F.least(F.greatest(mixed, in_runs) + inside - others * log(4) + size * F.log(symbols), F.lit(0.0))


def discovery_limit(tested: DataFrame, rate: float) -> float | None:
    """The largest logarithm of a p-value that keeps false discoveries below ``rate``.

    ``tested`` has ``chance``, the logarithms. They are counted in half-unit
    steps down to -100, so the driver sees 200 counts whatever the corpus, and
    each step stands for its upper end.
    """
    step = F.floor(F.greatest(F.col("chance"), F.lit(-100.0)) * 2).cast("int")
    counts = dict(tested.groupBy(step.alias("step")).count().collect())
    total, upto, limit = sum(counts.values()), 0, None
    for at in sorted(counts):
        upto += counts[at]
        upper = (at + 1) / 2
        if exp(min(upper, 0.0)) * total <= rate * upto:
            limit = upper
    return limit


def scan_secrets(docs: DataFrame, battery_level: float = 0.001, false_discoveries: float = 0.01) -> DataFrame:
    """Every secret in every row of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``
    and ``spans``, an array of ``start, kind, end`` in order: places in code points,
    end exclusive, and the place of the kind in ``KINDS``. Matches of the known
    formats are always listed. A string of kind ``random`` lies outside them, fails
    no test of the battery at ``battery_level`` and belongs to a set with an
    expected share of ``false_discoveries`` ordinary strings at most. Strings under
    16 characters are only listed in known formats. Null and empty texts have no spans. Rows are scanned one by one, also where they repeat.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(find_spans(text, ASSIGNMENT, 2), lambda s: F.length(s["value"]) >= 6)
    known = {"assign": assigned, "access": find_spans(text, ACCESS_KEY), "hex": find_spans(text, LONG_HEX)}
    number = lambda kind: lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")
    )
    found = docs.select(
        "doc_id",
        F.array_sort(F.concat(*[F.transform(spans, number(kind)) for kind, spans in known.items()])).alias("known"),
        find_spans(text, KEY_RUN).alias("runs"),
        F.length(text).alias("size"),
        *[F.regexp_count(text, F.lit(pattern)).alias(name) for name, (pattern, _) in _CLASSES.items()],
    )
    found = materialize(found, "secret_spans")
    totals = found.agg(*[F.sum(name) for name in _CLASSES]).first()
    counts = {name: (n or 0) + 1 for name, n in zip(_CLASSES, totals)}
    whole = sum(counts.values()) * 1.01
    shares = {name: n / whole for name, n in counts.items()} | {"others": 0.01}
    tested = F.transform(
        outside(F.col("runs"), F.col("known")),
        lambda r: F.struct(
            r["start"].alias("start"),
            r["end"].alias("end"),
            F.when(randomness(r["value"]) >= battery_level, _ordinary(r["value"], shares)).otherwise(0.0).alias("chance"),
        ),
    )
    tested = materialize(found.select("doc_id", "known", tested.alias("tested")), "secret_tests")
    limit = discovery_limit(tested.select(F.explode("tested").alias("t")).select("t.chance"), false_discoveries)
    passed = F.filter("tested", lambda t: t["chance"] < F.lit(limit)) if limit is not None else F.slice("tested", 1, 0)
    return tested.select("doc_id", F.array_sort(F.concat("known", F.transform(passed, number("random")))).alias("spans"))
