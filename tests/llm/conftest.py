"""Small tables with odd rows; all texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words with a full stop here and there."""
    draw = random.Random(seed)
    syllables = ["an", "ter", "mo", "lin", "ka", "ou", "res", "ti", "bel", "dor"]
    return " ".join(
        "".join(draw.choices(syllables, k=draw.randint(1, 3))) + draw.choice(["", "", "", "."]) for _ in range(words)
    )


def clash(df):
    """Add columns whose names operators use inside."""
    names = ["key", "hash", "size", "shard", "slot", "block", "part", "row", "ask", "label", "score", "owner", "low", "gap"]
    return df.withColumns({n: F.lit("x") for n in names if n not in df.columns})


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty and blank texts, a very long one, copies, near copies, a repeated row, a row without id."""
    base = [prose(i, 40 + 7 * i) for i in range(30)]
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate(base)]
    rows += [(100 + i, base[3], None, None, None) for i in range(25)]
    rows += [(200 + i, base[20] + f" extra{i}", "en", "s0", 1) for i in range(5)]
    rows += [(300, None, None, "s1", None), (301, "", "en", "s1", 0), (302, " \t\n ", "en", None, 4)]
    rows += [(303, prose(99, 60_000), "en", "s2", 1), (304, "é中😀 word", "fr", "s2", 9), (304, "é中😀 word", "fr", "s2", 9)]
    rows += [(None, "a row without an id", None, None, None)]
    return clash(spark.createDataFrame(rows, SCHEMA).repartition(4, "n_chars")).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
