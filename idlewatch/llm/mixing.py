"""Mix sources to target weights by hash thresholds.

Every document has a fixed hash. A source that should give more words than it
has gives whole passes first; the rest of its target is met by the documents
whose hash lies below a threshold, so a smaller budget always takes a subset
of what a larger one takes. The threshold comes from histograms: words are
summed by source and hash bucket, and only the bucket in which the target falls
is counted again, in finer buckets, until it holds a handful of documents.
Nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlewatch.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"
# A source's plan has at most 1024 picked hashes, so this many take 80 MB at most.
MAX_BROADCAST_SOURCES = 10_000
_BITS = 6
_HASH_BITS = 60


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_passes: float
) -> DataFrame:
    """``sizes`` (``source, source_size, docs``) with the ``target`` of every source.

    Sources in order of their name, null last, take ``weights`` in turn. They
    share ``share`` times all words by weight; a source stops at ``max_passes``
    times its own words and the others share what it leaves. The work here is
    one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * F.lit(float(max_passes))
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ).withColumn("cap", cap)
    # Sources reach their cap in order of cap / weight. Before a source does, all
    # earlier ones are full and the level is what is left per unit of weight.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levelled = weighed.withColumn("level", left / F.sum("weight").over(onward))
    is_open = F.col("level") < F.col("cap") / F.col("weight")
    level = F.max(F.when(is_open, F.col("level"))).over(Window.partitionBy())
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return levelled.select("source", "source_size", "docs", target.alias("target"))


def _thresholds(sized: DataFrame, budgets: DataFrame, final_docs: int) -> DataFrame:
    """``source, low, picked``: a source takes hashes below ``low`` and those picked above it.

    ``budgets`` has ``source``, ``gap`` (words still wanted) and ``docs``. The
    bucket in which a gap ends is counted in 64 finer ones until it holds
    ``final_docs`` documents at most. Those are taken in order of their hash, each
    one that still fits.
    """
    shift, settled = _HASH_BITS, None
    found = budgets.withColumns({"low": F.lit(0).cast("long"), "shift": F.lit(shift)})
    while True:
        is_fine = F.col("docs") <= (final_docs if shift else F.col("docs"))
        settled = found.where(is_fine) if settled is None else settled.unionByName(found.where(is_fine))
        crowded = found.where(~is_fine)
        if crowded.isEmpty():
            break
        shift -= _BITS
        words, in_order = F.sum("size").alias("words"), Window.partitionBy("source").orderBy("bucket")
        counted = (
            _inside(sized, crowded)
            .groupBy("source", "gap", F.shiftright("hash", shift).alias("bucket"))
            .agg(words, F.count(F.lit(1)).alias("docs"))
            .withColumn("upto", F.sum("words").over(in_order))
        )
        before = F.col("upto") - F.col("words")
        found = materialize(
            counted.where((F.col("upto") > F.col("gap")) & (before <= F.col("gap"))).select(
                "source",
                (F.col("gap") - before).alias("gap"),
                "docs",
                F.shiftleft("bucket", shift).alias("low"),
                F.lit(shift).alias("shift"),
            ),
            "mix_bounds",
        )
    members = (
        _inside(sized, settled)
        .groupBy("source", "low", "gap", "hash")
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "low", "gap")
        .agg(F.sort_array(F.collect_list(F.struct("hash", "size"))).alias("docs"))
    )
    # The first item is what is still wanted, the others are the picked hashes.
    picked = F.aggregate(
        "docs",
        F.array("gap"),
        lambda got, doc: F.when(
            doc["size"] <= got[0],
            F.concat(F.array(got[0] - doc["size"]), F.slice(got, 2, F.size(got)), F.array(doc["hash"])),
        ).otherwise(got),
    )
    filled = members.select("source", "low", "docs", picked.alias("got"))
    left = F.filter("docs", lambda doc: ~F.array_contains(F.slice("got", 2, F.size("docs") + 1), doc["hash"]))
    smallest = F.array_min(F.transform(left, lambda doc: F.struct(doc["size"].alias("size"), doc["hash"].alias("hash"))))
    filled = filled.select("source", "low", "docs", "got", smallest.alias("next"))
    # One more document where that misses the target by less.
    extra = F.when(F.col("next.size") < 2 * F.col("got")[0], F.array("next.hash")).otherwise(F.array().cast("array<long>"))
    chosen = filled.select("source", "low", F.concat(F.slice("got", 2, F.size("docs") + 1), extra).alias("picked"))
    return materialize(chosen, "mix_thresholds")


def _inside(sized: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rows of ``sized`` in the bucket that ``bounds`` names for their source."""
    of = bounds.select(F.col("source").alias("of"), "low", "gap", "shift")
    width = F.expr("shiftleft(1L, shift)")
    same = F.col("source").eqNullSafe(F.col("of"))
    return sized.join(of, same & (F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("low") + width))


def _sized() -> dict[str, Column]:
    return {
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "hash": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _HASH_BITS),
    }


def plan_mix(
    docs: DataFrame, weights: Sequence[float], share: float, max_passes: float = 2.0, final_docs: int = 1024
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and, per source, what it gives: whole passes and a threshold."""
    sized = materialize(docs.select("doc_id", "source", *[c.alias(n) for n, c in _sized().items()]), "mix_sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = source_targets(sources, weights, share, max_passes)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = materialize(targets.withColumn("whole", whole), "mix_targets")
    gap = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    budgets = targets.where("source_size > 0").select("source", gap.alias("gap"), "docs").where("gap > 0")
    bounds = _thresholds(sized, budgets, final_docs).withColumnRenamed("source", "of")
    plan = targets.join(bounds, F.col("source").eqNullSafe(F.col("of")), "left")
    return sized, materialize(plan.select("source", "source_size", "target", "whole", "low", "picked"), "mix_plan")


def _take(rows: DataFrame, plan: DataFrame, hashed: Column, columns: Sequence[Column]) -> DataFrame:
    """``columns`` of ``rows`` and of the plan of their source, with the passes each row gets."""
    given = plan.select(F.struct("*").alias("_plan"))
    if plan.count() <= MAX_BROADCAST_SOURCES:
        given = F.broadcast(given)
    again = (hashed < F.col("_plan.low")) | F.array_contains("_plan.picked", hashed)
    passes = F.col("_plan.whole") + F.coalesce(again, F.lit(False)).cast("long")
    same = rows["source"].eqNullSafe(F.col("_plan.source"))
    return rows.join(given, same).select(*columns, passes.alias("passes"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float], share: float, max_passes: float = 2.0, final_docs: int = 1024
) -> DataFrame:
    """How often each document of ``docs`` enters the mix.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns ``doc_id, size, source_size, target, passes``: the document's and
    its source's words, the words its source should give, and how often the
    whole document is taken (0 up to ``max_passes`` rounded up). Sizes count words
    between ASCII white space; a null text has none. Rows without a source
    form one of their own. The choice depends on id and text only, so reruns
    agree and rows that repeat both are taken together. An empty table gives an
    empty result.
    """
    sized, plan = plan_mix(docs, weights, share, max_passes, final_docs)
    columns = [F.col("doc_id"), F.col("size"), F.col("_plan.source_size"), F.col("_plan.target")]
    return _take(sized, plan, F.col("hash"), columns)


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float, max_passes: float = 2.0) -> DataFrame:
    """The mix itself: every row of ``docs``, all its columns, as often as ``mix_sources`` takes it."""
    _, plan = plan_mix(docs, weights, share, max_passes)
    rows = docs.select(F.struct("*").alias("_row"), "source", *[c.alias(n) for n, c in _sized().items() if n == "hash"])
    taken = _take(rows, plan, F.col("hash"), [F.col("_row")]).where("passes > 0")
    repeated = taken.select("_row", F.explode(F.sequence(F.lit(1).cast("long"), "passes")).alias("_pass"))
    return repeated.select("_row.*")
