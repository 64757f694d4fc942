"""From raw documents to training sequences, in five stages.

Documents of poor quality go, then exact copies, then near copies; the rest is
mixed to target weights and packed. ``run`` writes every stage as Parquet below
the session's shared folder and hands it to the next, so a stage never repeats
an earlier one. Every stage treats null and empty texts as its operator does.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlewatch.llm.exact_dedup import exact_duplicates
from idlewatch.llm.jobs import GOOD_SCORE, MIX_SHARE, MIX_WEIGHTS
from idlewatch.llm.labelled import is_held_out
from idlewatch.llm.mixing import mixed_documents
from idlewatch.llm.packing import pack_documents
from idlewatch.llm.quality import fit_quality, quality_score
from idlewatch.llm.simhash import near_duplicates
from idlewatch.runtime import materialize, table_path


def _one_of_each(docs: DataFrame, group: Callable[[DataFrame], DataFrame], best: Column) -> DataFrame:
    """The row of each group of ``docs`` that ``best`` picks.

    ``group`` gets the rows with their number as ``doc_id`` and returns ``doc_id, member_of``,
    so rows that share an id or have none are told apart. Joins are on that number alone,
    which spreads large groups. Rows are kept whole in a column of their own, so theirs can
    have any name.
    """
    numbers = [F.monotonically_increasing_id().alias("row_number"), F.xxhash64(*docs.columns).alias("row_hash")]
    numbered = materialize(docs.select(F.struct("*").alias("document"), *numbers), "numbered_documents")
    groups = group(numbered.select(F.col("row_number").alias("doc_id"), "document.text"))
    members = groups.select(F.col("doc_id").alias("row_number"), "member_of").join(
        numbered.select("row_number", "row_hash", "document.doc_id"), "row_number"
    )
    members = materialize(members, "document_groups")
    chosen = members.groupBy("member_of").agg(best.alias("best")).select("best.row_number")
    dropped = members.join(chosen, "row_number", "left_anti").select("row_number")
    return numbered.join(dropped, "row_number", "left_anti").select("document.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~is_held_out())
    return docs.where(quality_score(fit_quality(docs, labels)) >= GOOD_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each text: the one with the largest id, and of equal ids that with the largest hash."""
    group = lambda rows: exact_duplicates(rows).withColumnRenamed("keep_id", "member_of")
    return _one_of_each(docs, group, F.max(F.struct("doc_id", "row_hash", "row_number")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, and of equal ids that with the smallest hash."""
    group = lambda rows: near_duplicates(rows, shingle_words=3, max_bits=3).withColumnRenamed("component_id", "member_of")
    no_id = F.col("doc_id").isNull().alias("no_id")
    return _one_of_each(docs, group, F.min(F.struct(no_id, "doc_id", "row_hash", "row_number")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed_documents(docs, MIX_WEIGHTS, MIX_SHARE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences, one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
