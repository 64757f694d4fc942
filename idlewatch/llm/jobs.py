"""The operators applied to a folder of tables.

Each job takes a session and the folder and returns its whole result; paths of
tokenizer files are arguments with a default from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlewatch.llm.exact_dedup import exact_duplicates
from idlewatch.llm.jaccard_join import similar_texts
from idlewatch.llm.labelled import is_held_out
from idlewatch.llm.language import identify_language, sample_dictionaries
from idlewatch.llm.mixing import mix_sources
from idlewatch.llm.packing import pack_documents
from idlewatch.llm.quality import fit_quality, quality_score
from idlewatch.llm.secret_scan import KINDS, scan_secrets
from idlewatch.llm.sharding import shard_documents
from idlewatch.llm.simhash import near_duplicates
from idlewatch.llm.toxicity import fit_severity, score_severity
from idlewatch.llm.vector_search import search_nearest
from idlewatch.llm.whitening import whiten
from idlewatch.runtime import table_path

# From this score on a document counts as good.
GOOD_SCORE = 0.3
# Sources in order of their name weigh these in turn and share so many times all words.
MIX_WEIGHTS, MIX_SHARE = (3, 1, 2), 1.5


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: three-word shingles, three differing bits."""
    return near_duplicates(read_documents(spark, folder), shingle_words=3, max_bits=3)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    placed = shard_documents(read_documents(spark, folder), shards=40)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """One and a half times the corpus, sources weighing 3, 1 and 2 in turn."""
    mixed = mix_sources(read_documents(spark, folder), MIX_WEIGHTS, MIX_SHARE)
    return mixed.withColumn("taken", F.col("size") * F.col("passes"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each distinct text."""
    return exact_duplicates(read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(table_path(folder, "labels")).where(~is_held_out())
    score = quality_score(fit_quality(docs, labels))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with one."""
    docs = read_documents(spark, folder)
    dictionaries = sample_dictionaries(docs.where(~is_held_out()))
    return identify_language(docs, dictionaries).withColumn("held_out", is_held_out())


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens, one row per piece."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_documents(spark, folder), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity of every document, learned from four fifths of the labels."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(table_path(folder, "labels")).where(~is_held_out())
    rated = score_severity(docs, fit_severity(docs, labels))
    return rated.withColumns({"held_out": is_held_out(), "predicted": F.col("flagged").cast("int")}).drop("flagged")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a digest of those in known formats."""
    found = scan_secrets(read_documents(spark, folder))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    counts = [
        F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")
        for number, kind in enumerate(KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).withColumnRenamed("embedding", "vector")
    return search_nearest(vectors, F.col("vec_id") % 50 == 0)


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts that share 85% of their four-word shingles."""
    return similar_texts(read_documents(spark, folder), shingle_words=4, percent=85)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors along their four leading components."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).withColumnRenamed("embedding", "vector")
    return whiten(vectors, count=4)
