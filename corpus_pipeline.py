"""A training corpus in five steps: good documents, one of each kind, without repeats or benchmark items, encoded.

Each stage takes the documents that the one before has kept and returns those
that it keeps; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, decontaminate, jobs, overlap_join, quality, repeats
from tidemark.plans.workspace import new_workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not in `dropped`.

    The ids are stored first: Spark then knows their size when it plans the
    join, and shuffles the texts only if there are too many ids to broadcast.
    """
    path = new_workspace(spark, "dropped")
    dropped.select("doc_id").distinct().coalesce(4).write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(docs, jobs.training_labels(jobs.table(spark, sf_dir, "labels")))
    return quality.score_quality(docs.select(COLUMNS), model, out="quality_score").where(F.col("quality_score") >= jobs.GOOD).select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, keep the one with the smallest id."""
    groups = overlap_join.similar_documents(docs, n=5, percent=80)
    return without(spark, docs, groups.where("doc_id <> component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a document goes if that leaves nothing but white space."""
    cut = repeats.remove_repeats(docs, length=200, as_text=True, keep=["lang", "source"])
    cut = cut.withColumnsRenamed({"kept": "text"}).withColumn("cuts", F.size("spans"))
    left = cut.where("cuts = 0 or text rlike '\\\\S'").withColumn("n_chars", F.length("text").cast("long"))
    return left.select(COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontaminate.contained_items(docs, jobs.table(spark, sf_dir, "benchmark"))
    return without(spark, docs, leaks)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed, and their number."""
    encoded = byte_pairs.encode_texts(docs.select(COLUMNS), jobs.vocabulary_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    path, docs = new_workspace(spark, "corpus"), jobs.table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
