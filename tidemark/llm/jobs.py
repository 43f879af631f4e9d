"""Ready-made jobs over a folder of `<table>.parquet` inputs: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, decontaminate, hidden_markov, line_repeats, near_vectors, overlap_join, quality, ranked_search, repeats, sharding, token_files, whitening
from tidemark.plans.workspace import new_workspace

#: Score from which a document counts as good.
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(count: int) -> F.Column:
    """Which of `count` folds a document is in, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn quality from: those outside the fold that is held out."""
    return labels.where(fold(4) != 2).select("doc_id", "quality")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier that has not seen the held-out fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, training_labels(table(spark, folder, "labels")))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary, decode it again, and digest both."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_pairs.encode_and_decode(docs, ranks)
    n_tokens = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85 per cent of their four-word shingles."""
    return overlap_join.similar_documents(table(spark, folder, "documents"), n=4, percent=85)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model that has not seen the held-out fold."""
    scored = hidden_markov.score_texts(table(spark, folder, "documents"), fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal documents into 40 shards of even length in rows, copies together."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), shards=40)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items inside documents."""
    return decontaminate.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 200 bytes that occurs more than once, and digest what remains."""
    cut = repeats.remove_repeats(table(spark, folder, "documents"), length=200)
    removed = (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed")
    return cut.select("doc_id", "n_bytes", removed, F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def pack_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to compressed files and read them back."""
    path = new_workspace(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"), path, end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of the same label with a cosine of at least 0.93."""
    return near_vectors.near_duplicates(table(spark, folder, "embeddings"), threshold=0.93)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Project every embedding on the 32 strongest principal components, scaled to unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"), components=32)


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop every line that an earlier document holds too, and digest what remains."""
    kept = line_repeats.drop_repeated_lines(table(spark, folder, "documents"), min_chars=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def closest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all documents for each benchmark item and return its 50 best."""
    return ranked_search.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=50)
