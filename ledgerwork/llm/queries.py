"""The operators of this subpackage, applied to whole tables.

Each function takes a session and the folder that holds documents.parquet,
labels.parquet, embeddings.parquet and benchmark.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.llm.language import fit_languages, identify_languages
from ledgerwork.llm.language_model import score_texts
from ledgerwork.llm.mixing import mix_sources
from ledgerwork.llm.near_duplicates import group_near_duplicates
from ledgerwork.llm.neighbours import nearest_neighbours
from ledgerwork.llm.packing import pack_documents
from ledgerwork.llm.passages import repeated_passages
from ledgerwork.llm.quality import fit_quality, score_quality
from ledgerwork.llm.resampling import resample
from ledgerwork.llm.sharding import shard_table
from ledgerwork.llm.token_counts import count_tokens
from ledgerwork.llm.top_scores import top_scores


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """The fold of a document, from a checksum of its id; one fold is held out of learning."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("id") % 100 == 0, k=10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 0 of 5."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and whether they exceed a context of 512."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file(), limit=512)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return group_near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside fold 2 of 4."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs.where(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of up to 2048 tokens, with a checksum of each piece."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file(), end_id=1, max_length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that small sources weigh more than their size."""
    return mix_sources(_table(spark, folder, "documents"), evenness=0.7, epochs=1.0)


def passages_to_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document has too, for every document."""
    return repeated_passages(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of those outside fold 2 of 7."""
    scored = score_texts(_table(spark, folder, "documents"), fold("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector."""
    return top_scores(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20, scale=64)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shards whose row counts are at most one apart."""
    sharded = shard_table(spark, f"{folder}/documents.parquet", shards=24)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed as in the benchmark."""
    drawn = resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10, longest=1, buckets=10_000, least_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
