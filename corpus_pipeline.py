"""From raw documents to training sequences, in five stages.

Each stage reads what the one before it kept and returns a DataFrame, which is
written as Parquet before the next stage starts; a stage that fails can so be
run again by itself. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.llm.mixing import mix_sources
from ledgerwork.llm.near_duplicates import group_near_duplicates
from ledgerwork.llm.packing import pack_documents
from ledgerwork.llm.passages import remove_passages, repeated_passages
from ledgerwork.llm.quality import fit_quality, score_quality
from ledgerwork.llm.queries import tokenizer_file
from ledgerwork.session import fresh_location


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Stage) -> Stage:
    """The stage, with all columns but those of documents under names that clash with none of its own."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        named = docs.toDF(*[c if c in COLUMNS else f"extra_{i}" for i, c in enumerate(docs.columns)])
        return stage(spark, named, sf_dir).toDF(*docs.columns)

    return run


@keeps_columns
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from labels.parquet, doesn't reject."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where("quality_score >= 0.3").drop("quality_score")


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """docs with a stored row_number, since ids can be null or repeat."""
    where = fresh_location(spark, "numbered")
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(where)
    return spark.read.parquet(where)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, whatever their ids."""
    numbered = number_rows(spark, docs)
    where = fresh_location(spark, "groups")
    group_near_duplicates(numbered.select("row_number", "text"), id_column="row_number").write.parquet(where)
    repeats = spark.read.parquet(where).where("NOT kept").select("row_number")
    return numbered.join(repeats.hint("merge"), "row_number", "left_anti").select(docs.columns)


@keeps_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has too."""
    numbered = number_rows(spark, docs)
    where = fresh_location(spark, "passages")
    repeated_passages(numbered.select("row_number", "text"), id_column="row_number").write.parquet(where)
    return remove_passages(numbered, spark.read.parquet(where), id_column="row_number").drop("row_number").withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


@keeps_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more than their size, shuffled."""
    # Documents without an id, or with the same one, are drawn each by its text.
    drawn = docs.withColumn("draw_id", F.xxhash64("doc_id", "text"))
    return mix_sources(drawn, id_column="draw_id").drop("copy", "draw_id")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences whose lengths are powers of two up to 2048."""
    return pack_documents(docs.select("doc_id", "text"), tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents.parquet in sf_dir; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        where = fresh_location(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(where)
        docs = spark.read.parquet(where)
    return docs
