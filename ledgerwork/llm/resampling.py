"""Drawing documents whose words are distributed as in a target corpus.

Word runs are hashed into buckets. A bucket gains where the target has more of it
than the documents, a document weighs what its features gain, and the documents
with the highest weights plus Gumbel noise are drawn, which amounts to drawing
without replacement in proportion to the likelihood ratio.

Features are found for a whole batch at once: its texts are joined with a
separator between them, one regular expression finds all words, and a search for
their places among the texts' offsets leaves out runs across two texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.llm.words import row_blocks, text_buffers
from ledgerwork.session import fresh_location

# Digits, lower-case letters and everything beyond ASCII, as UTF-8 bytes.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = 0
BATCH_BYTES = 2 << 20


def batch_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every feature of a batch, and each text's number of words.

    Features are the runs of 1 to longest words of one text, joined by a space,
    repeats included. A-Z count as a-z.
    """
    data, offsets = text_buffers(texts)
    joined = np.insert(data, offsets[1:-1], SEPARATOR).tobytes().lower()
    starts, words = [], []
    for found in WORD.finditer(joined):
        starts.append(found.start())
        words.append(found[0])
    begins = offsets[:-1] + np.arange(len(texts))
    owners = np.searchsorted(begins, np.array(starts, np.int64), side="right") - 1
    codes = list(map(zlib.crc32, words))
    kinds, of = [np.array(codes, np.int64)], [owners]
    for length in range(2, min(longest, len(words)) + 1):
        codes = list(map(zlib.crc32, words[length - 1 :], map(zlib.crc32, repeat(b" "), codes)))
        within = owners[length - 1 :] == owners[: 1 - length]
        kinds.append(np.array(codes, np.int64)[within])
        of.append(owners[length - 1 :][within])
    return np.concatenate(kinds) % buckets, np.concatenate(of), np.bincount(owners, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts (column text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in row_blocks(batch, "text", BATCH_BYTES):
                found += np.bincount(batch_features(rows.column("text"), longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds to a document's weight, in thousandths of a natural logarithm."""
    every, wanted = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * every / ((s + 1) * wanted))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _ranked(rows: DataFrame, order: list) -> DataFrame:
    """rows, stored, with their rank from 1 in the given order; no task holds more than a range of it."""
    spark = rows.sparkSession
    where, where_parts = fresh_location(spark, "ordered"), fresh_location(spark, "parts")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(where)
    part, index = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    stored = spark.read.parquet(where).select("*", part.alias("part"), index.alias("index"))
    stored.groupBy("part").agg(F.count(F.lit(1)).alias("n")).write.parquet(where_parts)
    # One row for each task of the sort.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = spark.read.parquet(where_parts).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return stored.join(earlier, "part").withColumn("rank", F.col("before") + F.col("index") + 1).drop("part", "index", "place", "before")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text", target_column: str = "text"
) -> DataFrame:
    """id, n_features, weight, score and rank (1 is drawn first; null if not drawn) of every document.

    Of the documents with least_words words or more, percent in a hundred are
    drawn, rounded down: those with the highest scores, ties to the smaller id.
    Null and empty texts have no features and weigh 0. A null id draws its noise
    as an empty text would and comes first among ties. Repeated rows are drawn
    each. Without a target text, rare features gain. Other columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    wanted = bucket_counts(target.select(F.col(f"`{target_column}`").alias("text")), longest, buckets)
    gains = bucket_gains(bucket_counts(texts.select("text"), longest, buckets), wanted)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text", BATCH_BYTES):
                found, owners, words = batch_features(rows.column("text"), longest, buckets)
                # Sums of whole numbers below 2 ** 53 are exact in doubles.
                weight = np.bincount(owners, gains[found], minlength=len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(np.bincount(owners, minlength=len(words))), pa.array(weight), pa.array(words)], ["id", "n_features", "weight", "words"])

    kind = docs.schema[id_column].dataType.simpleString()
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    where = fresh_location(docs.sparkSession, "weights")
    # Stored, because sorting reads its input twice.
    texts.mapInArrow(weigh, f"id {kind}, n_features bigint, weight bigint, words bigint").write.parquet(where)
    weighed = docs.sparkSession.read.parquet(where).withColumn("score", F.col("weight") + noise).withColumn("able", F.col("words") >= least_words)
    ranked = _ranked(weighed, [F.desc("able"), F.desc("score"), F.asc("id")])
    drawn = ranked.where("able").count() * percent // 100
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
