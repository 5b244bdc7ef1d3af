"""Near-duplicate documents: fast similarity sketches, banding, exact links.

1. Each text becomes its set of word shingles, a fingerprint of the set and a
   sketch, whose bands give the keys of the buckets that the text falls into.
2. Texts with equal sets form a class, which goes on as one text.
3. Each class is linked with the first one of every bucket. The components of
   these loose links hold all similar pairs, but for the few that banding misses.
4. Within each component the full sets are compared exactly, block by block, so
   that no task holds more than two blocks. A block gives a spanning forest of
   its links, not all pairs.
5. The components of the exact links are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.components import connected_components
from ledgerwork.llm.shingles import band_keys, linked, shingle_sets, similarity_sketches
from ledgerwork.llm.words import mix, row_blocks, text_buffers
from ledgerwork.session import fresh_location

# Two texts with a similarity of 0.8 share none of 40 bands of 6 with a chance
# of 5 in a million; at a similarity of 0.1 they share one in 1 of 25,000 cases.
BANDS = 40
BAND_SIZE = 6
BLOCK = 512


def _forest(ids: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node of a small graph to the first node that it reaches."""
    label = np.arange(len(ids))
    links = links | links.T | np.eye(len(ids), dtype=bool)
    while True:
        lower = np.where(links, label, len(ids)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            break
        label = lower
    own = np.flatnonzero(label != np.arange(len(ids)))
    return ids[own], ids[label[own]]


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, n_shingles, component_id and kept for every row of docs.

    Words are runs of characters other than white space, A-Z read as a-z. Two
    texts are linked if their sets of distinct shingles of shingle_words words
    have 100 * intersection >= percent * union. A text with fewer words has its
    whole sequence as the only shingle; null texts and those without words have
    none and are linked with nothing. component_id is the smallest id that a
    document reaches over links; kept marks the document with that id. Ids are
    whole numbers and never null; rows with equal ids belong to one component.
    """
    spark = docs.sparkSession

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text", 4 << 20):
                sets = shingle_sets(*text_buffers(rows.column("text")), shingle_words)
                sizes = np.array([len(s) for s in sets])
                keys = band_keys(similarity_sketches([s for s in sets if len(s)], BANDS * BAND_SIZE), BANDS).astype(np.int64)
                at = np.concatenate([[0], np.cumsum(sizes > 0) * BANDS]).astype(np.int32)
                prints = [np.array([mix(s * np.uint64(2 * i + 3)).sum() if len(s) else 0 for s in sets], dtype=np.uint64).astype(np.int64) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(sizes), pa.array(prints[0]), pa.array(prints[1]), pa.ListArray.from_arrays(pa.array(at), pa.array(keys.ravel()))],
                    ["id", "n_shingles", "print1", "print2", "keys"],
                )

    texts = docs.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), F.col(f"`{text_column}`").alias("text"))
    where = fresh_location(spark, "sketches")
    texts.mapInArrow(sketch, "id bigint, n_shingles bigint, print1 bigint, print2 bigint, keys array<bigint>").write.parquet(where)
    sketches = spark.read.parquet(where)

    where_classes = fresh_location(spark, "classes")
    sketches.where("n_shingles > 0").groupBy("print1", "print2").agg(F.min("id").alias("first")).write.parquet(where_classes)
    classes = spark.read.parquet(where_classes)

    firsts = sketches.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    in_buckets = firsts.select("id", F.explode("keys").alias("key"))
    shared = in_buckets.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    loose = in_buckets.join(shared, "key").where("id != low").select(F.col("id").alias("a"), F.col("low").alias("b"))
    where_clusters = fresh_location(spark, "clusters")
    connected_components(loose).write.parquet(where_clusters)
    clusters = spark.read.parquet(where_clusters)
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                sets = shingle_sets(*text_buffers(rows.column("text")), shingle_words)
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("component"), rows.column("blocks"), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "component", "blocks", "items"])

    members = clusters.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (
        # The members grow with the corpus, so they are never sent whole to every task.
        texts.join(members.hint("merge"), "id").select("id", "component", "blocks", "text")
        .mapInArrow(to_sets, "id bigint, component bigint, blocks int, items binary")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "items", "component", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )

    def link(group: pa.Table) -> pa.Table:
        ids, blocks = np.asarray(group["id"]), np.asarray(group["block"])
        sets = [np.frombuffer(x, np.uint64) for x in group["items"].to_pylist()]
        left = np.flatnonzero(blocks == np.asarray(group["one"]))
        right = np.flatnonzero(blocks == np.asarray(group["two"]))
        links = np.zeros((len(ids), len(ids)), dtype=bool)
        if len(left) and len(right):
            links[np.ix_(left, right)] = linked([sets[i] for i in left], [sets[i] for i in right], percent)
        a, b = _forest(ids, links)
        return pa.table({"a": a, "b": b})

    exact = placed.groupBy("component", "one", "two").applyInArrow(link, "a bigint, b bigint")
    groups = connected_components(exact).select(F.col("node").alias("first"), "component")
    known = sketches.select("id", "n_shingles", "print1", "print2").join(classes, ["print1", "print2"], "left").join(groups, "first", "left")
    smallest = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first")).otherwise(F.col("id"))
    return known.select(F.col("id").alias(id_column), "n_shingles", smallest.alias("component_id")).withColumn("kept", F.col("component_id") == F.col(id_column))
