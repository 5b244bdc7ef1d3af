"""Exact top-k search by inner product in three phases with a uniform threshold.

The components of the vectors are divided into slices, and each slice gives a
list of partial scores; a row's score is the sum over the lists. Phase 1
gathers the head of every list and scores those rows, which gives each query a
safe cutoff: k rows reach it. Phase 2 sends the cutoff to all blocks; a row can
only reach it if one of its m partial scores is at least the cutoff divided by
m, and those rows are collected. Phase 3 resolves their scores exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.llm.vectors import compare_blocks, first_per_query, stack_both, usable_vectors
from ledgerwork.session import fresh_location

LISTS = 4


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors * scale)


def _partial_scores(rows: np.ndarray, queries: np.ndarray, lists: int) -> list[np.ndarray]:
    """Whole partial scores of all pairs, a matrix for each slice of the components."""
    largest = np.abs(rows).max(initial=0) * np.abs(queries).max(initial=0) * rows.shape[1]
    if largest >= 2**53:  # beyond what doubles hold exactly
        if largest >= 2**63:
            raise ValueError("the vectors' inner products don't fit in 64-bit integers")
        rows, queries = rows.astype(np.int64), queries.astype(np.int64)
    return [queries[:, s] @ rows[:, s].T for s in np.array_split(np.arange(rows.shape[1]), min(lists, rows.shape[1]))]


def top_scores(table: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k rows with the highest scores for each query row: query_id, rank, vec_id, score.

    Each component x counts as floor(scale * x), so scores are whole numbers;
    ties go to the smaller id. is_query marks the query rows by a condition on
    the id, named ``id``. All other rows are candidates; a query with fewer than
    k gets them all. Null and empty vectors and those with a null or non-finite
    component take no part. Rows with equal ids count as one.
    """
    where = fresh_location(table.sparkSession, "vectors")
    usable_vectors(table, id_column, vector_column, lambda m: scaled(m, scale)).write.parquet(where)
    rows, queries = table.sparkSession.read.parquet(where), table.sparkSession.read.parquet(where).where(is_query)
    n_rows, n_queries = rows.count(), queries.count()

    def entries(parts: list) -> pa.Table:
        q, v, s = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
        return pa.table({"query_id": q, "vec_id": v, "score": s.astype(np.int64)})

    def heads(block: pa.Table, asked: pa.Table) -> pa.Table:
        parts = []
        if block.num_rows and asked.num_rows:
            r, q = stack_both(block, asked)
            ids, query_ids = np.asarray(block["id"]), np.asarray(asked["id"])
            for low in range(0, len(q), 256):
                lists = _partial_scores(r, q[low : low + 256], LISTS)
                own = query_ids[low : low + 256, None] == ids
                chosen = np.zeros(own.shape, dtype=bool)
                for part in lists:
                    head = np.argpartition(np.where(own, np.inf, -part), min(k, len(r)) - 1, axis=1)[:, :k]
                    np.put_along_axis(chosen, head, True, axis=1)
                a, b = np.nonzero(chosen & ~own)
                score = sum(part[a, b] for part in lists)
                best = first_per_query(a, ids[b], -score, k)
                parts.append((query_ids[low + a[best]], ids[b[best]], score[best]))
        return entries(parts)

    schema = "query_id bigint, vec_id bigint, score bigint"
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    gathered = compare_blocks(rows, queries, heads, schema, n_rows, n_queries).distinct()
    cutoffs = gathered.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") == k).select(F.col("query_id").alias("asked"), F.col("score").alias("cutoff"))

    def resolve(block: pa.Table, asked: pa.Table) -> pa.Table:
        parts = []
        if block.num_rows and asked.num_rows:
            r, q = stack_both(block, asked)
            ids, query_ids = np.asarray(block["id"]), np.asarray(asked["id"])
            cutoff = asked["cutoff"].fill_null(np.iinfo(np.int64).min).to_numpy()
            for low in range(0, len(q), 256):
                lists = _partial_scores(r, q[low : low + 256], LISTS)
                least = cutoff[low : low + 256, None]
                able = np.zeros((len(least), len(r)), dtype=bool)
                for part in lists:
                    able |= part >= least // len(lists)
                a, b = np.nonzero(able & (query_ids[low : low + 256, None] != ids))
                score = sum(part[a, b] for part in lists)
                reach = score >= least[a, 0]
                a, b, score = a[reach], b[reach], score[reach]
                best = first_per_query(a, ids[b], -score, k)
                parts.append((query_ids[low + a[best]], ids[b[best]], score[best]))
        return entries(parts)

    with_cutoff = table.sparkSession.read.parquet(where).where(is_query).join(cutoffs, F.col("id") == F.col("asked"), "left").select("id", "vec", "cutoff")
    found = compare_blocks(table.sparkSession.read.parquet(where), with_cutoff, resolve, schema, n_rows, n_queries).distinct()
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
