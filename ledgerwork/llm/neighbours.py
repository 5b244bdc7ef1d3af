"""Approximate nearest neighbours along shifted space-filling curves.

Each curve projects the vectors at random onto a few dimensions, shifts them
and lines them up along a Hilbert curve, so that close vectors tend to be
close on it. Quantiles of the curve's keys cut it into equal segments. A query
is compared with all rows of its own segment and of the neighbouring ones, on
every curve; the nearest over all curves are kept, ranked by their exact
distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.llm.vectors import compare_blocks, first_per_query, stack, stack_both, usable_vectors
from ledgerwork.session import fresh_location

SEGMENTS = 40
LEAST_SEGMENT = 250
DIMENSIONS = 6
BITS = 10


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points with whole coordinates below 2**bits.

    Skilling's transform, for all points at once.
    """
    x = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | ((c ^ flip) >> level) & 1
    return key


def _curve_keys(vectors: np.ndarray, curve: int, centre: np.ndarray, spread: float) -> np.ndarray:
    """The keys of one curve: a random projection, shifted, on a grid of 2**BITS cells a side."""
    rng = np.random.default_rng(curve)
    size = min(DIMENSIONS, vectors.shape[1])
    axes = np.linalg.qr(rng.standard_normal((vectors.shape[1], size)))[0]
    shift = rng.uniform(0.4, 0.6, size)
    cells = ((vectors - centre) @ axes / (8 * spread or 1) + shift) * (1 << BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, curves: int = 8, reach: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k nearest rows found for each query row: query_id, rank, vec_id, score.

    is_query marks the query rows by a condition on the id, named ``id``. score
    is the Euclidean distance in double precision; ties go to the smaller id.
    A query is compared with the segments up to ``reach`` away, which is a tenth
    of the table on each side of every curve, at any size. Tables under
    SEGMENTS * LEAST_SEGMENT rows have fewer, larger segments, so a small table
    is searched whole. Null, empty and zero vectors and those with a null or
    non-finite component take no part; a row is never its own neighbour. Rows
    with equal ids count as one.
    """
    where = fresh_location(table.sparkSession, "vectors")
    # Adding 0 makes negative zeros positive, so equal vectors have equal bytes.
    usable_vectors(table, id_column, vector_column, lambda m: m + 0.0, keep_zero=False).write.parquet(where)
    every = table.sparkSession.read.parquet(where)
    # Ties go to smaller ids, so of equal vectors no query needs more than these.
    copies = Window.partitionBy("vec").orderBy("id")
    where_first = fresh_location(table.sparkSession, "candidates")
    every.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy").write.parquet(where_first)
    vectors = table.sparkSession.read.parquet(where_first)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                m = stack(batch.column("vec"))
                yield pa.RecordBatch.from_pydict({"n": [len(m)], "total": [m.sum(axis=0)], "squares": [float((m * m).sum())]})

    parts = vectors.mapInArrow(sums, "n bigint, total array<double>, squares double")
    axis = parts.select("n", "squares", F.posexplode("total").alias("axis", "total")).groupBy("axis").agg(F.sum("total").alias("total")).orderBy("axis")
    n_rows, squares = parts.agg(F.sum("n"), F.sum("squares")).first()
    n_rows = n_rows or 0
    centre = np.array([r.total / n_rows for r in axis.collect()] or [0.0])
    spread = float(np.sqrt(max((squares or 0.0) / max(n_rows, 1) - centre @ centre, 0.0) / len(centre)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                m = stack(batch.column("vec"), len(centre))
                keys = np.stack([_curve_keys(m, c, centre, spread) for c in range(curves)], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], ["id", "vec", "keys"])

    schema = "id bigint, vec binary, keys array<bigint>"
    placed = vectors.mapInArrow(place, schema)
    segments = min(SEGMENTS, max(1, n_rows // LEAST_SEGMENT))
    shares = [i / segments for i in range(1, segments)]
    cuts = placed.agg(*[F.percentile_approx(F.col("keys")[c], shares or [0.5], F.lit(10_000)).alias(f"c{c}") for c in range(curves)]).first()
    bounds = F.array(*[F.array(*[F.lit(x) for x in (cut or [])[: len(shares)]]).cast("array<bigint>") for cut in cuts])

    def on_curves(rows: DataFrame) -> DataFrame:
        return rows.select("id", "vec", F.posexplode("keys").alias("curve", "key"), bounds.alias("bounds")).select(
            "id", "vec", "curve", F.size(F.filter(F.get("bounds", F.col("curve")), lambda b: b < F.col("key"))).alias("segment")
        )

    def largest(rows: DataFrame) -> int:
        return rows.groupBy("curve", "segment").count().agg(F.max("count")).first()[0] or 0

    candidates = on_curves(placed)
    queries = on_curves(every.where(is_query).mapInArrow(place, schema)).withColumn("segment", F.explode(F.sequence(F.greatest(F.col("segment") - reach, F.lit(0)), F.col("segment") + reach)))

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if rows.num_rows and asked.num_rows:
            r, q = stack_both(rows, asked)
            ids, query_ids = np.asarray(rows["id"]), np.asarray(asked["id"])
            scale = (r * r).sum(axis=1)
            parts = []
            for low in range(0, len(q), 256):
                some = q[low : low + 256]
                rough = scale - 2 * some @ r.T
                rough[query_ids[low : low + 256, None] == ids] = np.inf
                last = np.partition(rough, min(k, len(r)) - 1, axis=1)[:, min(k, len(r)) - 1]
                # Rounding may misplace close rows, so all within its reach are measured exactly.
                slack = 1e-12 * (scale.max() + (some * some).sum(axis=1)) * r.shape[1]
                a, b = np.nonzero((rough <= (last + slack)[:, None]) & np.isfinite(rough))
                pairs = [slice(i, i + 65_536) for i in range(0, len(a), 65_536)]
                score = np.concatenate([np.zeros(0), *(np.sqrt(((some[a[p]] - r[b[p]]) ** 2).sum(axis=1)) for p in pairs)])
                best = first_per_query(a, ids[b], score, k)
                parts.append((query_ids[low + a[best]], ids[b[best]], score[best]))
            found = [np.concatenate(x) for x in zip(*parts)]
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    near = compare_blocks(candidates, queries, compare, "query_id bigint, vec_id bigint, score double", largest(candidates), largest(queries), ("curve", "segment"))
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
