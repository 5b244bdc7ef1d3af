"""Vectors as binary columns, and comparing queries with rows block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows and queries of one block; a block of rows with 64 components is 4 MB.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048


def to_matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a list column as float64 rows, and which rows are usable.

    Null and empty vectors and those with a null or non-finite component are
    not usable. Shorter vectors are filled up with zeros.
    """
    sizes = np.asarray(column.value_lengths().fill_null(0))
    flat = column.drop_null().flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), max(int(sizes.max(initial=0)), 1)))
    out[owners, places] = flat
    return out, (sizes > 0) & np.isfinite(out).all(axis=1)


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, prepare: Callable[[np.ndarray], np.ndarray] | None = None, keep_zero: bool = True) -> DataFrame:
    """id and vec (float64 components as bytes) of the rows whose vector is usable, one for each id.

    Of different vectors with equal ids, the one whose bytes come first is kept.
    prepare maps a matrix of vectors to the one that is stored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, usable = to_matrix(batch.column("vec"))
            if not keep_zero:
                usable &= matrix.any(axis=1)
            rows = matrix[usable] if prepare is None else prepare(matrix[usable])
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(usable)), pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "vec"])

    rows = table.selectExpr(f"CAST(`{id_column}` AS bigint) AS id", f"`{vector_column}` AS vec").where("id IS NOT NULL")
    return rows.mapInArrow(pack, "id bigint, vec binary").groupBy("id").agg(F.min("vec").alias("vec"))


def stack(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """The matrix of a vec column, its rows filled up with zeros to one width."""
    rows = [np.frombuffer(v, np.float64) for v in column.to_pylist()]
    width = max([width or 1, *map(len, rows)])
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def stack_both(rows: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    q = stack(queries["vec"])
    r = stack(rows["vec"], q.shape[1])
    return r, q if q.shape[1] == r.shape[1] else stack(queries["vec"], r.shape[1])


def first_per_query(queries: np.ndarray, ids: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k entries of each query that come first by order, then by id."""
    by = np.lexsort((ids, order, queries))
    q = queries[by]
    starts = np.flatnonzero(np.concatenate([[True], q[1:] != q[:-1]])) if len(q) else np.zeros(0, np.int64)
    place = np.arange(len(q)) - np.repeat(starts, np.diff(np.append(starts, len(q))))
    return by[place < k]


def compare_blocks(rows: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str, n_rows: int, n_queries: int, within: tuple[str, ...] = ()) -> DataFrame:
    """compare(rows, queries) for all pairs of a block of rows and one of queries.

    Rows and queries are dealt into blocks of bounded size by a hash of their
    id, and only within groups of equal ``within`` columns, which both have.
    n_rows and n_queries say how many there are in the largest such group.
    """
    row_blocks, query_blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    right = queries.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
    keys = [*within, "row_block", "query_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)
