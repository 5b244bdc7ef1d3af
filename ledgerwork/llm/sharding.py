"""Dealing a stored table into shards by a keyed permutation of its row numbers.

A row's number is its place in the table: the rows of all files before its own,
plus its index there. A Feistel network permutes these numbers; cycle walking
keeps them below the number of rows. Shard and slot follow from the permuted
number alone, so no row is shuffled or sorted, any row's place can be computed
without reading the others, and the same files and seed give the same shards on
every cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwork.session import fresh_location

ROUNDS = 6
# The network permutes side ** 2 numbers, of which fewer than 2 * side lie beyond
# the table. Up to 1,024 rows, a walk is over after 64 steps at most; with more
# rows it takes 64 with a chance below 16 ** -64, and would then raise an error.
WALKS = 64


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place of a row number in a permutation of 0 to rows - 1."""
    side = F.lit(math.isqrt(max(rows - 1, 0)) + 1).cast("bigint")

    def network(x: Column) -> Column:
        halves = F.struct(((x - x % side) / side).cast("bigint").alias("left"), (x % side).alias("right"))

        def swap(pair: Column, step: Column) -> Column:
            mixed = (pair["left"] + F.pmod(F.xxhash64(pair["right"], step, F.lit(seed)), side)) % side
            return F.struct(pair["right"].alias("left"), mixed.alias("right"))

        return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, swap, lambda pair: pair["left"] * side + pair["right"])

    inside = lambda x: x < rows
    return F.reduce(
        F.sequence(F.lit(1), F.lit(WALKS)),
        network(number),
        lambda x, _: F.when(inside(x), x).otherwise(network(x)),
        lambda x: F.when(inside(x), x).otherwise(F.raise_error(F.lit("no place found for a row")).cast("bigint")),
    )


def shard_table(spark: SparkSession, path: str, shards: int, seed: int = 0) -> DataFrame:
    """The rows of the Parquet table at path, with shard (0 to shards - 1) and slot (from 0).

    The shards' row counts are at most one apart, and the slots of a shard have
    no gaps. Null and repeated ids or texts don't matter, since only places
    count. Columns of the table named shard or slot give way to the new ones. An
    empty table stays empty.
    """
    table = spark.read.parquet(path)
    kept = [F.col(f"`{c}`") for c in table.columns if c.lower() not in ("shard", "slot")]
    placed = table.select(F.struct(*kept).alias("row"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    where = fresh_location(spark, "files")
    # One row for each file. Spark sends it to every task if its size allows that.
    counts.select("file", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")).write.parquet(where)
    files = spark.read.parquet(where)
    total = files.agg(F.sum("rows")).first()[0] or 0
    place = placed.join(files, "file").select("row", permuted(F.col("first") + F.col("index"), total, seed).alias("place"))
    shard = F.col("place") % shards
    return place.select("row.*", shard.cast("int").alias("shard"), ((F.col("place") - shard) / shards).cast("bigint").alias("slot"))
