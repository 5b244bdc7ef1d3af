"""The version in force for each fact, without gathering a key's facts in one task.

Facts and versions are sorted together by key and day, in ranges of about equal
size, and each fact takes the last version before it. A key with a third of all
facts is spread over a third of the ranges. A range that begins inside a key
starts from the last version of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.operators.versions import selection_ranges
from ledgerwork.session import fresh_location


def join_as_of(facts: DataFrame, key: str, day: str, versions: DataFrame, version_key: str, start: str, values: Sequence[str]) -> DataFrame:
    """facts with the columns ``values`` of their key's latest version that starts on or before ``day``.

    Facts before their key's first version take that one; facts whose key is null
    or has no version get nulls. Versions are unique by key and start. ``values``
    are names that facts lack.
    """
    spark = facts.sparkSession
    chosen = selection_ranges(versions.where(F.col(version_key).isNotNull()), version_key, start)
    given = F.struct(F.col(version_key).cast("bigint").alias("key"), *values)
    rows = facts.select(F.col(key).cast("bigint").alias("key"), F.col(day).alias("day"), F.struct(*facts.columns).alias("fact"))
    both = rows.unionByName(chosen.select(given["key"].alias("key"), F.col("sel_from").alias("day"), given.alias("version")), allowMissingColumns=True)
    # A version precedes the facts of its day. Those are told apart by a hash, so that a day can be cut as well.
    order = ["key", "day", F.col("fact").isNotNull(), F.xxhash64("fact")]
    where = fresh_location(spark, "as-of")
    both.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(where)
    # The upper bits of a place name the range that the row lies in.
    stored = spark.read.parquet(where).withColumn("range", F.shiftright("place", 33))

    # One row per range, so this window over all of them is small.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = stored.groupBy("range").agg(F.max_by("version", F.when(F.col("version").isNotNull(), F.col("place"))).alias("last"))
    starts = ends.select("range", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("range", "key").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    found = stored.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("fact IS NOT NULL").join(F.broadcast(starts), "range")
    version = F.coalesce("version", F.when(F.col("carried.key") == F.col("key"), F.col("carried")))
    return found.select("fact.*", version.alias("version")).select(*facts.columns, *[F.col("version")[v].alias(v) for v in values])
