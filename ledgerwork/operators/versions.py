"""Versioned dimensions: which version of an entity is in force on a day.

A version is valid from its start to its end date, both inclusive; an open
end is a far-future date or NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)
EARLIEST = dt.date(1000, 1, 1)


def open_ended(end: Column) -> Column:
    """An end date with NULL read as open."""
    return F.coalesce(end, F.lit(OPEN_END))


def valid_at(versions: DataFrame, day: dt.date, key: str, start: str, end: str) -> DataFrame:
    """Each entity's version in force on ``day``: the latest-starting one valid that day."""
    d = F.lit(day)
    live = versions.where((F.col(start) <= d) & (d <= open_ended(F.col(end))))
    best = live.groupBy(key).agg(F.max(start).alias("_best"))
    return live.join(best, [key]).where(F.col(start) == F.col("_best")).drop("_best")


def selection_ranges(versions: DataFrame, key: str, start: str) -> DataFrame:
    """Days on which each version is the one chosen by start date alone.

    For a day D the chosen version is the latest starting on or before D, or
    the earliest version when all start later. So version i is chosen from
    its start (from the beginning of time for the first) until the day
    before the next version starts. Adds ``sel_from`` and ``sel_to``; the
    ranges of one key neither overlap nor leave gaps, so an equi-join on the
    key with D between them finds exactly one version.
    """
    w = Window.partitionBy(key).orderBy(start)
    nxt = F.lead(start).over(w)
    first = F.row_number().over(w) == 1
    return versions.select(
        "*",
        F.when(first, F.lit(EARLIEST)).otherwise(F.col(start)).alias("sel_from"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)).alias("sel_to"),
    )


def overlapping_pairs(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Pairs of intervals of one key that share at least one day.

    Output: key, first_start, second_start, overlap_start, overlap_end
    (overlap_end NULL when both are open). Only overlapping pairs are ever
    formed: intervals are numbered by start within their key, and interval i
    overlaps exactly the following intervals i+1 .. k whose start is on or
    before i's end, where k counts the starts up to that end. The k - i
    partners are generated and fetched by an equi-join on (key, number),
    so the work grows with the overlaps found, not with the square of a
    key's interval count.
    """
    base = intervals.select(
        F.col(key).alias("_k"),
        F.col(start).alias("_s"),
        F.col(end).alias("_e_raw"),
        open_ended(F.col(end)).alias("_e"),
    ).where("_s <= _e")  # an interval that ends before it starts has no day to share
    w = Window.partitionBy("_k").orderBy("_s", "_e")
    numbered = base.withColumn("_i", F.row_number().over(w))
    # Events: starts (type 0) and ends (type 1) of one key, in date order; a
    # start on the same day as an end sorts first, since they share that day.
    events = numbered.select("_k", F.col("_s").alias("_d"), F.lit(0).alias("_t"), F.lit(None).cast("int").alias("_i")).unionByName(
        numbered.select("_k", F.col("_e").alias("_d"), F.lit(1).alias("_t"), "_i")
    )
    we = Window.partitionBy("_k").orderBy("_d", "_t").rowsBetween(Window.unboundedPreceding, 0)
    reach = (
        events.withColumn("_starts", F.sum(F.when(F.col("_t") == 0, 1).otherwise(0)).over(we))
        .where(F.col("_t") == 1)
        .select("_k", "_i", F.col("_starts").alias("_last"))
    )
    partners = numbered.join(reach, ["_k", "_i"]).where(F.col("_last") > F.col("_i"))
    pairs = partners.select("_k", "_i", "_s", "_e", "_e_raw", F.explode(F.sequence(F.col("_i") + 1, F.col("_last"))).alias("_j"))
    other = numbered.select("_k", F.col("_i").alias("_j"), F.col("_s").alias("_s2"), F.col("_e").alias("_e2"), F.col("_e_raw").alias("_e2_raw"))
    both_open = F.col("_e_raw").isNull() & F.col("_e2_raw").isNull()
    return pairs.join(other, ["_k", "_j"]).select(
        F.col("_k").alias(key),
        F.col("_s").alias("first_start"),
        F.col("_s2").alias("second_start"),
        F.col("_s2").alias("overlap_start"),
        F.when(both_open, F.lit(None).cast("date")).otherwise(F.least("_e", "_e2")).alias("overlap_end"),
    )
