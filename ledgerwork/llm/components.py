"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.session import fresh_location


def _stored(df: DataFrame) -> DataFrame:
    where = fresh_location(df.sparkSession, "links")
    df.write.parquet(where)
    return df.sparkSession.read.parquet(where)


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node), for every node of links (a, b).

    Alternates two steps until nothing changes. The first links every larger
    neighbour of a node to the node's smallest one; the second does it for the
    smaller neighbours and the node itself. The links of a node are never
    gathered in one place: its smallest neighbour is an aggregate, joined back.
    Each round is written to the shared scratch folder, which cuts the lineage.
    A link from a node to itself keeps the node in the result.
    """
    given = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    alone, links = given.where("a = b").select(F.col("a").alias("node")), given.where("a != b")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).select(F.col("a").alias("node"), "low")
        grown = both.join(least, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        down = grown.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), "low")
        shrunk = grown.join(down, F.col("a") == F.col("node")).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = _stored(shrunk.unionAll(down.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct())
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    known = found.unionAll(roots)
    return known.unionAll(alone.join(known, "node", "left_anti").select("node", F.col("node").alias("component")))
