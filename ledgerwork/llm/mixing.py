"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's target repetition rate. The number comes from inverting the
distribution at a hash of the document and a seed, so it never depends on how
the data are partitioned. The copies are then shuffled globally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.session import fresh_location


def poisson_steps(mean: float) -> list[float]:
    """The distribution function at 0, 1, 2, ... until what follows is beyond double precision."""
    if mean <= 0:
        return [1.0]
    steps, total, k, part = [], 0.0, 0, 1.0
    while k <= mean or part > 1e-17:
        part = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        total += part
        steps.append(min(total, 1.0))
        k += 1
    return steps


def source_rates(docs: DataFrame, source_column: str, weights: dict[str | None, float] | None, evenness: float, epochs: float) -> DataFrame:
    """mix_source and mix_steps: each source with the distribution of how often its documents repeat.

    Their mean number of repeats makes the source reach its target share.
    """
    spark = docs.sparkSession
    counts = docs.groupBy(F.col(f"`{source_column}`").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        wanted = counts.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(evenness)))
    else:
        kind = counts.schema["source"].dataType.simpleString()
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], f"named {kind}, weight double")
        wanted = counts.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0.0, "weight")
    where, where_steps = fresh_location(spark, "weights"), fresh_location(spark, "rates")
    wanted.write.parquet(where)
    wanted = spark.read.parquet(where)
    documents, total = wanted.agg(F.sum("n"), F.sum("weight")).first()

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = [epochs * documents * w / total / n if total else 0.0 for w, n in zip(batch.column("weight").to_pylist(), batch.column("n").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("source"), pa.array(map(poisson_steps, rates), pa.list_(pa.float64()))], ["mix_source", "mix_steps"])

    wanted.mapInArrow(invert, f"mix_source {wanted.schema['source'].dataType.simpleString()}, mix_steps array<double>").write.parquet(where_steps)
    return spark.read.parquet(where_steps)


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, evenness: float = 0.7, epochs: float = 1.0, seed: int = 0, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """The documents of docs, repeated and shuffled: its columns and a last one, copy (from 1).

    weights gives each source's share of the mixed documents; sources that it
    leaves out get none. Without it a source of n documents weighs
    n ** evenness, which lifts small sources. The result has about epochs times
    as many rows as docs. Null is a source like any other; repeated rows get
    equal numbers of copies, and rows without an id are drawn by their other
    columns. An empty table stays empty. docs has no column named copy.
    """
    steps = source_rates(docs, source_column, weights, evenness, epochs)
    key = F.col(f"`{id_column}`")
    # Null leaves a hash as it is, so this tells only rows without an id apart.
    other = F.when(key.isNull(), F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns])))
    draw = F.shiftrightunsigned(F.xxhash64(key, other, F.lit(seed)), 11) / F.lit(float(1 << 53))
    # Spark sends the sources to every task if their size allows that.
    joined = docs.join(steps, F.col(f"`{source_column}`").eqNullSafe(F.col("mix_source")))
    times = F.size(F.filter("mix_steps", lambda p: p <= draw))
    copies = joined.withColumn("mix_times", times).where("mix_times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix_times"))))
    place = F.xxhash64(key, other, F.col("copy"), F.lit(seed + 1))
    return copies.withColumn("mix_place", place).repartition("mix_place").sortWithinPartitions("mix_place").select(*[F.col(f"`{c}`") for c in docs.columns], "copy")
