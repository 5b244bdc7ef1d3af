"""Keyed merges: the upsert that Parquet tables have no statement for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConflictingKeys(ValueError):
    """An incoming batch holds two different rows for one key."""


def conflicting_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys of df that carry two or more distinct rows, with their row count."""
    return df.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows")).where(F.col("distinct_rows") > 1)


def assert_unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """df without exact repeats; raises if a key still has different rows.

    A merge never picks a winner among conflicting incoming rows silently.
    """
    distinct = df.distinct()
    bad = conflicting_keys(distinct, key).limit(1).collect()
    if bad:
        raise ConflictingKeys(f"conflicting rows for key {dict(zip(key, bad[0][: len(key)]))}")
    return distinct


def upsert(target: DataFrame, incoming: DataFrame, key: Sequence[str], update_columns: Sequence[str] | None = None) -> DataFrame:
    """Merge incoming into target on key.

    New keys are inserted (columns the batch does not carry are NULL);
    existing keys take the batch's values of ``update_columns`` (all non-key
    columns of the batch by default), an incoming NULL included; every other
    row and column of the target stays as it was. One shuffle: a full outer
    join on the key.
    """
    key = list(key)
    if update_columns is None:
        update_columns = [c for c in incoming.columns if c not in key]
    update_columns = list(update_columns)
    batch = incoming.select(*key, *[F.col(c).alias(f"_new_{c}") for c in update_columns], F.lit(True).alias("_incoming"))
    joined = target.join(batch, key, "full")
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.col(c))
        elif c in update_columns:
            out.append(F.when(F.col("_incoming"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
