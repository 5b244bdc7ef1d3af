"""Adding up large sparse vectors that are spread over chunks of a corpus.

Each chunk has keys (64-bit hashes) with numbers. ``global_sums`` tells every
chunk the totals over all chunks at its own keys. Keys are dealt by value into
parts of bounded size and travel as packed arrays, so a key that every chunk
has costs each of them one entry, and no part holds more of it than there are
chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.session import fresh_location

# Entries of one part; about 12 MB of keys and counts.
PART_ENTRIES = 1_000_000


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, led by their full length."""
    raw = np.ascontiguousarray(values).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(packed: bytes, dtype: str, columns: int = 0) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    out = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd", asbytes=True) if size else b"", dtype)
    return out.reshape(-1, columns) if columns else out


@contextmanager
def single_rows(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile pass rows to Python one by one, as each row holds a whole chunk."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def each_row(work: Callable[[dict], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: work done on one row at a time, each row's arrays freed before the next one's are made."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield work(batch.slice(i, 1).to_pylist()[0])

    return run


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts keys by part, the parts that have any, and where each of them begins in it."""
    part = (keys % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    found, begins = np.unique(part[order], return_index=True)
    return order, found, np.append(begins, len(keys))


def global_sums(requests: DataFrame, ask: Callable[[dict], tuple[np.ndarray, np.ndarray]], entries: int, dtype: str, columns: int) -> tuple[DataFrame, int]:
    """Totals for each chunk, and the number of parts that gather_sums() needs.

    requests has a row per chunk, with its unique number chunk (bigint). From that
    row, ask gives distinct uint64 keys and an array of dtype with ``columns``
    numbers for each; entries is the number of keys in all chunks. The result has
    a row with its answers for each chunk that has keys. A chunk sends nothing to
    parts that it has no keys for, so there are never more packed arrays than keys.
    """
    parts = -(-entries // PART_ENTRIES) or 1

    def deal(row: dict) -> pa.RecordBatch:
        keys, numbers = ask(row)
        order, found, cuts = _by_part(keys, parts)
        keys, numbers = keys[order], numbers[order]
        spans = [(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([row["chunk"]] * len(found), pa.int64()),
                pa.array(found),
                pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([pack(numbers[a:b]) for a, b in spans], pa.binary()),
            ],
            ["chunk", "part", "keys", "numbers"],
        )

    def add_up(group: pa.Table) -> pa.Table:
        held = [np.frombuffer(k, np.uint64) for k in group["keys"].to_pylist()]
        keys = np.concatenate(held)
        numbers = np.concatenate([unpack(n, dtype, columns) for n in group["numbers"].to_pylist()])
        _, back = np.unique(keys, return_inverse=True)
        n = int(back.max(initial=-1)) + 1
        totals = np.stack([np.bincount(back, numbers[:, i], minlength=n) for i in range(columns)], axis=1)
        # The first chunk that adds something to a key owns it, so that each key counts once.
        giving = np.flatnonzero(numbers[:, 0] > 0)[::-1]
        owner = np.full(n, -1)
        owner[back[giving]] = giving
        owned = owner[back] == np.arange(len(keys))
        answers, at = totals[back].astype(dtype), np.cumsum([0, *map(len, held)])
        spans = list(zip(at[:-1], at[1:]))
        return pa.table({"chunk": group["chunk"], "part": group["part"], "sums": [pack(answers[a:b]) for a, b in spans], "owned": [pack(np.packbits(owned[a:b])) for a, b in spans]})

    dealt = requests.mapInArrow(each_row(deal), "chunk bigint, part int, keys binary, numbers binary")
    where = fresh_location(requests.sparkSession, "sums")
    with single_rows(requests.sparkSession):
        dealt.groupBy("part").applyInArrow(add_up, "chunk bigint, part int, sums binary, owned binary").write.parquet(where)
    answers = requests.sparkSession.read.parquet(where)
    return answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "sums", "owned"))).alias("answers")), parts


def gather_sums(answers: list[dict] | None, keys: np.ndarray, parts: int, dtype: str, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's totals in the order of its keys, and which keys it owns."""
    order, _, cuts = _by_part(keys, parts)
    sums, owned = np.empty((len(keys), columns), dtype), np.empty(len(keys), dtype=bool)
    for answer, a, b in zip(answers or [], cuts[:-1], cuts[1:]):
        sums[order[a:b]] = unpack(answer["sums"], dtype, columns)
        owned[order[a:b]] = np.unpackbits(unpack(answer["owned"], "u1"), count=b - a)
    return sums, owned
