"""Packing documents into training sequences by powers of two.

A document of n tokens is cut into pieces of 2048 tokens and then into the
powers of two that make up the rest, largest first. Every piece is a training
sequence of its own: no sequence crosses from one document into another and
none holds padding. Sequences of equal length form a bucket, and each training
batch is drawn from one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.encoding import read_tokenizer, worker_encoder
from ledgerwork.llm.words import row_blocks, text_buffers

MAX_LENGTH = 2048


def piece_lengths(sizes: np.ndarray, max_length: int = MAX_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of documents of the given sizes: document number and length of each, in order."""
    steps = [max_length >> k for k in range(1, max_length.bit_length())]
    counts = np.stack([sizes // max_length, *((sizes & step) > 0 for step in steps)], axis=1).astype(np.int64)
    lengths = np.tile(np.array([max_length, *steps], dtype=np.int64), len(sizes))
    owners = np.repeat(np.arange(len(sizes)), len(steps) + 1)
    return np.repeat(owners, counts.ravel()), np.repeat(lengths, counts.ravel())


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, max_length: int = MAX_LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, tokens, sequence_id, offset.

    A document's tokens are those of its whole text, without special tokens
    around it, and end_id. start counts its tokens before the piece; tokens
    holds the ids as little-endian unsigned 32-bit integers, the layout that
    training loaders map into memory. Each piece fills its own sequence, so
    offset is 0. Null and empty texts give one piece of one token. Repeated
    rows are packed each on their own. max_length is a power of two.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for rows in row_blocks(batch, "text", 4 << 20):
                ids, sizes = encoder.encode_texts(*text_buffers(rows.column("text")))
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                owners, lengths = piece_lengths(sizes, max_length)
                ends = np.cumsum(lengths)
                starts = ends - lengths - (np.cumsum(sizes) - sizes)[owners]
                cuts = np.concatenate([[0], ends * 4]).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(owners)), pa.array(starts), pa.array(lengths), pa.array(sizes[owners]), tokens],
                    ["id", "start", "length", "doc_tokens", "tokens"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return (
        docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
        .mapInArrow(pack, f"id {kind}, start bigint, length bigint, doc_tokens bigint, tokens binary")
        .withColumnRenamed("id", id_column)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("bigint"))
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, for loaders that batch equal lengths."""
    pieces.write.partitionBy("length").parquet(path)
