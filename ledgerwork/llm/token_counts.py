"""Token counts of whole texts without shuffling a single word.

The tokenizer's own vocabulary is a list of the most frequent words, and its
size is fixed. Their token counts go to every task as one compact hash table
(about 2 MB). Words that it misses are encoded once per worker and then read
from its cache. Both give exactly the counts of the tokenizers library.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwork.llm.encoding import UnitEncoder, read_tokenizer, split_units, vocabulary, worker_encoder
from ledgerwork.llm.hashtable import HashTable
from ledgerwork.llm.words import row_blocks, span_hashes, text_buffers


def frequent_lengths(tokenizer_json: str) -> HashTable:
    """Token counts of the vocabulary's entries that are single units of text."""
    words = []
    for word in vocabulary(tokenizer_json)[0]:
        with contextlib.suppress(UnicodeDecodeError):  # an entry may end inside a character
            words.append(word.decode())
    data, offsets = text_buffers(pa.array(words))
    starts, ends, first = split_units(data, offsets)
    hashes = span_hashes(data, starts, ends, fold_case=False)[first[:-1]]
    encoder = UnitEncoder(tokenizer_json)
    single = np.flatnonzero(np.diff(first) == 1)
    at = first[:-1][single]
    lengths = encoder.count_each(hashes[single], data, starts[at], ends[at])
    table = HashTable(len(single))
    table.insert(hashes[single], lengths)
    return table


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text: id, n_bytes, n_tokens, over_limit.

    tokenizer_path is a tokenizers JSON file that the driver can read. One row
    comes out for every row that goes in, repeated rows included. Null and
    empty texts have 0 tokens; over_limit says whether n_tokens > limit. Other
    columns are ignored, whatever their names.
    """
    source = read_tokenizer(tokenizer_path)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((source, frequent_lengths(source)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_json, frequent = shared.value
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                data, offsets = text_buffers(rows.column("text"))
                starts, ends, first = split_units(data, offsets)
                hashes = span_hashes(data, starts, ends, fold_case=False)
                lengths = frequent.lookup(hashes)
                rare = np.flatnonzero(lengths < 0)
                if len(rare):
                    lengths[rare] = worker_encoder(tokenizer_json).count_each(hashes[rare], data, starts[rare], ends[rare])
                before = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                tokens = np.diff(before[first])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > limit)],
                    ["id", "n_bytes", "n_tokens", "over_limit"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return (
        docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
        .mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
        .withColumnRenamed("id", id_column)
    )
