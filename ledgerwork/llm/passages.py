"""Passages that repeat across documents, found by MinHash over paragraphs.

Repeated passages often stand in the middle of other text, so paragraphs end
at line ends and also at places that the words themselves decide: where a
word's hash is the smallest among its neighbours. Two copies of a passage are
cut alike inside, whatever surrounds them.

Paragraphs with equal word shingles share a key. Those long enough to be similar
without being equal are also banded by MinHashes; all that share a band are
compared by exact Jaccard similarity, in blocks of bounded size, and linked ones
form components. The first document keeps a component's text. Elsewhere, repeated
paragraphs that follow each other as in the first document make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwork.llm.components import connected_components
from ledgerwork.llm.near_duplicates import BLOCK, _forest
from ledgerwork.llm.shingles import linked, shingle_runs
from ledgerwork.llm.words import Words, combine, mix, row_blocks, split_words, text_buffers
from ledgerwork.session import fresh_location

# A cut needs the smallest hash among this many words on each side: paragraphs
# within a line have 5 words on average. Of 20,000 random passages of 51 words all
# held 20 words between cuts that don't depend on what surrounds the passage.
REACH = 2
# Two paragraphs with a similarity of 0.8 share none of 5 bands of 2 MinHashes
# with a chance of 0.006.
BANDS = 5
BAND_SIZE = 2
# Copies may have this many words more or fewer between two repeated paragraphs.
SHIFT = 5
# Bits of the filter that leaves out most paragraphs that stand in one text only.
FILTER_BITS = 27
PIECE_BITS = 16
NO_ID = 2**63 - 1


def paragraph_starts(words: Words, data: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a paragraph."""
    h = words.hashes
    cut = np.ones(len(h), dtype=bool)
    for step in range(1, REACH + 1):
        cut[step:] &= h[step:] < h[:-step]
        cut[:-step] &= h[:-step] <= h[step:]
    # Near the ends of a text the neighbours may belong to another text.
    place = np.arange(len(h)) - np.repeat(words.first[:-1], np.diff(words.first))
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(h))
    cut &= (place >= REACH) & (left > REACH)
    lines = np.concatenate([[0], np.cumsum((data == 10) | (data == 13))])
    cut[1:] |= lines[words.starts[1:]] > lines[words.ends[:-1]]
    cut[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.flatnonzero(cut)


def _paragraph_keys(words: Words, starts: np.ndarray, ends: np.ndarray, size: int, near_from: int, bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key of each paragraph's shingles, the numbers of the paragraphs with near_from shingles or more, and their bands."""
    n = len(words.hashes)
    runs = np.zeros(n, np.uint64)
    whole = shingle_runs(words.hashes, size)
    runs[: len(whole)] = whole
    lengths = ends - starts
    # A paragraph's shingles begin at its words, but for the last few.
    inside = np.repeat(ends, lengths) - np.arange(n) >= size
    for length in range(1, size):
        at = starts[lengths == length]
        code = words.hashes[at]
        for i in range(1, length):
            code = combine(code, words.hashes[at + i])
        runs[at], inside[at] = code, True
    # Shingles that repeat at once, as in a row of equal words, count once.
    place = np.arange(n) - np.repeat(starts, lengths)
    once = inside.copy()
    for back in (1, 2):
        once[back:] &= (runs[back:] != runs[:-back]) | (place[back:] < back)
    keys = mix(np.add.reduceat(np.where(once, mix(runs), np.uint64(0)), starts))
    long = np.flatnonzero(lengths - size + 1 >= near_from)
    chosen = np.zeros(len(starts), dtype=bool)
    chosen[long] = True
    some = runs[inside & np.repeat(chosen, lengths)]
    first = np.concatenate([[0], np.cumsum(lengths[long] - size + 1)])[:-1]
    found = np.zeros((len(long), bands), np.uint64)
    for band in range(bands if len(long) else 0):
        code = np.full(len(long), mix(np.array([band + 1], np.uint64))[0])
        for i in range(BAND_SIZE):
            code = combine(code, np.minimum.reduceat(mix(some + np.uint64(band * BAND_SIZE + i + 1)), first))
        found[:, band] = code
    return keys, long, found


def _similar(kinds: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between the kinds (key, bands, codes) of paragraphs that are similar enough."""
    banded = kinds.select("key", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    where = fresh_location(kinds.sparkSession, "bands")
    banded.join(sizes, "band").write.parquet(where)
    banded = kinds.sparkSession.read.parquet(where)
    # Small buckets are compared several at a time; large ones block by block.
    groups = banded.count() // 128 + 1
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = (
        banded.withColumn("blocks", blocks).withColumn("bucket", F.when(F.col("blocks") == 1, F.pmod("band", F.lit(groups))).otherwise(F.col("band")))
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "bucket", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")).distinct()
        .join(kinds.select("key", "codes"), "key")
    )

    def link(group: pa.Table) -> pa.Table:
        keys, blocks = np.asarray(group["key"]), np.asarray(group["block"])
        sets = [np.unique(shingle_runs(np.frombuffer(x, "<u4").astype(np.uint64), shingle_words)) for x in group["codes"].to_pylist()]
        left = np.flatnonzero(blocks == np.asarray(group["one"]))
        right = np.flatnonzero(blocks == np.asarray(group["two"]))
        links = np.zeros((len(keys), len(keys)), dtype=bool)
        if len(left) and len(right):
            links[np.ix_(left, right)] = linked([sets[i] for i in left], [sets[i] for i in right], percent)
        a, b = _forest(keys, links)
        return pa.table({"a": a, "b": b})

    return placed.groupBy("bucket", "one", "two").applyInArrow(link, "a bigint, b bigint")


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the bits of all keys, and by chance those of some others."""

    def pack(piece: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PIECE_BITS, np.uint8)
        bits[np.asarray(piece["key"]) & ((1 << PIECE_BITS) - 1)] = 1
        return pa.table({"piece": piece["piece"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    low = keys.select(F.col("key").bitwiseAND((1 << FILTER_BITS) - 1).alias("key")).distinct()
    pieces = low.withColumn("piece", F.shiftright("key", PIECE_BITS)).groupBy("piece").applyInArrow(pack, "piece bigint, bits binary")
    out = np.zeros((1 << (FILTER_BITS - PIECE_BITS), 1 << (PIECE_BITS - 3)), np.uint8)
    for row in pieces.collect():
        out[row.piece] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def repeated_passages(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = BANDS, least_words: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages to remove: id, start, end (bytes of the UTF-8 text), n_words, first_id.

    Paragraphs repeat if 100 * intersection >= percent * union of their sets of
    shingles. A passage is a run of least_words words at least whose paragraphs
    an earlier document (by id) has too, first_id. Up to least_words words between
    two of them may differ, if the earlier document has about as many there.
    A pair of paragraphs with a similarity of s is compared with a chance of
    1 - (1 - s ** 2) ** bands, an equal pair is always found. Parts of a passage that
    different documents had first count if they have least_words / 2 words each, as
    shorter phrases repeat by chance. Repeats within one document stay. Null and
    empty texts have no passages. Ids are whole numbers; rows with equal ids count as
    one document, and so do those without an id, which comes after all others.
    """
    spark = docs.sparkSession
    # Documents without an id are one that comes after all others.
    texts = docs.select(F.coalesce(F.col(f"`{id_column}`").cast("bigint"), F.lit(NO_ID)).alias("id"), F.col(f"`{text_column}`").alias("text")).where("text IS NOT NULL")
    # Smaller sets are similar only if they are equal.
    near_from = min(4, -(-percent // max(100 - percent, 1))) or 1

    def cut(rows: pa.RecordBatch) -> tuple | None:
        data, offsets = text_buffers(rows.column("text"))
        words = split_words(data, offsets)
        if not len(words.hashes):
            return None
        starts = paragraph_starts(words, data)
        ends = np.append(starts[1:], len(words.hashes))
        return words, offsets, starts, ends, words.owners()[starts], *_paragraph_keys(words, starts, ends, shingle_words, near_from, bands)

    def all_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text", 4 << 20):
                if found := cut(rows):
                    *_, owners, keys, long, banded = found
                    every, of = np.concatenate([keys, banded.ravel()]), np.concatenate([owners, np.repeat(owners[long], bands)])
                    by = np.lexsort((every, of))
                    every, of = every[by], of[by]
                    new = np.append(True, (every[1:] != every[:-1]) | (of[1:] != of[:-1]))
                    yield pa.RecordBatch.from_arrays([pa.array(every[new].view(np.int64))], ["key"])

    shared = texts.mapInArrow(all_keys, "key bigint").groupBy("key").count().where("count > 1").select("key")
    likely = spark.sparkContext.broadcast(_key_filter(shared))

    def paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeats(keys: np.ndarray) -> np.ndarray:
            low = (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            return (likely.value[low >> 3] >> (7 - (low & 7)).astype(np.uint8)) & 1 == 1

        for batch in batches:
            for rows in row_blocks(batch, "text", 4 << 20):
                if not (found := cut(rows)):
                    continue
                words, offsets, starts, ends, owners, keys, long, banded = found
                with_band = repeats(banded)
                near = np.zeros(len(starts), np.int64)
                near[long] = with_band.sum(axis=1)
                kept = np.flatnonzero(repeats(keys) | (near > 0))
                codes = (words.hashes >> np.uint64(32)).astype("<u4")
                sizes = np.where(near > 0, ends - starts, 0)
                held = codes[np.repeat(near > 0, ends - starts)]
                cuts = lambda x: pa.py_buffer(np.append(0, np.cumsum(x[kept])).astype(np.int32))
                first = offsets[owners]
                numbers = (starts - words.first[owners], words.starts[starts] - first, words.ends[ends - 1] - first, ends - starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[kept].view(np.int64)), rows.column("id").take(pa.array(owners[kept])), *(pa.array(x[kept].astype(np.int32)) for x in numbers),
                        pa.ListArray.from_arrays(pa.Array.from_buffers(pa.int32(), len(kept) + 1, [None, cuts(near)]), pa.array(banded[with_band].view(np.int64))),
                        pa.Array.from_buffers(pa.binary(), len(kept), [None, cuts(sizes * 4), pa.py_buffer(held)]),
                    ],
                    ["key", "id", "place", "start", "end", "n", "bands", "codes"],
                )

    where = fresh_location(spark, "paragraphs")
    texts.mapInArrow(paragraphs, "key bigint, id bigint, place int, start int, end int, n int, bands array<bigint>, codes binary").write.option("compression", "zstd").parquet(where)
    found = spark.read.parquet(where)
    where_kinds = fresh_location(spark, "kinds")
    found.where("size(bands) > 0").groupBy("key").agg(F.first("bands").alias("bands"), F.first("codes").alias("codes")).write.option("compression", "zstd").parquet(where_kinds)
    groups = connected_components(_similar(spark.read.parquet(where_kinds), shingle_words, percent)).select(F.col("node").alias("key"), "component")

    placed = found.select("key", "id", "place", "start", "end", "n").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key")).drop("key")
    firsts = placed.groupBy("component").agg(F.min(F.struct("id", "place")).alias("first"))
    repeats = placed.join(firsts, "component").where("id != first.id").select("id", "place", "start", "end", "n", F.col("first.id").alias("first_id"), (F.col("place") - F.col("first.place")).alias("shift"))
    # Paragraphs that follow each other as in their first document are one piece.
    along = Window.partitionBy("id", "first_id").orderBy("place")
    follows = (F.col("place") - F.lag(F.col("place") + F.col("n")).over(along) <= least_words) & (F.abs(F.col("shift") - F.lag("shift").over(along)) <= SHIFT)
    pieces = repeats.repartition("id").withColumn("new", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("piece", F.sum("new").over(along)).groupBy("id", "first_id", "piece")
    pieces = pieces.agg(F.min("place").alias("place"), F.max(F.col("place") + F.col("n")).alias("stop"), F.min("start").alias("start"), F.max("end").alias("end"))
    # Pieces of different first documents that touch are one passage; single short phrases repeat by chance.
    in_text = Window.partitionBy("id").orderBy("place", "stop", "first_id")
    apart = F.coalesce(F.col("place") > F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True)).cast("int")
    runs = pieces.where(2 * (F.col("stop") - F.col("place")) >= least_words).withColumn("new", apart).withColumn("run", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0))).groupBy("id", "run")
    passages = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("stop") - F.min("place")).cast("bigint").alias("n_words"), F.min("first_id").alias("first_id"))
    return passages.where(F.col("n_words") >= least_words).select(F.nullif("id", F.lit(NO_ID)).alias(id_column), "start", "end", "n_words", "first_id")


def remove_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """docs without the passages that repeated_passages() found.

    The other rows and columns stay as they are, and so do texts without an id.
    """
    spans = passages.groupBy(F.col(id_column).alias("cut_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    spans = spans.select("cut_id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    names, text, key = plain.columns, docs.columns.index(text_column), docs.columns.index(id_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for i, (starts, ends) in enumerate(zip(batch.column("starts").to_pylist(), batch.column("ends").to_pylist())):
                if starts and texts[i] is not None:
                    raw = texts[i].encode()
                    texts[i] = b"".join(raw[a:b] for a, b in zip([0, *ends], [*starts, len(raw)])).decode()
            columns = batch.columns[: len(names)]
            columns[text] = pa.array(texts, columns[text].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    joined = plain.join(spans.hint("merge"), F.col(f"c{key}") == F.col("cut_id"), "left").drop("cut_id")
    return joined.mapInArrow(cut, StructType(plain.schema.fields)).toDF(*docs.columns)
