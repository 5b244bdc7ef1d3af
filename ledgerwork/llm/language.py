"""Language identification with bit-sliced Bloom filters of n-grams.

One table holds the Bloom filters of all languages: each slot is a bit mask
with a bit for each language. The AND of an n-gram's slots gives all languages
that contain it at once. A text's n-grams are looked up this way, each
language's bits are counted, corrected for its filter's false positives, and
the language that covers most of the text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.words import mix, row_blocks, text_buffers

# An n-gram belongs to a language that has it at least this often, which
# bounds a filter to 1 / LEAST_SHARE n-grams a language ...
LEAST_SHARE = 2e-5
# ... and at least half as often as the language that has it most.
RELATIVE_SHARE = 0.5
HASHES = 3
UNKNOWN = "und"

# Letters stay (A-Z as a-z, and all bytes of wider characters), the rest is a gap.
_LETTER = np.full(256, 32, dtype=np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def byte_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of texts (three bytes each, with one gap at most) and the text each belongs to."""
    if len(data) < 3:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    b = _LETTER[data]
    grams = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    gaps = (b == 32).astype(np.int8)
    keep = gaps[:-2] + gaps[1:-1] + gaps[2:] <= 1
    for back in (1, 2):  # those that would reach into the next text
        ends = offsets[1:-1] - back
        keep[ends[(ends >= 0) & (ends < len(keep))]] = False
    at = np.flatnonzero(keep)
    return grams[at], np.searchsorted(offsets, at, side="right") - 1


def _slots(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    h = mix(grams.astype(np.uint64) + np.uint64(0x5BF03635))
    for i in range(HASHES):
        yield ((h >> np.uint64(20 * i)) & np.uint64(size - 1)).astype(np.int64)


@dataclass
class LanguageFilter:
    """Filters of several languages; the most common language comes first."""

    languages: list[str]
    masks: np.ndarray  # uint64, a row for each 64 languages
    cover: np.ndarray  # per language, the share of its own n-grams that its filter holds

    @classmethod
    def build(cls, languages: list[str], cover: np.ndarray, grams: list[np.ndarray]) -> LanguageFilter:
        size = 1 << min(20, max(10, int(10 * max([1, *map(len, grams)])).bit_length()))
        masks = np.zeros((-(-len(languages) // 64), size), dtype=np.uint64)
        for i, held in enumerate(grams):
            for slots in _slots(held, size):
                masks[i // 64, slots] |= np.uint64(1 << i % 64)
        return cls(languages, masks, cover)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language the share of n-grams that the language covers."""
        grams, owners = byte_ngrams(data, offsets)
        n = len(offsets) - 1
        total = np.bincount(owners, minlength=n)
        out = np.zeros((n, len(self.languages)))
        for word, masks in enumerate(self.masks):
            held = np.full(len(grams), ~np.uint64(0))
            for slots in _slots(grams, masks.shape[0]):
                held &= masks[slots]
            for i in range(word * 64, min(word * 64 + 64, len(self.languages))):
                bit = np.uint64(1 << i % 64)
                false = np.count_nonzero(masks & bit) / len(masks)
                hits = np.bincount(owners, (held & bit) != 0, minlength=n)
                false = false**HASHES
                out[:, i] = np.maximum(hits - false * total, 0) / (1 - false + 1e-9) / np.maximum(total, 1) / max(self.cover[i], 1e-9)
        return out


def fit_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageFilter:
    """Learn which n-grams each language has, from all texts of docs with a language.

    Counts run over whole texts; only each language's frequent n-grams reach
    Spark's driver, 1 / LEAST_SHARE a language at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                lang = rows.column("lang").dictionary_encode()
                grams, owners = byte_ngrams(*text_buffers(rows.column("text")))
                codes, counts = np.unique(np.asarray(lang.indices)[owners].astype(np.int64) << 24 | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(codes >> 24)), pa.array((codes & 0xFFFFFF).astype(np.int32)), pa.array(counts)], ["lang", "gram", "n"])

    known = docs.select(F.col(f"`{text_column}`").alias("text"), F.col(f"`{lang_column}`").cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = known.mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # An n-gram has a row for each language at most.
    per_gram = counts.groupBy("gram").agg(F.collect_list(F.struct("lang", "n")).alias("by"))
    totals = {r.lang: r.total for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    if not languages:
        return LanguageFilter([], np.zeros((0, 1), np.uint64), np.zeros(0))
    of = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, float(n))])
    shares = per_gram.withColumn("by", F.transform("by", lambda x: F.struct(x["lang"].alias("lang"), (x["n"] / of[x["lang"]]).alias("share"))))
    kept = shares.select("gram", F.explode("by").alias("x"), F.array_max(F.transform("by", lambda x: x["share"])).alias("most")).where(
        (F.col("x.share") >= LEAST_SHARE) & (F.col("x.share") >= RELATIVE_SHARE * F.col("most"))
    )
    rows = kept.select("gram", "x.lang", "x.share").toPandas()
    own = [rows[rows.lang == lang] for lang in languages]
    return LanguageFilter.build(languages, np.array([x.share.sum() for x in own]), [x.gram.to_numpy().astype(np.uint32) for x in own])


def identify_languages(docs: DataFrame, model: LanguageFilter, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every whole text: id, lang_pred, score.

    score is the best language's part of what all languages cover, from 0 to 1.
    lang_pred is ``und`` with score 0 if the text is null or has no letter, or if
    no language was learned. A text whose letters no filter knows gets the most
    common language with score 0. Repeated rows are judged each; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for rows in row_blocks(batch, "text", 4 << 20):
                data, offsets = text_buffers(rows.column("text"))
                shares = m.shares(data, offsets) if m.languages else np.zeros((rows.num_rows, 1))
                best = shares.argmax(axis=1)
                score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-300)
                latin = np.concatenate([[0], np.cumsum((_LETTER[data] >= 97) & (_LETTER[data] < 123))])
                for i in np.flatnonzero(np.diff(latin[offsets]) == 0):
                    if not any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode())):
                        best[i], score[i] = len(m.languages), 0.0
                if not m.languages:
                    best[:], score[:] = 0, 0.0
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text").mapInArrow(identify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
