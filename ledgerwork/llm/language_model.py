"""Scoring texts with a Katz backoff model of word pairs.

Counts are discounted by Good-Turing. The probability that this takes from the
pairs seen after a word goes to the words not seen after it, in proportion to
their own probability, so that the probabilities after each word add up to 1.
All unseen words are one event, with the mass that discounting frees.

The corpus is worked through in chunks. Each chunk learns the global counts of
its own words and pairs from tables that are partitioned by their hash (see
exchange), so no task ever holds the model. A word pair's probability is
evaluated recursively: its own count, else the backoff weight of its first word
times the probability of its second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwork.llm.exchange import each_row, gather_sums, global_sums, pack, single_rows, unpack
from ledgerwork.llm.words import combine, row_blocks, split_words, text_buffers
from ledgerwork.session import fresh_location

# Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0x2545F4914F6CDD1D)
RELIABLE = 5
CHUNK_BYTES = 8 << 20


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """What Good-Turing takes from a count of 1, 2, ... RELIABLE, from the numbers of
    n-grams with a count of 1, 2, ... RELIABLE + 1.

    Where they are too irregular for it, every count gives up the same amount.
    Larger counts give up as much as RELIABLE does, so every seen word leaves room
    for unseen successors.
    """
    n = of_counts.astype(float)
    r = np.arange(1, RELIABLE + 1)
    if (n > 0).all():
        common = (RELIABLE + 1) * n[RELIABLE] / n[0]
        ratio = ((r + 1) * n[1:] / n[:-1] / r - common) / (1 - common) if common < 1 else np.zeros(RELIABLE)
        if ((ratio > 0) & (ratio < 1)).all():
            return r * (1 - ratio)
    return np.full(RELIABLE, n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5)


def _taken(counts: np.ndarray, by_count: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, by_count[np.clip(counts.astype(np.int64), 1, RELIABLE) - 1], 0.0)


def _pairs(sequence: np.ndarray, first: np.ndarray, n_words: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (previous, word) codes of all texts, and each token's place among them."""
    previous = np.empty_like(sequence)
    previous[1:] = sequence[:-1]
    previous[first[:-1]] = end
    return np.unique(previous.astype(np.int64) * n_words + sequence, return_inverse=True)


def _read_chunk(row: dict) -> tuple[np.ndarray, ...]:
    words = np.frombuffer(row["words"], np.uint64)
    first = unpack(row["first"], "i8")
    return words, first, unpack(row["learn"], "u1"), unpack(row["sequence"], "i4"), int(np.searchsorted(words, END))


def _cut_chunk(rows: pa.RecordBatch, number: int) -> pa.RecordBatch:
    """One row for a chunk of texts: its words, their counts and the place of each token."""
    found = split_words(*text_buffers(rows.column("text")))
    first = found.first + np.arange(len(found.first))
    hashes = np.insert(found.hashes, found.first[1:], END)
    del found
    words, places = np.unique(hashes, return_inverse=True)
    sequence = places.astype("i4")
    del hashes, places
    learned = np.asarray(rows.column("learn").cast(pa.uint8()))
    ids = rows.column("id")
    used = np.repeat(learned, np.diff(first)).astype(bool)
    counts = np.stack([np.bincount(sequence[x], minlength=len(words)) for x in (used, ~used)], axis=1)
    codes, _ = _pairs(sequence, first, len(words), int(np.searchsorted(words, END)))
    return pa.RecordBatch.from_pydict(
        {
            "chunk": [number], "ids": [pack(np.stack([np.asarray(ids.fill_null(0)), np.asarray(ids.is_null()).astype("i8")], axis=1))], "learn": [pack(learned)], "first": [pack(first)], "sequence": [pack(sequence)],
            "words": [words.tobytes()], "counts": [pack(counts.astype("u4"))], "n_words": [len(words)], "n_pairs": [len(codes)],
        }
    )


def score_texts(docs: DataFrame, learn: Column, chunk_bytes: int = CHUNK_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, under a model of those that the condition learn marks.

    Gives id, learned, n_tokens, n_known, train_tokens, base_score and score for every
    row. Tokens are the words (runs of characters other than white space, A-Z read
    as a-z) and one end. n_known counts the tokens that learned texts have.
    base_score is that of single words with one added to every count; score that
    of the backoff model. Null and empty texts have only the end. Without any
    text to learn from, all scores are 0. Ids are whole numbers or null; repeated
    rows are scored, and learned, each.
    """
    spark = docs.sparkSession

    def store(df: DataFrame, name: str) -> DataFrame:
        where = fresh_location(spark, name)
        df.write.option("compression", "uncompressed").parquet(where)
        return spark.read.parquet(where)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in row_blocks(batch, "text", chunk_bytes):
                yield _cut_chunk(rows, number)
                number += 1

    texts = docs.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(f"`{text_column}`").alias("text"))
    chunks = store(texts.mapInArrow(cut, "chunk bigint, ids binary, learn binary, first binary, sequence binary, words binary, counts binary, n_words bigint, n_pairs bigint"), "chunks")
    n_words, n_pairs = (x or 0 for x in chunks.agg(F.sum("n_words"), F.sum("n_pairs")).first())

    def ask_for_words(row: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(row["words"], np.uint64), unpack(row["counts"], "u4", 2)

    def ask_for_pairs(row: dict) -> tuple[np.ndarray, np.ndarray]:
        words, first, learned, sequence, end = _read_chunk(row)
        codes, back = _pairs(sequence, first, len(words), end)
        counts = np.bincount(back, np.repeat(learned, np.diff(first)), minlength=len(codes))
        return combine(words[codes // len(words)], words[codes % len(words)]), counts.astype("u4").reshape(-1, 1)

    def ask_for_weights(row: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(row["keys"], np.uint64), unpack(row["numbers"], "f8", 2)

    def count_counts(columns: int):
        def run(row: dict) -> pa.RecordBatch:
            found = np.zeros((len(row["answers"]), RELIABLE + 3), np.int64)
            for at, answer in enumerate(row["answers"]):
                sums = unpack(answer["sums"], "u4", columns)[:, 0]
                own = sums[np.unpackbits(unpack(answer["owned"], "u1"), count=len(sums)).astype(bool)]
                found[at] = [own.sum(dtype=np.int64), len(own), *((own == r).sum() for r in range(1, RELIABLE + 2))]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found.T], ["total", "kinds", *(f"n{r}" for r in range(1, RELIABLE + 2))])

        return each_row(run)

    def totals(answers: DataFrame, columns: int) -> list[int]:
        names = ["total", "kinds", *(f"n{r}" for r in range(1, RELIABLE + 2))]
        with single_rows(spark):
            return [x or 0 for x in answers.mapInArrow(count_counts(columns), ", ".join(f"{n} bigint" for n in names)).agg(*map(F.sum, names)).first()]

    word_sums, word_parts = global_sums(chunks.select("chunk", "words", "counts"), ask_for_words, n_words, "u4", 2)
    pair_sums, pair_parts = global_sums(chunks.select("chunk", "learn", "first", "sequence", "words"), ask_for_pairs, n_pairs, "u4", 1)
    n_tokens, n_kinds, *words_with = totals(word_sums, 2)
    _, _, *pairs_with = totals(pair_sums, 1)
    word_discount, pair_discount = discounts(np.array(words_with)), discounts(np.array(pairs_with))
    # The counts of all words, discounted, leave this much to unseen ones.
    reliable = n_kinds - sum(words_with[:RELIABLE])
    freed = float(np.dot(words_with[:RELIABLE], word_discount) + reliable * word_discount[-1])

    def evaluate(row: dict) -> pa.RecordBatch:
        words, first, learned, sequence, end = _read_chunk(row)
        sums, _ = gather_sums(row["word_answers"], words, word_parts, "u4", 2)
        seen = sums[:, 0].astype(float)
        single = np.where(seen > 0, seen - _taken(seen, word_discount), freed) / max(n_tokens, 1)
        codes, back = _pairs(sequence, first, len(words), end)
        before, after = codes // len(words), codes % len(words)
        pair_sum, owned = gather_sums(row["pair_answers"], combine(words[before], words[after]), pair_parts, "u4", 1)
        together = pair_sum[:, 0].astype(float)
        taken = _taken(together, pair_discount)
        with np.errstate(divide="ignore", invalid="ignore"):
            logs = np.log10(np.where(together > 0, (together - taken) / seen[before], single[after])) if n_tokens else np.zeros(len(codes))
        # Backoff weights matter only after words that stand in texts outside the learned ones.
        asked = np.flatnonzero((sums[:, 1] > 0) & (seen > 0))
        place = np.full(len(words), -1)
        place[asked] = np.arange(len(asked))
        mine = np.flatnonzero(owned & (place[before] >= 0))
        gives = np.stack([np.bincount(place[before[mine]], x[mine], minlength=len(asked)) for x in (taken, single[after])], axis=1)
        owners = np.repeat(np.arange(len(learned)), np.diff(first))
        backs_off = ((together == 0) & (seen[before] > 0))[back]
        base = np.log10((seen + 1) / (n_tokens + n_kinds + 1))
        add = lambda x: np.bincount(owners, x, minlength=len(learned))
        return pa.RecordBatch.from_pydict(
            {
                "chunk": [row["chunk"]], "ids": [row["ids"]], "learn": [row["learn"]], "keys": [words[asked].tobytes()], "numbers": [pack(gives)], "counts": [pack(seen[asked])],
                "results": [pack(np.stack([np.diff(first), add(seen[sequence] > 0), add(base[sequence]), add(logs[back])], axis=1).astype(float))],
                "backing": [pack(np.stack([owners[backs_off], place[before[back[backs_off]]]], axis=1).astype("i4"))], "n_keys": [len(asked)],
            }
        )

    ready = chunks.select("chunk", "ids", "learn", "first", "sequence", "words").join(word_sums.withColumnRenamed("answers", "word_answers"), "chunk").join(pair_sums.withColumnRenamed("answers", "pair_answers"), "chunk")
    with single_rows(spark):
        partial = store(ready.mapInArrow(each_row(evaluate), "chunk bigint, ids binary, learn binary, keys binary, numbers binary, counts binary, results binary, backing binary, n_keys bigint"), "scores")
    weight_sums, weight_parts = global_sums(partial.select("chunk", "keys", "numbers"), ask_for_weights, partial.agg(F.sum("n_keys")).first()[0] or 0, "f8", 2)

    def finish(row: dict) -> pa.RecordBatch:
        sums, _ = gather_sums(row["answers"], np.frombuffer(row["keys"], np.uint64), weight_parts, "f8", 2)
        with np.errstate(divide="ignore"):
            weights = np.log10(sums[:, 0] / unpack(row["counts"], "f8") / (1 - sums[:, 1]))
        ids = unpack(row["ids"], "i8", 2)
        results, backing = unpack(row["results"], "f8", 4), unpack(row["backing"], "i4", 2)
        score = results[:, 3] + np.bincount(backing[:, 0], weights[backing[:, 1]], minlength=len(results))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[:, 0], mask=ids[:, 1] == 1), pa.array(unpack(row["learn"], "u1") == 1), *(pa.array(results[:, i].astype(np.int64)) for i in (0, 1)), pa.array(np.full(len(results), n_tokens)), pa.array(results[:, 2]), pa.array(score)],
            ["id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    scored = partial.join(weight_sums, "chunk", "left").select("ids", "learn", "keys", "counts", "results", "backing", "answers")
    with single_rows(spark):
        return store(scored.mapInArrow(each_row(finish), "id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double").withColumnRenamed("id", id_column), "results")
