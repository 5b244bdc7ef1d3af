"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of 128 words. Every passage is encoded; a
gated attention network, learned from labels of whole documents, weighs the
passages, and the weighted mean of their encodings gives the document's score.
So a document is judged by its telling passages, wherever in it they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerwork.llm.words import row_blocks, split_words, text_buffers

PASSAGE_WORDS = 128
WORD_BUCKETS = 64

# Kinds of bytes: lower case, upper case, digits, line ends, other white space,
# lead and continuation bytes of wider characters, and each punctuation mark.
_KINDS = np.full(256, 5, dtype=np.int64)
_KINDS[97:123] = 0
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[10, 13]] = 3
_KINDS[[9, 32]] = 4
_KINDS[128:192] = 6
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KINDS[_MARKS] = np.arange(7, 7 + len(_MARKS))
_N_KINDS = 7 + len(_MARKS)
N_FEATURES = _N_KINDS + WORD_BUCKETS + 5


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and per text the number of passages before it.

    A text without words has one passage with all features 0.
    """
    words = split_words(data, offsets)
    counts = np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(np.maximum(-(-counts // PASSAGE_WORDS), 1))])
    n = int(first[-1])
    owners = words.owners()
    passage = first[owners] + (np.arange(len(owners)) - words.first[owners]) // PASSAGE_WORDS
    out = np.zeros((n, N_FEATURES), dtype=np.float32)
    if not len(passage):
        return out, first
    size = np.maximum(np.bincount(passage, minlength=n), 1)
    begins = words.starts[np.flatnonzero(np.diff(passage, prepend=-1))]
    held = np.unique(passage)
    of_byte = np.repeat(held, np.diff(np.append(begins, len(data))))
    shares = np.bincount(of_byte * _N_KINDS + _KINDS[data[begins[0] :]], minlength=n * _N_KINDS).reshape(n, _N_KINDS)
    out[:, :_N_KINDS] = np.sqrt(shares / np.maximum(shares.sum(axis=1, keepdims=True), 1))
    buckets = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    mix = np.bincount(passage * WORD_BUCKETS + buckets, minlength=n * WORD_BUCKETS).reshape(n, WORD_BUCKETS)
    out[:, _N_KINDS : _N_KINDS + WORD_BUCKETS] = np.sqrt(mix / size[:, None])
    for lag in range(1, 5):  # words that repeat after one to four words
        same = (words.hashes[lag:] == words.hashes[:-lag]) & (passage[lag:] == passage[:-lag])
        out[:, N_FEATURES - 1 - lag] = np.bincount(passage[lag:], same, minlength=n) / size
    out[:, -1] = np.bincount(passage, np.minimum(words.ends - words.starts, 50), minlength=n) / size / 10
    return out, first


@dataclass
class AttentionModel:
    """Encoder (w, b), attention gates (v, u, a) and classifier (c, d)."""

    w: np.ndarray
    b: np.ndarray
    v: np.ndarray
    u: np.ndarray
    a: np.ndarray
    c: np.ndarray
    d: np.ndarray

    def attend(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encodings, gates, attention weights, bag vectors and scores."""
        starts, sizes = first[:-1], np.diff(first)
        h = np.tanh(x @ self.w + self.b)
        t, s = np.tanh(h @ self.v), 1 / (1 + np.exp(-(h @ self.u)))
        e = (t * s) @ self.a
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        weight = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(weight[:, None] * h, starts)
        return h, t, s, weight, z, 1 / (1 + np.exp(-(z @ self.c + self.d[0])))

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.attend(x, first)[-1]


def constant_model(share: float) -> AttentionModel:
    """Gives every document the same score; for labels of one kind or none."""
    zero = np.zeros
    share = min(max(share, 0.01), 0.99)
    return AttentionModel(zero((N_FEATURES, 1)), zero(1), zero((1, 1)), zero((1, 1)), zero(1), zero(1), np.array([np.log(share / (1 - share))]))


def learn(x: np.ndarray, first: np.ndarray, labels: np.ndarray, hidden: int = 24, steps: int = 300, seed: int = 0) -> AttentionModel:
    """Fit the network to labelled bags with Adam; both labels weigh the same."""
    if len(labels) == 0 or labels.min() == labels.max():
        return constant_model(labels.mean() if len(labels) else 0.5)
    rng = np.random.default_rng(seed)
    start = lambda *shape: rng.standard_normal(shape) / np.sqrt(shape[0])
    model = AttentionModel(start(x.shape[1], hidden), np.zeros(hidden), start(hidden, 16), start(hidden, 16), start(16), start(hidden), np.zeros(1))
    names = list(vars(model))
    moments = {n: (np.zeros_like(getattr(model, n)), np.zeros_like(getattr(model, n))) for n in names}
    of_bag = np.repeat(np.arange(len(labels)), np.diff(first))
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    for step in range(1, steps + 1):
        h, t, s, weight, z, p = model.attend(x, first)
        do = (p - labels) * balance
        dz = do[:, None] * model.c
        toward = (h * dz[of_bag]).sum(axis=1)
        de = weight * (toward - np.add.reduceat(weight * toward, first[:-1])[of_bag])
        dg = de[:, None] * model.a
        dt, ds = dg * s * (1 - t * t), dg * t * s * (1 - s)
        dh = (weight[:, None] * dz[of_bag] + dt @ model.v.T + ds @ model.u.T) * (1 - h * h)
        slopes = {"w": x.T @ dh, "b": dh.sum(axis=0), "v": h.T @ dt, "u": h.T @ ds, "a": (t * s).T @ de, "c": z.T @ do, "d": np.array([do.sum()])}
        for n in names:
            value, (mean, square) = getattr(model, n), moments[n]
            g = slopes[n] + 1e-4 * value
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            value -= 0.02 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> AttentionModel:
    """Learn from labels (id_column and label_column, 0 or 1) of whole documents.

    The network is fitted on at most per_label documents of each label, chosen
    by a hash of the id. Only the features of their passages reach Spark's driver,
    some 3 bytes a word.
    Rows without a label or a text are left out. With labels of one kind the
    model gives their share; with none, 0.5.
    """
    known = labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("int").alias("label")).where("id IS NOT NULL")
    some = [known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_label) for value in (0, 1)]
    chosen = F.broadcast(some[0].unionAll(some[1]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                x, first = passage_features(*text_buffers(rows.column("text")))
                bags = [x[a:b] for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("label"), pa.array([x.tobytes() for x in bags], pa.binary())], ["id", "label", "bag"])

    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).where("text IS NOT NULL")
    kind = docs.schema[id_column].dataType.simpleString()
    rows = texts.join(chosen, "id").select("id", "label", "text").mapInArrow(encode, f"id {kind}, label int, bag binary").collect()
    rows.sort(key=lambda r: (str(r.id), r.label, bytes(r.bag)))  # the same sums in every run
    bags = [np.frombuffer(r.bag, np.float32).reshape(-1, N_FEATURES) for r in rows]
    x = np.concatenate(bags) if bags else np.zeros((0, N_FEATURES))
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])]).astype(np.int64)
    return learn(x, first, np.array([r.label for r in rows], dtype=np.float64))


def score_quality(docs: DataFrame, model: AttentionModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns of docs and a last one, quality_score from 0 to 1; higher: label 1 is likelier.

    Every passage of every text counts. Null and empty texts get the score of a
    text without words. Repeated rows are scored each. docs has no column
    named quality_score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index(text_column)
    # Positions stand for names, which may clash or need quoting.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    names = [*plain.columns, "quality_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, f"c{text}"):
                scores = shared.value.score(*passage_features(*text_buffers(rows.column(text))))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], names)

    schema = StructType([*plain.schema.fields, StructField("quality_score", DoubleType())])
    return plain.mapInArrow(score, schema).toDF(*docs.columns, "quality_score")
