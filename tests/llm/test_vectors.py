"""Vector searches against brute force, on small rows built here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerwork.llm import neighbours
from ledgerwork.llm.neighbours import hilbert_keys, nearest_neighbours
from ledgerwork.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<double>, id string, score int"
ODD = [None, [], [0.0, 0.0, 0.0], [1.0, None, 2.0], [float("nan"), 0.0, 1.0], [float("inf"), 1.0, 1.0], [2.0, 2.0]]


def vectors(spark, matrix):
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(matrix)] + [(10_000 + i, v, None, None) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_hilbert_keys_visit_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    matrix = np.round(rng.standard_normal((400, 3)), 1)
    matrix[50:90] = matrix[50]  # ties
    ids = np.array([*range(400), 10_002, 10_006])
    whole = np.floor(64 * np.vstack([matrix, [0, 0, 0], [2, 2, 0]]))
    got = {}
    for r in top_scores(vectors(spark, matrix), F.col("id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    want = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
        want[ids[i]] = [(n + 1, ids[j], scores[j]) for n, j in enumerate(order)]
    assert got == want
    few = top_scores(vectors(spark, matrix[:3]), F.col("id") == 0, k=20)
    assert few.count() == 4  # all others that are usable


def test_neighbours_reach_the_recall_they_promise(spark):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((40, 16))[rng.integers(0, 40, 12_000)] + 0.5 * rng.standard_normal((12_000, 16))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    frame = spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<double>")
    hits = total = 0
    found = {}
    for r in nearest_neighbours(frame, F.col("id") % 200 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for i in range(0, 12_000, 200):
        distance = np.sqrt(((matrix - matrix[i]) ** 2).sum(axis=1))
        distance[i] = np.inf
        assert len(found[i]) == 10 and all(abs(distance[v] - s) < 1e-12 for v, s in found[i])
        hits += len({v for v, _ in found[i]} & set(np.argsort(distance)[:10].tolist()))
        total += 10
    assert hits / total >= 0.9


def test_neighbours_of_small_and_empty_tables(spark):
    matrix = np.array([[1.0, 0, 0], [1.0, 0, 0], [0, 1.0, 0]])
    got = nearest_neighbours(vectors(spark, matrix), F.col("id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 6)) for r in got] == [(1, 0.0), (2, 1.414214), (10_006, 2.236068)]
    assert nearest_neighbours(vectors(spark, matrix).limit(0), F.col("id") == 0).count() == 0
    assert top_scores(vectors(spark, matrix).limit(0), F.col("id") == 0).count() == 0


def test_repeated_rows_count_once(spark):
    frame = vectors(spark, np.random.default_rng(3).standard_normal((60, 3)))
    for search, k in ((top_scores, 20), (nearest_neighbours, 10)):
        once, twice = (sorted(map(tuple, search(t, F.col("id") % 20 == 0, k=k).collect())) for t in (frame, frame.unionAll(frame)))
        assert once == twice and len([r for r in once if r[0] == 0]) == k


def test_many_equal_vectors_give_few_candidates(spark, monkeypatch):
    matrix = np.random.default_rng(4).standard_normal((900, 3))
    matrix[300:600] = matrix[300]
    compared = []

    def watch(rows, queries, compare, schema, n_rows, n_queries, within):
        compared.append((rows.groupBy("curve", "vec").count().agg(F.max("count")).first()[0], n_rows - rows.groupBy(*within).count().agg(F.max("count")).first()[0]))
        return compare_blocks(rows, queries, compare, schema, n_rows, n_queries, within)

    compare_blocks = neighbours.compare_blocks
    monkeypatch.setattr(neighbours, "compare_blocks", watch)
    got = nearest_neighbours(vectors(spark, matrix), F.col("id").isin(300, 305, 599), k=5).orderBy("query_id", "rank").collect()
    assert compared == [(6, 0)]
    assert [r.vec_id for r in got] == [301, 302, 303, 304, 305, 300, 301, 302, 303, 304, 300, 301, 302, 303, 304]


def test_top_scores_beyond_the_precision_of_doubles(spark):
    matrix = np.random.default_rng(5).integers(-(10**7), 10**7, (300, 3)).astype(float)
    matrix[1:40] = matrix[0] + np.arange(39)[:, None]  # close scores
    whole = (64 * matrix).astype(np.int64)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    got = [(r.query_id, r.vec_id, r.score) for r in top_scores(rows, F.col("id") < 3, k=9).orderBy("query_id", "rank").collect()]
    scores = {q: sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:9] for q in range(3)}
    assert got == [(q, i, -s) for q in range(3) for s, i in scores[q]] and got[0][2] > 2**53
