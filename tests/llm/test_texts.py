"""Operators on texts, against plain Python versions, on small rows built here.

All texts are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, cut_repeated_passages, drop_near_duplicates, run
from ledgerwork.llm.components import connected_components
from ledgerwork.llm.language import fit_languages, identify_languages
from ledgerwork.llm.language_model import discounts, score_texts
from ledgerwork.llm.mixing import mix_sources, poisson_steps
from ledgerwork.llm.near_duplicates import group_near_duplicates
from ledgerwork.llm.packing import pack_documents, write_buckets
from ledgerwork.llm.passages import _similar, remove_passages, repeated_passages
from ledgerwork.llm.quality import fit_quality, score_quality
from ledgerwork.llm.queries import tokenizer_file
from ledgerwork.llm.token_counts import count_tokens

ODD = [None, "", " \n\t", "a", "A a", "é  x　 y", "<|endoftext|>x <|endoftext|>", "!!!", "12 34", "long " * 30_000, "I'll  go\r\n", "\x00 \x1c中文"]
SCHEMA = "doc_id long, text string, id string, score string, component int"


def table(spark, texts, first=1):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(first + i, t, "x", None, i) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def words(text):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(n))


def test_token_counts_and_packed_ids_equal_the_library(spark):
    rng = random.Random(5)
    pieces = [" ", "  ", "\n", "a", "The", "é", " ", " ", "\x85", "<|endoftext|>", "'s", "12", "!!", "中"]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(300)]
    # White space beyond what the word pattern can take, before a word, a special string and the end.
    texts += ["a" + " " * 1_200_000 + "b", "\n" * 1_000_001 + "<|endoftext|>", "x  y" + "\u3000\t" * 600_000]
    library = Tokenizer.from_file(tokenizer_file())
    want = {i + 1: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    docs = table(spark, texts)
    counted = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, tokenizer_file()).collect()}
    assert counted == {i: (len((texts[i - 1] or "").encode()), len(ids), len(ids) > 512) for i, ids in want.items()}
    got, sequences = {}, set()
    for r in pack_documents(docs, tokenizer_file()).orderBy("doc_id", "start").collect():
        ids = got.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.offset == 0 and r.length <= 2048 and r.length & (r.length - 1) == 0
        ids += np.frombuffer(r.tokens, "<u4").tolist()
        sequences.add(r.sequence_id)
        assert r.doc_tokens == len(want[r.doc_id]) + 1
    assert got == {i: [*ids, 1] for i, ids in want.items()}
    assert count_tokens(table(spark, []), tokenizer_file()).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rng = random.Random(size)
    texts = list(ODD) + ["A a", "a", None]
    for _ in range(12):  # groups of copies with one to twenty words changed
        base = prose(rng, 80).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(80)] = prose(rng, 1)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) > 0:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(table(spark, texts), size).collect()}
    assert got == {i + 1: (len(s), component[i] + 1, component[i] == i) for i, s in enumerate(sets)}


def test_repeated_passages_go_from_all_but_the_first_document(spark):
    rng = random.Random(8)
    passage = prose(rng, 60)
    texts = [prose(rng, 70) for _ in range(20)]
    for i in (2, 5, 9):
        w = texts[i].split()
        texts[i] = " ".join([*w[: 7 * i], passage, *w[7 * i :]])
    docs = table(spark, [*texts, None, "", passage])
    found = repeated_passages(docs)
    assert {(r.doc_id, r.first_id) for r in found.select("doc_id", "first_id").collect()} == {(6, 3), (10, 3), (23, 3)}
    cut = {r.doc_id: r.text for r in remove_passages(docs, found).collect()}
    assert [i for i, t in cut.items() if t and passage in t] == [3] and cut[21] is None and cut[22] == ""
    assert all(cut[i + 1] == t for i, t in enumerate(texts) if i not in (5, 9))


def test_short_and_changed_passages_are_found(spark):
    rng = random.Random(9)
    texts, copies = [], []
    for i in range(150):  # passages of 51 words in two texts, every other one with a word changed in the middle
        passage = prose(rng, 51).split()
        copy = [*passage[:25], "changed" if i % 2 else passage[25], *passage[26:]]
        texts.append(" ".join([prose(rng, 30), *passage, prose(rng, 30)]))
        copies.append(" ".join([prose(rng, 40), *copy, prose(rng, 20)]))
    found = {r.doc_id: r for r in repeated_passages(table(spark, texts + copies)).collect()}
    assert set(found) == set(range(151, 301))
    assert all(r.first_id == i - 150 and 20 <= r.n_words <= 51 for i, r in found.items())


def test_similar_paragraphs_are_compared_with_each_other(spark):
    rng = random.Random(10)
    texts = []
    for _ in range(40):  # the second and third line are similar to each other, not to the first
        line = ["same"] * 3 + [f"w{rng.random()}" for _ in range(60)]
        texts += [" ".join([*line[:20], prose(rng, 40)]), " ".join(line), " ".join([*line[:-1], "other"])]
    kinds = [(i, [7], np.array([hash(w) % 2**32 for w in t.split()], "<u4").tobytes()) for i, t in enumerate(texts)]
    links = _similar(spark.createDataFrame(kinds, "key long, bands array<long>, codes binary"), 5, 80)
    assert {(r.a, r.b) for r in links.collect()} == {(i + 2, i + 1) for i in range(0, 120, 3)}


def test_components_of_a_hub_and_a_chain(spark):
    # Node 5000 is linked with 3000 others, which the smallest of them stands for; the chain has few links a node.
    links = [(5000, i) for i in range(10, 3010)] + [(i, i + 1) for i in range(7000, 7040)] + [(9, 9), (7040, 7000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {9: 9, 5000: 10, **dict.fromkeys(range(10, 3010), 10), **dict.fromkeys(range(7000, 7041), 7000)}


def test_language_model_equals_plain_katz_backoff(spark, monkeypatch):
    # More parts than a chunk has keys.
    monkeypatch.setattr("ledgerwork.llm.exchange.PART_ENTRIES", 8)
    rng = random.Random(2)
    texts = [None, "", *(prose(rng, rng.randint(1, 60), "ab") for _ in range(60))]
    tokens = {i + 1: [*words(t), None] for i, t in enumerate(texts)}
    learned = [i for i in tokens if zlib.crc32(str(i).encode()) % 7 != 2]
    single = Counter(w for i in learned for w in tokens[i])
    pairs = Counter(p for i in learned for p in zip([None, *tokens[i]], tokens[i]))
    n = sum(single.values())
    one, two = (discounts(np.array([sum(v == r for v in c.values()) for r in range(1, 7)])) for c in (single, pairs))
    taken = lambda c, by: by[min(c, 5) - 1]
    freed = sum(taken(c, one) for c in single.values())
    alone = lambda w: (single[w] - taken(single[w], one)) / n if w in single else freed / n
    lost, covered = Counter(), Counter()
    for (v, w), c in pairs.items():
        lost[v] += taken(c, two)
        covered[v] += alone(w)

    def after(v, w):
        if (v, w) in pairs:
            return (pairs[v, w] - taken(pairs[v, w], two)) / single[v]
        return lost[v] / single[v] / (1 - covered[v]) * alone(w) if v in single else alone(w)

    for v in single:  # what can follow a word adds up to 1, unseen words being one event
        assert math.isclose(sum(after(v, w) for w in [*single, "unseen"]), 1)
    docs = table(spark, texts)
    for r in score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2, chunk_bytes=500).collect():
        t = tokens[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(after(v, w)) for v, w in zip([None, *t], t)), abs_tol=1e-9)
        assert math.isclose(r.base_score, sum(math.log10((single[w] + 1) / (n + len(single) + 1)) for w in t), abs_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.learned) == (len(t), sum(w in single for w in t), n, r.doc_id in learned)
    assert score_texts(docs, F.lit(False)).agg(F.max(F.abs("score"))).first()[0] == 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_documents_with_null_or_repeated_ids_stay(spark):
    rng = random.Random(12)
    texts = [prose(rng, 60) for _ in range(9)]
    rows = [(i // 3 or None, t, len(t)) for i, t in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    left = drop_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in left.collect()) == sorted(texts)
    assert sorted(r.text for r in cut_repeated_passages(spark, left, "").collect()) == sorted(texts)
    scored = score_texts(docs, F.lit(True)).collect()
    assert Counter(r.doc_id for r in scored) == Counter(i for i, _, _ in rows) and {r.train_tokens for r in scored} == {610}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    alphabets = {"aa": "abcdeé", "bb": "abxyzü", "cc": "ghijk"}
    rows = [(i, prose(rng, 40, alphabets[lang]), lang) for i, lang in enumerate(rng.choices(list(alphabets), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 3 != 0").unionAll(docs.selectExpr("doc_id", "text", "CAST(NULL AS string)")))
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert np.mean([got[i] == lang for i, _, lang in rows if i % 3 == 0]) > 0.98
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(table(spark, ODD), model).collect()}
    assert {i for i, (lang, _) in odd.items() if lang == "und"} == {1, 2, 3, 8, 9} and all(0 <= s <= 1 for _, s in odd.values())
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        good = rng.random() < 0.7
        text = prose(rng, 300)
        rows.append((i, text if good else text[:600] + prose(rng, 200).upper().replace(" ", "!! "), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs.select("doc_id", "text"), docs.where("doc_id % 4 != 0").select("doc_id", "quality"))
    scored = {r.doc_id: r.quality_score for r in score_quality(docs, model).collect()}
    assert np.mean([(scored[i] >= 0.5) == q for i, _, q in rows if i % 4 == 0]) > 0.97
    odd = score_quality(table(spark, ODD), model)
    assert odd.columns == ["doc_id", "text", "id", "score", "component", "quality_score"] and odd.where("quality_score BETWEEN 0 AND 1").count() == len(ODD)
    unlabelled = fit_quality(docs.select("doc_id", "text"), docs.limit(0).select("doc_id", "quality"))
    assert score_quality(docs, unlabelled).agg(F.min("quality_score"), F.max("quality_score")).first() == (0.5, 0.5)


def test_mixing_reaches_target_weights(spark):
    rows = [(i, ["big", "small", None][min(i % 10, 2) if i % 10 else 0] if i % 10 < 3 else "big") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.3, None: 0.2}, seed=1)
    shares = {r.source: r["count"] / 20_000 for r in mixed.groupBy("source").count().collect()}
    assert all(abs(shares[s] - w) < 0.03 for s, w in {"big": 0.5, "small": 0.3, None: 0.2}.items())
    one = lambda df: sorted(map(tuple, df.collect()))
    assert one(mixed) == one(mix_sources(docs.repartition(7), {"big": 0.5, "small": 0.3, None: 0.2}, seed=1))
    assert mix_sources(docs.limit(0)).count() == 0
    for mean in (0, 0.01, 1, 2.5, 40):
        steps = np.diff([0, *poisson_steps(mean)])
        assert math.isclose(steps.sum(), 1) and math.isclose(steps @ np.arange(len(steps)), mean, abs_tol=1e-9)


def test_mixing_many_sources_and_rows_without_an_id(spark):
    docs = spark.range(120_000).selectExpr("CAST(NULL AS long) AS doc_id", "CAST(id AS string) AS source")
    assert 0.9 < mix_sources(docs).count() / 120_000 < 1.1
    some = spark.range(2_000).selectExpr("CAST(NULL AS long) AS doc_id", "'s' AS source", "id AS n")
    assert 1_100 < mix_sources(some).select("n").distinct().count() < 1_400


def test_passages_of_documents_without_an_id(spark):
    text = prose(random.Random(13), 80)
    docs = spark.createDataFrame([(None, text), (7, text), (5, text)], "doc_id long, text string")
    found = repeated_passages(docs)
    assert {(r.doc_id, r.first_id) for r in found.collect()} == {(None, 5), (7, 5)}
    assert {r.doc_id: len(r.text) for r in remove_passages(docs, found).collect()} == {None: len(text), 5: len(text), 7: 0}


def test_packed_sequences_lie_in_a_folder_for_each_length(spark, tmp_path):
    write_buckets(pack_documents(table(spark, ["a b c", None, "d"]), tokenizer_file()), str(tmp_path / "packed"))
    held = {int(p.name.split("=")[1]): spark.read.parquet(str(p)).count() for p in (tmp_path / "packed").glob("length=*")}
    assert held == {4: 1, 2: 1, 1: 1}


def test_pipeline_stages_keep_columns_with_names_of_their_own(spark, tmp_path):
    rng = random.Random(14)
    texts = [prose(rng, 120) for _ in range(40)]
    rows = [(i, t, "en", "web", len(t or ""), -i, f"{i}", i * 0.5, i) for i, t in enumerate([*texts, texts[0], None])]
    own = "row_number long, draw_id string, quality_score double, copy long"
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {own}")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    given = {r.doc_id: r for r in docs.collect()}
    for name, stage in STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        kept = left.collect()
        assert len({r.doc_id for r in kept}) > 20 and all(r[4:] == given[r.doc_id][4:] for r in kept if r.text == given[r.doc_id].text), name
    packed = run(spark, str(tmp_path))
    assert packed.count() > 20 and packed.columns[:2] == ["doc_id", "start"]


def test_tokenizer_path_comes_from_the_environment():
    assert tokenizer_file().startswith(os.environ["TOKENIZER_DIR"])
