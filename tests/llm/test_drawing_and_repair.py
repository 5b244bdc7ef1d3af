"""Sharding, resampling and conversation repair against plain Python versions.

All texts, benchmark items and chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ledgerwork.llm import queries
from ledgerwork.llm.conversations import apply_repairs, cheapest_repair, plan_repairs
from ledgerwork.llm.resampling import resample
from ledgerwork.llm.sharding import shard_table

TEXTS = [None, "", " ", "One two", "Ünï cödé " * 12, "\x00a-b\x00C" * 9, "x " * 50_000, "same words here " * 8, "same words here " * 8]
DOCS = "doc_id long, text string, slot string, weight int, words int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(3)
    docs = [(i, t, "own", i, None) for i, t in enumerate(TEXTS)]
    docs += [(i, " ".join(rng.choices("abcdefghij", k=rng.randint(15, 40))), "own", i, None) for i in range(len(docs), 300)]
    spark.createDataFrame(docs, DOCS).repartition(7).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, "a b A"), (2, None), (3, "ünï a")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_shards_are_even_and_slots_have_no_gaps(spark, folder):
    rows = queries.document_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    held = {}
    for r in rows:
        text = (TEXTS[r.doc_id] or "").encode() if r.doc_id < len(TEXTS) else None
        assert text is None or (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        held.setdefault(r.shard, []).append(r.slot)
    assert set(held) == set(range(24))
    assert all(sorted(slots) == list(range(len(slots))) and len(slots) in (12, 13) for slots in held.values())
    assert rows and sorted(map(tuple, queries.document_shards(spark, folder).fillna(0).collect())) == sorted((*r[:6], 0) for r in rows)


def test_shards_of_small_empty_and_reseeded_tables(spark, folder, tmp_path):
    for n in (0, 1, 2, 3, 5):
        path = str(tmp_path / str(n))
        spark.range(n).selectExpr("IF(id = 1, null, id) AS shard", "id AS `a b`").write.parquet(path)
        found = shard_table(spark, path, 2)
        assert found.columns == ["a b", "shard", "slot"]
        assert sorted((r.slot, r.shard) for r in found.collect()) == [(i // 2, i % 2) for i in range(n)]
    order = lambda seed: [r.doc_id for r in shard_table(spark, f"{folder}/documents.parquet", 1, seed).orderBy("slot").collect()]
    first, other = order(1), order(2)
    assert first != other and sum(a == b for a, b in zip(first, other)) < 15


def features(text, longest):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, folder, longest):
    docs, target = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    bucket = lambda f: zlib.crc32(f.encode()) % 50
    found = {r.doc_id: features(r.text, longest) for r in docs.collect()}
    source = Counter(bucket(f) for _, fs in found.values() for f in fs)
    wanted = Counter(bucket(f) for r in target.collect() for f in features(r.text, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 50) / ((source[b] + 1) * (wanted.total() + 50))))
    want = {}
    for i, (words, fs) in found.items():
        weight = sum(gain(bucket(f)) for f in fs)
        draw = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = words, (len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))))
    able = sorted((-w[2], i) for i, (n, w) in want.items() if n >= 20)
    ranks = {i: place + 1 for place, (_, i) in enumerate(able[: len(able) * 30 // 100])}
    got = resample(docs, target, percent=30, longest=longest, buckets=50, seed=7)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: (*w, ranks.get(i)) for i, (_, w) in want.items()}


def test_resampling_keeps_repeated_and_missing_ids(spark, folder):
    docs = spark.createDataFrame([(None, "a " * 30), (None, "b " * 30), (4, "a " * 30), (4, "a " * 30)], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    rows = resample(docs, target, percent=100).collect()
    assert sorted(r.rank for r in rows) == [1, 2, 3, 4] and sum(r.doc_id is None for r in rows) == 2
    assert resample(docs.limit(0), target).count() == 0
    assert {r.rank for r in queries.benchmark_like(spark, folder).collect()} > {1, 2, None}


def every_repair(turns, written="", cost=0, audit=""):
    """All edits of a conversation that are worth trying, whether or not they repair it."""
    if cost > 2 * len(turns) + 20 or audit.endswith("III"):
        return
    if not turns:
        yield written, cost, audit
    for role in "ua":
        yield from every_repair(turns, written + role, cost + 5, audit + "I")
    if turns:
        yield from every_repair(turns[1:], written, cost + 2, audit + "D")
        if turns[0] != "x":
            extra = 5 * turns[0].isupper()
            yield from every_repair(turns[1:], written + turns[0].lower(), cost + extra, audit + "K")
            for role in "ua":
                yield from every_repair(turns[1:], written + role, cost + extra + 1, audit + "R")


def test_repairs_are_the_cheapest_of_all():
    rng = random.Random(8)
    for turns in {"", "s", "u", "a", "sa", "uu", *("".join(rng.choices("uuaasoxUAS", k=rng.randint(2, 4))) for _ in range(60))}:
        sound = [(cost, audit) for written, cost, audit in every_repair(turns) if re.fullmatch("(s?(ua)+)?", written)]
        assert cheapest_repair(turns) == min(sound), turns
    long = "".join(rng.choices("uaUAsx", k=20_000))
    cost, audit = cheapest_repair(long)
    assert len(audit.replace("I", "")) == len(long) and cost < 2 * len(long)


def test_conversations_are_planned_and_repaired(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi! \n"),
        (2, 0, "user", "A."), (2, 1, "user", "A."), (2, 2, "assistant", "\t \x0b"), (2, None, "assistant", "Cut"),
        (3, 5, None, None),
        (None, 1, "user", "No id."), (None, 2, "User", "Odd role."),
        (4, 1, "assistant", "Only an answer." + " long" * 20_000 + "."), (4, 0, "user", "Q?"),
    ]
    table = spark.createDataFrame([(*t, "x", None) for t in turns], "conv_id long, turn long, role string, text string, audit string, conv int").repartition(5)
    plans = plan_repairs(table)
    got = {r.conv_id: tuple(r[1:]) for r in plans.collect()}
    assert got == {
        1: (1, 0, 0, 0, 0, 0, "KKK"),
        # The cut answer before the question goes, and so do the repeat, the blank turn and the question itself.
        2: (0, 1, 1, 1, 1, 8, "DDDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
        4: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = {}
    for r in apply_repairs(table, plans).collect():
        repaired.setdefault(r.conv_id, []).append((r.place, r.role, r.text[:9]))
    assert repaired == {
        1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi! \n")],
        None: [(0, "user", "No id."), (1, "assistant", "Odd role.")],
        4: [(0, "user", "Q?"), (1, "assistant", "Only an a")],
    }
    assert plan_repairs(table.limit(0)).count() == 0 == apply_repairs(table.limit(0), plans.limit(0)).count()
