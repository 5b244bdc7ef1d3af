"""CSV files with quoted line breaks, read by many tasks as by a parser that starts at the beginning."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerwork.sources.csv import _reader, read_text_csv
from ledgerwork.sources.records import SPLITTABLE, STITCHED, UNCLEAR, ways_to_read


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def small_sections(spark):
    """Sections of a few hundred bytes, so that a small file has many."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ("300", "1")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_across_sections(spark, small_sections, tmp_path, end):
    # Made-up fields: long quoted texts with line breaks, quotes, separators and blank lines.
    pick = random.Random(5)
    bits = ["слово", "a;b", '""', end, end + end, " ", "x" * 90, '"";""', "0012"]
    field = lambda: pick.choice(["", "7", " plain text ", '""', '"' + "".join(pick.choices(bits, k=pick.randint(0, 9))) + '"'])
    lines = [f"{i};{field()};{field()}" for i in range(400)]
    lines[50:50] = ["", ""]
    file = tmp_path / "feed.csv"
    file.write_bytes((end.join(["id;Note;other", *lines]) + end).encode())
    path = str(file)
    assert [len(ways_to_read(spark, [path], ";")[way]) for way in (SPLITTABLE, STITCHED, UNCLEAR)] == [0, 1, 0]
    read = read_text_csv(spark, path)
    assert read.columns == ["id", "note", "other"]
    assert read.count() == 400 and rows(read) == rows(_reader(spark, ";", "UTF-8", True).csv(path))


def test_each_file_is_read_the_way_it_allows(spark, small_sections, tmp_path):
    # Made-up files: without line breaks, with a quote inside an unquoted field, and in a code page.
    plain, odd, windows = (tmp_path / f"{n}.csv" for n in ("plain", "odd", "windows"))
    plain.write_text("id;note\n" + "".join(f'{i};"a;{i}"\n' for i in range(200)))
    odd.write_text('id;note\n1;5" pipe\n2;"two\nlines"\n')
    windows.write_bytes('код;имя\n1;"две\nстроки"\n2;одна\n'.encode("cp1251"))
    ways = ways_to_read(spark, [str(plain), str(odd)], ";")
    assert [[f.rsplit("/")[-1] for f in ways[way]] for way in (SPLITTABLE, STITCHED, UNCLEAR)] == [["plain.csv"], [], ["odd.csv"]]
    both = read_text_csv(spark, [str(plain), str(odd)])
    assert both.rdd.getNumPartitions() > 5
    assert rows(both) == Counter([*((str(i), f"a;{i}") for i in range(200)), ("1", '5" pipe'), ("2", "two\nlines")])
    read = read_text_csv(spark, str(windows), encoding="cp1251")
    assert read.columns == ["код", "имя"] and rows(read) == {("1", "две\nстроки"): 1, ("2", "одна"): 1}


def test_long_fields_and_files_without_rows(spark, tmp_path):
    long, header = tmp_path / "long.csv", tmp_path / "header.csv"
    text = "ab " * 300_000
    long.write_text(f'id;note\n1;"{text}""\n{text}"\n')
    header.write_text("id;note\n")
    assert rows(read_text_csv(spark, str(long))) == {("1", f'{text}"\n{text}'): 1}
    empty = read_text_csv(spark, str(header))
    assert empty.columns == ["id", "note"] and empty.count() == 0
