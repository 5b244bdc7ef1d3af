"""Versions, slices and stored order of warehouse tables, and postings that arrive late."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from small_bank import BANK, write_feeds

from ledgerwork import jobs
from ledgerwork.functions.text import mended
from ledgerwork.schemas import TableSpec
from ledgerwork.sources.csv import read_feed_any_encoding
from ledgerwork.warehouse import Warehouse

D = dt.date


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_a_write_that_stops_half_way_changes_nothing(spark):
    wh = Warehouse.fresh(spark)
    days = spark.createDataFrame([(D(2018, 1, 1), 1), (D(2018, 1, 2), 2)], "day date, n int")
    wh.register(TableSpec("days", days.schema, (), "sliced", "day"))
    wh.replace_slices("days", days, [D(2018, 1, 1), D(2018, 1, 2)])
    before = wh.read("days")
    broken = days.withColumn("n", F.when(F.col("n") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.lit(7)).cast("int")).repartition(2, "day")
    with pytest.raises(Exception, match="stopped"):
        wh.replace_slices("days", broken, [D(2018, 1, 1), D(2018, 1, 2)])
    again = Warehouse(spark, wh.root)
    again.register(wh.spec("days"))
    assert rows(again.read("days")) == rows(days) and rows(again.read_slice("days", D(2018, 1, 1))) == {(D(2018, 1, 1), 1): 1}
    wh.replace_slices("days", days.withColumn("n", F.lit(9)), [D(2018, 1, 2), D(2018, 1, 3)])
    again = Warehouse(spark, wh.root)
    again.register(wh.spec("days"))
    assert rows(again.read("days")) == {(D(2018, 1, 1), 1): 1, (D(2018, 1, 2), 9): 1} and again.slices("days") == {D(2018, 1, d) for d in (1, 2, 3)}
    # What was read earlier keeps its rows.
    assert rows(before) == rows(days)


def test_a_batch_rewrites_the_files_of_its_days_only(spark, tmp_path):
    ledger = jobs.Ledger(spark, write_feeds(spark, str(tmp_path)))
    files = lambda: {r[0]: r[1] for r in ledger.wh.read("ft_balance_f").select("on_date", F.input_file_name()).distinct().collect()}
    ledger.balances()
    first = files()
    merged = ledger.merge_balances(spark.createDataFrame([(D(2018, 3, 31), 2, None, 5)], "on_date date, account_rk long, currency_rk long, balance_out int"))
    assert merged.count() == 4
    second = files()
    assert {day for day in first if first[day] != second[day]} == {D(2018, 3, 31)}


def test_one_key_lies_in_few_files_of_an_ordered_table(spark):
    wh = Warehouse.fresh(spark)
    lines = spark.range(0, 200_000, 1, 16).selectExpr("IF(id % 5 = 0, 7, id % 1000) AS account", "IF(id = 3, NULL, id) AS line", "repeat(uuid(), 4) AS text")
    wh.register(TableSpec("lines", lines.schema, (), order=("account", "line")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh.replace("lines", lines)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    held = wh.read("lines").select("account", "line", F.input_file_name().alias("file"))
    assert held.select("file").distinct().count() > 4
    files = {r[0]: r[1] for r in held.groupBy("account").agg(F.count_distinct("file")).collect()}
    # The account with a fifth of all lines is spread, every other one lies together.
    assert 1 < files.pop(7) < 8 and max(files.values()) <= 2
    third = [r.line for r in held.where("account = 3").collect()]
    assert third[-1] is None and third[:-1] == sorted(third[:-1])


def test_late_postings_of_a_delivery_reach_closed_days(spark, tmp_path):
    schema, postings = BANK["postings"]
    late = next(p for p in postings if p[0] == "20.01.2018")
    early = write_feeds(spark, str(tmp_path / "early"), postings=[p for p in postings if p != late])
    full = write_feeds(spark, str(tmp_path / "full"))
    root = str(tmp_path / "warehouse")
    detail = ["accounts", "balances", "rates", "ledger_accounts", "postings"]
    jobs.take_delivery(spark, root, early, detail, [D(2018, m, 1) for m in (1, 2, 3)])
    issued = Warehouse(spark, root)
    kept = {d: v for d, v in issued._state("dm_account_balance_f")[1].items() if d < D(2018, 1, 20)}
    jobs.take_delivery(spark, root, full, ["postings"], [D(2018, 4, 1)])
    wh, want = Warehouse(spark, root), jobs.Ledger(spark, full)
    want.build_form101([D(2018, m, 1) for m in (1, 2, 3, 4)])
    for table in ("dm_account_turnover_f", "dm_account_balance_f", "dm_f101_round_f"):
        assert rows(wh.read(table)) == rows(want.wh.read(table)), table
    # December's report and the days before the late posting were not written again.
    assert kept.items() <= wh._state("dm_account_balance_f")[1].items()
    assert wh._state("dm_f101_round_f")[1][D(2017, 12, 1)] == issued._state("dm_f101_round_f")[1][D(2017, 12, 1)]


def test_stored_tables_are_packed_with_zstd(spark):
    wh = Warehouse.fresh(spark)
    wh.register(TableSpec("numbers", spark.range(3).schema))
    wh.replace("numbers", spark.range(3))
    assert wh.read("numbers").count() == 3 and all(f.endswith(".zstd.parquet") for f in wh.read("numbers").inputFiles())


def test_text_in_the_wrong_code_page(spark, tmp_path):
    texts = ["А", "счёт №1", "plain", "Сбер"]
    misread = [(t.encode("cp1251").decode("cp1252"), t) for t in texts] + [("уже верно", "уже верно"), (None, None), ("", "")]
    frame = spark.createDataFrame(misread, "stored string, meant string")
    assert frame.where(mended("stored").eqNullSafe(F.col("meant"))).count() == len(misread)
    Path(tmp_path / "old.csv").write_bytes("name;n\nÀé;1\n".encode("cp1252"))
    row = read_feed_any_encoding(spark, str(tmp_path), fallback="cp1252").first()
    assert (row["name"], row["file_encoding"]) == ("Àé", "cp1252")
