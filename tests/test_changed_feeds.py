"""Small feeds made up for these tests: dates far ahead, changed files, odd formats."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest

from ledgerwork import jobs
from ledgerwork.operators.rates import OverlappingRates, RateLookup
from ledgerwork.operators.versions import overlapping_pairs
from ledgerwork.plans.loads import ACCOUNT_NUMBER_SHAPE
from ledgerwork.plans.loans import distinct_deals
from ledgerwork.plans.monitoring import posting_amount_quantiles
from ledgerwork.sources.csv import read_feed_any_encoding
from ledgerwork.warehouse import Warehouse

DAY = dt.date
RATES = "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource double"


def test_rates_that_end_far_ahead(spark):
    far = DAY(9999, 12, 31)
    rates = spark.createDataFrame([(1, DAY(2018, 1, 1), DAY(2018, 1, 4), 2.0), (1, DAY(2018, 1, 5), far, 3.0), (2, DAY(2018, 1, 2), DAY(2018, 1, 20), 5.0)], RATES)
    facts = spark.createDataFrame([(1, DAY(2018, 1, 4)), (1, DAY(2030, 6, 1)), (2, DAY(2018, 1, 20)), (2, DAY(2018, 1, 21))], "currency_rk long, day date")
    found = RateLookup(rates).attach(facts, "day", "currency_rk")
    assert {(r[0], r[1].year, r[1].day): r[2] and float(r[2]) for r in found.collect()} == {(1, 2018, 4): 2.0, (1, 2030, 1): 3.0, (2, 2018, 20): 5.0, (2, 2018, 21): None}
    with pytest.raises(OverlappingRates):
        RateLookup(rates.unionAll(spark.createDataFrame([(1, DAY(2018, 1, 3), far, 9.0)], RATES)))


def test_turnover_follows_changed_postings(spark, sf, tmp_path):
    for feed in ("postings", "accounts", "balances", "rates", "ledger_accounts"):
        shutil.copyfile(f"{sf}/{feed}.parquet", tmp_path / f"{feed}.parquet")
    total = lambda: jobs.account_turnover(spark, str(tmp_path)).groupBy().sum("debet_amount").first()[0]
    before = total()
    postings = spark.read.parquet(f"{sf}/postings.parquet")
    postings.unionAll(postings).coalesce(1).write.parquet(str(tmp_path / "twice"))
    part = next((tmp_path / "twice").glob("part-*.parquet"))
    shutil.copyfile(part, tmp_path / "postings.parquet")
    Path(tmp_path / ".postings.parquet.crc").unlink(missing_ok=True)
    spark.catalog.refreshByPath(str(tmp_path / "postings.parquet"))
    assert before > 0 and total() == 2 * before


def test_lost_data_is_an_error(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert warehouse.read("logt").count() == 0
    warehouse.log_event(dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 1), "a run")
    assert warehouse.read("logt").count() == 1
    for version in Path(warehouse.path("logt")).glob("v*"):
        version.rename(tmp_path / version.name)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        warehouse.read("logt").count()


def test_formats_and_intervals(spark):
    numbers = spark.createDataFrame([("1" * 20,), ("1" * 20 + "\n",), ("1" * 19,)], "n string")
    assert numbers.where(numbers.n.rlike(ACCOUNT_NUMBER_SHAPE)).count() == 1
    versions = spark.createDataFrame([(1, DAY(2018, 1, 1), DAY(2018, 3, 1)), (1, DAY(2018, 2, 1), DAY(2018, 1, 15)), (1, DAY(2018, 3, 1), None)], "k long, a date, b date")
    assert [(r.first_start, r.second_start, r.overlap_end) for r in overlapping_pairs(versions, "k", "a", "b").collect()] == [(DAY(2018, 1, 1), DAY(2018, 3, 1), DAY(2018, 3, 1))]


def test_amounts_count_before_rounding_and_when_missing(spark, sf):
    deal = spark.read.parquet(f"{sf}/deal_info.parquet").limit(1)
    assert distinct_deals(deal.selectExpr("* EXCEPT (deal_sum)", "1.001D AS deal_sum").unionByName(deal.selectExpr("* EXCEPT (deal_sum)", "1.002D AS deal_sum"))).count() == 2
    postings = spark.createDataFrame([(DAY(2018, 1, 3), None)], "oper_date date, debet_amount decimal(21,2)")
    assert posting_amount_quantiles(postings).collect()[0][:2] == (DAY(2018, 1, 1), 0)


def test_csv_folder_with_a_space(spark, tmp_path):
    folder = tmp_path / "a b"
    folder.mkdir()
    (folder / "one.csv").write_bytes("имя;n\nсчёт;1\n".encode("cp1251"))
    row = read_feed_any_encoding(spark, str(folder)).first()
    assert (row["имя"], row["file_encoding"]) == ("счёт", "cp1251")
