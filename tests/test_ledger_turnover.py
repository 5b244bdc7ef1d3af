"""Daily turnover per ledger account."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwork import jobs
from ledgerwork.plans.turnover import ledger_turnover_daily
from ledgerwork.schemas import ACCOUNT, TURNOVER

D1, D2 = dt.date(2018, 1, 10), dt.date(2018, 1, 11)


def r(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def test_rows_go_to_the_version_valid_that_day(spark):
    accounts = spark.createDataFrame(
        [
            # Two overlapping versions: the later-starting one wins on D2.
            (dt.date(2018, 1, 1), dt.date(2018, 12, 31), 1, "40702810000000000001", "А", 101, "810"),
            (dt.date(2018, 1, 11), dt.date(2018, 12, 31), 1, "40817810000000000001", "П", 101, "810"),
            # Valid only before D1: its D1 row has no version.
            (dt.date(2017, 1, 1), dt.date(2017, 12, 31), 2, "30102810000000000002", "А", 101, "810"),
        ],
        ACCOUNT,
    )
    mart = spark.createDataFrame(
        [
            (D1, 1, r("10.00"), r("10.0000000000"), None, None),
            (D2, 1, r("5.00"), r("5.0000000000"), r("2.00"), r("2.0000000000")),
            (D1, 2, r("7.00"), r("7.0000000000"), r("1.00"), r("1.0000000000")),
            (D1, 3, None, None, r("4.00"), r("4.0000000000")),
        ],
        TURNOVER,
    )
    got = {(x.oper_date, x.ledger_account, x.characteristic): (x.accounts, x.debit_rub, x.credit_rub) for x in ledger_turnover_daily(mart, accounts).collect()}
    assert got == {
        (D1, "40702", "А"): (1, Decimal("10"), None),
        (D2, "40817", "П"): (1, Decimal("5"), Decimal("2")),
        (D1, None, None): (2, Decimal("7"), Decimal("5")),
    }


def test_daily_totals_equal_the_turnover_mart(spark, sf):
    by_ledger = jobs.ledger_turnover_daily(spark, sf).groupBy("oper_date").agg(F.sum("debit_rub").alias("d"), F.sum("credit_rub").alias("c"), F.sum("accounts").alias("n"))
    mart = jobs.turnover_backfill(spark, sf).groupBy("oper_date").agg(
        F.sum("reduced_cource_debet").alias("d"), F.sum("reduced_cource_credit").alias("c"), F.count(F.lit(1)).alias("n")
    )
    assert sorted(map(tuple, by_ledger.collect())) == sorted(map(tuple, mart.collect()))
