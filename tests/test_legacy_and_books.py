"""Legacy balances and reports, revaluation, correspondence, and closing a month."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from reference_rows import assert_same_rows, duck_rows

from ledgerwork import jobs
from ledgerwork.plans.balance import BALANCE_AS_WRITTEN_SQL, currency_revaluation
from ledgerwork.plans.form101 import form101_as_written, reconcile_as_written
from ledgerwork.schemas import ACCOUNT, BALANCE, EXCHANGE_RATE, FORM101, LEDGER, TURNOVER

JAN, FEB = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
SEED, END = dt.date(2017, 12, 31), dt.date(2018, 1, 31)


def d(text: str) -> Decimal:
    return Decimal(text)


def test_legacy_balances_match_reference_sql(spark, sf):
    assert_same_rows(jobs.balance_backfill_as_written(spark, sf), duck_rows(sf, BALANCE_AS_WRITTEN_SQL))


def test_legacy_report_counts_balances_per_active_day(spark):
    accounts = spark.createDataFrame(
        [
            (JAN, END, 1, "40702810000000000001", "А", 101, "810"),
            # Started before the month, so the legacy report leaves it out.
            (SEED, END, 2, "40702810000000000002", "А", 101, "810"),
        ],
        ACCOUNT,
    )
    directory = {"chapter": "А", "ledger_account": 40702, "start_date": JAN}
    ledger = spark.createDataFrame([tuple(directory.get(c) for c in LEDGER.names)], LEDGER)
    balances = spark.createDataFrame([(day, rk, 101, d("10.00"), d("10.4")) for day in (SEED, END) for rk in (1, 2)], BALANCE)
    turnover = spark.createDataFrame([(dt.date(2018, 1, day), 1, d("3.00"), d("3"), None, None) for day in (5, 6)], TURNOVER)
    legacy = form101_as_written(accounts, ledger, balances, turnover, [FEB])
    row = legacy.first()
    assert (row.balance_in_rub, row.turn_deb_rub, row.turn_cre_rub, row.balance_out_total, row.balance_in_val) == (21, 6, 0, 21, 0)

    apart = reconcile_as_written(spark.createDataFrame([], FORM101), legacy).first()
    assert (apart.in_form101, apart.in_legacy, apart.balance_in_rub, apart.turn_cre_total) == (False, True, -21, 0)
    same = reconcile_as_written(legacy, legacy).first()
    assert same.in_form101 and same.in_legacy and same.balance_in_rub == 0


def test_revaluation_takes_the_days_rate_and_leaves_roubles_out(spark):
    accounts = spark.createDataFrame(
        [
            (SEED, END, 1, "40702840000000000001", "П", 102, "840"),
            (SEED, END, 2, "40702810000000000002", "П", 101, "810"),
            (SEED, END, 3, "40702978000000000003", "А", 103, "978"),
        ],
        ACCOUNT,
    )
    balances = spark.createDataFrame([(JAN, rk, cur, d("10.00"), d("500")) for rk, cur in ((1, 102), (2, 101), (3, 103))], BALANCE)
    rates = spark.createDataFrame([(SEED, None, 102, d("60"), "840")], EXCHANGE_RATE)
    got = {r.currency_rk: (r.char_type, r.rate, r.current_rub, r.revaluation_rub) for r in currency_revaluation(balances, accounts, rates, JAN, END).collect()}
    assert got == {102: ("П", 60, 600, 100), 103: ("А", None, None, None)}


def test_correspondence_adds_up_to_postings_and_turnover(spark, sf):
    sheet = jobs.ledger_correspondence(spark, sf)
    assert sheet.agg(F.sum("posting_count")).first()[0] == jobs.load_postings(spark, sf).count()
    months = sheet.groupBy("month_start").agg(F.sum("debet_rub"), F.sum("credit_rub"))
    mart = jobs.Ledger.shared(spark, sf).turnover_mart().groupBy(F.trunc("oper_date", "month")).agg(F.sum("reduced_cource_debet"), F.sum("reduced_cource_credit"))
    assert sorted(map(tuple, months.collect())) == sorted(map(tuple, mart.collect()))


def test_closing_a_month_on_complete_marts_writes_its_report_only(spark, sf):
    ledger = jobs.Ledger(spark, sf)
    ledger.marts_through(END)
    before = ledger.wh.audit_log().count()
    assert ledger.close_month(FEB).count() > 0
    names = [r.event_name for r in ledger.wh.audit_log().orderBy("event_datetime").collect()][before:]
    assert names == ["fill_f101_round_f 2018-02-01", "extract_dm.dm_f101_round_f"]
