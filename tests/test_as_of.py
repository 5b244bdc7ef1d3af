"""Versions carried forward over sorted facts, stored month sums, and the correspondence sheet."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from small_bank import BANK, write_feeds

from ledgerwork import jobs
from ledgerwork.operators.asof import join_as_of

D = dt.date


def test_each_fact_takes_the_last_version_before_it(spark):
    rng = random.Random(3)
    day = lambda n: D(2018, 1, 1) + dt.timedelta(days=n)
    # Account 1 has most facts, 9 has no version, and some facts have no account.
    facts = [(rng.choice([1, 1, 1, 1, 2, 3, 9, None]), day(rng.randrange(100)), rng.randrange(4)) for _ in range(4000)]
    starts = {1: [20, 21, 70], 2: [0], 3: [99, 50]}
    versions = [(k, day(n), f"{k}/{n}" if n != 21 else None) for k, days in starts.items() for n in days]

    def chosen(k, d):
        known = sorted(v[1:] for v in versions if v[0] == k)
        return ([name for start, name in known if start <= d] or [known[0][1]])[-1] if known else None

    df = spark.createDataFrame(facts, "account long, day date, n int").repartition(5)
    got = join_as_of(df, "account", "day", spark.createDataFrame(versions, "account_rk long, start date, name string"), "account_rk", "start", ["name"])
    assert got.columns == ["account", "day", "n", "name"]
    assert Counter(map(tuple, got.collect())) == Counter((k, d, n, chosen(k, d)) for k, d, n in facts)
    none = spark.createDataFrame([], "account_rk long, start date, name string")
    assert join_as_of(df, "account", "day", none, "account_rk", "start", ["name"]).where("name IS NULL").count() == 4000
    assert join_as_of(df.limit(0), "account", "day", none, "account_rk", "start", ["name"]).count() == 0


def test_correspondence_of_a_small_bank(spark, tmp_path):
    sheet = jobs.ledger_correspondence(spark, write_feeds(spark, str(tmp_path)))
    # Account 2 holds dollars at 60 and, from 16 January, at 61; it became 42302 on 10 March. 99 is unknown.
    assert {tuple(r) for r in sheet.collect()} == {
        (D(2018, 1, 1), "40702", "42301", 1, Decimal(100), Decimal(300)),
        (D(2018, 1, 1), "42301", "40702", 1, Decimal(122), Decimal(50)),
        (D(2018, 2, 1), "40702", "42301", 1, Decimal(7), Decimal(61)),
        (D(2018, 6, 1), None, "40702", 1, Decimal(4), Decimal(3)),
    }


def test_month_sums_are_added_up_again_only_after_a_change(spark, tmp_path):
    ledger = jobs.Ledger(spark, write_feeds(spark, str(tmp_path / "first")))
    months = [D(2018, 1, 1), D(2018, 2, 1)]
    ledger.build_form101([D(2018, 2, 1), D(2018, 3, 1)])
    first = [ledger.wh.last_write("account_turnover_month", [m]) for m in months]
    ledger.build_form101([D(2018, 2, 1), D(2018, 3, 1)])
    assert [ledger.wh.last_write("account_turnover_month", [m]) for m in months] == first
    late = write_feeds(spark, str(tmp_path / "second"), postings=[*BANK["postings"][1], ("06.02.2018", 2, 1, 0.0, 3.0)])
    ledger.run_load("postings", spark.read.parquet(f"{late}/postings.parquet"))
    ledger.restate_days([D(2018, 2, 6)])
    sums = ledger.month_turnover(months).where(F.col("account_rk") == 1)
    assert {(r.month_start, r.turn_deb, r.turn_cre) for r in sums.collect()} == {(months[0], 100, 50), (months[1], 10, None)}
    assert ledger.wh.last_write("account_turnover_month", months[:1]) == first[0]


def test_restating_a_day_rolls_all_later_days_again(spark, tmp_path):
    ledger = jobs.Ledger(spark, write_feeds(spark, str(tmp_path)))
    ledger.marts_through(D(2018, 2, 10))
    whole = {tuple(r) for r in ledger.wh.read("dm_account_balance_f").collect()}
    ledger.wh.replace_slices("dm_account_balance_f", ledger.wh.empty("dm_account_balance_f"), [D(2018, 2, 8)])
    ledger.restate_days([D(2018, 2, 5)])
    assert {tuple(r) for r in ledger.wh.read("dm_account_balance_f").collect()} == whole


def test_the_legacy_report_needs_turnover_through_its_month_only(spark, tmp_path):
    ledger = jobs.Ledger(spark, write_feeds(spark, str(tmp_path)))
    ledger.form101_as_written([D(2018, 2, 1)])
    assert max(ledger.wh.slices("dm_account_turnover_f")) == D(2018, 1, 31)
