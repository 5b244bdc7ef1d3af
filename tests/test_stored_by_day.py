"""What is shuffled when turnover, balances and statements are made in the order that they are stored in."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

from pyspark.sql.types import DecimalType

from ledgerwork.plans.balance import roll_forward
from ledgerwork.plans.statement import account_statement
from ledgerwork.plans.turnover import turnover
from ledgerwork.schemas import ACCOUNT, BALANCE, EXCHANGE_RATE, POSTING, TURNOVER

D = dt.date


def frame(spark, schema, *rows: dict):
    value = lambda v, kind: Decimal(v) if isinstance(kind, DecimalType) and v is not None else v
    return spark.createDataFrame([tuple(value(r.get(f.name), f.dataType) for f in schema.fields) for r in rows], schema)


def below_the_shuffle(df) -> tuple[str, str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    return above, below


def accounts(spark):
    version = {"data_actual_end_date": D(2018, 3, 1), "char_type": "А", "currency_rk": 5}
    return frame(spark, ACCOUNT, {**version, "account_rk": 1, "data_actual_date": D(2017, 1, 1)}, {**version, "account_rk": 2, "data_actual_date": D(2018, 1, 9)})


def test_turnover_is_converted_after_its_days_are_brought_together(spark):
    postings = frame(spark, POSTING, {"oper_date": D(2018, 1, 3), "debet_account_rk": 1, "credit_account_rk": 2, "debet_amount": 3, "credit_amount": 4})
    rates = frame(spark, EXCHANGE_RATE, {"data_actual_date": D(2017, 1, 1), "currency_rk": 5, "reduced_cource": 60})
    stored = turnover(postings, accounts(spark), rates, by_day=True)
    above, below = below_the_shuffle(stored)
    assert "reduced_cource_debet" in above and "reduced_cource_debet" not in below
    assert Counter(stored.collect()) == Counter(turnover(postings, accounts(spark), rates).collect())


def test_balances_are_shuffled_before_their_days_are_made(spark):
    base = frame(spark, BALANCE, {"oper_date": D(2017, 12, 31), "account_rk": 1, "currency_rk": 5, "balance_out": 10, "balance_out_rub": 600})
    moves = frame(spark, TURNOVER, *({"oper_date": day, "account_rk": a, "debet_amount": 7, "reduced_cource_debet": 420} for a, day in ((1, D(2018, 1, 17)), (2, D(2018, 2, 1)), (2, D(2018, 2, 2)))))
    args = base, accounts(spark), moves, D(2017, 12, 31), D(2018, 2, 20)
    stored = roll_forward(*args, by_week=True)
    above, below = below_the_shuffle(stored)
    assert "Generate explode(sequence(day" in above and "Generate explode(sequence(day" not in below
    assert Counter(stored.collect()) == Counter(roll_forward(*args).collect()) and stored.count() == 52 + 43


def test_statement_lines_are_shuffled_once(spark):
    day, end = D(2018, 1, 10), D(2018, 1, 31)
    postings = frame(spark, POSTING, *({"oper_date": day, "debet_account_rk": 1, "credit_account_rk": a, "debet_amount": n, "credit_amount": n} for a, n in ((3, 5), (2, 4), (2, None), (2, 1))))
    balances = frame(spark, BALANCE, *({"oper_date": day, "account_rk": a, "currency_rk": 5, "balance_out": b} for a, b in ((1, 110), (2, 20))))
    lines = account_statement(postings, accounts(spark), balances, D(2018, 1, 1), end)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and not re.search(r"hashpartitioning\([^)]*oper_date", plan)
    assert [tuple(r)[2:] for r in lines.where("account_rk = 1").collect()] == [(1, "debit", 2, 1, 101), (2, "debit", 2, 4, 105), (3, "debit", 2, None, 105), (4, "debit", 3, 5, 110)]
    assert [r.balance_after for r in lines.where("account_rk != 1").collect()] == [24, 20, 20, None]
