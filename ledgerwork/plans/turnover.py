"""Daily account turnover: debit and credit per account and day, own currency and roubles.

A posting has two legs with independent amounts, each in its own account's
currency: the debit leg (debet_account_rk, debet_amount) and the credit leg
(credit_account_rk, credit_amount). The legs are generated in place (no
second scan of the postings), summed per (day, account) with map-side
partial aggregation, so a correspondent account that takes part in a tenth
of all postings reaches the shuffle as one partial sum per task and day.

The account's currency on day D comes from its latest version starting on
or before D (its earliest version if all start later); an account missing
from the dimension keeps rate 1. The rouble amount is the day's sum times
the rate in force that day, exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwork.functions.money import convert_to_roubles
from ledgerwork.functions.text import ledger_prefix
from ledgerwork.operators.asof import join_as_of
from ledgerwork.operators.rates import RateLookup, with_rate
from ledgerwork.operators.size import checked_broadcast
from ledgerwork.operators.versions import open_ended, selection_ranges
from ledgerwork.schemas import MONEY, ROUBLES, TURNOVER


def posting_legs(postings: DataFrame) -> DataFrame:
    """One row per posting leg: oper_date, account_rk, debit, credit."""
    none = F.lit(None).cast(MONEY)
    legs = F.array(
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("debet_amount").alias("debit"), none.alias("credit")),
        F.struct(F.col("credit_account_rk").alias("account_rk"), none.alias("debit"), F.col("credit_amount").alias("credit")),
    )
    return postings.select("oper_date", F.inline(legs))


def daily_sums(postings: DataFrame) -> DataFrame:
    """Own-currency turnover per (oper_date, account_rk); a side with no amount is NULL."""
    return (
        posting_legs(postings)
        .groupBy("oper_date", "account_rk")
        .agg(F.sum("debit").cast(MONEY).alias("debet_amount"), F.sum("credit").cast(MONEY).alias("credit_amount"))
    )


def currency_ranges(accounts: DataFrame) -> DataFrame:
    """Per account version, the days it supplies the account's currency.

    Broadcast when its size is checked to be small; otherwise the join to
    the daily sums shuffles on the account.
    """
    ranges = selection_ranges(accounts.select("account_rk", "data_actual_date", "currency_rk"), "account_rk", "data_actual_date")
    # One row per account version, written once to the checkpoint folder so
    # that daily runs reusing the ranges do not recompute the window.
    return checked_broadcast(ranges.select(F.col("account_rk").alias("_acc"), "sel_from", "sel_to", "currency_rk").checkpoint())


def to_roubles(sums: DataFrame, ranges: DataFrame, rates: DataFrame | RateLookup, by_day: bool = False) -> DataFrame:
    """Own-currency sums converted at the rate in force on the day.

    ranges comes from ``currency_ranges``; rates is the loaded rate table or
    a prebuilt RateLookup. With ``by_day``, the rows of a day are brought together
    first, so that rouble amounts, the widest columns, are never shuffled.
    """
    cond = (sums["account_rk"] == F.col("_acc")) & F.col("oper_date").between(F.col("sel_from"), F.col("sel_to"))
    with_currency = sums.join(ranges, cond, "left").drop("_acc", "sel_from", "sel_to")
    if by_day:
        with_currency = with_currency.hint("rebalance", "oper_date")
    priced = with_rate(with_currency, "oper_date", "currency_rk", rates)
    return priced.select(
        "oper_date",
        "account_rk",
        "debet_amount",
        convert_to_roubles(F.col("debet_amount"), F.col("rate")).alias("reduced_cource_debet"),
        "credit_amount",
        convert_to_roubles(F.col("credit_amount"), F.col("rate")).alias("reduced_cource_credit"),
    )


def turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame | RateLookup,
    start: dt.date | None = None,
    end: dt.date | None = None,
    ranges: DataFrame | None = None,
    by_day: bool = False,
) -> DataFrame:
    """The turnover mart rows for the posting days in [start, end] (all days when unbounded).

    postings, accounts and rates are the loaded detail tables (a prebuilt
    RateLookup and currency ranges may be passed to reuse them across
    runs). The day filter is applied first, so it prunes the posting
    table's date partitions. With ``by_day``, the rows of a day lie together, ready
    to be stored by day.
    """
    if start is not None:
        postings = postings.where(F.col("oper_date") >= F.lit(start))
    if end is not None:
        postings = postings.where(F.col("oper_date") <= F.lit(end))
    ranges = ranges if ranges is not None else currency_ranges(accounts)
    out = to_roubles(daily_sums(postings), ranges, rates, by_day)
    return out.select(*[f.name for f in TURNOVER.fields])


def month_sums(turnover_mart: DataFrame) -> DataFrame:
    """The turnover mart's rouble turnover per month and account; a side without any amount is NULL."""
    sums = turnover_mart.groupBy(F.trunc("oper_date", "month").alias("month_start"), "account_rk")
    return sums.agg(F.sum("reduced_cource_debet").cast(ROUBLES).alias("turn_deb"), F.sum("reduced_cource_credit").cast(ROUBLES).alias("turn_cre"))


def changed_days(before: DataFrame, after: DataFrame, through: dt.date) -> list[dt.date]:
    """The days up to ``through`` whose postings differ between two states of the posting table.

    Compares the number of postings and a checksum per day, so no posting is
    shuffled; only the days that differ reach the driver.
    """

    def prints(postings: DataFrame, name: str) -> DataFrame:
        # A null leaves a hash unchanged, so where nulls stand is hashed too.
        row = F.xxhash64(*[x for c in postings.columns for x in (F.col(c), F.col(c).isNull())])
        checksum = F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")))
        return postings.where(F.col("oper_date") <= F.lit(through)).groupBy("oper_date").agg(checksum.alias(name))

    both = prints(before, "old").join(prints(after, "new"), "oper_date", "full")
    return sorted(r[0] for r in both.where("NOT old <=> new").select("oper_date").collect())


def ledger_correspondence(postings: DataFrame, accounts: DataFrame, rates: DataFrame | RateLookup) -> DataFrame:
    """How much moved between each pair of debited and credited ledger accounts, per month.

    Postings are summed per day and pair of accounts first. A hot account still
    meets many partners each day, so debited accounts take their versions in
    sorted ranges (``join_as_of``). Their ledger accounts then replace them in the
    sums, which leaves each credited account few rows a day for its own join.
    Versions and rates are chosen as in the turnover mart; an account without a
    version has a NULL ledger account.
    """
    pairs = postings.groupBy("oper_date", "debet_account_rk", "credit_account_rk").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("debet_amount").cast(MONEY).alias("debet"), F.sum("credit_amount").cast(MONEY).alias("credit")
    )
    versions = accounts.select("account_rk", "data_actual_date", "currency_rk", ledger_prefix("account_number").alias("ledger"))
    lookup = rates if isinstance(rates, RateLookup) else RateLookup(rates)

    debited = lookup.attach(join_as_of(pairs, "debet_account_rk", "oper_date", versions, "account_rk", "data_actual_date", ["currency_rk", "ledger"]), "oper_date", "currency_rk")
    by_ledger = debited.groupBy("oper_date", F.col("ledger").alias("debet_ledger"), "credit_account_rk").agg(
        F.sum("postings").alias("postings"), F.sum(convert_to_roubles(F.col("debet"), F.col("rate"))).alias("debet_rub"), F.sum("credit").cast(MONEY).alias("credit")
    )
    ranges = selection_ranges(versions, "account_rk", "data_actual_date")
    held = (F.col("credit_account_rk") == F.col("account_rk")) & F.col("oper_date").between(F.col("sel_from"), F.col("sel_to"))
    credited = lookup.attach(by_ledger.join(ranges, held, "left"), "oper_date", "currency_rk").withColumn("credit_rub", convert_to_roubles(F.col("credit"), F.col("rate")))

    def total(amount: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,10)").alias(amount)

    return credited.groupBy(F.trunc("oper_date", "month").alias("month_start"), "debet_ledger", F.col("ledger").alias("credit_ledger")).agg(
        F.sum("postings").alias("posting_count"), total("debet_rub"), total("credit_rub")
    )


def _turnover_sql() -> str:
    from ledgerwork.plans.loads import LOAD_POSTINGS_SQL, LOADED_ACCOUNTS_SQL, LOADED_RATES_SQL

    return f"""
WITH p AS ({LOAD_POSTINGS_SQL}),
acc AS ({LOADED_ACCOUNTS_SQL}),
rt AS ({LOADED_RATES_SQL}),
legs AS (
  SELECT oper_date, debet_account_rk AS account_rk, debet_amount AS debit, NULL::DECIMAL(21,2) AS credit FROM p
  UNION ALL
  SELECT oper_date, credit_account_rk, NULL::DECIMAL(21,2), credit_amount FROM p
),
sums AS (
  SELECT oper_date, account_rk, CAST(SUM(debit) AS DECIMAL(21,2)) AS debet_amount, CAST(SUM(credit) AS DECIMAL(21,2)) AS credit_amount
  FROM legs GROUP BY oper_date, account_rk
),
cur AS (
  SELECT s.*, COALESCE(
    (SELECT arg_max(a.currency_rk, a.data_actual_date) FROM acc a WHERE a.account_rk = s.account_rk AND a.data_actual_date <= s.oper_date),
    (SELECT arg_min(a.currency_rk, a.data_actual_date) FROM acc a WHERE a.account_rk = s.account_rk)) AS currency_rk
  FROM sums s
),
priced AS (
  SELECT c.*, (SELECT max(r.reduced_cource) FROM rt r WHERE r.currency_rk = c.currency_rk AND r.data_actual_date <= c.oper_date
                AND (r.data_actual_end_date IS NULL OR c.oper_date <= r.data_actual_end_date)) AS rate
  FROM cur c
)
SELECT oper_date, account_rk, debet_amount,
       CAST(debet_amount * COALESCE(rate, 1) AS DECIMAL(26,10)) AS reduced_cource_debet,
       credit_amount,
       CAST(credit_amount * COALESCE(rate, 1) AS DECIMAL(26,10)) AS reduced_cource_credit
FROM priced
"""


# Reference SQL (DuckDB over the feeds): the turnover mart over all posting days.
TURNOVER_BACKFILL_SQL = _turnover_sql()
# The same for one day, 2018-01-15.
ACCOUNT_TURNOVER_SQL = f"SELECT * FROM ({TURNOVER_BACKFILL_SQL}) WHERE oper_date = DATE '2018-01-15'"


def ledger_turnover_daily(turnover_mart: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily rouble turnover per ledger account and characteristic.

    Each (day, account) row of the turnover mart is attributed to the
    account's version valid that day (the latest-starting one if several):
    its ledger account (first five characters of the number) and its
    characteristic. Rows of accounts with no version valid that day keep a
    NULL ledger account and characteristic, so the day's totals still equal
    the mart's. The join is an equi-join on the account with a date-range
    filter; the mart has at most one row per account and day, so a hot
    account weighs no more than its number of days.
    """
    versions = accounts.select(
        F.col("account_rk").alias("_acc"),
        F.col("data_actual_date").alias("_from"),
        open_ended(F.col("data_actual_end_date")).alias("_to"),
        ledger_prefix("account_number").alias("ledger_account"),
        F.col("char_type").alias("characteristic"),
    )
    cond = (turnover_mart["account_rk"] == F.col("_acc")) & F.col("oper_date").between(F.col("_from"), F.col("_to"))
    matched = turnover_mart.join(versions, cond, "left")
    per_account = matched.groupBy("oper_date", "account_rk").agg(
        F.first("reduced_cource_debet").alias("debit_rub"),
        F.first("reduced_cource_credit").alias("credit_rub"),
        F.max_by(F.struct("ledger_account", "characteristic"), F.col("_from")).alias("_v"),
    )
    return per_account.groupBy("oper_date", F.col("_v.ledger_account").alias("ledger_account"), F.col("_v.characteristic").alias("characteristic")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("debit_rub").cast(ROUBLES).alias("debit_rub"),
        F.sum("credit_rub").cast(ROUBLES).alias("credit_rub"),
    )
