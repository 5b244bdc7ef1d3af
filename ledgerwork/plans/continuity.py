"""Day-to-day continuity of stored balances, and its repair.

A day's opening sum (account_in_sum) should equal the closing sum
(account_out_sum) of exactly the previous calendar day. The pair is formed
with a window over each account's days and guarded by the date difference,
so the first day of a run and the day after a gap are never paired. A NULL
on either side leaves the opening as it is. Closings never change, so one
pass repairs everything and a second pass changes nothing.

Each account's history is one window partition (at most one row per day),
so a window is a local sort per account, never a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.operators.size import checked_broadcast
from ledgerwork.schemas import BALANCE_TURNOVER

KEY = ["account_rk", "effective_date"]


def distinct_days(balances: DataFrame) -> DataFrame:
    """One row per (account_rk, effective_date): repeated rows are copies."""
    return balances.dropDuplicates(KEY)


def _corrected(stored, other) -> F.Column:
    both = stored.isNotNull() & other.isNotNull()
    return F.when(both & (stored != other), other).otherwise(stored)


def with_neighbours(balances: DataFrame) -> DataFrame:
    """Days with the previous and next calendar day's sums (NULL when that day is absent)."""
    w = Window.partitionBy("account_rk").orderBy("effective_date")
    prev_date, next_date = F.lag("effective_date").over(w), F.lead("effective_date").over(w)
    return distinct_days(balances).select(
        *KEY,
        "account_in_sum",
        "account_out_sum",
        (F.datediff("effective_date", prev_date) == 1).alias("has_previous"),
        F.lag("account_out_sum").over(w).alias("_prev_out"),
        (F.datediff(next_date, "effective_date") == 1).alias("has_next"),
        F.lead("account_in_sum").over(w).alias("_next_in"),
    )


def continuity_previous_day(balances: DataFrame) -> DataFrame:
    """Each day that has a previous calendar day: its opening, that day's closing, the corrected opening."""
    n = with_neighbours(balances).where(F.col("has_previous"))
    return n.select(
        *KEY,
        "account_in_sum",
        F.col("_prev_out").alias("previous_account_out_sum"),
        _corrected(F.col("account_in_sum"), F.col("_prev_out")).alias("correct_in_sum_today"),
    )


def continuity_next_day(balances: DataFrame) -> DataFrame:
    """Each day that has a next calendar day: its closing, that day's opening, the corrected next opening."""
    n = with_neighbours(balances).where(F.col("has_next"))
    return n.select(
        *KEY,
        "account_out_sum",
        F.col("_next_in").alias("future_account_in_sum"),
        _corrected(F.col("_next_in"), F.col("account_out_sum")).alias("correct_in_sum_future"),
    )


def repaired(balances: DataFrame) -> DataFrame:
    """The balance table with each opening set to the previous day's closing where they disagree."""
    n = with_neighbours(balances)
    fixed = F.when(F.col("has_previous"), _corrected(F.col("account_in_sum"), F.col("_prev_out"))).otherwise(F.col("account_in_sum"))
    return n.select(*KEY, fixed.alias("account_in_sum"), "account_out_sum")


def changed_rows(balances: DataFrame) -> DataFrame:
    """The rows a repair would change, with the old and new opening, for inspection."""
    return continuity_previous_day(balances).where(~F.col("account_in_sum").eqNullSafe(F.col("correct_in_sum_today"))).select(
        *KEY, F.col("account_in_sum").alias("old_account_in_sum"), F.col("correct_in_sum_today").alias("new_account_in_sum")
    )


def balance_turnover(accounts: DataFrame, balances: DataFrame, currencies: DataFrame) -> DataFrame:
    """Accounts with their daily sums and currency name.

    Accounts without balances keep one row with NULL date and sums; balance
    rows of unknown accounts are left out; the currency name is matched on
    the code alone (the dictionary's validity dates are ignored) and is '-1'
    when unknown.
    """
    names = checked_broadcast(currencies.select(F.col("currency_cd").alias("_cd"), "currency_name"))
    joined = accounts.join(balances, "account_rk", "left").join(names, F.col("currency_cd") == F.col("_cd"), "left")
    return joined.select(
        "account_rk",
        F.coalesce(F.col("currency_name"), F.lit("-1")).alias("currency_name"),
        "department_rk",
        "effective_date",
        "account_in_sum",
        "account_out_sum",
    ).select(*[F.col(f.name).cast(f.dataType) for f in BALANCE_TURNOVER.fields])


def balance_day_gaps(balances: DataFrame) -> DataFrame:
    """Runs of missing calendar days inside each account's balance history."""
    w = Window.partitionBy("account_rk").orderBy("effective_date")
    days = balances.select("account_rk", "effective_date").distinct()
    nxt = days.select("account_rk", "effective_date", F.lead("effective_date").over(w).alias("_next"))
    gaps = nxt.where(F.datediff("_next", "effective_date") > 1)
    return gaps.select(
        "account_rk",
        F.date_add("effective_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "effective_date") - 1).cast("int").alias("gap_days"),
    )


# Reference SQL (DuckDB over the feeds) for the continuity views.
_DAYS_SQL = "SELECT DISTINCT account_rk, effective_date, account_in_sum, account_out_sum FROM rd_account_balance"

CONTINUITY_PREVIOUS_DAY_SQL = f"""
WITH b AS ({_DAYS_SQL})
SELECT t.account_rk, t.effective_date, t.account_in_sum, p.account_out_sum AS previous_account_out_sum,
       CASE WHEN t.account_in_sum IS NOT NULL AND p.account_out_sum IS NOT NULL AND t.account_in_sum <> p.account_out_sum
            THEN p.account_out_sum ELSE t.account_in_sum END AS correct_in_sum_today
FROM b t JOIN b p ON p.account_rk = t.account_rk AND p.effective_date = t.effective_date - INTERVAL 1 DAY
"""

CONTINUITY_NEXT_DAY_SQL = f"""
WITH b AS ({_DAYS_SQL})
SELECT t.account_rk, t.effective_date, t.account_out_sum, f.account_in_sum AS future_account_in_sum,
       CASE WHEN t.account_out_sum IS NOT NULL AND f.account_in_sum IS NOT NULL AND t.account_out_sum <> f.account_in_sum
            THEN t.account_out_sum ELSE f.account_in_sum END AS correct_in_sum_future
FROM b t JOIN b f ON f.account_rk = t.account_rk AND f.effective_date = t.effective_date + INTERVAL 1 DAY
"""

BALANCE_DAY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT account_rk, effective_date FROM rd_account_balance),
nxt AS (SELECT account_rk, effective_date, lead(effective_date) OVER (PARTITION BY account_rk ORDER BY effective_date) AS next_date FROM d)
SELECT account_rk, CAST(effective_date + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(next_date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', effective_date, next_date) - 1 AS INTEGER) AS gap_days
FROM nxt WHERE date_diff('day', effective_date, next_date) > 1
"""

BALANCE_TURNOVER_VIEW_SQL = """
SELECT a.account_rk, COALESCE(c.currency_name, '-1') AS currency_name, a.department_rk,
       b.effective_date, b.account_in_sum, b.account_out_sum
FROM rd_account a
LEFT JOIN (SELECT currency_cd, min(currency_name) AS currency_name FROM dict_currency GROUP BY 1) c ON c.currency_cd = a.currency_cd
LEFT JOIN rd_account_balance b ON b.account_rk = a.account_rk
"""
