"""Account statements: every posting of every account in order, with the balance after it.

A correspondent account can have a large share of all postings, so lines are spread in
ranges of account and day: its days lie in many partitions, and only the lines of one
day are numbered and added up together. The day's closing balance is spread with them,
so lines are shuffled once and are then stored where they lie.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwork.operators.size import checked_broadcast
from ledgerwork.plans.balance import held_versions
from ledgerwork.schemas import MONEY, STATEMENT


def statement_lines(postings: DataFrame) -> DataFrame:
    """Both sides of every posting as a line of its account."""

    def line(side: str, other: str):
        account, counter, amount = f"{side}_account_rk", f"{other}_account_rk", f"{side}_amount"
        return F.struct(F.col(account).alias("account_rk"), F.lit(side == "debet").alias("debit"), F.col(counter).alias("counter_account_rk"), F.col(amount).alias("amount"))

    return postings.select("oper_date", F.inline(F.array(line("debet", "credit"), line("credit", "debet"))))


def closing_of_days(accounts: DataFrame, balances: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """The stored balances of [first, end] as ``amount``, and the sign that a debit had in them."""
    held = held_versions(accounts, first, end)
    # A stored balance has a version in force that day, so those without an active one are passive.
    active = held.where("held.sign = 1").select(F.col("account_rk").alias("_acc"), F.col("day").alias("_from"), F.col("held.until").alias("_to"))
    valid = (F.col("account_rk") == F.col("_acc")) & F.col("oper_date").between(F.col("_from"), F.col("_to"))
    rows = balances.where(F.col("oper_date").between(F.lit(first), F.lit(end))).select("account_rk", "oper_date", F.col("balance_out").alias("amount"))
    return rows.join(checked_broadcast(active), valid, "left").select("account_rk", "oper_date", "amount", F.when(F.col("_acc").isNull(), -1).otherwise(1).alias("sign"))


def account_statement(postings: DataFrame, accounts: DataFrame, balances: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """The statement lines of all accounts for the days [first, end], in the order of account, day and line.

    ``balances`` is the daily balance mart through ``end``. Lines of a day are
    numbered debits first, then by counter account and amount, null amounts last.
    balance_after is null where the mart has no balance of the account that day.
    """
    group = ["account_rk", "oper_date"]
    lines = statement_lines(postings.where(F.col("oper_date").between(F.lit(first), F.lit(end))))
    placed = lines.unionByName(closing_of_days(accounts, balances, first, end), allowMissingColumns=True).repartitionByRange(*group)

    # The closing balance, which is no debit or credit, comes after the day's lines.
    is_line = F.col("debit").isNotNull()
    so_far = Window.partitionBy(*group).orderBy(F.desc_nulls_last("debit"), "counter_account_rk", F.asc_nulls_last("amount")).rowsBetween(Window.unboundedPreceding, 0)
    day = Window.partitionBy(*group)
    moved = F.when(is_line, F.coalesce(F.when(F.col("debit"), F.col("amount")).otherwise(-F.col("amount")), F.lit(0)))
    numbered = placed.select(
        "*", F.count(F.lit(1)).over(so_far).alias("line_no"), F.sum(moved).over(so_far).alias("moved"), F.sum(moved).over(day).alias("total"), F.max(F.when(~is_line, F.col("amount"))).over(day).alias("closing"), F.max("sign").over(day).alias("of_debit")
    )
    after = F.col("closing") - F.col("of_debit") * (F.col("total") - F.col("moved"))
    side = F.when(F.col("debit"), "debit").otherwise("credit")
    return numbered.where(is_line).withColumns({"side": side, "balance_after": after.cast(MONEY)}).select(*STATEMENT.names)
