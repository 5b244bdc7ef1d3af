"""Reconciliations of the balance mart with its own inputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.operators.size import checked_broadcast
from ledgerwork.plans.form101 import periods_frame
from ledgerwork.schemas import ACTIVE, MONEY


def balance_roll_check(accounts: DataFrame, balances: DataFrame, turnover: DataFrame, args: Sequence[dt.date]) -> DataFrame:
    """Per month and stable account: does closing equal opening +/- the month's turnover?

    Accounts: exactly one version, valid on every day from the day before
    the month through its last day. Amounts are in the account's currency;
    a missing opening or turnover counts 0.
    """
    spark = accounts.sparkSession
    periods = checked_broadcast(periods_frame(spark, args).select("from_date", "to_date"))
    single = accounts.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("data_actual_date").alias("v_from"),
        F.first("data_actual_end_date").alias("v_to"),
        F.first("char_type").alias("char_type"),
    ).where(F.col("_n") == 1)
    stable = single.join(periods, (F.col("v_from") <= F.date_sub("from_date", 1)) & (F.col("v_to") >= F.col("to_date"))).select(
        "from_date", "to_date", "account_rk", "char_type"
    )
    opening = balances.join(periods, F.col("oper_date") == F.date_sub("from_date", 1)).select("from_date", "account_rk", F.col("balance_out").alias("opening"))
    closing = balances.join(periods, F.col("oper_date") == F.col("to_date")).select("from_date", "account_rk", F.col("balance_out").alias("closing"))
    moves = (
        turnover.join(periods, F.col("oper_date").between(F.col("from_date"), F.col("to_date")))
        .groupBy("from_date", "account_rk")
        .agg(F.sum("debet_amount").alias("debit"), F.sum("credit_amount").alias("credit"))
    )
    zero = F.lit(0).cast(MONEY)
    rows = stable.join(opening, ["from_date", "account_rk"], "left").join(closing, ["from_date", "account_rk"], "left").join(moves, ["from_date", "account_rk"], "left")
    o, d, c = (F.coalesce(F.col(x), zero).cast(MONEY) for x in ("opening", "debit", "credit"))
    expected = F.when(F.col("char_type") == F.lit(ACTIVE), o + d - c).otherwise(o - d + c).cast(MONEY)
    out = rows.select(
        F.col("from_date").alias("month_start"),
        "account_rk",
        o.alias("opening"),
        d.alias("debit"),
        c.alias("credit"),
        F.col("closing").cast(MONEY).alias("closing"),
        expected.alias("expected"),
    )
    return out.withColumn("balanced", F.col("closing").eqNullSafe(F.col("expected")))


def snapshot_reconciliation(balances: DataFrame, mart: DataFrame, day: dt.date) -> DataFrame:
    """Snapshot rows of ``day`` against the mart's computed balance for the same account."""
    snap = balances.where(F.col("on_date") == F.lit(day)).select("account_rk", F.col("balance_out").alias("snapshot_balance"))
    computed = mart.where(F.col("oper_date") == F.lit(day)).select("account_rk", F.col("balance_out").alias("mart_balance"))
    joined = snap.join(computed, "account_rk", "left")
    return joined.select(
        "account_rk",
        "snapshot_balance",
        "mart_balance",
        (F.col("snapshot_balance") - F.col("mart_balance")).cast("decimal(22,2)").alias("difference"),
    )
