"""Form 101: the monthly trial balance per ledger account.

For a month, with A the first day after it, FD = A minus one month and
TD = A minus one day: per account, its latest-starting version overlapping
[FD, TD]; its ledger account is the first five characters of the account
number, its chapter comes from that ledger account's directory version with
the latest start overlapping the period (accounts with none are left out),
and its characteristic is the account version's. In roubles: the opening
balance is the balance on FD-1, debit and credit are the turnover sums over
[FD, TD], the closing balance is the balance on TD; missing values are 0.
Rows are per (chapter, ledger account, characteristic), each measure split
into rouble accounts (currency 810 or 643), the others, and all, and rounded
once, after summing, to whole roubles with halves away from zero.

Any number of months is one plan: the periods are a small table joined by
date, so accounts and balances are each read once, and only the balances of
each month's edges (partition pruning on the date-partitioned mart). Turnover
comes as stored sums per month and account, not as daily rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwork.functions.text import ledger_prefix
from ledgerwork.operators.size import checked_broadcast
from ledgerwork.operators.versions import open_ended
from ledgerwork.schemas import F101_MEASURES, FORM101, REPORT_AMOUNT, ROUBLE_CODES, ROUBLES


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift by whole months, clamping to the last day of the target month."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return min(day.replace(year=year, month=month, day=1) + dt.timedelta(days=day.day - 1), nxt - dt.timedelta(days=1))


def period_of(arg: dt.date) -> tuple[dt.date, dt.date]:
    """(FD, TD) for a report argument: the day after the month."""
    return add_months(arg, -1), arg - dt.timedelta(days=1)


def periods_frame(spark: SparkSession, args: Sequence[dt.date]) -> DataFrame:
    rows = [(a, *period_of(a)) for a in args]
    return spark.createDataFrame(rows, "report_arg date, from_date date, to_date date")


def edge_days_of(args: Sequence[dt.date]) -> list[dt.date]:
    """The days whose balances open or close the reports of ``args``."""
    return _needed_days(args)[0]


def _needed_days(args: Sequence[dt.date]) -> tuple[list[dt.date], dt.date, dt.date]:
    edges, lo, hi = [], None, None
    for a in args:
        fd, td = period_of(a)
        edges += [fd - dt.timedelta(days=1), td]
        lo = fd if lo is None else min(lo, fd)
        hi = td if hi is None else max(hi, td)
    return sorted(set(edges)), lo, hi


def _latest(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` per ``keys`` (one aggregation, no self-join)."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_v")).select(*keys, "_v.*")


def _measures(flag: Column, values: dict[str, Column]) -> list[Column]:
    zero = F.lit(0).cast(ROUBLES)
    out = []
    for name, v in values.items():
        out.append(F.sum(F.when(flag, v).otherwise(zero)).alias(f"{name}_rub"))
        out.append(F.sum(F.when(~flag, v).otherwise(zero)).alias(f"{name}_val"))
        out.append(F.sum(v).alias(f"{name}_total"))
    return out


def _finish(report: DataFrame, scale_type=REPORT_AMOUNT) -> DataFrame:
    cols = [F.col(c) for c in ("from_date", "to_date", "chapter", "ledger_account", "characteristic")]
    for m in F101_MEASURES:
        cols.append(F.col(m).cast(scale_type).alias(m))
        cols.append(F.lit(None).cast(scale_type).alias(f"r_{m}"))
    return report.select(*cols).select(*[f.name for f in FORM101.fields])


def reported_accounts(accounts: DataFrame, ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """Which report row each account belongs to in each period: from_date, to_date, account_rk, chapter,
    ledger_account, characteristic and is_rub."""
    # Account version per period: the latest-starting one overlapping it.
    acc = accounts.join(
        periods,
        (F.col("data_actual_date") <= F.col("to_date")) & (open_ended(F.col("data_actual_end_date")) >= F.col("from_date")),
    ).select("from_date", "to_date", "account_rk", "data_actual_date", "account_number", "char_type", "currency_code")
    acc = _latest(acc, ["from_date", "account_rk"], "data_actual_date").select(
        "from_date",
        "to_date",
        "account_rk",
        ledger_prefix("account_number").alias("ledger_account"),
        F.col("char_type").alias("characteristic"),
        F.col("currency_code").isin(*ROUBLE_CODES).alias("is_rub"),
    )
    # Directory version per period and ledger account.
    chapters = ledger.join(
        periods,
        (F.col("start_date") <= F.col("to_date")) & (open_ended(F.col("end_date")) >= F.col("from_date")),
    ).select("from_date", F.col("ledger_account").alias("ledger_int"), "start_date", "chapter")
    chapters = checked_broadcast(_latest(chapters, ["from_date", "ledger_int"], "start_date").select("from_date", "ledger_int", "chapter"))
    return acc.join(chapters, (acc["from_date"] == chapters["from_date"]) & (F.expr("try_cast(ledger_account as int)") == F.col("ledger_int"))).drop(
        chapters["from_date"]
    ).drop("ledger_int")


def form101(
    accounts: DataFrame,
    ledger: DataFrame,
    balances: DataFrame,
    month_turnover: DataFrame,
    args: Sequence[dt.date],
) -> DataFrame:
    """Report rows for each argument in ``args`` (the first day after each month).

    accounts and ledger are the loaded detail tables, balances is the balance
    mart, and month_turnover has the turnover mart's sums per month and account.
    """
    spark = accounts.sparkSession
    if any(a.day != 1 for a in args):
        raise ValueError("a report covers a whole month: give the first day after it")
    periods = checked_broadcast(periods_frame(spark, args))
    edge_days, _, _ = _needed_days(args)

    acc = reported_accounts(accounts, ledger, periods)
    # Balances on the day before each period and on its last day.
    edges = balances.where(F.col("oper_date").isin(edge_days)).select("oper_date", "account_rk", "balance_out_rub")
    opening = edges.join(periods, F.col("oper_date") == F.date_sub(F.col("from_date"), 1)).select(
        "from_date", "account_rk", F.col("balance_out_rub").alias("balance_in")
    )
    closing = edges.join(periods, F.col("oper_date") == F.col("to_date")).select(
        "from_date", "account_rk", F.col("balance_out_rub").alias("balance_out")
    )
    months = [period_of(a)[0] for a in args]
    moves = month_turnover.where(F.col("month_start").isin(months)).withColumnRenamed("month_start", "from_date")
    per_account = acc.join(opening, ["from_date", "account_rk"], "left").join(closing, ["from_date", "account_rk"], "left").join(
        moves, ["from_date", "account_rk"], "left"
    )
    zero = F.lit(0).cast(ROUBLES)
    values = {m: F.coalesce(F.col(m), zero) for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")}
    report = per_account.groupBy("from_date", "to_date", "chapter", "ledger_account", "characteristic").agg(*_measures(F.col("is_rub"), values))
    return _finish(report)


def form101_as_written(
    accounts: DataFrame,
    ledger: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    args: Sequence[dt.date],
) -> DataFrame:
    """The legacy report's own joins, for reconciling with numbers it produced.

    Differences from ``form101``, reproduced on purpose: only account
    versions that start inside the period are reported; the directory is
    joined on the ledger account without its dates (every version
    multiplies rows); only rouble accounts are kept, by an inner join to
    all their versions, so every foreign-currency column is 0; accounts
    lacking an opening or a closing balance are dropped; balances count once
    per day with turnover; with no turnover the rouble turnover is 0 while the
    total is NULL. ``balances`` are those of the legacy rule
    (``balance.roll_forward_as_written``); only ``edge_days_of(args)`` are read.
    """
    spark = accounts.sparkSession
    periods = checked_broadcast(periods_frame(spark, args))
    edge_days, lo, hi = _needed_days(args)
    led_acc = accounts.join(periods, F.col("data_actual_date").between(F.col("from_date"), F.col("to_date"))).select(
        "from_date",
        "to_date",
        "account_rk",
        F.col("char_type").alias("characteristic"),
        F.expr("try_cast(substring(account_number, 1, 5) as int)").alias("ledger_int"),
    )
    directory = ledger.select(F.col("ledger_account").alias("ledger_int"), "chapter")
    rub_acc = accounts.where(F.col("currency_code").isin(*ROUBLE_CODES)).select("account_rk")
    # Both balances of a month in one pass, so that the series is rolled once.
    sides = periods.select("from_date", F.date_sub("from_date", 1).alias("oper_date"), F.lit(True).alias("opens")).unionAll(periods.select("from_date", "to_date", F.lit(False)))
    rub = F.col("balance_out_rub")
    edges = balances.where(F.col("oper_date").isin(edge_days)).join(F.broadcast(sides), "oper_date").groupBy("from_date", "account_rk")
    held = edges.agg(F.count(F.lit(1)).alias("sides"), F.max(F.when(F.col("opens"), rub)).alias("balance_in"), F.max(F.when(~F.col("opens"), rub)).alias("balance_out"))
    moves = (
        turnover.where(F.col("oper_date").between(F.lit(lo), F.lit(hi)))
        .join(periods.select("from_date", "to_date"), F.col("oper_date").between(F.col("from_date"), F.col("to_date")))
        .groupBy("from_date", "account_rk")
        .agg(F.count(F.lit(1)).cast("int").alias("days"), F.sum("reduced_cource_debet").cast(ROUBLES).alias("debit"), F.sum("reduced_cource_credit").cast(ROUBLES).alias("credit"))
    )
    rows = (
        led_acc.join(directory, "ledger_int")
        .join(rub_acc, "account_rk")
        .join(held.where("sides = 2").drop("sides"), ["from_date", "account_rk"])
        .join(moves, ["from_date", "account_rk"], "left")
    )
    zero = F.lit(0).cast(ROUBLES)
    days = F.coalesce("days", F.lit(1))
    rows = rows.withColumn("balance_in", F.col("balance_in") * days).withColumn("balance_out", F.col("balance_out") * days)
    report = rows.groupBy("from_date", "to_date", "chapter", F.col("ledger_int").cast("string").alias("ledger_account"), "characteristic").agg(
        F.sum("balance_in").alias("balance_in_rub"),
        F.sum(zero).alias("balance_in_val"),
        F.sum("balance_in").alias("balance_in_total"),
        F.coalesce(F.sum("debit"), zero).alias("turn_deb_rub"),
        F.sum(zero).alias("turn_deb_val"),
        F.sum("debit").alias("turn_deb_total"),
        F.coalesce(F.sum("credit"), zero).alias("turn_cre_rub"),
        F.sum(zero).alias("turn_cre_val"),
        F.sum("credit").alias("turn_cre_total"),
        F.sum("balance_out").alias("balance_out_rub"),
        F.sum(zero).alias("balance_out_val"),
        F.sum("balance_out").alias("balance_out_total"),
    )
    return _finish(report)


def reconcile_as_written(report: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per month and ledger account, each measure of the report minus the legacy report's.

    A ledger account that only one of the two has counts as 0 in the other;
    ``in_form101`` and ``in_legacy`` say which has it.
    """

    def side(rows: DataFrame, here: bool) -> DataFrame:
        sign = 1 if here else -1
        measures = [(F.coalesce(F.col(m), F.lit(0)) * sign).cast(REPORT_AMOUNT).alias(m) for m in F101_MEASURES]
        return rows.select("from_date", "ledger_account", F.lit(here).alias("in_form101"), F.lit(not here).alias("in_legacy"), *measures)

    return (
        side(report, True)
        .unionByName(side(legacy, False))
        .groupBy("from_date", "ledger_account")
        .agg(
            F.bool_or("in_form101").alias("in_form101"),
            F.bool_or("in_legacy").alias("in_legacy"),
            *[F.sum(m).cast(REPORT_AMOUNT).alias(m) for m in F101_MEASURES],
        )
    )


def changed_measures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report rows with a measure that differs between two states of the report table, as after minus before.

    A row that only one of the two has counts as 0 in the other.
    """
    head = ["from_date", "chapter", "ledger_account", "characteristic"]
    taken = before.select(*head, *[(-F.col(m)).alias(m) for m in F101_MEASURES])
    sums = after.select(*head, *F101_MEASURES).unionByName(taken).groupBy(*head).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(REPORT_AMOUNT).alias(m) for m in F101_MEASURES])
    return sums.where(" OR ".join(f"{m} != 0" for m in F101_MEASURES))


def form101_continuity(accounts: DataFrame, ledger: DataFrame, balances: DataFrame, args: Sequence[dt.date]) -> DataFrame:
    """How each report's opening balances follow from the closing ones of the month before.

    Per month after the first of ``args`` and report row: the balances of the
    accounts that belonged to the row in the month before, of those that left it,
    of those that joined it, and of those that belong to it now, all as they stood
    between the two months. Accounts move when they are reclassified, opened or closed.
    """
    spark = accounts.sparkSession
    months = [period_of(a)[0] for a in sorted(args)]
    row = F.struct("chapter", "ledger_account", "characteristic")
    known = reported_accounts(accounts, ledger, checked_broadcast(periods_frame(spark, args))).select("from_date", "account_rk", row.alias("row"))
    now = known.where(F.col("from_date").isin(months[1:])).withColumnRenamed("row", "now")
    before = known.where(F.col("from_date").isin(months[:-1])).select(F.add_months("from_date", 1).alias("from_date"), "account_rk", F.col("row").alias("before"))
    edges = balances.where(F.col("oper_date").isin([m - dt.timedelta(days=1) for m in months[1:]]))
    edges = edges.select(F.date_add("oper_date", 1).alias("from_date"), "account_rk", F.col("balance_out_rub").alias("amount"))
    both = now.join(before, ["from_date", "account_rk"], "full").join(edges, ["from_date", "account_rk"], "left")
    zero, amount = F.lit(0).cast(ROUBLES), F.coalesce("amount", F.lit(0).cast(ROUBLES))
    moved = F.when(~F.col("now").eqNullSafe(F.col("before")), amount).otherwise(zero)

    def part(of: str, sums: dict[str, Column]) -> Column:
        return F.struct(F.col(of).alias("row"), *[sums.get(c, zero).alias(c) for c in ("previous_out_total", "left_total", "joined_total", "balance_in_total")])

    parts = F.array(part("before", {"previous_out_total": amount, "left_total": moved}), part("now", {"joined_total": moved, "balance_in_total": amount}))
    sums = both.select("from_date", F.inline(parts)).where("row IS NOT NULL").groupBy("from_date", "row")
    totals = sums.agg(*[F.sum(c).cast("decimal(38,10)").alias(c) for c in ("previous_out_total", "left_total", "joined_total", "balance_in_total")])
    return totals.select("from_date", "row.*", "previous_out_total", "left_total", "joined_total", "balance_in_total")


def retype_copy(exported: DataFrame) -> DataFrame:
    """An exported report (every field text) typed for the copy table.

    Dates parse as ISO; chapter, ledger account and characteristic are cut
    to 1, 5 and 1 characters; measures become decimal(23,1), halves away
    from zero; identical rows count once.
    """
    from ledgerwork.functions.dates import parse_date
    from ledgerwork.schemas import FORM101_COPY, ISO, REPORT_COPY_AMOUNT

    cols = [
        parse_date("from_date", ISO).alias("from_date"),
        parse_date("to_date", ISO).alias("to_date"),
        F.substring("chapter", 1, 1).alias("chapter"),
        F.substring("ledger_account", 1, 5).alias("ledger_account"),
        F.substring("characteristic", 1, 1).alias("characteristic"),
    ]
    for m in F101_MEASURES:
        cols.append(F.col(m).cast(REPORT_COPY_AMOUNT).alias(m))
        cols.append(F.col(f"r_{m}").cast(REPORT_COPY_AMOUNT).alias(f"r_{m}"))
    return exported.select(*cols).select(*[f.name for f in FORM101_COPY.fields]).distinct()
