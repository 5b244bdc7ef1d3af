"""Daily account balances: a dense series rolled forward from a snapshot.

Rule, for each day D after the base day B up to the end E: every account
with a version valid on D (the latest-starting one if several) has a row;
its currency comes from that version; with p its balance on D-1 (0 if it
has no row that day), an active account (Cyrillic A) closes at
p + debit - credit and any other at p - debit + credit, missing turnover
counting 0. The rouble balance follows the same rule on rouble turnover and
is never revalued.

Closed form instead of a day-by-day loop: each account has few events (its base
row, the days on which another version comes into force, and its turnover).
They are shuffled once by account and sorted by day, running sums give the
balance after each event, and it then holds until the day before the next one.
Days are generated last, so no step sorts or gathers the dense account x day
rows. A run of consecutive valid days that does not begin on B+1 starts from 0:
what had added up before it is taken off. The same function rolls a month or
the whole span, from the snapshot or from stored mart rows; ``roll_day``
applies the rule itself to a single day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerwork.functions.money import convert_to_roubles
from ledgerwork.operators.rates import RateLookup, with_rate
from ledgerwork.operators.versions import open_ended
from ledgerwork.schemas import ACTIVE, BALANCE, MONEY, ROUBLE_CODES, ROUBLES


def opening_balance(balances: DataFrame, rates: DataFrame, seed: dt.date) -> DataFrame:
    """Balance mart rows of the seed day: the snapshot of that day, converted to roubles.

    Every loaded snapshot row of the seed day is kept, accounts unknown to
    the account table included; the rate is the one in force on the seed
    day for the row's own currency, else 1.
    """
    snap = balances.where(F.col("on_date") == F.lit(seed))
    priced = with_rate(snap, "on_date", "currency_rk", rates)
    return priced.select(
        F.col("on_date").alias("oper_date"),
        "account_rk",
        "currency_rk",
        "balance_out",
        convert_to_roubles(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"),
    )


def held_versions(accounts: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """The version in force per account and range of days in [first, end], as events for ``_rolled``.

    Where versions overlap, the latest-starting one counts. An account has at most one
    version for each start date, so its versions fit in an array.
    """
    lo, hi = F.lit(first), F.lit(end)
    version = F.struct(
        "data_actual_date",
        F.greatest("data_actual_date", lo).alias("from"),
        F.least("data_actual_end_date", hi).alias("to"),
        F.when(F.col("char_type") == F.lit(ACTIVE), 1).otherwise(-1).alias("sign"),
        "currency_rk",
    )
    valid = accounts.where((F.col("data_actual_date") <= hi) & (F.col("data_actual_end_date") >= lo) & (F.col("data_actual_date") <= F.col("data_actual_end_date")))
    known = valid.groupBy("account_rk").agg(F.collect_list(version).alias("versions"))
    changes = F.array_sort(F.array_distinct(F.concat(F.col("versions.from"), F.transform("versions", lambda v: F.date_add(v["to"], 1)))))
    at = lambda day: F.array_max(F.filter("versions", lambda v: day.between(v["from"], v["to"])))
    states = known.select("account_rk", F.transform(changes, lambda day: F.struct(day.alias("day"), at(day).alias("version"))).alias("states"))

    def event(state: Column, i: Column) -> Column:
        until = F.date_sub(F.get("states", i + 1)["day"], 1)
        fresh = (state["day"] > lo) & F.get("states", i - 1)["version"].isNull()
        return F.struct(state["day"].alias("day"), _held(until, state["version"]["sign"], state["version"]["currency_rk"], fresh))

    return states.select("account_rk", F.inline(F.transform("states", event))).where("held.sign IS NOT NULL")


def _held(until: Column, sign: Column, currency: Column, fresh: Column) -> Column:
    """How an account stands from a day on: until when, the sign of a debit, its currency, and whether it starts from 0."""
    return F.struct(until.alias("until"), sign.alias("sign"), currency.alias("currency_rk"), fresh.alias("fresh")).alias("held")


def _moves(turnover: DataFrame, base_day: dt.date, end: dt.date) -> DataFrame:
    """Debit minus credit of the days in (base_day, end], as events for ``_rolled``."""
    return turnover.where((F.col("oper_date") > F.lit(base_day)) & (F.col("oper_date") <= F.lit(end))).select(
        "account_rk",
        F.col("oper_date").alias("day"),
        _less("debet_amount", "credit_amount", MONEY).alias("added"),
        _less("reduced_cource_debet", "reduced_cource_credit", ROUBLES).alias("added_rub"),
    )


def _by_week(spans: DataFrame) -> DataFrame:
    """Spans of days cut where weeks end, with those of a week brought together."""
    week = lambda day: F.floor(F.unix_date(day) / 7).cast("int")
    cut = spans.withColumn("week", F.explode(F.sequence(week(F.col("day")), week(F.col("last"))))).hint("rebalance", "week")
    begin = F.date_from_unix_date(F.col("week") * 7)
    return cut.withColumns({"day": F.greatest("day", begin), "last": F.least("last", F.date_add(begin, 6))}).drop("week")


def _rolled(events: DataFrame, days: Sequence[dt.date] | None = None, by_week: bool = False) -> DataFrame:
    """Balance rows of all days (or the given ones) on which an account is held, from its events.

    events: account_rk, day, held (see ``_held``; null for turnover), added and
    added_rub. Amounts of an event with ``held`` are balances, others get its sign.
    """
    in_order = Window.partitionBy("account_rk").orderBy("day", "moved")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = events.withColumn("moved", F.col("held").isNull()).select("*", F.last("held", ignorenulls=True).over(so_far).alias("now"), F.date_sub(F.lead("day").over(in_order), 1).alias("last"))

    def total(amount: str) -> Column:
        counted = F.when(F.col("day") <= F.col("now.until"), F.col("now.sign") * F.col(amount)).otherwise(0)
        return F.sum(F.when(F.col("moved"), counted).otherwise(F.col(amount))).over(so_far).alias(amount)

    summed = placed.select("account_rk", "day", "moved", "now", F.when(F.col("now").isNotNull(), F.least("now.until", "last")).alias("last"), F.coalesce("held.fresh", F.lit(False)).alias("fresh"), total("added"), total("added_rub"))

    def balance(amount: str) -> Column:
        before = F.last(F.when(F.col("fresh"), F.col(amount)), ignorenulls=True).over(so_far)
        return (F.col(amount) - F.coalesce(before, F.lit(0))).alias(amount)

    spans = summed.select("account_rk", "day", "last", "now.currency_rk", balance("added"), balance("added_rub")).where("day <= last")
    if by_week:
        spans = _by_week(spans)
    wanted = F.sequence("day", "last") if days is None else F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d.between(F.col("day"), F.col("last")))
    return spans.select(
        F.explode(wanted).alias("oper_date"),
        "account_rk",
        "currency_rk",
        F.col("added").cast(MONEY).alias("balance_out"),
        F.col("added_rub").cast(ROUBLES).alias("balance_out_rub"),
    )


def roll_forward(
    base: DataFrame,
    accounts: DataFrame,
    turnover: DataFrame,
    base_day: dt.date,
    end: dt.date,
    include_base: bool = True,
    by_week: bool = False,
) -> DataFrame:
    """Dense balances for the days in (base_day, end], plus the base rows.

    base: balance rows of base_day (the opening snapshot, or stored mart
    rows); accounts: the loaded account versions; turnover: turnover mart
    rows (only days in (base_day, end] are used). With ``by_week``, the rows of a
    week lie together, ready to be stored by day: balances are then shuffled once for
    all days of a week on which they hold.
    """
    start = F.lit(base_day)
    opened = base.where(F.col("oper_date") == start).select(
        "account_rk", F.col("oper_date").alias("day"), _held(start, F.lit(1), F.col("currency_rk"), F.lit(False)), F.col("balance_out").alias("added"), F.col("balance_out_rub").alias("added_rub")
    )
    versions = held_versions(accounts, base_day + dt.timedelta(days=1), end)
    versions = versions.select("*", F.lit(0).cast(MONEY).alias("added"), F.lit(0).cast(ROUBLES).alias("added_rub"))
    out = _rolled(opened.unionByName(versions).unionByName(_moves(turnover, base_day, end), allowMissingColumns=True), by_week=by_week)
    return out if include_base else out.where(F.col("oper_date") > start)


def carry_changes(balances: DataFrame, accounts: DataFrame, changes: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """The stored balances of [first, end] after ``changes`` in the turnover of those days.

    ``changes`` has turnover mart columns. Rolled forward from nothing, they give the
    difference that each of them makes to its day and the later days of the same run
    of valid days; stored rows take it in one join, and no other account is rolled.
    """
    touched = accounts.join(changes.select("account_rk").distinct(), "account_rk", "left_semi")
    none = accounts.sparkSession.createDataFrame([], BALANCE)
    more = roll_forward(none, touched, changes, first - dt.timedelta(days=1), end).where("balance_out != 0 OR balance_out_rub != 0")
    more = more.select("oper_date", "account_rk", F.col("balance_out").alias("more"), F.col("balance_out_rub").alias("more_rub"))
    stored = balances.where(F.col("oper_date").between(F.lit(first), F.lit(end)))
    return stored.join(more, ["oper_date", "account_rk"], "left").select(
        "oper_date",
        "account_rk",
        "currency_rk",
        (F.col("balance_out") + F.coalesce("more", F.lit(0))).cast(MONEY).alias("balance_out"),
        (F.col("balance_out_rub") + F.coalesce("more_rub", F.lit(0))).cast(ROUBLES).alias("balance_out_rub"),
    )


def roll_day(base: DataFrame, accounts: DataFrame, turnover: DataFrame, day: dt.date) -> DataFrame:
    """Balances of ``day`` from the rows of the day before and the day's turnover.

    Versions, balances and turnover meet in one aggregate per account.
    """
    valid = accounts.where(F.lit(day).between(F.col("data_actual_date"), F.col("data_actual_end_date")))
    rows = (
        valid.select("account_rk", F.struct("data_actual_date", "char_type", "currency_rk").alias("version"))
        .unionByName(base.select("account_rk", "balance_out", "balance_out_rub"), allowMissingColumns=True)
        .unionByName(turnover.select("account_rk", "debet_amount", "credit_amount", "reduced_cource_debet", "reduced_cource_credit"), allowMissingColumns=True)
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in rows.columns if c not in ("account_rk", "version")]
    per_account = rows.groupBy("account_rk").agg(F.max("version").alias("version"), *sums).where("version IS NOT NULL")
    sign = F.when(F.col("version.char_type") == F.lit(ACTIVE), 1).otherwise(-1)
    return per_account.select(
        F.lit(day).alias("oper_date"),
        "account_rk",
        "version.currency_rk",
        (F.col("balance_out") + sign * (F.col("debet_amount") - F.col("credit_amount"))).cast(MONEY).alias("balance_out"),
        (F.col("balance_out_rub") + sign * (F.col("reduced_cource_debet") - F.col("reduced_cource_credit"))).cast(ROUBLES).alias("balance_out_rub"),
    )


def balance_backfill(balances: DataFrame, accounts: DataFrame, turnover: DataFrame, rates: DataFrame, seed: dt.date, end: dt.date) -> DataFrame:
    """The balance mart from the seed day through ``end``."""
    return roll_forward(opening_balance(balances, rates, seed), accounts, turnover, seed, end)


def roll_forward_as_written(base: DataFrame, accounts: DataFrame, turnover: DataFrame, base_day: dt.date, end: dt.date, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Balances by the legacy rule, which never checks whether an account is still valid.

    Every account with both a base row and a version, whatever its dates, has a
    row on each day through ``end``: closed accounts stay, accounts opened later
    never appear, and accounts without a version appear on the base day only.
    The latest-starting version decides the sign on all days; the currency is
    the base row's. Rolled like ``roll_forward``. With ``days``, only the rows of
    those days are made.
    """
    sign = F.when(F.col("char_type") == F.lit(ACTIVE), 1).otherwise(-1)
    signs = accounts.groupBy("account_rk").agg(F.max_by(sign, F.col("data_actual_date")).alias("sign"))
    start = F.lit(base_day)
    until = F.when(F.col("sign").isNotNull(), F.lit(end)).otherwise(start)
    opened = base.where(F.col("oper_date") == start).join(signs, "account_rk", "left").select(
        "account_rk", F.col("oper_date").alias("day"), _held(until, F.col("sign"), F.col("currency_rk"), F.lit(False)), F.col("balance_out").alias("added"), F.col("balance_out_rub").alias("added_rub")
    )
    return _rolled(opened.unionByName(_moves(turnover, base_day, end), allowMissingColumns=True), days)


def _less(debit: str, credit: str, dtype: DecimalType) -> Column:
    zero = F.lit(0).cast(dtype)
    return (F.coalesce(debit, zero) - F.coalesce(credit, zero)).cast(dtype)


def currency_revaluation(balances: DataFrame, accounts: DataFrame, rates: DataFrame | RateLookup, first: dt.date, end: dt.date) -> DataFrame:
    """How far the booked rouble balances stand from the rate of each day.

    Per day in [first, end], currency and characteristic, over the accounts in
    foreign currency: the balance, its booked rouble value (which is never
    revalued), its value at the day's rate, and the difference. Without a
    rate in force the last three are NULL; a missing rate never counts as 1.
    """
    lo, hi = F.lit(first), F.lit(end)
    versions = accounts.where(F.col("data_actual_date") <= hi).select(
        "account_rk", "data_actual_date", "data_actual_end_date", F.struct("data_actual_date", "char_type", "currency_code").alias("version")
    )
    valid = F.col("oper_date").between(F.col("data_actual_date"), open_ended(F.col("data_actual_end_date")))
    # Several versions of an account may claim a day: the latest-starting one counts.
    rows = (
        balances.where(F.col("oper_date").between(lo, hi))
        .join(versions, "account_rk")
        .where(valid)
        .groupBy("account_rk", "oper_date", "currency_rk", "balance_out", "balance_out_rub")
        .agg(F.max("version").alias("version"))
        .where(~F.col("version.currency_code").isin(*ROUBLE_CODES))
    )
    sums = rows.groupBy("oper_date", "currency_rk", F.col("version.char_type").alias("char_type")).agg(
        F.sum("balance_out").cast(MONEY).alias("balance_out"), F.sum("balance_out_rub").cast("decimal(38,10)").alias("booked_rub")
    )
    current = (F.col("balance_out") * F.col("rate")).cast("decimal(38,10)")
    return (
        with_rate(sums, "oper_date", "currency_rk", rates)
        .withColumn("current_rub", current)
        .select(
            "oper_date", "currency_rk", "char_type", "balance_out", "booked_rub", "rate", "current_rub",
            (F.col("current_rub") - F.col("booked_rub")).cast("decimal(38,10)").alias("revaluation_rub"),
        )
    )


def expected_accounts_per_day(accounts: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Number of accounts with a valid version on each day of [first, end]."""
    lo, hi = F.lit(first), F.lit(end)
    v = accounts.where((F.col("data_actual_date") <= hi) & (F.col("data_actual_end_date") >= lo))
    days = v.select("account_rk", F.explode(F.sequence(F.greatest("data_actual_date", lo), F.least("data_actual_end_date", hi))).alias("oper_date"))
    return days.groupBy("oper_date").agg(F.count_distinct("account_rk").alias("expected"))


def _opening_balance_sql() -> str:
    from ledgerwork.plans.loads import LOADED_BALANCES_SQL, LOADED_RATES_SQL

    return f"""
WITH b AS ({LOADED_BALANCES_SQL}), rt AS ({LOADED_RATES_SQL})
SELECT b.on_date AS oper_date, b.account_rk, b.currency_rk, b.balance_out,
       CAST(b.balance_out * COALESCE((SELECT max(r.reduced_cource) FROM rt r WHERE r.currency_rk = b.currency_rk AND r.data_actual_date <= b.on_date
            AND (r.data_actual_end_date IS NULL OR b.on_date <= r.data_actual_end_date)), 1) AS DECIMAL(26,10)) AS balance_out_rub
FROM b WHERE b.on_date = DATE '2017-12-31'
"""


# Reference SQL (DuckDB over the feeds): the balance mart rows of the seed day 2017-12-31.
OPENING_BALANCE_SQL = _opening_balance_sql()


def _balance_as_written_sql() -> str:
    from ledgerwork.plans.loads import LOADED_ACCOUNTS_SQL
    from ledgerwork.plans.turnover import TURNOVER_BACKFILL_SQL

    return f"""
WITH base AS ({OPENING_BALANCE_SQL}), t AS ({TURNOVER_BACKFILL_SQL}),
signs AS (SELECT account_rk, arg_max(CASE WHEN char_type = '{ACTIVE}' THEN 1 ELSE -1 END, data_actual_date) AS s FROM ({LOADED_ACCOUNTS_SQL}) GROUP BY account_rk),
days AS (SELECT CAST(d AS DATE) AS oper_date FROM range(DATE '2018-01-01', DATE '2018-07-01', INTERVAL 1 DAY) r(d))
SELECT * FROM base
UNION ALL
SELECT d.oper_date, b.account_rk, any_value(b.currency_rk),
       any_value(b.balance_out) + any_value(s) * (COALESCE(SUM(t.debet_amount), 0) - COALESCE(SUM(t.credit_amount), 0)),
       any_value(b.balance_out_rub) + any_value(s) * (COALESCE(SUM(t.reduced_cource_debet), 0) - COALESCE(SUM(t.reduced_cource_credit), 0))
FROM base b JOIN signs USING (account_rk) CROSS JOIN days d
LEFT JOIN t ON t.account_rk = b.account_rk AND t.oper_date BETWEEN DATE '2018-01-01' AND d.oper_date
GROUP BY d.oper_date, b.account_rk
"""


# Reference SQL (DuckDB over the feeds): daily balances by the legacy rule, through 2018-06-30.
BALANCE_AS_WRITTEN_SQL = _balance_as_written_sql()
