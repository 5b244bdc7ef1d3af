"""Data-quality checks of the detail layer and the raw sources.

Every check is an aggregation or a join that runs where the data is; only
the (small) findings come back. None of them changes a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwork.functions.dates import bad_date
from ledgerwork.functions.text import ledger_prefix, mended
from ledgerwork.operators.rates import rate_calendar
from ledgerwork.operators.size import checked_broadcast
from ledgerwork.operators.versions import open_ended, overlapping_pairs
from ledgerwork.plans.loads import ACCOUNT_NUMBER_SHAPE, CURRENCY_CODE_SHAPE
from ledgerwork.schemas import ACTIVE, DAY_FIRST, ISO, PASSIVE, ROUBLE_CODES

CLIENT_KEY = ["client_rk", "effective_from_date"]


def duplicate_keys(clients: DataFrame, key=CLIENT_KEY) -> DataFrame:
    """Keys occurring in two or more rows, with their row count (NULL keys group together)."""
    return clients.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def dedupe_keep_first(positioned: DataFrame, key=CLIENT_KEY, order=("file_path", "row_index")) -> DataFrame:
    """For each key, the row that comes first in stored order; later rows go.

    ``positioned`` carries the stored-order columns (file path and row index
    within the file). min_by aggregates partially before the shuffle, so a
    key holding a large share of the rows never lands whole in one task.
    """
    cols = [c for c in positioned.columns if c not in order]
    others = [c for c in cols if c not in key]
    first = positioned.groupBy(*key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return first.select(*key, "_row.*").select(*cols)


def _nn(c: str):
    return F.col(c).isNotNull()


def check_constraints(accounts: DataFrame) -> DataFrame:
    """Violations per declared rule of the typed account table, over the raw feed rows."""
    cols = accounts.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    counts = accounts.agg(
        F.count_if(any_null).alias("not_null"),
        F.count_if(bad_date("data_actual_date", ISO) | bad_date("data_actual_end_date", ISO)).alias("date_format"),
        F.count_if(_nn("account_number") & ~F.col("account_number").rlike(ACCOUNT_NUMBER_SHAPE)).alias("account_number"),
        F.count_if(_nn("currency_code") & ~F.col("currency_code").rlike(CURRENCY_CODE_SHAPE)).alias("currency_code"),
        F.count_if(_nn("char_type") & ~F.col("char_type").isin(ACTIVE, PASSIVE)).alias("char_type"),
    )
    dup = (
        accounts.distinct()
        .groupBy("data_actual_date", "account_rk")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("duplicate_key"))
    )
    rules = ["not_null", "date_format", "account_number", "currency_code", "char_type"]
    stacked = counts.select(F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules])).alias("r")).select("r.*")
    return stacked.unionByName(dup.select(F.lit("duplicate_key").alias("rule"), F.col("duplicate_key").cast("bigint").alias("violations")))


# Text date columns of the detail feeds and their declared formats.
DATE_COLUMNS = (
    ("postings", "oper_date", DAY_FIRST),
    ("balances", "on_date", DAY_FIRST),
    ("accounts", "data_actual_date", ISO),
    ("accounts", "data_actual_end_date", ISO),
    ("rates", "data_actual_date", ISO),
    ("rates", "data_actual_end_date", ISO),
    ("ledger_accounts", "start_date", ISO),
    ("ledger_accounts", "end_date", ISO),
)


def date_format_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Checked and failing values per text date column, with the smallest failing text."""
    parts = []
    for table, column, fmt in DATE_COLUMNS:
        c = F.col(column)
        bad = bad_date(c, fmt)
        parts.append(
            feeds[table].agg(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count(c).alias("checked"),
                F.count_if(bad).alias("bad"),
                F.min(F.when(bad, c)).alias("min_bad"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rate_overlap_check(rates: DataFrame) -> DataFrame:
    """Pairs of rate intervals of one currency sharing a day."""
    return overlapping_pairs(rates, "currency_rk", "data_actual_date", "data_actual_end_date")


def account_version_overlaps(accounts: DataFrame) -> DataFrame:
    """Pairs of versions of one account sharing a day."""
    return overlapping_pairs(accounts, "account_rk", "data_actual_date", "data_actual_end_date")


def orphan_account_refs(postings: DataFrame, balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """References to accounts that are unknown or not valid on the row's date.

    References are grouped per (source, side, account, date) first, so a hot
    account contributes one row per day to the version join, however many
    postings it has.
    """
    refs = (
        postings.select(F.lit("posting").alias("source"), F.lit("debit").alias("side"), F.col("debet_account_rk").alias("account_rk"), F.col("oper_date").alias("day"))
        .unionByName(postings.select(F.lit("posting").alias("source"), F.lit("credit").alias("side"), F.col("credit_account_rk").alias("account_rk"), F.col("oper_date").alias("day")))
        .unionByName(balances.select(F.lit("balance").alias("source"), F.lit("snapshot").alias("side"), "account_rk", F.col("on_date").alias("day")))
    )
    per_day = refs.groupBy("source", "side", "account_rk", "day").agg(F.count(F.lit(1)).alias("n"))
    versions = accounts.select(F.col("account_rk").alias("_acc"), "data_actual_date", "data_actual_end_date")
    known = versions.select(F.col("_acc").alias("account_rk")).distinct().withColumn("_known", F.lit(True))
    valid = (
        per_day.select("account_rk", "day")
        .distinct()
        .join(versions, (F.col("account_rk") == F.col("_acc")) & F.col("day").between(F.col("data_actual_date"), F.col("data_actual_end_date")), "left_semi")
        .withColumn("_valid", F.lit(True))
    )
    flagged = per_day.join(known, "account_rk", "left").join(valid, ["account_rk", "day"], "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown")).when(F.col("_valid").isNull(), F.lit("not_valid"))
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("source", "side", "account_rk", "reason")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    )


def unmapped_ledger_accounts(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Account versions whose ledger prefix matches no directory ledger account."""
    known = checked_broadcast(ledger.select(F.col("ledger_account").alias("_ledger")).distinct())
    acc = accounts.select("account_rk", "data_actual_date", ledger_prefix("account_number").alias("ledger_prefix"))
    return acc.join(known, F.expr("try_cast(ledger_prefix as int)") == F.col("_ledger"), "left_anti")


def rate_coverage_check(accounts: DataFrame, rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days on which a foreign currency held by accounts has no rate, or a NULL one."""
    currencies = accounts.where(~F.col("currency_code").isin(*ROUBLE_CODES)).select("currency_rk").distinct()
    grid = currencies.select("currency_rk", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("oper_date"))
    cal = rate_calendar(rates, start, end, check=False).groupBy("currency_rk", "oper_date").agg(
        F.count_if(F.col("reduced_cource").isNotNull()).alias("usable")
    )
    joined = grid.join(cal, ["currency_rk", "oper_date"], "left")
    issue = F.when(F.col("usable").isNull(), F.lit("no_rate")).when(F.col("usable") == 0, F.lit("null_rate"))
    return joined.select("currency_rk", "oper_date", issue.alias("issue")).where(F.col("issue").isNotNull())


def accounts_valid_at(accounts: DataFrame, day: dt.date) -> DataFrame:
    """Each account's version in force on ``day``: the latest-starting valid one."""
    d = F.lit(day)
    live = accounts.where((F.col("data_actual_date") <= d) & (d <= open_ended(F.col("data_actual_end_date"))))
    others = [c for c in accounts.columns if c != "account_rk"]
    best = live.groupBy("account_rk").agg(F.max_by(F.struct(*others), F.col("data_actual_date")).alias("_v"))
    return best.select("account_rk", "_v.*")


# Reference SQL (DuckDB over the feeds): client version keys held by two or more rows.
DUPLICATE_KEYS_SQL = """
SELECT CAST(client_rk AS BIGINT) AS client_rk, CAST(effective_from_date AS DATE) AS effective_from_date, count(*) AS row_count
FROM client_info GROUP BY 1, 2 HAVING count(*) > 1
"""


def misread_texts(table: DataFrame, name: str) -> DataFrame:
    """The distinct texts of a table that mending changes: table_name, column_name, stored_value, mended_value, row_count."""
    texts = [c for c, t in table.dtypes if t == "string"]
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in texts]))
    counted = table.select(pairs).groupBy("column_name", "stored_value").agg(F.count(F.lit(1)).alias("row_count"))
    changes = counted.withColumn("mended_value", mended("stored_value")).where("mended_value != stored_value")
    return changes.select(F.lit(name).alias("table_name"), "column_name", "stored_value", "mended_value", "row_count")


def mended_table(table: DataFrame) -> DataFrame:
    """The table with all its texts mended."""
    return table.select(*[mended(c).alias(c) if t == "string" else F.col(c) for c, t in table.dtypes])
