"""Loads of the detail layer: feeds to typed, keyed tables.

Each ``prepare_*`` function is a pure transformation of one feed: it returns
the typed rows that the table should hold (one per key) and the input rows
sent to quarantine with their reason. Rows lacking required fields are
dropped silently, as the feed contract allows. Quarantine reasons, in order
of precedence: null_key, bad_date, bad_format, conflicting_key.

A key with two or more distinct typed rows is never resolved by picking a
winner: every input row of that key goes to quarantine. The check is a
min/max of the row per key, which aggregates partially before the shuffle,
so one hot key costs no more than an ordinary one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwork.functions.dates import bad_date, parse_date
from ledgerwork.functions.money import to_money, to_rate
from ledgerwork.schemas import ACTIVE, DAY_FIRST, ISO, LEDGER_FED, PASSIVE

# Reasons, in order of precedence, and the text shapes of the account feed.
NULL_KEY, BAD_DATE, BAD_FORMAT, CONFLICTING_KEY = "null_key", "bad_date", "bad_format", "conflicting_key"
ACCOUNT_NUMBER_SHAPE = r"\A[0-9]{20}\z"
CURRENCY_CODE_SHAPE = r"\A[0-9]{3}\z"


@dataclass
class LoadResult:
    """Typed rows for the table and the quarantined input rows (with ``reason``)."""

    rows: DataFrame
    rejected: DataFrame


def _reason(*rules: tuple[Column, str]) -> Column:
    """The first rule that holds, as a reason text, else NULL."""
    expr = None
    for cond, name in reversed(rules):
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def _resolve_keys(staged: DataFrame, raw_cols: Sequence[str], typed: Sequence[tuple[str, Column]], key: Sequence[str]) -> LoadResult:
    """Split staged rows (raw columns plus ``reason``) into typed rows and rejects.

    Rows without a reason are typed; identical typed rows count once; a key
    left with two or more distinct rows is rejected whole, repeats included.
    """
    good = staged.where(F.col("reason").isNull()).select(*raw_cols, *[c.alias(f"_t_{n}") for n, c in typed])
    names = [n for n, _ in typed]
    tkey = [f"_t_{k}" for k in key]
    value = F.struct(*[F.col(f"_t_{n}") for n in names if n not in key])
    per_key = good.groupBy(*tkey).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    unique = per_key.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    conflicts = per_key.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*tkey)
    rows = unique.select(
        *[F.col(f"_t_{k}").alias(k) for k in key],
        *[F.col(f"_lo._t_{n}").alias(n) for n in names if n not in key],
    ).select(*names)
    # The conflicting keys grow with the feed, so their size is left to
    # adaptive execution: it broadcasts them when the measured shuffle output
    # is small and keeps the shuffle join otherwise, without an extra pass.
    conflict_rows = good.join(conflicts, tkey, "left_semi").select(*raw_cols, F.lit(CONFLICTING_KEY).alias("reason"))
    rejected = staged.where(F.col("reason").isNotNull()).select(*raw_cols, "reason").unionByName(conflict_rows)
    return LoadResult(rows, rejected)


def prepare_postings(feed: DataFrame) -> LoadResult:
    """Postings: no key, every repeated row is a real posting and stays.

    Dropped: NULL date or either account. Quarantined: a date that is not
    dd.mm.yyyy or names no real day. Amounts become money, rounded half up.
    """
    kept = feed.where(F.col("oper_date").isNotNull() & F.col("debet_account_rk").isNotNull() & F.col("credit_account_rk").isNotNull())
    day = parse_date("oper_date", DAY_FIRST)
    rows = kept.where(day.isNotNull()).select(
        day.alias("oper_date"),
        F.col("credit_account_rk").cast("bigint").alias("credit_account_rk"),
        F.col("debet_account_rk").cast("bigint").alias("debet_account_rk"),
        to_money("credit_amount").alias("credit_amount"),
        to_money("debet_amount").alias("debet_amount"),
    )
    rejected = kept.where(day.isNull()).select(*feed.columns, F.lit(BAD_DATE).alias("reason"))
    return LoadResult(rows, rejected)


def prepare_balances(feed: DataFrame) -> LoadResult:
    """Balance snapshots keyed by (on_date, account_rk).

    Dropped: NULL date or account. Quarantined: a date that is not a real
    dd.mm.yyyy day, and every row of a key with conflicting balances.
    """
    raw = feed.columns
    kept = feed.where(F.col("on_date").isNotNull() & F.col("account_rk").isNotNull())
    staged = kept.withColumn("reason", _reason((bad_date("on_date", DAY_FIRST), BAD_DATE)))
    typed = [
        ("on_date", parse_date("on_date", DAY_FIRST)),
        ("account_rk", F.col("account_rk").cast("bigint")),
        ("currency_rk", F.col("currency_rk").cast("bigint")),
        ("balance_out", to_money("balance_out")),
    ]
    return _resolve_keys(staged, raw, typed, ["on_date", "account_rk"])


def prepare_accounts(feed: DataFrame) -> LoadResult:
    """Account versions keyed by (data_actual_date, account_rk).

    Dropped: a NULL in any of the seven fields. Quarantined: a date that is
    not a real ISO day; an account number that is not 20 ASCII digits, a
    currency code that is not 3 digits, or a characteristic that is not
    exactly Cyrillic A or Pe (no trimming or case folding); conflicting keys.
    """
    raw = feed.columns
    kept = feed.na.drop(how="any", subset=raw)
    staged = kept.withColumn(
        "reason",
        _reason(
            (bad_date("data_actual_date", ISO) | bad_date("data_actual_end_date", ISO), BAD_DATE),
            (
                ~F.col("account_number").rlike(ACCOUNT_NUMBER_SHAPE)
                | ~F.col("currency_code").rlike(CURRENCY_CODE_SHAPE)
                | ~F.col("char_type").isin(ACTIVE, PASSIVE),
                BAD_FORMAT,
            ),
        ),
    )
    typed = [
        ("data_actual_date", parse_date("data_actual_date", ISO)),
        ("data_actual_end_date", parse_date("data_actual_end_date", ISO)),
        ("account_rk", F.col("account_rk").cast("bigint")),
        ("account_number", F.col("account_number")),
        ("char_type", F.col("char_type")),
        ("currency_rk", F.col("currency_rk").cast("bigint")),
        ("currency_code", F.col("currency_code")),
    ]
    return _resolve_keys(staged, raw, typed, ["data_actual_date", "account_rk"])


def prepare_rates(feed: DataFrame) -> LoadResult:
    """Exchange-rate intervals keyed by (data_actual_date, currency_rk).

    Quarantined: a NULL start date or currency (the key), a date that is not
    a real ISO day, conflicting keys. A NULL end stays NULL: open-ended.
    """
    raw = feed.columns
    staged = feed.withColumn(
        "reason",
        _reason(
            (F.col("data_actual_date").isNull() | F.col("currency_rk").isNull(), NULL_KEY),
            (bad_date("data_actual_date", ISO) | bad_date("data_actual_end_date", ISO), BAD_DATE),
        ),
    )
    typed = [
        ("data_actual_date", parse_date("data_actual_date", ISO)),
        ("data_actual_end_date", parse_date("data_actual_end_date", ISO)),
        ("currency_rk", F.col("currency_rk").cast("bigint")),
        ("reduced_cource", to_rate("reduced_cource")),
        ("code_iso_num", F.col("code_iso_num").cast("string")),
    ]
    return _resolve_keys(staged, raw, typed, ["data_actual_date", "currency_rk"])


def prepare_ledger(feed: DataFrame) -> LoadResult:
    """The ledger directory's twelve fed columns keyed by (ledger_account, start_date).

    Dropped: NULL ledger account or start date. Quarantined: a date that is
    not a real ISO day, conflicting keys. Text is compared exactly.
    """
    raw = feed.columns
    kept = feed.where(F.col("ledger_account").isNotNull() & F.col("start_date").isNotNull())
    staged = kept.withColumn("reason", _reason((bad_date("start_date", ISO) | bad_date("end_date", ISO), BAD_DATE)))
    typed = []
    for name, dtype in LEDGER_FED:
        if name in ("start_date", "end_date"):
            typed.append((name, parse_date(name, ISO)))
        else:
            typed.append((name, F.col(name).cast(dtype)))
    return _resolve_keys(staged, raw, typed, ["ledger_account", "start_date"])


def prepare_currencies(feed: DataFrame) -> LoadResult:
    """Currency directory keyed by (currency_rk, data_actual_date).

    Dropped: NULL key. Quarantined: a date that is not a real ISO day,
    conflicting keys.
    """
    raw = feed.columns
    kept = feed.where(F.col("currency_rk").isNotNull() & F.col("data_actual_date").isNotNull())
    staged = kept.withColumn("reason", _reason((bad_date("data_actual_date", ISO) | bad_date("data_actual_end_date", ISO), BAD_DATE)))
    typed = [
        ("currency_rk", F.col("currency_rk").cast("bigint")),
        ("data_actual_date", parse_date("data_actual_date", ISO)),
        ("data_actual_end_date", parse_date("data_actual_end_date", ISO)),
        ("currency_code", F.col("currency_code").cast("string")),
        ("code_iso_char", F.col("code_iso_char").cast("string")),
    ]
    return _resolve_keys(staged, raw, typed, ["currency_rk", "data_actual_date"])


# Feed name -> (preparation, target table) for the daily detail-layer load.
DETAIL_LOADS = {
    "postings": (prepare_postings, "ft_posting_f"),
    "balances": (prepare_balances, "ft_balance_f"),
    "accounts": (prepare_accounts, "md_account_d"),
    "rates": (prepare_rates, "md_exchange_rate_d"),
    "ledger_accounts": (prepare_ledger, "md_ledger_account_s"),
}
# The currency directory comes with some deliveries only.
ALL_LOADS = DETAIL_LOADS | {"currencies": (prepare_currencies, "md_currency_d")}


# Reference SQL (DuckDB, feeds registered as views by name) restating the
# load rules, used by the tests to check the loads and the marts built on them.
LOADED_POSTINGS_SQL = r"""
SELECT CASE WHEN regexp_full_match(oper_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(oper_date, '%d.%m.%Y')::DATE END AS oper_date,
       CAST(credit_account_rk AS BIGINT) AS credit_account_rk,
       CAST(debet_account_rk AS BIGINT) AS debet_account_rk,
       CAST(credit_amount AS DECIMAL(21,2)) AS credit_amount,
       CAST(debet_amount AS DECIMAL(21,2)) AS debet_amount
FROM postings
WHERE oper_date IS NOT NULL AND debet_account_rk IS NOT NULL AND credit_account_rk IS NOT NULL
"""

LOAD_POSTINGS_SQL = f"SELECT * FROM ({LOADED_POSTINGS_SQL}) WHERE oper_date IS NOT NULL"

LOADED_ACCOUNTS_SQL = r"""
WITH typed AS (
  SELECT DISTINCT
         try_strptime(data_actual_date, '%Y-%m-%d')::DATE AS data_actual_date,
         try_strptime(data_actual_end_date, '%Y-%m-%d')::DATE AS data_actual_end_date,
         CAST(account_rk AS BIGINT) AS account_rk, account_number, char_type,
         CAST(currency_rk AS BIGINT) AS currency_rk, currency_code
  FROM accounts
  WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL AND account_rk IS NOT NULL
    AND account_number IS NOT NULL AND char_type IS NOT NULL AND currency_rk IS NOT NULL AND currency_code IS NOT NULL
    AND regexp_full_match(data_actual_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(data_actual_date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(data_actual_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(data_actual_end_date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(account_number, '[0-9]{20}') AND regexp_full_match(currency_code, '[0-9]{3}')
    AND char_type IN ('А', 'П')
)
SELECT * FROM typed
WHERE (data_actual_date, account_rk) IN (SELECT (data_actual_date, account_rk) FROM typed GROUP BY 1 HAVING count(*) = 1)
"""

LOADED_RATES_SQL = r"""
WITH typed AS (
  SELECT DISTINCT
         try_strptime(data_actual_date, '%Y-%m-%d')::DATE AS data_actual_date,
         try_strptime(data_actual_end_date, '%Y-%m-%d')::DATE AS data_actual_end_date,
         CAST(currency_rk AS BIGINT) AS currency_rk,
         CAST(reduced_cource AS DECIMAL(16,8)) AS reduced_cource,
         CAST(code_iso_num AS VARCHAR) AS code_iso_num
  FROM rates
  WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL
    AND regexp_full_match(data_actual_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(data_actual_date, '%Y-%m-%d') IS NOT NULL
    AND (data_actual_end_date IS NULL OR (regexp_full_match(data_actual_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(data_actual_end_date, '%Y-%m-%d') IS NOT NULL))
)
SELECT * FROM typed
WHERE (data_actual_date, currency_rk) IN (SELECT (data_actual_date, currency_rk) FROM typed GROUP BY 1 HAVING count(*) = 1)
"""

LOADED_BALANCES_SQL = r"""
WITH typed AS (
  SELECT DISTINCT try_strptime(on_date, '%d.%m.%Y')::DATE AS on_date, CAST(account_rk AS BIGINT) AS account_rk,
         CAST(currency_rk AS BIGINT) AS currency_rk, CAST(balance_out AS DECIMAL(21,2)) AS balance_out
  FROM balances
  WHERE on_date IS NOT NULL AND account_rk IS NOT NULL
    AND regexp_full_match(on_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND try_strptime(on_date, '%d.%m.%Y') IS NOT NULL
)
SELECT * FROM typed
WHERE (on_date, account_rk) IN (SELECT (on_date, account_rk) FROM typed GROUP BY 1 HAVING count(*) = 1)
"""
