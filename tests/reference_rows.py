"""Rows of reference SQL, and comparing them with a DataFrame."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb

FEEDS = (
    "postings", "accounts", "balances", "rates", "ledger_accounts", "deal_info", "loan_holiday",
    "product_info", "dict_currency", "rd_account", "rd_account_balance", "client_info",
)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    """Rows of reference SQL run by DuckDB over the feed tables in ``folder``."""
    con = duckdb.connect()
    for name in FEEDS:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, float):
        return round(v, 9)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, expected: list[tuple]) -> None:
    got = as_multiset(tuple(r) for r in df.collect())
    want = as_multiset(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
