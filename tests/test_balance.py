"""The dense balance mart against a literal day-by-day roll-forward.

The mart is computed in closed form (running sums over runs of valid days);
here each day is rolled from the day before, as the rule is stated, over
the loaded tables as the reference SQL gives them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reference_rows import assert_same_rows, duck_rows
from ledgerwork import jobs
from ledgerwork.plans.balance import OPENING_BALANCE_SQL, roll_forward, roll_forward_as_written
from ledgerwork.plans.loads import LOADED_ACCOUNTS_SQL
from ledgerwork.plans.turnover import TURNOVER_BACKFILL_SQL
from ledgerwork.schemas import ACCOUNT, BALANCE, TURNOVER

SEED, END = dt.date(2017, 12, 31), dt.date(2018, 6, 30)
ACTIVE = "А"


def rolled_by_day(tables: str) -> list[tuple]:
    opening = duck_rows(tables, OPENING_BALANCE_SQL)
    accounts = duck_rows(tables, LOADED_ACCOUNTS_SQL)
    moves = {(r[0], r[1]): r for r in duck_rows(tables, TURNOVER_BACKFILL_SQL)}
    versions: dict[int, list[tuple]] = {}
    for a in accounts:
        versions.setdefault(a[2], []).append(a)
    out = list(opening)
    prev = {r[1]: (r[3], r[4]) for r in opening}
    day = SEED
    while day < END:
        day += dt.timedelta(days=1)
        today = {}
        for rk, vs in versions.items():
            live = [v for v in vs if v[0] <= day <= v[1]]
            if not live:
                continue
            v = max(live, key=lambda x: x[0])
            p, p_rub = prev.get(rk, (Decimal(0), Decimal(0)))
            m = moves.get((day, rk))
            deb, cre = (m[2] or Decimal(0), m[4] or Decimal(0)) if m else (Decimal(0), Decimal(0))
            deb_r, cre_r = (m[3] or Decimal(0), m[5] or Decimal(0)) if m else (Decimal(0), Decimal(0))
            sign = 1 if v[4] == ACTIVE else -1
            bal = p + sign * (deb - cre)
            bal_r = p_rub + sign * (deb_r - cre_r)
            today[rk] = (bal, bal_r)
            out.append((day, rk, v[5], bal, bal_r))
        prev = today
    return out


def test_opening_balance_matches_sql(spark, sf):
    assert_same_rows(jobs.opening_balance(spark, sf), duck_rows(sf, OPENING_BALANCE_SQL))


def test_balance_backfill_matches_day_by_day_roll(spark, sf):
    assert_same_rows(jobs.balance_backfill(spark, sf), rolled_by_day(sf))


@pytest.mark.parametrize("day", [dt.date(2018, 1, 15), dt.date(2018, 3, 1)])
def test_one_day_run_equals_backfill_day(spark, sf, day):
    one = jobs.account_balance(spark, sf, day)
    full = [r for r in rolled_by_day(sf) if r[0] == day]
    assert_same_rows(one, full)


def few_events(spark):
    """Made-up base rows, versions and turnover of three accounts from 31 December on."""
    day = lambda n: SEED + dt.timedelta(days=n)
    version = lambda first, last, rk, kind: (day(first), day(last), rk, "1" * 20, kind, 1, "810")
    accounts = [version(-9, 3, 1, ACTIVE), version(2, 2, 1, "П"), version(6, 400, 1, ACTIVE), version(-9, 400, 2, "П"), version(5, 4, 3, ACTIVE)]
    moves = [(day(n), rk, Decimal(10), Decimal(20), Decimal(3), Decimal(6)) for n in (1, 2, 4, 7) for rk in (1, 2, 3)]
    base = [(SEED, 1, 1, Decimal(100), Decimal(200))]
    return [spark.createDataFrame(rows, schema) for rows, schema in ((base, BALANCE), (accounts, ACCOUNT), (moves, TURNOVER))]


def test_days_are_made_after_the_only_sort(spark, capsys):
    rolled = roll_forward(*few_events(spark), SEED, SEED + dt.timedelta(days=8))
    rolled.explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan and plan.index("explode(") < plan.index("Sort [")
    got = {rk: [(r.oper_date.day, int(r.balance_out)) for r in rolled.orderBy("oper_date").collect() if r.account_rk == rk] for rk in (1, 2, 3)}
    # Account 1 is passive on day 2 and closed on days 4 and 5; account 3 has a version that ends before it starts.
    assert got[1] == [(31, 100), (1, 107), (2, 100), (3, 100), (6, 0), (7, 7), (8, 7)]
    assert got[2] == [(1, -7), (2, -14), (3, -14), (4, -21), (5, -21), (6, -21), (7, -28), (8, -28)] and got[3] == []


def test_legacy_balances_of_some_days(spark):
    end, some = SEED + dt.timedelta(days=8), [SEED, SEED + dt.timedelta(days=5)]
    every = roll_forward_as_written(*few_events(spark), SEED, end)
    chosen = roll_forward_as_written(*few_events(spark), SEED, end, some)
    assert every.count() == 9
    assert sorted(map(tuple, chosen.collect())) == sorted(tuple(r) for r in every.collect() if r.oper_date in some)
