"""Jobs checked against reference SQL run by DuckDB over the same feeds.

Each pair runs on the smallest scale and on the odd tables (nulls, repeated
rows, repeated keys).
"""

from __future__ import annotations

import pytest

from reference_rows import assert_same_rows, duck_rows
from ledgerwork import jobs
from ledgerwork.operators.rates import DAILY_RATE_CALENDAR_SQL, OverlappingRates
from ledgerwork.plans.continuity import BALANCE_DAY_GAPS_SQL, BALANCE_TURNOVER_VIEW_SQL, CONTINUITY_NEXT_DAY_SQL, CONTINUITY_PREVIOUS_DAY_SQL
from ledgerwork.plans.loads import LOAD_POSTINGS_SQL
from ledgerwork.plans.quality import DUPLICATE_KEYS_SQL
from ledgerwork.plans.turnover import ACCOUNT_TURNOVER_SQL, TURNOVER_BACKFILL_SQL

CASES = {
    "load_postings": (jobs.load_postings, LOAD_POSTINGS_SQL),
    "turnover_backfill": (jobs.turnover_backfill, TURNOVER_BACKFILL_SQL),
    "account_turnover": (jobs.account_turnover, ACCOUNT_TURNOVER_SQL),
    "daily_rate_calendar": (jobs.daily_rate_calendar, DAILY_RATE_CALENDAR_SQL),
    "duplicate_keys": (jobs.duplicate_keys, DUPLICATE_KEYS_SQL),
    "continuity_previous_day": (jobs.continuity_previous_day, CONTINUITY_PREVIOUS_DAY_SQL),
    "continuity_next_day": (jobs.continuity_next_day, CONTINUITY_NEXT_DAY_SQL),
    "balance_day_gaps": (jobs.balance_day_gaps, BALANCE_DAY_GAPS_SQL),
    "balance_turnover_view": (jobs.balance_turnover_view, BALANCE_TURNOVER_VIEW_SQL),
}


# Jobs that price amounts at the rate in force; the odd tables hold open-ended
# rate intervals followed by later ones, which must make these jobs fail.
PRICED = {"turnover_backfill", "account_turnover", "daily_rate_calendar"}


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    job, sql = CASES[name]
    if folder == "odd" and name in PRICED:
        with pytest.raises(OverlappingRates):
            job(spark, tables).collect()
        return
    assert_same_rows(job(spark, tables), duck_rows(tables, sql))
