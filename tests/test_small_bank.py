"""The jobs on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from small_bank import write_feeds

from ledgerwork import jobs

D = dt.date
JAN, FEB, MAR, APR = (D(2018, m, 1) for m in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory) -> str:
    return write_feeds(spark, str(tmp_path_factory.mktemp("bank")))


def rows(df, *columns) -> set[tuple]:
    """Rows as plain tuples, numbers as floats; repeated rows are an error."""
    found = [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(found) == len(set(found))
    return set(found)


REPORT = [f"{m}_{part}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out") for part in ("rub", "val", "total")]
JANUARY = {
    ("А", "40702", "А", 1000, 0, 1000, 100, 0, 100, 50, 0, 50, 1050, 0, 1050),
    ("А", "42301", "П", 0, 600, 600, 0, 122, 122, 0, 300, 300, 0, 778, 778),
}


def test_report_of_january(spark, bank):
    assert rows(jobs.form101(spark, bank), "chapter", "ledger_account", "characteristic", *REPORT) == JANUARY


@pytest.mark.parametrize("started", ["nothing", "seed", "some days", "a later day"])
def test_report_completes_its_marts_first(spark, bank, started):
    ledger = jobs.Ledger(spark, bank)
    if started != "nothing":
        ledger.seed_balance()
    if started == "some days":
        ledger.marts_through(D(2018, 1, 12))
    if started == "a later day":
        ledger.daily_turnover(D(2018, 2, 5))
        ledger.daily_balance(D(2018, 2, 5))
    assert rows(ledger.build_form101([FEB]), "chapter", "ledger_account", "characteristic", *REPORT) == JANUARY
    assert rows(ledger.build_form101([MAR]), "ledger_account", "balance_out_total") == {("40702", 1057), ("42301", 839)}


def test_reports_of_all_months_follow_from_each_other(spark, bank):
    report = jobs.form101_backfill(spark, bank)
    assert report.count() == 12 and rows(report.where("from_date = '2018-06-01'"), "ledger_account", "balance_out_total") == {("40702", 1054), ("42302", 839)}
    moved = jobs.form101_continuity(spark, bank).where("from_date <= '2018-03-01'").drop("chapter", "characteristic")
    assert rows(moved) == {
        (FEB, "40702", 1050, 0, 0, 1050), (FEB, "42301", 778, 0, 0, 778),
        (MAR, "40702", 1057, 0, 0, 1057), (MAR, "42301", 839, 839, 0, 0), (MAR, "42302", 0, 0, 839, 839),
    }


def test_a_day_is_closed(spark, bank):
    closed = jobs.daily_ledger_close(spark, bank)
    assert rows(closed) == {(D(2018, 3, 15), 1, 101, 1057, 1057), (D(2018, 3, 15), 2, 102, 14, 839), (D(2018, 3, 15), 4, 101, 0, 0)}


def test_loads(spark, bank):
    assert rows(jobs.load_detail_layer(spark, bank)) == {("ft_posting_f", 4, 1), ("ft_balance_f", 3, 0), ("md_account_d", 4, 1), ("md_exchange_rate_d", 2, 0), ("md_ledger_account_s", 3, 0)}
    assert {(f, n) for f, _, n in rows(jobs.quarantine_summary(spark, bank))} == {("postings", 1), ("accounts", 1)}
    assert rows(jobs.load_currencies(spark, bank)) == {(102, D(2017, 1, 1), None, "840", "USD")}
    assert rows(jobs.load_ledger(spark, bank), "chapter", "ledger_account", "characteristic", "start_date") == {("А", n, c, D(2017, 1, 1)) for n, c in ((40702, "А"), (42301, "П"), (42302, "П"))}
    assert rows(jobs.load_raw_sources(spark, bank)) == {("deal_info", 6), ("product_info", 6), ("dict_currency", 1)}
    assert {(t, n) for t, n, _ in rows(jobs.truncate_tables(spark, bank))} == {(t, 0) for t in jobs.RELOAD_TABLES}


def test_checks(spark, bank):
    assert rows(jobs.orphan_account_refs(spark, bank)) == {("posting", "debit", 99, "unknown", 1, D(2018, 6, 15), D(2018, 6, 15))}
    assert rows(jobs.unmapped_ledger_accounts(spark, bank)) == {(4, D(2017, 1, 1), "99999")}
    assert {r for r in rows(jobs.check_constraints(spark, bank)) if r[1]} == {("account_number", 1)}
    assert {r for r in rows(jobs.date_format_audit(spark, bank)) if r[3]} == {("postings", "oper_date", 5, 1, "31.02.2018")}
    assert rows(jobs.snapshot_reconciliation(spark, bank)) == {(1, 1060, 1057, 3)}
    assert rows(jobs.accounts_valid_at(spark, bank), "account_rk", "account_number") == {(1, "40702810000000000001"), (2, "42302840000000000002"), (4, "99999810000000000004")}
    assert rows(jobs.late_posting_days(spark, bank), "oper_date", "late_rows", "latest_seen") == {(D(2018, 1, 20), 1, D(2018, 2, 5))}
    assert rows(jobs.active_accounts_approx(spark, bank)) == {(d, 2) for d in (D(2018, 1, 10), D(2018, 1, 20), D(2018, 2, 5), D(2018, 6, 15))}
    assert jobs.rate_coverage_check(spark, bank).count() == 0
    rolled = jobs.balance_roll_check(spark, bank)
    assert rolled.count() == 12 and rows(rolled.where("account_rk = 1 AND debit + credit != 0").drop("account_rk")) == {
        (JAN, 1000, 100, 50, 1050, 1050, True), (FEB, 1050, 7, 0, 1057, 1057, True), (D(2018, 6, 1), 1057, 0, 3, 1054, 1054, True)
    }


def test_loans(spark, bank):
    mart = rows(jobs.loan_holiday_mart(spark, bank), "deal_rk", "effective_from_date", "product_name", "deal_number", "deal_sum", "loan_holiday_type_cd", "loan_holiday_finish_date")
    # The second deal starts on a date that neither a holiday nor a product version has.
    assert mart == {(1, D(2023, 1, 1), name, "N1", 100, "K", D(2023, 1, 31)) for name in ("Seven", "Siete")} | {(2, None, None, "N2", 300, None, None)}
    assert rows(jobs.row_count_reconciliation(spark, bank)) == {("deal_info", 3, 6), ("product_info", 3, 6), ("loan_holiday_mart", 3, 5)}
    top = jobs.largest_borrowers(spark, bank).where("month_start <= '2023-03-01'")
    assert rows(top) == {
        (D(2023, 1, 1), 1, 5, "Old", "FL", 1, 100, 1.0),
        (D(2023, 2, 1), 1, 6, "Six", "UL", 1, 300, 0.75), (D(2023, 2, 1), 2, 5, None, None, 1, 100, 0.25),
        (D(2023, 3, 1), 1, 6, "Six", "UL", 1, 300, 1.0),
    }
    assert rows(jobs.dedupe_keep_first(spark, bank), "client_rk", "client_name") == {(5, "Old"), (6, "Six")}
    assert {r[0]: r[1:] for r in rows(jobs.raw_duplicate_report(spark, bank))}.keys() == {"deal_info", "product_info", "client_info", "rd_account_balance"}
    assert jobs.effective_date_coverage(spark, bank).count() > 0


def test_openings_are_repaired(spark, bank):
    first, second, fourth = (D(2023, 1, d) for d in (1, 2, 4))
    assert rows(jobs.repair_opening_sum(spark, bank)) == {(1, first, 1, 5), (1, second, 5, 6), (1, fourth, 9, 9), (2, first, None, 3)}
    # A currency that the dictionary lacks is named -1.
    assert rows(jobs.balance_turnover_mart(spark, bank)) == {(1, "Rouble", 9, first, 1, 5), (1, "Rouble", 9, second, 5, 6), (1, "Rouble", 9, fourth, 9, 9), (2, "-1", None, first, None, 3)}


def test_statements_lie_in_order_with_the_balance_after_each_line(spark, bank):
    stored = jobs.account_statement(spark, bank)
    assert [tuple(r)[:2] for r in stored.collect()] == sorted(tuple(r)[:2] for r in stored.collect())
    assert rows(stored.where("account_rk != 2")) == {
        (1, D(2018, 1, 10), 1, "debit", 2, 100, 1100), (1, D(2018, 1, 20), 1, "credit", 2, 50, 1050), (1, D(2018, 2, 5), 1, "debit", 2, 7, 1057),
        (1, D(2018, 6, 15), 1, "credit", 99, 3, 1054), (99, D(2018, 6, 15), 1, "debit", 1, 4, None),
    }
