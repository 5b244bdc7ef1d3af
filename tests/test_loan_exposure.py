"""Loan book on payment holiday, from a few deals made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerwork.plans.loans import loan_holiday_exposure

DEAL = "deal_rk long, product_rk long, deal_sum double, deal_start_date string, effective_from_date string, effective_to_date string"
HOLIDAY = (
    "deal_rk long, loan_holiday_start_date string, loan_holiday_finish_date string, loan_holiday_fact_finish_date string, "
    "loan_holiday_last_possible_date string, effective_from_date string, effective_to_date string"
)


def test_counts_each_deal_once_in_total_and_on_holiday(spark):
    first = (1, 7, 10.005, "2023-01-01", "2023-01-01", "2023-02-28")
    deals = spark.createDataFrame(
        [
            first,
            first[:4] + ("2023-01-01 00:00:00", "2023-02-28"),  # the same row, appended again
            (2, 7, 5.0, "2023-01-01", "2023-02-01", "2023-02-28"),
            (3, 8, 1.0, "2023-01-01", "no date", "2023-02-28"),
        ],
        DEAL,
    )
    holidays = spark.createDataFrame(
        [
            # Two holidays cover 1 February; one planned for longer has ended before it.
            (1, "2023-01-15", "2023-02-01", None, None, "2023-01-01", None),
            (1, "2023-02-01", "2023-03-01", None, None, "2023-01-01", None),
            (2, "2023-01-15", "2023-03-01", "2023-01-31", None, "2023-02-01", None),
        ],
        HOLIDAY,
    )
    rows = sorted(tuple(r) for r in loan_holiday_exposure(deals, holidays).collect())
    assert rows == [
        (dt.date(2023, 1, 1), 7, 1, Decimal("10.01"), 0, Decimal("0.00")),
        (dt.date(2023, 2, 1), 7, 2, Decimal("15.01"), 1, Decimal("10.01")),
    ]
    assert loan_holiday_exposure(deals.limit(0), holidays).count() == 0
