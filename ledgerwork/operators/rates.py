"""Exchange rates in force on a day.

Rates arrive as intervals per currency. Rather than joining every fact to
every interval of its currency with a range condition, the intervals are
expanded into a daily calendar (one row per currency and day, bounded by the
number of currencies times the days the rates cover) and facts are matched
with an exact equi-join on (currency, day). The calendar stops at the last date on
which an interval starts, however far ends lie ahead. Each currency has one
interval at most that reaches beyond it, and later days take that one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwork.operators.size import checked_broadcast
from ledgerwork.operators.versions import open_ended
from ledgerwork.schemas import RATE


class OverlappingRates(ValueError):
    """Two rate intervals of one currency cover the same day."""


def rate_bounds(rates: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last date on which a rate interval starts."""
    row = rates.agg(F.min("data_actual_date").alias("lo"), F.max("data_actual_date").alias("hi")).first()
    return row["lo"], row["hi"]


def rate_calendar(rates: DataFrame, start: dt.date | None = None, end: dt.date | None = None, check: bool = True) -> DataFrame:
    """The rate in force per currency and day in [start, end].

    Columns: currency_rk, oper_date, reduced_cource (NULL when the interval's
    rate is NULL), rate_start. Days without an interval give no row. With
    ``check``, two intervals covering one day raise OverlappingRates.
    """
    if start is None or end is None:
        lo, hi = rate_bounds(rates)
        start = start or lo
        end = end or hi
    if start is None or end is None:
        return rates.sparkSession.createDataFrame([], "currency_rk bigint, oper_date date, reduced_cource decimal(16,8), rate_start date")
    lo, hi = F.lit(start), F.lit(end)
    first = F.greatest(F.col("data_actual_date"), lo)
    last = F.least(open_ended(F.col("data_actual_end_date")), hi)
    cal = rates.where(first <= last).select(
        "currency_rk",
        F.explode(F.sequence(first, last)).alias("oper_date"),
        F.col("reduced_cource").cast(RATE).alias("reduced_cource"),
        F.col("data_actual_date").alias("rate_start"),
    )
    if check:
        clash = cal.groupBy("currency_rk", "oper_date").count().where(F.col("count") > 1).limit(1).collect()
        if clash:
            raise OverlappingRates(f"currency {clash[0]['currency_rk']} has two rates on {clash[0]['oper_date']}")
    return cal


class RateLookup:
    """The checked, broadcast-ready daily rate calendar of one rate table.

    Built once (bounds, overlap check and size check run here) and reused
    by every join that needs the rate in force on a day.
    """

    def __init__(self, rates: DataFrame):
        self.lo, self.hi = rate_bounds(rates)
        if self.lo is None:
            self.calendar = self.tail = None
            return
        # Both sides are written once to the checkpoint folder, so the many
        # runs that reuse a lookup read them instead of re-deriving them.
        self.calendar = checked_broadcast(
            rate_calendar(rates, self.lo, self.hi)
            .select(
                F.col("currency_rk").alias("_cal_currency"),
                F.col("oper_date").alias("_cal_day"),
                F.col("reduced_cource").alias("_cal_rate"),
            )
            .checkpoint()
        )
        self.tail = checked_broadcast(
            rates.where(open_ended(F.col("data_actual_end_date")) > F.lit(self.hi))
            .select(
                F.col("currency_rk").alias("_tail_currency"),
                open_ended(F.col("data_actual_end_date")).alias("_tail_end"),
                F.col("reduced_cource").cast(RATE).alias("_tail_rate"),
            )
            .checkpoint()
        )

    def attach(self, facts: DataFrame, day: str, currency: str, out: str = "rate") -> DataFrame:
        """facts with the rate of ``currency`` in force on ``day`` as column ``out``.

        NULL when no interval covers the day or its rate is NULL.
        """
        if self.calendar is None:
            return facts.withColumn(out, F.lit(None).cast(RATE))
        d, c = F.col(day), F.col(currency)
        hi = F.lit(self.hi)
        joined = facts.join(self.calendar, (c == F.col("_cal_currency")) & (d == F.col("_cal_day")), "left").join(
            self.tail, (c == F.col("_tail_currency")) & (d > hi) & (d <= F.col("_tail_end")), "left"
        )
        rate: Column = F.when(d > hi, F.col("_tail_rate")).otherwise(F.col("_cal_rate"))
        return joined.withColumn(out, rate).drop("_cal_currency", "_cal_day", "_cal_rate", "_tail_currency", "_tail_end", "_tail_rate")


def with_rate(facts: DataFrame, day: str, currency: str, rates: "DataFrame | RateLookup", out: str = "rate") -> DataFrame:
    """facts with the rate of ``currency`` in force on ``day`` as column ``out``.

    ``rates`` is the loaded rate table or a prebuilt RateLookup; fails on
    overlapping intervals.
    """
    lookup = rates if isinstance(rates, RateLookup) else RateLookup(rates)
    return lookup.attach(facts, day, currency, out)


def _rate_calendar_sql() -> str:
    from ledgerwork.plans.loads import LOADED_RATES_SQL

    return f"""
WITH rt AS ({LOADED_RATES_SQL}),
days AS (SELECT CAST(d AS DATE) AS oper_date FROM range(DATE '2017-12-31', DATE '2018-07-01', INTERVAL 1 DAY) t(d))
SELECT r.currency_rk, d.oper_date, r.reduced_cource, r.data_actual_date AS rate_start
FROM rt r JOIN days d ON r.data_actual_date <= d.oper_date AND (r.data_actual_end_date IS NULL OR d.oper_date <= r.data_actual_end_date)
"""


# Reference SQL (DuckDB over the feeds): rates in force per currency and day of the ledger span.
DAILY_RATE_CALENDAR_SQL = _rate_calendar_sql()
