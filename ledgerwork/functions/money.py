"""Exact decimal handling of money and exchange rates.

Feeds deliver amounts as floating values with at most two decimals. They are
cast to decimals once, at load time (the cast rounds halves away from zero),
and all later arithmetic is exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwork.schemas import MONEY, RATE, ROUBLES

def to_money(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def to_rate(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(RATE)


def convert_to_roubles(amount: Column, rate: Column) -> Column:
    """amount x rate in roubles, exact; a missing rate counts as 1.

    money(21,2) x rate(16,8) is an exact (38,10) product, narrowed to the
    (26,10) rouble type without losing a digit.
    """
    return (amount.cast(MONEY) * F.coalesce(rate.cast(RATE), F.lit(1).cast(RATE))).cast(ROUBLES)
