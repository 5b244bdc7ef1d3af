"""Strict parsing of the text dates that the feeds send.

A value parses only if it has exactly the declared shape (two-digit day and
month, four-digit year, the exact separator, nothing around it) and names a
real calendar date; anything else is NULL, so callers can quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwork.schemas import DAY_FIRST, ISO

# Exact text shape of each supported date format.
_SHAPES = {
    DAY_FIRST: r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z",
    ISO: r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str) -> Column:
    """The date a text value names in format fmt, or NULL if it names none."""
    c = _col(c)
    # A cast reads ISO dates several times as fast as a date pattern does.
    iso = c if fmt == ISO else F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    return F.when(c.rlike(_SHAPES[fmt]), iso.try_cast("date"))


def bad_date(c: Column | str, fmt: str) -> Column:
    """True for a non-NULL value that is not a real date in format fmt."""
    c = _col(c)
    return c.isNotNull() & parse_date(c, fmt).isNull()


def iso_prefix_date(c: Column | str) -> Column:
    """The ISO date in the first ten characters of a text value.

    Raw sources sometimes append a time of day (' 00:00:00'); the date part
    is what matters for joining versions.
    """
    return parse_date(F.substring(_col(c), 1, 10), ISO)
