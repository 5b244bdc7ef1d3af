"""Column expressions shared by the loads, marts and checks."""

from ledgerwork.functions.dates import bad_date, iso_prefix_date, parse_date
from ledgerwork.functions.money import convert_to_roubles, to_money, to_rate
from ledgerwork.functions.text import from_latin1, ledger_prefix

__all__ = [
    "bad_date",
    "convert_to_roubles",
    "from_latin1",
    "iso_prefix_date",
    "ledger_prefix",
    "parse_date",
    "to_money",
    "to_rate",
]
