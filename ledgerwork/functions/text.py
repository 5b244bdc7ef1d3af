"""Text helpers: ledger prefixes, and text in or misread from one-byte code pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code pages that feed files may use besides UTF-8.
CODE_PAGES = ("cp1251", "cp1252")


def upper_half(code_page: str) -> str:
    """The characters of a code page's upper 128 bytes; a byte that it leaves undefined is the control character of that number."""
    decoded = [bytes([b]).decode(code_page, errors="replace") for b in range(0x80, 0x100)]
    return "".join(chr(0x80 + i) if c == "\ufffd" else c for i, c in enumerate(decoded))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_latin1(c: Column | str, code_page: str) -> Column:
    """Text that was read as ISO-8859-1, which keeps each byte as one character, in its own code page."""
    return F.translate(_col(c), upper_half("latin-1"), upper_half(code_page))


def name_from_latin1(name: str, code_page: str) -> str:
    """The same for a header name held on the driver."""
    return name.translate(str.maketrans(upper_half("latin-1"), upper_half(code_page)))


def mended(c: Column | str, misread_as: str = "cp1252", meant: str = "cp1251") -> Column:
    """Text of one code page that was read as another, as it was meant.

    Text with any character that the wrong code page lacks was read correctly and stays.
    """
    text = _col(c)
    wrong = upper_half(misread_as)
    foreign = "[^\\x00-\\x7F" + "".join(f"\\x{{{ord(x):X}}}" for x in wrong) + "]"
    return F.when(text.rlike(foreign), text).otherwise(F.translate(text, wrong, upper_half(meant)))


def ledger_prefix(account_number: Column | str) -> Column:
    """The second-order ledger account: the first five characters of an account number."""
    return F.substring(_col(account_number), 1, 5)
