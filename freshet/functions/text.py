"""Column expressions for dirty text: trimming, blanks and ordering keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` alone only drops spaces)."""
    return F.btrim(col(c), F.lit(" \t\n\x0b\f\r"))


def clean(c) -> Column:
    """Trimmed text, with an empty result read as NULL."""
    t = strip_ws(c)
    return F.when(t != "", t)


def blank_null(c) -> Column:
    """The text unchanged, but NULL when it is empty after trimming."""
    return F.when(strip_ws(c) != "", col(c))


def strip_quotes(c) -> Column:
    """Trim, then drop surrounding double quotes, then trim again."""
    return strip_ws(F.regexp_replace(strip_ws(c), r'^"+|"+$', ""))


def desc_text(c) -> Column:
    """An ordering key that sorts strings in reverse binary order.

    ``max_by(row, struct(..., desc_text(id)))`` then prefers the least id
    among ties.  Each UTF-8 byte's hex digits are complemented and a
    terminator above every hex digit is appended, so a prefix sorts after
    its extensions, as the least string must.
    """
    return F.concat(F.translate(F.hex(col(c)), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))


def first_year(c, low: int = 1900, high: int = 2099) -> Column:
    """First stand-alone four-digit run between ``low`` and ``high``, as an int."""
    years = F.regexp_extract_all(col(c), F.lit(r"(?<!\d)(\d{4})(?!\d)"), 1)
    ok = F.filter(years, lambda y: (y.cast("int") >= low) & (y.cast("int") <= high))
    return F.try_element_at(ok, F.lit(1)).cast("int")
