"""Mixed-precision period text as dates.

Catalogs and extracted files write observation periods as years (``2024``),
months (``2024-02``), days, quarters (``2026-Q1``, ``2025:Q4``), fiscal years
(``2016-17``) and ranges (``2009-2011``).  These expressions turn such text
into a start date, an end date and a grain, entirely with built-in functions
so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.functions.text import col, strip_ws

YEAR_RE = r"^\d{4}$"
MONTH_RE = r"^\d{4}-(0[1-9]|1[0-2])$"
DAY_PREFIX_RE = r"^\d{4}-\d{2}-\d{2}"
QUARTER_RE = r"^\d{4}[-:]Q[1-4]$"
FISCAL_RE = r"^\d{4}-\d{2}$"
RANGE_RE = r"^\d{4}-\d{4}$"
# A text counts as a period when it is one of the shapes above; a day may
# carry a time after a ``T``.
PERIOD_RE = r"^\d{4}(-\d{2}(-\d{2}(T.*)?)?|[-:]Q[1-4]|-\d{4})?$"

# Age thresholds in days and their freshness labels.
FRESHNESS_LABELS = [(30, "Fresh"), (180, "Recent"), (365, "Stale")]
OLDEST_LABEL = "Very Stale"
NO_DATE_LABEL = "No Date"


def _year(t: Column) -> Column:
    return F.substring(t, 1, 4).try_cast("int")


def _month(t: Column) -> Column:
    return F.substring(t, 6, 2).try_cast("int")


def make_date(y, m, d) -> Column:
    """``make_date`` that gives NULL instead of failing on an impossible date."""
    def lit(v):
        return F.lit(v) if isinstance(v, int) else v
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(lit(y), lit(m), lit(d), zero, zero, zero).cast("date")


def _day10(t: Column) -> Column:
    return F.when(t.rlike(DAY_PREFIX_RE), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def _fiscal_second_year(t: Column) -> Column:
    y = _year(t)
    y2 = y - y % 100 + F.substring(t, 6, 2).try_cast("int")
    return F.when(y2 < y, y2 + 100).otherwise(y2)


def period_bounds(c, extended: bool = False) -> Column:
    """``struct<start date, end date, grain string>`` of a period text.

    Default mode reads years, months (01-12) and any text whose first ten
    characters are a valid ``YYYY-MM-DD``.  ``extended`` also reads quarters,
    fiscal years (July 1 to June 30) and year ranges.  A month-shaped text
    such as ``2010-12`` is always a month.  Anything else gives NULLs.
    """
    t = strip_ws(c)
    y = _year(t)
    cases = [
        (t.rlike(YEAR_RE), make_date(y, 1, 1), make_date(y, 12, 31), "year"),
        (t.rlike(MONTH_RE), make_date(y, _month(t), 1),
         F.last_day(make_date(y, _month(t), 1)), "month"),
        (_day10(t).isNotNull(), _day10(t), _day10(t), "day"),
    ]
    if extended:
        q = F.substring(t, 7, 1).try_cast("int")
        cases += [
            (t.rlike(QUARTER_RE), make_date(y, q * 3 - 2, 1),
             F.last_day(make_date(y, q * 3, 1)), "quarter"),
            (t.rlike(FISCAL_RE), make_date(y, 7, 1),
             make_date(_fiscal_second_year(t), 6, 30), "fiscal_year"),
            (t.rlike(RANGE_RE), make_date(y, 1, 1),
             make_date(F.substring(t, 6, 4).try_cast("int"), 12, 31), "range"),
        ]

    start = end = grain = None
    for cond, s, e, g in cases:
        if start is None:
            start, end, grain = F.when(cond, s), F.when(cond, e), F.when(cond, F.lit(g))
        else:
            start, end, grain = start.when(cond, s), end.when(cond, e), grain.when(cond, F.lit(g))
    return F.struct(start.alias("start"), end.alias("end"), grain.alias("grain"))


def period_end(c, extended: bool = False) -> Column:
    return period_bounds(c, extended).getField("end")


def period_start(c, extended: bool = False) -> Column:
    return period_bounds(c, extended).getField("start")


def is_period(c, low: int = 1900, high: int = 2030) -> Column:
    """True when the trimmed text has a period shape and a leading year in range."""
    t = strip_ws(c)
    # Years of four digits compare as text like their numbers.
    return (t.rlike(PERIOD_RE) & F.substring(t, 1, 4).between(f"{low:04}", f"{high:04}")).eqNullSafe(True)


def report_start(c) -> Column:
    """Start of period as a run report prints it.

    Years and valid months give their first day, a valid leading
    ``YYYY-MM-DD`` gives that day, any other text starting with four digits
    gives January 1 of that year.
    """
    t = strip_ws(c)
    y = _year(t)
    return (F.when(t.rlike(YEAR_RE), make_date(y, 1, 1))
            .when(t.rlike(MONTH_RE), make_date(y, _month(t), 1))
            .when(_day10(t).isNotNull(), _day10(t))
            .when(t.rlike(r"^\d{4}"), make_date(y, 1, 1)))


def staleness_label(age_days) -> Column:
    """Freshness label of an age in days; negative ages are fresh."""
    age = col(age_days)
    expr = F.when(age.isNull(), F.lit(NO_DATE_LABEL))
    for bound, label in FRESHNESS_LABELS:
        expr = expr.when(age < bound, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_LABEL))


PERIOD_SHIFT_RE = r"^([+-]?)[Pp]?(\d+)([DdWwMmYy])$"


def shift_by_period(date_col, period_col) -> Column:
    """Move a date by a signed ``[-][P]<n><D|W|M|Y>`` period, printed at its grain.

    Months and years clamp to the month's last day.  A zero or unreadable
    period gives NULL.
    """
    p = strip_ws(period_col)
    ok = p.rlike(PERIOD_SHIFT_RE)
    sign = F.when(F.regexp_extract(p, PERIOD_SHIFT_RE, 1) == "-", F.lit(-1)).otherwise(1)
    n = F.regexp_extract(p, PERIOD_SHIFT_RE, 2).try_cast("int") * sign
    unit = F.upper(F.regexp_extract(p, PERIOD_SHIFT_RE, 3))
    d = col(date_col)
    shifted = (F.when(unit == "D", F.date_format(F.date_add(d, n), "yyyy-MM-dd"))
               .when(unit == "W", F.date_format(F.date_add(d, n * 7), "yyyy-MM-dd"))
               .when(unit == "M", F.date_format(F.add_months(d, n), "yyyy-MM"))
               .when(unit == "Y", F.date_format(F.add_months(d, n * 12), "yyyy")))
    return F.when(ok & (n != 0), shifted)
