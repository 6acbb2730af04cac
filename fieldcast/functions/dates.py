"""Date text parsing and calendar parts.

Accepted day text is ``YYYY-MM-DD``, optionally followed by a space and a time of day,
naming a real calendar date.  Anything else (``''``, ``unknown``, ``N/A``, ``0000-00-00``,
February 30, ``DD/MM/YYYY``) becomes null.  History logic compares whole days and drops the
time of day; only ``elapsed_days`` counts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_TEXT = r"^(\d{4}-\d{2}-\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c) -> Column:
    """Lenient parse to ``date``: bad or missing text gives null."""
    day_text = F.regexp_extract(_col(c), _DAY_TEXT, 1)
    return day_text.try_cast("date")


def time_of_day(c) -> Column:
    """Time of day of date text as ``HH:mm:ss.SSSSSS``; midnight where none is given."""
    # Text of ten characters is a day alone, which is most of it.
    moment = F.when((F.length(_col(c)) > 10) & _col(c).rlike(_DAY_TEXT), _col(c)).try_cast("timestamp_ntz")
    return F.coalesce(F.date_format(moment, "HH:mm:ss.SSSSSS"), F.lit("00:00:00.000000"))


def elapsed_days(later, earlier) -> Column:
    """Days between two date texts, times of day included, rounded down; null if either is no date."""
    short = (time_of_day(later) < time_of_day(earlier)).cast("int")
    return F.datediff(parse_day(later), parse_day(earlier)) - short


def parse_day_strict(c, what: str = "date") -> Column:
    """Strict parse of ``YYYY-MM-DD``: null stays null, any other bad text fails the job."""
    text = _col(c)
    parsed = F.try_to_timestamp(F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})$", 1), F.lit("yyyy-MM-dd")).cast("date")
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"invalid {what} text: "), text)).cast("date")).otherwise(parsed)


def day_text_or_nat(day) -> Column:
    """Day written ``YYYY-MM-DD``, or ``NaT`` for a null day (used in session keys)."""
    return F.coalesce(_col(day).cast("date").cast("string"), F.lit("NaT"))


def weekday_monday0(day) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(_col(day))


def calendar_parts(day, prefix: str, parts=("month", "dayofweek", "year", "quarter", "week")) -> dict[str, Column]:
    """Named calendar parts of a date column.

    Each is null when the date is null, but for the weekend flag, which is then 0.
    """
    d = _col(day)
    makers = {
        "month": lambda: F.month(d),
        "dayofweek": lambda: weekday_monday0(d),
        "year": lambda: F.year(d),
        "quarter": lambda: F.quarter(d),
        "week": lambda: F.weekofyear(d),
        "dayofyear": lambda: F.dayofyear(d),
        "is_weekend": lambda: F.coalesce(weekday_monday0(d) >= 5, F.lit(False)),
    }
    return {f"{prefix}_{p}": makers[p]().cast("int") for p in parts}
