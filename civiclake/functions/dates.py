"""Date expressions for year/month columns and date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value shapes of date text: ISO day with an optional time of day and
# offset, and day/month/year.  Bare digits such as 2020 or 110001 never match.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
DAY_MONTH_YEAR_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"


def first_of_month(year: Column | str, month: Column | str) -> Column:
    """First day of ``month`` of ``year``; null when either is null or out of range."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    valid = m.between(1, 12) & y.between(1, 9999)
    return F.when(valid, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))


def parse_day_month_year(text: Column | str) -> Column:
    """``dd/MM/yyyy`` text as a date; null unless the whole value is a real date."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))


def parse_date_text(text: Column | str) -> Column:
    """``yyyy-MM-dd`` or ``dd/MM/yyyy`` text as a date, else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd")),
                      parse_day_month_year(c))


def parse_timestamp_text(text: Column | str) -> Column:
    """Date-like text as a naive timestamp keeping the written wall-clock time.

    Accepts an ISO day optionally followed by a time (an offset is ignored,
    the clock reading is kept) or ``dd/MM/yyyy`` at midnight.  Anything else,
    including impossible days such as 2021-02-30, gives null.
    """
    c = F.col(text) if isinstance(text, str) else text
    iso_day_ok = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
    iso = F.when(c.rlike(ISO_DATE_PATTERN) & iso_day_ok, c.try_cast("timestamp_ntz"))
    return F.coalesce(iso, parse_day_month_year(c).cast("timestamp_ntz"))


def is_date_text(text: Column | str) -> Column:
    """Whether text parses under ``parse_timestamp_text`` (false for null)."""
    return F.coalesce(parse_timestamp_text(text).isNotNull(), F.lit(False))


def month_start(date_col: Column | str) -> Column:
    """First day of the month of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, "month")
