"""Date parsing and date-derived expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from curato.functions.numbers import round_half_even
from curato.functions.text import col_of

# Reference day for ages and "future" checks. Fixed so results are
# reproducible; pass as_of=datetime.date.today() for wall-clock behaviour.
DEFAULT_AS_OF = dt.date(2025, 1, 1)

ISO_FORMAT = "yyyy-M-d"
DAY_FIRST_FORMAT = "d/M/yyyy"
# Date shapes, by form only (not validity).
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
DMY_SHAPE = r"^\d{2}/\d{2}/\d{4}$"


def parse_date(c: Column | str) -> Column:
    """Read year-month-day, else day/month/year, else null. No trimming.

    A failed parse costs many times a successful one, so each format is tried
    only on texts that have its two separators.
    """
    c = col_of(c)
    return F.when(c.like("%-%-%"), F.try_to_date(c, ISO_FORMAT)).when(c.like("%/%/%"), F.try_to_date(c, DAY_FIRST_FORMAT))


def age_years(birth: Column | str, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Whole days from birth to as_of over 365.25, rounded half to even at 1 decimal."""
    return round_half_even(F.datediff(F.lit(as_of), col_of(birth)) / F.lit(365.25), 1)
