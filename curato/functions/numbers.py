"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curato.functions.text import col_of, strip

# A plain decimal: optional sign, digits with optional point (or point and
# digits), optional exponent, surrounding whitespace allowed. Rejects inf, NaN,
# hex floats and Java suffixes such as 1d, which a bare cast would accept.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Money noise removed before parsing: currency and approximation marks, then
# the word "aprox" in any case together with the whitespace before it.
MONEY_MARKS = r"[$~]"
APROX_WORD = r"(?i)\s*aprox"
# First unsigned number anywhere in a text.
FIRST_NUMBER = r"(\d+\.?\d*)"
# Dose amount and unit, first match anywhere.
DOSE = r"(?i)(\d+\.?\d*)\s*(mg|g|ml)"


def plain_number(c: Column | str) -> Column:
    """Read a plain decimal as double; anything else is null."""
    c = col_of(c)
    return F.when(c.rlike(PLAIN_NUMBER), strip(c).try_cast("double"))


def money_number(c: Column | str) -> Column:
    """Drop '$', '~' and 'aprox', strip, then read a plain decimal (sign kept)."""
    cleaned = F.regexp_replace(F.regexp_replace(col_of(c), MONEY_MARKS, ""), APROX_WORD, "")
    return plain_number(strip(cleaned))


def first_number(c: Column | str) -> Column:
    """First unsigned number anywhere in the text; the sign is lost."""
    return F.nullif(F.regexp_extract(col_of(c), FIRST_NUMBER, 1), F.lit("")).try_cast("double")


def plain_or_first_number(c: Column | str) -> Column:
    """A cell's value for profiling: its plain number, else its first number."""
    return F.coalesce(plain_number(c), first_number(c))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round the scaled double half to even, as NumPy does; clears negative zero."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def numeric_key(c: Column | str) -> Column:
    """A text key such as '756.0' or '756' compared as a number."""
    return plain_number(c)
