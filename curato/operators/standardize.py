"""Column standardisation steps as table-level projections.

Each step takes a table and column names and returns the table with those
columns rewritten by native expressions; absent columns are skipped so the
steps apply to exports that lack some columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.functions.dates import parse_date
from curato.functions.numbers import DOSE, money_number, first_number, plain_number
from curato.functions.text import (
    EXAM_ACRONYMS,
    normalize_category,
    normalize_keep_acronyms,
    scrub_controls,
    strip,
)
from curato.sources.raw import LOADER_COLUMNS


def _present(df: DataFrame, cols: list[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def standardize_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Text dates to dates: year-month-day, else day/month/year, else null."""
    return df.withColumns({c: parse_date(c) for c in _present(df, cols)})


def normalize_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip edge whitespace and title-case."""
    return df.withColumns({c: normalize_category(c) for c in _present(df, cols)})


def normalize_exam_types(df: DataFrame, col: str = "tipo_examen", acronyms: list[str] = EXAM_ACRONYMS) -> DataFrame:
    """Title-case exam types, keeping whole-value acronyms upper case."""
    if col not in df.columns:
        return df
    return df.withColumn(col, normalize_keep_acronyms(col, acronyms))


def trim_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip edge whitespace only; case is kept (units such as mg/dL)."""
    return df.withColumns({c: strip(c) for c in _present(df, cols)})


def standardize_numbers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Money and measure texts to doubles after removing $, ~ and 'aprox'."""
    return df.withColumns({c: money_number(c) for c in _present(df, cols)})


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Plain numeric conversion, failure as null; already numeric columns become double."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: plain_number(c) if types[c] == "string" else F.col(c).cast("double") for c in _present(df, cols)}
    )


def extract_first_number(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the first unsigned number anywhere in ``col``."""
    return df.withColumn(out, first_number(col))


def split_quantity_unit(
    df: DataFrame, col: str = "dosis", value_col: str = "dosis_valor", unit_col: str = "dosis_unidad"
) -> DataFrame:
    """Split a dose such as '2.5 ML' into 2.5 and 'ml'; no match gives two nulls."""
    if col not in df.columns:
        return df
    amount = F.nullif(F.regexp_extract(col, DOSE, 1), F.lit(""))
    unit = F.nullif(F.lower(F.regexp_extract(col, DOSE, 2)), F.lit(""))
    return df.withColumns({value_col: amount.try_cast("double"), unit_col: unit})


def split_range(
    df: DataFrame, col: str = "valor_referencia", min_col: str = "val_ref_min", max_col: str = "val_ref_max"
) -> DataFrame:
    """Split 'min-max' at every '-': piece 1 and piece 2 read as plain numbers."""
    if col not in df.columns:
        return df
    pieces = F.split(F.col(col), "-")
    return df.withColumns(
        {min_col: plain_number(F.get(pieces, 0)), max_col: plain_number(F.get(pieces, 1))}
    )


def scrub_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Delete control characters (tab, LF, CR kept) from text data columns."""
    types = dict(df.dtypes)
    if cols is None:
        cols = [c for c in df.columns if types[c] == "string" and c not in LOADER_COLUMNS]
    return df.withColumns({c: scrub_controls(c) for c in _present(df, cols)})


def fill_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Fill nulls with a per-column label; empty strings are left as they are."""
    present = {c: v for c, v in labels.items() if c in df.columns}
    return df.fillna(present) if present else df
