"""Cleaning jobs over a data folder holding the four raw hospital tables.

Each function takes a session and the folder and returns a DataFrame: the
clean tables themselves, and views of what each cleaning step does to the
raw data, so a step can be inspected and tested on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.numbers import round_half_even
from curato.operators.dedupe import dedupe_by_key as keep_first_per_key
from curato.operators.dedupe import drop_exact_duplicates as keep_first_copy
from curato.operators.impute import fit_fill_values, fit_iqr_fences, apply_fill_values, outside_fences
from curato.operators.profile import long_values, stack_tables
from curato.operators.standardize import (
    normalize_exam_types as normalize_exam_types_step,
    scrub_text,
    split_quantity_unit,
    split_range,
    standardize_numbers as standardize_numbers_step,
    trim_columns,
)
from curato.functions.dates import parse_date
from curato.functions.numbers import money_number
from curato.functions.text import normalize_category, scrub_controls
from curato.plans.hospital import (
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    NUMERIC_COLUMNS,
    OUTLIER_COLUMNS,
    PRIMARY_KEYS,
    HospitalRun,
)
from curato.sources.layers import layer_store
from curato.sources.raw import FILE_ORDER, RAW_TABLES, data_columns, read_raw, read_raw_tables
from curato.sources.storage import materialize

AUDIT_SCHEMA = "tabla string, paso string, columna string, conteo bigint"


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean patient table, published as ``pacientes_cleaned``."""
    return HospitalRun(spark, data_dir, store=layer_store(spark, data_dir)).patients.table


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean visit table, published as ``consultas_cleaned`` (checked against clean patients)."""
    return HospitalRun(spark, data_dir, store=layer_store(spark, data_dir)).visits.table


def clean_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean exam table, published as ``examenes_cleaned`` (checked against clean visits)."""
    return HospitalRun(spark, data_dir, store=layer_store(spark, data_dir)).exams.table


def clean_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean prescription table, published as ``medicamentos_cleaned`` (checked against clean visits)."""
    return HospitalRun(spark, data_dir, store=layer_store(spark, data_dir)).prescriptions.table


def clean_cost_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and mean cost (2 decimals) per specialty of the clean visits, cheapest first."""
    visits = HospitalRun(spark, data_dir).visits.table
    return (
        visits.groupBy("especialidad")
        .agg(F.count(F.lit(1)).alias("n_consultas"), round_half_even(F.avg("costo"), 2).alias("costo_medio"))
        .orderBy("costo_medio", "especialidad")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning step did to each table, counted in the run that
    writes the clean tables."""
    run = HospitalRun(spark, data_dir)
    rows = [row for cleaned in run.cleaned().values() for row in cleaned.audit]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering the orphan step, removed and kept, for visits, exams and
    prescriptions (removals cascade from patients)."""
    run = HospitalRun(spark, data_dir)
    rows = []
    for name in ("consultas", "examenes", "medicamentos"):
        before, after = run.cleaned()[name].orphans
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(rows, "tabla string, antes bigint, huerfanos bigint, despues bigint")


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first row per primary key text of each raw table, with the number
    of raw rows holding that key."""
    parts = []
    for name in RAW_TABLES:
        raw = read_raw(spark, data_dir, name)
        key = PRIMARY_KEYS[name]
        kept = keep_first_per_key(raw, key, FILE_ORDER, count_as="n_filas")
        parts.append(kept.select(F.lit(name).alias("tabla"), F.col(key).alias("clave"), "archivo", "fila", "n_filas"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exams without rows repeating an earlier row in every data column."""
    raw = read_raw(spark, data_dir, "examenes")
    return keep_first_copy(raw, data_columns(raw), FILE_ORDER)


def _per_cell(spark: SparkSession, data_dir: str, columns: dict[str, list[str]], rule, out: str) -> DataFrame:
    parts = []
    for name, cols in columns.items():
        raw = read_raw(spark, data_dir, name)
        long = long_values(raw, cols, ["archivo", "fila"])
        parts.append(
            long.select(F.lit(name).alias("tabla"), "columna", "archivo", "fila", F.col("valor").alias("texto"), rule(F.col("valor")).alias(out))
        )
    outdf = parts[0]
    for p in parts[1:]:
        outdf = outdf.unionByName(p)
    return outdf.distinct()


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw date text read as year-month-day, else day/month/year, else null."""
    cols = {t: c for t, c in DATE_COLUMNS.items() if c}
    return _per_cell(spark, data_dir, cols, parse_date, "fecha").drop("columna")


def standardize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw money and measure texts read as numbers after removing $, ~ and 'aprox'."""
    cols = {t: c for t, c in NUMERIC_COLUMNS.items() if c}
    return _per_cell(spark, data_dir, cols, money_number, "valor")


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw category texts stripped and title-cased."""
    return _per_cell(spark, data_dir, CATEGORY_COLUMNS, normalize_category, "valor")


def normalize_exam_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam types title-cased with acronyms kept upper case; units only stripped."""
    raw = read_raw(spark, data_dir, "examenes")
    out = trim_columns(normalize_exam_types_step(raw), ["unidad"])
    return out.select("archivo", "fila", "tipo_examen", "unidad").distinct()


def split_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose texts split into amount and lower-case unit (mg, g, ml)."""
    raw = read_raw(spark, data_dir, "medicamentos")
    return split_quantity_unit(raw).select("archivo", "fila", "dosis", "dosis_valor", "dosis_unidad").distinct()


def split_reference_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference range texts split into minimum and maximum numbers."""
    raw = read_raw(spark, data_dir, "examenes")
    return split_range(raw).select("archivo", "fila", "valor_referencia", "val_ref_min", "val_ref_max").distinct()


def scrub_control_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw cell whose text changes when control characters are removed."""
    parts = []
    for name in RAW_TABLES:
        raw = read_raw(spark, data_dir, name)
        long = long_values(raw, data_columns(raw), ["archivo", "fila"])
        changed = long.select("archivo", "fila", "columna", F.col("valor").alias("antes"), scrub_controls("valor").alias("despues"))
        parts.append(changed.where(F.col("antes") != F.col("despues")).select(F.lit(name).alias("tabla"), "archivo", "fila", "columna", "antes", "despues"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def deduped_numbers(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table with null keys dropped, the first row per key kept and its
    numeric columns parsed; the rows the numeric statistics are fitted on."""
    needed = dict.fromkeys([PRIMARY_KEYS[name], *FILE_ORDER, *NUMERIC_COLUMNS[name]])  # only these are shuffled
    raw = read_raw(spark, data_dir, name).select(*needed)
    kept = keep_first_per_key(raw, PRIMARY_KEYS[name], FILE_ORDER)
    return materialize(standardize_numbers_step(kept, NUMERIC_COLUMNS[name]).select(*NUMERIC_COLUMNS[name]), f"{name}_numbers")


def impute_numeric(spark: SparkSession, data_dir: str, strategy: str = "median") -> DataFrame:
    """Fill value, values filled and non-null count of each numeric column."""
    rows = []
    for name in ("consultas", "examenes", "medicamentos"):
        nums = deduped_numbers(spark, data_dir, name)
        for c, f in fit_fill_values(nums, NUMERIC_COLUMNS[name], strategy).items():
            rows.append((name, c, f.value, f.nulls if f.value is not None else 0, f.n))
    return spark.createDataFrame(rows, "tabla string, columna string, relleno double, imputados bigint, n bigint")


def replace_outliers_iqr(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """IQR fences and replacement median of visit cost and exam result after
    median filling, and how many values each replaces."""
    rows = []
    for name, cols in OUTLIER_COLUMNS.items():
        nums = deduped_numbers(spark, data_dir, name)
        filled = apply_fill_values(nums, fit_fill_values(nums, cols))
        fences = fit_iqr_fences(filled, cols, k)
        got = filled.agg(*[F.count_if(outside_fences(F.col(c), f)) if f.median is not None else F.lit(0) for c, f in fences.items()]).first()
        for i, (c, f) in enumerate(fences.items()):
            rows.append((name, c, f.q1, f.q3, f.median, f.lower, f.upper, got[i]))
    schema = "tabla string, columna string, q1 double, q3 double, mediana double, inferior double, superior double, reemplazados bigint"
    return spark.createDataFrame(rows, schema)


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, data_dir)
