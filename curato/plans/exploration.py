"""Exploratory profile of the four raw tables, before any cleaning.

Each function takes a session and a data folder holding the raw tables and
returns a DataFrame with one row per table and column (or value); nothing is
printed or plotted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.dates import DEFAULT_AS_OF
from curato.functions.numbers import first_number, numeric_key, plain_number
from curato.functions.text import normalize_category
from curato.operators import aggregate as agg
from curato.operators import profile as prof
from curato.operators.relate import lookup_join, orphan_report as orphan_audit
from curato.plans.hospital import DATE_COLUMNS
from curato.sources.raw import RAW_TABLES, read_raw, read_raw_tables

# Columns meant to be numeric in each raw table.
NUMERIC_INTENT = {
    "pacientes": ["id_paciente"],
    "consultas": ["id_consulta", "id_paciente", "id_medico", "costo"],
    "examenes": ["id_examen", "id_consulta", "resultado"],
    "medicamentos": ["id_prescripcion", "id_consulta", "duracion_dias", "costo_unitario"],
}
# Child column, child table, parent table and key of each relation.
RELATIONS = [
    ("consultas.id_paciente", "consultas", "id_paciente", "pacientes", "id_paciente"),
    ("examenes.id_consulta", "examenes", "id_consulta", "consultas", "id_consulta"),
    ("medicamentos.id_consulta", "medicamentos", "id_consulta", "consultas", "id_consulta"),
]


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _date_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, data_dir, t) for t, cols in DATE_COLUMNS.items() if cols}


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and each column's position and type, per raw table."""
    return prof.stack_tables(read_raw_tables(spark, data_dir), prof.describe_schema)


def preview_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first and last five rows of each raw table in file order."""
    return prof.stack_tables(read_raw_tables(spark, data_dir), prof.preview)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and blank texts per raw column, most affected first."""
    return prof.stack_tables(read_raw_tables(spark, data_dir), prof.null_profile).orderBy(F.desc("total"), "tabla", "columna")


def missing_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing raw cell by table, archivo, fila and column."""
    return prof.stack_tables(read_raw_tables(spark, data_dir), prof.missing_mask)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and repeated keys per raw table, with the first repeated keys."""
    return prof.stack_tables(read_raw_tables(spark, data_dir), prof.duplicate_profile)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw and normalised values per raw text column."""
    return prof.stack_tables(read_raw_tables(spark, data_dir), prof.category_profile)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of normalised values per raw text column."""
    return prof.stack_tables(read_raw_tables(spark, data_dir), prof.value_frequencies)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable cells and summary statistics of the columns meant to be numeric."""
    tables = read_raw_tables(spark, data_dir)
    return _stack([prof.numeric_profile(tables[t], t, cols) for t, cols in NUMERIC_INTENT.items()])


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score and IQR outlier counts of the columns meant to be numeric."""
    tables = read_raw_tables(spark, data_dir)
    return _stack([prof.outlier_counts(tables[t], t, cols) for t, cols in NUMERIC_INTENT.items()])


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date shapes found in each raw date column."""
    return _stack([prof.date_format_census(df, t, DATE_COLUMNS[t]) for t, df in _date_tables(spark, data_dir).items()])


def date_profile(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unparseable, earliest, latest, future and pre-1900 dates per raw date column."""
    return _stack([prof.date_profile(df, t, DATE_COLUMNS[t], as_of) for t, df in _date_tables(spark, data_dir).items()])


def year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parseable dates per calendar year of each raw date column."""
    return _stack([prof.year_distribution(df, t, DATE_COLUMNS[t]) for t, df in _date_tables(spark, data_dir).items()])


def suggest_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type hints for raw text columns."""
    return prof.stack_tables(read_raw_tables(spark, data_dir), prof.suggest_types)


def string_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spacing, case and unusual-character counts per raw text column."""
    return prof.stack_tables(read_raw_tables(spark, data_dir), prof.string_quality)


def range_rules(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Business range checks: age, visit cost, unit cost, duration and exam result."""
    t = read_raw_tables(spark, data_dir)
    return _stack(
        [
            prof.range_rule(t["pacientes"], "edad", prof.age_measure("fecha_nacimiento", as_of), lambda v: v < 0, lambda v: v > 120),
            prof.range_rule(t["consultas"], "costo_consulta", first_number("costo"), lambda v: v <= 0, None),
            prof.range_rule(t["medicamentos"], "costo_unitario", plain_number("costo_unitario"), lambda v: v <= 0, None),
            prof.range_rule(t["medicamentos"], "duracion_dias", plain_number("duracion_dias"), lambda v: v <= 0, lambda v: v > 365),
            prof.range_rule(t["examenes"], "resultado", plain_number("resultado"), lambda v: v < 0, None),
        ]
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys of each raw relation that point to no parent, with examples."""
    t = read_raw_tables(spark, data_dir)
    return _stack([orphan_audit(t[child], fk, t[parent], pk, rel) for rel, child, fk, parent, pk in RELATIONS])


def cost_by_specialty_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw visit cost (first number in the text) per normalised specialty, ascending."""
    visits = read_raw(spark, data_dir, "consultas")
    out = agg.group_mean_ranked(visits, normalize_category("especialidad"), first_number("costo"))
    return out.withColumnRenamed("_g", "especialidad")


def extract_first_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw visit row with its cost text and the first number found in it."""
    visits = read_raw(spark, data_dir, "consultas")
    return visits.select("archivo", "fila", "costo", first_number("costo").alias("costo_num"))


def correlation_matrix(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pearson correlations of the numeric columns of raw visits joined to
    every raw patient row with the same key number."""
    t = read_raw_tables(spark, data_dir)
    visits = t["consultas"].withColumn("_key", numeric_key("id_paciente"))
    patients = t["pacientes"].select(numeric_key("id_paciente").alias("_key"), prof.age_measure("fecha_nacimiento", as_of).alias("edad"))
    patients = patients.where(F.col("_key").isNotNull())
    joined = lookup_join(visits, patients, "_key", "left")
    cols = {
        "id_consulta": numeric_key("id_consulta"),
        "id_paciente": F.col("_key"),
        "id_medico": numeric_key("id_medico"),
        "costo": first_number("costo"),
        "edad": F.col("edad"),
    }
    return agg.correlation_matrix(joined, cols)


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory profile as one long table (seccion, tabla,
    columna, metrica, valor): schema, nulls, duplicates, categories, numbers,
    dates, types, strings, ranges, orphans and correlations."""
    sections = {
        "esquema": (describe_schema(spark, data_dir), ["tabla", "columna"]),
        "nulos": (null_profile(spark, data_dir), ["tabla", "columna"]),
        "duplicados": (duplicate_profile(spark, data_dir), ["tabla"]),
        "categorias": (category_profile(spark, data_dir), ["tabla", "columna"]),
        "numericas": (numeric_profile(spark, data_dir), ["tabla", "columna"]),
        "outliers": (outlier_counts(spark, data_dir), ["tabla", "columna"]),
        "formatos_fecha": (date_format_census(spark, data_dir), ["tabla", "columna"]),
        "fechas": (date_profile(spark, data_dir), ["tabla", "columna"]),
        "tipos": (suggest_types(spark, data_dir), ["tabla", "columna", "sugerencia"]),
        "strings": (string_quality(spark, data_dir), ["tabla", "columna"]),
        "rangos": (range_rules(spark, data_dir), ["medida"]),
        "huerfanos": (orphan_report(spark, data_dir), ["relacion"]),
        "correlaciones": (correlation_matrix(spark, data_dir), ["columna_a", "columna_b"]),
    }
    parts = []
    for section, (df, ids) in sections.items():
        values = [c for c in df.columns if c not in ids]
        as_text = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in values])
        long = as_text.unpivot(ids, values, "metrica", "valor")
        tabla = F.col("tabla") if "tabla" in ids else F.lit(None).cast("string")
        columna = F.concat_ws(".", *[F.col(c) for c in ids if c != "tabla"])
        parts.append(long.select(F.lit(section).alias("seccion"), tabla.alias("tabla"), columna.alias("columna"), "metrica", "valor"))
    return _stack(parts)
