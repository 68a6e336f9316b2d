"""Raw hospital exports: reading, the null-token rule and file order.

Every raw table is a landed monthly export: all data columns are text and
three loader columns end each row (``archivo`` file name, ``fila`` line
number, ``cargado_en`` load time). File order, which decides "first" when
de-duplicating, is ``cargado_en``, then ``archivo``, then ``fila``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.text import null_tokens

LOADER_COLUMNS = ["archivo", "fila", "cargado_en"]
FILE_ORDER = ["cargado_en", "archivo", "fila"]
#: Data columns of each raw table, in order.
RAW_COLUMNS = {
    "pacientes": ["id_paciente", "fecha_nacimiento", "genero", "prevision", "comuna", "telefono"],
    "consultas": ["id_consulta", "id_paciente", "id_medico", "fecha", "especialidad", "diagnostico_principal", "diagnostico_secundario", "costo"],
    "examenes": ["id_examen", "id_consulta", "fecha_examen", "tipo_examen", "resultado", "unidad", "valor_referencia", "laboratorio"],
    "medicamentos": ["id_prescripcion", "id_consulta", "medicamento", "dosis", "frecuencia", "duracion_dias", "costo_unitario"],
}
RAW_TABLES = [*RAW_COLUMNS]


def quoted(name: str) -> str:
    """A column name as an expression, whatever characters it has."""
    return f"`{name.replace('`', '``')}`"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder as stored, one Parquet dataset per table."""
    return spark.read.parquet(table_path(data_dir, name))


def data_columns(df: DataFrame) -> list[str]:
    """Every column except the loader columns."""
    return [c for c in df.columns if c not in LOADER_COLUMNS]


def string_data_columns(df: DataFrame) -> list[str]:
    types = dict(df.dtypes)
    return [c for c in data_columns(df) if types[c] == "string"]


def apply_null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null every empty or null-token cell of the given columns, or of all text data columns."""
    return df.withColumns({c: null_tokens(c) for c in (string_data_columns(df) if columns is None else columns)})


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table with the source's null-token rule applied, nothing else changed."""
    return apply_null_tokens(read_table(spark, data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}


def file_order(df: DataFrame) -> list[Column]:
    """Sort columns for file order."""
    return [F.col(c) for c in FILE_ORDER]
