"""Bring raw CSV exports into the hospital's tables.

The exports lie in the table ``exportes`` of the data folder, one file per row:
archivo (named after its table, as in ``consultas_202403_100.csv``), cargado_en
and contenido. Exports that lie in a folder as files are read with
``sources.exports.read_export_files`` and landed the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.plans.hospital import HospitalRun
from curato.sources.exports import LandedExports
from curato.sources.raw import FILE_ORDER, RAW_COLUMNS, read_raw_tables, read_table, table_path
from curato.sources.storage import output_dir


def land_exports(exports: DataFrame) -> dict[str, LandedExports]:
    """The exports by table, which a file's name gives before its first underscore."""
    table = F.substring_index("archivo", "_", 1)
    return {name: LandedExports(exports.where(table == name), columns) for name, columns in RAW_COLUMNS.items()}


def csv_export_landing(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land all exports under ``target`` and report what each file brought.

    Writes one dataset per raw table, in the layout that all other jobs read, and
    beside it the records set aside because their number of fields differs from
    the header's, with file and line. Returns one row per file and column.
    """
    target = target or output_dir(spark, "exports")
    reports = []
    for name, landed in land_exports(read_table(spark, data_dir, "exportes")).items():
        landed.rows.sortWithinPartitions(*FILE_ORDER).write.mode("errorifexists").parquet(table_path(target, name))
        landed.rejected.write.mode("errorifexists").parquet(table_path(target, f"{name}_rechazados"))
        reports.append(landed.report().select(F.lit(name).alias("tabla"), "*"))
    return reduce(DataFrame.unionByName, reports)


def merge_clinic_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One visit table of the hospital and the clinic whose exports are landed.

    Both sources are cleaned together, so first rows per key, medians, fences and
    parent checks span them. ``origen`` tells where a visit came from.
    """
    landed = land_exports(read_table(spark, data_dir, "exportes"))
    raw = {name: table.withColumn("origen", F.lit("tabla")).unionByName(landed[name].rows.withColumn("origen", F.lit("exportes"))) for name, table in read_raw_tables(spark, data_dir).items()}
    merged = HospitalRun(spark, data_dir, raw=raw).integrated
    return merged.select("origen", *(c for c in merged.columns if c != "origen"))
