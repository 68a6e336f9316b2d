"""Integration, feature and summary jobs over the clean hospital tables.

Each function takes a session and a data folder holding the four raw tables
and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.numbers import numeric_key, round_half_even
from curato.operators import aggregate as agg
from curato.operators import features as feat
from curato.operators.timeline import timeline
from curato.plans.hospital import HospitalRun, exam_rollup as exam_rollup_of
from curato.plans.hospital import prescription_rollup as prescription_rollup_of
from curato.sources.layers import layer_store
from curato.sources.raw import FILE_ORDER, quoted
from curato.sources.storage import output_dir

ROW_ID = ["archivo", "fila"]
# Clean numeric measures: table, column.
CLEAN_MEASURES = [
    ("consultas", "costo"),
    ("examenes", "resultado"),
    ("medicamentos", "costo_unitario"),
    ("medicamentos", "duracion_dias"),
]
SCORING_START = dt.date(2024, 1, 1)


def integrate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean visit with patient attributes and exam and prescription rollups, published as ``dataset_integrado``."""
    return HospitalRun(spark, data_dir, store=layer_store(spark, data_dir)).integrated


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrated visits with age, age band, total cost, result flag, year and month."""
    return HospitalRun(spark, data_dir).derived


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model-ready visit table."""
    return HospitalRun(spark, data_dir).final


def exam_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean result and number of exams per visit key of the clean exams."""
    return exam_rollup_of(HospitalRun(spark, data_dir).exams.table)


def prescription_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed unit cost and number of prescriptions per visit key of the clean prescriptions."""
    return prescription_rollup_of(HospitalRun(spark, data_dir).prescriptions.table)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five standard-scaled columns over the whole derived table, nulls as 0."""
    d = HospitalRun(spark, data_dir).derived
    params = feat.fit_standard_scaler(d)
    return d.select(*ROW_ID, *[e.alias(n) for n, e in feat.scaled_columns(params).items()])


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of sex and insurer by sorted position of their values."""
    d = HospitalRun(spark, data_dir).derived
    coded = feat.apply_label_codes(d, feat.fit_label_codes(d))
    return coded.select(*ROW_ID, "genero_encoded", "prevision_encoded")


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boolean column per specialty and per age band (columns with at most 15 values)."""
    d = HospitalRun(spark, data_dir).derived
    cats = feat.fit_one_hot(d)
    flags = [quoted(f"{c}_{v}") for c, values in cats.items() for v in values]
    return feat.apply_one_hot(d, cats).select(*ROW_ID, *feat.ONE_HOT_COLUMNS, *flags)


def patient_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit with its patient's total spend, visit count and mean cost per visit."""
    d = HospitalRun(spark, data_dir).derived
    return feat.entity_metrics(d).select(*ROW_ID, "id_paciente", "gasto_total_paciente", "n_consultas_paciente", "costo_promedio_consulta")


def patient_visit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's clean visits in date order, with days since the visit before and spend so far, prescriptions included."""
    run = HospitalRun(spark, data_dir)
    visits = run.visits.table.withColumns({"_visit": numeric_key("id_consulta"), "id_paciente": numeric_key("id_paciente")})
    spent = prescription_rollup_of(run.prescriptions.table).select(F.col("id_consulta").alias("_visit"), "costo_medicamentos")
    total = F.coalesce("costo", F.lit(0.0)) + F.coalesce("costo_medicamentos", F.lit(0.0))
    rows = visits.join(spent, "_visit", "left").select("id_paciente", *FILE_ORDER, "id_consulta", "fecha", total.alias("gasto"))
    placed = timeline(rows, "id_paciente", "fecha", "gasto", FILE_ORDER)
    return placed.select("id_paciente", F.col("position").alias("orden"), "archivo", "fila", "id_consulta", "fecha", F.col("days").alias("dias_desde_anterior"), "gasto", F.col("running").alias("gasto_acumulado"))


def pivot_cost_specialty_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total cost for every specialty and insurer pair, empty pairs as 0."""
    d = HospitalRun(spark, data_dir).derived
    return agg.pivot_mean(d, "especialidad", "prevision", "costo_total", "costo_total_medio", 0)


def specialty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specialty: distinct patients, mean and maximum total cost, mean age
    and share of visits with exams; most expensive first."""
    d = HospitalRun(spark, data_dir).derived

    def r2(c):
        return round_half_even(c, 2)

    return (
        d.where(F.col("especialidad").isNotNull())
        .groupBy("especialidad")
        .agg(
            F.count_distinct("id_paciente").alias("n_pacientes"),
            r2(F.avg("costo_total")).alias("costo_medio"),
            r2(F.max("costo_total")).alias("costo_max"),
            r2(F.avg("edad")).alias("edad_media"),
            r2(F.lit(100.0) * F.avg((F.col("n_examenes") > 0).cast("double"))).alias("pct_con_examenes"),
        )
        .orderBy(F.desc("costo_medio"), "especialidad")
    )


def cost_zscore_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest population z-score of visit cost in the derived table."""
    return agg.zscore_range(HospitalRun(spark, data_dir).derived, "costo")


def _clean_measures(run: HospitalRun) -> list[tuple[str, str, DataFrame]]:
    tables = {"consultas": run.visits.table, "examenes": run.exams.table, "medicamentos": run.prescriptions.table}
    return [(t, c, tables[t]) for t, c in CLEAN_MEASURES]


def cost_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bin counts of each clean numeric measure."""
    parts = []
    for table, col, df in _clean_measures(HospitalRun(spark, data_dir)):
        h = agg.histogram(df, col, bins)
        parts.append(h.select(F.lit(table).alias("tabla"), F.lit(col).alias("columna"), "bin", "desde", "hasta", "conteo"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of each clean numeric measure."""
    parts = []
    run = HospitalRun(spark, data_dir)
    by_table: dict[str, list[str]] = {}
    for table, col in CLEAN_MEASURES:
        by_table.setdefault(table, []).append(col)
    tables = {"consultas": run.visits.table, "examenes": run.exams.table, "medicamentos": run.prescriptions.table}
    for table, cols in by_table.items():
        parts.append(agg.box_summary(tables[table], cols).select(F.lit(table).alias("tabla"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_scaler_apply_later(spark: SparkSession, data_dir: str, start: dt.date = SCORING_START) -> DataFrame:
    """Fit standard scaling on visits before ``start``, store the parameters,
    and score visits from ``start`` on with the stored parameters."""
    d = HospitalRun(spark, data_dir).derived
    params = feat.fit_standard_scaler(d.where(F.col("fecha") < F.lit(start)))
    path = output_dir(spark, "scaler") + "/params.parquet"
    feat.save_scale_params(spark, params, path)
    stored = feat.load_scale_params(spark, path)
    scored = d.where(F.col("fecha") >= F.lit(start))
    return scored.select(*ROW_ID, *[e.alias(n) for n, e in feat.scaled_columns(stored).items()])
