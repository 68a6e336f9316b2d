"""The hospital data flow: clean four raw tables, integrate them into one row
per visit, derive features and encode them.

Step order changes results and is kept on purpose: quartiles are taken after
median imputation, both before orphans are removed, and default labels are
filled after title-casing. Each child table is checked against its *cleaned*
parent, so removals cascade from patients to visits to exams and
prescriptions.

Every cleaning job also returns its audit counts (rows dropped for null keys
and duplicates, unparsed dates and numbers, imputations, outlier repairs,
orphans), computed in the same run from the same intermediate tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curato.functions.dates import DEFAULT_AS_OF, parse_date
from curato.functions.numbers import money_number, numeric_key
from curato.operators import features as feat
from curato.operators.dedupe import dedupe_by_key, drop_null_keys
from curato.operators.impute import (
    apply_fill_values,
    apply_iqr_fences,
    fit_fill_values,
    fit_iqr_fences,
    outside_fences,
)
from curato.operators.relate import attach_rollup, drop_orphans, lookup_join
from curato.operators.standardize import (
    fill_labels,
    normalize_categories,
    normalize_exam_types,
    scrub_text,
    split_quantity_unit,
    split_range,
    standardize_dates,
    standardize_numbers,
    trim_columns,
)
from curato.sources.layers import LayerStore
from curato.sources.raw import FILE_ORDER, read_raw_tables, quoted
from curato.sources.storage import materialize

PRIMARY_KEYS = {
    "pacientes": "id_paciente",
    "consultas": "id_consulta",
    "examenes": "id_examen",
    "medicamentos": "id_prescripcion",
}
DATE_COLUMNS = {
    "pacientes": ["fecha_nacimiento"],
    "consultas": ["fecha"],
    "examenes": ["fecha_examen"],
    "medicamentos": [],
}
CATEGORY_COLUMNS = {
    "pacientes": ["genero", "prevision", "comuna"],
    "consultas": ["especialidad", "diagnostico_principal", "diagnostico_secundario"],
    "examenes": ["laboratorio"],
    "medicamentos": ["medicamento"],
}
NUMERIC_COLUMNS = {
    "pacientes": [],
    "consultas": ["costo"],
    "examenes": ["resultado"],
    "medicamentos": ["costo_unitario", "duracion_dias"],
}
OUTLIER_COLUMNS = {"consultas": ["costo"], "examenes": ["resultado"]}
# Default labels for missing categories.
FILL_LABELS = {
    "genero": "Desconocido",
    "prevision": "Desconocido",
    "especialidad": "Desconocido",
    "diagnostico_principal": "Sin diagnóstico",
    "diagnostico_secundario": "Sin diagnóstico secundario",
    "tipo_examen": "Desconocido",
    "laboratorio": "Desconocido",
    "medicamento": "Desconocido",
    "frecuencia": "Desconocido",
}
LABELS_BY_TABLE = {
    "pacientes": ["genero", "prevision"],
    "consultas": ["especialidad", "diagnostico_principal", "diagnostico_secundario"],
    "examenes": ["tipo_examen", "laboratorio"],
    "medicamentos": ["medicamento", "frecuencia"],
}
PATIENT_ATTRIBUTES = ["fecha_nacimiento", "genero", "prevision", "comuna"]


@dataclass
class Cleaned:
    """A clean table with the counts of what each step did and its fitted statistics."""

    table: DataFrame
    audit: list[tuple[str, str, str, int]] = field(default_factory=list)
    fills: dict = field(default_factory=dict)
    fences: dict = field(default_factory=dict)
    orphans: tuple[int, int] | None = None  # rows entering the orphan step, rows kept
    rows: int | None = None


def _standardize(name: str, df: DataFrame) -> DataFrame:
    """The per-table projection: dates, categories, numbers and table-specific splits."""
    out = standardize_dates(df, DATE_COLUMNS[name])
    if name == "examenes":
        out = normalize_exam_types(out)
        out = trim_columns(out, ["unidad"])
    out = normalize_categories(out, CATEGORY_COLUMNS[name])
    return standardize_numbers(out, NUMERIC_COLUMNS[name])


def clean_cells(name: str, raw: DataFrame) -> DataFrame:
    """The steps of cleaning that need one row only: no row is dropped and no number filled."""
    labels = {c: FILL_LABELS[c] for c in LABELS_BY_TABLE[name] if c in raw.columns}
    return scrub_text(fill_labels(_standardize(name, raw), labels))


def clean_table(
    name: str,
    raw: DataFrame,
    parent: Cleaned | None = None,
    parent_fk: str | None = None,
    parent_pk: str | None = None,
    strategy: str = "median",
    iqr_multiplier: float = 1.5,
    order: list[str] = FILE_ORDER,
    keep: Callable[[DataFrame, str], DataFrame] = materialize,
) -> Cleaned:
    """Clean one raw table in the fixed step order and count what each step did.

    Jobs: one write of the de-duplicated table (only when statistics are
    fitted), one pass per fitted statistic (median, then IQR fences) and one
    write of the clean table. Every audit count is observed during those
    writes rather than by extra passes. ``keep`` writes the clean table under its
    name and returns it as written.
    """
    key = PRIMARY_KEYS[name]
    numeric = [c for c in NUMERIC_COLUMNS[name] if c in raw.columns]
    labels = {c: FILL_LABELS[c] for c in LABELS_BY_TABLE[name] if c in raw.columns}

    # Write 1: the de-duplicated raw rows; observe raw and de-duplicated counts.
    seen_raw = Observation(f"{name}_raw")
    seen_kept = Observation(f"{name}_deduped")
    observed_raw = raw.observe(
        seen_raw, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys")
    )
    kept_metrics = [F.count(F.lit(1)).alias("rows")]
    for c in DATE_COLUMNS[name]:
        kept_metrics.append(F.count_if(F.col(c).isNotNull() & parse_date(c).isNull()).alias(f"date:{c}"))
    for c in numeric:
        parsed = money_number(c)
        kept_metrics.append(F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"bad:{c}"))
        kept_metrics.append(F.count(parsed).alias(f"n:{c}"))
    for c in labels:
        # Normalising keeps nulls null and non-nulls non-null, so the raw null count is the fill count.
        kept_metrics.append(F.count_if(F.col(c).isNull()).alias(f"label:{c}"))
    deduped = dedupe_by_key(drop_null_keys(observed_raw, key), key, order).observe(seen_kept, *kept_metrics)
    fills, fences, outlier_cols = {}, {}, []
    if numeric:
        # Statistics take extra passes: write the de-duplicated rows once.
        deduped = materialize(deduped, f"{name}_deduped")
        kept = seen_kept.get
        std = _standardize(name, deduped)
        counts = {c: kept[f"n:{c}"] for c in numeric}
        fills = fit_fill_values(std, numeric, strategy, known=(kept["rows"], counts))
        outlier_cols = [c for c in OUTLIER_COLUMNS.get(name, []) if c in numeric]
        filled_counts = {c: kept["rows"] if fills[c].value is not None else 0 for c in outlier_cols}
        if outlier_cols:
            fences = fit_iqr_fences(apply_fill_values(std, fills), outlier_cols, iqr_multiplier, known_counts=filled_counts)
    else:
        std = _standardize(name, deduped)
    filled = apply_fill_values(std, fills)

    # Write 2: the clean table; observe outlier repairs and rows kept.
    seen_fences = Observation(f"{name}_fences")
    if fences:
        outlier_metrics = [F.count(F.lit(1)).alias("rows")] + [
            F.count_if(outside_fences(F.col(c), f)).alias(f"out:{c}") for c, f in fences.items() if f.median is not None
        ]
        filled = filled.observe(seen_fences, *outlier_metrics)
    repaired = apply_iqr_fences(filled, fences)
    if name == "examenes":
        repaired = split_range(repaired)
    if name == "medicamentos":
        repaired = split_quantity_unit(repaired)
    labelled = fill_labels(repaired, labels)
    seen_out = Observation(f"{name}_clean")
    if parent is not None:
        kept_rows = drop_orphans(labelled, parent_fk, parent.table, parent_pk, right_rows=parent.rows)
    else:
        kept_rows = labelled
    table = keep(scrub_text(kept_rows).observe(seen_out, F.count(F.lit(1)).alias("rows")), f"{name}_cleaned")
    rows = seen_out.get["rows"]
    head, kept = seen_raw.get, seen_kept.get
    outliers = seen_fences.get if fences else {}

    audit = [
        (name, "pk_nula", "*", head["null_keys"]),
        (name, "duplicado", "*", head["rows"] - head["null_keys"] - kept["rows"]),
    ]
    audit += [(name, "fecha_no_parseada", c, kept[f"date:{c}"]) for c in DATE_COLUMNS[name]]
    for c in numeric:
        audit.append((name, "numero_no_parseado", c, kept[f"bad:{c}"]))
        audit.append((name, "imputado_numerico", c, fills[c].nulls if fills[c].value is not None else 0))
    audit += [(name, "outlier", c, outliers.get(f"out:{c}", 0)) for c in fences]
    audit += [(name, "imputado_categorico", c, kept[f"label:{c}"]) for c in labels]
    orphans = None
    if parent is not None:
        audit.append((name, "huerfano", "*", kept["rows"] - rows))
        orphans = (kept["rows"], rows)
    return Cleaned(table, audit, fills, fences, orphans, rows)


def clean_patients(raw: DataFrame, **opts) -> Cleaned:
    return clean_table("pacientes", raw, **opts)


def clean_visits(raw: DataFrame, patients: Cleaned, **opts) -> Cleaned:
    return clean_table("consultas", raw, patients, "id_paciente", "id_paciente", **opts)


def clean_exams(raw: DataFrame, visits: Cleaned, **opts) -> Cleaned:
    return clean_table("examenes", raw, visits, "id_consulta", "id_consulta", **opts)


def clean_prescriptions(raw: DataFrame, visits: Cleaned, **opts) -> Cleaned:
    return clean_table("medicamentos", raw, visits, "id_consulta", "id_consulta", **opts)


def exam_rollup(exams: DataFrame) -> DataFrame:
    """Per visit key (as a number): mean exam result and number of exams."""
    return (
        exams.select(numeric_key("id_consulta").alias("id_consulta"), "resultado", "id_examen")
        .where(F.col("id_consulta").isNotNull())
        .groupBy("id_consulta")
        .agg(F.avg("resultado").alias("resultado_promedio"), F.count("id_examen").alias("n_examenes"))
    )


def prescription_rollup(prescriptions: DataFrame) -> DataFrame:
    """Per visit key (as a number): summed unit cost (0 if all null) and number of prescriptions."""
    return (
        prescriptions.select(numeric_key("id_consulta").alias("id_consulta"), "costo_unitario", "id_prescripcion")
        .where(F.col("id_consulta").isNotNull())
        .groupBy("id_consulta")
        .agg(
            F.coalesce(F.sum("costo_unitario"), F.lit(0.0)).alias("costo_medicamentos"),
            F.count("id_prescripcion").alias("n_medicamentos"),
        )
    )


def integrate_tables(
    patients: DataFrame, visits: DataFrame, exams: DataFrame, prescriptions: DataFrame, patient_rows: int | None = None
) -> DataFrame:
    """One row per clean visit and matching patient row, with the patient's
    attributes and the visit's exam and prescription rollups.

    Children are aggregated before joining so exams and prescriptions never
    multiply each other; visits without children get zeros.
    """
    v = visits.withColumns({"id_consulta": numeric_key("id_consulta"), "id_paciente": numeric_key("id_paciente")})
    p = patients.select(numeric_key("id_paciente").alias("id_paciente"), *PATIENT_ATTRIBUTES)
    joined = lookup_join(v, p, "id_paciente", "left", right_rows=patient_rows, salts=1)
    joined = attach_rollup(joined, exam_rollup(exams), "id_consulta", ["resultado_promedio", "n_examenes"])
    joined = attach_rollup(joined, prescription_rollup(prescriptions), "id_consulta", ["costo_medicamentos", "n_medicamentos"])
    cols = visits.columns + PATIENT_ATTRIBUTES + ["resultado_promedio", "n_examenes", "costo_medicamentos", "n_medicamentos"]
    return joined.select(*cols)


class HospitalRun:
    """The hospital flow over one data folder, each layer computed once.

    Layers are lazy properties: asking for the feature table cleans the four
    tables it needs, reusing any layer already computed in this run. With a
    ``store`` every layer is published there under its name.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, raw: dict[str, DataFrame] | None = None, store: LayerStore | None = None, **clean_opts):
        """``raw`` replaces the raw tables of the folder; further columns of its rows are carried along."""
        self.keep = store.publish if store else materialize
        self.spark = spark
        if raw is not None:
            self.raw = raw
        self.data_dir = data_dir
        self.as_of = as_of
        self.clean_opts = {"keep": self.keep, **clean_opts}

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        return read_raw_tables(self.spark, self.data_dir)

    @cached_property
    def patients(self) -> Cleaned:
        return clean_patients(self.raw["pacientes"], **self.clean_opts)

    @cached_property
    def visits(self) -> Cleaned:
        return clean_visits(self.raw["consultas"], self.patients, **self.clean_opts)

    @cached_property
    def exams(self) -> Cleaned:
        return clean_exams(self.raw["examenes"], self.visits, **self.clean_opts)

    @cached_property
    def prescriptions(self) -> Cleaned:
        return clean_prescriptions(self.raw["medicamentos"], self.visits, **self.clean_opts)

    def cleaned(self) -> dict[str, Cleaned]:
        return {
            "pacientes": self.patients,
            "consultas": self.visits,
            "examenes": self.exams,
            "medicamentos": self.prescriptions,
        }

    @cached_property
    def integrated(self) -> DataFrame:
        joined = integrate_tables(
            self.patients.table, self.visits.table, self.exams.table, self.prescriptions.table, self.patients.rows
        )
        return self.keep(joined, "dataset_integrado")

    @cached_property
    def derived(self) -> DataFrame:
        """Integrated visits with age, age band, total cost, result flag, year and month."""
        return self.keep(feat.derive_features(self.integrated, self.as_of), "dataset_con_features")

    @cached_property
    def scaled(self) -> DataFrame:
        """Derived features and their standard-scaled columns."""
        return feat.apply_standard_scaler(self.derived, feat.fit_standard_scaler(self.derived))

    @cached_property
    def encoded(self) -> DataFrame:
        """Scaled features with label codes and one-hot flags."""
        out = feat.apply_label_codes(self.scaled, feat.fit_label_codes(self.derived))
        return feat.apply_one_hot(out, feat.fit_one_hot(self.derived))

    @cached_property
    def final(self) -> DataFrame:
        """The model-ready visit table: derived features, scaled, encoded and
        with per-patient spend metrics."""
        out = self.encoded
        # One per-patient row per patient at most: bounded by the visit count.
        with_metrics = feat.entity_metrics(out, right_rows=self.visits.rows)
        return self.keep(with_metrics.select(*map(quoted, out.columns), "gasto_total_paciente", "n_consultas_paciente", "costo_promedio_consulta"), "dataset_final")
