"""Questions about the care of patients, answered from the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curato.functions.numbers import money_number, numeric_key
from curato.operators.dedupe import keep_first
from curato.operators.relate import lookup_join
from curato.operators.timeline import covered_runs
from curato.plans.hospital import HospitalRun
from curato.sources.raw import FILE_ORDER, read_raw_tables

UNKNOWN = "Desconocido"
#: Longest plausible treatment in days.
LONGEST_TREATMENT = 365


def _visits(visits: DataFrame) -> DataFrame:
    """Patient and date of each visit number; the first visit in file order counts if several share a number."""
    rows = visits.select(numeric_key("id_consulta").alias("_visit"), numeric_key("id_paciente").alias("id_paciente"), "fecha", *FILE_ORDER)
    return keep_first(rows, ["_visit"], FILE_ORDER).select("_visit", "id_paciente", "fecha")


def treatment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's prescriptions of a drug merged into unbroken treatment episodes, with the days on which they overlap."""
    run = HospitalRun(spark, data_dir)
    usable = (F.col("medicamento") != UNKNOWN) & (F.col("duracion_dias") > 0) & (F.col("duracion_dias") <= LONGEST_TREATMENT)
    # Equal prescriptions of a visit are counted before the join, so that a visit with very many stays small.
    given = run.prescriptions.table.where(usable).groupBy(numeric_key("id_consulta").alias("_visit"), "medicamento", F.ceil("duracion_dias").cast("int").alias("_days"))
    periods = given.agg(F.count(F.lit(1)).alias("_count")).join(_visits(run.visits.table).where(F.col("fecha").isNotNull()).hint("merge"), "_visit")
    periods = periods.withColumn("_last", F.date_add("fecha", F.col("_days") - 1))
    runs = covered_runs(periods, ["id_paciente", "medicamento"], "fecha", "_last", "_count")
    return runs.select(
        "id_paciente",
        "medicamento",
        F.col("start").alias("inicio"),
        F.col("end").alias("fin"),
        (F.date_diff("end", "start") + 1).alias("dias"),
        F.col("periods").alias("recetas"),
        F.col("shared_days").cast("int").alias("dias_dobles"),
    )


def abnormal_exam_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measured exam result outside its reference range, with the patient's next exam of that type on a later day.

    Results that cleaning filled or repaired count as they were measured. The
    first usable exam of each day is found before days are put in order, so no
    patient's rows outgrow the calendar.
    """
    raw = read_raw_tables(spark, data_dir)
    raw["examenes"] = raw["examenes"].withColumn("_measured", money_number("resultado"))
    run = HospitalRun(spark, data_dir, raw=raw)
    value, low, high = F.col("_measured"), F.col("val_ref_min"), F.col("val_ref_max")
    state = F.when(value.isNull() | (low.isNull() & high.isNull()), None).when(value < low, "bajo").when(value > high, "alto").otherwise("normal")
    exams = run.exams.table.where(value.isNotNull()).select(
        numeric_key("id_consulta").alias("_visit"), "tipo_examen", "fecha_examen", value.alias("resultado"), state.alias("estado"), *FILE_ORDER
    )
    exams = lookup_join(exams, _visits(run.visits.table).drop("fecha"), "_visit", "left", right_rows=run.visits.rows, salts=1)

    same = ["id_paciente", "tipo_examen"]
    dated = exams.where(F.col("fecha_examen").isNotNull() & (F.col("tipo_examen") != UNKNOWN))
    first = F.min_by(F.struct("fecha_examen", "resultado", "estado"), F.struct(*FILE_ORDER))
    daily = dated.groupBy(*same, "fecha_examen").agg(first.alias("_exam"))
    following = daily.select(*same, "fecha_examen", F.lead("_exam").over(Window.partitionBy(*same).orderBy("fecha_examen")).alias("_next"))
    control = F.col("_next")
    return exams.where(F.col("estado").isin("bajo", "alto")).join(following, [*same, "fecha_examen"], "left").select(
        "archivo",
        "fila",
        "id_paciente",
        "tipo_examen",
        "fecha_examen",
        "resultado",
        "estado",
        control["fecha_examen"].alias("fecha_control"),
        F.date_diff(control["fecha_examen"], F.col("fecha_examen")).alias("dias"),
        control["resultado"].alias("resultado_control"),
        control["estado"].alias("estado_control"),
    )
