"""Streaming jobs over raw exports arriving file by file.

Each job reads a landing folder with ``read_arrivals`` and keeps its state
in a work folder: Spark's checkpoint (committed offsets, and the state store
of stateful operators) plus batch-partitioned logs. A job can be stopped and
run again with the same work folder; it resumes after the last committed
file and its final result is the same as one uninterrupted run.

Within a batch, "earlier" means file order (``cargado_en``, ``archivo``,
``fila``); across batches, files arrive in that order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from curato.functions.dates import parse_date
from curato.functions.numbers import money_number, numeric_key
from curato.functions.text import normalize_category
from curato.sources.raw import FILE_ORDER
from curato.streaming.arrivals import read_arrivals, run_to_end, state_on_disk
from curato.streaming.batchlog import BatchLog


def _order() -> Column:
    return F.struct(*[F.col(c) for c in FILE_ORDER])


def _log_updates(updates: DataFrame, log: BatchLog, checkpoint: str) -> None:
    """Run a stateful stream over every available file and log the keys that each batch touched."""
    with state_on_disk(updates.sparkSession):
        query = (
            updates.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_first_per_key(
    spark: SparkSession, landing: str, schema: StructType, table: str, key: str, work: str, files_per_batch: int | None = 1
) -> DataFrame:
    """First row (archivo, fila) per key text and the number of rows with that
    key, kept in Spark's streaming state store.

    The stateful aggregate emits each key's updated state per batch; the
    updates are logged, and each key's latest state is written as the final table.
    """
    log = BatchLog(spark, f"{work}/updates", "clave string, archivo string, fila long, n_filas long")
    stream = read_arrivals(spark, landing, schema, files_per_batch).where(F.col(key).isNotNull())
    state = stream.groupBy(F.col(key).alias("clave")).agg(
        F.min_by(F.struct("archivo", "fila"), _order()).alias("_first"), F.count(F.lit(1)).alias("n_filas")
    )
    updates = state.select("clave", "_first.archivo", "_first.fila", "n_filas")
    _log_updates(updates, log, f"{work}/checkpoint")
    latest = log.read().groupBy("clave").agg(F.max_by(F.struct("archivo", "fila", "n_filas"), "batch_id").alias("_s"))
    # Each run writes the table anew, so a stopped run never leaves half of one.
    kept = f"{work}/runs/{uuid.uuid4().hex}/kept"
    latest.select(F.lit(table).alias("tabla"), "clave", "_s.archivo", "_s.fila", "_s.n_filas").write.parquet(kept)
    return spark.read.parquet(kept)


def _seen_in_batch(batch: DataFrame, key: Column, seen_before: DataFrame) -> DataFrame:
    """Per (key, archivo) of a batch: rows, and rows whose key came earlier
    (in an earlier batch, or earlier in this batch in file order)."""
    per_file = batch.where(key.isNotNull()).groupBy(key.alias("_key"), F.col("archivo")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_order()).alias("_first")
    )
    per_key = per_file.groupBy("_key").agg(F.min("_first").alias("_key_first"))
    known = seen_before.select(F.col("_key")).distinct().withColumn("_known", F.lit(True))
    j = per_file.join(per_key, "_key").join(known, "_key", "left")
    first_here = (F.col("_first") == F.col("_key_first")) & F.col("_known").isNull()
    return j.select("archivo", (F.col("_n") - F.when(first_here, 1).otherwise(0)).alias("_seen"))


def stream_file_audit(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table: str,
    key: str,
    date_cols: list[str],
    number_cols: list[str],
    work: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """One audit row per arriving file: rows, replayed lines, null keys, keys
    already seen, unparseable dates and numbers, and its load time.

    Two streams over the same files: one counts per file (a line history is
    read only for a re-delivered file name); the other keeps each key's first
    file in the state store, so keys already seen in a file are its non-null
    keys minus the keys first seen there.
    """
    audit = BatchLog(
        spark,
        f"{work}/audit",
        "archivo string, cargado_en timestamp_ntz, filas long, repetidas long, claves_nulas long, "
        "con_clave long, fechas_invalidas long, numeros_invalidos long",
    )
    lines = BatchLog(spark, f"{work}/lines", "_key struct<archivo:string,fila:long>")
    files = BatchLog(spark, f"{work}/files", "archivo string")

    def count_file(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        line = F.struct("archivo", "fila")
        names = batch.select("archivo").distinct()
        # Lines can only repeat earlier ones when their file name came before (a re-delivered file);
        # only then is the line history read.
        redelivered = files.read(batch_id).join(names, "archivo", "left_semi").limit(1).count() > 0
        history = lines.read(batch_id) if redelivered else lines.read(-1)
        repeated = _seen_in_batch(batch, line, history).groupBy("archivo").agg(F.sum("_seen").alias("repetidas"))
        bad_dates = sum((F.count_if(F.col(c).isNotNull() & parse_date(c).isNull()) for c in date_cols), F.lit(0).cast("long"))
        bad_numbers = sum((F.count_if(F.col(c).isNotNull() & money_number(c).isNull()) for c in number_cols), F.lit(0).cast("long"))
        per_file = batch.groupBy("archivo").agg(
            F.min("cargado_en").alias("cargado_en"),
            F.count(F.lit(1)).alias("filas"),
            F.count_if(F.col(key).isNull()).alias("claves_nulas"),
            F.count(key).alias("con_clave"),
            bad_dates.alias("fechas_invalidas"),
            bad_numbers.alias("numeros_invalidos"),
        )
        audit.write(per_file.join(repeated, "archivo", "left").fillna(0, ["repetidas"]), batch_id)
        lines.write(batch.select(line.alias("_key")).distinct(), batch_id)
        files.write(names, batch_id)
        batch.unpersist()

    run_to_end(read_arrivals(spark, landing, schema, files_per_batch), count_file, f"{work}/checkpoint")
    first, _ = _first_rows(spark, landing, schema, key, f"{work}/keys", files_per_batch, ["archivo"])
    first_counts = first.groupBy("archivo").agg(F.count(F.lit(1)).alias("primeras"))
    counts = ["filas", "repetidas", "claves_nulas", "con_clave", "fechas_invalidas", "numeros_invalidos"]
    # An export may arrive in several parts.
    per_file = audit.read().groupBy("archivo").agg(F.min("cargado_en").alias("cargado_en"), *[F.sum(c).alias(c) for c in counts])
    out = per_file.join(first_counts, "archivo", "left")
    vistas = F.col("con_clave") - F.coalesce(F.col("primeras"), F.lit(0))
    return out.select(
        F.lit(table).alias("tabla"),
        "archivo",
        "cargado_en",
        F.col("filas").cast("long"),
        F.col("repetidas").cast("long"),
        F.col("claves_nulas").cast("long"),
        vistas.cast("long").alias("claves_vistas"),
        F.col("fechas_invalidas").cast("long"),
        F.col("numeros_invalidos").cast("long"),
    )


def _first_rows(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    key: str,
    work: str,
    files_per_batch: int | None,
    keep: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Each key's first row in file order, and the names of all files that held a key.

    The streaming state store keeps the first row per key. Every batch logs the
    keys it touched with their state after it, and the latest state per key
    counts. So it doesn't matter how an export is cut into files, in which
    batches they arrive, or whether some arrive twice.
    """
    cols = keep or [c for c in schema.fieldNames() if c != key]
    logged = StructType([schema[key], *[schema[c] for c in cols]]).add("_files", ArrayType(StringType()))
    log = BatchLog(spark, f"{work}/first_rows", logged)
    stream = read_arrivals(spark, landing, schema, files_per_batch).where(F.col(key).isNotNull())
    state = stream.groupBy(F.col(key)).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), _order()).alias("_first"), F.collect_set("archivo").alias("_files")
    )
    updates = state.select(key, *[F.col("_first").getField(c).alias(c) for c in cols], "_files")
    _log_updates(updates, log, f"{work}/checkpoint")
    rows = log.read()
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_row"))
    files = rows.select(F.explode("_files").alias("archivo")).distinct()
    return latest.select(key, "_row.*"), files


def stream_monthly_specialty_cost(spark: SparkSession, landing: str, schema: StructType, work: str, files_per_batch: int | None = 1) -> DataFrame:
    """Visits and cost per year, month and specialty of the first row per visit
    key, updated as files arrive; a late visit updates its own month."""
    first, _ = _first_rows(spark, landing, schema, "id_consulta", work, files_per_batch, ["fecha", "especialidad", "costo"])
    visits = first.select(
        parse_date("fecha").alias("fecha"),
        F.coalesce(normalize_category("especialidad"), F.lit("Desconocido")).alias("especialidad"),
        money_number("costo").alias("costo"),
    ).where(F.col("fecha").isNotNull())
    total = visits.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "especialidad").agg(
        F.count(F.lit(1)).alias("n_consultas"), F.sum("costo").alias("_suma"), F.count("costo").alias("_n_costo")
    )
    return total.select(
        F.col("anio").cast("int"),
        F.col("mes").cast("int"),
        "especialidad",
        F.col("n_consultas").cast("long"),
        F.coalesce(F.col("_suma"), F.lit(0.0)).alias("costo_suma"),
        F.when(F.col("_n_costo") > 0, F.col("_suma") / F.col("_n_costo")).alias("costo_medio"),
    )


def stream_exam_orphans(
    spark: SparkSession, exam_landing: str, exam_schema: StructType, visit_landing: str, visit_schema: StructType, work: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Per exam file, its distinct lines and those whose visit key (as a
    number) matches no visit of the whole visit stream. Exams are held as
    keyed rows and settled once both streams are read."""
    visit_keys = BatchLog(spark, f"{work}/visit_keys", "_key double")
    exam_rows = BatchLog(spark, f"{work}/exam_rows", "archivo string, fila long, _key double")
    exam_lines = BatchLog(spark, f"{work}/exam_lines", "_key struct<archivo:string,fila:long>")
    exam_files = BatchLog(spark, f"{work}/exam_files", "archivo string")

    def take_visits(batch: DataFrame, batch_id: int) -> None:
        visit_keys.write(batch.select(numeric_key("id_consulta").alias("_key")).where(F.col("_key").isNotNull()).distinct(), batch_id)

    def take_exams(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        line = F.struct("archivo", "fila").alias("_key")
        names = batch.select("archivo").distinct()
        fresh = batch.select(line, numeric_key("id_consulta").alias("_visit")).dropDuplicates(["_key"])
        # Earlier lines matter only for a re-delivered file name.
        if exam_files.read(batch_id).join(names, "archivo", "left_semi").limit(1).count() > 0:
            fresh = fresh.join(exam_lines.read(batch_id).select("_key"), "_key", "left_anti")
        exam_rows.write(fresh.select("_key.archivo", "_key.fila", F.col("_visit").alias("_key")), batch_id)
        exam_lines.write(fresh.select("_key"), batch_id)
        exam_files.write(names, batch_id)
        batch.unpersist()

    run_to_end(read_arrivals(spark, visit_landing, visit_schema, files_per_batch), take_visits, f"{work}/visit_checkpoint")
    run_to_end(read_arrivals(spark, exam_landing, exam_schema, files_per_batch), take_exams, f"{work}/exam_checkpoint")
    known = visit_keys.read().select("_key").distinct().withColumn("_found", F.lit(True))
    settled = exam_rows.read().join(known, "_key", "left")
    return settled.groupBy("archivo").agg(
        F.count(F.lit(1)).alias("filas"), F.count_if(F.col("_found").isNull()).alias("sin_visita")
    )


def incremental_visit_upsert(spark: SparkSession, landing: str, schema: StructType, work: str, files_per_batch: int | None = 1) -> DataFrame:
    """Merge arriving visit files into a standardised visit table, the first
    arrival per key text winning; applied files are recorded per batch."""
    out_cols = ["id_consulta", "id_paciente", "id_medico", "fecha", "especialidad", "diagnostico_principal", "diagnostico_secundario", "costo", "archivo", "fila", "cargado_en"]
    first, files = _first_rows(spark, landing, schema, "id_consulta", work, files_per_batch)
    standard = first.withColumns(
        {
            "fecha": parse_date("fecha"),
            "especialidad": normalize_category("especialidad"),
            "diagnostico_principal": normalize_category("diagnostico_principal"),
            "diagnostico_secundario": normalize_category("diagnostico_secundario"),
            "costo": money_number("costo"),
        }
    )
    # Each run writes its state anew, so a stopped run never leaves a half-merged table.
    run = f"{work}/runs/{uuid.uuid4().hex}"
    files.write.parquet(f"{run}/applied_files")
    standard.select(*out_cols).write.parquet(f"{run}/visits")
    return spark.read.parquet(f"{run}/visits")
