"""Land raw CSV exports in the layout of the raw tables.

An export is UTF-8 text with a header; quoted cells may span lines. Exports come
as files (``read_export_files``) or as a table with one whole text per row. A
large file is read by many tasks: each gathers the lines of its byte range into
chunks and counts their line ends and quotes. Sums over the chunks before tell
for each chunk at which line of the file it begins, and whether it begins inside
a quoted cell. Only chunks cut by such a cell are joined again before parsing.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curato.sources.raw import LOADER_COLUMNS, apply_null_tokens, quoted
from curato.sources.storage import materialize

CHUNK_CHARS = 4_000_000
CHUNKS = "archivo string, cargado_en timestamp_ntz, bloque long, parte long, texto string, lineas long, comillas long, fin_abierto long"
#: May stand at the start of a file.
BYTE_ORDER_MARK = "\ufeff"


def _chunk(lines: list[str]) -> tuple[str, int, int, int]:
    """Text, line ends and quotes of a run of lines, and where its first record ends if it begins inside a quoted cell (-1: not here)."""
    text = "\n".join(lines) + "\n"
    quotes = length = 0
    for line in lines:
        quotes += line.count('"')
        length += len(line) + 1
        if quotes % 2:
            return text, len(lines), text.count('"'), length
    return text, len(lines), quotes, -1


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of the lines (archivo, cargado_en, bloque, value) of each byte range, in order."""
    place, part, lines, size = None, 0, [], 0

    def chunk() -> pa.RecordBatch:
        name, loaded, block = place
        columns = [[name], [loaded], [block], [part], *([x] for x in _chunk(lines))]
        kinds = [pa.string(), pa.timestamp("us"), pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 3]
        names = [field.split()[0] for field in CHUNKS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for *here, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if lines and (here != place or size >= CHUNK_CHARS):
                yield chunk()
                part, lines, size = (part + 1 if here == place else 0), [], 0
            place = here
            lines.append(line)
            size += len(line)
    if lines:
        yield chunk()


def read_export_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The texts of export files, cut between records so that many tasks can read one file.

    Returns archivo (the file's name), cargado_en (its modification time),
    ``primera_linea`` (the line where the text begins), ``cabecera`` (the header
    line) and contenido. Lines are counted by line feeds.
    """
    meta = [F.col("_metadata.file_name").alias("archivo"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("cargado_en"), F.col("_metadata.file_block_start").alias("bloque")]
    lines = spark.read.option("lineSep", "\n").text(paths).select(*meta, "value")
    chunks = materialize(lines.mapInArrow(_gathered, CHUNKS), "export-chunks")

    place = ["archivo", "bloque", "parte"]
    by_file = Window.partitionBy("archivo").orderBy("bloque", "parte")
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    first_line = F.when((F.col("bloque") == 0) & (F.col("parte") == 0), F.substring_index("texto", "\n", 1))
    state = chunks.select(*place, "lineas", "comillas", "fin_abierto", first_line.alias("cabecera")).withColumns(
        {
            "primera_linea": 1 + F.coalesce(F.sum("lineas").over(before), F.lit(0)),
            "abierto": F.coalesce(F.sum("comillas").over(before), F.lit(0)) % 2 == 1,
            "cabecera": F.first("cabecera", ignorenulls=True).over(by_file),
        }
    )
    # a chunk holds the start of a record unless one quoted cell covers it all
    state = state.withColumn("empieza", ~F.col("abierto") | (F.col("fin_abierto") >= 0))
    state = state.withColumns({"grupo": F.sum(F.col("empieza").cast("long")).over(by_file), "sigue": F.coalesce(F.lead("abierto").over(by_file), F.lit(False))})
    end = F.when(~F.col("abierto"), 0).when(F.col("fin_abierto") >= 0, F.col("fin_abierto")).otherwise(F.length("texto")).cast("int")
    head = F.struct((F.col("grupo") - F.col("empieza").cast("long")).alias("grupo"), F.col("texto").substr(F.lit(1), end).alias("texto"), F.lit(None).cast("long").alias("primera_linea"), F.lit(True).alias("partido"))
    rest = F.col("texto").substr(end + 1, F.length("texto"))
    skipped = F.when(F.col("abierto"), F.length(F.col("texto").substr(F.lit(1), end)) - F.length(F.replace(F.col("texto").substr(F.lit(1), end), F.lit("\n")))).otherwise(0)
    body = F.struct("grupo", rest.alias("texto"), (F.col("primera_linea") + skipped).alias("primera_linea"), F.col("sigue").alias("partido"))
    pieces = F.filter(F.array(F.when(F.col("abierto"), head), F.when(F.col("empieza"), body)), lambda x: x.isNotNull())
    cut = chunks.drop("lineas", "comillas", "fin_abierto").join(state.drop("lineas", "comillas"), place)
    cut = materialize(cut.select("archivo", "cargado_en", "cabecera", "bloque", "parte", F.inline(pieces)), "export-pieces")

    in_order = F.array_sort(F.collect_list(F.struct("bloque", "parte", "texto")))
    joined = cut.where("partido").groupBy("archivo", "cargado_en", "cabecera", "grupo").agg(F.min("primera_linea").alias("primera_linea"), F.array_join(F.transform(in_order, lambda x: x["texto"]), "").alias("contenido"))
    columns = ["archivo", "cargado_en", "primera_linea", "cabecera", "contenido"]
    return cut.where("not partido").withColumnRenamed("texto", "contenido").select(columns).union(joined.select(columns))


def _records(text: str, first_line: int) -> Iterator[tuple[int, list[str] | None]]:
    """Each record of a text with the line where it begins; null if it can't be read. Empty lines are none."""
    reader = csv.reader(io.StringIO(text, newline="\n"))
    while True:
        line = first_line + reader.line_num
        try:
            record = next(reader)
        except StopIteration:
            return
        except csv.Error:  # a carriage return amid an unquoted cell
            record = None
        if record != []:
            yield line, record


def _parsed(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of a table for each text; headers and records of another length as they stand."""
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for name, loaded, first_line, header_line, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            names = next((r for _, r in _records((header_line or "").removeprefix(BYTE_ORDER_MARK), 1)), None) if first_line > 1 else None
            order, cells, lines, aside, is_header = None, [], [], [], []
            for line, record in _records((text or "").removeprefix(BYTE_ORDER_MARK) if first_line == 1 else text, first_line):
                header = names is None
                if header:
                    names = record or []
                fits = not header and record is not None and len(record) == len(names)
                if fits and order is None:
                    order = [names.index(c) if c in names else None for c in columns]
                cells.append([None if i is None else record[i] for i in order] if fits else [None] * len(columns))
                lines.append(line)
                aside.append(None if fits else record or [])
                is_header.append(header)
            by_column = [*zip(*cells, strict=True)] or [()] * len(columns)
            n = len(lines)
            loader = [pa.array([name] * n, pa.string()), pa.array(lines, pa.int64()), pa.array([loaded] * n, pa.timestamp("us"))]
            extra = [pa.array(aside, pa.list_(pa.string())), pa.array(is_header, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in by_column), *loader, *extra], [*columns, *LOADER_COLUMNS, "campos", "es_cabecera"])


class LandedExports:
    """The exports of one table, parsed once.

    ``rows`` has the given columns as text, nulls by the null-token rule, and the
    loader columns: archivo, fila (the line where the record begins) and
    cargado_en. ``rejected`` holds the records with more or fewer fields than the
    header, as archivo, fila, cargado_en and campos. A column that a file's header
    lacks is null; columns that the table lacks are dropped.
    """

    def __init__(self, exports: DataFrame, columns: list[str]):
        self.columns = columns
        first_line = F.col("primera_linea") if "primera_linea" in exports.columns else F.lit(1)
        header = F.col("cabecera") if "cabecera" in exports.columns else F.lit(None)
        texts = exports.select("archivo", "cargado_en", first_line.cast("long").alias("primera_linea"), header.cast("string").alias("cabecera"), "contenido")
        schema = ", ".join([*(f"{quoted(c)} string" for c in columns), "archivo string, fila long, cargado_en timestamp_ntz, campos array<string>, es_cabecera boolean"])
        parsed = texts.mapInArrow(lambda batches: _parsed(batches, columns), schema)
        self.parsed = materialize(apply_null_tokens(parsed, columns), "landed-exports")

    @property
    def rows(self) -> DataFrame:
        return self.parsed.where("campos is null").select(*map(quoted, self.columns), *LOADER_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        return self.parsed.where("campos is not null and not es_cabecera").select(*LOADER_COLUMNS, "campos")

    def report(self) -> DataFrame:
        """Per file and header column: records landed and set aside, the last landed line, null cells and characters."""
        landed = F.col("campos").isNull()
        counts = [
            F.struct(F.lit(c).alias("columna"), F.count_if(landed & F.col(quoted(c)).isNull()).alias("nulos"), F.coalesce(F.sum(F.length(quoted(c))), F.lit(0)).cast("long").alias("caracteres"))
            for c in self.columns
        ]
        by_file = self.parsed.groupBy("archivo", "cargado_en").agg(
            F.max(F.when(F.col("es_cabecera"), F.col("campos"))).alias("cabecera"),
            F.count_if(landed).alias("filas"),
            F.count_if(~landed & ~F.col("es_cabecera")).alias("rechazadas"),
            F.max(F.when(landed, F.col("fila"))).alias("ultima_fila"),
            F.array(*counts).alias("columnas"),
        )
        listed = by_file.select("*", F.inline("columnas")).where(F.array_contains("cabecera", F.col("columna")))
        return listed.select("archivo", "columna", "cargado_en", "filas", "rechazadas", "ultima_fila", "nulos", "caracteres")
