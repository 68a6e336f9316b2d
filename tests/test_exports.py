"""Landing raw CSV exports. All export texts are made up for the tests."""

import datetime as dt
import random

import pytest

from curato.functions.text import NULL_TOKENS
from curato.plans.landing import csv_export_landing, merge_clinic_exports
from curato.sources.exports import LandedExports
from curato.sources.raw import RAW_COLUMNS

LOADED = dt.datetime(2024, 3, 1, 10, 20, 30, 123456)


def plain_records(text: str) -> list[tuple[int, list[str]]]:
    """Records of a CSV text and the lines where they begin, character by character."""
    records, fields, cell, inside, was_quoted, line, first = [], [], "", False, False, 1, 1
    text = text.removeprefix("﻿").replace("\r\n", "\n") + "\n"
    for c in text:
        if c == '"':
            cell += '"' if was_quoted and not inside else ""
            inside, was_quoted = not inside, True
        elif c in ",\n" and not inside:
            fields.append(cell)
            cell, was_quoted = "", False
            if c == "\n":
                if fields != [""]:
                    records.append((first, fields))
                fields, first = [], line + 1
        else:
            cell += c
        line += c == "\n"
    return records


def export(draw: random.Random, records: int, end: str = "\n") -> str:
    cells = ["1.0", " x ", "NA", "", "é🙂", '"a,b"', '"he said ""no"""', '"two\nlines"', '"\n\n1,2,3\n"', '""']
    rows = [",".join(draw.choice(cells) for _ in range(3 if draw.random() < 0.95 else draw.choice([1, 2, 4]))) for _ in range(records)]
    return end.join(["b,a,c", *(row if draw.random() < 0.9 else row + end for row in rows)]).replace("\n", end) if end == "\n" else end.join(["b,a,c", *(r.replace("\n", " ") for r in rows)])


def expected(text: str) -> tuple[list, list]:
    (_, header), *records = plain_records(text)
    landed = [(*(None if (v := r[header.index(c)]) == "" or v in NULL_TOKENS else v for c in "abc"), line) for line, r in records if len(r) == len(header)]
    return landed, [(line, r) for line, r in records if len(r) != len(header)]


def found(landed: LandedExports, name: str) -> tuple[list, list]:
    rows = landed.rows.where(landed.rows["archivo"] == name).orderBy("fila").collect()
    rejected = landed.rejected.where(landed.rejected["archivo"] == name).orderBy("fila").collect()
    return [(r["a"], r["b"], r["c"], r["fila"]) for r in rows], [(r["fila"], r["campos"]) for r in rejected]


def test_exports_land_like_a_plain_parser(spark):
    draw = random.Random(7)
    texts = {"t_1.csv": export(draw, 200), "t_2.csv": "﻿" + export(draw, 50, "\r\n"), "t_3.csv": "b,a,c", "t_4.csv": "c,b,a\n1,2,3\n\n\n", "t_5.csv": ""}
    table = spark.createDataFrame([(name, LOADED, text) for name, text in texts.items()], "archivo string, cargado_en timestamp_ntz, contenido string")
    landed = LandedExports(table, ["a", "b", "c"])
    for name in ("t_1.csv", "t_2.csv", "t_3.csv", "t_4.csv"):
        assert found(landed, name) == expected(texts[name])
    report = {(r["archivo"], r["columna"]): r for r in landed.report().collect()}
    assert {name for name, _ in report} == {"t_1.csv", "t_2.csv", "t_3.csv", "t_4.csv"} and len(report) == 12
    assert tuple(report["t_3.csv", "a"])[2:] == (LOADED, 0, 0, None, 0, 0)
    rows, rejected = expected(texts["t_1.csv"])
    cells = [r[0] for r in rows]
    assert tuple(report["t_1.csv", "a"])[3:] == (len(rows), len(rejected), rows[-1][3], cells.count(None), sum(len(c) for c in cells if c))


def test_landed_tables_have_the_raw_layout(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    report = csv_export_landing(spark, folder, str(tmp_path / "landed")).collect()
    texts = {r["archivo"]: r["contenido"] for r in spark.read.parquet(f"{folder}/exportes.parquet").collect()}
    for name, columns in RAW_COLUMNS.items():
        raw, landed = spark.read.parquet(f"{folder}/{name}.parquet"), spark.read.parquet(f"{tmp_path}/landed/{name}.parquet")
        assert landed.dtypes == raw.dtypes
        assert landed.count() == sum(r["filas"] for r in report if r["tabla"] == name and r["columna"] == columns[0])
    assert {r["archivo"] for r in report} == set(texts)
    for r in report:
        records = plain_records(texts[r["archivo"]])
        width = len(records[0][1])
        fit = [line for line, x in records[1:] if len(x) == width]
        assert (r["filas"], r["rechazadas"], r["ultima_fila"]) == (len(fit), len(records) - 1 - len(fit), max(fit, default=None))


def test_both_clinics_are_cleaned_together(spark, data_root):
    merged = merge_clinic_exports(spark, f"{data_root}/sf0.001")
    origins = {r["origen"]: r for r in merged.selectExpr("*", "id_paciente = 1 AS placeholder").groupBy("origen").agg({"placeholder": "max", "fila": "count"}).collect()}
    assert set(origins) == {"tabla", "exportes"} and origins["exportes"]["max(placeholder)"]
    assert merged.select("origen", "archivo", "fila").distinct().count() == merged.count()
