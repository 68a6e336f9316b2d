"""Table profiling: size, nulls, duplicates, categories, numbers, dates, types
and string quality.

Every profile is one or two aggregates per table, never one job per column:
wide tables are unpivoted into (column, value) rows or aggregated with one
expression per column. Only scalars and bounded example lists reach the
driver. Each function takes one table and its name; ``stack_tables`` runs a
profile over several tables and stacks the results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curato.functions.dates import DEFAULT_AS_OF, DMY_SHAPE, ISO_SHAPE, age_years, parse_date
from curato.functions.numbers import first_number, plain_number, plain_or_first_number, round_half_even
from curato.functions.text import is_blank, normalize_category, strip
from curato.operators.dedupe import row_fingerprint
from curato.operators.quantiles import exact_quantiles
from curato.sources.raw import FILE_ORDER, data_columns, quoted
from curato.sources.storage import materialize

# Characters that are not letters, digits, underscore, whitespace or - . / , + ( ).
UNUSUAL = r"(?U)[^\p{L}\p{N}_\s./,+()\-]"
# Value sets a boolean column may hold (compared stripped and lower-cased).
BOOL_SETS = [
    {"true", "false"},
    {"si", "no"},
    {"sí", "no"},
    {"1", "0"},
    {"yes", "no"},
    {"activo", "inactivo"},
]

#: A column sketched at more distinct values than this has more than twenty.
SURELY_MANY = 1_000
#: Columns of up to about this many values are judged by their distinct values.
GROUPED_VALUES = 100_000


def stack_tables(tables: dict[str, DataFrame], profile: Callable[..., DataFrame], **opts) -> DataFrame:
    """Run ``profile(df, name)`` on every table and stack the results."""
    parts = [profile(df, name, **opts) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pct(num: Column, den: Column, digits: int = 2) -> Column:
    return round_half_even(F.try_divide(F.lit(100.0) * num, den), digits)


def _rows_of(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def long_values(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Unpivot text columns into (columna, valor) rows, one per cell."""
    keep = keep or []
    return df.select(*keep, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        keep, cols, "columna", "valor"
    )


def _schema_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """A one-column table of column names, in table order."""
    return df.sparkSession.range(1).select(
        _rows_of([F.struct(F.lit(c).alias("columna"), F.lit(i + 1).alias("_pos")) for i, c in enumerate(cols)])
    )


def table_profile(df: DataFrame, name: str, cols: list[str] | None = None) -> DataFrame:
    """Rows, data columns, null cells, duplicate rows (beyond the first copy,
    nulls equal) and their percentages, in one aggregate over row fingerprints."""
    cols = cols if cols is not None else data_columns(df)
    names = [quoted(c) for c in cols]
    row_nulls = sum((F.col(c).isNull().cast("long") for c in names), F.lit(0).cast("long"))
    groups = df.groupBy(*row_fingerprint(df, cols)).agg(F.count(F.lit(1)).alias("_k"), F.sum(row_nulls).alias("_nulls"))
    got = groups.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("filas"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("nulos_totales"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("duplicados"),
    )
    ncols = F.lit(len(cols))
    return got.select(
        F.lit(name).alias("tabla"),
        "filas",
        ncols.cast("int").alias("columnas"),
        "nulos_totales",
        _pct(F.col("nulos_totales"), F.col("filas") * ncols).alias("pct_nulos"),
        "duplicados",
        _pct(F.col("duplicados"), F.col("filas")).alias("pct_duplicados"),
    )


def sql_type(dtype: str) -> str:
    """Lower-case SQL type name; timestamps without zone are reported as timestamp."""
    return "timestamp" if dtype == "timestamp_ntz" else dtype


def describe_schema(df: DataFrame, name: str) -> DataFrame:
    """One row per column: position, type, and the table's row and column counts."""
    rows = _rows_of(
        [
            F.struct(F.lit(c).alias("columna"), F.lit(i + 1).alias("posicion"), F.lit(sql_type(t)).alias("tipo"))
            for i, (c, t) in enumerate(df.dtypes)
        ]
    )
    return (
        df.agg(F.count(F.lit(1)).alias("filas"))
        .select(F.lit(name).alias("tabla"), rows, "filas", F.lit(len(df.columns)).alias("columnas"))
        .select("tabla", "columna", "posicion", "tipo", "filas", "columnas")
    )


def preview(df: DataFrame, name: str, n: int = 5, order: list[str] = FILE_ORDER) -> DataFrame:
    """First and last ``n`` rows in file order (distributed top-k, no full sort)."""
    key = df.columns[0]
    parts = []
    for end, cols in (("inicio", [F.col(c).asc() for c in order]), ("fin", [F.col(c).desc() for c in order])):
        top = df.orderBy(*cols).limit(n)
        parts.append(
            top.withColumn("posicion", F.row_number().over(Window.orderBy(*cols)).cast("int")).select(
                F.lit(name).alias("tabla"),
                F.lit(end).alias("extremo"),
                "posicion",
                "archivo",
                "fila",
                F.col(key).cast("string").alias("clave"),
            )
        )
    return parts[0].unionByName(parts[1])


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """Per column: nulls, blank texts, their total and percent of rows; only columns with some."""
    cols = data_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.count_if(is_blank(c)).alias(f"_b{i}")]
    got = df.agg(*aggs)
    rows = _rows_of(
        [
            F.struct(F.lit(c).alias("columna"), F.col(f"_n{i}").alias("nulos"), F.col(f"_b{i}").alias("vacios"))
            for i, c in enumerate(cols)
        ]
    )
    out = got.select("_rows", rows).withColumn("total", F.col("nulos") + F.col("vacios"))
    return out.where(F.col("total") > 0).select(
        F.lit(name).alias("tabla"), "columna", "nulos", "vacios", "total", _pct(F.col("total"), F.col("_rows")).alias("pct")
    )


def missing_mask(df: DataFrame, name: str) -> DataFrame:
    """Every missing (null or blank) cell by archivo, fila and column; replays add nothing."""
    long = long_values(df, data_columns(df), ["archivo", "fila"])
    missing = long.where(F.col("valor").isNull() | is_blank("valor"))
    return missing.select(F.lit(name).alias("tabla"), "archivo", "fila", "columna").distinct()


def duplicate_profile(df: DataFrame, name: str, key: str | None = None, examples: int = 10, order: list[str] = FILE_ORDER) -> DataFrame:
    """Repeated full rows, repeated non-null keys and the first repeated keys in file order."""
    cols = data_columns(df)
    key = key or cols[0]
    full = df.groupBy(*row_fingerprint(df, cols)).agg(F.count(F.lit(1)).alias("_k")).agg(
        F.coalesce(F.sum("_k"), F.lit(0)).alias("filas"), F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("filas_duplicadas")
    )
    per_key = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_k"), F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    )
    ids = per_key.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("ids_duplicados"))
    first_repeated = (
        per_key.where(F.col("_k") > 1)
        .orderBy("_first")
        .limit(examples)
        .agg(F.array_sort(F.collect_list(F.struct("_first", F.col(key).alias("k")))).alias("_ex"))
        .select(F.transform("_ex", lambda s: s["k"]).alias("ids_ejemplo"))
    )
    # Each piece is a single row; joining single rows needs a shared constant key.
    one = F.lit(1).alias("_one")
    joined = full.select("*", one).join(ids.select("*", one), "_one").join(first_repeated.select("*", one), "_one")
    return joined.select(
        F.lit(name).alias("tabla"),
        F.col("filas_duplicadas").cast("long"),
        _pct(F.col("filas_duplicadas"), F.col("filas")).alias("pct_filas"),
        F.col("ids_duplicados").cast("long"),
        _pct(F.col("ids_duplicados"), F.col("filas")).alias("pct_ids"),
        F.coalesce(F.col("ids_ejemplo"), F.array().cast("array<string>")).alias("ids_ejemplo"),
    )


def _distinct_values(df: DataFrame) -> DataFrame:
    """Distinct non-null (columna, valor) pairs of the data columns with their counts, computed once."""
    long = long_values(df, data_columns(df)).where(F.col("valor").isNotNull())
    return materialize(long.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("_k")), "value-counts")


def category_profile(df: DataFrame, name: str) -> DataFrame:
    """Distinct raw and normalised values per text column, edge spaces and inconsistency."""
    per_value = _distinct_values(df)
    edge = F.col("valor").startswith(" ") | F.col("valor").endswith(" ")
    stats = per_value.groupBy("columna").agg(
        F.count(F.lit(1)).alias("distintos_crudo"),
        F.count_distinct(normalize_category("valor")).alias("distintos_normalizados"),
        F.bool_or(edge).alias("espacios_borde"),
    )
    out = _schema_columns(df, data_columns(df)).join(stats, "columna", "left")
    return out.orderBy("_pos").select(
        F.lit(name).alias("tabla"),
        "columna",
        F.coalesce("distintos_crudo", F.lit(0)).cast("long").alias("distintos_crudo"),
        F.coalesce("distintos_normalizados", F.lit(0)).cast("long").alias("distintos_normalizados"),
        F.coalesce("espacios_borde", F.lit(False)).alias("espacios_borde"),
        (F.coalesce("distintos_crudo", F.lit(0)) != F.coalesce("distintos_normalizados", F.lit(0))).alias("inconsistente"),
    )


def value_frequencies(df: DataFrame, name: str, all_below: int = 30, top: int = 10) -> DataFrame:
    """Counts of normalised values per text column: all of them when the column
    has at most ``all_below`` raw distinct values, else the ``top`` most frequent.

    The top-k filter on a ranking window is planned as a per-partition group
    limit before the shuffle, so a column with millions of distinct values
    never sends them all to one task.
    """
    per_value = _distinct_values(df)
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    # One row per column: which columns list every value.
    raw_distinct = {r.columna: r._raw for r in per_value.groupBy("columna").agg(F.count(F.lit(1)).alias("_raw")).collect()}
    few = [c for c, n in raw_distinct.items() if n <= all_below]
    many = [c for c, n in raw_distinct.items() if n > all_below]
    norm = per_value.groupBy("columna", normalize_category("valor").alias("valor")).agg(F.sum("_k").alias("conteo"))
    rank = F.row_number().over(Window.partitionBy("columna").orderBy(F.desc("conteo"), F.asc("valor")))
    listed = norm.where(F.col("columna").isin(few)).withColumn("rango", rank)
    # A plain rank filter lets Spark cut each column to its top values per partition before the shuffle.
    top_values = norm.where(F.col("columna").isin(many)).withColumn("rango", rank).where(F.col("rango") <= top)
    kept = listed.unionByName(top_values)
    one = F.lit(1).alias("_one")
    return kept.select("*", one).join(rows.select("*", one), "_one").select(
        F.lit(name).alias("tabla"),
        "columna",
        "valor",
        F.col("conteo").cast("long"),
        _pct(F.col("conteo"), F.col("_rows"), 1).alias("pct"),
        F.col("rango").cast("int"),
    )


def numeric_cells(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each numeric-intended cell parsed once: ``v<i>`` its value (plain
    number, else first number in it), ``b<i>`` its text when not a plain
    number. Written once so later passes read two narrow columns instead of
    re-running the parsing regexes."""
    out = []
    for i, c in enumerate(cols):
        out += [plain_or_first_number(c).alias(f"v{i}"), F.when(F.col(c).isNotNull() & plain_number(c).isNull(), F.col(c)).alias(f"b{i}")]
    return materialize(df.select(*out), "numeric_cells")


def numeric_profile(df: DataFrame, name: str, cols: list[str], examples: int = 5) -> DataFrame:
    """Unparseable cells with their most frequent examples, then min, max,
    mean, exact median and sample deviation of each cell's value (its plain
    number, else the first number in it)."""
    cols = [c for c in cols if c in df.columns]
    cells = numeric_cells(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"v{i}")
        aggs += [F.count(f"b{i}"), F.count_if(v.isNull()), F.min(v), F.max(v), F.avg(v), F.stddev_samp(v), F.count(v)]
    stats = cells.agg(*aggs).first()
    counts = {f"v{i}": stats[7 * i + 6] for i in range(len(cols))}
    med = exact_quantiles(cells, [f"v{i}" for i in range(len(cols))], [0.5], known_counts=counts).values
    bad = long_values(cells.select(*[F.col(f"b{i}").alias(c) for i, c in enumerate(cols)]), cols).where(F.col("valor").isNotNull())
    bad = bad.groupBy("columna", "valor").count()
    rank = F.row_number().over(Window.partitionBy("columna").orderBy(F.desc("count"), F.asc("valor")))
    top = (
        bad.withColumn("_r", rank)
        .where(F.col("_r") <= examples)
        .groupBy("columna")
        .agg(F.array_sort(F.collect_list(F.struct("_r", "valor"))).alias("_ex"))
        .select("columna", F.transform("_ex", lambda s: s["valor"]).alias("ejemplos"))
    )
    rows = []
    for i, c in enumerate(cols):
        st = stats[7 * i : 7 * i + 7]
        rows.append(
            F.struct(
                F.lit(c).alias("columna"),
                F.lit(st[0]).cast("long").alias("no_parseables"),
                F.lit(st[1]).cast("long").alias("sin_valor"),
                F.lit(st[2]).cast("double").alias("minimo"),
                F.lit(st[3]).cast("double").alias("maximo"),
                F.lit(st[4]).cast("double").alias("media"),
                F.lit(med[f"v{i}"][0]).cast("double").alias("mediana"),
                F.lit(st[5]).cast("double").alias("desviacion"),
            )
        )
    base = df.sparkSession.range(1).select(_rows_of(rows))
    return base.join(top, "columna", "left").select(
        F.lit(name).alias("tabla"),
        "columna",
        "no_parseables",
        F.coalesce("ejemplos", F.array().cast("array<string>")).alias("ejemplos"),
        "sin_valor",
        "minimo",
        "maximo",
        "media",
        "mediana",
        "desviacion",
    )


def outlier_counts(df: DataFrame, name: str, cols: list[str], z: float = 3.0, k: float = 1.5) -> DataFrame:
    """Values beyond ``z`` population deviations and beyond the ``k`` IQR fences."""
    cols = [c for c in cols if c in df.columns]
    cells = numeric_cells(df, cols).select(*[F.col(f"v{i}").alias(c) for i, c in enumerate(cols)])
    stats = cells.agg(*[e for c in cols for e in (F.avg(c), F.stddev_pop(c), F.count(c))]).first()
    counts = {c: stats[3 * i + 2] for i, c in enumerate(cols)}
    q = exact_quantiles(cells, cols, [0.25, 0.75], known_counts=counts)
    aggs = []
    for i, c in enumerate(cols):
        v, mean, std = F.col(c), stats[3 * i], stats[3 * i + 1]
        q1, q3 = q.values[c]
        zc = F.count_if(F.abs(v - F.lit(mean)) / F.lit(std) > z) if std else F.lit(0).cast("long")
        if q1 is None:
            ic = F.lit(0).cast("long")
        else:
            iqr = q3 - q1
            ic = F.count_if((v < F.lit(q1 - k * iqr)) | (v > F.lit(q3 + k * iqr)))
        aggs.append(F.struct(F.lit(c).alias("columna"), F.count(v).alias("n"), zc.alias("fuera_z"), ic.alias("fuera_iqr")))
    return (
        cells.agg(F.array(*aggs).alias("_a"))
        .select(F.inline("_a"))
        .where(F.col("n") > 0)
        .select(F.lit(name).alias("tabla"), "columna", "n", "fuera_z", "fuera_iqr")
    )


def date_format_census(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """Counts of date shapes (ISO, day-first, other, missing) of stripped values."""
    rows = []
    for c in [c for c in cols if c in df.columns]:
        s = strip(c)
        missing = F.col(c).isNull() | (s == "")
        iso = ~missing & s.rlike(ISO_SHAPE)
        dmy = ~missing & s.rlike(DMY_SHAPE)
        rows.append(
            F.struct(
                F.lit(c).alias("columna"),
                F.count_if(iso).alias("iso"),
                F.count_if(dmy).alias("dmy"),
                F.count_if(~missing & ~iso & ~dmy).alias("otros"),
                F.count_if(missing).alias("nulos"),
            )
        )
    return df.agg(F.array(*rows).alias("_a")).select(F.lit(name).alias("tabla"), F.inline("_a"))


def date_profile(df: DataFrame, name: str, cols: list[str], as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unparseable values, earliest and latest dates, future dates and dates before 1900."""
    rows = []
    for c in [c for c in cols if c in df.columns]:
        d = parse_date(c)
        rows.append(
            F.struct(
                F.lit(c).alias("columna"),
                F.count_if(F.col(c).isNotNull() & d.isNull()).alias("no_parseables"),
                F.min(d).alias("minimo"),
                F.max(d).alias("maximo"),
                F.count_if(d > F.lit(as_of)).alias("futuras"),
                F.count_if(d < F.lit(dt.date(1900, 1, 1))).alias("antes_1900"),
            )
        )
    return df.agg(F.array(*rows).alias("_a")).select(F.lit(name).alias("tabla"), F.inline("_a"))


def year_distribution(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """Parseable dates per calendar year of each date column."""
    cols = [c for c in cols if c in df.columns]
    years = long_values(df.select(*[F.year(parse_date(c)).alias(c) for c in cols]), cols)
    return (
        years.where(F.col("valor").isNotNull())
        .groupBy("columna", F.col("valor").cast("int").alias("anio"))
        .agg(F.count(F.lit(1)).alias("conteo"))
        .select(F.lit(name).alias("tabla"), "columna", "anio", "conteo")
    )


def suggest_types(df: DataFrame, name: str, examples: int = 3) -> DataFrame:
    """Type hints (INT, FLOAT, DATETIME, CATEGORY, BOOLEAN) for text columns,
    with the values that block a numeric type. Hints are not exclusive.

    Columns of few values are judged by their distinct values, the others cell by
    cell in one aggregate. Columns of keys are never shuffled.
    """
    cols = data_columns(df)

    def measures(x: Column, num: Column, date: Column, low: Column, k: Column) -> list[Column]:
        """Values, numbers, whether those are whole, dates, and whether a boolean set holds all values; each counts ``k`` times."""
        return [
            F.coalesce(F.sum(F.when(x.isNotNull(), k)), F.lit(0)),
            F.coalesce(F.sum(F.when(num.isNotNull(), k)), F.lit(0)),
            F.coalesce(F.bool_and(F.when(num.isNotNull(), num == F.floor(num))), F.lit(True)),
            F.coalesce(F.sum(F.when(date.isNotNull(), k)), F.lit(0)),
            F.array(*[F.bool_and(F.when(x.isNotNull(), low.isin(sorted(s)))) for s in BOOL_SETS]),
        ]

    sizes = dict(zip(cols, df.agg(*[F.approx_count_distinct(F.col(c)) for c in cols]).first(), strict=True))
    few, many = [c for c in cols if sizes[c] <= GROUPED_VALUES], [c for c in cols if sizes[c] > GROUPED_VALUES]
    stats, norm_counts = {c: (0, 0, True, 0, []) for c in cols}, {}
    if few:
        per_value = long_values(df, few).where(F.col("valor").isNotNull()).groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("_k"))
        forms = per_value.select("columna", "_k", F.col("valor").alias("_x"), plain_number("valor").alias("_n"), parse_date("valor").alias("_d"), F.lower(strip("valor")).alias("_l"), normalize_category("valor").alias("_c"))
        for r in forms.groupBy("columna").agg(*measures(*map(F.col, ("_x", "_n", "_d", "_l", "_k"))), F.count_distinct("_c")).collect():
            stats[r[0]], norm_counts[r[0]] = r[1:6], r[6]
    if many:
        # Derive each column's forms once, then aggregate plain columns.
        forms = df.select(*[e for i, c in enumerate(many) for e in (F.col(c).alias(f"_x{i}"), plain_number(c).alias(f"_n{i}"), parse_date(c).alias(f"_d{i}"), F.lower(strip(c)).alias(f"_l{i}"))])
        aggs = [e for i in range(len(many)) for e in (*measures(*(F.col(f"_{form}{i}") for form in "xndl"), F.lit(1)), F.approx_count_distinct(f"_l{i}"))]
        row = forms.agg(*aggs).first()
        stats |= {c: row[6 * i : 6 * i + 5] for i, c in enumerate(many)}
        # The sketch only rules columns out, far above the limit of a category; the others are counted exactly.
        respelled = [c for i, c in enumerate(many) if row[6 * i + 5] <= SURELY_MANY]
        if respelled:
            normal = long_values(df, respelled).select("columna", normalize_category("valor").alias("valor")).where(F.col("valor").isNotNull()).distinct()
            norm_counts |= {r.columna: r.n for r in normal.groupBy("columna").agg(F.count(F.lit(1)).alias("n")).collect()}
    numeric = [c for c in cols if stats[c][0] and stats[c][1] / stats[c][0] >= 0.9]
    hints = []
    for c in cols:
        n, n_num, whole, n_date, bools = stats[c]
        n_norm = norm_counts.get(c, SURELY_MANY)
        if n == 0:
            continue
        p = n_num / n
        if p >= 0.9:
            hints.append((c, "INT" if whole else "FLOAT", n - n_num, True, None))
        if p < 0.9 and n_date / n >= 0.85:
            hints.append((c, "DATETIME", None, False, None))
        if n > 30 and n_norm <= 20:
            hints.append((c, "CATEGORY", None, False, n_norm))
        if any(b for b in bools if b):
            hints.append((c, "BOOLEAN", None, False, None))
    rows = [
        F.struct(
            F.lit(c).alias("columna"),
            F.lit(h).alias("sugerencia"),
            F.lit(bad).cast("long").alias("no_convertibles"),
            F.lit(wants).alias("_wants"),
            F.lit(nd).cast("long").alias("distintos"),
        )
        for c, h, bad, wants, nd in hints
    ]
    empty = "columna string, sugerencia string, no_convertibles bigint, _wants boolean, distintos bigint"
    base = df.sparkSession.range(1).select(_rows_of(rows)) if rows else df.sparkSession.createDataFrame([], empty)
    if numeric:
        blocking = long_values(df, numeric).where(F.col("valor").isNotNull() & plain_number("valor").isNull()).groupBy("columna", "valor").count()
        rank = F.row_number().over(Window.partitionBy("columna").orderBy(F.desc("count"), F.asc("valor")))
        top = (
            blocking.withColumn("_r", rank)
            .where(F.col("_r") <= examples)
            .groupBy("columna")
            .agg(F.array_sort(F.collect_list(F.struct("_r", "valor"))).alias("_ex"))
            .select("columna", F.transform("_ex", lambda s: s["valor"]).alias("_ejemplos"))
        )
        base = base.join(top, "columna", "left")
    else:
        base = base.withColumn("_ejemplos", F.lit(None).cast("array<string>"))
    return base.select(
        F.lit(name).alias("tabla"),
        "columna",
        "sugerencia",
        "no_convertibles",
        F.when(F.col("_wants"), F.coalesce("_ejemplos", F.array().cast("array<string>"))).alias("ejemplos"),
        "distintos",
    )


def string_quality(df: DataFrame, name: str, examples: int = 5, order: list[str] = FILE_ORDER) -> DataFrame:
    """Edge and double spaces, all-upper and all-lower values, unusual
    characters, a mixed-case flag and the first flagged values in file order."""
    long = long_values(df, data_columns(df), order).where(F.col("valor").isNotNull())
    v = F.col("valor")
    upper = (v != F.lower(v)) & (v == F.upper(v))
    lower = (v != F.upper(v)) & (v == F.lower(v))
    starts, ends = v.startswith(" "), v.endswith(" ")
    stats = long.groupBy("columna").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(starts).alias("inicio_espacio"),
        F.count_if(ends).alias("fin_espacio"),
        F.count_if(v.contains("  ")).alias("doble_espacio"),
        F.count_if(upper).alias("mayusculas"),
        F.count_if(lower).alias("minusculas"),
        F.count_if(v.rlike(UNUSUAL)).alias("raros"),
    )
    first = F.row_number().over(Window.partitionBy("columna").orderBy(*[F.col(c) for c in order]))
    shown = (
        long.where(starts | ends | upper)
        .withColumn("_r", first)
        .where(F.col("_r") <= examples)
        .groupBy("columna")
        .agg(F.array_sort(F.collect_list(F.struct("_r", "valor"))).alias("_ex"))
        .select("columna", F.transform("_ex", lambda s: s["valor"]).alias("ejemplos"))
    )
    return stats.join(shown, "columna", "left").select(
        F.lit(name).alias("tabla"),
        "columna",
        "inicio_espacio",
        "fin_espacio",
        "doble_espacio",
        "mayusculas",
        "minusculas",
        "raros",
        ((F.col("mayusculas") > 0) & (F.col("mayusculas") < F.col("_n"))).alias("case_mixto"),
        F.coalesce("ejemplos", F.array().cast("array<string>")).alias("ejemplos"),
    )


def range_rule(
    df: DataFrame, measure: str, value: Column, low: Callable[[Column], Column], high: Callable[[Column], Column] | None
) -> DataFrame:
    """Min, max, mean, low and high violations and nulls of one measure."""
    return df.agg(
        F.lit(measure).alias("medida"),
        F.min(value).cast("double").alias("minimo"),
        F.max(value).cast("double").alias("maximo"),
        F.avg(value).alias("media"),
        F.count_if(low(value)).alias("bajo"),
        (F.count_if(high(value)) if high else F.lit(None).cast("long")).alias("alto"),
        F.count_if(value.isNull()).alias("nulos"),
    )


def age_measure(birth: str, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    return age_years(parse_date(birth), as_of)
