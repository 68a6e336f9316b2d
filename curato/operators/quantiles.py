"""Exact and approximate quantiles with bounded memory.

Exact quantiles (linear interpolation between order statistics, as NumPy and
pandas compute them) are found without holding a whole column in one task:

1. one pass counts each column and takes approximate quantiles at
   ``p +- 2/accuracy``; the sketch's rank error is at most ``n/accuracy``, so
   the two values bracket the exact order statistic;
2. a column with at most ``max_exact`` values is finished with Spark's exact
   ``percentile`` (its buffer is bounded by that count);
3. otherwise each bracket is checked by counting the values below and inside
   it. A bracket holding at most ``max_exact`` values is collected and the
   order statistic read from it; a larger one is narrowed with a sketch
   restricted to the bracket, which shrinks it about ``accuracy / 4`` times
   per round. A bracket the sketch cannot shrink holds few distinct values;
   its lowest value is then peeled off per pass (its count decides whether
   it is the answer).

Every pass is one aggregate over all requested columns and quantiles, so the
number of passes does not grow with the number of columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
DEFAULT_MAX_EXACT = 500_000


@dataclass
class Quantiles:
    """Quantile values per column (in the order of ``probs``), counts and passes used."""

    values: dict[str, list[float | None]]
    counts: dict[str, int]
    rounds: int
    minimum: dict[str, float | None] = field(default_factory=dict)
    maximum: dict[str, float | None] = field(default_factory=dict)


@dataclass
class _Target:
    col: int
    k: int
    lo: float
    hi: float
    below: int | None = None
    inside: int | None = None
    state: str = "count"
    value: float | None = None


def _as_columns(columns: dict[str, Column] | list[str]) -> dict[str, Column]:
    if isinstance(columns, dict):
        return dict(columns)
    return {c: F.col(c) for c in columns}


def _clamp(p: float) -> float:
    return min(1.0, max(0.0, p))


def exact_quantiles(
    df: DataFrame,
    columns: dict[str, Column] | list[str],
    probs: list[float],
    *,
    accuracy: int = DEFAULT_ACCURACY,
    max_exact: int = DEFAULT_MAX_EXACT,
    known_counts: dict[str, int] | None = None,
) -> Quantiles:
    """Exact quantiles of non-null values of each column; nulls are ignored.

    ``known_counts`` (non-null values per column, e.g. observed while the
    input was written) lets small columns skip the sizing pass.
    """
    cols = _as_columns(columns)
    names = list(cols)
    base = df.select(*[cols[n].cast("double").alias(f"_q{i}") for i, n in enumerate(names)])
    v = [F.col(f"_q{i}") for i in range(len(names))]
    if known_counts is not None and all(known_counts.get(n, max_exact + 1) <= max_exact for n in names):
        small = [i for i, n in enumerate(names) if known_counts[n] > 0]
        values = {n: [None] * len(probs) for n in names}
        if small:
            row = base.agg(*[F.percentile(v[i], list(probs)) for i in small]).first()
            for j, i in enumerate(small):
                values[names[i]] = list(row[j])
        return Quantiles(values, {n: known_counts[n] for n in names}, 1 if small else 0)
    delta = 2.0 / accuracy
    grid = sorted({_clamp(p - delta) for p in probs} | {_clamp(p + delta) for p in probs})

    first = []
    for i in range(len(names)):
        first += [F.count(v[i]), F.min(v[i]), F.max(v[i]), F.percentile_approx(v[i], grid, accuracy)]
    row = base.agg(*first).first()
    rounds = 1
    counts, mins, maxs, sketch = {}, {}, {}, {}
    for i, n in enumerate(names):
        counts[n], mins[n], maxs[n], sketch[n] = row[4 * i], row[4 * i + 1], row[4 * i + 2], row[4 * i + 3]
    values: dict[str, list[float | None]] = {n: [None] * len(probs) for n in names}

    small = [i for i, n in enumerate(names) if 0 < counts[n] <= max_exact]
    if small:
        row = base.agg(*[F.percentile(v[i], list(probs)) for i in small]).first()
        rounds += 1
        for j, i in enumerate(small):
            values[names[i]] = list(row[j])

    targets: dict[tuple[int, int], _Target] = {}
    for i, n in enumerate(names):
        if counts[n] <= max_exact:
            continue
        for p in probs:
            pos = p * (counts[n] - 1)
            for k in {math.floor(pos), math.ceil(pos)}:
                if (i, k) not in targets:
                    lo = sketch[n][grid.index(_clamp(p - delta))]
                    hi = sketch[n][grid.index(_clamp(p + delta))]
                    targets[(i, k)] = _Target(i, k, lo, hi)

    while any(t.state != "done" for t in targets.values()):
        aggs, readers = [], []
        for t in targets.values():
            x = v[t.col]
            inside = (x >= F.lit(t.lo)) & (x <= F.lit(t.hi))
            if t.state == "count":
                aggs += [F.count_if(x < F.lit(t.lo)), F.count_if(inside)]
                readers.append((t, "count", 2))
            elif t.state == "narrow":
                r = (t.k - t.below) / max(t.inside - 1, 1)
                aggs.append(F.percentile_approx(F.when(inside, x), [_clamp(r - delta), _clamp(r + delta)], accuracy))
                readers.append((t, "narrow", 1))
            elif t.state == "collect":
                aggs.append(F.element_at(F.array_sort(F.collect_list(F.when(inside, x))), t.k - t.below + 1))
                readers.append((t, "collect", 1))
            elif t.state == "split":
                aggs += [F.count_if(x <= F.lit(t.lo)), F.min(F.when((x > F.lit(t.lo)) & (x <= F.lit(t.hi)), x))]
                readers.append((t, "split", 2))
        row = base.agg(*aggs).first()
        rounds += 1
        pos = 0
        for t, kind, width in readers:
            got = row[pos : pos + width]
            pos += width
            if kind == "count":
                below, inside = got
                if below <= t.k < below + inside:
                    t.below, t.inside = below, inside
                    if t.lo == t.hi:
                        t.value, t.state = t.lo, "done"
                    elif inside <= max_exact:
                        t.state = "collect"
                    else:
                        t.state = "narrow"
                else:
                    # The sketch missed; restart from the whole range.
                    n = names[t.col]
                    t.lo, t.hi, t.below, t.inside, t.state = mins[n], maxs[n], 0, counts[n], "narrow"
            elif kind == "narrow":
                lo, hi = got[0]
                # No progress means few distinct values in the bracket: peel them off instead.
                t.state = "split" if (lo, hi) == (t.lo, t.hi) else "count"
                t.lo, t.hi = lo, hi
            elif kind == "split":
                at_or_below, next_value = got
                if t.k < at_or_below:
                    t.value, t.state = t.lo, "done"
                else:
                    t.inside -= at_or_below - t.below
                    t.below, t.lo = at_or_below, next_value
                    if t.lo == t.hi:
                        t.value, t.state = t.lo, "done"
                    else:
                        t.state = "collect" if t.inside <= max_exact else "narrow"
            else:
                t.value, t.state = got[0], "done"

    for i, n in enumerate(names):
        if counts[n] <= max_exact:
            continue
        out = []
        for p in probs:
            pos = p * (counts[n] - 1)
            a = targets[(i, math.floor(pos))].value
            b = targets[(i, math.ceil(pos))].value
            t = pos - math.floor(pos)
            out.append(a if a == b else (a + (b - a) * t if t < 0.5 else b - (b - a) * (1 - t)))
        values[n] = out
    return Quantiles(values, counts, rounds, mins, maxs)


def approx_quantiles(
    df: DataFrame,
    columns: dict[str, Column] | list[str],
    probs: list[float],
    *,
    accuracy: int = DEFAULT_ACCURACY,
) -> Quantiles:
    """One-pass quantile sketch; each result is a value of the column whose rank
    lies within ``n / accuracy`` of the exact rank."""
    cols = _as_columns(columns)
    names = list(cols)
    aggs = []
    for n in names:
        x = cols[n].cast("double")
        aggs += [F.count(x), F.percentile_approx(x, list(probs), accuracy)]
    row = df.agg(*aggs).first()
    values, counts = {}, {}
    for i, n in enumerate(names):
        counts[n] = row[2 * i]
        values[n] = list(row[2 * i + 1]) if row[2 * i + 1] is not None else [None] * len(probs)
    return Quantiles(values, counts, 1)
