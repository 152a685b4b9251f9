"""Equal-frequency bins of a numeric column, exact or approximate.

Exact quantiles use linear interpolation between the sorted values at 0-based
positions ``p (n - 1)``.  Spark's ``percentile`` would gather every distinct
value into one task, so the exact edges are found by selection instead:

1. ``percentile_approx`` brackets each needed rank within a small value range;
2. one pass counts the rows below each bracket;
3. only the rows inside the brackets are ranked (one small window per bracket),
   which pins the value at each needed rank exactly.

If a bracket misses its rank (the sketch's guarantee makes this rare), that
bracket is widened to the whole column, which is still exact.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUINTILES = tuple(Fraction(k, 5) for k in range(6))
DEFAULT_ACCURACY = 100_000


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation in the two-sided form that is exact at both ends."""
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


def values_at_ranks(df: DataFrame, col: str, ranks: list[int], n: int,
                    accuracy: int = DEFAULT_ACCURACY, sketch: dict[float, float] | None = None) -> dict[int, float]:
    """The exact values at the given 0-based ranks of ``col`` sorted ascending.

    ``sketch`` optionally maps probabilities to sketched values already at hand;
    brackets are then taken from it instead of from a new sketch pass.
    """
    ranks = sorted(set(ranks))
    if not ranks:
        return {}
    x = F.col(col)
    if n == 1:
        v = df.agg(F.min(x)).first()[0]
        return {r: v for r in ranks}
    if sketch:
        # The nearest sketched values below and above each rank's probability.
        keys = sorted(sketch)
        brackets = []
        for r in ranks:
            p = r / (n - 1)
            below = [sketch[k] for k in keys if k <= p - 1.0 / accuracy] or [sketch[keys[0]]]
            above = [sketch[k] for k in keys if k >= p + 1.0 / accuracy] or [sketch[keys[-1]]]
            brackets.append((below[-1], above[0]))
    else:
        slack = n // accuracy + 2
        probs = []
        for r in ranks:
            probs += [max(r - slack, 0) / (n - 1), min(r + slack, n - 1) / (n - 1)]
        approx = df.agg(F.percentile_approx(x, probs, accuracy).alias("q")).first()["q"]
        brackets = [(approx[2 * i], approx[2 * i + 1]) for i in range(len(ranks))]

    def resolve(brk: list[tuple[float, float]]) -> tuple[list[int], list[int]]:
        exprs = []
        for lo, hi in brk:
            exprs.append(F.count_if(x < F.lit(lo)))
            exprs.append(F.count_if((x >= F.lit(lo)) & (x <= F.lit(hi))))
        row = df.agg(*exprs).first()
        return [row[2 * i] for i in range(len(brk))], [row[2 * i + 1] for i in range(len(brk))]

    below, inside = resolve(brackets)
    missed = [i for i, r in enumerate(ranks) if not (below[i] <= r < below[i] + inside[i])]
    if missed:
        lo_all, hi_all = df.agg(F.min(x), F.max(x)).first()
        for i in missed:
            brackets[i] = (lo_all, hi_all)
        below, inside = resolve(brackets)

    tags = F.array(*[
        F.when((x >= F.lit(lo)) & (x <= F.lit(hi)), F.lit(i)) for i, (lo, hi) in enumerate(brackets)])
    # Distinct values with their counts, so a heavily repeated value is one row.
    tagged = (df.select(x.alias("v"), F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("b"))
              .groupBy("b", "v").agg(F.count(F.lit(1)).alias("c")))
    offsets = F.array(*[F.lit(ranks[i] - below[i]) for i in range(len(ranks))])
    upto = F.sum("c").over(Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = tagged.withColumn("upto", upto).withColumn("off", F.element_at(offsets, F.col("b") + 1))
    picked = (ranked.where((F.col("upto") - F.col("c") <= F.col("off")) & (F.col("off") < F.col("upto")))
              .select("b", "v").collect())
    return {ranks[row["b"]]: row["v"] for row in picked}


def exact_quantiles(df: DataFrame, col: str, probs=QUINTILES,
                    accuracy: int = DEFAULT_ACCURACY) -> tuple[int, list[float]]:
    """``(n, edges)``: interpolated quantiles of the non-null values of ``col``.

    The row count and a first sketch come from one pass; the sketch's values at
    the needed ranks then seed the exact selection.
    """
    data = df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col)))
    probs = [Fraction(p) for p in probs]
    # Sketch each quantile a little to both sides, so the needed ranks fall between.
    margin = 3.0 / accuracy
    sketch_probs = sorted({min(max(float(p) + d, 0.0), 1.0) for p in probs for d in (-margin, margin)})
    row = data.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx(col, sketch_probs, accuracy).alias("q")).first()
    n = row["n"]
    if n == 0:
        return 0, []
    positions = []
    for p in probs:
        num = p * (n - 1)
        lo = num.numerator // num.denominator
        positions.append((lo, min(lo + 1, n - 1), float(num - lo)))
    needed = [lo for lo, _, _ in positions] + [hi for _, hi, t in positions if t > 0]
    sketch = dict(zip(sketch_probs, row["q"]))
    values = values_at_ranks(data, col, needed, n, accuracy, sketch)
    edges = [values[lo] if t == 0 else _lerp(values[lo], values[hi], t) for lo, hi, t in positions]
    return n, edges


def approx_quantiles(df: DataFrame, col: str, accuracy: int = 10_000) -> tuple[int, list[float]]:
    """``(n, edges)`` with exact minimum and maximum and sketched inner quintiles."""
    data = df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col)))
    row = data.agg(
        F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"),
        F.percentile_approx(col, [0.2, 0.4, 0.6, 0.8], accuracy).alias("q"),
    ).first()
    if row["n"] == 0:
        return 0, []
    inner = sorted(row["q"])
    inner = [min(max(v, row["lo"]), row["hi"]) for v in inner]
    return row["n"], [row["lo"], *inner, row["hi"]]


def collapse_edges(edges: list[float]) -> list[float]:
    """Equal edges collapse to one; order is kept."""
    out: list[float] = []
    for e in edges:
        if not out or e != out[-1]:
            out.append(e)
    return out


def bin_index(x: Column, edges: list[float]) -> Column:
    """Number of inner edges strictly below ``x``: bin ``i`` is (e_i, e_(i+1)], bin 0 holds e_0."""
    inner = edges[1:-1]
    if not inner:
        return F.lit(0)
    expr = F.lit(0)
    for e in inner:
        expr = expr + F.when(x > F.lit(e), 1).otherwise(0)
    return expr


def assign_bins(df: DataFrame, col: str, edges: list[float]) -> DataFrame:
    """Adds ``bin``, ``bin_lo`` and ``bin_hi``; all null when there are fewer than two edges."""
    if len(edges) < 2:
        return df.withColumns({"bin": F.lit(None).cast("int"), "bin_lo": F.lit(None).cast("double"),
                               "bin_hi": F.lit(None).cast("double")})
    b = bin_index(F.col(col), edges).cast("int")
    lows = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    highs = F.array(*[F.lit(float(e)) for e in edges[1:]])
    return (df.withColumn("bin", b)
            .withColumn("bin_lo", F.element_at(lows, F.col("bin") + 1))
            .withColumn("bin_hi", F.element_at(highs, F.col("bin") + 1)))
