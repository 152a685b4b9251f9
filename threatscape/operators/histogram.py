"""Equal-width histogram with a rounded step, counted on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 40


def nice_step(span: float, max_bins: int = MAX_BINS) -> float:
    """Smallest 1, 2 or 5 times a power of ten with ``span / step <= max_bins``; 1 for span 0."""
    if not span or span <= 0:
        return 1.0
    import math

    e = math.floor(math.log10(span / max_bins)) - 1
    while True:
        for m in (1, 2, 5):
            step = m * 10.0 ** e if e >= 0 else m / 10.0 ** (-e)
            if span / step <= max_bins:
                return step
        e += 1


def histogram(df: DataFrame, value: str, by: str, max_bins: int = MAX_BINS) -> DataFrame:
    """Counts of ``value`` per equal-width bin and ``by`` group.

    ``start`` is the minimum rounded down to a multiple of the step; the maximum
    falls in the last bin.  Only the minimum and maximum reach the driver.
    """
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    if lo is None:
        return df.sparkSession.createDataFrame(
            [], f"bin_start double, bin_end double, {by} string, n bigint")
    import math

    step = nice_step(hi - lo, max_bins)
    start = math.floor(lo / step) * step
    n_bins = max(1, math.ceil((hi - start) / step))
    b = F.least(F.floor((F.col(value) - F.lit(start)) / F.lit(step)), F.lit(n_bins - 1))
    counts = df.groupBy(b.alias("bin"), F.col(by)).agg(F.count(F.lit(1)).alias("n"))
    bin_start = F.lit(start) + F.col("bin") * F.lit(step)
    return counts.select(bin_start.alias("bin_start"), (bin_start + F.lit(step)).alias("bin_end"),
                         F.col(by), "n")
