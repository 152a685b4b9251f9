"""Seeded sampling and the stratified train/test split.

Both order rows by a seeded 64-bit hash of a stable row key, so the result is
fixed by the seed and the data, not by partitioning or task retries, and no
random generator state needs to be shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_BUCKETS = 1024
# Rows numbered together at most, per (label, bucket), when the bucket count grows.
ROWS_PER_BUCKET = 1_000_000


def seeded_hash(key: str | Column, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed).cast("long"), k)


def capped_sample(df: DataFrame, key: str, size: int = 12_000, seed: int = 42) -> DataFrame:
    """Exactly ``min(size, rows)`` distinct rows, each subset of that size equally likely.

    Rows are ranked by a seeded hash of ``key`` (then by ``key``) and the first
    ``size`` kept.  ``orderBy().limit()`` plans a per-partition top-k followed by
    one merge, so no task holds more than ``size`` rows per input partition.
    """
    return (df.withColumn("_h", seeded_hash(key, seed))
            .orderBy("_h", key).limit(size).drop("_h"))


def split_quotas(counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, tuple[int, int]]:
    """Per label ``(train_quota, test_quota)`` for a stratified split.

    ``n_test = ceil(test_fraction * n)``.  Each label's training quota is
    ``floor(n_train * n_c / n)``; when the floors fall short, the labels with the
    largest fractional parts get one more (ties by label).
    """
    from fractions import Fraction
    import math

    n = sum(counts.values())
    if n == 0:
        return {}
    n_test = math.ceil(Fraction(test_fraction).limit_denominator(10**6) * n)
    n_train = n - n_test
    exact = {c: Fraction(n_train * k, n) for c, k in counts.items()}
    train = {c: math.floor(v) for c, v in exact.items()}
    short = n_train - sum(train.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - train[c]), c))[:short]:
        train[c] += 1
    return {c: (train[c], counts[c] - train[c]) for c in counts}


def stratified_split(df: DataFrame, key: str, label: str = "threatened", test_fraction: float = 0.2,
                     seed: int = 42, buckets: int | None = None) -> DataFrame:
    """Adds ``is_test``: an exact-quota, label-preserving split fixed by ``seed``.

    Within each label, rows are ordered by a seeded hash of ``key``; the first
    ``test_quota`` rows are the test rows.  Ranks are computed without a window
    over a whole label: rows fall into hash-range buckets, a small table of
    bucket sizes gives each bucket's offset, and rows are numbered only within
    their (label, bucket).  The bucket count (a power of two) grows with the row
    count so that no (label, bucket) holds more than about a million rows.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(counts, test_fraction)
    if buckets is None:
        need = max(SPLIT_BUCKETS, -(-sum(counts.values()) // ROWS_PER_BUCKET))
        buckets = 1 << (need - 1).bit_length()
    h = seeded_hash(key, seed)
    # Bucket by the top bits of the hash (sign bit flipped) so bucket order
    # agrees with signed hash order.
    shift = 64 - (buckets - 1).bit_length()
    with_hash = df.withColumn("_h", h).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h").bitwiseXOR(F.lit(-(2 ** 63))), shift).cast("int"))
    sizes = with_hash.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.sum("_n").over(Window.partitionBy(label).orderBy("_b")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    ).select(label, "_b", F.coalesce("_off", F.lit(0)).alias("_off"))
    # At most labels x buckets rows: a bounded table, broadcast to the join.
    ranked = (with_hash.join(F.broadcast(offsets), [label, "_b"])
              .withColumn("_r", F.col("_off") + F.row_number().over(
                  Window.partitionBy(label, "_b").orderBy("_h", key))))
    test_quota = F.lit(0)
    for c, (_, t) in quotas.items():
        test_quota = F.when(F.col(label) == F.lit(c), F.lit(t)).otherwise(test_quota)
    return ranked.withColumn("is_test", F.col("_r") <= test_quota).drop("_h", "_b", "_off", "_r")
