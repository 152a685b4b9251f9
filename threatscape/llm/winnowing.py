"""Document fingerprints by winnowing.

A text is cut into words.  A run of more than 24 characters without a space, as in
scripts that write none, is cut into its characters, so that a character put before it
leaves the others' pieces as they were.  Every run of ``gram`` pieces is hashed, and
from each ``window`` consecutive hashes the smallest is kept, the rightmost one
where several are equal.  Two texts that share a run of ``gram + window - 1``
pieces therefore share at least one hash, whatever surrounds the run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscape.llm.text import let, whole

PIECE = r"(?<!\S)\S{1,24}(?!\S)|\S"
LAST = 2**31 - 1  # positions are stored as their distance from this, so that a minimum prefers the right


def _with_later(distance: int) -> Callable[[Column], Column]:
    """Each value or the one so many places later, whichever is smaller."""
    return lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + distance)))


def winnow(text: Column, gram: int = 5, window: int = 8) -> Column:
    """The fingerprint of a text: array<struct<hash int, position int>> by position.

    ``position`` counts pieces.  A text shorter than a gram is one gram, a text
    shorter than a window is one window, and an empty or blank text has no entries.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")

    def grams(pieces: Column) -> Column:
        first = F.slice(pieces, F.lit(1), F.greatest(F.size(pieces) - gram + 1, F.lit(1)))
        return F.transform(first, lambda _, i: F.shiftleft(
            F.hash(*(F.get(pieces, i + j) for j in range(gram))).cast("bigint"), 32) + (F.lit(LAST) - i))

    smallest = let(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece)), grams)
    width = 1
    while width < window:  # minima over twice the width, until they cover a window
        smallest = let(smallest, _with_later(width))
        width *= 2
    kept = let(smallest, lambda v: F.array_distinct(
        F.slice(v, F.lit(1), F.greatest(F.size(v) - window + 1, F.lit(1)))))
    return F.transform(kept, lambda x: F.struct(
        F.shiftright(x, 32).cast("int").alias("hash"),
        (F.lit(LAST) - x.bitwiseAND(F.lit(2**32 - 1))).cast("int").alias("position")))


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes of two hash arrays as a share of all; 1 if both are empty."""
    every = F.size(F.array_union(left, right))
    return F.when(every == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / every)


def fingerprints(documents: DataFrame, text: str = "text", out: str = "fingerprint",
                 gram: int = 5, window: int = 8) -> DataFrame:
    """Adds the fingerprint of every whole text; a null text counts as empty."""
    return documents.withColumn(out, winnow(whole(text), gram, window))
