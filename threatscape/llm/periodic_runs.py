"""Stretches of a text that repeat a few words over and over.

Words are read in order.  A word continues lag q when the window of words that ends at it
last ended q words earlier; every further word of this kind makes the match on that lag
longer, and a match that ends with sufficient length is a run.  A common word has very
many earlier occurrences, so windows of 1, 2, 4, 8 ... words are followed instead of single
words, each only to its nearest earlier occurrence: in a run of smallest period q, a window
of q words or more last occurred exactly q words ago, or else the run had a smaller period.
Windows of k words thus give all runs of periods above k / 2 and up to k, and only windows
that occur twice go on to the next size.  A text of n words takes n log n steps at worst.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _matches(at: np.ndarray, names: np.ndarray, size: int) -> np.ndarray:
    """(first, words, lag) of the matches of windows of ``size`` words on lags above size / 2 and up to size."""
    order = np.argsort(names, kind="stable")
    again = names[order[1:]] == names[order[:-1]]
    lag = np.zeros(len(at), np.int64)
    lag[order[1:][again]] = (at[order[1:]] - at[order[:-1]])[again]
    near = (lag > size // 2) & (lag <= size)
    at, lag = at[near], lag[near]
    first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1] + 1) | (lag[1:] != lag[:-1]))))[: len(at)]
    words = np.diff(np.append(first, len(at)))
    return np.stack([at[first], words, lag[first]], axis=1)


def _longer(at: np.ndarray, names: np.ndarray, size: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends and names of the windows of twice the size whose halves both occur more than once."""
    repeated = np.bincount(names)[names] > 1
    at, names = at[repeated], names[repeated]
    before = np.full(n + size, -1, np.int64)  # by where a window ends, moved on by its size
    before[at + size] = names
    whole = before[at] >= 0
    at, pair = at[whole], names[whole] * (len(names) + n) + before[at[whole]]
    return at, np.unique(pair, return_inverse=True)[1]


def find_runs(words: list, copies: int = 4, min_words: int = 6) -> np.ndarray:
    """(start, length, period) of every run, by start and then period."""
    known: dict = {}
    names = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    at, size, found = np.arange(len(words)), 1, [np.empty((0, 3), np.int64)]
    while len(at) and size // 2 * copies < len(words):
        first, count, lag = _matches(at, names, size).T
        runs = np.stack([first - size + 1 - lag, count + size - 1 + lag, lag], axis=1)
        found.append(runs[runs[:, 1] >= np.maximum(min_words, copies * lag)])
        at, names = _longer(at, names, size, len(words))
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run holds after its first period, joined by one space."""
    if len(runs):
        start, length, period = runs.T
        edges = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(text: str | Column, copies: int = 4, min_words: int = 6) -> Column:
    """The periodic runs of a text, and the text with each run cut to one period.

    A run is a stretch of words with smallest period q, of at least ``copies * q`` and
    ``min_words`` words, that can't be extended.  Words are separated by ASCII white space
    and compared exactly.  The result is a struct of ``runs``, an array of (start, length,
    period) in words, and ``collapsed``, whose words are joined by single spaces.  A null
    text or one without words has no runs and an empty ``collapsed``.  Being a column, it
    leaves rows, repeated ones too, and other columns as they are.  ``copies`` is 3 or more.
    """
    if copies < 3:
        raise ValueError("a run needs at least three copies")

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def runs_of(texts: pa.Array) -> pa.Array:
        found, kept = [], []
        for value in texts:
            words = (value.as_py() or "").encode("utf-8", "surrogatepass").split()
            found.append(find_runs(words, copies, min_words))
            kept.append(_collapsed(words, found[-1]).decode("utf-8", "surrogatepass"))
        fields = np.concatenate(found).T if found else np.empty((3, 0), np.int64)
        structs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(f)) for f in fields], fields=list(_RUN))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), structs), pa.array(kept, pa.string())], ["runs", "collapsed"])

    return runs_of(F.col(text) if isinstance(text, str) else text)


def run_report(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text."""
    found = documents.select(F.col(id_column), periodic_runs(text).alias("found")).select(id_column, "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.select(
        id_column, F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(id_column, "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
             F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
