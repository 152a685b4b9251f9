"""Exact removal of long repeated passages with a family of sparse suffix arrays.

Of a text's suffixes, the index holds those that start at chosen places: the hash of a few
bytes (a head) is the least of all heads in some window of ``size`` bytes, the last one on a
tie.  Which place a window chooses depends on its bytes alone, so equal windows choose equal
places, about one in thirty-five.  A run of windows that choose the same place is an entry:
(head, body, document, start, windows), where body is the hash of all bytes of the run.
Entries are ordered by head and body instead of by their bytes: for matches of a fixed
length that order serves as well, and it takes 16 bytes a suffix.

The documents of a batch get such an array.  It is scanned together with those of earlier
batches: entries equal in head and body repeat a whole run of windows, and entries equal in
the head alone are compared window by window on the texts.  Arrays of equal level are merged
into one of the next level, so that n batches leave at most log(n) arrays to scan.

Entries that repeat within the rows a task has at hand are settled there and never shuffled.
A passage that very many documents share thus costs one entry per such batch of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatscape.llm.rolling import Stretches
from threatscape.llm.text import discard, small_side, staged

HEAD = 32  # bytes
SPAN = "doc bigint, start int, windows int"


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def entries(data: np.ndarray, size: int, head: int = HEAD) -> tuple[np.ndarray, ...]:
    """(head, body, start, windows) of every run of windows that choose the same place."""
    if len(data) < size:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    hashed, width = Stretches(data), size - head + 1
    places = np.arange(len(data) - head + 1)
    heads = hashed.hashes(places, places + head)
    blocks = np.append(heads, np.full(-len(heads) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[: len(heads) - width + 1], before[width - 1: len(heads)])
    moved = (least[1:] != least[:-1]) | (heads[width:] == least[1:])
    starts = np.flatnonzero(np.concatenate(([True], moved)))
    windows = np.diff(np.append(starts, len(least)))
    return least[starts], hashed.hashes(starts, starts + windows + size - 1), starts, windows


def _suffix_array(size: int):
    """Entries of a batch of rows; those that repeat an earlier one of the same rows come without head and body."""
    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("doc")
            found = [entries(_bytes(text), size) for text in batch["text"]]
            out = pd.DataFrame(dict(zip(("head", "body", "start", "windows"), map(np.concatenate, zip(*found, strict=True)), strict=True)))
            out["doc"] = np.repeat(batch["doc"].to_numpy(), [len(f[0]) for f in found])
            again = out.duplicated(["head", "body"]).to_numpy()
            for name in ("head", "body"):
                out[name] = pd.array(out[name].to_numpy().view(np.int64), "Int64")
                out.loc[again, name] = pd.NA
            yield out
    return made


class SuffixIndex:
    """Suffix arrays of the batches added so far, in levels of doubling size."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.levels: list[DataFrame | None] = []

    def add(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Adds documents (doc, text) that come after all earlier ones.

        Returns their windows that repeat, as (doc, start, windows), and the entries, old and
        new, that share their head with a different entry: (doc, start, windows, head).
        """
        new = staged(documents.mapInPandas(_suffix_array(self.size), f"head bigint, body bigint, {SPAN}"), "suffixes")
        arrays = [new.filter("head is not null").withColumn("level", F.lit(-1))]
        arrays += [array.withColumn("level", F.lit(level)) for level, array in enumerate(self.levels) if array is not None]
        same = Window.partitionBy("head", "body").orderBy(F.col("level") < 0, "doc", "start")
        by_head = reduce(DataFrame.unionByName, arrays).repartition("head")
        scanned = staged(by_head.withColumn("first", F.row_number().over(same) == 1).withColumn(
            "bodies", F.count_if("first").over(Window.partitionBy("head"))), "scanned")
        span = ["doc", "start", "windows"]
        repeated = staged(new.filter("head is null").select(*span).union(scanned.filter("not first").select(*span)), "repeated")
        unclear = staged(scanned.filter("first and bodies > 1").select(*span, "head"), "unclear")

        free = self.levels.index(None) if None in self.levels else len(self.levels)
        for merged in (new, *self.levels[:free]):
            discard(merged)
        self.levels[: free + 1] = [None] * free + [scanned.filter(F.col("first") & (F.col("level") < free)).drop("level", "first", "bodies")]
        return repeated, unclear


def _repeats(rows: pd.DataFrame, size: int, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows of the pieces occurred before, in row order; the row and the hash of each window."""
    data = np.frombuffer(b"".join(rows["piece"]), np.uint8)
    windows = rows["windows"].to_numpy()
    row = np.repeat(np.arange(len(rows)), windows)
    own = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = np.repeat(np.cumsum(windows + size - 1) - windows - size + 1, windows) + own
    hashes = Stretches(data).hashes(at, at + size)
    repeated = np.ones(len(hashes), bool)
    repeated[np.unique(hashes, return_index=True)[1]] = False
    return repeated | np.isin(hashes, seen), row, hashes


def _spans(rows: pd.DataFrame, repeated: np.ndarray, row: np.ndarray) -> pd.DataFrame:
    """Repeated windows of the pieces as spans."""
    at = np.flatnonzero(repeated)
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(row[at]) != 0))))[: len(at)]
    of, windows = row[at[begins]], rows["windows"].to_numpy()
    own = at[begins] - (np.cumsum(windows) - windows)[of]
    return pd.DataFrame({"doc": rows["doc"].to_numpy()[of], "start": rows["start"].to_numpy()[of] + own,
                         "windows": np.diff(np.append(begins, len(at)))})


def compared(unclear: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """The windows of these entries that also occur in an earlier one, as (doc, start, windows)."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, listed in zip(batch["doc"], batch["text"], batch["entries"], strict=True):
                data = (text or "").encode("utf-8", "surrogatepass")
                out += [(doc, e["start"], e["windows"], e["head"], data[e["start"]: e["start"] + e["windows"] + size - 1]) for e in listed]
            yield pd.DataFrame(out, columns=["doc", "start", "windows", "head", "piece"])

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, seen = None, np.empty(0, np.uint64)
        for batch in batches:
            if not len(batch):
                continue
            # Equal windows have equal heads, so only those of the last head can go on in the next rows.
            repeated, row, hashes = _repeats(batch, size, seen)
            yield _spans(batch, repeated, row)
            heads = batch["head"].to_numpy()
            own = np.unique(hashes[heads[row] == heads[-1]])
            last, seen = heads[-1], np.union1d(seen, own) if heads[-1] == last else own

    listed = unclear.groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "head")).alias("entries"))
    cut = documents.join(listed, "doc").mapInPandas(pieces, f"{SPAN}, head bigint, piece binary")
    return cut.repartition("head").sortWithinPartitions("head", "doc", "start").mapInPandas(scanned, SPAN)


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = 100, batches: int = 2) -> DataFrame:
    """Removes every byte that lies in a stretch of ``size`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one.  Returns
    (id, n_bytes, n_removed, n_spans, kept) per row; ``kept`` is binary, as a passage can end
    within a character.  Ids are integers.  A null text is an empty one.  Rows without an id,
    and rows that share one, are left whole and not compared.  Documents are added to the
    index in ``batches`` by id, which changes nothing in the result.
    """
    rows = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text).cast("string").alias("text"))
    shared = small_side(staged(rows.groupBy("doc").count().filter("count > 1 or doc is null").select("doc"), "shared-ids"))
    single = rows.filter("doc is not null").join(shared, "doc", "left_anti")
    cuts = rows.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)])).first()[0] or [] if batches > 1 else []
    index, found = SuffixIndex(size), []
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        part = single.filter((F.lit(True) if low is None else F.col("doc") > low) & (F.lit(True) if high is None else F.col("doc") <= high))
        found.append(index.add(part))
    unclear = reduce(DataFrame.union, (u for _, u in found)).distinct()
    spans = reduce(DataFrame.union, (r for r, _ in found)).union(staged(compared(unclear, single, size), "compared"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, value, listed in zip(frame["doc"], frame["text"], frame["spans"], strict=True):
                data = _bytes(value)
                edges = np.zeros(len(data) + 1, np.int64)
                for span in listed if listed is not None else ():
                    edges[span["start"]] += 1
                    edges[span["start"] + span["windows"] + size - 1] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                begins = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((doc, len(data), int(gone.sum()), begins, data[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc": "Int64"})

    listed = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return rows.join(listed, "doc", "left").mapInPandas(
        cut, "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("doc", id_column)


def repeated_passages_job(spark, data_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that stood in an earlier place."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
