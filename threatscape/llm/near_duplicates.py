"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles.  Two small collections of hashes are made
per document, each hash joining ``rows`` minima of the set, and every pair of one hash
from either collection is a key of the candidate table.  ``width`` hashes a side thus
give ``width**2`` keys of ``2 * rows`` minima each, for only ``2 * width * rows``
minima.  With the defaults, two documents of similarity 0.85 share a key with
probability 0.9997 or more, and of similarity 0.8 with 0.998.

Documents with equal sets are joined first and stand for each other afterwards.
Within a key, members are compared with one pivot, and those that this leaves outside its
component with the most typical member.  What is left can rarely be similar to anything:
shingles that only one member has lower the similarity it can reach.  Members that could
still reach the threshold are compared with the whole key.  Every link is confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscape.llm.components import components
from threatscape.llm.rolling import BASE, Stretches, mixed
from threatscape.llm.text import small_side, staged


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``size`` words, A to Z lower-cased.

    A word is a run of characters other than ASCII white space.  A text of fewer words
    is one shingle; a text without words, or a null, has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32) + 1
    starts = np.concatenate(([0], ends[:-1]))
    run = min(size, len(ends))
    starts, ends = starts[: len(ends) - run + 1], ends[run - 1:]
    ordered = np.sort(Stretches(data).hashes(starts, ends))
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]


def _sketch(shingles: np.ndarray, width: int, rows: int, seeds: np.ndarray) -> np.ndarray:
    """The two hash collections, one after the other, each hash joining ``rows`` minima."""
    lows = np.full(len(seeds), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):  # a long text takes no more memory than a short one
        part = shingles[at: at + 4096]
        hashed = (part[None, :] ^ seeds[:, None]) * BASE
        hashed ^= hashed >> np.uint64(32)
        np.minimum(lows, (hashed * np.uint64(0xD6E8FEB86659FD93)).min(axis=1), out=lows)
    joined = np.zeros(2 * width, np.uint64)
    for column in lows.reshape(2 * width, rows).T:
        joined = mixed(joined * np.uint64(31) + column + np.uint64(1))
    return joined


def sketches(documents: DataFrame, id_column: str, text: str, size: int, width: int, rows: int) -> DataFrame:
    """Per document: its set's size, a key that only equal sets share, and its two hash collections."""
    seeds = np.random.default_rng(7).integers(1, 2**63, 2 * width * rows, dtype=np.uint64)

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for node, value in zip(batch["node"], batch["text"], strict=True):
                own = shingle_set(value, size)
                if len(own):
                    same = f"{len(own):x}-{int(own.sum(dtype=np.uint64)):x}-{int(mixed(own ^ BASE).sum(dtype=np.uint64)):x}"
                    out.append((node, len(own), same, _sketch(own, width, rows, seeds).view(np.int64)))
                else:
                    out.append((node, 0, None, None))
            yield pd.DataFrame(out, columns=["node", "n_shingles", "same", "hashes"])

    return documents.select(F.col(id_column).cast("bigint").alias("node"), F.col(text).cast("string").alias("text")).mapInPandas(
        made, "node bigint, n_shingles bigint, same string, hashes array<bigint>")


def confirmed(pairs: DataFrame, documents: DataFrame, id_column: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets' intersection is ``percent`` per cent of their union or more."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = staged(documents.select(F.col(id_column).cast("bigint").alias("node"), F.col(text).cast("string").alias("text"))
                   .join(small_side(staged(needed, "compared")), "node"), "texts")

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivot, pivot_set = None, None
        for batch in batches:
            keep = []
            for b, left, right in zip(batch["b"], batch["left"], batch["right"], strict=True):
                if pivot != b:
                    pivot, pivot_set = b, shingle_set(right, size)
                own = shingle_set(left, size)
                shared = len(np.intersect1d(own, pivot_set, assume_unique=True))
                keep.append(100 * shared >= percent * (len(own) + len(pivot_set) - shared))
            yield batch.loc[keep, ["a", "b"]]

    joined = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
    return joined.select("a", "b", "left", "right").mapInPandas(alike, "a bigint, b bigint")


def confirmed_in_blocks(pairs: DataFrame, documents: DataFrame, id_column: str, text: str, size: int, percent: int,
                        block: int = 500) -> DataFrame:
    """Like ``confirmed``, for many pairs among few documents.

    Documents are dealt to blocks of about ``block``, and a task compares two blocks: it
    gets each text once, not once per pair, and holds two blocks at most.
    """
    nodes = staged(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "compared")
    blocks = max(nodes.count() // block + 1, int((pairs.count() / 5000) ** 0.5) + 1)
    texts = documents.select(F.col(id_column).cast("bigint").alias("node"), F.col(text).cast("string").alias("text")).join(small_side(nodes), "node")

    def block(node: str) -> Column:
        return F.pmod(F.xxhash64(node), F.lit(blocks))

    dealt = pairs.withColumn("task", F.struct(F.least(block("a"), block("b")).alias("one"), F.greatest(block("a"), block("b")).alias("other")))
    wanted = dealt.select(F.col("task").alias("place"), F.explode(F.array("a", "b")).alias("node")).distinct().join(texts, "node")

    def alike(listed: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(t, size) for t in held["text"]]
        order = {node: i for i, node in enumerate(held["node"])}
        lengths = np.fromiter(map(len, sets), np.int64, len(sets))
        flat = np.unique(np.concatenate(sets), return_inverse=True)[1]  # shingles as small numbers
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        own, found = np.zeros(len(flat) + 1, np.int64), []
        for a, partners in listed.groupby("a")["b"]:
            i, others = order[a], partners.map(order).to_numpy()
            mine = flat[starts[i]: starts[i] + lengths[i]]
            own[mine] = 1
            shared = np.fromiter((own[flat[starts[j]: starts[j] + lengths[j]]].sum() for j in others), np.int64, len(others))
            own[mine] = 0
            fits = 100 * shared >= percent * (lengths[i] + lengths[others] - shared)
            found.append(pd.DataFrame({"a": a, "b": partners[fits]}))
        return pd.concat(found)

    return dealt.groupBy("task").cogroup(wanted.groupBy("place")).applyInPandas(alike, "a bigint, b bigint")


def _placed(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Members of shared keys with the component that the links put them in, and that of their key's pivot."""
    grouped = small_side(staged(components(links), "groups"))

    def of(node: str, name: str) -> DataFrame:
        return grouped.select(F.col("node").alias(node), F.col("component").alias(name))

    return staged(shared.join(of("node", "own"), "node", "left").join(of("pivot", "main"), "pivot", "left").select(
        "key", "node", "n", F.coalesce("own", "node").alias("own"), F.coalesce("main", "pivot").alias("main")), "placed")


def _rare_shingles(members: DataFrame, documents: DataFrame, id_column: str, text: str, size: int) -> DataFrame:
    """How many shingles of each member's set no other member has: (node, rare)."""
    def exploded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            held = pd.DataFrame({"shingle": np.concatenate(sets).view(np.int64), "node": np.repeat(batch["node"].to_numpy(), list(map(len, sets)))})
            # Shingles with two holders among these rows are settled: two rows of each suffice.
            yield held[held.groupby("shingle").cumcount() < 2]

    nodes = small_side(staged(members.select("node").distinct(), "compared"))
    texts = documents.select(F.col(id_column).cast("bigint").alias("node"), F.col(text).cast("string").alias("text")).join(nodes, "node")
    single = texts.mapInPandas(exploded, "shingle bigint, node bigint").groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last")).filter("node = last")
    return nodes.join(single.groupBy("node").agg(F.count("*").alias("rare")), "node", "left").select("node", F.coalesce("rare", F.lit(0)).alias("rare"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 80, width: int = 10, rows: int = 3) -> DataFrame:
    """Groups of near-duplicate documents: (id, n_shingles, component_id, kept).

    ``component_id`` is the smallest id that can be reached over links of at least
    ``percent`` per cent similarity, and ``kept`` marks that document.  Ids are integers;
    rows that repeat an id are one document each in the result, grouped by the id.  Texts
    without words, and null texts, are linked with nothing.
    """
    found = staged(sketches(documents, id_column, text, size, width, rows), "sketches")
    classes = staged(found.filter("same is not null and node is not null").groupBy("same").agg(
        F.min("node").alias("node"), F.first("hashes").alias("hashes"), F.first("n_shingles").alias("n")), "classes")
    keys = classes.select("node", "n", F.explode(F.flatten(F.transform(
        F.slice("hashes", 1, width), lambda left, i: F.transform(
            F.slice("hashes", width + 1, width), lambda right, j: F.xxhash64(left, right, i, j))))).alias("key"))
    pivots = keys.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).filter("pivot < last")
    shared = staged(keys.join(pivots.select("key", "pivot"), "key"), "shared")

    first = shared.filter("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    links = staged(confirmed(staged(first, "pairs"), documents, id_column, text, size, percent), "confirmed")
    placed = _placed(shared, links)
    open_keys = placed.filter("own <> main").select("key").distinct()
    members = placed.join(open_keys, "key", "left_semi").join(_rare_shingles(placed.join(open_keys, "key", "left_semi"), documents, id_column, text, size), "node")
    members = staged(members.select("key", "n", "rare", F.col("node"), "own"), "members")

    # The member with the fewest shingles of its own is the one that most others are like.
    typical = members.groupBy("key").agg(F.min_by(F.struct("node", "own", "n"), F.struct(F.col("rare") / F.col("n"), "node")).alias("b"))
    tried = members.join(typical, "key").filter((F.col("own") != F.col("b.own")) & (100 * F.least("n", "b.n") >= percent * F.greatest("n", "b.n")))
    tried = staged(tried.select(F.least("node", "b.node").alias("a"), F.greatest("node", "b.node").alias("b")).distinct(), "pairs")
    links = links.union(staged(confirmed_in_blocks(tried, documents, id_column, text, size, percent), "confirmed"))
    grouped = small_side(staged(components(links), "groups"))
    members = members.drop("own").join(grouped.withColumnRenamed("component", "own"), "node", "left").withColumn("own", F.coalesce("own", "node"))
    main = members.join(typical.select("key", "b.node"), ["key", "node"]).select("key", F.col("own").alias("main"))
    least = members.groupBy("key").agg(F.min("n").alias("least"))
    placed = staged(members.join(main, "key").join(least, "key"), "placed")

    # Shingles that no other member has are in no intersection, and in every union.
    own_part = F.col("n") - F.col("rare")
    could = 100 * own_part >= percent * (F.greatest("least", own_part) + F.col("rare"))
    nodes = placed.filter(could).groupBy("node").agg(*(F.first(c).alias(c) for c in ("own", "n", "rare")), F.max(F.col("own") != F.col("main")).alias("outside"))
    sided = staged(nodes.join(classes.select("node", "hashes"), "node").select("*", F.posexplode(F.slice("hashes", 1, width)).alias("place", "left")), "sided")

    def side(name: str) -> DataFrame:
        return sided.select("place", "left", *(F.col(c).alias(f"{name}_{c}") for c in ("node", "own", "n", "rare", "outside", "hashes")))

    # A pair is taken at the first hash that it shares, and only if it shares one of each collection.
    most = F.least(F.col("a_n") - F.col("a_rare"), F.col("b_n") - F.col("b_rare"))
    equal = F.zip_with("a_hashes", "b_hashes", lambda x, y: x == y)
    rest = side("a").filter("a_outside").join(side("b"), ["place", "left"]).filter(
        (F.col("a_own") != F.col("b_own")) & (~F.col("b_outside") | (F.col("a_node") < F.col("b_node")))
        & (100 * most >= percent * (F.col("a_n") + F.col("b_n") - most))
        & (F.array_position(equal, True) == F.col("place") + 1) & F.array_contains(F.slice(equal, width + 1, width), True))
    rest = staged(rest.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")), "pairs")
    more = confirmed_in_blocks(rest, documents, id_column, text, size, percent)

    linked = small_side(staged(components(links.union(more)), "groups")).withColumnRenamed("node", "first")
    of_class = found.join(classes.select("same", F.col("node").alias("first")), "same", "left").join(linked, "first", "left")
    component = F.coalesce("component", "first", "node")
    return of_class.select(F.col("node").alias(id_column), "n_shingles", component.alias("component_id"),
                           F.coalesce(component == F.col("node"), F.lit(True)).alias("kept"))


def near_duplicates_job(spark, data_dir: str) -> DataFrame:
    """Groups the documents whose three-word shingles agree to 85 per cent."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=85)
