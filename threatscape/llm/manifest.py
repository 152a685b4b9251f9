"""A Merkle manifest of a dataset, kept as logs of tree nodes in the order they were completed.

Every row has a digest, the leaves of its group's tree.  A node joins two neighbours of the
level below, and a last node without a neighbour is hashed alone.  Nodes are logged when they
are complete: a leaf, then each node that this leaf completes (postorder).  That makes places
computable.  Before leaf r stand the 2 r - bits(r) nodes that earlier leaves completed, and the
node of level l whose last leaf is r stands l places behind that leaf.

Builders work side by side, each on ``2 ** bits`` leaves that start at a multiple of that
number, and write one piece of the log.  The roots of the pieces are the leaves of the next
tier.  A proof finds the siblings of a leaf in the pieces above it by their places.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatscape.llm.text import let, staged

BITS = 10  # a builder gets up to 1,024 leaves


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value; a null as a dash."""
    def part(value: Column) -> Column:
        return let(value.cast("string"), lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")))

    return F.sha2(F.concat(*(part(F.col(c) if isinstance(c, str) else c) for c in columns)), 256)


def numbered(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's ``rank`` in its group, by key and digest, and the ``height`` of the group's tree.

    Rows are dealt to ranges of (group, key), numbered within their range, and moved on by
    the sizes of the ranges before it, so no task sees a whole group.
    """
    order = ["group", "key", "digest"]
    ranges = staged(staged(leaves, "leaves").repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy("group").orderBy("range")
    sizes = ranges.groupBy("group", "range").agg(F.count("*").alias("n")).select(
        F.struct("group").alias("of"), F.col("range").alias("at"), (F.sum("n").over(before) - F.col("n")).alias("offset"),
        F.sum("n").over(Window.partitionBy("group")).alias("size"))
    place = F.row_number().over(Window.partitionBy("range", "group").orderBy("key", "digest")) - 1
    return ranges.withColumn("place", place).join(sizes, (F.struct("group") == F.col("of")) & (F.col("range") == F.col("at"))).select(
        *leaves.columns, (F.col("offset") + F.col("place")).alias("rank"),
        F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0).alias("height"))


def _pieces(leaves: DataFrame, bits: int) -> DataFrame:
    """One tier of the log: (group, piece, height, size, log), with a row per builder."""
    def build(leaves: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("rank")
        first, size = leaves.iloc[0], len(leaves)
        levels = min(bits, int(first["height"]))
        log: list[str] = []
        waiting: list[str] = [""] * levels  # per level, the node that waits for its right neighbour
        for i, node in enumerate(leaves["digest"]):
            log.append(node)
            for level in range(levels):
                if (i >> level) & 1:
                    node = sha256((waiting[level] + node).encode()).hexdigest()
                elif i == size - 1:
                    node = sha256(node.encode()).hexdigest()
                else:
                    waiting[level] = node
                    break
                log.append(node)
        return pd.DataFrame({"group": [first["group"]], "piece": [first["piece"]], "height": [first["height"]], "size": [size], "log": [log]})

    narrow = leaves.select("group", "rank", "height", "digest", F.shiftright("rank", bits).alias("piece"))
    return staged(narrow.groupBy("group", "piece").applyInPandas(
        build, "group string, piece bigint, height int, size int, log array<string>"), "log")


def _siblings(place: Column, size: Column, levels: Column, log: Column) -> Column:
    """What stands left and right of a leaf's ancestors, from the leaf up, found by their places in the log."""
    def neighbour(level: Column) -> Column:
        own = F.call_function("shiftright", place, level)
        other = own.bitwiseXOR(F.lit(1))
        last = F.least(F.call_function("shiftleft", other + 1, level), size) - 1
        node = F.when(F.call_function("shiftleft", other, level) < size, F.get(log, 2 * last - F.bit_count(last) + level))
        return F.struct(F.when(other < own, node).otherwise("").alias("left"),
                        F.when((other > own) & node.isNotNull(), node).otherwise("").alias("right"))

    return F.when(levels > 0, F.transform(F.sequence(F.lit(0), levels - 1), neighbour)).otherwise(
        F.array().cast("array<struct<left:string,right:string>>"))


@dataclass(frozen=True)
class Forest:
    """The numbered leaves of all groups, and the tiers of their logs from the leaves up."""

    leaves: DataFrame
    tiers: list[DataFrame]
    bits: int

    @classmethod
    def of(cls, leaves: DataFrame, bits: int) -> Forest:
        """Builds the trees of (group, key, digest); further columns stay with the leaves."""
        leaves = staged(numbered(leaves), "numbered")
        tiers, nodes = [], leaves
        for _ in range(0, max(leaves.agg(F.max("height")).first()[0] or 0, 1), bits):
            tiers.append(_pieces(nodes, bits))
            nodes = tiers[-1].filter(F.col("height") > bits).select(
                "group", F.col("piece").alias("rank"), (F.col("height") - bits).alias("height"), F.element_at("log", -1).alias("digest"))
        return cls(leaves, tiers, bits)

    def roots(self) -> DataFrame:
        """(group, root)"""
        return reduce(DataFrame.union, (tier.filter(F.col("height") <= self.bits).select("group", F.element_at("log", -1).alias("root"))
                                        for tier in self.tiers))

    def proofs(self, tops: DataFrame) -> DataFrame:
        """The leaves with their ``path``, the siblings up to the top, and what ``tops`` says of their group.

        ``tops`` has a row per group: (of, above, known), where ``above`` is the path from
        the group's root on.  Only the piece that holds a group's root is joined with it;
        paths then go down from piece to piece.
        """
        found = None
        for tier in [*reversed(self.tiers), None]:
            if found is not None:
                leaves = self.leaves if tier is None else tier.filter(F.col("height") > self.bits).withColumn("rank", F.col("piece"))
                under = leaves.join(found, F.col("group").eqNullSafe(F.col("of")) & (F.shiftright("rank", self.bits) == F.col("at")))
                path = F.concat(_siblings(F.col("rank").bitwiseAND(F.lit(2**self.bits - 1)).cast("int"), F.col("over.size"),
                                          F.least("over.height", F.lit(self.bits)), F.col("over.log")), F.col("over.above"))
                if tier is None:
                    return under.select(*leaves.columns, path.alias("path"), "over.known")
                under = under.select(*tier.columns, path.alias("above"), "over.known")
            whole = tier.filter(F.col("height") <= self.bits).join(tops, F.col("group").eqNullSafe(F.col("of"))).drop("of")
            pieces = whole if found is None else whole.union(under)
            found = pieces.select(F.col("group").alias("of"), F.col("piece").alias("at"), F.struct("size", "height", "log", "above", "known").alias("over"))


def proofs(rows: DataFrame, group: str, key: str, digest: str, bits: int = BITS) -> DataFrame:
    """Puts rows into a manifest and returns (row, subroot, root, path) for each.

    Each value of ``group``, read as text, has a tree of its rows' digests by ``key``; the
    groups' roots, nulls first and then by their UTF-8 bytes, are the leaves of the last
    tree.  Null keys come first, and rows that repeat a key stand by their digests.  ``row``
    holds all columns of the row, whatever their names.  A table without rows gives none.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in rows.columns))
    forest = Forest.of(rows.select(F.col(group).cast("string").alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), whole.alias("row")), bits)
    last = Forest.of(forest.roots().select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("root").alias("digest")), bits)
    top = last.roots().select(F.col("group").alias("of"), F.array().cast("array<struct<left:string,right:string>>").alias("above"),
                              F.col("root").alias("known"))
    groups = last.proofs(top).select(F.col("key").alias("of"), F.col("path").alias("above"), F.struct(F.col("digest").alias("subroot"), F.col("known").alias("root")).alias("known"))
    return forest.proofs(staged(groups, "groups")).select("row", "known.*", "path")


def folded(digest: str | Column, path: str | Column = "path") -> Column:
    """The root that a row's digest leads to over its path of siblings."""
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest,
                       lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def verified(rows: DataFrame, id_column: str, group: str, recorded: str, present: str) -> DataFrame:
    """Checks each row's ``present`` digest against the manifest of the ``recorded`` ones.

    Returns (id, leaf, subroot, root, proof_sha256, folded_root, verified).  A row whose
    present digest differs leads to another root.
    """
    siblings = F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), "")
    return proofs(rows, group, id_column, recorded).select(
        F.col(f"row.{id_column}"), F.col(f"row.{recorded}").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col(f"row.{present}")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
