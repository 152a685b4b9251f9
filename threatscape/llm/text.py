"""Shared column expressions over whole texts, and intermediate tables of a job."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscape.functions.expressions import let
from threatscape.session import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything in ASCII that is neither a digit nor a lower-case letter.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SPAN = "array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>"


def whole(text: str) -> Column:
    """The text column, a null read as an empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The runs of digits, letters and non-ASCII characters of a text, A to Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(text), WORD_GAP), "")


def row_key(id_column: str, text: str) -> Column:
    """A key that rows share only when their id and text are equal; never null."""
    parts = (F.col(id_column), F.col(text))
    return F.struct(F.xxhash64(*parts).alias("wide"), F.hash(*parts).alias("narrow"))


def running_sums(numbers: Column, block: int = 128) -> Column:
    """The sum of an array's first 1, 2, 3 ... numbers.

    Appending to an array copies it, so only the sums of whole blocks are gathered that way;
    each place adds at most a block to them.  Time grows with the array, not with its square.
    """
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda so_far, n: so_far + n)

    def sums(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / block).cast("int")), lambda i: total(F.slice(values, i * block + 1, F.lit(block))))
        before = F.aggregate(blocks, F.array(F.lit(0).cast("bigint")), lambda so_far, n: F.concat(so_far, F.array(F.element_at(so_far, -1) + n)))
        return let(before, lambda known: F.transform(values, lambda _, i: F.get(known, F.floor(i / block).cast("int")) + total(
            F.slice(values, F.floor(i / block).cast("int") * block + 1, i % block + 1))))

    return let(numbers, sums)


def set_aside(documents: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Packs all columns but the ``used`` ones away, so that no operator's own columns can clash with them.

    Returns the packed documents, and a function that unpacks what an operator made of them,
    with the columns as they were and any further ones it is given.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in used]
    packed = documents.select(*used, *([F.struct(*others).alias("_others")] if others else []))

    def restored(result: DataFrame, *more: str | Column) -> DataFrame:
        return result.select(*(F.col(c) if c in used else F.col(f"_others.`{c}`") for c in documents.columns), *more)

    return packed, restored


def spans(text: Column, pattern: str | Column, margin: int = 0) -> Column:
    """Leftmost non-overlapping matches with their places in code points.

    ``before`` and ``after`` hold up to ``margin`` characters on either side, up to
    the neighbouring match.  The pattern must not match an empty string.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern

    def place(found: Column, gaps: Column) -> Column:
        def of(starts: Column) -> Column:
            return F.transform(found, lambda value, i: let(F.get(starts, i), lambda start: F.struct(
                start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"),
                F.right(F.get(gaps, i), F.lit(margin)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(margin)).alias("after"))))

        steps = F.transform(gaps, lambda gap, i: F.char_length(gap) + F.coalesce(F.char_length(F.get(found, i - 1)), F.lit(0)))
        return let(running_sums(steps), of)

    return let(F.regexp_extract_all(text, regex, F.lit(0)),
               lambda found: F.when(F.size(found) > 0,
                                    let(F.split(text, regex), lambda gaps: place(found, gaps)))
               .otherwise(F.array().cast(SPAN)))


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate table to the cluster's shared folder and reads it back.

    Later stages then start from the table: a lost executor costs no recomputation
    of what came before.  The folder goes when the application ends.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(frame.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Deletes a table that ``staged`` wrote, once nothing reads it any more; filtered ones go whole."""
    spark = table.sparkSession
    files = table.inputFiles()
    if files:
        folder = spark._jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def within(frame: DataFrame, rows: int) -> bool:
    """Whether the table has at most so many rows; reads no further than that."""
    return frame.limit(rows + 1).count() <= rows


def small_side(frame: DataFrame, rows: int = 200_000) -> DataFrame:
    """Marks a written table of narrow rows for broadcast if it has at most ``rows``; a larger one is shuffled."""
    return F.broadcast(frame) if within(frame, rows) else frame
