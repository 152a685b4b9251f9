"""Comma-separated export of a table, readable back without loss.

Text with commas, quotes, line breaks or outer spaces is quoted; quotes are
doubled; nulls are written as empty fields and empty text as ``""``, so both
survive the round trip.  Reading back uses the table's own schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_EMPTY_MARK = "\u0000"

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def delimited_line(df: DataFrame, sep: str = ",") -> Column:
    """One row as a line of delimited text."""
    needs_quotes = "[" + sep + r'"\r\n]|^[\s\x{A0}]|[\s\x{A0}]$'
    fields = []
    for f in df.schema.fields:
        value = F.col(f"`{f.name}`")
        text = F.date_format(value, TIMESTAMP_FORMAT) if isinstance(f.dataType, T.TimestampType) else value.cast("string")
        if isinstance(f.dataType, T.StringType):
            quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
            text = F.when((text == "") | text.rlike(needs_quotes), quoted).otherwise(text)
        fields.append(F.coalesce(text, F.lit("")))
    return F.array_join(F.array(*fields), sep)


def write_csv(df: DataFrame, path: str, replace: bool = False, sep: str = ",") -> None:
    """Write ``df`` as delimited part files, each with a header.

    Spark's own writer quotes either every field or only those with special characters,
    so the lines are made here.  An existing export at ``path`` is replaced only with
    ``replace=True`` (the package passes it for its own published exports); otherwise
    writing fails.
    """
    first_of_file = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) == 0
    header = df.sparkSession.createDataFrame([tuple(df.columns)], T.StructType([T.StructField(c, T.StringType()) for c in df.columns]))
    names = header.select(delimited_line(header, sep)).first()[0]
    lines = df.select(delimited_line(df, sep).alias("value"))
    if lines.isEmpty():
        lines = df.sparkSession.createDataFrame([(names,)], "value string").coalesce(1)
    else:
        lines = lines.select(F.when(first_of_file, F.concat(F.lit(names + "\n"), "value")).otherwise(F.col("value")).alias("value"))
    lines.write.mode("overwrite" if replace else "errorifexists").text(path, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by ``write_csv`` with its declared schema.

    A quoted empty field is read as a NUL marker and turned back into '', so
    empty text and null stay apart (an unquoted empty field is null).
    """
    raw = (spark.read.options(**_OPTIONS)
           .option("emptyValue", _EMPTY_MARK)
           .option("multiLine", "true")
           .option("mode", "FAILFAST")
           .schema(schema)
           .csv(path))
    cols = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    return raw.select(*cols)
