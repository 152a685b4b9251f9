"""Decode a tree of dBASE (.dbf) range-map attribute files into range records.

Range maps ship as shapefile bundles whose ``.dbf`` member is a dBASE III table:
a 32-byte header, one 32-byte descriptor per field, a 0x0D terminator, then
fixed-width records that each start with a deletion flag (``' '`` live,
``'*'`` deleted).

The job runs on Spark:

1. Each file's header (a few hundred bytes) is validated and turned into a
   field layout with binary ``substring``/``hex`` expressions.
2. The data section of each valid file is cut into record-aligned chunks of
   bytes; the chunks are hash-partitioned, so a very large file is decoded by
   many tasks.
3. Records are cut from each chunk and every field is decoded from Latin-1 with
   built-in expressions (``substring``, trimming, number parsing).
4. A file whose numeric fields do not all parse is rejected as a whole with an
   anti join against the (small) set of failing paths.

Input is any DataFrame with ``path`` and ``content`` columns: the raw
``range_files`` table, or ``spark.read.format("binaryFile")`` over a download
tree (see ``read_range_tree``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatscape.functions.expressions import let
from threatscape.sources.exports import RANGE_COLUMNS

# dBASE field names (lower-cased) that feed each conformed column.
FIELD_SOURCES = {
    "scientific_name": ("sci_name",),
    "category": ("category",),
    "class_name": ("class",),
    "order_name": ("order_",),
    "family_name": ("family",),
    "genus_name": ("genus",),
    "presence": ("presence",),
    "origin": ("origin",),
    "seasonal": ("seasonal",),
    "legend": ("legend",),
    "marine": ("marine",),
    "terrestria": ("terrestria",),
    "freshwater": ("freshwater",),
    "range_area": ("shape_area",),
    "range_length": ("shape_leng",),
    "yrcompiled": ("yrcompiled",),
}
NAME_FIELD = "sci_name"
NUMERIC_TYPES = ("N", "F")
# A plain decimal or exponent number, as numeric fields store them.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DEFAULT_CHUNK_RECORDS = 4096



def _u8(content: Column, pos) -> Column:
    """Unsigned byte at 1-based ``pos`` (null beyond the end)."""
    pos = pos if isinstance(pos, Column) else F.lit(pos)
    return F.conv(F.hex(F.substring(content, pos, F.lit(1))), 16, 10).cast("long")


def _u16(content: Column, pos: int) -> Column:
    return _u8(content, pos) + _u8(content, pos + 1) * 256


def _u32(content: Column, pos: int) -> Column:
    return (_u8(content, pos) + _u8(content, pos + 1) * 256 + _u8(content, pos + 2) * 65536
            + _u8(content, pos + 3) * 16777216)


def header_bytes(content: Column) -> Column:
    """The header part of a file: as many bytes as its header-length field says."""
    hl = _u16(content, 9)
    return F.substring(content, F.lit(1),
                       F.least(F.greatest(F.coalesce(hl, F.lit(0)), F.lit(32)), F.length(content)).cast("int"))


def header_layout(content: Column, size: Column | None = None) -> Column:
    """Validate a dBASE header and return its layout, as one struct column.

    ``content`` holds at least the header bytes (see ``header_bytes``) and
    ``size`` is the length of the whole file (default: of ``content``).
    Fields: ok, reason (why the file cannot be decoded completely, or null),
    n_records, header_len, record_len and, per field, its lower-cased name,
    type letter, 1-based offset inside a record and length.  Built from binary
    ``substring``/``hex`` expressions, so it runs in the JVM once per file.
    """
    size = (F.length(content) if size is None else size).cast("long")
    version = _u8(content, 1)
    n = _u32(content, 5)
    hl = _u16(content, 9)
    rl = _u16(content, 11)
    # Descriptor i starts at byte 33 + 32 i; the list ends with a 0x0D byte.
    slots = F.when(hl >= 33, F.sequence(F.lit(0), F.floor((hl - 33) / 32).cast("int"))).otherwise(
        F.array().cast("array<int>"))
    ends = F.transform(slots, lambda i: _u8(content, i * 32 + 33) == 13)
    nf = F.array_position(ends, True).cast("int") - 1
    idx = F.when(nf > 0, F.sequence(F.lit(0), nf - 1)).otherwise(F.array().cast("array<int>"))
    names = F.transform(idx, lambda i: F.lower(F.trim(F.split(
        F.decode(F.substring(content, i * 32 + 33, F.lit(11)), "ISO-8859-1"), "\u0000").getItem(0))))
    types = F.transform(idx, lambda i: F.decode(F.substring(content, i * 32 + 44, F.lit(1)), "ISO-8859-1"))
    lengths = F.transform(idx, lambda i: _u8(content, i * 32 + 49).cast("int"))
    offsets = F.transform(idx, lambda i: (F.lit(1) + F.aggregate(
        F.slice(lengths, 1, i), F.lit(0), lambda acc, x: acc + x)).cast("int"))
    used = F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x) + 1
    reason = (
        F.when(size < 32, F.lit("truncated header"))
        .when(((version % 8) != 3) & ~version.isin(0x30, 0x31, 0x32),
              F.concat(F.lit("not a dBASE table (first byte 0x"), F.lower(F.lpad(F.hex(version), 2, "0")),
                       F.lit(")")))
        .when((hl < 33) | (hl > size), F.lit("truncated header"))
        .when(nf < 0, F.lit("field descriptors run past the header"))
        .when(nf == 0, F.lit("no fields"))
        .when(F.exists(names, lambda x: x == "") | F.exists(lengths, lambda x: x == 0),
              F.lit("malformed field descriptor"))
        .when(rl < used, F.lit("record length shorter than its fields"))
        .when(size < hl + n * rl, F.lit("truncated records"))
        .when(~F.array_contains(names, NAME_FIELD), F.lit("no SCI_NAME field"))
    )
    return F.struct(
        reason.isNull().alias("ok"), reason.alias("reason"), n.alias("n_records"),
        hl.cast("int").alias("header_len"), rl.cast("int").alias("record_len"),
        names.alias("field_names"), types.alias("field_types"), offsets.alias("field_offsets"),
        lengths.alias("field_lengths"))


def read_range_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as (path relative to root, modified, size_bytes, content)."""
    from urllib.parse import urlparse

    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # binaryFile reports qualified paths (scheme and authority); keep the part below root.
    root_path = (urlparse(root).path if "://" in root else root.split(":", 1)[-1]).rstrip("/")
    relative = F.regexp_extract(F.col("path"), "\\Q" + root_path + "\\E/(.*)$", 1)
    return raw.select(relative.alias("path"), F.col("modificationTime").alias("modified"),
                      F.col("length").alias("size_bytes"), "content")


def dbf_candidates(files: DataFrame) -> DataFrame:
    """Files whose path ends in ``.dbf`` (case-sensitive)."""
    return files.where(F.col("path").endswith(".dbf"))


def file_layouts(files: DataFrame) -> DataFrame:
    """One row per candidate file: path, content and its parsed header.

    The header bytes are cut out first by a one-row generator.  Filters and
    projections are not rewritten across a generator, so the per-field
    expressions read this column of a few hundred bytes instead of re-reading
    the whole file for every field.
    """
    cut = dbf_candidates(files).select("path", "content", F.inline(F.array(F.struct(
        F.length("content").cast("long").alias("size"), header_bytes(F.col("content")).alias("head")))))
    return cut.select("path", "content", header_layout(F.col("head"), F.col("size")).alias("hdr"))


def header_rejects(layouts: DataFrame) -> DataFrame:
    return layouts.where(~F.col("hdr.ok")).select("path", F.col("hdr.reason").alias("reason"))


def _field(name: str) -> Column:
    """The layout entry (type, offset, length) of a field, or null when absent."""
    zipped = F.arrays_zip(
        F.col("hdr.field_names").alias("name"), F.col("hdr.field_types").alias("type"),
        F.col("hdr.field_offsets").alias("offset"), F.col("hdr.field_lengths").alias("length"))
    found = F.try_element_at(F.filter(zipped, lambda f: f["name"] == name), F.lit(1))
    return F.struct(found["type"].alias("type"), found["offset"].alias("offset"),
                    found["length"].alias("length"))


def _raw_text(rec: Column, offset: Column, length: Column) -> Column:
    return F.decode(F.substring(rec, offset + 1, length), "ISO-8859-1")


# Fields are padded with many spaces. Taking those off first is quick; a set of characters is
# looked up for each one it meets.
def _char_value(text: Column) -> Column:
    return F.rtrim(F.rtrim(text), F.lit(" \u0000"))


def _numeric_text(text: Column) -> Column:
    return F.trim(F.trim(text), F.lit(" \u0000*"))


def _numeric_bad(texts: Column) -> Column:
    """Whether one of these trimmed field texts is neither blank, a number nor NaN."""
    return F.exists(texts, lambda t: (t != "") & ~t.rlike(NUMBER_PATTERN) & (F.lower(t) != "nan"))


def _logical_value(text: Column) -> Column:
    t = F.substring(text, 1, 1)
    return (F.when(t.isin("T", "t", "Y", "y"), F.lit("true"))
            .when(t.isin("F", "f", "N", "n"), F.lit("false"))
            .otherwise(F.lit(None).cast("string")))


def _decode_column(rec: Column, layout: Column, out_type: str) -> Column:
    """One conformed column from a record; an absent field gives null.

    Numbers parse from the trimmed field text (blank gives null); logical fields
    become 'true'/'false'; other text keeps its leading spaces and loses trailing
    spaces and NULs.
    """
    text = _raw_text(rec, layout["offset"], layout["length"])
    if out_type == "double":
        t = _numeric_text(text)
        return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))
    return F.when(layout["type"] == "L", _logical_value(text)).otherwise(_char_value(text))


def decoded_records(layouts: DataFrame, chunk_records: int = DEFAULT_CHUNK_RECORDS) -> DataFrame:
    """Live records of header-valid files, with a per-record numeric-error flag.

    Columns: path, the conformed range columns, and ``bad`` (a numeric field of the
    record does not parse, which makes the whole file unreadable).

    No output row carries the file or chunk it was cut from.
    """
    targets = [name for name, _ in RANGE_COLUMNS if name != "source_file"]
    layout_cols = []
    for name in targets:
        srcs = FIELD_SOURCES[name]
        lay = _field(srcs[0])
        for src in srcs[1:]:
            lay = F.when(lay["offset"].isNull(), _field(src)).otherwise(lay)
        layout_cols.append(lay.alias(f"lay_{name}"))
    numeric = F.filter(
        F.arrays_zip(F.col("hdr.field_types").alias("type"), F.col("hdr.field_offsets").alias("offset"),
                     F.col("hdr.field_lengths").alias("length")),
        lambda f: f["type"].isin(*NUMERIC_TYPES))
    per_file = layouts.where(F.col("hdr.ok")).select(
        "path", "content", *layout_cols, numeric.alias("num_fields"),
        F.col("hdr.n_records").alias("n"), F.col("hdr.header_len").alias("hl"),
        F.col("hdr.record_len").alias("rl"))
    lay_names = [f"lay_{name}" for name in targets]

    # Bytes are cut by position, which copies only the part asked for; in text, every
    # character before it would have to be passed over.  Reading a binary column copies it
    # whole, so each is read once.
    def cut(data: str, start: Column, size: Column, total: Column | None = None) -> Column:
        """Pieces of ``size`` bytes from ``start`` on, of ``total`` bytes or all that follow; the last may be shorter."""
        def pieces(whole: Column) -> Column:
            end = F.length(whole) if total is None else start + total
            starts = F.when(end > start, F.sequence(start, end - 1, size)).otherwise(F.array().cast("array<bigint>"))
            return F.transform(starts, lambda at: F.substring(whole, (at + 1).cast("int"), F.least(size, end - at).cast("int")))

        return let(F.col(data), pieces)

    start, length = F.col("hl").cast("long"), F.col("rl").cast("long")
    chunks = (per_file
              .select("path", *lay_names, "num_fields", "rl",
                      F.posexplode(cut("content", start, chunk_records * length, F.col("n") * length)).alias("chunk", "data"))
              .repartition("path", "chunk"))
    records = (chunks
               .select("path", *lay_names, "num_fields",
                       F.explode(cut("data", F.lit(0).cast("long"), length)).alias("rec"))
               .where(F.substring(F.col("rec"), 1, 1) == F.lit(b" ")))

    bad = _numeric_bad(F.transform(
        F.col("num_fields"), lambda f: _numeric_text(_raw_text(F.col("rec"), f["offset"], f["length"]))))
    cols = []
    for name, typ in RANGE_COLUMNS:
        if name == "source_file":
            cols.append(F.element_at(F.split(F.col("path"), "/"), -1).alias(name))
        else:
            cols.append(_decode_column(F.col("rec"), F.col(f"lay_{name}"), typ).alias(name))
    return records.select("path", *cols, bad.alias("bad"))


def decode_range_files(files: DataFrame, chunk_records: int = DEFAULT_CHUNK_RECORDS):
    """``(decoded, header_rejects)``: all live records of header-valid files with a
    per-record ``bad`` flag, and the files whose header is unusable."""
    layouts = file_layouts(files)
    return decoded_records(layouts, chunk_records), header_rejects(layouts)


def split_decoded(decoded: DataFrame, rejected_headers: DataFrame):
    """``(records, rejects)``: a file with any unparseable number is rejected whole."""
    failing = decoded.where("bad").groupBy("path").agg(F.count(F.lit(1)).alias("n_bad"))
    records = decoded.join(failing.select("path"), "path", "left_anti").drop("bad")
    rejects = rejected_headers.unionByName(
        failing.select("path", F.format_string("%d records with an unparseable number", "n_bad").alias("reason")))
    return records, rejects


def ingest_range_files(files: DataFrame, chunk_records: int = DEFAULT_CHUNK_RECORDS):
    """Decode the ``.dbf`` files of a range-map tree.

    Returns ``(records, rejects)``: ``records`` holds ``path`` plus the conformed
    range columns of every live record of every fully decodable file with a
    SCI_NAME field; ``rejects`` holds (path, reason) for every other ``.dbf``
    file.  A file stored under two paths is decoded under each.
    """
    return split_decoded(*decode_range_files(files, chunk_records))


def range_file_report(records: DataFrame) -> DataFrame:
    """Per loaded file: path, base name and the number of live records it gave."""
    return (records.groupBy("path", "source_file")
            .agg(F.count(F.lit(1)).alias("n_records")))
