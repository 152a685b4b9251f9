import zipfile
import io
import datetime as dt

from pyspark.sql import functions as F

from dbf_bytes import decode_dbf, make_dbf
from threatscape.sources.dbf import header_layout, ingest_range_files, range_file_report
from threatscape.sources.tables import RANGE_FILES_SCHEMA

FIELDS = [("ID_NO", "N", 8), ("SCI_NAME", "C", 30), ("PRESENCE", "N", 2), ("CATEGORY", "C", 5),
          ("MARINE", "C", 5), ("SHAPE_Area", "N", 12), ("YRCOMPILED", "N", 4)]
# Made-up species records; one name carries Latin-1 text, one is blank.
GOOD = [
    ("1", "Aus bus", "1", "VU", "true", "10.5", "2010"),
    ("2", " Éus fus", "1", "LC", "no", "", ""),
    ("3", "Deleted one", "1", "CR", "y", "1", "2000"),
    ("4", "", "2", "EN", "1", "3.25", "1999"),
]
LOGICAL = [("SCI_NAME", "C", 20), ("MARINE", "L", 1), ("TERRESTRIA", "L", 1), ("SHAPE_Leng", "N", 8)]


def files_df(spark, files):
    now = dt.datetime(2024, 1, 1)
    rows = [(p, now, len(b), bytearray(b)) for p, b in files]
    return spark.createDataFrame(rows, RANGE_FILES_SCHEMA)


def layouts(spark, blobs):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "i int, content binary")
    return [r.hdr for r in df.select("i", header_layout(F.col("content")).alias("hdr")).orderBy("i").collect()]


def test_header_layout_and_rejects(spark):
    good = make_dbf(FIELDS, GOOD)
    nameless = make_dbf([("BINOMIAL", "C", 10)], [("x",)])
    out = layouts(spark, [good, good[:40], b"PK\x03\x04" + b"\0" * 60, good[: len(good) - 100], nameless, b"\x03"])
    ok = out[0]
    assert ok.ok and ok.reason is None and ok.n_records == 4 and ok.record_len == 67
    assert ok.field_names == [f[0].lower() for f in FIELDS] and ok.field_types == [f[1] for f in FIELDS]
    assert ok.field_offsets == [1, 9, 39, 41, 46, 51, 63] and ok.field_lengths == [f[2] for f in FIELDS]
    assert [o.reason for o in out[1:]] == ["truncated header", "not a dBASE table (first byte 0x50)",
                                           "truncated records", "no SCI_NAME field", "truncated header"]


def test_ingest_matches_plain_decoder(spark):
    good = make_dbf(FIELDS, GOOD, deleted={2})
    logical = make_dbf(LOGICAL, [("Cus dus", "T", "n", "7"), ("Gus hus", "?", "Y", " ")])
    empty = make_dbf(FIELDS, [])
    zipped = io.BytesIO()
    with zipfile.ZipFile(zipped, "w") as zf:
        zf.writestr("a.txt", "made up")
    bad_number = make_dbf(FIELDS, [("1", "Xus", "1", "LC", "t", "12,5x", "2001")])
    files = [
        ("tree/a/GOOD.dbf", good), ("tree/backup/GOOD.dbf", good), ("tree/a/GOOD.DBF", good),
        ("tree/a/LOGICAL.dbf", logical), ("tree/empty/EMPTY.dbf", empty),
        ("tree/tmp/archive.dbf", zipped.getvalue()), ("tree/a/cut.dbf", good[:50]),
        ("tree/a/noname.dbf", make_dbf([("BINOMIAL", "C", 10)], [("x",)])),
        ("tree/a/badnum.dbf", bad_number), ("tree/a/GOOD.prj", b"GEOGCS"),
    ]
    # Small chunks so records of one file are decoded by several tasks.
    records, rejects = ingest_range_files(files_df(spark, files), chunk_records=2)
    got = sorted(((r.path, r.scientific_name, r.category, r.presence, r.marine, r.range_area, r.yrcompiled)
                  for r in records.collect()), key=repr)
    expected = []
    for path in ("tree/a/GOOD.dbf", "tree/backup/GOOD.dbf"):
        for rec in decode_dbf(good):
            area = rec["shape_area"].strip()
            year = rec["yrcompiled"].strip()
            expected.append((path, rec["sci_name"].rstrip(" \0"), rec["category"].rstrip(), 1.0 * int(rec["presence"]),
                             rec["marine"].rstrip(), float(area) if area else None, float(year) if year else None))
    expected += [("tree/a/LOGICAL.dbf", "Cus dus", None, None, "true", None, None),
                 ("tree/a/LOGICAL.dbf", "Gus hus", None, None, None, None, None)]
    assert got == sorted(expected, key=repr)
    assert " Éus fus" in {g[1] for g in got} and "" in {g[1] for g in got}
    rej = {r.path for r in rejects.collect()}
    assert rej == {"tree/tmp/archive.dbf", "tree/a/cut.dbf", "tree/a/noname.dbf", "tree/a/badnum.dbf"}
    report = {r.path: r.n_records for r in range_file_report(records).collect()}
    assert report == {"tree/a/GOOD.dbf": 3, "tree/backup/GOOD.dbf": 3, "tree/a/LOGICAL.dbf": 2}
    lengths = records.where(F.col("source_file") == "LOGICAL.dbf").select("range_length", "terrestria").collect()
    assert sorted(((r.range_length, r.terrestria) for r in lengths), key=repr) == [(7.0, "false"), (None, "true")]


def test_read_range_tree(spark):
    import os
    import tempfile

    from threatscape.sources.dbf import read_range_tree

    root = tempfile.mkdtemp(prefix="tree-")
    for rel, data in [("BIRDS/a.dbf", make_dbf(FIELDS, GOOD)), ("backup/a.dbf", make_dbf(FIELDS, GOOD)),
                      ("BIRDS/a.prj", b"GEOGCS")]:
        os.makedirs(os.path.join(root, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    tree = read_range_tree(spark, root)
    assert sorted(r.path for r in tree.collect()) == ["BIRDS/a.dbf", "BIRDS/a.prj", "backup/a.dbf"]
    records, rejects = ingest_range_files(tree)
    assert records.count() == 8 and rejects.count() == 0


def test_batch_is_decoded_once(spark, tmp_path):
    from threatscape.streaming.ranges import ingested_records, ingested_rejects, write_batch

    bad_number = make_dbf(FIELDS, [("1", "Xus", "1", "LC", "t", "12,5x", "2001")])
    reads = spark.sparkContext.accumulator(0)

    def read(content):
        reads.add(1)
        return content

    files = files_df(spark, [("a/GOOD.dbf", make_dbf(FIELDS, GOOD)), ("a/badnum.dbf", bad_number)])
    write_batch(str(tmp_path))(files.withColumn("content", F.udf(read, "binary")("content")), 0)
    assert ingested_records(spark, str(tmp_path)).count() == 4
    assert [r.path for r in ingested_rejects(spark, str(tmp_path)).collect()] == ["a/badnum.dbf"]
    assert reads.value <= 4  # each file once for its records and once for its header
