import csv
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from threatscape.sources.csv_export import write_csv
from threatscape.sources.delimited import read_delimited
from threatscape.sources.exports import load_assessments, load_occurrences


def write_text(name, text):
    folder = tempfile.mkdtemp(prefix="delim-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_comma_export_reads_as_text(spark):
    # Made-up assessment rows; one name holds a quoted comma and a line break.
    path = write_text("assess.csv", 'Assessment ID,Scientific Name,Category,Published Year\n'
                                    '1," Aus bus ",VU,2019\n2,"Cus, dus\nsecond line",NA,n/a\n3,,LC,\n')
    raw = read_delimited(spark, path)
    assert raw.columns == ["assessment_id", "scientific_name", "category", "published_year"]
    rows = {r.assessment_id: r for r in load_assessments(raw).collect()}
    assert rows[1].scientific_name == " Aus bus " and rows[1].scientific_name_clean == "aus bus"
    assert rows[1].published_year == 2019 and rows[2].published_year is None
    assert rows[2].category is None and rows[2].scientific_name == "Cus, dus\nsecond line"
    assert rows[3].scientific_name is None


def test_tab_export_keeps_country_text(spark):
    # Made-up sightings; the country code NA is a real code but also a missing token.
    path = write_text("occ.csv", "gbifID\tspecies\tcountryCode\tdecimalLatitude\tdecimalLongitude\n"
                                 "1\tAus bus\tNA\t1.5\t2\n2\tAus bus\tBR\t12,5\t3\n3\t\tBR\t1\t1\n")
    occ = load_occurrences(read_delimited(spark, path, sep="\t"))
    rows = occ.orderBy("gbifid").collect()
    assert [(r.gbifid, r.country, r.latitude) for r in rows] == [(1, None, 1.5)]
    assert occ.where(F.col("scientific_name_clean") == "aus bus").count() == 1


@pytest.mark.parametrize("split", ["97b", "4000b"])
@pytest.mark.parametrize("sep", [",", "\t"])
def test_files_are_cut_at_record_ends(spark, split, sep):
    """Made-up text full of quotes, separators and line breaks, in splits that end anywhere."""
    rng = random.Random(split + sep)
    parts = ['"', "\n", "\r\n", ",", "\t", " ", "word", "\u00e9\u4e2d", '""', "'", "\\"]
    rows = [(str(i), "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 3, 12, 90]))) or None, "end" if i % 3 else None) for i in range(400)]
    folder = tempfile.mkdtemp(prefix="delim-")
    for n, order in enumerate(((0, 1, 2), (2, 0, 1))):
        with open(f"{folder}/{n}.txt", "w", encoding="utf-8", newline="") as out:
            writer = csv.writer(out, delimiter=sep, lineterminator="\n")
            writer.writerow([("id", " Some Text ", "last")[c] for c in order])
            writer.writerows([row[c] for c in order] for row in rows[n::2])
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        read = read_delimited(spark, folder, sep)
        assert read.columns == ["last", "id", "some_text"] or read.columns == ["id", "some_text", "last"]
        assert sorted(map(tuple, read.select("id", "some_text", "last").collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)


def test_export_quotes_only_what_needs_it(spark):
    frame = spark.createDataFrame([(1, " outer ", 1.5), (2, "", None), (3, None, 2.0), (4, 'a "b", c', 0.1), (5, "plain text", 3.0)], "id int, name string, x double")
    folder = tempfile.mkdtemp(prefix="export-") + "/out"
    write_csv(frame.coalesce(1), folder)
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in sorted(os.listdir(folder)) if f.startswith("part-"))
    assert text.splitlines() == ["id,name,x", '1," outer ",1.5', '2,"",', "3,,2.0", '4,"a ""b"", c",0.1', "5,plain text,3.0"]
    write_csv(frame.filter("false"), folder, replace=True)
    assert read_delimited(spark, folder).columns == ["id", "name", "x"]
