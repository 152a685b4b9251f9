"""Physical-plan properties: no Python in the hot path, pruned scans."""

import re

from threatscape.operators.features import with_species_key
from threatscape.plans import dashboard, dataset
from threatscape.sources.dbf import ingest_range_files
from threatscape.sources.exports import conform_range_table
from threatscape.sources.tables import read_table


def plan_text(capsys, df):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_range_file_ingest_runs_without_python(spark, capsys, small_dir):
    records, _ = ingest_range_files(read_table(spark, small_dir, "range_files"))
    text = plan_text(capsys, records)
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "Generate" in text and "Exchange" in text


def test_range_records_are_cut_by_position(spark, capsys, small_dir):
    records, _ = ingest_range_files(read_table(spark, small_dir, "range_files"))
    assert "regexp_extract_all" not in plan_text(capsys, records)


def test_dataset_code_is_compiled(spark, capsys, small_dir):
    ranges = with_species_key(conform_range_table(read_table(spark, small_dir, "range_basins"), "range_basins"))
    built = dataset.dataset_of(read_table(spark, small_dir, "assessments"), ranges, read_table(spark, small_dir, "occurrences"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows the code of every stage
    try:
        built.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # the JVM interprets longer methods


def test_ranking_reads_three_columns(spark, capsys, small_dir):
    text = plan_text(capsys, dashboard.group_ranking_job(spark, small_dir, "class_final", 10))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", text)
    assert len(schemas) == 1
    assert sorted(f.split(":")[0] for f in schemas[0].split(",")) == ["class_final", "scientific_name", "threatened"]
    assert "TakeOrderedAndProject" in text and "SortMergeJoin" not in text


def test_occurrence_features_prune_columns(spark, capsys, small_dir):
    text = plan_text(capsys, dataset.occurrence_features_job(spark, small_dir))
    cols = sorted(f.split(":")[0] for f in re.findall(r"ReadSchema: struct<(.*)>", text)[0].split(","))
    assert cols == ["countryCode", "decimalLatitude", "decimalLongitude", "species"]
