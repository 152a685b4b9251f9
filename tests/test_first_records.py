"""First records per country while made-up sightings arrive out of order, with a restart in between."""

from datetime import datetime

from threatscape.sources.tables import OCCURRENCES_SCHEMA
from threatscape.streaming.first_records import first_records, start_first_records
from threatscape.streaming.occurrences import occurrence_stream


def test_earliest_record_wins_whatever_arrives_first(spark, tmp_path):
    def row(gbifid, species, country, day, lat="1"):
        values = {"gbifID": gbifid, "species": species, "countryCode": country, "lastInterpreted": datetime(2024, 1, day),
                  "decimalLatitude": lat, "decimalLongitude": "2"}
        return tuple(values.get(f.name) for f in OCCURRENCES_SCHEMA)

    waves = [[row(9, "A b", "FR", 5), row(8, "a b ", "FR", 5), row(7, "safe", "FR", 1), row(6, "A b", "NA", 1), row(5, "A b", None, 1)],
             [row(4, "a b", "FR", 6), row(3, "a b", "DE", 3), row(3, "a b", "DE", 3), row(2, "a b", "DE", 2, "bad")],
             [row(10, "a b", "FR", 2), row(11, "a b", "fr", 9)]]
    dataset = spark.createDataFrame([("a b", 0), ("a b", 1), ("safe", 0), (None, 1)], "scientific_name_clean string, threatened int")
    for wave in waves:
        spark.createDataFrame(wave, OCCURRENCES_SCHEMA).write.mode("append").parquet(f"{tmp_path}/in")
        stream = occurrence_stream(spark, f"{tmp_path}/in", max_files_per_trigger=1)
        start_first_records(stream, dataset, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    assert sorted(map(tuple, first_records(spark, f"{tmp_path}/out").collect())) == [
        ("a b", "DE", 3, datetime(2024, 1, 3)), ("a b", "FR", 10, datetime(2024, 1, 2)), ("a b", "fr", 11, datetime(2024, 1, 9))]
