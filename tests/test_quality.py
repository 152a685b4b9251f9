from threatscape.plans.quality import occurrence_filter_report, range_source_summary


def test_occurrence_filter_report_counts(spark):
    # Made-up sightings covering each rule.
    rows = [("Aus bus", "BR", "1", "2"), ("aus bus ", "PE", "3", "4"), ("NA", "BR", "1", "1"),
            ("Cus dus", None, "12,5", "1"), ("Cus dus", "NA", "5", "6"), (None, "BR", "1", "1")]
    raw = spark.createDataFrame(rows, "species string, countryCode string, decimalLatitude string, "
                                "decimalLongitude string")
    got = {r.stage: r.n for r in occurrence_filter_report(raw).collect()}
    assert got == {"rows_read": 6, "no_species": 2, "bad_coordinates": 1, "kept": 3, "species_keys": 2,
                   "countries": 2}


def test_range_source_summary(spark):
    rows = [("a", "f1", 1.0, "VU"), ("a", "f1", None, "LC"), ("b", "f1", 2.0, "CR"), ("a", "f2", 1.0, None)]
    df = spark.createDataFrame(rows, "scientific_name_clean string, source_file string, range_area double, "
                                     "category string")
    got = {r.source_file: (r.n_records, r.n_species, r.n_with_area, r.n_threatened_status)
           for r in range_source_summary(df).collect()}
    assert got == {"f1": (3, 2, 2, 2), "f2": (1, 1, 1, 0)}
