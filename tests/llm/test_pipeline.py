import corpus_pipeline


def test_one_of_each_group_stays_with_rows_that_lack_an_id(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "q w e r t y u"), (3, "q w e r t y u"),
            (None, "no id but a text"), (None, "another text"), (None, "another text"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert len(kept) == 6 and set(kept) == set(rows) - {(2, "a b c d e f g")}


def test_one_of_many_copies_survives_line_and_near_duplicate_removal(spark):
    copied = "\n".join(f"line {i} of a text that was copied often" for i in range(5))
    rows = [(i, copied, 0) for i in range(12)] + [(20 + i, f"line 0 of a text that was copied often\nown words number {i}", 0) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    for stage in (corpus_pipeline.drop_common_lines, corpus_pipeline.keep_one_of_each_group):
        docs = stage(spark, docs, "")
    kept = {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}
    assert kept[0] == (copied, len(copied)) and not set(kept) & set(range(1, 12))
    assert kept[20] == ("own words number 0", 18)
