import math

from pyspark.sql import functions as F

from threatscape.functions import (
    MISSING_TOKENS, log_feature, missing_to_null, normalize_key, one_decimal, parse_flag, parse_number,
    status_label, threatened_label,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_missing_tokens_become_null(spark):
    kept = [" NA", "na", "Nan ", "value", "N/A."]
    df = one_col(spark, ["", *MISSING_TOKENS, *kept])
    out = [r[0] for r in df.select(missing_to_null("x")).collect()]
    assert out[: len(MISSING_TOKENS) + 1] == [None] * (len(MISSING_TOKENS) + 1)
    assert out[len(MISSING_TOKENS) + 1:] == kept


def test_normalize_key_strips_unicode_space(spark):
    df = one_col(spark, ["  Aus bus ", "\tAUS  BUS ", "　Cus\n", "   ", None, "Éus"])
    out = [r[0] for r in df.select(normalize_key("x")).collect()]
    assert out == ["aus bus", "aus  bus", "cus", "", None, "éus"]


def test_parse_number(spark):
    df = one_col(spark, [" 1.5 ", "1e3", "inf", "-Infinity", "abc", "NaN", "1d", "1,000", "", ".5", "-2."])
    out = [r[0] for r in df.select(parse_number("x")).collect()]
    assert out[:4] == [1.5, 1000.0, math.inf, -math.inf]
    assert out[4:9] == [None] * 5
    assert out[9:] == [0.5, -2.0]


def test_parse_flag(spark):
    df = one_col(spark, ["true", " TRUE ", "1", "yes", "Y", "t", "1.0", "no", None, "0"])
    out = [r[0] for r in df.select(parse_flag("x")).collect()]
    assert out == [1, 1, 1, 1, 1, 0, 0, 0, 0, 0]


def test_log_feature(spark):
    df = one_col(spark, [None, -5.0, 0.0, 1.0, float("nan")], "double")
    out = [r[0] for r in df.select(log_feature("x")).collect()]
    assert out[:3] == [0.0, 0.0, 0.0] and abs(out[3] - math.log(2)) < 1e-12 and out[4] == 0.0


def test_one_decimal_matches_c_formatting(spark):
    values = [0.15, 0.25, 0.35, 2.45, 0.05, 1.25, 10.95, 0.0, 3.14159, 11.45, 7.75]
    values += [i / 100 + 0.005 for i in range(0, 1200, 7)]
    df = one_col(spark, values, "double")
    out = [r[0] for r in df.select(one_decimal("x")).collect()]
    assert out == [f"{v:.1f}" for v in values]


def test_labels(spark):
    df = one_col(spark, ["VU", "LC", "XX", None, "CR"])
    rows = df.select(status_label("x").alias("l"), threatened_label("x").alias("t")).collect()
    assert [r.l for r in rows] == ["VU — Vulnerable", "LC — Least Concern", "XX — XX", None,
                                   "CR — Critically Endangered"]
    assert [r.t for r in rows] == [1, 0, 0, 0, 1]
