"""Column expressions for labels, numbers, times and percentages, on small made-up rows."""

import math

from pyspark.sql import functions as F

from newsflow.functions import text as tx


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_normalize_label_maps_model_labels_and_odd_text(spark):
    raw = ["LABEL_0", "LABEL_1", "fake", "Real", "true\t", " label_1 ", "", None, "LABEL_2", "False", "error", "REAL ",
           " fake　"]
    got = [r[0] for r in one_col(spark, raw).select(tx.normalize_label("v")).collect()]
    assert got == ["REAL", "FAKE", "FAKE", "REAL", "REAL", "FAKE", "UNKNOWN", "UNKNOWN", "LABEL_2", "FAKE",
                   "ERROR", "REAL", "FAKE"]


def test_number_or_zero_reads_decimal_and_scientific_text(spark):
    raw = ["0.83", "1.0E-4", " 12 ", "", "NaN", "abc", None, "-3", ".5", "5."]
    got = [r[0] for r in one_col(spark, raw).select(tx.number_or_zero("v")).collect()]
    assert got == [0.83, 1.0e-4, 12.0, 0.0, 0.0, 0.0, 0.0, -3.0, 0.5, 5.0]


def test_lenient_int_truncates_toward_zero(spark):
    raw = ["7", "7.9", "-7.9", "abc", None, " 12 ", "1e2"]
    got = [r[0] for r in one_col(spark, raw).select(tx.lenient_int("v")).collect()]
    assert got == [7, 7, -7, 0, 0, 12, 100]


def test_parse_iso_utc_accepts_zero_to_nine_fraction_digits(spark):
    raw = ["2026-02-02T10:00:00Z", "2026-02-02T10:00:00.123Z", "2026-02-02T10:00:00.123456Z",
           "2026-02-02T10:00:00.123456789Z", "x", "", None]
    got = [r[0] for r in one_col(spark, raw).select(F.unix_micros(tx.parse_iso_utc("v"))).collect()]
    base = 1770026400 * 1_000_000
    assert got == [base, base + 123000, base + 123456, base + 123456, None, None, None]


def test_format_percent_rounds_from_the_binary_value(spark):
    vals = [0.50025, 0.5, 1.0, 0.0, 1.0e-4, 0.12125]
    got = [r[0] for r in one_col(spark, vals, "double").select(tx.format_percent("v")).collect()]
    assert got == [f"{v * 100:.2f}%" for v in vals]


def test_decode_drops_invalid_utf8_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"ab\xffc"),), (bytearray("é".encode()),), (None,)], "b binary")
    got = [r[0] for r in df.select(tx.decode_cell("b")).collect()]
    assert got == ["abc", "é", ""]


def test_tokens_are_lower_cased_ascii_words(spark):
    got = one_col(spark, ["Hello, WORLD 42!", None, "ÄÖ x"]).select(tx.tokens("v")).collect()
    assert [r[0] for r in got] == [["hello", "world", "42"], [], ["x"]]


def test_hash_model_matches_its_plain_python_form(spark):
    from newsflow.operators import classify as cl

    m = cl.HashModel()
    titles = ["Breaking: markets fall", "Cat rescued from tree", "a", "Zz 99 bottles"]
    df = one_col(spark, titles)
    got = [(r.prediction_label, r.prediction_confidence) for r in cl.classify(df, "v", m).collect()]
    want = m.predict_texts(titles)
    for (gl, gc), (wl, wc) in zip(got, want):
        assert gl == wl and math.isclose(gc, wc, rel_tol=1e-12)


def test_classify_guards_blank_and_failing_titles(spark):
    from newsflow.operators import classify as cl

    df = one_col(spark, ["  ", None, "__fail__", "ok title"])
    got = [(r.prediction_label, r.prediction_confidence) for r in cl.classify(df, "v", cl.HashModel()).collect()]
    assert got[0] == ("UNKNOWN", 0.0) and got[1] == ("UNKNOWN", 0.0) and got[2] == ("ERROR", 0.0)
    assert got[3][0] in ("LABEL_0", "LABEL_1")


def test_case_helpers_match_python_on_ascii_and_unicode(spark):
    raw = ["abc XYZ 09", "Ébène", "straße", "ǅemal", "", "ΣΑΣ"]
    got = one_col(spark, raw).select(tx.to_upper("v").alias("u"), tx.to_lower("v").alias("l")).collect()
    assert [r.u for r in got] == [s.upper() for s in raw]
    assert [r.l for r in got][:5] == [s.lower() for s in raw][:5]
