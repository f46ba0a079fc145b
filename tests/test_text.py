"""Python string semantics re-created as Spark expressions."""

import math
import sys

from pyspark.sql import functions as F

from sightline.functions.text import (
    PY_WHITESPACE,
    is_py_float,
    py_float,
    py_strip,
    python_float_repr,
    remove_one_suffix,
)


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_whitespace_set_matches_python():
    expected = sorted(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())
    assert sorted(PY_WHITESPACE) == expected


def test_strip_matches_python(spark):
    values = [" a ", "　b ", "\n\tc\x1c", "d", "", "​z​"]
    assert _eval(spark, values, py_strip) == [v.strip() for v in values]


def test_float_syntax_matches_python(spark):
    values = ["2.0", "4d", "nan", "-inf", "Infinity", "1_0", "1__0", "_1", "1e3", ".5", "5.", "4점", "", "별점",
              "0x1p2", "+3.5", "１２", "1e", "inf5", "NaN"]

    def python_accepts(v):
        try:
            float(v)
            return True
        except ValueError:
            return False

    assert _eval(spark, values, is_py_float) == [python_accepts(v) for v in values]
    got = _eval(spark, values, py_float)
    for v, g in zip(values, got):
        if python_accepts(v):
            want = float(v)
            assert (math.isnan(want) and math.isnan(g)) or want == g, v
        else:
            assert g is None, v


def test_very_long_numbers(spark):
    values = ["1" * 100_000, "1_0" * 40_000, "0." + "5" * 100_000, "1" * 100_000 + "x", "1_" * 50_000]
    assert _eval(spark, values, is_py_float) == [True, True, True, False, False]
    assert _eval(spark, values[2:], py_float) == [0.5555555555555556, None, None]


def test_score_suffix_rules(spark):
    # one trailing '점' removed, then strip and read as a number
    from sightline.operators.sites import diningcode_rating

    assert _eval(spark, [" 4.5 점 ", "4점점", "", "3점"], lambda c: diningcode_rating(c)) == [4.5, None, None, 3.0]
    assert _eval(spark, ["4점점"], lambda c: remove_one_suffix(c, "점")) == ["4점"]


def test_float_repr_matches_python(spark):
    values = [4.0, 4.5, 3.25, 0.1, 1e16, 1e-05, 123456.0]
    assert _eval(spark, values, python_float_repr, "double") == [repr(v) for v in values]
