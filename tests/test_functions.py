"""Column functions on hand-made values, odd ones included."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trackline.functions import (
    is_all_digits,
    is_rate_limited,
    latitude_of,
    longitude_of,
    month_end,
    name_key,
    pad_code,
    period_month,
)

NAME_CASES = [
    ("Mâcon-Loché  (TGV)", "MACON LOCHE TGV"),
    ("L'Étang", "L ETANG"),
    ("L’Étang", "LETANG"),
    ("Œuf Straße", "UF STRAE"),
    ("ﬁn²", "FIN2"),
    ("---", ""),
    (None, None),
    ("  saint\tjean  ", "SAINT JEAN"),
]


def test_name_key(spark):
    df = spark.createDataFrame([(a,) for a, _ in NAME_CASES], "s string")
    got = [r[0] for r in df.select(name_key(F.col("s"))).collect()]
    assert got == [b for _, b in NAME_CASES]


PAD_CASES = [
    ("1053.0", 5, "01053"),
    ("\t2A004 ", 5, "2A004"),
    ("1.05", 5, "00015"),
    ("-5", 5, "-0005"),
    ("+7", 3, "+07"),
    ("971", 2, "971"),
    ("nan", 2, None),
    ("None", 2, None),
    ("<NA>", 2, None),
    ("NaN", 2, "NaN"),
    (".0", 2, None),
    ("", 2, None),
    (None, 2, None),
    ("1", 2, "01"),
]


@pytest.mark.parametrize("raw,width,expected", PAD_CASES)
def test_pad_code(spark, raw, width, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(pad_code(F.col("s"), width)).first()[0] == expected


POSITION_CASES = [
    ("48.5, 2.25", 48.5, 2.25),
    ("48.5", 48.5, None),
    ("1d,2,3", None, 2.0),
    ("unknown", None, None),
    (None, None, None),
    (" 47.2d , 3", None, 3.0),
    ("nan, inf", None, None),
    ("-1e2,+.5", -100.0, 0.5),
]


@pytest.mark.parametrize("text,lat,lon", POSITION_CASES)
def test_split_position(spark, text, lat, lon):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(latitude_of(F.col("s")), longitude_of(F.col("s"))).first()
    assert (row[0], row[1]) == (lat, lon)


def test_numeric_labels(spark):
    df = spark.createDataFrame([("123",), ("1.5",), ("-3",), ("87 12",), ("٣٤",), ("A1",), ("²½",), ("123 ",)], "s string")
    got = [r[0] for r in df.select(is_all_digits(F.col("s"))).collect()]
    assert got == [True, False, False, False, True, False, True, False]


def test_month_end_and_period(spark):
    df = spark.createDataFrame([("2024-02",), ("2023-12",), (None,)], "p string")
    got = [r[0] for r in df.select(month_end(period_month(F.col("p")))).collect()]
    assert [str(d) if d else None for d in got] == ["2024-02-29", "2023-12-31", None]


def test_rate_limited(spark):
    # Made-up error texts for the test.
    texts = ["HTTP 429", "Rate Limit exceeded", "TOO MANY REQUESTS", "daily Quota reached", "Read timed out", None]
    df = spark.createDataFrame([(t,) for t in texts], "e string")
    assert [r[0] for r in df.select(is_rate_limited(F.col("e"))).collect()] == [True, True, True, True, False, False]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=8))
def test_name_key_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    once = df.select(name_key(F.col("s")).alias("k"))
    twice = once.select("k", name_key(F.col("k")).alias("kk")).collect()
    assert all(r["k"] == r["kk"] for r in twice)
    assert all(r["k"] is not None and r["k"] == r["k"].strip() and "  " not in r["k"] for r in twice)


def python_key(text):
    import re
    import unicodedata

    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^A-Z0-9]+", " ", decomposed.upper()).strip()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=15), min_size=1, max_size=10))
def test_name_key_matches_unicode_normalisation(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(name_key(F.col("s"))).collect()]
    assert got == [python_key(t) for t in texts]


def test_name_key_on_every_decomposable_character(spark):
    import unicodedata

    chars = [chr(cp) for cp in range(0x80, 0x30000) if not 0xD800 <= cp <= 0xDFFF and unicodedata.decomposition(chr(cp))]
    texts = ["".join(chars[i : i + 40]) for i in range(0, len(chars), 40)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(name_key(F.col("s"))).collect()]
    assert got == [python_key(t) for t in texts]


def test_conform_and_incomplete_rows(spark):
    from trackline.operators.cleaning import conform_columns, drop_incomplete, nan_to_null_all

    df = spark.createDataFrame(
        [("1053.0", " 2.5 ", 1.0), ("nan", "x", float("nan")), ("2A004", None, 2.0)], "code string, num string, v double"
    )
    out = conform_columns(df, {"code": 5, "absent": 2}, numeric=["num", "missing"]).collect()
    assert [(r["code"], r["num"]) for r in out] == [("01053", 2.5), (None, None), ("2A004", None)]
    assert [r["v"] for r in nan_to_null_all(df).collect()] == [1.0, None, 2.0]
    assert [r["code"] for r in drop_incomplete(df).collect()] == ["1053.0"]
