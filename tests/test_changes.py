"""Target tables brought up to date by differences, and types proposed for text columns."""

from __future__ import annotations

import json
import os
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

from trackline.operators.quality import proposed_types
from trackline.sources.changes import CHANGE, held_changes, send_differences
from trackline.sources.chunked import TargetFolder, append_in_chunks, loaded_chunks
from trackline.sources.files import DEFAULT_NA_TOKENS

# Tasks need this module's target class and can't import the module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "id int, name string, value double, day date"


def content(spark, target, df) -> Counter:
    held = Counter()
    for r in held_changes(spark, target, "t", df.schema).collect():
        held[tuple(r)[:-1]] += r[CHANGE]
    return +held


def test_only_differences_are_sent(spark, tmp_path):
    target = TargetFolder(str(tmp_path / "target"))
    old = spark.createDataFrame(
        [(1, "same", 0.1 + 0.2, None), (2, None, float("nan"), None), (3, "copy", 1.0, None), (3, "copy", 1.0, None), (4, "old", -0.0, None)], SCHEMA
    )
    new = spark.createDataFrame(
        [(1, "same", 0.3, None), (2, None, None, None), (3, "copy", 1.0, None), (4, "new", 0.0, None), (5, "é\n", 5.0, None), (5, "é\n", 5.0, None)],
        SCHEMA,
    )
    assert send_differences(old, target, "t", ["id"], str(tmp_path / "a")) == (0, 5, 0, 5)
    assert send_differences(new, target, "t", ["id"], str(tmp_path / "b")) == (5, 3, 2, 6)
    expected = Counter({(1, "same", 0.1 + 0.2, None): 1, (2, None, None, None): 1, (3, "copy", 1.0, None): 1, (4, "new", 0.0, None): 1})
    assert content(spark, target, new) == expected + Counter({(5, "é\n", 5.0, None): 2})
    loads = os.listdir(tmp_path / "target/t/loads")
    assert send_differences(new, target, "t", ["id"], str(tmp_path / "c")) == (6, 0, 0, 6)
    assert os.listdir(tmp_path / "target/t/loads") == loads
    assert send_differences(new.limit(0), target, "t", ["id"], str(tmp_path / "d")) == (6, 0, 6, 0)
    assert not content(spark, target, new)


def test_differences_follow_a_full_load(spark, tmp_path):
    target = TargetFolder(str(tmp_path / "target"))
    df = spark.range(1200).selectExpr("id", "concat('n', id) AS name")
    append_in_chunks(df, target, "t", ["id"])
    assert send_differences(df.where("id >= 10"), target, "t", ["id"], str(tmp_path / "a")) == (1200, 0, 10, 1190)


def test_rows_that_share_their_values_in_other_columns_differ(spark, tmp_path):
    target = TargetFolder(str(tmp_path / "target"))
    schema = "a string, b string, x double, y double"
    old = spark.createDataFrame([("v", None, 1.0, None), ("w", "w", 1e-300, 2.5), ("z", "", 1e308, 0.1)], schema)
    new = spark.createDataFrame([(None, "v", 1.0, None), ("w", "w", 1e-300, 2.5000001), ("z", "", 1e308, 0.1)], schema)
    assert send_differences(old, target, "t", ["a"], str(tmp_path / "a")) == (0, 3, 0, 3)
    assert send_differences(new, target, "t", ["a"], str(tmp_path / "b")) == (3, 2, 2, 3)


def test_a_first_load_compares_nothing(spark, tmp_path):
    target = TargetFolder(str(tmp_path / "target"))
    assert send_differences(spark.range(10), target, "t", ["id"], str(tmp_path / "a")) == (0, 10, 0, 10)
    assert not os.path.exists(tmp_path / "a")


class StoppingFolder(TargetFolder):
    """A target for the test that fails at the second chunk until its marker file exists."""

    def __init__(self, folder: str, marker: str):
        super().__init__(folder)
        self.marker = marker

    def send(self, out, chunk_no, records):
        if chunk_no == 2 and not os.path.exists(self.marker):
            raise OSError("connection lost")
        super().send(out, chunk_no, records)


def test_a_stopped_run_is_started_again(spark, tmp_path):
    target = StoppingFolder(str(tmp_path / "target"), str(tmp_path / "marker"))
    df = spark.range(1300).selectExpr("id", "id / 3 AS third")
    with pytest.raises(Exception, match="connection lost"):
        send_differences(df, target, "t", ["id"], str(tmp_path / "a"))
    (tmp_path / "marker").write_text("")
    assert send_differences(df, target, "t", ["id"], str(tmp_path / "b")) == (0, 1300, 0, 1300)
    assert sorted(len(json.loads(r["records"])) for r in loaded_chunks(spark, target, "t").collect()) == [300, 500, 500]
    assert content(spark, target, df) == Counter(map(tuple, df.collect()))


@pytest.mark.parametrize(
    ("fields", "kind", "missing"),
    [
        (["1", "-20", "+0", "", "NA", None], "bigint", 3),
        (["9223372036854775807", "-9223372036854775808"], "bigint", 0),
        (["9223372036854775808", "1"], "double", 0),
        (["1", "2.50", "-.5", "3.", "1.0E-5", "0.1", "NaN"], "double", 1),
        (["1", "01"], "string", 0),
        (["1.5", "00.5"], "string", 0),
        ([" 1"], "string", 0),
        (["1\n"], "string", 0),
        (["1d", "1e5"], "string", 0),
        (["٣"], "string", 0),
        (["na", "."], "string", 0),
        (["", "null", "<NA>"], None, 3),
        ([], None, 0),
    ],
)
def test_type_that_fits_all_fields(spark, fields, kind, missing):
    df = spark.createDataFrame([(f,) for f in fields], "`a.b` string")
    assert [tuple(r) for r in proposed_types(df, "t", DEFAULT_NA_TOKENS).collect()] == [("t", "a.b", kind, missing)]
