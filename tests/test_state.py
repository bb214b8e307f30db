"""Jobs continue in a later session from the state folder, and graphs of any depth are labelled."""

from __future__ import annotations

import random

from trackline.operators.graph import connected_components
from trackline.session import state_path


def test_state_folder_outlives_the_session(spark):
    own = state_path(spark, "job")
    spark.conf.set("spark.trackline.stateDir", "/shared/state/")
    try:
        assert state_path(spark, "job", "table") == "/shared/state/job/table"
    finally:
        spark.conf.unset("spark.trackline.stateDir")
    assert spark.sparkContext.applicationId in own


def test_long_chain_is_one_component(spark):
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)) + [(5000, 5001), (5000, None)], "src long, dst long")
    labels = {r.node: r.component for r in connected_components(edges).collect()}
    assert labels == {**{i: 0 for i in ids}, 5000: 5000, 5001: 5000}
