"""What every text operator does with empty tables, further columns, repeated rows and very long texts. All texts are made up."""

from __future__ import annotations

import random

import pytest

from trackline.llm.decontamination import contaminated
from trackline.llm.licenses import license_labels
from trackline.llm.near_duplicates import document_components
from trackline.llm.quality import resampled
from trackline.llm.secrets import secret_spans
from trackline.llm.source_mix import mix_sources
from trackline.llm.surrogates import with_surrogates
from trackline.llm.token_files import index_of_new_files
from trackline.llm.toxicity import toxicity_scores

CHANCE = random.Random(33)
CLASHING = ["score", "kept", "word", "value", "uses", "n", "size", "copies", "component", "_tie", "spans", "item_id", "labels", "start"]


def sentence(words: int) -> str:
    return " ".join("".join(CHANCE.choices("abcdefghijklmnop", k=CHANCE.randint(2, 7))) for _ in range(words))


ITEM = sentence(30)
LONG = sentence(150_000)
ROWS = [(i, sentence(40), "web") for i in range(40)] + [
    (50, f"MIT License by Mrs Anna Miller, token=abcd1234efgh5678 {ITEM}", "code"),
    (50, f"MIT License by Mrs Anna Miller, token=abcd1234efgh5678 {ITEM}", "code"),
    (60, f"{LONG} {ITEM} GNU general public license", None),
    (61, None, "web"),
    (62, "", "web"),
]
BENCHMARK = [(1, ITEM)]

OPERATORS = {
    "surrogates": lambda spark, docs: with_surrogates(docs, b"key").select("doc_id", "text"),
    "secrets": lambda spark, docs: secret_spans(docs),
    "token files": lambda spark, docs: index_of_new_files(docs).drop("start"),
    "licences": lambda spark, docs: license_labels(docs),
    "near duplicates": lambda spark, docs: document_components(docs),
    "benchmark": lambda spark, docs: contaminated(docs, spark.createDataFrame(BENCHMARK, "item_id long, text string")),
    "quality": lambda spark, docs: resampled(docs, docs.where("doc_id < 20")),
    "toxicity": lambda spark, docs: toxicity_scores(docs, docs.selectExpr("text", "cast(doc_id % 2 as int) AS toxic")),
    "source mix": lambda spark, docs: mix_sources(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables(spark, name):
    operator = OPERATORS[name]
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    result = operator(spark, docs)
    rows = sorted(map(repr, result.collect()))
    # Repeated rows have equal results, or one for both.
    if name == "benchmark":
        assert sorted({r.doc_id for r in result.collect()}) == [50, 60]
    elif name != "near duplicates":
        assert len(rows) == len(ROWS)
    clashing = docs.selectExpr("*", *[f"'x' AS `{c}`" for c in CLASHING])
    assert sorted(map(repr, operator(spark, clashing).collect())) == rows
    assert operator(spark, docs.limit(0)).count() == 0
