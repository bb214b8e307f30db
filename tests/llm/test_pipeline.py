"""The stages of the corpus pipeline, each on documents made for it. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
CHANCE = random.Random(21)


def sentence(words: int) -> str:
    return " ".join("".join(CHANCE.choices("abcdefghijklmnop", k=CHANCE.randint(2, 7))) for _ in range(words))


def table(spark, texts: dict | list, source=lambda i: "web"):
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", source(i), len(t or "")) for i, t in rows], DOCS)


def kept(docs) -> Counter:
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return Counter((r.doc_id, r.text) for r in docs.collect())


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """A folder with labels and benchmark items."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i < 300), 0) for i in range(0, 400, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, sentence(40)), (2, None), (3, sentence(12))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, items


def test_bad_text_goes_with_or_without_an_id(spark, inputs):
    good = [(i, sentence(60)) for i in range(300)] + [(None, sentence(60)), (None, None)]
    bad = [(i, "$$%% " * 80) for i in range(300, 330)] + [(None, "%%$$ " * 70)]
    got = kept(pipeline.keep_good(spark, table(spark, good + bad), inputs[0]))
    assert not set(got) & set(bad)
    assert sum(got.values()) >= 300


def test_one_document_of_each_group_stays(spark, inputs):
    text = sentence(80)
    near = text.replace(text.split()[40], "changed")
    alone, loose = sentence(30), sentence(30)
    rows = [(5, text), (3, near), (None, text), (9, alone), (9, alone), (None, loose), (None, loose), (7, None), (8, "")]
    got = kept(pipeline.keep_one_of_each_group(spark, table(spark, rows), inputs[0]))
    assert got == Counter([(3, near), (9, alone), (None, loose), (7, None), (8, "")])


def test_documents_with_benchmark_items_go(spark, inputs):
    folder, items = inputs
    clean = [(1, sentence(50)), (None, sentence(50)), (3, None)]
    leaked = [(4, f"{sentence(9)} {items[0][1]} {sentence(9)}"), (None, f"{items[2][1].upper()} {sentence(30)}")]
    assert kept(pipeline.drop_contaminated(spark, table(spark, clean + leaked), folder)) == Counter(clean)


def test_sources_are_mixed_by_repeating_documents(spark, inputs):
    docs = table(spark, {i: sentence(50) for i in range(400)}, source=lambda i: "a" if i % 4 else "b")
    got = kept(pipeline.mix(spark, docs, inputs[0]))
    assert set(got) <= set(kept(docs)) and max(got.values()) == 2
    # The mix is half as large again as the corpus; source a may double, b weighs a third of it.
    assert sum(got.values()) == pytest.approx(600, abs=6)


def test_all_stages_end_in_an_index_of_tokens(spark, inputs):
    folder, items = inputs
    texts = {i: sentence(60) for i in range(300)} | {i: "$$%% " * 80 for i in range(300, 330)}
    texts |= {400: texts[7], 401: f"{items[0][1]} {sentence(20)}"}
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    index = pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in index}
    assert ids <= set(range(300)) and len(ids) > 280
    assert sum(r.n_tokens for r in index) == max(r.start + r.n_tokens for r in index)
