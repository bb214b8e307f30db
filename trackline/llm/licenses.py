"""Licence notices in documents, found by diagonal voting.

The hash of every pair of neighbouring words in a document is joined to the positions of the
same pair in known texts. Hits of one text at a constant distance between document and
template position lie on one diagonal; a passage that follows the template collects many
votes there. Words added or left out move the rest of a passage to a neighbouring diagonal,
so close diagonals are merged before the span they cover is verified. Whole licence texts are
found the same way by runs of four words, so any longer passage of one shows it. Everything
runs as built-in Spark functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackline.llm.tables import read_texts, texts_of

# Phrases that name a licence: every place where their words follow each other counts.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

# Opening sentences of common licences and licence notices, to be found with small changes.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
)

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_SHIFT = 2
MIN_COVERAGE = 0.8
# Whole texts, each in a file named after its label and version.
TEXTS = Path(__file__).with_name("license_texts")
# Runs of four words on close diagonals that show a passage of a whole text.
PASSAGE_RUNS = 20


def license_labels(docs: DataFrame) -> DataFrame:
    """Licence phrases, notices and passages of licence texts in every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Letters A-Z count as a-z, and
    words are runs of letters, digits and non-ASCII characters. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_base`` (places of a phrase), ``first_word`` and ``last_word``
    (smallest and largest word index of a place, or null), ``base_labels`` (of phrases),
    ``labels`` (of notices and texts too; distinct, sorted, comma-joined) and ``score``: the
    largest share found of a phrase, a notice or the runs that show a passage, 0 to 1. A passage
    that several texts share counts for those that follow it furthest. Null and empty texts have no words or labels.
    """
    hits = _word_pairs(texts_of(docs)).join(F.broadcast(_templates(docs.sparkSession)), "pair")
    document = ["doc_id", "text_hash"]
    votes = hits.groupBy(*document, "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"),
        F.count("*").alias("rows"),
        F.first("n_words").alias("n_words"),
        F.first("label").alias("label"),
        F.first("pairs").alias("pairs"),
        F.first("exact").alias("exact"),
        F.first("whole").alias("whole"),
        F.min("at").alias("from"),
        F.max("at").alias("to"),
    )
    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(10**9)).over(along) > MAX_SHIFT)
    runs = votes.withColumn("run", F.sum(apart.cast("int")).over(along))
    spans = runs.groupBy(*document, "template", "run").agg(
        F.min("diagonal").alias("start"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched"),
        F.first("pairs").alias("pairs"),
        F.max("rows").alias("rows"),
        F.first("n_words").alias("n_words"),
        F.first("label").alias("label"),
        F.first("exact").alias("exact"),
        F.first("whole").alias("whole"),
        F.min("from").alias("from"),
        F.max("to").alias("to"),
    )
    spans = spans.withColumn("coverage", F.least(F.lit(1.0), F.col("matched") / F.col("pairs")))
    phrase = F.col("exact") & (F.col("coverage") == 1) & F.col("label").isNotNull()
    found = phrase | (~F.col("exact") & ~F.col("whole") & (F.col("coverage") >= MIN_COVERAGE))
    labels = lambda which: F.collect_set(F.when(which, F.col("label")))
    joined = lambda all_labels: F.concat_ws(",", F.array_sort(all_labels))
    passages = F.collect_list(F.when(F.col("whole") & (F.col("coverage") == 1), F.struct("label", "matched", "from", "to")))
    within = lambda a, b: (b["from"] <= a["from"]) & (b["to"] >= a["to"]) & (b["matched"] > a["matched"])
    best = F.filter(passages, lambda a: ~F.exists(passages, lambda b: within(a, b)))
    judged = spans.groupBy(*document).agg(
        F.first("n_words").cast("long").alias("n_words"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(labels(phrase)).alias("base_labels"),
        joined(F.array_union(labels(found), F.transform(best, lambda a: a["label"]))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("coverage"))), F.lit(0.0)).alias("score"),
        F.max(F.when(F.col("label").isNull(), F.col("rows"))).cast("int").alias("rows"),
    )
    # Repeated input rows were judged together; each gets its own result row.
    return judged.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("rows")))).drop("_copy", "rows", "text_hash")


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases, labels and score of every document in ``documents``."""
    return license_labels(read_texts(spark, source_dir))


def _words(text: Column) -> Column:
    # lower() turns one sign outside ASCII into an ASCII letter: the Kelvin sign, into k.
    return F.array_remove(F.split(F.lower(F.replace(text, F.lit("K"), F.lit("Å"))), SEPARATORS), "")


def _word_pairs(texts: DataFrame) -> DataFrame:
    """``pair`` hashes of two and of four words (``size``) with the index ``at`` of their first word.

    One null pair per text at -1 stands for the text itself, so that texts without a hit keep a row.
    """
    words = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    later = lambda name, by: F.slice(name, F.lit(1 + by), F.greatest(F.size(name) - by, F.lit(0)))
    joined = lambda name, by: F.zip_with(name, later(name, by), lambda a, b: F.xxhash64(a, b))
    pairs = words.select("doc_id", "text_hash", F.size("words").alias("n_words"), joined("words", 1).alias("pairs"))
    whole = F.array(F.lit(0).cast("long"))
    runs = pairs.select("doc_id", "text_hash", "n_words", F.posexplode(F.concat(whole, "pairs", joined("pairs", 2))).alias("at", "pair"))
    second = F.col("at") > F.col("n_words")
    return runs.select(
        "doc_id", "text_hash", "n_words", "pair",
        F.when(second, 4).otherwise(2).alias("size"),
        (F.col("at") - 1 - F.when(second, F.col("n_words")).otherwise(0)).alias("at"),
    )


def _templates(spark: SparkSession) -> DataFrame:
    """Every ``place`` of a word pair in the phrases and notices, and of four words in the licence texts; the text's own row has no label."""
    known = [(label, text, True, False) for label, text in PHRASES] + [(label, text, False, False) for label, text in NOTICES]
    known += [(path.stem.split("_")[0], path.read_text("utf-8"), False, True) for path in sorted(TEXTS.glob("*.txt"))]
    rows = [(number, *row) for number, row in enumerate(known)]
    texts = spark.createDataFrame(rows, "doc_id long, label string, text string, exact boolean, whole boolean")
    pairs = _word_pairs(texts).where((F.col("at") >= 0) & (F.col("at") <= F.col("n_words") - F.col("size")))
    placed = pairs.join(texts.drop("text"), "doc_id").where(F.col("whole") == (F.col("size") == 4)).select(
        "pair",
        F.col("doc_id").alias("template"),
        F.col("at").alias("place"),
        F.when(F.col("whole"), PASSAGE_RUNS).otherwise(F.col("n_words") - 1).alias("pairs"),
        "label",
        "exact",
        "whole",
    )
    whole = spark.range(1).select(
        F.lit(0).cast("long").alias("pair"),
        F.lit(-1).cast("long").alias("template"),
        F.lit(-1).alias("place"),
        F.lit(1).alias("pairs"),
        F.lit(None).cast("string").alias("label"),
        F.lit(True).alias("exact"),
        F.lit(False).alias("whole"),
    )
    return placed.unionByName(whole)
