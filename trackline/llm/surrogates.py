"""Replacing personal data by surrogates that keep a corpus consistent.

Every distinct e-mail address, phone number, IP address, card number and name gets one
surrogate for the whole corpus, of its own kind, gender, script and format, derived from a
secret. Surrogates that meet, or that equal a real value, are drawn again, so different
values stay different and mentions of one value still agree.

A name shows by a title, by two given names, or by a given name and a surname. Whether the word
after a given name is a surname is learned from the corpus: "Anna Keller" is a name, "Max Value"
none, because "Value" mostly stands elsewhere.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.entities import in_form_of, mentions, names_in, surrogate
from trackline.llm.tables import read_texts, save, texts_of

# Replacements are sent to all tasks up to this number, else joined to the texts by a shuffle.
MOST_SENT = 200_000
# A word is a surname if it is part of a name in this share of the texts that have it with a capital.
LEAST_SHARE = 0.1


def with_surrogates(docs: DataFrame, secret: bytes) -> DataFrame:
    """Replace personal data in every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``text`` with surrogates and ``n_replaced``, the number of mentions. Null and
    empty texts come back empty. The same ``secret`` and corpus give the same surrogates.
    """
    texts = texts_of(docs).withColumn("text_key", F.xxhash64("doc_id", "text"))
    found = texts.mapInArrow(_find, "text_key long, kind string, value string, surname string, n long")
    found = save(found.groupBy("text_key", "kind", "value", "surname").agg(F.sum("n").alias("n")), "possible-personal-data")
    certain = found.where("surname = ''").select("text_key", "kind", "value")
    if not (unsure := found.where("surname != ''")).isEmpty():
        shown = unsure.join(_surnames(texts, found), "surname", "left_semi").select(certain.columns)
        certain = save(certain.unionByName(shown).distinct(), "personal-data")
    found = certain
    chosen = _assign(found.select("kind", "value").distinct(), secret)
    pairs = found.join(chosen, ["kind", "value"]).groupBy("text_key").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("replacements")
    )
    pairs = F.broadcast(pairs) if found.count() <= MOST_SENT else pairs
    return texts.join(pairs, "text_key", "left").mapInArrow(_replace, "doc_id long, text string, n_replaced long")


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """``documents`` with surrogates for personal data, under a fixed demonstration secret."""
    return with_surrogates(read_texts(spark, source_dir), b"demonstration")


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mentions by text, with the surname they depend on or an empty string, and the number of rows."""
    for batch in batches:
        rows = Counter()
        for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
            names = names_in(text)
            rows.update({(key, kind, value, s) for _, _, kind, value in mentions(text, names) for s in names.get(value, ("",))})
        if rows:
            columns = [pa.array(c) for c in (*zip(*rows, strict=True), rows.values())]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "kind", "value", "surname", "n"])


def _surnames(texts: DataFrame, found: DataFrame) -> DataFrame:
    """The words after given names that are surnames, as ``surname``."""
    last_part = F.lower(F.substring_index("value", "'", -1))
    names = found.where(F.col("kind").startswith("surname")).groupBy("text_key", "value").agg(F.max("n").alias("n"))
    names = names.groupBy(F.col("value").alias("surname"), last_part.alias("word")).agg(F.sum("n").alias("as_name"))
    capitalised = F.regexp_extract_all("text", F.lit(r"(?<!\p{L})\p{Lu}\p{L}+"), F.lit(0))
    words = texts.select(F.explode(F.array_distinct(F.transform(capitalised, F.lower))).alias("word"))
    texts_with = words.groupBy("word").agg(F.count("*").alias("n_texts"))
    return names.join(texts_with, "word").where(F.col("as_name") >= LEAST_SHARE * F.col("n_texts")).select("surname")


def _assign(entities: DataFrame, secret: bytes) -> DataFrame:
    """One surrogate per entity: ``kind``, ``value``, ``surrogate``, different within a kind."""

    def draw(attempt: int):
        def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds, values = batch.column("kind"), batch.column("value")
                new = [surrogate(k, v, attempt, secret) for k, v in zip(kinds.to_pylist(), values.to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([kinds, values, pa.array(new, pa.string())], ["kind", "value", "surrogate"])

        return drawn

    entities = save(entities, "entities")
    real = entities.where(~F.col("kind").startswith("given")).select("kind", F.col("value").alias("surrogate"))
    chosen, waiting, attempt = None, entities, 0
    while chosen is None or not waiting.isEmpty():
        drawn = save(waiting.mapInArrow(draw(attempt), "kind string, value string, surrogate string"), "drawn-surrogates")
        taken = real if chosen is None else real.unionByName(chosen.select("kind", "surrogate"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        settled = save(first.join(taken, ["kind", "surrogate"], "left_anti"), "settled-surrogates")
        waiting = drawn.join(settled, ["kind", "value"], "left_anti").select("kind", "value")
        chosen = settled if chosen is None else chosen.unionByName(settled)
        attempt += 1
    return chosen.select("kind", "value", "surrogate")


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, known in zip(batch.column("text").to_pylist(), batch.column("replacements").to_pylist(), strict=True):
            parts, end, count = [], 0, 0
            if known:
                surrogates = {(r["kind"], r["value"]): r["surrogate"] for r in known}
                names = {value for kind, value in surrogates if kind.startswith(("given", "surname"))}
                for start, stop, kind, value in mentions(text, names):
                    parts += [text[end:start], in_form_of(text[start:stop], kind, surrogates[kind, value])]
                    end, count = stop, count + 1
            texts.append("".join([*parts, text[end:]]))
            counts.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "n_replaced"]
        )
