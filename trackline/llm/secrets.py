"""Credentials in documents: known patterns, and strings in the format of known credentials.

Three patterns find assignments, access keys and hexadecimal keys. The values assigned in the
corpus are examples from which a probabilistic automaton of their format is inferred; every
other string of eight characters or more is scored by its likelihood under it, and is reported
unless it is likelier to be a plain word or number.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.automata import FormatAutomaton
from trackline.llm.tables import read_texts, texts_of

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
STRING = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
# Words, numbers and words with a number, alone or joined as in paths and names.
PLAIN = re.compile(r"[A-Za-z]*[0-9]*(?:[+/_=-]+[A-Za-z]*[0-9]*)*")
KINDS = ("assign", "access", "hex", "format")
EXAMPLES = 400
# Longer values are no examples; shorter ones are learned whole.
LONGEST_EXAMPLE = 256
# Share of the examples that score below the acceptance threshold.
REJECTED_EXAMPLES = 0.02

Span = tuple[int, int, int]


def secret_spans(docs: DataFrame) -> DataFrame:
    """Spans of credentials in every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``; ``n_assign``, ``n_access``, ``n_hex`` and ``n_format``; ``spans``, written
    ``kind:start:end`` in code points with the end exclusive, by start and then kind, joined
    by commas; and ``base_spans``, the same without those found by format. Null and empty
    texts have no spans. A corpus without assigned values has no format to learn.

    The format is learned from at most ``EXAMPLES`` distinct values of up to ``LONGEST_EXAMPLE``
    characters, those with the smallest hashes; it is applied to every string of every document, in
    time proportional to its length.
    """
    texts = texts_of(docs)
    examples = [row.value for row in _examples(texts).collect()]
    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_format long, base_spans string, spans string"
    return texts.mapInArrow(_scanner(examples), schema)


def documents_with_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credential counts and spans of every document in ``documents``, with a digest of the patterns' spans."""
    found = secret_spans(read_texts(spark, source_dir))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_format"
    )


def _examples(texts: DataFrame) -> DataFrame:
    lower = F.lower("text")
    named = lower.contains(NAMES[0])
    for name in NAMES[1:]:
        named |= lower.contains(name)
    value = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_=-]{8,})"""
    values = texts.where(named).select(F.explode(F.regexp_extract_all("text", F.lit(value), F.lit(1))).alias("value"))
    return values.where(F.length("value") <= LONGEST_EXAMPLE).distinct().orderBy(F.xxhash64("value"), "value").limit(EXAMPLES)


def pattern_spans(text: str) -> list[Span]:
    """Start, kind and end of the matches of the three patterns."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans


def plain_likelihood(text: str) -> float:
    """Mean log-probability per character of plain words and numbers, joined or not; else minus infinity."""
    if not PLAIN.fullmatch(text):
        return -math.inf
    letters, digits = sum(map(str.isalpha, text)), sum(map(str.isdigit, text))
    return -(letters * math.log(26) + digits * math.log(10) + (len(text) - letters - digits) * math.log(5)) / len(text)


def _other_spans(text: str, in_format: Callable[[str], bool] | None, known: list[Span]) -> list[Span]:
    """Hexadecimal keys, and strings in the learned format that no known span overlaps."""
    strings = list(STRING.finditer(text))
    keys = []
    if any(m.end() - m.start() >= 32 for m in strings):
        keys = [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 32]
    if in_format is None:
        return keys
    taken = iter(sorted(known + keys))
    span, covered, found = next(taken, None), 0, []
    # Both lists are in order of their starts, so one pass over them compares all.
    for m in strings:
        while span and span[0] < m.end():
            covered, span = max(covered, span[2]), next(taken, None)
        if covered <= m.start() and in_format(m[0]):
            found.append((m.start(), 3, m.end()))
    return keys + found


def _scanner(examples: list[str]):
    automaton, threshold = None, 0.0
    if examples:
        automaton = FormatAutomaton(examples)
        threshold = sorted(map(automaton.likelihood, examples))[int(REJECTED_EXAMPLES * len(examples))]

    def judge(string: str) -> bool:
        return automaton.likelihood(string) >= max(threshold, plain_likelihood(string))

    def written(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most strings are words that come again and again.
        in_format = functools.lru_cache(1 << 17)(judge) if automaton else None
        for batch in batches:
            counts: list[list[int]] = [[], [], [], []]
            base, every = [], []
            for value in batch.column("text"):
                text = value.as_py()
                known = pattern_spans(text)
                spans = sorted(known + _other_spans(text, in_format, known))
                for kind in range(4):
                    counts[kind].append(sum(s[1] == kind for s in spans))
                base.append(written([s for s in spans if s[1] < 3]))
                every.append(written(spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in counts], pa.array(base, pa.string()), pa.array(every, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "n_format", "base_spans", "spans"],
            )

    return scan
