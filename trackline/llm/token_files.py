"""Documents as flat token-id files, for training jobs that map them into memory.

A token folder holds, for every part, three files of little-endian integers without header:

* ``part-N.ids``: the token ids of all its documents end to end, each document closed by the
  end id; 16-bit unsigned where the vocabulary fits, else 32-bit;
* ``part-N.offsets``: 64-bit positions in ``.ids`` where documents start, and the end;
* ``part-N.docs``: the 64-bit ``doc_id`` of each document (the smallest integer for none);

and the Parquet table ``parts``: ``part``, ``documents``, ``tokens`` and ``base``, the number
of ids in all parts before it. Parts and documents are in ascending ``doc_id`` order.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackline.llm.tables import read_texts, texts_of
from trackline.session import work_path

END_ID = 2
NO_ID = np.iinfo(np.int64).min
# Distinct words a Python worker remembers with their ids, about 200 bytes each.
CACHED_WORDS = 3 << 18
# Stands between words that are encoded together; texts hardly ever hold this control character.
WORD_MARK = "\x01"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, by_word: bool = False
) -> None:
    """Tokenize every document's whole text and write the token folder ``folder``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Null and empty texts hold the end
    id only. Documents without an id come first; those sharing one are ordered by a hash of
    their text. ``by_word`` is for tokenizers that encode words between white space
    independently: each distinct word is then encoded once. ``folder`` must be reachable from
    all executors and ``tokenizer_file`` present on them. Each part is written under a
    temporary name and then renamed, so a repeated task leaves one whole copy.
    """
    ordered = (
        texts_of(docs)
        .withColumn("_tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "_tie")
        .sortWithinPartitions("doc_id", "_tie")
        .select("doc_id", "text")
    )
    parts = ordered.mapInArrow(
        _writer(folder, tokenizer_file, end_id, by_word), "part long, documents long, tokens long, id_bytes int"
    )
    parts.write.parquet(f"{folder}/written")
    written = docs.sparkSession.read.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    written.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` among all ids, and their ``ids``."""
    return _map_parts(spark, folder, _ids_of, "doc_id long, start long, ids array<long>")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is over the document's ids, with the end id, as 32-bit little-endian integers.
    """
    return _map_parts(spark, folder, _digests_of, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``documents`` as token files and return the index read back from them."""
    return index_of_new_files(read_texts(spark, source_dir))


def index_of_new_files(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to a new token folder among the session's tables; its index."""
    folder = work_path(docs.sparkSession, "llm", f"tokens-{uuid.uuid4().hex[:12]}")
    write_token_files(docs, folder, default_tokenizer(), by_word=True)
    return token_index(docs.sparkSession, folder)


def _locate(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, end_id: int, by_word: bool):
    """Encoder and integer type for a tokenizer file; kept between the tasks of a worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    dtype = "<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    return word_encoder(tokenizer, dtype, by_word), dtype


def word_encoder(tokenizer, dtype: str, by_word: bool):
    """A function from a text to its ids as bytes of ``dtype``."""

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype)

    if not by_word:
        return lambda text: ids_of(text).tobytes()
    mark = ids_of(WORD_MARK)
    lower_cases = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
    special = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
    known: dict[bytes, bytes] = {}

    def encoded(words: list[bytes]) -> list[bytes]:
        """The ids of each word, from one text in which a mark stands after every word."""
        ids = ids_of("".join([f"{word.decode()} {WORD_MARK} " for word in words]))
        ends = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else []
        if len(ends) != len(words):  # a word holds the mark itself, or the tokenizer has no single id for it
            return [ids_of(word.decode()).tobytes() for word in words]
        width, every, starts = ids.itemsize, ids.tobytes(), [0, *(ends[:-1] + 1).tolist()]
        return [every[a * width : b * width] for a, b in zip(starts, ends.tolist(), strict=True)]

    def folded(text: bytes) -> bytes:
        """The text with a-z for A-Z if the tokenizer sees no difference, so that fewer words are distinct.

        It could see one in letters before combining accents (lead bytes CC and CD), of which some have a composed form
        in lower case only, and in the spelling of special tokens.
        """
        if not lower_cases or b"\xcc" in text or b"\xcd" in text:
            return text
        lower = text.lower()
        return text if any(token in lower for token in special) else lower

    def by_words(text: str) -> bytes:
        words = folded(text.encode()).split()  # at ASCII white space only
        found = list(map(known.get, words))
        if None in found:
            new = list({word for word, ids in zip(words, found, strict=True) if ids is None})
            fresh = dict(zip(new, encoded(new), strict=True))
            found = [fresh[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]
            if len(known) + len(fresh) > CACHED_WORDS:
                known.clear()
            known.update(fresh)
        return b"".join(found)

    return by_words


def _writer(folder: str, tokenizer_file: str, end_id: int, by_word: bool):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, dtype = _encoder(tokenizer_file, end_id, by_word)
        end, width = np.array([end_id], dtype).tobytes(), int(dtype[2])
        part = TaskContext.get().partitionId()
        system, base = _locate(folder)
        system.create_dir(base, recursive=True)
        name, attempt = f"{base}/part-{part:06d}", uuid.uuid4().hex
        lengths, ids = [], []
        with system.open_output_stream(f"{name}.{attempt}") as out:
            for batch in batches:
                ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
                for text in batch.column("text"):
                    lengths.append(out.write(encode(text.as_py()) + end) // width)
        if not lengths:
            system.delete_file(f"{name}.{attempt}")
            return
        system.move(f"{name}.{attempt}", f"{name}.ids")
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        for kind, values in (("offsets", offsets), ("docs", np.concatenate(ids))):
            with system.open_output_stream(f"{name}.{attempt}") as out:
                out.write(values.astype("<i8").tobytes())
            system.move(f"{name}.{attempt}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "documents": [len(lengths)], "tokens": [int(offsets[-1])], "id_bytes": pa.array([width], pa.int32())}
        )

    return write


def _map_parts(spark: SparkSession, folder: str, rows_of, schema: str) -> DataFrame:
    parts = spark.read.parquet(f"{folder}/parts").select("part", "base", "id_bytes")
    count = max(1, parts.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from rows_of(_open_part(folder, row["part"], f"<u{row['id_bytes']}"), row["base"])

    return parts.repartitionByRange(count, "part").mapInArrow(read, schema)


def _open_part(folder: str, part: int, dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and document ids of a part: mapped into memory where files are local."""
    system, base = _locate(folder)

    def open_(kind: str, dtype: str) -> np.ndarray:
        path = f"{base}/part-{part:06d}.{kind}"
        if isinstance(system, fs.LocalFileSystem):
            return np.memmap(path, dtype, "r")
        with system.open_input_file(path) as file:
            return np.frombuffer(file.read(), dtype)

    return open_("ids", dtype), open_("offsets", "<i8"), open_("docs", "<i8")


def _in_runs(part: tuple[np.ndarray, np.ndarray, np.ndarray], rows: int = 4096):
    ids, offsets, docs = part
    for at in range(0, len(docs), rows):
        bounds = offsets[at : at + rows + 1]
        named = docs[at : at + rows]
        yield ids, bounds, pa.array(named, mask=named == NO_ID)


def _ids_of(part, base: int) -> Iterator[pa.RecordBatch]:
    for ids, bounds, docs in _in_runs(part, rows=256):
        values = pa.array(ids[bounds[0] : bounds[-1]].astype(np.int64))
        lists = pa.ListArray.from_arrays(pa.array((bounds - bounds[0]).astype(np.int32)), values)
        yield pa.RecordBatch.from_arrays([docs, pa.array(bounds[:-1] + base), lists], ["doc_id", "start", "ids"])


def _digests_of(part, base: int) -> Iterator[pa.RecordBatch]:
    for ids, bounds, docs in _in_runs(part):
        sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [docs, pa.array(bounds[:-1] + base), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )
