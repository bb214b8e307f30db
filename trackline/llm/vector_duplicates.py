"""Near-duplicate vectors by lattice hashing.

Vectors with one label and equal components are one class. Each class hashes to E8 lattice
cells in several tables and also visits the neighbouring cells nearest to it; classes that
meet in a cell are verified by their cosine. At cosine 0.98 a pair misses all tables with
probability about 1e-6 in 64 dimensions, and less at higher cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.blocks import pair_blocks
from trackline.llm.lattice import lattice_cells
from trackline.llm.tables import save
from trackline.operators.graph import connected_components
from trackline.sources.tables import read_table

TABLES = 7
PROBES = 4
SCALE = 1.0
BLOCK = 500


def vector_components(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of ``min_cosine`` or more.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns one row
    per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links, itself included) and ``kept`` (the id is its component's).

    Vectors without a label, and vectors that are null, empty, zero or hold null or non-finite
    components, link with nothing. Vectors of different lengths do not link. Rows that share
    an id are counted as separate vectors and take part in one component. A row without an id
    links with nothing, has a null component and is kept.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label"
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    comparable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("embedding", F.when(comparable & F.col("vec_id").isNotNull(), F.col("embedding")))
    classes = save(
        rows.where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("class_id", F.xxhash64("first_id", "label", "embedding"))
        .withColumn("salt", F.xxhash64("label", F.size("embedding"))),
        "vector-classes",
    )
    visits = classes.select("class_id", "embedding", "salt").mapInArrow(_visits, "class_id long, cell long, own boolean")
    visits = save(visits, "lattice-visits")
    met = (
        visits.groupBy("cell")
        .agg(F.count("*").alias("size"), F.bool_or("own").alias("inhabited"))
        .where("size > 1 and inhabited")
        .drop("inhabited")
    )
    groups = pair_blocks(visits.drop("own").join(save(met, "shared-cells"), "cell"), "cell", "class_id", F.col("size"), BLOCK)
    compared = save(
        groups.join(classes, "class_id")
        .select("cell", "block_a", "block_b", "own_block", "class_id", "first_id", "embedding", "salt", "copies")
        .groupBy("cell", "block_a", "block_b")
        .applyInArrow(_comparer(min_cosine), "class_id long, src long, dst long, links long"),
        "vector-links",
    )
    links = compared.groupBy("class_id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select("src", "dst"))
    judged = (
        classes.join(links, "class_id", "left")
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select(
            "label",
            "embedding",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(judged, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate links and components of every vector in ``embeddings``, from cosine 0.98."""
    return vector_components(read_table(spark, source_dir, "embeddings"), min_cosine=0.98)


def _units(embeddings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length as rows, and the same at length one."""
    raw = np.stack(embeddings.to_numpy(zero_copy_only=False))
    # Dividing by the largest component first keeps squares of extreme values finite.
    level = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw, level / np.sqrt((level * level).sum(axis=1, keepdims=True))


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            _, units = _units(part.column("embedding"))
            salt = part.column("salt").to_numpy().view(np.uint64)
            cells = lattice_cells(units, TABLES, PROBES, SCALE, salt).view(np.int64)
            own = np.zeros(cells.shape, bool)
            own[:, :, 0] = True
            per_vector = cells.shape[1] * cells.shape[2]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column("class_id").to_numpy(), per_vector)), pa.array(cells.ravel()), pa.array(own.ravel())],
                ["class_id", "cell", "own"],
            )


def _comparer(min_cosine: float):
    def compare(key: tuple, group: pa.Table) -> pa.Table:
        cell, block_a, block_b = (part.as_py() for part in key)
        group = group.sort_by("class_id")
        ids, copies = group.column("class_id").to_numpy(), group.column("copies").to_numpy()
        first_ids, side = group.column("first_id").to_numpy(), group.column("own_block").to_numpy()
        _, units = _units(group.column("embedding"))
        close = np.triu(units @ units.T >= min_cosine, 1)
        close &= (side[:, None] == block_a) & (side[None, :] == block_b) | (side[:, None] == block_b) & (side[None, :] == block_a)
        i, j = np.nonzero(close)
        counts = np.zeros(len(ids), np.int64)
        if len(i):
            cells = lattice_cells(units, TABLES, PROBES, SCALE, group.column("salt").to_numpy().view(np.uint64)).view(np.int64)
            here = _first_meeting(cells, i, j) == cell
            i, j = i[here], j[here]
            np.add.at(counts, i, copies[j])
            np.add.at(counts, j, copies[i])
        # Every link is counted in one cell only, so its ends are tied together there too.
        labels = first_ids.copy()
        while len(i):
            low = np.minimum(labels[i], labels[j])
            before = labels.copy()
            np.minimum.at(labels, i, low)
            np.minimum.at(labels, j, low)
            if (labels == before).all():
                break
        linked = counts > 0
        return pa.table({"class_id": ids[linked], "src": first_ids[linked], "dst": labels[linked], "links": counts[linked]})

    return compare


def _first_meeting(cells: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first cell, in table order, that pairs of vectors share with one of them living there."""
    found = np.zeros(len(i), np.int64)
    open_ = np.arange(len(i))
    for table in range(cells.shape[1]):
        a, b = cells[i[open_], table], cells[j[open_], table]
        at_a, at_b = (a[:, :1] == b).any(axis=1), (b[:, :1] == a).any(axis=1)
        found[open_] = np.where(at_a, a[:, 0], np.where(at_b, b[:, 0], 0))
        open_ = open_[~(at_a | at_b)]
    return found
