"""Mixing sources to target weights by entropy balancing.

Each document gets a rate between 0 and ``MOST_COPIES`` copies. Among all rates that meet the
sources' word targets, those with the largest entropy are an exponential tilt of the neutral
rate by document size: ``MOST_COPIES * p`` with ``logit(p) = logit(1 / MOST_COPIES) + m * size``.
The multipliers ``m``, one per source, minimise a convex dual; Newton steps find them, each
from one aggregation over all documents. Rates are then rounded to copies so that the words
taken follow the running total of the words due.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackline.llm.tables import save
from trackline.sources.tables import read_table

MOST_COPIES = 2
WEIGHTS = (3, 1, 2)
SHARE = 1.5
TOLERANCE = 1e-6
ROUNDING_ROWS = 1000


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Copies of every document such that sources meet their word targets.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. A document's size is
    its number of words between white space; null and blank texts have size 0. Sources, in
    code-point order with null last, get the ``weights`` in turn and share ``share`` times all
    words. A target stops at ``MOST_COPIES`` times its source's words and the excess goes to
    the others by weight.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, ``target`` (its
    source's), ``taken`` (words the mix takes), ``copies`` and ``source``. Reruns agree.
    Documents of size 0 add no words and are taken once.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size")), "sizes")
    totals = save(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), "source-sizes")
    targets = save(_targets(totals, weights, share), "source-targets")
    tilts = _tilts(sized, targets)
    return _rounded(sized, tilts)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all ``documents``: words taken from each, beside its source's size and target."""
    mixed = mix_sources(read_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def _same_source(left: DataFrame, right: DataFrame):
    return left["source"].eqNullSafe(right["source"])


def _targets(totals: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """Word target of each source, by filling the capped ones until none is above its cap.

    Taken by ascending cap per unit of weight, capped sources come first; a source is capped
    if the words left then, per unit of weight left, exceed its cap per unit. The first one
    that is not fixes the level of all others, and levels only fall after it. Windows here run
    over one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    weighed = weighed.withColumn("cap", (MOST_COPIES * F.col("source_size")).cast("double"))
    every = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(from_here))
    level = level.withColumn("open_level", F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level")))
    fill = F.max("open_level").over(every)
    target = F.least("cap", F.coalesce(fill * F.col("weight"), F.col("cap")))
    return level.select("source", "source_size", "rows", target.alias("target"))


def _rate(multiplier, scaled_size):
    """Copies due to a document: the neutral rate 1 tilted by its size."""
    neutral = math.log(MOST_COPIES - 1.0)
    return MOST_COPIES / (1 + F.exp(neutral - multiplier * scaled_size))


def _tilts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``multiplier``: null where every document is taken ``MOST_COPIES`` times.

    Sizes are scaled by the source's mean. Words due rise with the multiplier, so each step is
    kept between the bounds seen so far and falls back to halving; every step is one
    partial-aggregated pass over the sizes and one row per source.
    """
    full = F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - 1e-12)
    state = targets.withColumn("multiplier", F.when(~full, F.lit(0.0))).withColumns(
        {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    )
    state = save(state, "tilts")
    while True:
        joined = sized.where("size > 0").join(state.where("multiplier is not null"), _same_source(sized, state))
        scaled = F.col("size") * F.col("rows") / F.col("source_size")
        rate = _rate(F.col("multiplier"), scaled)
        sums = joined.groupBy(state["source"].alias("_source")).agg(
            F.sum(rate * F.col("size")).alias("due"),
            F.sum(rate * (1 - rate / MOST_COPIES) * scaled * F.col("size")).alias("slope"),
        )
        moved = state.join(sums, state["source"].eqNullSafe(sums["_source"]), "left")
        gap = F.col("target") - F.col("due")
        low = F.when(gap > 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("high")).otherwise(F.col("multiplier"))
        step = F.col("multiplier") + F.when(F.col("slope") > 0, gap / F.col("slope")).otherwise(F.signum(gap))
        halfway = (
            F.when(low == float("-inf"), 2 * high - 1).when(high == float("inf"), 2 * low + 1).otherwise((low + high) / 2)
        )
        inside = (step > low) & (step < high) & (F.abs(step - F.col("multiplier")) <= F.greatest(F.lit(4.0), F.abs("multiplier")))
        open_ = F.coalesce(F.abs(gap) > TOLERANCE * F.col("target"), F.lit(False)) & F.coalesce(high - low > 1e-12, F.lit(True))
        state = save(
            moved.select(
                "source",
                "source_size",
                "rows",
                "target",
                F.when(open_, F.when(inside, step).otherwise(halfway)).otherwise(F.col("multiplier")).alias("multiplier"),
                F.when(open_, low).otherwise(F.col("low")).alias("low"),
                F.when(open_, high).otherwise(F.col("high")).alias("high"),
                open_.alias("open"),
            ),
            "tilts",
        )
        if state.where("open").isEmpty():
            return state.drop("open", "low", "high")
        state = state.drop("open")


def _rounded(sized: DataFrame, tilts: DataFrame) -> DataFrame:
    """Turn rates into whole copies, in runs of about ``ROUNDING_ROWS`` documents of a source."""
    scaled = F.col("size") * F.col("rows") / F.col("source_size")
    rate = (
        F.when(F.col("size") == 0, F.lit(1.0))
        .when(F.col("multiplier").isNull(), F.lit(float(MOST_COPIES)))
        .otherwise(_rate(F.round("multiplier", 9), scaled))
    )
    place = F.xxhash64(sized["doc_id"], sized["size"])
    due = sized.join(tilts, _same_source(sized, tilts), "left").select(
        sized["doc_id"],
        sized["source"],
        "size",
        "source_size",
        "target",
        rate.alias("rate"),
        place.alias("place"),
        F.pmod(F.shiftright(place, 20), F.ceil(F.col("rows") / ROUNDING_ROWS)).alias("run"),
    )
    return due.groupBy("source", "run").applyInPandas(
        _round_run, "doc_id long, size long, source_size long, target double, taken long, copies int, source string"
    )


def _round_run(run: pd.DataFrame) -> pd.DataFrame:
    """Round each rate up or down, whichever brings the words taken closer to the words due.

    The longest documents come first, so what is still missing at the end is a few words.
    """
    run = run.sort_values(["size", "place"], ascending=[False, True])
    sizes, rates = run["size"].to_numpy(), run["rate"].to_numpy()
    least = np.floor(rates)
    copies, missing = least.copy(), 0.0
    for i in np.flatnonzero((rates > least) & (sizes > 0)):
        missing += (rates[i] - least[i]) * sizes[i]
        if missing > sizes[i] / 2:
            copies[i] += 1
            missing -= sizes[i]
    run["copies"] = copies.astype("int32")
    run["taken"] = run["copies"].astype("int64") * run["size"]
    return run[["doc_id", "size", "source_size", "target", "taken", "copies", "source"]]
