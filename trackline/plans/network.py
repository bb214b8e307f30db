"""The rail network as a graph of folded station names linked by routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.functions.text import name_key
from trackline.operators.graph import connected_components, hop_distances
from trackline.plans import sql_text as sql
from trackline.sources.tables import Tables

# The main hub, as a folded name.
MAIN_HUB = "AURELLE CENTRALE"


def route_edges(punctuality: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges between folded labels of lines with both labels.

    Label pairs are deduplicated before folding, and each distinct label is folded once.
    """
    pairs = (
        punctuality.where(F.col("departure_station").isNotNull() & F.col("arrival_station").isNotNull())
        .select("departure_station", "arrival_station")
        .distinct()
    )
    labels = (
        pairs.select(F.col("departure_station").alias("label"))
        .unionByName(pairs.select(F.col("arrival_station").alias("label")))
        .distinct()
    )
    keys = labels.select("label", name_key(F.col("label")).alias("key"))
    dep = keys.select(F.col("label").alias("departure_station"), F.col("key").alias("src"))
    arr = keys.select(F.col("label").alias("arrival_station"), F.col("key").alias("dst"))
    return pairs.join(dep, "departure_station").join(arr, "arrival_station").select("src", "dst").distinct()


def label_nodes(punctuality: DataFrame) -> DataFrame:
    """Folded names of every non-null departure or arrival label, linked or not."""
    labels = (
        punctuality.select(F.col("departure_station").alias("label"))
        .unionByName(punctuality.select(F.col("arrival_station").alias("label")))
        .where(F.col("label").isNotNull())
        .distinct()
    )
    keyed = labels.select(name_key(F.col("label")).alias("node"))
    # Counting labels per key (rather than a plain distinct) keeps the distinct labels
    # below it, so each label is folded once, not once per line.
    return keyed.groupBy("node").agg(F.count(F.lit(1)).alias("labels")).select("node")


def network_components(punctuality: DataFrame) -> DataFrame:
    """Every folded name with the smallest name of its connected part and that part's size."""
    comps = connected_components(route_edges(punctuality), label_nodes(punctuality))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("name_key"), F.col("component").alias("component_id"), F.col("component_size").cast("bigint")
    )


def reachability(punctuality: DataFrame, source: str = MAIN_HUB) -> DataFrame:
    hops = hop_distances(route_edges(punctuality), source)
    return hops.select(F.col("node").alias("name_key"), F.col("hops").cast("int"))


def delay_propagation(latest: DataFrame) -> DataFrame:
    """Per folded station name and month: late arrivals coming in beside late departures going out.

    Lines are aggregated per (label, month) on each side first; only the distinct labels
    are folded and joined back, so the fold never runs per line.
    """
    month = F.try_to_date(F.col("period"), "yyyy-MM")
    arr_ok = F.col("planned_trains").isNotNull() & F.col("cancelled_trains").isNotNull() & F.col("late_arrivals").isNotNull()
    dep_ok = F.col("planned_trains").isNotNull() & F.col("cancelled_trains").isNotNull() & F.col("late_departures").isNotNull()
    run = F.col("planned_trains") - F.col("cancelled_trains")
    inbound = latest.groupBy(F.col("arrival_station").alias("label"), month.alias("month")).agg(
        F.sum(F.when(arr_ok, F.col("late_arrivals"))).alias("late_in"), F.sum(F.when(arr_ok, run)).alias("run_in")
    )
    outbound = latest.groupBy(F.col("departure_station").alias("label"), month.alias("month")).agg(
        F.sum(F.when(dep_ok, F.col("late_departures"))).alias("late_out"), F.sum(F.when(dep_ok, run)).alias("run_out")
    )
    labels = inbound.select("label").unionByName(outbound.select("label")).distinct()
    keys = labels.select("label", name_key(F.col("label")).alias("name_key"))
    ins = inbound.join(keys, "label").groupBy("name_key", "month").agg(
        F.sum("late_in").alias("late_in"), F.sum("run_in").alias("run_in")
    )
    outs = outbound.join(keys, "label").groupBy("name_key", "month").agg(
        F.sum("late_out").alias("late_out"), F.sum("run_out").alias("run_out")
    )
    both = ins.join(outs, ["name_key", "month"]).where(F.col("month").isNotNull())
    return both.select(
        "name_key",
        "month",
        F.col("late_in").cast("bigint").alias("late_arrivals_in"),
        F.when(F.col("run_in") > 0, F.col("late_in") / F.col("run_in")).alias("arrival_late_rate"),
        F.col("late_out").cast("bigint").alias("late_departures_out"),
        F.when(F.col("run_out") > 0, F.col("late_out") / F.col("run_out")).alias("departure_late_rate"),
    )


def station_delay_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and month, late arrivals coming in beside late departures going out, to see whether delays propagate."""
    from trackline.plans.punctuality import latest_revision

    return delay_propagation(latest_revision(Tables(spark, source_dir).punctuality))


def route_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected parts of the network, routes taken as undirected links between folded names."""
    return network_components(Tables(spark, source_dir).punctuality)


def hub_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fewest route hops from the main hub to every station reachable along directed routes."""
    return reachability(Tables(spark, source_dir).punctuality)


# Expected results as DuckDB SQL, over the input tables as views -----------------------

_EDGES_CTE = f"""edges AS (
  SELECT DISTINCT {sql.name_key_sql("departure_station")} AS src, {sql.name_key_sql("arrival_station")} AS dst
  FROM punctuality WHERE departure_station IS NOT NULL AND arrival_station IS NOT NULL
),
nodes AS (
  SELECT DISTINCT {sql.name_key_sql("label")} AS node FROM (
    SELECT departure_station AS label FROM punctuality UNION SELECT arrival_station FROM punctuality
  ) WHERE label IS NOT NULL
)"""

HUB_REACHABILITY_SQL = f"""WITH RECURSIVE {_EDGES_CTE},
walk(node, hops) AS (
  SELECT '{MAIN_HUB}', 0
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON w.node = e.src
  WHERE w.hops < (SELECT count(*) FROM nodes)
)
SELECT node AS name_key, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY node"""

ROUTE_NETWORK_COMPONENTS_SQL = f"""WITH RECURSIVE {_EDGES_CTE},
links AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
walk(node, comp) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT l.dst, w.comp FROM walk w JOIN links l ON w.node = l.src
),
comps AS (SELECT node, min(comp) AS component_id FROM walk GROUP BY node)
SELECT node AS name_key, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comps"""

STATION_DELAY_PROPAGATION_SQL = f"""WITH {sql.LATEST_CTE},
sides AS (
  SELECT {sql.name_key_sql("arrival_station")} AS name_key, {sql.month_sql("period")} AS month,
         CASE WHEN planned_trains IS NOT NULL AND cancelled_trains IS NOT NULL AND late_arrivals IS NOT NULL
              THEN late_arrivals END AS late_in,
         CASE WHEN planned_trains IS NOT NULL AND cancelled_trains IS NOT NULL AND late_arrivals IS NOT NULL
              THEN planned_trains - cancelled_trains END AS run_in,
         NULL::BIGINT AS late_out, NULL::BIGINT AS run_out, 1 AS side
  FROM latest
  UNION ALL
  SELECT {sql.name_key_sql("departure_station")}, {sql.month_sql("period")}, NULL, NULL,
         CASE WHEN planned_trains IS NOT NULL AND cancelled_trains IS NOT NULL AND late_departures IS NOT NULL
              THEN late_departures END,
         CASE WHEN planned_trains IS NOT NULL AND cancelled_trains IS NOT NULL AND late_departures IS NOT NULL
              THEN planned_trains - cancelled_trains END, 2
  FROM latest
),
agg AS (
  SELECT name_key, month, sum(late_in) AS late_in, sum(run_in) AS run_in, sum(late_out) AS late_out,
         sum(run_out) AS run_out, bool_or(side = 1) AS has_in, bool_or(side = 2) AS has_out
  FROM sides WHERE month IS NOT NULL GROUP BY ALL
)
SELECT name_key, month, CAST(late_in AS BIGINT) AS late_arrivals_in,
       CASE WHEN run_in > 0 THEN late_in / run_in END AS arrival_late_rate,
       CAST(late_out AS BIGINT) AS late_departures_out,
       CASE WHEN run_out > 0 THEN late_out / run_out END AS departure_late_rate
FROM agg WHERE has_in AND has_out"""
