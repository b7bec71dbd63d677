"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import left_enrich
from starmart.operators.skew import salted_lookup
from starmart.runtime.workspace import RollingStagingTable, stage_as_table


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add `least`: the smallest lower neighbour of each edge's `endpoint`, or null if none."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return left_enrich(edges, min_neighbours, endpoint)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_min_neighbour(edges, "low")
    return edges_with_min.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(edges, "high").select(new_high, "least").toDF("high", "low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    not_converged = (F.count("*") > 1) & (F.max("is_high") == 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `component`, the lowest node connected to it.

    The root nodes themselves are omitted. Iterates until every component is a star. Each iteration
    replaces the previous checkpoint in shared storage, so executor loss costs at most one of them.
    """
    endpoints = edges.columns
    staging = RollingStagingTable()
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = staging.stage(
        edges.filter(F.col("high") != F.col("low")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = staging.stage(_small_star(_large_star(edges)).distinct(), "edges")
    return edges.toDF("node", "component")


def components_by_shared_value(
    node_values: DataFrame, node: str, value: str
) -> DataFrame:
    """Map each node that shares a value to `component`, the lowest node transitively linked to it.

    The lowest node with a value acts as that value's hub, which avoids pairwise edges. Each node is
    assigned to its lowest hub, and only nodes with several hubs produce edges, between those hubs.
    A value shared by millions of nodes is therefore a single node in `connected_components`.
    """
    node_values = stage_as_table(node_values.dropna().distinct(), "holdings")
    value_hubs = (
        node_values.groupBy(value)
        .agg(F.min(node).alias("hub"), F.max(node).alias("_highest"))
        .filter(F.col("hub") < F.col("_highest"))
    )
    joined = salted_lookup(node_values, value_hubs, value, "inner").select(node, "hub")
    node_hubs = stage_as_table(joined.distinct(), "hubs")

    min_hubs = node_hubs.groupBy(node).agg(
        F.min("hub").alias("anchor"), F.count("*").alias("_hubs")
    )
    hub_edges = salted_lookup(
        node_hubs, min_hubs.filter(F.col("_hubs") > 1), node, "inner"
    )
    hub_components = connected_components(hub_edges.select("hub", "anchor")).toDF(
        "anchor", "component"
    )
    component = F.coalesce("component", "anchor").alias("component")
    return salted_lookup(min_hubs, hub_components, "anchor").select(node, component)
