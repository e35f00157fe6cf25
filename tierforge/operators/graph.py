"""Connected components of undirected graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tierforge.operators.joins import join_dimension
from tierforge.operators.summaries import summarize
from tierforge.session import materialize


def build_star_edges(df: DataFrame, node_column: str, group_column: str) -> DataFrame:
    """Build edges connecting all nodes with the same non-null ``group_column`` value.

    Each node connects to its group's minimum node, so n nodes need only n - 1 edges, not O(n^2).
    """
    hubs = summarize(df, [group_column], {"_hub": F.min(node_column)})
    edges = join_dimension(df.select(node_column, group_column), hubs, [group_column])
    return edges.where(col(node_column) != col("_hub")).select(node_column, "_hub")


def connected_components(
    nodes: DataFrame, edges: DataFrame, key: str, size: str
) -> DataFrame:
    """Return each node with its component's minimum node as ``key`` and node count as ``size``.

    ``nodes`` has one column of distinct IDs, and ``edges`` has two columns of those IDs. An
    isolated node forms a component of size one.
    """
    (node_column,) = nodes.columns
    members = nodes.select(
        col(node_column).alias("node"), col(node_column).alias("label")
    )
    if (labels := component_labels(edges)) is not None:
        members = _relabel(members, "label", labels)
    components = summarize(members, ["label"], {key: F.min("node"), size: count("*")})
    return join_dimension(members, components, ["label"]).select(
        col("node").alias(node_column), key, size
    )


def component_labels(edges: DataFrame) -> DataFrame | None:
    """Assign each connected ``node`` a ``label`` that uniquely identifies its component.

    Returns None if no edge connects two distinct nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the minimum of itself and its
    neighbours under a new hash order. The graph shrinks by a constant factor per iteration
    regardless of its shape, so even a long chain needs only O(log n) ever smaller iterations.
    """
    merge_history = []
    remaining = _materialize_edges(edges.toDF("a", "b"))
    while not remaining.isEmpty():
        merges = materialize(
            _find_merge_targets(remaining, seed=len(merge_history)), "merges"
        )
        remaining = _materialize_edges(
            _relabel(_relabel(remaining, "a", merges), "b", merges)
        )
        merge_history.append(merges)
    labels = None
    for merges in reversed(merge_history):
        labels = merges if labels is None else _relabel(merges, "label", labels)
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.where(col("a") != col("b"))
    ordered = non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct(), "links")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("least"),
    )
    return summarize(endpoints, ["node"], {"label": F.min("least")["node"]})


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` by its label, if it has one."""
    mapping = labels.select(col("node").alias(column), col("label").alias("_label"))
    joined = join_dimension(df, mapping, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
