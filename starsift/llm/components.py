"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starsift.storage import scratch_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges ``(a, b)`` with its component representative as ``label``.

    In each iteration, every node selects the node with the smallest hash among itself and its
    neighbours as its leader, and nodes with the same leader are contracted into one. The graph
    shrinks by a constant factor per iteration regardless of topology. Leaders are selected by
    partial aggregation and all joins are between materialised tables, so Spark can handle skew
    from high-degree nodes.
    """
    edges = _distinct_edges(input_edges)
    leader_tables = []
    while not edges.isEmpty():
        leaders = scratch_table(
            _select_leaders(edges, seed=len(leader_tables)), "leaders"
        )
        leader_tables.append(leaders)
        for endpoint in ("a", "b"):
            labelled = edges.join(leaders.toDF(endpoint, "label"), endpoint)
            edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
        edges = _distinct_edges(edges)

    labels = leader_tables.pop() if leader_tables else edges.toDF("node", "label")
    for leaders in reversed(leader_tables):
        joined = leaders.join(labels.toDF("label", "last"), "label", "left")
        labels = joined.select("node", coalesce("last", "label").alias("label"))
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and write the result to a scratch table.

    A checkpoint would propagate the join size estimate, which blows up across iterations.
    """
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return scratch_table(ordered.filter("a != b").distinct(), "edges")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(name: str) -> Column:
        return struct(xxhash64(name, lit(seed)).alias("lot"), col(name).alias("node"))

    min_endpoint = least(hash_node("a"), hash_node("b")).alias("winner")
    candidates = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return candidates.groupBy("node").agg(F.min("winner")["node"].alias("label"))
