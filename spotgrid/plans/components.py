"""Compute connected components for one graph or for many graphs at once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when
from pyspark.sql.types import StructType

from spotgrid.plans.lookup import Lookup
from spotgrid.plans.work_tables import work_tables
from spotgrid.settings import ROWS_PER_GROUP
from spotgrid.workspace import materialize


def connected_components(edges: DataFrame, graph_key: str, max_edges: int) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component`` (the minimum node ID) and the component's ``size``.

    Each edge connects the string nodes ``low`` and ``high``, with ``low < high``, in the graph identified
    by the ``graph_key`` column. No graph may have more than ``max_edges`` edges. If that bound is within
    the per-group limit, each graph is solved in one task after a single shuffle. Otherwise all graphs
    are contracted together using iterative joins.
    """
    if max_edges > ROWS_PER_GROUP.get(edges.sparkSession):
        return connected_components_by_joins(edges, graph_key)

    def label_graph(key: tuple[pa.Scalar], graph_edges: pa.Table) -> pa.Table:
        labels = _label_nodes(graph_edges["low"], graph_edges["high"])
        return labels.add_column(0, graph_key, pa.repeat(key[0], len(labels)))

    schema = (
        StructType([edges.schema[graph_key]])
        .add("node", "string")
        .add("component", "string")
    )
    return (
        edges.select(graph_key, "low", "high")
        .groupBy(graph_key)
        .applyInArrow(label_graph, schema.add("size", "long"))
    )


def _label_nodes(low: pa.ChunkedArray, high: pa.ChunkedArray) -> pa.Table:
    """Label nodes by union-find, linking each root to its minimum adjacent root and compressing paths until convergence."""
    nodes = pc.unique(pa.chunked_array(low.chunks + high.chunks)).sort()
    endpoints = np.array(
        [pc.index_in(column, nodes).to_numpy() for column in (low, high)]
    )
    root = np.arange(len(nodes))
    while ((endpoint_roots := root[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return pa.table(
        {"node": nodes, "component": nodes.take(root), "size": np.bincount(root)[root]}
    )


def connected_components_by_joins(edges: DataFrame, *graph_keys: str) -> DataFrame:
    """Compute ``connected_components`` for graphs of any size. Without ``graph_keys``, all edges form one graph."""
    non_root_nodes = label_non_root_nodes(edges, *graph_keys)
    component_sizes = Lookup.computed(
        non_root_nodes.groupBy(*graph_keys, "component").agg(
            (count("*") + 1).alias("size")
        )
    )
    root_nodes = component_sizes.table.withColumn("node", col("component"))
    return component_sizes.join(non_root_nodes, [*graph_keys, "component"]).unionByName(
        root_nodes
    )


def label_non_root_nodes(edges: DataFrame, *graph_keys: str) -> DataFrame:
    """Return each non-root ``node`` with its root, the minimum node ID in its component, as ``component``.

    Each iteration sets a node's parent to its minimum neighbour, redirects parent edges to the
    grandparent, and moves all other edges to the parents of their endpoints. The edge count never grows,
    and the number of iterations is polylogarithmic (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components", 2019).
    """
    join_keys = [*graph_keys, "node"]
    with work_tables(edges.select(*graph_keys, "low", "high")) as tables:
        edges, changed = tables.first, True
        while changed:
            min_neighbours = edges.groupBy(*graph_keys, col("high").alias("node")).agg(
                F.min("low").alias("component")
            )
            parents = tables.lookup(min_neighbours)
            edges_with_parent = parents.join(
                edges.select(*graph_keys, "low", col("high").alias("node")),
                join_keys,
                "left",
            )
            edges_with_parent = edges_with_parent.withColumnsRenamed(
                {"node": "high", "component": "parent"}
            ).withColumn("node", col("low"))
            new_src = coalesce("component", "low")
            new_dst = when(col("low") == col("parent"), col("high")).otherwise(
                col("parent")
            )
            next_edges = (
                parents.join(edges_with_parent, join_keys, "left")
                .filter(new_src != new_dst)
                .select(
                    *graph_keys,
                    least(new_src, new_dst).alias("low"),
                    greatest(new_src, new_dst).alias("high"),
                    ((new_src != col("low")) | (new_dst != col("high"))).alias("moved"),
                )
            )
            edges, changed = tables.store_measured(next_edges, bool_or("moved"))
        return materialize(parents.table)
