"""Distributed connected components for graphs too large for the driver or a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from cohortmap.operators.joins import lookup_join
from cohortmap.sources.workspace import materialize

EDGE_SCHEMA = "node long, parent long"

_EDGE_BATCH_SIZE = 1_000_000


def spanning_forest(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce edges to a forest with the same components, linking each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    has_parent = nodes[root] != nodes
    return {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into spanning forests, buffering a bounded number of edges at a time."""

    def build_forest(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(edge_batches)
        return pa.record_batch(
            spanning_forest(edges["node"].to_numpy(), edges["parent"].to_numpy())
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield build_forest(buffer)
            buffer = []
    if buffer:
        yield build_forest(buffer)


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Given (`node`, `parent`) edges, return each non-root `node` with its component's minimum node as `root`.

    Each iteration repartitions the edges by node, contracts each partition independently, and then points each edge
    at its grandparent (pointer jumping), which halves the remaining depth. Every iteration is materialized, so losing
    an executor costs at most one iteration.
    """
    while True:
        forest_df = materialize(
            edges_df.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        roles_df = forest_df.selectExpr(
            "stack(2, node, 1, 0, parent, 0, 1) AS (node, has_parent, has_child)"
        )
        if (
            roles_df.groupBy("node")
            .agg(expr("sum(has_parent) + max(has_child) AS roles"))
            .filter("roles > 1")
            .isEmpty()
        ):
            return forest_df.withColumnRenamed("parent", "root")
        grandparents_df = (
            forest_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges_df = lookup_join(forest_df, grandparents_df, "parent", "left").selectExpr(
            "node", "nvl(grandparent, parent) AS parent"
        )


def with_components(
    nodes_df: DataFrame, edges_df: DataFrame, id_column: str
) -> DataFrame:
    """Add the component `root` of each row's `node`, and the component's minimum `id_column` as `component_id`."""
    with_roots_df = lookup_join(
        nodes_df, find_component_roots(edges_df), "node", "left"
    )
    with_roots_df = materialize(
        with_roots_df.withColumn("root", coalesce("root", "node"))
    )
    return lookup_join(
        with_roots_df,
        with_roots_df.groupBy("root").agg(F.min(id_column).alias("component_id")),
        "root",
    )
