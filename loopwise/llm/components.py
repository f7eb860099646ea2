"""Connected components of an undirected graph, each labelled with its minimum node id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.plans.graph import apply_node_mapping, with_component
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import PersistFn
from loopwise.session import GROUP_ROWS


def connected_components(links: DataFrame, persist: PersistFn) -> Lookup:
    """Map each `node` of the undirected edges (`a`, `b`) to the minimum node id in its component, as `name`.

    Edges between duplicates mostly form stars, which collapse in one round of minimum-label propagation.
    The remaining graph is contracted in a single task if it fits in `GROUP_ROWS`, and with joins otherwise.
    """
    endpoint_col = F.explode(F.array("a", "b")).alias("node")
    candidate_labels = links.select(endpoint_col, F.least("a", "b").alias("name"))
    star_labels = Lookup(
        persist(candidate_labels.groupBy("node").agg(F.min("name").alias("name"))),
        ["node"],
    )
    contracted_edges = persist(
        apply_node_mapping(
            apply_node_mapping(links, "a", star_labels), "b", star_labels
        )
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    edge_count = contracted_edges.count()
    if not edge_count:
        return star_labels
    if edge_count <= GROUP_ROWS.of(links.sparkSession):
        component_labels = (
            contracted_edges.coalesce(1)
            .groupBy()
            .applyInArrow(_build_component_table, "node bigint, name bigint")
        )
    else:
        members = persist(
            with_component(contracted_edges)
            .select(endpoint_col, "component")
            .distinct()
        )
        min_nodes = members.groupBy("component").agg(F.min("node").alias("name"))
        component_labels = (
            Lookup(min_nodes, ["component"], at_most=edge_count)
            .onto(members)
            .select("node", "name")
        )
    star_to_component = Lookup(
        persist(component_labels), ["node"], at_most=2 * edge_count
    )
    node_labels = (
        apply_node_mapping(
            star_labels.table.toDF("member", "star"), "star", star_to_component
        )
        .select("member", "star")
        .toDF("node", "name")
    )
    return Lookup(node_labels, ["node"], at_most=star_labels.rows)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of a small in-memory edge list and the minimum node id in each node's component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = node_indices.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def _build_component_table(links: pa.Table) -> pa.Table:
    return pa.table(
        local_connected_components(links["a"].to_numpy(), links["b"].to_numpy()),
        names=["node", "name"],
    )
