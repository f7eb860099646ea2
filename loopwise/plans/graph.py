"""Iterative graph algorithms built on joins and aggregations. Each iteration is materialised to truncate lineage."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.plans.skew import Lookup, salted_join, plan_join_salting
from loopwise.plans.workspace import PersistFn, saved, scratch

_HOPS_PER_ITERATION = 6


def with_component(edges: DataFrame) -> DataFrame:
    """Label each undirected edge between nodes `a` and `b` with its connected `component`.

    Each iteration relabels every node with the minimum-rank node among itself and its neighbours,
    using a newly seeded hash order. This contracts any graph, including long chains, by a constant
    factor, so the number of iterations is logarithmic (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges = saved(edges)
    remaining_edges = edges.filter(F.col("a") != F.col("b")).select("a", "b")
    mappings: list[Lookup] = []
    with scratch(edges.sparkSession) as persist:
        while edge_count := remaining_edges.count():
            min_rank = F.least(
                _node_rank("a", len(mappings)), _node_rank("b", len(mappings))
            )
            candidates = remaining_edges.select(
                F.explode(F.array("a", "b")).alias("node"), min_rank.alias("choice")
            )
            labels = saved(
                candidates.groupBy("node").agg(F.min("choice")["node"].alias("name"))
            )
            mapping = Lookup(labels, ["node"], at_most=2 * edge_count)
            mappings.append(mapping)
            remaining_edges = persist(
                apply_node_mapping(
                    apply_node_mapping(remaining_edges, "a", mapping), "b", mapping
                )
                .filter(F.col("a") != F.col("b"))
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                .distinct()
            )
    labelled = edges.withColumn("component", F.col("a"))
    if not mappings:
        return labelled
    # Compose from the last, smallest mapping so that the full edge set is joined only once.
    return apply_node_mapping(
        labelled, "component", reduce(_compose_mappings, reversed(mappings))
    )


def _node_rank(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("rank"), F.col(node_col).alias("node")
    )


def apply_node_mapping(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Map the values of `column` from `node` to `name`, leaving unmatched values unchanged."""
    joined = mapping.onto(df.withColumnRenamed(column, "node"), "left")
    return joined.withColumn(column, F.coalesce("name", "node")).drop("node", "name")


def _compose_mappings(later: Lookup, earlier: Lookup) -> Lookup:
    """Return the mapping that applies `earlier`, then `later`."""
    composed = apply_node_mapping(earlier.table.toDF("old", "new"), "new", later)
    return Lookup(
        composed.select("old", "new").toDF("node", "name"),
        ["node"],
        at_most=earlier.rows,
    )


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest target for every node that can reach one along the directed edges from `a` to `b`.

    `targets` pairs a `node` with a `target` located there. The result has `node`, `hops` and `target`;
    ties go to the smallest target. A node with out-degree 1 inherits the target at the end of its
    chain, so the search runs only between branching nodes, backwards from all targets at once.
    """
    with scratch(edges.sparkSession) as persist:
        nearest = persist(
            targets.groupBy("node").agg(
                F.lit(0).alias("hops"), F.min("target").alias("target")
            )
        )
        paths = (
            edges.filter(F.col("a") != F.col("b"))
            .selectExpr("a AS node", "b AS end")
            .distinct()
        )
        paths = persist(
            Lookup(nearest, ["node"])
            .onto(paths, "left_anti")
            .withColumn("length", F.lit(1))
        )
        out_degrees = paths.groupBy("node", "length").agg(
            F.min("end").alias("end"), F.count("*").alias("ways")
        )
        chains = _resolve_path_ends(
            out_degrees.filter(F.col("ways") == 1).drop("ways"), persist
        )
        branch_paths = _extend_paths(chains.onto(paths, "left_anti"), chains)

        nearest = Lookup(
            persist(
                _propagate_targets(nearest, branch_paths, persist)
            ).withColumnRenamed("node", "end"),
            ["end"],
        )
        chain_targets = nearest.onto(chains.table).select(
            "node", F.col("hops") + F.col("length"), "target"
        )
        return saved(
            nearest.table.withColumnRenamed("end", "node").union(chain_targets)
        )


def _extend_paths(paths: DataFrame, chains: Lookup) -> DataFrame:
    """Extend each path with the chain that starts at its `end`. It stays `open` if that chain may extend further."""
    extensions = chains.table.select(
        F.col("node").alias("end"), F.struct("end", "length", "open").alias("onward")
    )
    return (
        Lookup(extensions, ["end"], at_most=chains.rows)
        .onto(paths, "left")
        .select(
            "node",
            F.coalesce("onward.end", "end").alias("end"),
            (F.col("length") + F.zeroifnull("onward.length")).alias("length"),
            F.coalesce("onward.open", F.lit(False)).alias("open"),
        )
    )


def _resolve_path_ends(paths: DataFrame, persist: PersistFn) -> Lookup:
    """Find the end of each chain by pointer doubling. Paths still open at convergence lead into cycles."""
    chains = Lookup(persist(paths.withColumn("open", F.lit(True))), ["node"])
    open_count, previous_count = chains.rows, None
    while open_count not in (0, previous_count):
        chains = Lookup(
            persist(_extend_paths(chains.table, chains)), ["node"], at_most=chains.rows
        )
        open_count, previous_count = chains.table.filter("open").count(), open_count
    return chains


def _propagate_targets(
    frontier: DataFrame, paths: DataFrame, persist: PersistFn
) -> DataFrame:
    """Propagate nearest targets backwards along paths until convergence. Each iteration persists only improved rows."""
    # Zero-length self-loops preserve intermediate results while the search advances several hops.
    reverse_and_self_edges = F.array(
        F.struct(F.col("end").alias("node"), F.col("node").alias("next"), "length"),
        F.struct("node", F.col("node").alias("next"), F.lit(0).alias("length")),
    )
    edges = persist(
        paths.select(F.inline(reverse_and_self_edges))
        .groupBy("node", "next")
        .agg(F.min("length").alias("length"))
    )
    salting_plan = plan_join_salting(edges, ["node"])
    candidate = F.struct("hops", "target")

    def select_nearest(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy("node")
            .agg(F.min(candidate).alias("best"))
            .select("node", "best.*")
        )

    visited = frontier
    while not frontier.isEmpty():
        for _ in range(_HOPS_PER_ITERATION):
            expanded = salted_join(edges, frontier, ["node"], salting_plan)
            frontier = select_nearest(
                expanded.selectExpr("next AS node", "hops + length AS hops", "target")
            )
        known_targets = visited.select(
            F.col("node").alias("known"), candidate.alias("answer")
        )
        not_improved = (F.col("node") == F.col("known")) & (
            candidate >= F.col("answer")
        )
        frontier = persist(frontier.join(known_targets, not_improved, "left_anti"))
        visited = visited.union(frontier)
    return select_nearest(visited)
