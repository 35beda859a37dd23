"""Graph algorithms over ``(source, target)`` edge tables, implemented with joins and aggregations.

Each iteration is checkpointed to shared storage, which truncates lineage and limits recomputation after an
executor failure to at most one iteration.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.plans.joins import skew_aware_join, prepare_repeated_join
from shelfsearch.plans.scratch import (
    materialize,
    materialize_with_metric,
    write_scratch_table,
)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``(node, rank)`` after a fixed number of PageRank iterations, starting from a uniform distribution.

    ``edges`` must be distinct and have a ``weight``. Dangling nodes distribute their rank across all nodes.
    Any rank not propagated along edges is therefore distributed uniformly and, since ranks sum to 1, can be
    derived from the propagated total. As a result, only nodes with incoming edges need a row during iteration,
    and they are keyed by numeric id instead of name.
    """
    n_nodes = max(1, nodes.count())
    edges = materialize(edges)
    linked_nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    node_ids = materialize(
        linked_nodes.withColumn("number", F.monotonically_increasing_id())
    )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    out_edges = skew_aware_join(
        edges,
        out_weights.join(node_ids.toDF("source", "number"), "source"),
        "source",
        "target",
    )
    transitions = skew_aware_join(
        out_edges, node_ids.toDF("target", "receiver"), "target", "source", how="left"
    ).select(
        "number",
        "receiver",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    join_transitions = prepare_repeated_join(
        transitions, "number", spread_by="receiver", times=iterations
    )
    contributions = node_ids.select("number", F.lit(0.0).alias("received")).limit(0)
    rank = F.lit(1 / n_nodes)
    for _ in range(iterations):
        grouped_by_target = join_transitions(contributions).groupBy(
            F.col("receiver").alias("number")
        )
        contributions, total = materialize_with_metric(
            grouped_by_target.agg(F.sum(rank * F.col("share")).alias("received")),
            F.sum("received"),
        )
        rank = F.coalesce("received", F.lit(0.0)) + (1 - total) / n_nodes
    return nodes.join(node_ids.join(contributions, "number"), "node", "left").select(
        "node", rank.alias("rank")
    )


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Return ``(node, component)`` for every node in ``edges``, labeling each component with one of its nodes.

    Each iteration assigns random priorities to the nodes, merges each node into the lowest-priority node it is
    known to be connected to, and continues with the edges between merged nodes. This shrinks the graph by a
    constant factor on average (randomised contraction; Bögeholz, Brand and Todor, 2020), so even a path graph needs
    only O(log n) iterations. Each task holds at most about ``chunk_edges`` edges, regardless of node degree.
    """
    merge_history = []
    edges = materialize(edges.select("source", "target"))
    while not merge_history or not edges.isEmpty():
        merges = materialize(
            _find_local_roots(edges, len(merge_history), chunk_edges)
            .groupBy("node")
            .agg(F.min(F.struct("lot", "lowest"))["lowest"].alias("component"))
        )
        merge_history.append(merges)
        # Reset Spark's size estimate, which these joins cube on each iteration and would soon have millions of digits.
        edges = write_scratch_table(_contract_edges(edges, merges))

    labels = merge_history.pop()
    for merges in reversed(merge_history):
        labels = _relabel(
            merges.toDF("member", "merged_into"),
            "merged_into",
            labels,
            spread_by="member",
        )
        labels = labels.toDF("node", "component")
    return labels


def merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges`` (a 2 x N array of node indices) into ``roots`` and return each node's lowest connected index."""
    roots = roots.copy()
    while np.ptp(endpoint_roots := roots[edges], axis=0).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the distinct edges between merged nodes, excluding self-loops."""
    edges = edges.withColumn("tag", F.xxhash64("source", "target"))
    for endpoint in ("source", "target"):
        edges = _relabel(edges, endpoint, merges, spread_by="tag")
    return (
        edges.where(F.col("source") != F.col("target"))
        .select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _relabel(
    df: DataFrame, node_col: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its ``component`` from ``labels``, leaving unmatched nodes unchanged."""
    joined = skew_aware_join(
        df.withColumn("node", F.col(node_col)), labels, "node", spread_by, how="left"
    )
    return joined.withColumn(node_col, F.coalesce("component", "node")).select(
        *df.columns
    )


def _find_local_roots(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Return ``(node, lowest, lot)`` with each node's lowest-priority connected node and that priority, per chunk."""

    def label_chunk(chunk: list[pd.DataFrame]) -> pd.DataFrame:
        edges_pdf = pd.concat(chunk)
        endpoints = pd.concat(
            edges_pdf[[endpoint, f"{endpoint}_lot"]].set_axis(["node", "lot"], axis=1)
            for endpoint in ("source", "target")
        )
        nodes = endpoints.drop_duplicates("node").sort_values(["lot", "node"])
        indexed_edges = (
            pd.Index(nodes["node"]).get_indexer(endpoints["node"]).reshape(2, -1)
        )
        roots = merge_components(np.arange(len(nodes)), indexed_edges)
        return (
            nodes.iloc[roots]
            .rename(columns={"node": "lowest"})
            .assign(node=nodes["node"].to_numpy())
        )

    def label_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_edges:
                yield label_chunk(chunk)
                chunk = []
        if chunk:
            yield label_chunk(chunk)

    edges_with_priorities = edges.withColumns(
        {
            f"{endpoint}_lot": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in edges.columns
        }
    )
    node_type = dict(edges.dtypes)["source"]
    return edges_with_priorities.mapInPandas(
        label_chunks, f"node {node_type}, lowest {node_type}, lot long"
    )
