"""Iterative graph algorithms built from joins and aggregations, with state checkpointed between iterations."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr

from tankledger.operators.joins import broadcast_if_small, prepare_lookup, skew_join
from tankledger.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    new_scratch_path,
    materialize_to_parquet,
)

# Target partition size, so that task and file counts shrink with the graph at each step.
EDGES_PER_TASK = 100_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`, treating (`src`, `dst`) edges as undirected.

    Each step merges every node into the lowest-hashed of itself and its neighbours, using a new hash per step. That
    removes a constant fraction of the nodes, so even a long path takes a logarithmic number of steps (randomised
    contraction; Bögeholz, Brand and Todor, 2020). Labels are arbitrary ids from within the component.
    """
    contractions = []
    for step in itertools.count():
        symmetric_edges = edges.filter("src != dst").selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        )
        edges, edge_count = checkpoint_with_metrics(
            symmetric_edges.distinct(), "count(*)"
        )
        if not edge_count:
            break
        edges = edges.coalesce(1 + edge_count // EDGES_PER_TASK)
        representative = f"if(min(xxhash64(dst, {step})) < xxhash64(src, {step}), min_by(dst, xxhash64(dst, {step})), src)"
        merges = edges.groupBy("src").agg(expr(f"{representative} AS merged"))
        merges = materialize_to_parquet(
            merges.coalesce(1 + edge_count // EDGES_PER_TASK)
        )
        contractions.append((merges, edge_count))
        for endpoint, other_endpoint in [("src", "dst"), ("dst", "src")]:
            edges = skew_join(
                edges,
                merges.toDF(endpoint, "merged"),
                [endpoint],
                [other_endpoint],
                side_rows=edge_count,
            )
            edges = edges.selectExpr(f"merged AS {endpoint}", other_endpoint)
    # Propagate labels in reverse, so each step looks up only its own nodes and the component is never a join key.
    labels = nodes.selectExpr("node", "node AS component").limit(0)
    label_count = 0
    for merges, edge_count in reversed(contractions):
        joined = skew_join(
            merges,
            labels.toDF("merged", "component"),
            ["merged"],
            ["src"],
            "left",
            label_count,
        )
        labels = joined.selectExpr(
            "src AS node", "coalesce(component, merged) AS component"
        )
        label_count = edge_count
    labelled = nodes.join(broadcast_if_small(labels, label_count), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def compute_hop_distances(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute the `distance` from the seeds to each reachable `node`. Nodes sharing a `via` are one hop apart.

    Runs a breadth-first search over the bipartite links, so neighbouring pairs are never enumerated. Each level is
    written once, as a partition of the result, and read back as the next frontier. Visited links are pruned
    whenever they exceed half of the remaining links.
    """
    spark = links.sparkSession
    output_dir = new_scratch_path(links.sparkSession)
    links, link_count = checkpoint_with_metrics(links.select("node", "via"), "count(*)")
    reader = spark.read.schema(links.schema)
    level = seeds.select("node").join(links, "node", "left")
    frontier = links.limit(0)
    visited_count = 0
    for distance in itertools.count():
        previous_frontier = frontier
        partition_path = f"{output_dir}/distance={distance}"
        level.hint("rebalance").write.parquet(partition_path)
        frontier = reader.parquet(partition_path)
        if not (frontier_size := frontier.count()):
            return reader.parquet(output_dir).select("node", "distance").distinct()
        visited_count += frontier_size
        if 2 * visited_count > link_count:
            links, link_count = checkpoint_with_metrics(
                links.join(reader.parquet(output_dir), "node", "left_anti"), "count(*)"
            )
            visited_count = 0
        neighbours = links.join(
            broadcast_if_small(frontier.select("via"), frontier_size),
            "via",
            "left_semi",
        ).select("node")
        # Neighbours can only be in the previous, current or next level, so older levels need no check.
        unvisited = neighbours.join(
            frontier.union(previous_frontier), "node", "left_anti"
        )
        level = links.join(unvisited.distinct(), "node", "left_semi")


def build_shared_neighbor_edges(links: DataFrame) -> DataFrame:
    """Build (`src`, `dst`) edges connecting exactly the nodes transitively linked by at least two shared `via` values.

    Two nodes and two shared values form a 4-cycle. Each cycle is found from its highest-degree vertex, by following
    two-hop paths through lower-priority vertices (vertex priority; Wang et al., 2019). This avoids enumerating
    all pairs of a hub's neighbours.
    """
    for side in ["node", "via"]:
        links = links.join(
            prepare_lookup(links.groupBy(side).agg(count("*").alias(f"{side}_degree"))),
            side,
        )
    prioritized_links = links.selectExpr(
        "struct(node_degree AS degree, true AS is_node, node AS id) AS node",
        "struct(via_degree AS degree, false AS is_node, via AS id) AS via",
    )
    symmetric_edges = prioritized_links.selectExpr(
        "stack(2, node, via, via, node) AS (middle, opposite)"
    )
    cycles = (
        symmetric_edges.filter("opposite > middle")
        .withColumnRenamed("opposite", "top")
        .join(symmetric_edges, "middle")
        .filter("opposite < top")
        .groupBy("top", "opposite")
        .agg(
            expr("count(*) AS walks"),
            expr("collect_list(if(middle.is_node, middle.id, NULL)) AS shared_nodes"),
        )
        .filter("walks > 1")
    )
    node_groups = cycles.selectExpr(
        "if(top.is_node, array(top.id, opposite.id), shared_nodes) AS nodes"
    )
    return node_groups.selectExpr("nodes[0] AS src", "explode(nodes) AS dst")


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each `node`'s PageRank `score` with a fixed number of iterations over (`src`, `dst`, `share`) edges.

    A node's outgoing `share` weights must sum to 1. Dangling nodes distribute their score evenly over all nodes,
    so scores sum to 1.
    """
    node_count = nodes.count()
    # Add zero-weight self-loops so that nodes without incoming edges stay in the result.
    edges = checkpoint(
        edges.select("src", "dst", "share").union(
            nodes.selectExpr("node", "node", "0D")
        )
    )
    scores = nodes.selectExpr("node", f"1D / {max(node_count, 1)} AS score")
    for _ in range(iterations if node_count else 0):
        scored_edges = edges.join(
            broadcast_if_small(scores.withColumnRenamed("node", "src"), node_count),
            "src",
        )
        contributions = scored_edges.groupBy("dst").agg(
            expr(f"{damping}D * sum(score * share) AS score")
        )
        contributions, total_score = checkpoint_with_metrics(
            contributions, "sum(score)"
        )
        scores = contributions.selectExpr(
            "dst AS node", f"score + {(1 - total_score) / node_count}D AS score"
        )
    return scores
