"""Connected components and PageRank on undirected graphs, implemented as iterative joins.

Edges are rows with ``first`` and ``second`` columns. Each edge appears once, in either direction.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from tillstream.storage.workspace import Workspace
from tillstream.streaming.runner import SHUFFLE_PARTITIONS_KEY
from tillstream.streaming.sinks import Transform, cached

# PageRank iterations run as one Spark query before truncating lineage and checking convergence.
_ITERATIONS_PER_CHECK = 8
_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` that has an edge with its component's representative node, ``leader``.

    Uses randomized contraction: each node merges into the neighbour that ranks first in a
    pseudo-random order. This shrinks each component by a constant factor on average, so even a long
    chain needs only a logarithmic number of iterations, each over fewer edges than the last.
    """
    links = workspace.stage(_symmetrize_edges(edges))
    contractions = []
    while not (contractions and links.isEmpty()):
        # Reuse each seed for two iterations so a star graph collapses at once instead of halving.
        seed = len(contractions) // 2
        min_rank = least(F.min(_hash_rank("neighbour", seed)), _hash_rank("node", seed))
        leaders = workspace.stage(
            links.groupBy("node").agg(min_rank["id"].alias("leader"))
        )
        contractions.append(leaders)
        for _ in range(2):
            links = (
                links.join(leaders, "node")
                .select("neighbour", "leader")
                .toDF(*links.columns)
            )
        links = workspace.stage(links.filter("node != neighbour").distinct())

    components = contractions.pop()
    for contraction in reversed(contractions):
        resolved = contraction.join(components.toDF("leader", "last"), "leader", "left")
        components = resolved.select("node", coalesce("last", "leader").alias("leader"))
    return components


def page_rank(
    edges: DataFrame,
    weight_column: str,
    workspace: Workspace,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute each ``node``'s ``degree``, ``strength`` (total weight) and weighted PageRank ``score``.

    Iteration stops when no residual exceeds ``tolerance`` times the base score, which bounds every
    score's relative error by ``tolerance``.
    """
    links = _symmetrize_edges(workspace.stage(edges), weight_column)
    nodes = workspace.stage(
        links.groupBy("node").agg(
            count("*").alias("degree"), F.sum(weight_column).alias("strength")
        )
    )
    node_count, link_count, total_weight = nodes.agg(
        count("*"), F.sum("degree"), F.sum("strength")
    ).first()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))
    base_score = (1 - damping) / node_count

    # A fixed partition count keeps each iteration's scores co-partitioned with the cached links.
    # Adaptive execution would repartition them and re-plan all remaining iterations after each one.
    loop_workspace = workspace.tuned(
        {
            "spark.sql.adaptive.enabled": False,
            SHUFFLE_PARTITIONS_KEY: math.ceil(link_count / _EDGES_PER_TASK),
        }
    )
    # A zero-weight self-loop carries each node's own scores through an iteration. Joining them back
    # instead would double the size of the query plan with every iteration.
    normalized_weight = col(weight_column) / col("strength")
    normalized_links = links.join(nodes, "node").select(
        "node", "neighbour", normalized_weight
    )
    transitions = normalized_links.union(nodes.select("node", "node", lit(0.0))).toDF(
        "node", "to", "share"
    )
    initial_score = base_score + damping * col("strength") / total_weight
    scores = loop_workspace.stage(
        nodes.select(
            "node", initial_score.alias("score"), initial_score.alias("previous")
        )
    )

    # Plain power iteration is fastest on a well-mixed graph. Switch to momentum if it converges
    # more slowly than the rate that momentum guarantees on any undirected graph.
    optimal_momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1
    momentum, error = 0.0, math.inf
    with cached(loop_workspace.stage(transitions).repartition("node")) as transitions:
        while error > tolerance * base_score:
            step = _make_page_rank_step(base_score, damping, momentum)
            for _ in range(_ITERATIONS_PER_CHECK):
                scores = step(transitions.join(scores.hint("shuffle_hash"), "node"))
            scores = loop_workspace.stage(scores)
            previous_error, (error,) = error, scores.agg(F.max("error")).first()
            if (
                error
                > previous_error * math.sqrt(optimal_momentum) ** _ITERATIONS_PER_CHECK
            ):
                momentum = optimal_momentum
    converged_scores = workspace.stage(
        scores.select("node", col("previous").alias("score"))
    )
    return nodes.join(converged_scores, "node")


def _make_page_rank_step(
    base_score: float, damping: float, momentum: float
) -> Transform:
    """Build a transform that runs one PageRank iteration on links joined with their scores.

    It returns the next ``score``, the current score as ``previous``, and its residual as ``error``.
    """

    def self_loop_value(column: str) -> Column:
        return F.max(when(col("share") == 0, col(column)))

    next_score = base_score + damping * F.sum(col("share") * col("score"))
    target = col("to").alias("node")
    aggregates = [
        (next_score + momentum * (next_score - self_loop_value("previous"))).alias(
            "score"
        ),
        self_loop_value("score").alias("previous"),
        F.abs(next_score - self_loop_value("score")).alias("error"),
    ]
    return lambda links: links.groupBy(target).agg(*aggregates)


def _symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    endpoints = stack(lit(2), "first", "second", "second", "first")
    return edges.select(endpoints.alias("node", "neighbour"), *extra_columns)


def _hash_rank(node_column: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_column).alias("rank"), col(node_column).alias("id")
    )
