"""Skew-resistant connected components using partition-local edge contraction."""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, min_by

from tillstream.llm.vectors import mix64
from tillstream.operators.skew import salted_join
from tillstream.storage.workspace import Workspace


def connected_components(
    edges: DataFrame, workspace: Workspace, task_edges: int = 500_000
) -> DataFrame:
    """Label each ``node`` in the (``node``, ``other``) edge list with its component's ``leader``.

    Each task contracts its partition into star graphs, ``task_edges`` edges at a time. A node in
    several stars links their centres, and these links form the next iteration's smaller graph.
    Edges are never grouped by node, so high-degree nodes do not cause skew.
    """
    labels_by_level = []
    for level in itertools.count():
        # Choose centres in pseudo-random order so that long paths shrink by a constant factor.
        contract_to_stars = partial(
            _contract_partition, seed=level // 2, task_edges=task_edges
        )
        # Sort for determinism: a retried task must produce the same stars as its first attempt.
        sorted_edges = edges.sortWithinPartitions("other", "node")
        stars = sorted_edges.mapInArrow(
            contract_to_stars, "node long, centre long, rank long"
        )
        nodes = workspace.stage(
            stars.groupBy("node").agg(
                min_by("centre", "rank").alias("leader"),
                collect_set("centre").alias("centres"),
            )
        )
        labels_by_level.append(nodes.select("node", "leader"))
        contracted_edges = nodes.select(
            explode("centres").alias("node"), col("leader").alias("other")
        )
        contracted_edges = contracted_edges.filter("node != other")
        if not (edge_count := contracted_edges.count()):
            break
        edges = contracted_edges.repartition(math.ceil(edge_count / task_edges))

    labels = labels_by_level.pop()
    for level_labels in reversed(labels_by_level):
        labels = workspace.stage(merge_components(level_labels, labels))
    return labels


def merge_components(labels: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    """Remap each ``node``'s ``leader`` via ``leader_mapping``, leaving unmapped leaders as is."""
    joined = salted_join(
        labels, leader_mapping.toDF("leader", "new_leader"), "leader", "node", "left"
    )
    return joined.withColumn("leader", coalesce("new_leader", "leader")).select(
        labels.columns
    )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], seed: int, task_edges: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, edge_count = [], 0
    for batch in batches:
        edge_buffer.append(
            np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        )
        edge_count += len(batch)
        if edge_count >= task_edges:
            yield _contract_edges(np.hstack(edge_buffer), seed)
            edge_buffer, edge_count = [], 0
    if edge_count:
        yield _contract_edges(np.hstack(edge_buffer), seed)


def _contract_edges(endpoints: np.ndarray, seed: int) -> pa.RecordBatch:
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    ranks, first_index, edge_index = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_index]
    edge_index = edge_index.reshape(2, -1)
    parent = np.arange(len(ranks))
    while edge_index.size:
        np.minimum.at(parent, edge_index.max(axis=0), edge_index.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edge_index = parent[edge_index]
        edge_index = edge_index[:, edge_index[0] != edge_index[1]]
    return pa.record_batch(
        {"node": nodes, "centre": nodes[parent], "rank": ranks[parent]}
    )
