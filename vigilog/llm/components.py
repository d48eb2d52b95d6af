"""Connected components by iteratively contracting the local components of each edge partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from vigilog.llm.tasks import Batches, map_batches
from vigilog.operators.joins import lookup_join
from vigilog.sources.scratch import Stored, store

EDGES_PER_TASK = 500_000


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node in their component, given the edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _local_components(batches: Batches) -> Iterator[dict]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        endpoints, priorities = (
            np.concatenate([edges[a], edges[b]])
            for a, b in (("a", "b"), ("a_lot", "b_lot"))
        )
        priorities, first_indices, local_ids = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = min_component_labels(len(priorities), *np.split(local_ids, 2))
        yield {"node": nodes, "leader": nodes[roots], "lot": priorities[roots]}


def _replace_with_root(pairs: DataFrame, roots: Stored) -> DataFrame:
    """Replace each node in the second of two columns with its root (`leader`), if it has one."""
    joined = lookup_join(pairs.toDF("other", "node"), roots, ["node"], "left")
    return joined.select("other", coalesce("leader", "node")).toDF(*pairs.columns)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> Stored:
    """Return (node, leader) for the linked nodes of `edges` (a, b), which hold long ids. Connected nodes share a leader.

    Each iteration merges a node into the node with the lowest random priority (`lot`) that it can reach within any
    partition. Priorities are rehashed every iteration, so the graph shrinks by a constant factor even along chains,
    and the number of iterations is logarithmic.
    """
    graph = store(edges.filter("a != b"))
    root_mappings = []
    while graph.row_count:
        # Hashing a single long is a bijection, so priorities never collide.
        priority_cols = {
            f"{endpoint}_lot": xxhash64(lit(len(root_mappings)), endpoint)
            for endpoint in ("a", "b")
        }
        partitioned = graph.rows.withColumns(priority_cols).repartition(
            -(-graph.row_count // edges_per_task)
        )
        local_roots = map_batches(
            partitioned, _local_components, "node long, leader long, lot long"
        )
        root_mappings.append(
            store(
                local_roots.groupBy("node").agg(min_by("leader", "lot").alias("leader"))
            )
        )
        relabeled = _replace_with_root(
            _replace_with_root(graph.rows, root_mappings[-1]).select("b", "a"),
            root_mappings[-1],
        ).filter("a != b")
        contracted = store(
            relabeled.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        graph.folder.remove()
        graph = contracted

    roots = (
        root_mappings.pop()
        if root_mappings
        else store(graph.rows.toDF("node", "leader"))
    )
    for mapping in reversed(root_mappings):
        roots = store(_replace_with_root(mapping.rows, roots))
    return roots
