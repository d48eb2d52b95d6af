"""Exact similarity edges for dense groups of sets, such as thousands of near-duplicates, without enumerating pairs.

A dense group consists of sets whose prefix tokens are shared by many others. Each set is first compared with one centre
of its group. Matching sets form a star cluster, which is already connected and needs no internal comparisons; the rest
form an unmatched cluster. Prefix filtering then runs on whole clusters, and candidate cluster pairs are compared in
tiles of bounded size, which emit only enough edges to connect the matching sets.

The cost is linear for a group of near-duplicates. It is quadratic, though evenly distributed across tasks, only in the
number of sets that resemble a group without matching any of its centres.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from vigilog.llm.components import min_component_labels
from vigilog.llm.shingles import is_similar, deserialize_shingle_sets, verify_pairs
from vigilog.llm.tasks import map_groups
from vigilog.operators.frames import union_by_name
from vigilog.operators.joins import lookup_join, tiled_join
from vigilog.sources.scratch import materialize, store

# Target number of shingles per cell (one side of a tile). Each set counts as its size plus `PER_SET_OVERHEAD`.
CELL_SHINGLES = 2**18
PER_SET_OVERHEAD = 512

# Shingles per matrix product within a tile.
MATMUL_BLOCK_WIDTH = 2048

# After this many attempts, new centres are only tried while they match at least 10% of the remaining sets.
MIN_ATTEMPTS = 2


def _match_to_centres(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (a, b, linked), comparing each member `a` with the centre `b` of its longest posting list.

    The centre is the member of that list with the smallest fraction of rare prefix tokens.
    """
    centres = (
        members.select("node", "oddity", explode("tokens").alias("anchor"))
        .groupBy("anchor")
        .agg(F.min(struct("oddity", "node"))["node"].alias("b"))
        .join(members.select("anchor").distinct(), "anchor")
    )
    member_sets = (
        members.select("node", "anchor")
        .join(shingle_sets, "node")
        .toDF("a", "anchor", "a_shingles")
    )
    return verify_pairs(
        lookup_join(
            member_sets,
            centres.join(shingle_sets.toDF("b", "b_shingles"), "b"),
            ["anchor"],
        ),
        threshold,
    )


def _build_star_clusters(
    crowded: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (a, b, linked), pairing each set with its matching centre, or with the last one tried if none matched."""
    members, matched_dfs = crowded, []
    while True:
        comparisons = store(
            _match_to_centres(members, shingle_sets, threshold),
            linked=count_if("linked"),
        )
        unmatched = comparisons.rows.filter("NOT linked")
        matched_dfs.append(comparisons.rows.filter("linked"))
        max_unmatched_size = (
            unmatched.groupBy("b").count().agg(F.max("count")).first()[0] or 0
        )
        stalled = (
            len(matched_dfs) >= MIN_ATTEMPTS
            and comparisons.totals["linked"] * 10 < comparisons.row_count
        )
        if stalled or max_unmatched_size * PER_SET_OVERHEAD <= CELL_SHINGLES:
            return union_by_name([*matched_dfs, unmatched])
        members = crowded.join(unmatched.select(col("a").alias("node")), "node")


def _candidate_cluster_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the cluster pairs (one, other) that share enough prefix tokens between sets of compatible sizes."""
    postings = materialize(
        members.select("cluster", "size", "matches", explode("tokens").alias("token"))
        .groupBy("token", "cluster")
        .agg(
            struct(
                F.min("size").alias("low"),
                F.max("size").alias("high"),
                F.min("matches").alias("matches"),
            )
        )
        .toDF("token", "one", "mine")
    )
    size_filters = [
        col(f"{side}.high") * threshold.denominator
        >= col(f"{other_side}.low") * threshold.numerator
        for side, other_side in (("mine", "theirs"), ("theirs", "mine"))
    ]
    return (
        tiled_join(postings, postings.toDF("token", "other", "theirs"), ["token"])
        .filter((col("one") < col("other")) & size_filters[0] & size_filters[1])
        .groupBy("one", "other")
        .agg(
            (count("*") >= F.min(greatest("mine.matches", "theirs.matches"))).alias(
                "enough"
            )
        )
        .filter("enough")
        .drop("enough")
    )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets by multiplying incidence matrices."""
    common_shingles = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def build_incidence_matrix(
        shingle_sets: list[np.ndarray], shingles: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((len(shingle_sets), len(shingles)), np.float32)
        for row, shingle_set in zip(matrix, shingle_sets):
            in_range = shingle_set[
                shingle_set.searchsorted(shingles[0]) : shingle_set.searchsorted(
                    shingles[-1], "right"
                )
            ]
            columns = shingles.searchsorted(in_range)
            row[columns[shingles[columns] == in_range]] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_shingles), MATMUL_BLOCK_WIDTH):
        shingles = common_shingles[start : start + MATMUL_BLOCK_WIDTH]
        overlaps += (
            build_incidence_matrix(left, shingles)
            @ build_incidence_matrix(right, shingles).T
        ).astype(np.int64)
    return overlaps


def _compute_tile_edges(sides: pa.Table, threshold: Fraction) -> dict:
    """Link each matched set in a tile to the first set of its connected component. Either side may be empty."""
    if sides.num_rows < 2:
        return {"a": [], "b": []}
    left, right = (side.values for side in sides["sets"])
    shingle_sets = [
        deserialize_shingle_sets(side.field("shingles")) for side in (left, right)
    ]
    left_sizes, right_sizes = (
        np.array([len(shingle_set) for shingle_set in side]) for side in shingle_sets
    )
    rows, columns = np.nonzero(
        is_similar(
            _intersection_sizes(*shingle_sets),
            left_sizes[:, None],
            right_sizes,
            threshold,
        )
    )

    nodes = np.concatenate([side.field("node").to_numpy() for side in (left, right)])
    roots = min_component_labels(len(nodes), rows, columns + len(left))
    is_non_root = nodes != nodes[roots]
    return {"a": nodes[is_non_root], "b": nodes[roots][is_non_root]}


def dense_set_edges(
    crowded: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges (a, b) that connect two sets in `crowded` if and only if a chain of similar sets in it does.

    `shingle_sets` has columns (node, shingles). `crowded` has columns (node, size, tokens, matches, anchor, oddity):
    `tokens` are the shared prefix tokens, `matches` is how many of them a candidate must have, `anchor` is the most
    frequent one, and `oddity` is the fraction of prefix tokens that are rare.
    """
    assignments = _build_star_clusters(crowded, shingle_sets, threshold)
    assigned_sets = crowded.join(assignments.toDF("node", "centre", "linked"), "node")
    num_cells = ceil(F.sum(col("size") + PER_SET_OVERHEAD) / CELL_SHINGLES).alias(
        "cells"
    )
    clusters = store(assigned_sets.groupBy("centre", "linked").agg(num_cells))
    cluster_key = struct("centre", "linked", "cells")
    members = materialize(
        lookup_join(assigned_sets, clusters, ["centre", "linked"]).withColumn(
            "cluster", cluster_key
        )
    )

    unmatched_self_pairs = clusters.rows.filter("NOT linked").select(
        cluster_key.alias("one"), cluster_key.alias("other")
    )
    first_tile_column = when(col("one") == col("other"), col("down")).otherwise(0)
    tiles = (
        _candidate_cluster_pairs(members, threshold)
        .union(unmatched_self_pairs)
        .withColumn("down", explode(sequence(lit(0), col("one.cells") - 1)))
        .repartition("one", "other", "down")
        .withColumn(
            "across", explode(sequence(first_tile_column, col("other.cells") - 1))
        )
    )
    sides = stack(lit(2), "one", "down", "other", "across").alias("cluster", "cell")
    tile_cells = tiles.select(struct("*").alias("tile"), sides)
    sets_by_cell = (
        members.join(shingle_sets, "node")
        .groupBy("cluster", pmod(xxhash64("node"), "cells").alias("cell"))
        .agg(collect_list(struct("node", "shingles")).alias("sets"))
    )
    tile_sets = lookup_join(tile_cells, sets_by_cell, ["cluster", "cell"]).select(
        "tile", "sets"
    )
    tile_edges = map_groups(
        tile_sets,
        "tile",
        partial(_compute_tile_edges, threshold=threshold),
        "a long, b long",
    )
    return assignments.filter("linked").select("a", "b").union(tile_edges)
