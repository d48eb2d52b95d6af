import numpy as np
import pyarrow as pa
import pytest

from vigilog.llm import neighbours
from vigilog.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from vigilog.llm.neighbours import build_index, measure_recall, search
from vigilog.session import map_concurrently


def table(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
    vectors = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return vectors.coalesce(3).selectExpr("*", "0 AS list", "0 AS score", "0 AS count")


def test_graph_search_finds_nearest_centroid_and_lists_are_balanced():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8000, 6))
    graph = CentroidGraph.build(np.array(fit_balanced_centroids(points, 200, rng)))
    nearest_centroids = squared_distances(points, graph.centroids).argmin(axis=1)
    assert np.mean(graph.search(points, 8)[0][:, 0] == nearest_centroids) > 0.99
    assert np.bincount(nearest_centroids).max() < 2 * 40


def test_replicates_only_boundary_vectors_and_skips_occluded_centroids():
    graph = CentroidGraph.build(np.array([[-1.0, 0], [1.0, 0], [1.02, 0], [0, 9.0]]))
    row_indices, list_ids = graph.assign(
        np.array([[-0.9, 0], [0.001, 0]]), replicas=4, slack=0.1
    )
    assert list(zip(row_indices, list_ids)) == [(0, 0), (1, 1), (1, 0)]


def test_recall_distances_and_tie_breaking_with_many_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 200)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16))[rng.integers(0, 60, 6000)] * 2 + rng.normal(
        size=(6000, 16)
    )
    points[::3] = points[0]
    points = points.astype(np.float32).astype(np.float64)
    vectors = table(spark, enumerate(points.tolist()))
    index = build_index(vectors, list_size=50)
    queries = vectors.filter("vec_id % 20 = 0")
    results = sorted(search(index, queries).collect())
    hits = 0

    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 6000, 20) for rank in range(1, 11)
    ]
    for start in range(0, len(results), 10):
        rows, query_id = results[start : start + 10], results[start].query_id
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        distances[query_id] = np.inf
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert [row.vec_id for row in results[:10]] == list(range(3, 33, 3))
    assert hits / len(results) >= 0.9
    assert index.search_width < len(index.graph.value.centroids) / 5
    assert measure_recall(index, vectors, queries) == pytest.approx(hits / len(results))


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 0]),
        (1, [4, 4]),
        (1, [4, 4]),
        (2, [1, 9]),
        (2, [1, 5]),
        (None, [1, 0]),
        *enumerate(invalid_vectors, 3),
    ]

    def find_neighbours(rows: list[tuple]) -> list[tuple]:
        vectors = table(spark, rows)
        return sorted(
            map(
                tuple,
                search(
                    build_index(vectors), vectors.filter("vec_id NOT IN (1, 2)")
                ).collect(),
            )
        )

    assert map_concurrently(spark, find_neighbours, [rows, rows[:1], []]) == [
        [(0, 1, 1, 5.0), (0, 2, 2, 5.0)],
        [],
        [],
    ]
