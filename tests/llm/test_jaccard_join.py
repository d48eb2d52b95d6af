import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    row_counts,
    tokenize_words,
)
from vigilog.llm import crowds
from vigilog.llm.components import connected_components
from vigilog.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from vigilog.session import run_concurrently


def make_corpus() -> list[tuple]:
    """Build pairs above and below the thresholds, a transitive chain, partly matching clusters and shared passages."""
    rng = random.Random(6)

    def replace_random_words(text: str, num_edits: int, vocab_size: int = 10**6) -> str:
        words = text.split()
        for position in rng.sample(range(len(words)), num_edits):
            words[position] = f"e{rng.randrange(vocab_size)}"
        return " ".join(words)

    texts = [
        replace_random_words(random_text(seed, 30 + 4 * seed), num_edits)
        for seed in range(40)
        for num_edits in (0, 1 + seed % 4)
    ]
    texts += [
        " ".join(random_text(100, 102).split()[:length])
        for length in (102, 92, 82, 73, 59)
    ]
    texts += [
        " ".join(random_text(101, 400).split()[start : start + 100])
        for start in range(0, 300, 4)
    ]
    texts += [
        replace_random_words(random_text(102, 120), rng.randrange(5), vocab_size=2)
        for _ in range(200)
    ]
    texts += [
        f"{random_text(103, 100)} {random_text(200 + i % 30, 16)} {random_text(300 + i, i % 5)}"
        for i in range(90)
    ]
    texts += [f"{random_text(104, 60)} {random_text(500 + i, 40)}" for i in range(40)]
    texts += [random_text(600 + i, i % 40, vocabulary=2) for i in range(150)]
    texts += [
        "Two Words",
        "two  words",
        "words two",
        LONG_TEXT + " and more",
        *[random_text(105, 20)] * 50,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def brute_force_groups(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple[set, list[int]]]:
    """Return each row's shingle set and the row indices of its near-duplicate group, comparing all pairs."""
    tokenized = [tokenize_words(row[1]) for row in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    groups = [[index] for index in range(len(rows))]
    min_similarity = Fraction(threshold)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and groups[a] is not groups[b]
            and overlap
            >= min_similarity * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            merged = groups[a] + groups[b]
            for index in merged:
                groups[index] = merged
    return list(zip(shingle_sets, groups))


def min_doc_id(rows: list[tuple], group: list[int]) -> int | None:
    return min(
        (rows[index][0] for index in group if rows[index][0] is not None), default=None
    )


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(crowds, "CELL_SHINGLES", 20_000)
    rows = make_corpus()
    docs = documents(spark, rows)
    actual_groups, deduplicated_df, empty_result = run_concurrently(
        spark,
        lambda: row_counts(near_duplicate_groups(docs, 3, 0.9), "*"),
        lambda: drop_near_duplicates(docs),
        lambda: drop_near_duplicates(documents(spark, [])).collect(),
    )
    assert actual_groups == Counter(
        (row[0], len(shingles), min_doc_id(rows, group), len(group))
        for row, (shingles, group) in zip(rows, brute_force_groups(rows, 3, "0.9"))
    )
    expected_groups = {tuple(group) for _, group in brute_force_groups(rows, 5, "0.8")}
    assert row_counts(deduplicated_df, "doc_id") == Counter(
        (min_doc_id(rows, group),) for group in expected_groups
    )
    assert deduplicated_df.columns == docs.columns
    assert empty_result == []


def test_connected_components_merges_chains_across_tasks(spark):
    edges = [(node, node + 1) for node in range(300) if node % 100 != 99]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    component_by_node = dict(
        connected_components(edges_df, edges_per_task=60).rows.collect()
    )
    assert len(component_by_node) == 300
    assert (
        len({(node // 100, component) for node, component in component_by_node.items()})
        == len(set(component_by_node.values()))
        == 3
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(documents(spark, []), threshold=0)
