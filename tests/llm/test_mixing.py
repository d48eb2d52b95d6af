import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    row_counts,
    tokenize_words,
)
from vigilog.llm.mixing import (
    round_robin_weights,
    mix_sources,
    mixture_plan,
    weights_by_source,
)
from vigilog.session import run_concurrently

WEIGHTS = {"B": 1, "a": 2, "b": 3, "c": 1, "wordless": 2, "é": 3, None: 1}


def make_corpus() -> list[tuple]:
    rng = random.Random(2)
    sources = (
        ["B"] * 400 + ["a"] * 150 + ["b"] * 40 + ["c"] * 90 + ["é"] * 5 + [None] * 200
    )
    rows = [
        (doc_id, random_text(doc_id, int(rng.lognormvariate(5, 1)) + 1), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, *EDGE_CASE_ROWS, (8000, "", "wordless")]


@pytest.fixture(scope="module")
def results(spark) -> dict:
    docs = documents(spark, make_corpus())
    weights = round_robin_weights(1, 2, 3)
    jobs = {
        "plan": lambda: mixture_plan(docs, weights),
        "mix": lambda: mix_sources(
            documents(spark, make_corpus()[::-1], partitions=2), weights
        ),
        "too much": lambda: mixture_plan(
            docs, weights_by_source({"a": 1, None: 5}), share=10, max_copies=2
        ),
        "empty": lambda: mixture_plan(documents(spark, []), weights),
    }
    return dict(zip(jobs, run_concurrently(spark, *jobs.values())))


@pytest.fixture(scope="module")
def by_source(results) -> dict:
    rows_by_source = defaultdict(list)
    for row in results["plan"].collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_targets_redistribute_shortfall_of_small_sources(by_source):
    sizes = {
        source: sum(
            len(tokenize_words(text))
            for _, text, doc_source in make_corpus()
            if doc_source == source
        )
        for source in WEIGHTS
    }
    capped_targets = {"wordless": 0, "é": 3 * sizes["é"]}
    words_per_weight = (sum(sizes.values()) - capped_targets["é"]) / 8
    for source, rows in by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(
            capped_targets.get(source, words_per_weight * WEIGHTS[source])
        )


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(by_source):
    for rows in by_source.values():
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            rows[0].target, rel=2e-5
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 0 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_rounding_error_is_at_most_half_the_largest_document(by_source):
    for rows in by_source.values():
        assert all(
            math.floor(row.rate) <= row.copies <= min(math.ceil(row.rate), 3)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )


def test_mix_matches_plan_regardless_of_row_order(spark, results):
    planned_copies = Counter()
    for row in results["plan"].collect():
        planned_copies[row.doc_id, row.source] += row.copies
    assert row_counts(results["mix"], "doc_id", "source") == planned_copies
    assert results["mix"].columns == documents(spark, []).columns


def test_drops_unweighted_sources_and_caps_others_at_max_copies(results):
    assert all(
        row.taken == 2 * row.size * (row.source in ("a", None))
        for row in results["too much"].collect()
    )


def test_empty_table(results):
    assert results["empty"].collect() == []
