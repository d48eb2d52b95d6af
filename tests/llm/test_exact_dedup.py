import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    lowercase_ascii,
    row_counts,
)
from vigilog.llm import exact_dedup
from vigilog.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, f"text {doc_id % 700}") for doc_id in range(1000)),
    *(
        (doc_id, "The Same" if doc_id % 2 else "the same")
        for doc_id in range(1000, 1500)
    ),
    (2000, "É"),
    (2001, "é"),
    (2002, LONG_TEXT + "!"),
    (-5, "A document without an id"),
]


def group_ids_by_text(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lowercase_ascii(text)].append(doc_id)
    return {
        text: sorted(ids, key=lambda x: (x is not None, x or 0))
        for text, ids in groups.items()
    }


@pytest.mark.parametrize(
    "max_filter_bytes", [2**20, 8], ids=["roomy filter", "saturated filter"]
)
def test_marks_every_row_with_its_duplicate_group(spark, max_filter_bytes):
    expected = Counter(
        (
            doc_id,
            ids[-1],
            len(ids),
            index == len(ids) - 1,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in group_ids_by_text(ROWS).items()
        for index, doc_id in enumerate(ids)
    )
    assert (
        row_counts(mark_exact_duplicates(documents(spark, ROWS), max_filter_bytes), "*")
        == expected
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = Counter((ids[-1], text) for text, ids in group_ids_by_text(ROWS).items())
    assert (
        Counter(
            (row.doc_id, lowercase_ascii(row.text)) for row in deduplicated_df.collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "max_filter_bytes", [2**20, 500], ids=["roomy filter", "a fifth of a bit per row"]
)
def test_filter_detects_cross_partition_duplicates_with_few_false_positives(
    spark, max_filter_bytes
):
    texts_df = spark.range(0, 20_100, numPartitions=4).selectExpr(
        "string(id % 20000) AS text"
    )
    duplicate_filter = exact_dedup._build_duplicate_filter(
        texts_df, exact_dedup._sha256_digests, 20_100, max_filter_bytes
    ).value
    assert duplicate_filter.nbytes <= max_filter_bytes
    hits = exact_dedup._might_contain(
        duplicate_filter, exact_dedup._sha256_digests(pa.array(map(str, range(20_000))))
    ).to_pylist()
    assert all(hits[:100])
    assert sum(hits[100:]) < 200


def test_empty_table(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
