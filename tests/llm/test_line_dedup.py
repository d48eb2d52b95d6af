import random
from collections import Counter, defaultdict

import pytest

from tests.conftest import settings_changed
from tests.llm.corpora import EDGE_CASE_ROWS, documents, lowercase_ascii, row_counts
from vigilog.llm.line_dedup import dedup_lines, build_keep_bitmaps, decode_keep_bitmap


def make_corpus() -> list[tuple]:
    rng = random.Random(1)

    def random_line() -> str:
        return rng.choice(
            [
                "Accept cookies",
                " accept COOKIES\r",
                "",
                f"line {int(rng.paretovariate(0.3))}",
                "ab",
            ]
        )

    return [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, "\n".join(random_line() for _ in range(rng.randrange(12))))
            for doc_id in range(300)
        ),
    ]


def reference_dedup_lines(rows, min_documents, keep_first, min_length) -> Counter:
    def normalize_line(line: str) -> str:
        return lowercase_ascii(line).strip(" \t\n\x0b\x0c\r")

    occurrences_by_line = defaultdict(list)
    for document in sorted(
        {(row[0], row[1] or "") for row in rows},
        key=lambda row: (row[0] is not None, row[0] or 0),
    ):
        for position, line in enumerate(document[1].split("\n")):
            occurrences_by_line[normalize_line(line)].append((document, position))
    dropped = {
        occurrence
        for line, occurrences in occurrences_by_line.items()
        if len(line) >= min_length
        and len({document for document, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    result = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if ((doc_id, text or ""), position) not in dropped
        ]
        result[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return result


@pytest.mark.parametrize("rules", [(1, True, 1), (10, False, 1), (3, True, 3)])
def test_deduplicates_lines_across_partitions_and_batches(
    spark, as_on_a_cluster, rules
):
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        actual = row_counts(
            dedup_lines(documents(spark, make_corpus()), *rules),
            "doc_id",
            "text",
            "n_lines",
            "n_dropped",
        )
    assert actual == reference_dedup_lines(make_corpus(), *rules)


def test_min_documents_counts_distinct_documents_not_occurrences(spark):
    rows = [
        (1, "x\nx\nx\ny"),
        (1, "x\nx\nx\ny"),
        (2, "x\ny"),
        (3, "z\n Y "),
        (4, "clean"),
    ]
    bitmaps = {
        row.key.doc_id: row.keep
        for row in build_keep_bitmaps(documents(spark, rows), 3, False).collect()
    }
    keep_flags = {
        doc_id: decode_keep_bitmap(bitmap, 4 if doc_id == 1 else 2).tolist()
        for doc_id, bitmap in bitmaps.items()
    }
    assert keep_flags == {1: [1, 1, 1, 0], 2: [1, 0], 3: [1, 0]}


def test_empty_table_preserves_columns(spark):
    docs = documents(spark, []).withColumnRenamed("size", "n_lines")
    deduplicated_df = dedup_lines(docs)
    assert (deduplicated_df.columns, deduplicated_df.collect()) == (
        [*docs.columns, "n_dropped"],
        [],
    )
