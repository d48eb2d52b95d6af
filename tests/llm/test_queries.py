from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpora import lowercase_ascii, row_counts
from vigilog.llm import queries


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.similar_documents, queries.SIMILAR_DOCUMENTS_SQL),
        (queries.boilerplate_removal, queries.BOILERPLATE_REMOVAL_SQL),
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
    ],
    ids=["similar documents", "boilerplate", "exact duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        actual_df = query(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert row_counts(actual_df, "*") == Counter(expected.fetchall())


def test_pipeline_applies_every_stage(spark, sample_dir, plain_ids, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(docs) or stage(
            spark, docs, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, sample_dir).select("doc_id", "length").collect()
    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    raw, cleaned, exact_deduped, near_deduped, mixed = (
        docs.collect() for docs in stage_inputs
    )
    assert set(raw) > set(cleaned) > set(exact_deduped) > set(near_deduped) > set(mixed)
    assert len(exact_deduped) == len({lowercase_ascii(row.text) for row in cleaned})
    assert 1 < max(Counter(mixed).values()) <= 3
    assert {chunk.doc_id for chunk in chunks} == {row.doc_id for row in mixed}
    assert sum(chunk.length for chunk in chunks) == sum(
        len(plain_ids(row.text)) for row in mixed
    )
