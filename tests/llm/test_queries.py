"""Test the queries and the corpus pipeline against the sample tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stallwatch.llm import queries, statements
from stallwatch.llm.documents import read_table
from stallwatch.sources.scratch import stage
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents, lower_ascii, edge_case_rows
from tests.llm.test_decontamination import expected_contamination
from tests.llm.test_near_dedup import expected_components


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["exact duplicates", "near duplicates", "contamination"],
)
def test_queries_match_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{medium_dir}/{table}.parquet'"
            )
        assert_same_rows(query(spark, medium_dir), conn.sql(statement).to_arrow_table())


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_beat_majority_baseline_on_held_out_documents(
    spark, medium_dir, query, label
):
    labels = read_table(spark, medium_dir, "labels")
    held_out = (
        query(spark, medium_dir).filter("held_out").join(labels, "doc_id").collect()
    )
    positives = sum(row[label] for row in held_out)
    assert sum(row.predicted != row[label] for row in held_out) <= 0.6 * min(
        positives, len(held_out) - positives
    )


def test_pipeline_packs_documents_that_pass_all_filters(spark, small_dir):
    texts, items = (
        dict(
            zip(
                *pq.read_table(f"{small_dir}/{name}.parquet")
                .select([0, 1])
                .to_pydict()
                .values()
            )
        )
        for name in ("documents", "benchmark")
    )
    high_quality_ids = sorted(
        row.doc_id
        for row in queries.quality_scores(spark, small_dir)
        .filter("predicted = 1")
        .collect()
    )
    exact_deduped = {
        doc_id: texts[doc_id]
        for doc_id in {
            lower_ascii(texts[doc_id]): doc_id for doc_id in high_quality_ids
        }.values()
    }
    near_deduped = {
        doc_id: texts[doc_id]
        for doc_id, result in expected_components(exact_deduped, 5).items()
        if result["kept"]
    }
    uncontaminated_ids = {
        doc_id
        for doc_id, result in expected_contamination(
            near_deduped, items.items()
        ).items()
        if not result["contaminated"]
    }
    assert (
        len(texts)
        > len(high_quality_ids)
        > len(exact_deduped)
        > len(near_deduped)
        > len(uncontaminated_ids)
        > 100
    )
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, small_dir).collect()
    } == uncontaminated_ids


@pytest.mark.parametrize(
    ("name", "apply"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, apply):
    docs = stage(make_documents(spark, edge_case_rows()), "odd")
    result = apply(spark, docs, small_dir)
    input_ids = {doc_id for doc_id, _ in edge_case_rows()} - {None}
    dropped_ids = {
        "exact_dedup": {-2, -5, -9},
        "near_dedup": {-4, -6, -8, 2**63 - 1},
    }.get(name, set())
    actual = result.collect()
    if name != "quality":
        assert {row.doc_id for row in actual} == input_ids - dropped_ids
    if name != "packing":
        assert result.dtypes == docs.dtypes and set(actual) <= set(docs.collect())
    assert apply(spark, make_documents(spark, []), small_dir).isEmpty()
