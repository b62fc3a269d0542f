import hashlib
import pathlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stallwatch.llm.exact_dedup import DigestIndex
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    lower_ascii,
    with_doc_ids,
    edge_case_rows,
    texts_by_id,
)


def expected_dedup_results(rows):
    texts = {doc_id: lower_ascii(text) for doc_id, text in texts_by_id(rows).items()}
    groups = {
        doc_id: [other_id for other_id in texts if texts[other_id] == text]
        for doc_id, text in texts.items()
    }
    return {
        doc_id: {
            "keep_id": max(group),
            "group_size": len(group),
            "kept": doc_id == max(group),
            "digest": hashlib.sha256(texts[doc_id].encode()).digest(),
        }
        for doc_id, group in groups.items()
    }


def test_interrupted_load_can_be_retried_with_edge_cases_and_hot_key(
    spark, tmp_path, monkeypatch, as_if_huge
):
    rows = [*edge_case_rows(), *with_doc_ids(["Copy", "cOPY"] * 20)]
    index = DigestIndex(spark, str(tmp_path / "it's here"), buckets=3)
    original_insert = DataFrameWriter.insertInto
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            DataFrameWriter, "insertInto", lambda *args: (original_insert(*args), 1 / 0)
        )
        index.add(make_documents(spark, rows), instalments=2)
    assert index.entries().count() == 2
    expected = expected_dedup_results(rows)
    assert (
        collect_by_id(index.add(make_documents(spark, rows), instalments=2)) == expected
    )
    assert index.entries().count() == sum(
        result["kept"] for result in expected.values()
    )


def test_incremental_load_uses_bucketed_sort_merge_join(spark, tmp_path, monkeypatch):
    DigestIndex(spark, str(tmp_path), buckets=3).add(
        make_documents(spark, [(1, "old"), (2, "other")])
    )
    plans = []
    original_insert = DataFrameWriter.insertInto

    def capture_plan_and_insert(writer, table):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_insert(writer, table)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan_and_insert)
    reopened = DigestIndex(spark.newSession(), str(tmp_path))
    actual = collect_by_id(
        reopened.add(
            make_documents(reopened.spark, [(3, "OLD"), (4, "new"), (5, "New")])
        )
    )
    assert {doc_id: result["keep_id"] for doc_id, result in actual.items()} == {
        3: 1,
        4: 5,
        5: 5,
    }
    assert sorted(entry.keep_id for entry in reopened.entries().collect()) == [1, 2, 5]
    (plan,) = plans
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_compaction_writes_one_sorted_file_per_bucket_and_is_safe_to_interrupt(
    spark, tmp_path, monkeypatch
):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    stale_index = DigestIndex(spark, str(tmp_path))
    rows = with_doc_ids(f"text {number}" for number in range(60))
    for batch in (rows[:30], rows[30:]):
        index.add(make_documents(spark, batch))

    def read_digests_per_file():
        return [
            pq.read_table(file)["digest"].to_pylist()
            for file in pathlib.Path(index.folder).glob("*.parquet")
        ]

    entries = sorted(index.entries().collect())
    original_insert = DataFrameWriter.insertInto
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            DataFrameWriter, "insertInto", lambda *args: (original_insert(*args), 1 / 0)
        )
        index.compact()
    assert len(read_digests_per_file()) == 6
    index.compact()
    assert len(read_digests_per_file()) == 3 and all(
        digests == sorted(digests) for digests in read_digests_per_file()
    )
    assert sorted(index.entries().collect()) == entries

    actual = collect_by_id(
        stale_index.add(make_documents(spark, [(100, "TEXT 7"), (101, "new")]))
    )
    assert {doc_id: result["keep_id"] for doc_id, result in actual.items()} == {
        100: 7,
        101: 101,
    }
    assert index.entries().count() == 61


def test_empty_input(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    index.compact()
    assert index.add(make_documents(spark, [])).isEmpty() and index.entries().isEmpty()
