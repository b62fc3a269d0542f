import collections
import random

from pyspark.sql.functions import spark_partition_id

from stallwatch.llm.sharding import shard_documents, write_shards
from tests.llm.corpora import make_documents, with_doc_ids, edge_case_rows, random_text


def check_and_get_shard_sizes(actual, input_rows, num_shards):
    """Assert that each input row appears once with a unique slot in its shard, and return the shard sizes."""
    assert collections.Counter(
        (row.doc_id, row.text) for row in actual
    ) == collections.Counter(input_rows)
    assert all(
        row.size == len((row.text or "").encode()) + 1 and 0 <= row.shard < num_shards
        for row in actual
    )
    rows_by_shard = [
        [row for row in actual if row.shard == shard] for shard in range(num_shards)
    ]
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    return [sum(row.size for row in shard_rows) for shard_rows in rows_by_shard]


def test_balances_shards_and_colocates_duplicates_in_one_shuffle(spark, tmp_path):
    rng = random.Random(14)
    texts = [random_text(rng, rng.randrange(1, 30)) for _ in range(3000)]
    rows = with_doc_ids(texts + rng.choices(texts, k=3000))
    sharded = shard_documents(make_documents(spark, rows), 3)
    assert (
        sharded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    actual = sharded.collect()
    sizes = check_and_get_shard_sizes(actual, rows, 3)
    assert max(sizes) <= 1.01 * min(sizes) and len(
        {(row.text, row.shard) for row in actual}
    ) == len(set(texts))
    stored = write_shards(make_documents(spark, rows[::-1]), str(tmp_path), 3)
    assert sorted(
        stored.select(*sharded.columns[:2], "shard", "slot").collect()
    ) == sorted((row.doc_id, row.text, row.shard, row.slot) for row in actual)


def test_heavily_duplicated_text_does_not_skew_shards_or_tasks(spark):
    rng = random.Random(15)
    rows = with_doc_ids(
        [random_text(rng, 10) for _ in range(2000)] + [random_text(rng, 10)] * 1000
    )
    actual = (
        shard_documents(make_documents(spark, rows), 8)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    sizes = check_and_get_shard_sizes(actual, rows, 8)
    assert (
        max(sizes) <= 1.03 * min(sizes)
        and max(collections.Counter(row.task for row in actual).values()) < 450
    )


def test_edge_cases_with_more_shards_than_rows(spark):
    actual = shard_documents(make_documents(spark, edge_case_rows()), 40).collect()
    check_and_get_shard_sizes(actual, edge_case_rows(), 40)
    assert {row.key for row in actual} == {row["a.b"] for row in actual} == {"x", None}


def test_empty_input(spark):
    assert shard_documents(make_documents(spark, []), 8).isEmpty()
