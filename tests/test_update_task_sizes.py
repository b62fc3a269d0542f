"""Check that task counts scale with row count when stored tables are updated or read."""

import re

from stallwatch.operators import history
from stallwatch.session import TASK_ROWS_SETTING, override_conf, get_shuffle_partitions
from stallwatch.sources.keyed_table import KeyedTable
from tests.comparing import assert_same_rows
from tests.test_physical_plans import explain_plan


def record_merge_task_counts(spark, monkeypatch):
    """Patch KeyedTable.merge and return a list that records the shuffle partition count at each call."""
    original_merge, task_counts = KeyedTable.merge, []

    def record_and_merge(table, changes, **metadata):
        task_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        original_merge(table, changes, **metadata)

    monkeypatch.setattr(KeyedTable, "merge", record_and_merge)
    return task_counts


def test_reading_large_change_set_increases_shuffle_partitions(
    spark, tmp_path, as_if_huge, capsys
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.merge(spark.range(1_000).selectExpr("id", "'old' AS state"))
    table.merge(spark.range(500, 1_500).selectExpr("id", "'new' AS state"))
    with override_conf(spark, {TASK_ROWS_SETTING: "100"}):
        df = table.read()
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", explain_plan(df, capsys, "simple")
    )
    assert min(map(int, partition_counts)) > get_shuffle_partitions(spark)
    assert_same_rows(
        df, spark.range(1_500).selectExpr("id", "if(id < 500, 'old', 'new') AS state")
    )
