"""Tests for the Spark settings that keep task size bounded as tables grow."""

from contextlib import ExitStack

from stallwatch.session import TASK_ROWS_SETTING, limit_task_size, override_conf


def test_wide_rows_get_more_partitions_that_are_not_coalesced(spark):
    with override_conf(spark, {TASK_ROWS_SETTING: "100"}), limit_task_size(
        spark.range(700), spark.range(300), width=4
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        assert (
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "800"
        )


def test_overlapping_contexts_restore_session_conf(spark):
    with override_conf(spark, {TASK_ROWS_SETTING: "100"}), ExitStack() as first_context:
        original_conf = spark.conf.getAll
        first_context.enter_context(limit_task_size(spark.range(1_000)))
        with limit_task_size(spark.range(2_000)):
            first_context.close()
            assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
        assert spark.conf.getAll == original_conf
