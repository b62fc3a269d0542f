"""Check that task counts scale with input size for jobs that hold price rows in hash tables."""

import math
import uuid

import pyarrow.parquet as pq
import pytest
from stallwatch.operators.dashboard import Dashboard
from stallwatch.queries import shared
from stallwatch.session import TASK_ROWS_SETTING, override_conf
from tests.test_long_series import make_synthetic_lines


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("lines")
    lines = make_synthetic_lines(spark, 2_000).toArrow()
    pq.write_table(
        lines.append_column("received_at", lines["date"]),
        path / "raw_prices.parquet",
        row_group_size=100,
    )
    return str(path)


def get_rows_and_max_tasks(spark, query, data_dir):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with override_conf(spark, {TASK_ROWS_SETTING: "100"}):
            rows = query(spark, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return rows, max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def test_kpi_task_count_accounts_for_eight_filter_scopes_per_row(spark, folder):
    filter_exprs = (f"'All' AS {name}" for name in ("category", "commodity", "market"))
    dashboard = Dashboard(
        spark.range(1).selectExpr(
            "id AS filter_id", *filter_exprs, "2020 AS start_year", "2020 AS end_year"
        )
    )
    reference_df = shared.read_reference_rows(spark, folder).filter("line_no <= 1000")
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        (kpis,), max_tasks = get_rows_and_max_tasks(
            spark, lambda *_: dashboard.kpis(reference_df), folder
        )
    assert (kpis.records, kpis.markets, kpis.commodities) == (
        1_000,
        1,
        1,
    ) and max_tasks == math.ceil(1_000 / 13)
