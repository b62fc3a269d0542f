"""Physical plan properties that matter at scale but are not visible in results on small inputs."""

import re

from stallwatch.operators import cleaning, history
from stallwatch.queries import exploration, shared
from stallwatch.session import override_conf


def explain_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}$", plan, re.MULTILINE))


def test_preparation_shuffles_twice_and_sorts_once(spark, small_dir, capsys):
    plan = explain_plan(
        history.price_history(shared.read_input_table(spark, small_dir)), capsys
    )
    assert [steps(plan, name) for name in ("Exchange", "Sort", "Window")] == [2, 1, 1]
    assert "partial_min(line_no" in plan


def test_cleaning_codegen_stays_under_jit_method_size_limit(spark, small_dir, capsys):
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = explain_plan(
            cleaning.clean_rows(shared.read_input_table(spark, small_dir)),
            capsys,
            "codegen",
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


def test_reports_prune_unused_columns(spark, small_dir, capsys):
    plan = explain_plan(exploration.top_markets_by_records(spark, small_dir), capsys)
    assert "ReadSchema: struct<market:string,model_ready:boolean>" in plan
