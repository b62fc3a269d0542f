"""Whether a lookup table is broadcast depends on its in-memory size, not its size on disk."""

from stallwatch.operators.skew import lookup_join
from stallwatch.session import override_conf
from stallwatch.sources.scratch import stage
from tests.comparing import assert_same_rows
from tests.test_physical_plans import explain_plan


def test_large_lookup_in_small_files_is_not_broadcast(spark, capsys):
    key_exprs = "id div 200 AS market_id", "id % 200 AS day"
    lookup_df = stage(
        spark.range(100_000, numPartitions=1).selectExpr(
            *key_exprs, "true AS affected"
        ),
        "days",
    )
    df = spark.range(0, 200_000, 1_001).selectExpr(*key_exprs, "id")
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        joined_df = lookup_join(df, lookup_df, ["market_id", "day"], "left")
        assert len(joined_df.collect()) == 200 and "Broadcast" not in explain_plan(
            joined_df, capsys, "simple"
        )
    assert_same_rows(joined_df, df.join(lookup_df, ["market_id", "day"], "left"))
