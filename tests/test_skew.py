"""Check that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lead,
    lit,
    nullif,
    row_number,
    spark_partition_id,
)

from stallwatch.operators import ordered, skew, statistics
from stallwatch.session import override_conf
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: key 0 has half the rows, a few keys are medium-sized and the rest are small."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id < 200 THEN id % 7 + 1 ELSE id div 8 END AS key"
    return spark.range(3000, numPartitions=12).selectExpr(
        "id", key_expr, "xxhash64(id) AS place", "id % 5 AS weight"
    )


def test_bounded_windows_are_correct_across_partition_boundaries(rows, as_if_huge):
    def build_columns(window):
        return {
            "around": F.sum("id").over(window.rowsBetween(-3, 2)),
            "after": lead("id", 2).over(window),
        }

    key_window = Window.partitionBy("key").orderBy("place")
    expected_df = rows.withColumns(
        {
            **build_columns(key_window),
            "position": row_number().over(key_window).cast("bigint"),
        }
    )
    assert_same_rows(
        ordered.with_bounded_window_columns(
            rows, ["key"], ["place"], build_columns, reach=5
        ).select(*expected_df.columns),
        expected_df,
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_continue_across_partition_boundaries(rows, as_if_huge, keys):
    expected_df = rows.withColumn(
        "total", F.sum("weight").over(Window.partitionBy(*keys).orderBy(desc("place")))
    )
    assert_same_rows(
        ordered.with_running_total(rows, keys, [desc("place")], col("weight"), "total"),
        expected_df,
    )


def test_hot_key_count_is_bounded(spark, rows):
    assert skew.find_hot_keys(rows, ["key"]) is None
    with override_conf(spark, {skew.HOT_KEY_SETTING: "0"}):
        hot_keys = [row.key for row in skew.find_hot_keys(rows, ["key"]).collect()]
    assert 0 in hot_keys and len(hot_keys) <= skew.salt_bucket_count(rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, rows, as_if_huge, how):
    rows = rows.withColumn("key", nullif("key", lit(3)))
    lookup_df = spark.range(400).selectExpr(
        "nullif(id div 2, 50) AS key", "id AS found"
    )
    assert_same_rows(
        skew.lookup_join(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, rows, as_if_huge):
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        keys_df = spark.range(400).toDF("key")
        joined_df = skew.salted_join(rows.coalesce(1), keys_df, ["key"]).select(
            "key", spark_partition_id()
        )
        assert (
            len({partition_id for key, partition_id in joined_df.collect() if key == 0})
            > 2
        )


def test_long_strings_count_towards_broadcast_threshold(spark):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert skew.fits_broadcast(spark.range(10).selectExpr("'x' AS text"))
        assert not skew.fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 200) AS text")
        )


@pytest.mark.parametrize("hot_paths", [False, True])
def test_quantiles_are_exact(spark, request, hot_paths):
    if hot_paths:
        request.getfixturevalue("as_if_huge")
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.standard_cauchy(2001) * 1e6,
        "in one band": 1000 + rng.random(500) / 1e6,
        "ties": rng.integers(-2, 3, 1000).astype(float),
        "extremes": np.array([-1e300, -0.0, 0.0, 5e-324, 1e300, 1e301]),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([7.0]),
    }
    names = [name for name, values in groups.items() for _ in values]
    values = np.concatenate(list(groups.values())).tolist()
    df = spark.createDataFrame(
        pa.table(
            {"name": [*names, "pair", "only null"], "value": [*values, None, None]}
        )
    )
    probabilities = {"least": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "greatest": 1.0}
    actual = {
        name: quantiles
        for name, *quantiles in statistics.exact_quantiles(
            df, ["name"], "value", probabilities
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for name, quantiles in actual.items():
        np.testing.assert_allclose(
            quantiles,
            np.quantile(groups[name], list(probabilities.values())),
            rtol=1e-14,
        )
