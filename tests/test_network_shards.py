"""The total size of the network's shard updates must not scale with shard count times market count."""

from pyspark.sql.functions import col, spark_partition_id

from stallwatch.ml import training
from stallwatch.ml.encoding import Encoding
from tests.test_models import make_synthetic_rows


def test_small_market_stays_in_one_shard_and_large_market_spans_all(spark):
    df = make_synthetic_rows(
        spark,
        40_000,
        market="if(id < 8000, NULL, 'stall ' || id % 2000)",
        next_month_price="1D",
    )
    repartitioned_df = training.repartition_by_market(
        df, 16, col("price"), Encoding.learn(df)
    )
    assignments = (
        repartitioned_df.select(
            "line_no", "market", spark_partition_id().alias("shard")
        )
        .toArrow()
        .to_pandas()
    )
    assert sorted(assignments.line_no) == list(range(40_000))
    assert assignments.groupby("market").shard.nunique().tolist() == [1] * 2000
    assert assignments[assignments.market.isna()].shard.nunique() == 16
    assert assignments.shard.value_counts().max() < 1.4 * 40_000 / 16
