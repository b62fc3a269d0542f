from stallwatch.session import override_conf
from stallwatch.sources import csv_files
from tests.comparing import assert_same_rows


def test_large_partition_is_split_into_files_read_in_parallel(spark, tmp_path):
    source_df = spark.range(250, numPartitions=1).selectExpr(
        "'two\\nlines ' || id AS market"
    )
    with override_conf(spark, {csv_files.FILE_ROWS_SETTING: "100"}):
        csv_files.write_csv(source_df, str(tmp_path))
    actual_df = csv_files.read_csv(spark, str(tmp_path))
    partition_counts = (
        actual_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert sorted(count for _, count in partition_counts.collect()) == [50, 100, 100]
    assert_same_rows(actual_df, source_df)
