"""Hot key detection and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from stallwatch.functions.numbers import all_not_null
from stallwatch.session import get_broadcast_threshold, get_shuffle_partitions

# Up to this many rows per key, processing the key in a single task is faster than salting it.
HOT_KEY_SETTING = "spark.stallwatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Salt buckets are hash-partitioned across tasks; several buckets per task even out hash collisions.
_SALT_BUCKETS_PER_TASK = 4
# Spark estimates table size from file size, which can be 1% of the in-memory size. Prevent auto-broadcast of a
# lookup table whose measured size exceeds this multiple of the broadcast threshold.
_BROADCAST_TOLERANCE_FACTOR = 4


def salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets per hot key."""
    return _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the non-null keys frequent enough to need salting, or None if there are none.

    At most `salt_bucket_count` keys can exceed the average bucket size, so limiting the result to that many
    top keys retains every key that could overload a task. It also bounds the result size for any input.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    key_counts_df = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > threshold)
    )
    top_keys_df = (
        key_counts_df.orderBy(desc("_rows")).limit(salt_bucket_count(df)).select(*keys)
    )
    hot_keys = top_keys_df.toArrow().drop_null()
    return (
        spark.createDataFrame(hot_keys, top_keys_df.schema)
        if hot_keys.num_rows
        else None
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a flat table fits within the session's broadcast threshold. Requires one full scan."""
    return _measure_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform an inner, left or left-semi join, salting the hot and null keys of `df` across all tasks.

    Only lookup rows with hot keys are replicated. The salt hashes the row and its input partition ID, so it also
    distributes duplicate rows and, unlike a random salt, is deterministic across task retries.
    If `may_broadcast` is False, a sort-merge join is forced so that no task holds the entire lookup table.
    """
    join_keys, num_buckets = list(join_keys), salt_bucket_count(df)
    hot_keys_df = find_hot_keys(df, join_keys)

    def flag_hot_keys(input_df: DataFrame) -> DataFrame:
        if hot_keys_df is None:
            return input_df.withColumn("_hot", lit(False))
        return input_df.join(
            broadcast(hot_keys_df.withColumn("_hot", lit(True))), join_keys, "left"
        )

    hash_bucket = pmod(F.hash(struct("*"), spark_partition_id()), num_buckets)
    row_salt = when(col("_hot") | ~all_not_null(*join_keys), hash_bucket).otherwise(0)
    exploded_salts = explode(
        sequence(lit(0), when(col("_hot"), num_buckets - 1).otherwise(0))
    )
    left_df = flag_hot_keys(df).withColumn("_salt", row_salt).drop("_hot")
    right_df = flag_hot_keys(lookup_df).withColumn("_salt", exploded_salts).drop("_hot")
    return left_df.join(
        right_df if may_broadcast else right_df.hint("merge"),
        [*join_keys, "_salt"],
        how,
    ).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a stored or staged lookup table. Broadcast it if it is small enough; otherwise use a salted join."""
    size_bytes = _measure_size_bytes(lookup_df)
    threshold = get_broadcast_threshold(lookup_df.sparkSession)
    if size_bytes <= threshold:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(
        df,
        lookup_df,
        join_keys,
        how,
        may_broadcast=size_bytes <= _BROADCAST_TOLERANCE_FACTOR * threshold,
    )


def _measure_size_bytes(df: DataFrame) -> int:
    string_size_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size_expr = " + ".join([f"{16 * len(df.columns)}L", *string_size_exprs])
    return df.selectExpr(f"sum({row_size_expr})").first()[0] or 0
