"""Window operations over ordered groups that stay parallel under data skew.

A standard window processes each group in one task. Here, skewed groups are range-partitioned into consecutive
chunks, the window runs per chunk, and a second pass corrects the few rows near each chunk boundary.
Range partitioning uses the full sort key, so even a group whose rows all share one date can be split.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from stallwatch.operators.skew import find_hot_keys
from stallwatch.session import get_shuffle_partitions
from stallwatch.sources.scratch import stage

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    build_window_columns: WindowColumns,
    reach: int,
    skew_probe_df: DataFrame | None = None,
    get_rows_for_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a 1-based `position` within each group, plus window columns with bounded row frames.

    `build_window_columns` builds the new columns over a given window; `reach` is the total number of preceding
    and following rows they read. Keys must not be null and `order_by` must be unique within a group.

    If `df` is expensive to compute, pass `skew_probe_df`: a cheaper table with roughly the same key counts, used to
    detect hot keys. Only the rows for those keys are staged. `get_rows_for_keys` takes a small table of keys and
    computes only the rows for those groups. Both arguments affect performance only, not the result.
    """

    def build_columns_with_position(window: WindowSpec) -> dict[str, Column]:
        return {
            **build_window_columns(window),
            "position": row_number().over(window).cast("bigint"),
        }

    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    hot_keys_df = find_hot_keys(df if skew_probe_df is None else skew_probe_df, keys)
    if hot_keys_df is None:
        return df.withColumns(build_columns_with_position(group_window))

    skewed_df = (
        get_rows_for_keys(hot_keys_df)
        if get_rows_for_keys
        else df.join(broadcast(hot_keys_df), list(keys), "left_semi")
    )
    non_skewed_df = df.join(
        broadcast(hot_keys_df), list(keys), "left_anti"
    ).withColumns(build_columns_with_position(group_window))
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)

    def is_near_boundary(distance: int) -> Column:
        return (
            lag("_chunk", distance).over(chunk_window).isNull()
            | lead("_chunk", distance).over(chunk_window).isNull()
        )

    chunks_df = _with_range_chunks(
        skewed_df if skew_probe_df is None else stage(skewed_df, "long-groups"),
        keys,
        order_by,
    )
    chunks_df = stage(
        chunks_df.withColumns(
            {
                **build_columns_with_position(chunk_window),
                "_unsure": is_near_boundary(reach),
                "_context": is_near_boundary(2 * reach),
            }
        ),
        "chunks",
    )
    recomputed_df = (
        chunks_df.filter("_context")
        .withColumns(dict(build_window_columns(group_window)))
        .filter("_unsure")
    )
    skewed_df = _apply_chunk_offsets(
        chunks_df.filter("NOT _unsure").unionByName(recomputed_df),
        chunks_df,
        keys,
        "position",
    )
    return non_skewed_df.unionByName(skewed_df.drop("_unsure", "_context"))


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of a non-negative `weight` within each group. Keys must not be null."""
    if not keys:
        return with_running_total(
            df.withColumn("_all", lit(0)), ["_all"], order_by, weight, output_col
        ).drop("_all")

    def build_running_total(*partition_cols: str) -> Column:
        return F.sum(weight).over(
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    df = stage(df, "grouped")
    if find_hot_keys(df, keys) is None:
        return df.withColumn(output_col, build_running_total(*keys))
    chunks_df = stage(
        _with_range_chunks(df, keys, order_by).withColumn(
            output_col, build_running_total(*keys, "_chunk")
        ),
        "chunks",
    )
    return _apply_chunk_offsets(chunks_df, chunks_df, keys, output_col).select(
        *df.columns, output_col
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, or across the whole table if `keys` is empty."""
    return with_running_total(df, keys, order_by, lit(1), output_col)


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str = "rank"
) -> DataFrame:
    """Return the first `n` rows in sort order, numbered from 1. Each task emits at most `n` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias(output_col), "*")
    )


def _with_range_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a `_chunk` ID that increases with sort order. Range boundaries are sampled, so stage the result before reuse."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
        "_chunk", spark_partition_id()
    )
    # The window's hash partitioning could put several chunks in one task. Partition by ID to keep one chunk per task.
    return partitioned_df.repartitionById(num_partitions, "_chunk")


def _apply_chunk_offsets(
    df: DataFrame, chunks_df: DataFrame, keys: Sequence[str], total_col: str
) -> DataFrame:
    """Convert per-chunk running totals to per-group totals by adding the totals of the group's preceding chunks.

    Only the first group in a chunk can start in an earlier chunk, so at most one row per chunk is broadcast.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        chunks_df.groupBy(*keys, "_chunk")
        .agg(F.max(total_col).alias("_total"))
        .select(
            *keys, "_chunk", F.sum("_total").over(preceding_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    return (
        df.join(broadcast(offsets_df), [*keys, "_chunk"], "left")
        .withColumn(total_col, col(total_col) + coalesce("_carried", lit(0)))
        .drop("_chunk", "_carried")
    )
