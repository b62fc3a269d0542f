"""Build the tables for exploratory charts and summaries of the model-ready data.

Rows with a null grouping key are excluded, and ties are broken by name in code point order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    grouping,
    lit,
    posexplode,
    when,
    xxhash64,
)

from stallwatch.functions.numbers import all_not_null, sql_double
from stallwatch.operators import statistics
from stallwatch.operators.ordered import top_n_rows, with_row_number
from stallwatch.operators.skew import lookup_join
from stallwatch.schema import ML_READY_SCHEMA, PRICE_COLUMNS, SERIES_KEY, TARGET
from stallwatch.sources.scratch import stage

NUMERIC_COLUMNS = tuple(
    name for name, dtype in ML_READY_SCHEMA.items() if dtype not in ("string", "date")
)
_GROUPED_BY = "grouped_by"


def profile_columns(
    df: DataFrame, columns: Sequence[str] = tuple(ML_READY_SCHEMA)
) -> DataFrame:
    """Return each column's position, data type, non-null count and null count."""
    counts_df = statistics.aggregate_per_column(
        df, columns, "column_name", non_null="count({0})", nulls="count(*) - count({0})"
    )
    position = array_position(lit(list(columns)), col("column_name")).cast("int")
    data_type = element_at(
        lit([dtype for _, dtype in df.select(*columns).dtypes]), position
    )
    return counts_df.select(
        "column_name",
        position.alias("position"),
        data_type.alias("data_type"),
        "non_null",
        "nulls",
    )


def summary_statistics(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    The standard deviation uses median-centered values to preserve precision when values are large and close together.
    """
    probabilities = {"min": 0.0, **statistics.QUARTILES, "max": 1.0}
    quantiles = statistics.column_quantiles(df, columns, probabilities)

    def build_stats_sql(name: str) -> str:
        quantile_literals = dict(zip(probabilities, map(sql_double, quantiles[name])))
        moments_sql = f"count({name}) AS value_count, avg({name}) AS mean, stddev_samp({name} - {quantile_literals['p50']}) AS std"
        quantiles_sql = ", ".join(
            f"{value} AS {label}" for label, value in quantile_literals.items()
        )
        return f"struct('{name}' AS column_name, {moments_sql}, {quantiles_sql})"

    return df.selectExpr(f"inline(array({', '.join(map(build_stats_sql, columns))}))")


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str] = PRICE_COLUMNS, accuracy: int = 2000
) -> DataFrame:
    """Estimate quartiles in one pass and constant memory, with a relative rank error of at most `1 / accuracy`."""
    quartiles_df = statistics.aggregate_per_column(
        df,
        columns,
        "column_name",
        value_count="count({0})",
        quartiles=f"percentile_approx(double({{0}}), array(0.25, 0.5, 0.75), {accuracy})",
    )
    return quartiles_df.withColumn("quarter", explode(lit([1, 2, 3]))).selectExpr(
        "column_name",
        "25 * quarter AS percent",
        "value_count",
        "element_at(quartiles, quarter) AS value",
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` rows in series order, with their history features."""
    preview_df = df.select(
        "line_no", *SERIES_KEY, "date", "market", "commodity", *PRICE_COLUMNS
    )
    return top_n_rows(preview_df, [*SERIES_KEY, "date", "line_no"], n, "position")


def compute_price_totals(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute `records_and_mean_price` for several grouping sets in one pass.

    Ranking and trend functions accept the result in place of the unaggregated rows.
    """
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    grouped_by = concat_ws(
        ",", *(when(grouping(key) == 0, key) for key in sorted(keys))
    ).alias(_GROUPED_BY)
    return df.groupingSets(grouping_sets, *keys).agg(grouped_by, *_price_aggregates())


def records_and_mean_price(df: DataFrame, *keys: str) -> DataFrame:
    """Return the record count and mean price grouped by `keys`."""
    non_null_df = df.filter(all_not_null(*keys))
    if _GROUPED_BY in df.columns:
        return non_null_df.filter(col(_GROUPED_BY) == ",".join(sorted(keys))).select(
            *keys, "records", "mean_price"
        )
    return non_null_df.groupBy(*keys).agg(*_price_aggregates())


def _price_aggregates() -> list[Column]:
    return [count("*").alias("records"), avg("price").alias("mean_price")]


def get_top_values(df: DataFrame, column: str, metric: str, n: int = 10) -> DataFrame:
    """Return the top `n` values of `column` ranked by `metric`, either 'records' or 'mean_price'."""
    return top_n_rows(
        records_and_mean_price(df, column).select(column, metric),
        [desc(metric), column],
        n,
    )


def category_summary(df: DataFrame) -> DataFrame:
    """Return each category's record count and mean price, with its rank by each metric."""
    metrics_df = records_and_mean_price(df, "category")
    scores_df = metrics_df.select(
        "*",
        posexplode(array(col("records").cast("double"), "mean_price")).alias(
            "by", "score"
        ),
    )
    ranked_df = with_row_number(scores_df, ["by"], [desc("score"), "category"], "rank")

    def get_rank(metric_index: int) -> Column:
        return F.max(when(col("by") == metric_index, col("rank"))).cast("int")

    return ranked_df.groupBy(*metrics_df.columns).agg(
        get_rank(0).alias("rank_by_records"), get_rank(1).alias("rank_by_price")
    )


def price_vs_next_grid(
    df: DataFrame, bins: int = 50, extents: statistics.Extents | None = None
) -> DataFrame:
    """Compute a 2D histogram of current price against next price."""
    grid_df = statistics.density_grid(df, "price", TARGET, bins, extents)
    return grid_df.toDF(
        "price_bin", "next_bin", "records", "mean_price", "mean_next_price"
    )


def scatter_sample(df: DataFrame, sample_size: int = 1000, seed: int = 42) -> DataFrame:
    """Sample rows uniformly for plotting. Taking the lowest line number hashes makes it independent of storage order."""
    points_df = df.select("line_no", "date", "price", TARGET)
    return points_df.orderBy(xxhash64(lit(seed), "line_no"), "line_no").limit(
        sample_size
    )


def high_price_outliers(
    df: DataFrame, iqr_multiplier: float = 1.5, tolerance: float = 1e-6
) -> DataFrame:
    """Return prices above the upper fence (Q3 + `iqr_multiplier` * IQR) for their commodity, unit and year."""
    group_keys = ["commodity_id", "_unit", "year"]
    # Parsed strings are never empty, so the empty string is a safe sentinel for a null unit.
    keyed_df = df.withColumn("_unit", coalesce("unit", lit("")))
    quartiles_df = statistics.exact_quantiles(
        keyed_df, group_keys, "price", {"p25": 0.25, "p75": 0.75}
    )
    upper_fence = col("p75") + iqr_multiplier * (col("p75") - col("p25"))
    fences_df = stage(
        quartiles_df.select(*group_keys, upper_fence.alias("upper_fence")), "fences"
    )
    return (
        lookup_join(keyed_df, fences_df, group_keys)
        .filter(col("price") - col("upper_fence") > tolerance)
        .select("line_no", "date", *SERIES_KEY, "unit", "price", "upper_fence")
    )
