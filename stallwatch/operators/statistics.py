"""Exact, scalable column statistics: quantiles, histograms and correlations."""

import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    log1p,
    posexplode,
    signum,
    try_divide,
    when,
)

from stallwatch.functions.numbers import all_not_null, finite_or_null
from stallwatch.operators.ordered import with_running_total
from stallwatch.operators.skew import lookup_join
from stallwatch.sources.scratch import stage

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Log-scale bands are about 0.4% wide, so fewer than 364,000 bands cover all finite doubles.
_BANDS_PER_LOG_UNIT = 256


def aggregate_per_column(
    df: DataFrame, column_names: Iterable[str], label: str, **aggregates: str
) -> DataFrame:
    """Aggregate in a single pass, returning one row per column. `{0}` is the column placeholder in each SQL aggregate."""

    def build_summary_expr(name: str) -> str:
        agg_exprs = (
            f"{template.format(f'`{name}`')} AS `{alias}`"
            for alias, template in aggregates.items()
        )
        return f"struct('{name}' AS {label}, {', '.join(agg_exprs)})"

    return df.selectExpr(
        f"array({', '.join(map(build_summary_expr, column_names))}) AS summaries"
    ).select(inline("summaries"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, one column per probability. Keys must not be null.

    Spark's `percentile` buffers all of a group's values in a single task's memory. To avoid that, a first pass
    counts values in narrow log-scale bands to find the few bands that contain a target rank. Only the distinct
    values in those bands are then shuffled and sorted.
    """
    value = col(value_column).cast("double")
    band = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    values_df = df.filter(value.isNotNull()).select(
        *keys, value.alias("_value"), band.alias("_band")
    )
    target_ranks = {
        name: (col("_size") - 1) * probability
        for name, probability in probabilities.items()
    }

    band_window = Window.partitionBy(*keys).orderBy("_band")
    bands_df = values_df.groupBy(*keys, "_band").agg(F.count("*").alias("_rows"))
    bands_df = bands_df.withColumns(
        {
            "_below": F.sum("_rows").over(band_window) - col("_rows"),
            "_size": F.sum("_rows").over(
                band_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    contains_rank = lit(False)
    for rank in target_ranks.values():
        contains_rank |= (ceil(rank) >= col("_below")) & (
            floor(rank) < col("_below") + col("_rows")
        )
    target_bands_df = stage(bands_df.filter(contains_rank).drop("_rows"), "bands")

    candidates_df = lookup_join(values_df, target_bands_df, [*keys, "_band"]).groupBy(
        *target_bands_df.columns, "_value"
    )
    candidates_df = candidates_df.agg(F.count("*").alias("_rows"))
    cumulative_df = with_running_total(
        candidates_df, [*keys, "_band"], ["_value"], col("_rows"), "_up_to"
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("_below") + col("_up_to") > index, col("_value")))

    def interpolate(rank: Column) -> Column:
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        fraction = rank - floor(rank)
        return when(fraction < 0.5, lower + (upper - lower) * fraction).otherwise(
            upper - (upper - lower) * (1 - fraction)
        )

    quantiles = (interpolate(rank).alias(name) for name, rank in target_ranks.items())
    return cumulative_df.groupBy(*keys, "_size").agg(*quantiles).drop("_size")


def column_quantiles(
    df: DataFrame, column_names: Sequence[str], probabilities: Mapping[str, float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles for each column. All quantiles are None for a column with no non-null values."""
    values_df = df.select(
        posexplode(array(*column_names).cast("array<double>")).alias(
            "_column", "_number"
        )
    )
    quantiles_by_index = {
        i: quantiles
        for i, *quantiles in exact_quantiles(
            values_df, ["_column"], "_number", probabilities
        ).collect()
    }
    return {
        name: quantiles_by_index.get(i, [None] * len(probabilities))
        for i, name in enumerate(column_names)
    }


class Extent(NamedTuple):
    """Minimum, maximum and mean of a column's finite values; `has_gaps` flags any null or non-finite values."""

    low: float | None
    high: float | None
    mean: float | None
    has_gaps: bool


Extents = Mapping[str, Extent]


def column_extents(df: DataFrame, column_names: Sequence[str]) -> Extents:
    """Compute each column's extent. Pass the result to histograms, grids and correlations to avoid repeating the scan."""
    aggregates = {
        "low": "min({0})",
        "high": "max({0})",
        "mean": "avg({0})",
        "has_gaps": "count({0}) < count(*)",
    }
    return {
        name: Extent(*stats)
        for name, *stats in aggregate_per_column(
            _select_finite(df, column_names), column_names, "name", **aggregates
        ).collect()
    }


def _select_finite(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    return df.select(
        *(finite_or_null(col(name).cast("double")).alias(name) for name in column_names)
    )


@dataclass(frozen=True)
class Bins:
    """Equal-width bins, numbered from 1. Each includes its lower edge; the last also includes its upper edge."""

    low: float
    high: float
    count: int

    @classmethod
    def spanning(
        cls,
        df: DataFrame,
        column_names: Sequence[str],
        num_bins: int,
        extents: Extents | None = None,
    ) -> "Bins":
        """Create bins covering the combined range of the columns, or zero bins if there are no finite values."""
        extents = extents or column_extents(df, column_names)
        bounds = [
            bound
            for name in column_names
            for bound in (extents[name].low, extents[name].high)
            if bound is not None
        ]
        if not bounds:
            return cls(0.0, 1.0, 0)
        margin = 0.5 if min(bounds) == max(bounds) else 0.0
        return cls(min(bounds) - margin, max(bounds) + margin, num_bins)

    def of(self, column_name: str) -> Column:
        """Return the bin number for each value in the column."""
        position = try_divide(
            (col(column_name) - self.low) * self.count, lit(self.high - self.low)
        )
        return (floor(least(position, lit(self.count - 1))) + 1).cast("int")

    def upper_edge(self, bin_number: Column) -> Column:
        return self.low + bin_number * (self.high - self.low) / self.count


def histogram(
    df: DataFrame, column_name: str, num_bins: int = 50, extents: Extents | None = None
) -> DataFrame:
    """Count the rows in each bin over the column's full range, including empty bins."""
    bins = Bins.spanning(df, [column_name], num_bins, extents)
    binned_df = df.filter(all_not_null(column_name)).select(
        bins.of(column_name).alias("bin"), lit(1).alias("records")
    )
    all_bins_df = df.sparkSession.range(1, bins.count + 1, numPartitions=1).selectExpr(
        "int(id) AS bin", "0 AS records"
    )
    counts_df = (
        binned_df.unionByName(all_bins_df)
        .groupBy("bin")
        .agg(F.sum("records").alias("records"))
    )
    lower = bins.upper_edge(col("bin") - 1)
    upper = bins.upper_edge(col("bin"))
    return counts_df.select(
        "bin", lower.alias("lower_edge"), upper.alias("upper_edge"), "records"
    )


def density_grid(
    df: DataFrame, x: str, y: str, num_bins: int = 50, extents: Extents | None = None
) -> DataFrame:
    """Compute counts and means per non-empty grid cell for a scalable scatter plot. Both axes share one range."""
    pairs_df = df.filter(all_not_null(x, y))
    bins = Bins.spanning(pairs_df, [x, y], num_bins, extents)
    cells = pairs_df.groupBy(bins.of(x).alias("x_bin"), bins.of(y).alias("y_bin"))
    return cells.agg(
        F.count("*").alias("records"), avg(x).alias("mean_x"), avg(y).alias("mean_y")
    )


def correlation_matrix(
    df: DataFrame, column_names: Sequence[str], extents: Extents | None = None
) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, using the rows where both values are finite.

    A first pass finds constant columns, whose correlations are null. The rest are scaled and centred so that sums
    of products avoid overflow and catastrophic cancellation. Sums are reused for columns with no missing values.
    """
    centred_columns, incomplete_columns = {}, set()
    for name, (low, high, mean, has_missing) in (
        extents or column_extents(df, column_names)
    ).items():
        if low != high:
            scale = max(abs(low), abs(high))
            centred_columns[name] = (
                col(name) / scale - (mean if low <= mean <= high else low) / scale
            )
        if has_missing:
            incomplete_columns.add(name)

    def build_masked_expr(name: str, other: str) -> str:
        return (
            f"if(`{other}` IS NULL, NULL, `{name}`)"
            if other in incomplete_columns
            else f"`{name}`"
        )

    def build_comoment_expr(x: str, y: str) -> str:
        return f"(sum({x} * {y}) - sum({x}) * sum({y}) / count({x}))"

    def build_correlation_expr(a: str, b: str) -> str:
        if a not in centred_columns or b not in centred_columns:
            return "double(NULL)"
        if a == b:
            return "1D"
        x = build_masked_expr(a, b)
        y = build_masked_expr(b, a)
        ratio = f"try_divide({build_comoment_expr(x, y)}, sqrt({build_comoment_expr(x, x)} * {build_comoment_expr(y, y)}))"
        return f"if(min({x}) < max({x}) AND min({y}) < max({y}), greatest(-1D, least(1D, {ratio})), NULL)"

    pairs = list(itertools.combinations_with_replacement(column_names, 2))
    cells = ", ".join(
        f"struct('{a}' AS a, '{b}' AS b, {build_correlation_expr(a, b)} AS correlation)"
        for a, b in pairs
    )
    centred_df = _select_finite(df, column_names).withColumns(centred_columns)
    upper_triangle_df = centred_df.agg(expr(f"array({cells})").alias("cells")).select(
        inline("cells")
    )
    symmetric_df = upper_triangle_df.selectExpr(
        "explode(array_distinct(array(a, b))) AS column_a", "*"
    )
    return symmetric_df.selectExpr(
        "column_a", "if(column_a = a, b, a) AS column_b", "correlation"
    )
