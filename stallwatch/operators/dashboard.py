"""Compute dashboard metrics for any number of views in one batch.

A view is a *scope* (a category, a commodity and a market, each a specific value or 'All') plus a year range.
Evaluating every row against every view would cost O(rows * views). Instead, rows are pre-aggregated, each
aggregate is exploded into the scopes it belongs to (at most eight), and the result is equi-joined to the
distinct views on the scope. Identical filters share one view, whose result is joined back to each of them.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from stallwatch.functions import wording
from stallwatch.functions.numbers import all_not_null
from stallwatch.functions.parsing import FIRST_YEAR, LAST_YEAR
from stallwatch.functions.wording import ALL
from stallwatch.operators.ordered import with_row_number
from stallwatch.operators.skew import fits_broadcast, salted_join
from stallwatch.operators.statistics import column_quantiles
from stallwatch.schema import PREDICTED
from stallwatch.session import limit_task_size
from stallwatch.sources.scratch import stage

DIMENSIONS = ("category", "commodity", "market")
SCOPE_COLUMNS = tuple(f"scope_{name}" for name in DIMENSIONS)
FILTER_COLUMNS = (*SCOPE_COLUMNS, "start_year", "end_year")
TOP_COMMODITIES = 10
KPI_COUNTS = ("records", "markets", "commodities")
PANEL_INPUTS = (*DIMENSIONS, "year", "date", "price", PREDICTED)
CHART_PANELS = (
    "top_commodities",
    "monthly_trend",
    "category_prices",
    "current_vs_predicted",
)
_MONTH_KEYS = ("year", "month_end")

# Default values for the prediction form, each the median of a price column.
FORM_MEDIANS = {
    "price": "median_price",
    "previous_price": "median_previous_price",
    "price_3_month_avg": "median_3_month_avg",
    "price_6_month_avg": "median_6_month_avg",
}


@dataclass(frozen=True)
class DashboardFilter:
    """The five filter values that define a view. 'All' disables a dimension filter; None matches nothing."""

    category: str | None = ALL
    commodity: str | None = ALL
    market: str | None = ALL
    start_year: int | None = FIRST_YEAR
    end_year: int | None = LAST_YEAR

    def rows(self, reference_df: DataFrame) -> DataFrame:
        """Return the reference rows that match this filter. All predicates are pushed down to the scan."""
        filtered_df = reference_df.filter(
            col("year").between(lit(self.start_year), lit(self.end_year))
        )
        for name in DIMENSIONS:
            if getattr(self, name) != ALL:
                filtered_df = filtered_df.filter(col(name) == lit(getattr(self, name)))
        return filtered_df


def _to_row_metrics(df: DataFrame) -> DataFrame:
    """Project each reference row to mergeable metrics. Scored metrics count only rows that have a prediction."""
    metric_exprs = [
        "1L AS records",
        "price AS price_sum",
        "date AS first_date",
        "date AS last_date",
    ]
    if PREDICTED in df.columns:
        metric_exprs += [
            f"if({PREDICTED} IS NULL, 0L, 1L) AS scored_records",
            f"if({PREDICTED} IS NULL, NULL, price) AS scored_price_sum",
            f"{PREDICTED} AS predicted_sum",
        ]
    return df.selectExpr(
        *DIMENSIONS, "year", "last_day(date) AS month_end", *metric_exprs
    )


def _metric_aggregates(metrics_df: DataFrame) -> list[Column]:
    """Return an aggregate expression for each metric column in `metrics_df`."""
    date_aggs = {"first_date": F.min, "last_date": F.max}
    sum_cols = (
        "records",
        "price_sum",
        "scored_records",
        "scored_price_sum",
        "predicted_sum",
    )
    return [
        date_aggs.get(name, F.sum)(name).alias(name)
        for name in metrics_df.columns
        if name in (*sum_cols, *date_aggs)
    ]


def _aggregate_metrics(metrics_df: DataFrame, *keys: str) -> DataFrame:
    return metrics_df.groupBy(*keys).agg(*_metric_aggregates(metrics_df))


def _mean_price() -> Column:
    return (col("price_sum") / col("records")).alias("mean_price")


def _aggregate_yearly(df: DataFrame) -> DataFrame:
    """Pre-aggregate reference rows by category, commodity, market and year.

    There is no monthly equivalent: most series have one row per month, so it would shuffle without reducing the data.
    """
    return _aggregate_metrics(_to_row_metrics(df), *DIMENSIONS, "year")


def _explode_scopes(metrics_df: DataFrame) -> DataFrame:
    """Explode each row into one row per matching scope. A null or 'All' dimension value matches only 'All'."""
    for name, scope_col in zip(DIMENSIONS, SCOPE_COLUMNS):
        scope_values = expr(
            f"if({name} != '{ALL}', array('{ALL}', {name}), array('{ALL}'))"
        )
        metrics_df = metrics_df.withColumn(scope_col, explode(scope_values))
    return metrics_df


def rollup(df: DataFrame) -> DataFrame:
    """Compute yearly metrics for every non-empty scope."""
    yearly_df = _aggregate_yearly(df)
    distinct_counts = count_distinct("market").alias("markets"), count_distinct(
        "commodity"
    ).alias("commodities")
    totals_df = (
        _explode_scopes(yearly_df)
        .groupBy("year", *SCOPE_COLUMNS)
        .agg(*_metric_aggregates(yearly_df), *distinct_counts)
    )
    renamed_df = totals_df.withColumnsRenamed(dict(zip(SCOPE_COLUMNS, DIMENSIONS)))
    return renamed_df.select(
        "year", *DIMENSIONS, *KPI_COUNTS, _mean_price(), "first_date", "last_date"
    )


def compute_panel_totals(scored_df: DataFrame) -> dict[str, DataFrame]:
    """Aggregate scored rows for `Dashboard.panels_from`: `yearly` totals by dimension and `monthly` totals by scope."""
    metrics_df = _to_row_metrics(scored_df)
    return {
        "yearly": _aggregate_metrics(metrics_df, *DIMENSIONS, "year"),
        "monthly": _aggregate_metrics(
            _explode_scopes(metrics_df), *SCOPE_COLUMNS, *_MONTH_KEYS
        ),
    }


class Dashboard:
    """Computes dashboard panels for a materialized table of filters. Each method returns rows keyed by `filter_id`."""

    def __init__(self, filters_df: DataFrame):
        start_year = greatest("start_year", lit(FIRST_YEAR))
        end_year = least("end_year", lit(LAST_YEAR))
        can_match = all_not_null(*DIMENSIONS, "start_year", "end_year") & (
            start_year <= end_year
        )
        # All filters that cannot match share one view with an empty year range, so no join key is null.
        column_specs = zip(
            FILTER_COLUMNS,
            [*map(col, DIMENSIONS), start_year, end_year],
            ["", "", "", 1, 0],
        )
        self._filters = filters_df.select(
            "filter_id",
            *(
                when(can_match, value).otherwise(sentinel).alias(name)
                for name, value, sentinel in column_specs
            ),
        )
        self._views = self._filters.select(*FILTER_COLUMNS).distinct()
        self._few_filters = fits_broadcast(self._filters)
        scopes_df = self._filters.select(*SCOPE_COLUMNS).distinct()
        self._few_scopes = (
            scopes_df if self._few_filters or fits_broadcast(scopes_df) else None
        )

    def kpis(self, df: DataFrame) -> DataFrame:
        """Return the KPI card for every filter, including filters that match no rows."""
        date_range = concat(
            col("first_date").cast("string"),
            lit(" to "),
            col("last_date").cast("string"),
        )
        cards_df = self._kpis(_aggregate_yearly(df)).select(
            *FILTER_COLUMNS,
            "records",
            wording.format_integer("records").alias("records_label"),
            "markets",
            "commodities",
            lit(wording.CURRENCY).alias("currency"),
            coalesce(date_range, lit(wording.NO_DATA_MESSAGE)).alias("date_range"),
        )
        # Each aggregated row fans out to eight scopes.
        with limit_task_size(df, width=8):
            return stage(self._per_filter(cards_df), "kpis")

    def approximate_kpis(self, df: DataFrame, precision_bits: int = 14) -> DataFrame:
        """Return exact record counts, with market and commodity counts estimated by merging yearly HLL sketches.

        The standard error is about `1.04 / sqrt(2 ** precision_bits)`, 0.8% by default.
        """
        count_aliases = {"market": "markets", "commodity": "commodities"}
        yearly = self._scoped(_aggregate_yearly(df)).groupBy(*SCOPE_COLUMNS, "year")
        yearly = yearly.agg(
            F.sum("records").alias("records"),
            *(
                hll_sketch_agg(name, precision_bits).alias(name)
                for name in count_aliases
            ),
        )
        estimates = (
            hll_sketch_estimate(hll_union_agg(name)).alias(alias)
            for name, alias in count_aliases.items()
        )
        totals_df = (
            self._in_views(yearly)
            .groupBy(*FILTER_COLUMNS)
            .agg(F.sum("records").alias("records"), *estimates)
        )
        return self._per_filter(self._for_every_view(totals_df))

    def top_commodities(self, df: DataFrame) -> DataFrame:
        """Return the top ten commodities by record count for each filter."""
        return self._per_filter(self._top_commodities(_aggregate_yearly(df)))

    def category_prices(self, df: DataFrame) -> DataFrame:
        """Return the mean price per category for each filter, ranked from highest to lowest."""
        return self._per_filter(self._category_prices(_aggregate_yearly(df)))

    def monthly_trend(self, df: DataFrame) -> DataFrame:
        """Return the monthly mean price for each filter, omitting months with no rows."""
        monthly_df = self._totals(_to_row_metrics(df), "month_end")
        return self._per_filter(
            monthly_df.select(*FILTER_COLUMNS, "month_end", "records", _mean_price())
        )

    def current_against_predicted(self, scored_df: DataFrame) -> DataFrame:
        """Return the monthly mean current and predicted prices. Every input row must have a prediction."""
        monthly_df = self._totals(_to_row_metrics(scored_df), "month_end")
        predicted_price = (col("predicted_sum") / col("records")).alias(PREDICTED)
        current_price = _mean_price().alias("current_price")
        return self._per_filter(
            monthly_df.select(
                *FILTER_COLUMNS, "month_end", "records", current_price, predicted_price
            )
        )

    def panels(self, scored_df: DataFrame) -> DataFrame:
        """Return all five panels as (panel, item, value, predicted), with a placeholder message for empty panels.

        `scored_df` is a materialized table with the `PANEL_INPUTS` of all reference rows. The prediction is null
        where a feature is missing.
        """
        metrics_df = _to_row_metrics(scored_df)
        yearly_df = stage(_aggregate_metrics(metrics_df, *DIMENSIONS, "year"), "cells")
        return self._panels(
            yearly_df,
            _aggregate_metrics(self._scoped(metrics_df), *SCOPE_COLUMNS, *_MONTH_KEYS),
        )

    def panels_from(self, yearly_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
        """Like `panels`, but use the stored output of `compute_panel_totals` instead of scanning reference rows."""
        return self._panels(yearly_df, self._requested(monthly_df))

    def _panels(self, yearly_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
        is_empty = col("records") == 0
        has_no_predictions = ~is_empty & (col("scored_records") == 0)
        scored_means = [
            try_divide(sum_col, "scored_records")
            for sum_col in ("scored_price_sum", "predicted_sum")
        ]
        panel_dfs = [
            explode_panel_items(
                self._kpis(yearly_df),
                *(item("kpis", lit(name), col(name)) for name in KPI_COUNTS),
                *(
                    when(is_empty, item(panel, lit(wording.NO_DATA_MESSAGE)))
                    for panel in CHART_PANELS
                ),
                when(
                    has_no_predictions,
                    item("current_vs_predicted", lit(wording.NO_COMPLETE_ROWS_MESSAGE)),
                ),
            ),
            explode_panel_items(
                self._top_commodities(yearly_df),
                item("top_commodities", col("commodity"), col("records")),
            ),
            explode_panel_items(
                self._category_prices(yearly_df),
                item("category_prices", col("category"), col("mean_price")),
            ),
            explode_panel_items(
                _aggregate_metrics(
                    self._in_views(monthly_df), *FILTER_COLUMNS, "month_end"
                ),
                item("monthly_trend", col("month_end"), _mean_price()),
                when(
                    col("scored_records") > 0,
                    item("current_vs_predicted", col("month_end"), *scored_means),
                ),
            ),
        ]
        return self._per_filter(functools.reduce(DataFrame.unionByName, panel_dfs))

    def _kpis(self, yearly_df: DataFrame) -> DataFrame:
        """Compute the metrics for each view, including exact distinct counts of markets and commodities.

        A value is counted only in the first year it appears within a view's range, i.e. the year whose previous
        occurrence falls before the range. Tracking that previous year makes distinct counts additive, so
        values can be aggregated before the join instead of being duplicated for every view.
        """
        stack_expr = "stack(2, true, market, false, commodity) AS (is_market, name)"
        unpivoted_df = _aggregate_metrics(
            self._scoped(yearly_df).selectExpr("*", stack_expr),
            *SCOPE_COLUMNS,
            "is_market",
            "name",
            "year",
        )
        previous_year = lag("year", 1, 0).over(
            Window.partitionBy(*SCOPE_COLUMNS, "is_market", "name").orderBy("year")
        )
        by_year_pair = unpivoted_df.withColumn("year_before", previous_year).groupBy(
            *SCOPE_COLUMNS, "is_market", "year", "year_before"
        )
        by_year_pair = by_year_pair.agg(
            *_metric_aggregates(unpivoted_df), count("name").alias("names")
        )

        first_seen_count = when(col("year_before") < col("start_year"), col("names"))
        metric_cols = [
            name
            for name in by_year_pair.columns
            if name in yearly_df.columns and name != "year"
        ]
        # Unpivoting emits a market row and a commodity row; take metrics from the market row to avoid double counting.
        view_metrics_df = self._in_views(by_year_pair).withColumns(
            {name: when(col("is_market"), col(name)) for name in metric_cols}
        )
        totals_df = view_metrics_df.groupBy(*FILTER_COLUMNS).agg(
            *_metric_aggregates(view_metrics_df),
            F.sum(when(col("is_market"), first_seen_count)).alias("markets"),
            F.sum(when(~col("is_market"), first_seen_count)).alias("commodities"),
        )
        return self._for_every_view(totals_df)

    def _top_commodities(self, yearly_df: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*FILTER_COLUMNS).orderBy(desc("records"), "commodity")
        )
        ranked_df = self._totals(yearly_df, "commodity").select(
            *FILTER_COLUMNS, rank.alias("rank"), "commodity", "records"
        )
        return ranked_df.filter(col("rank") <= TOP_COMMODITIES)

    def _category_prices(self, yearly_df: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*FILTER_COLUMNS).orderBy(desc("mean_price"), "category")
        )
        return (
            self._totals(yearly_df, "category")
            .select(*FILTER_COLUMNS, "category", _mean_price())
            .withColumn("rank", rank)
        )

    def _totals(self, metrics_df: DataFrame, group_col: str) -> DataFrame:
        """Aggregate metrics by view and non-null value of `group_col`."""
        scope_totals_df = _aggregate_metrics(
            self._scoped(metrics_df.filter(all_not_null(group_col))),
            *SCOPE_COLUMNS,
            "year",
            group_col,
        )
        return _aggregate_metrics(
            self._in_views(scope_totals_df), *FILTER_COLUMNS, group_col
        )

    def _scoped(self, metrics_df: DataFrame) -> DataFrame:
        return self._requested(_explode_scopes(metrics_df))

    def _requested(self, scoped_df: DataFrame) -> DataFrame:
        """Drop unrequested scopes before the shuffle, if the requested scopes are small enough to broadcast."""
        if self._few_scopes is None:
            return scoped_df
        return scoped_df.join(
            broadcast(self._few_scopes), list(SCOPE_COLUMNS), "left_semi"
        )

    def _in_views(self, scope_totals_df: DataFrame) -> DataFrame:
        in_range = col("year").between(col("start_year"), col("end_year"))
        return scope_totals_df.join(self._views, list(SCOPE_COLUMNS)).filter(in_range)

    def _for_every_view(self, totals_df: DataFrame) -> DataFrame:
        return self._views.join(totals_df, list(FILTER_COLUMNS), "left").fillna(
            0, subset=list(KPI_COUNTS)
        )

    def _per_filter(self, results_df: DataFrame) -> DataFrame:
        """Join each view's results back to its filters. Many filters can share one view, so the join may be skewed."""
        if self._few_filters:
            joined_df = results_df.join(broadcast(self._filters), list(FILTER_COLUMNS))
        else:
            joined_df = salted_join(self._filters, results_df, FILTER_COLUMNS)
        return joined_df.select(
            "filter_id",
            *(name for name in results_df.columns if name not in FILTER_COLUMNS),
        )


def item(
    panel: str,
    label: Column,
    value: Column | None = None,
    predicted: Column | None = None,
) -> Column:
    """Build the struct for a single panel item."""
    numeric_fields = lit(value).cast("double").alias("value"), lit(predicted).cast(
        "double"
    ).alias("predicted")
    return struct(
        lit(panel).alias("panel"), label.cast("string").alias("item"), *numeric_fields
    )


def explode_panel_items(
    df: DataFrame, *items: Column, keys: Sequence[str] = FILTER_COLUMNS
) -> DataFrame:
    """Explode each input row into one row per non-null panel item."""
    return df.select(*keys, inline(array(*items))).filter(all_not_null("panel"))


def build_filter_options(df: DataFrame) -> DataFrame:
    """Build the sorted option lists for the dashboard and the form. Dashboard dimension lists start with 'All'."""
    values_df = df.unpivot(
        [], [*DIMENSIONS, col("year").cast("string").alias("year")], "source", "value"
    )
    numbered_df = with_row_number(
        values_df.filter(all_not_null("value")).distinct(),
        ["source"],
        ["value"],
        "position",
    )
    list_names_expr = "if(source IN ('commodity', 'market'), array(source, 'form_' || source), array(source))"
    options_df = numbered_df.selectExpr(
        f"explode({list_names_expr}) AS list_name", "int(position) AS position", "value"
    )
    wildcard_options_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(DIMENSIONS))), lit(0), lit(ALL)
    )
    return options_df.union(wildcard_options_df)


def opening_figures(df: DataFrame) -> DataFrame:
    """Return a single row with the initial view's metrics and the prediction form's default values."""
    overview_df = _aggregate_yearly(df).agg(
        coalesce(F.sum("records"), lit(0)).alias("records"),
        count_distinct("market").alias("markets"),
        count_distinct("commodity").alias("commodities"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("year").alias("start_year"),
        F.max("year").alias("end_year"),
        F.min("commodity").alias("default_commodity"),
        F.min("market").alias("default_market"),
    )
    medians = column_quantiles(df, list(FORM_MEDIANS), {"median": 0.5})
    return overview_df.withColumns(
        {
            alias: lit(*medians[name]).cast("double")
            for name, alias in FORM_MEDIANS.items()
        }
    )
