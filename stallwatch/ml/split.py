"""Time-based split: models are trained on earlier rows and evaluated on later ones."""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from stallwatch.operators.ordered import with_row_number, with_running_total
from stallwatch.operators.statistics import aggregate_per_column

SplitPoint = tuple[datetime.date, int]


@dataclass(frozen=True)
class TimeSplit:
    """Consecutive fit, validation and test sets, ordered by date and line number. Train is fit plus validation.

    Only the two split points are stored, so selecting a subset is a simple filter that is pushed down to the scan.
    """

    fit_rows: int
    train_rows: int
    first_validation: SplitPoint | None
    first_test: SplitPoint | None

    @classmethod
    def of(
        cls, df: DataFrame, train_fraction: Fraction = Fraction(4, 5)
    ) -> "TimeSplit":
        """Split after exactly `train_fraction` of the rows, rounded down, then split the training set the same way.

        Daily row counts locate the one or two boundary dates, so only the rows on those dates need sorting.
        """
        daily_counts = df.groupBy("date").agg(count("*").alias("rows"))
        daily_counts = with_running_total(
            daily_counts, [], ["date"], col("rows"), "up_to"
        )
        daily_counts = daily_counts.withColumn(
            "total", daily_counts.agg(F.sum("rows")).scalar()
        ).selectExpr(
            "date",
            "up_to",
            "up_to - rows AS before",
            f"total * {train_fraction.numerator} div {train_fraction.denominator} AS train_rows",
            f"train_rows * {train_fraction.numerator} div {train_fraction.denominator} AS fit_rows",
        )
        contains_boundary = "fit_rows BETWEEN before AND up_to - 1 OR train_rows BETWEEN before AND up_to - 1"
        boundary_days = daily_counts.filter(contains_boundary).collect()
        if not boundary_days:
            return cls(0, 0, None, None)
        fit_rows = boundary_days[0].fit_rows
        train_rows = boundary_days[0].train_rows
        candidates_df = df.filter(
            col("date").isin([day.date for day in boundary_days])
        ).select("date", "line_no")
        day_offset = coalesce(
            *(when(col("date") == day.date, day.before) for day in boundary_days)
        )
        numbered_df = with_row_number(
            candidates_df, ["date"], ["line_no"], "nth"
        ).withColumn("cut", day_offset + col("nth") - 1)
        boundary_rows = numbered_df.filter(
            col("cut").isin(fit_rows, train_rows)
        ).collect()
        split_points = {row.cut: (row.date, row.line_no) for row in boundary_rows}
        return cls(
            fit_rows,
            train_rows,
            split_points.get(fit_rows),
            split_points.get(train_rows),
        )

    @classmethod
    def from_notes(cls, metadata: Mapping[str, Any]) -> "TimeSplit":
        split_points = (
            point and (datetime.date.fromisoformat(point[0]), point[1])
            for point in metadata["cuts"]
        )
        return cls(metadata["fit_rows"], metadata["train_rows"], *split_points)

    def notes(self) -> dict[str, Any]:
        """Return the split as JSON-serializable metadata."""
        split_points = [
            point and (point[0].isoformat(), point[1])
            for point in (self.first_validation, self.first_test)
        ]
        return {
            "fit_rows": self.fit_rows,
            "train_rows": self.train_rows,
            "cuts": split_points,
        }

    def is_fit(self) -> Column:
        return _is_before(self.first_validation)

    def is_train(self) -> Column:
        return _is_before(self.first_test)

    def is_validation(self) -> Column:
        return self.is_train() & ~self.is_fit()

    def is_test(self) -> Column:
        return ~self.is_train()

    def side(self) -> Column:
        """Return a `split` column that labels each row 'train' or 'test'."""
        return when(self.is_train(), "train").otherwise("test").alias("split")

    def summary(self, df: DataFrame) -> DataFrame:
        """Return the row count and date range of each of the four subsets."""
        subsets = {
            "train": self.is_train(),
            "test": self.is_test(),
            "fit": self.is_fit(),
            "validation": self.is_validation(),
        }
        dates_df = df.select(
            *(
                when(condition, col("date")).alias(name)
                for name, condition in subsets.items()
            )
        )
        return aggregate_per_column(
            dates_df,
            subsets,
            "subset",
            records="count({0})",
            first_date="min({0})",
            last_date="max({0})",
        )


def _is_before(split_point: SplitPoint | None) -> Column:
    if split_point is None:
        return lit(True)
    date, line_no = split_point
    return (col("date") < date) | ((col("date") == date) & (col("line_no") < line_no))
