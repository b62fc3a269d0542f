"""Feature encoding: eleven standardised numeric features, followed by one-hot encoded categorical features.

The number of markets grows with the data, so the vocabulary is a lookup table that is joined rather than collected.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
)

from stallwatch.functions.numbers import sql_double
from stallwatch.operators.ordered import with_row_number
from stallwatch.operators.skew import fits_broadcast, lookup_join
from stallwatch.operators.statistics import aggregate_per_column
from stallwatch.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET
from stallwatch.sources.published import Version
from stallwatch.sources.scratch import stage

# Sentinel for null, which is its own category. It is a missing-value marker, so no parsed string can collide with it.
MISSING_CATEGORY = "nan"
SCALED_COLUMNS = (*NUMERIC_FEATURES, TARGET)
FIRST_CATEGORY_SLOT = len(NUMERIC_FEATURES)


def fill_missing_category(name: str) -> Column:
    """Replace nulls in a categorical column with `MISSING_CATEGORY`."""
    return coalesce(name, lit(MISSING_CATEGORY)).alias(name)


def _unpivot_categorical_features(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the categorical features into (feature, value) rows."""
    return df.unpivot(
        list(id_cols),
        list(map(fill_missing_category, CATEGORICAL_FEATURES)),
        "feature",
        "value",
    )


def scaler_statistics(train_df: DataFrame) -> DataFrame:
    """Compute the mean and scale (population stddev, or 1 if constant) of each numeric feature and the target."""
    return aggregate_per_column(
        train_df,
        SCALED_COLUMNS,
        "column_name",
        value_count="count({0})",
        mean="if(min({0}) = max({0}), double(min({0})), avg({0}))",
        scale="if(min({0}) = max({0}), 1D, stddev_pop({0}))",
    )


def category_vocabulary(train_df: DataFrame) -> DataFrame:
    """Assign a one-hot slot to each categorical value, ordered by feature and then code point, with nulls last."""
    counts = (
        _unpivot_categorical_features(train_df)
        .groupBy("feature", "value")
        .agg(count("*").alias("train_rows"))
    )
    order_by = [
        array_position(lit(list(CATEGORICAL_FEATURES)), col("feature")),
        col("value") == MISSING_CATEGORY,
        "value",
    ]
    slot = (col("nth") + FIRST_CATEGORY_SLOT - 1).cast("int").alias("slot")
    return with_row_number(counts, [], order_by, "nth").select(slot, *counts.columns)


def encoded_width(train_df: DataFrame) -> int:
    """Return the size of the feature vector for this training set."""
    return (
        FIRST_CATEGORY_SLOT + _unpivot_categorical_features(train_df).distinct().count()
    )


def find_unseen_categories(df: DataFrame, is_train: Column) -> DataFrame:
    """Return the categorical values that never occur in the training set."""
    grouped = _unpivot_categorical_features(
        df.withColumn("seen", is_train), "seen", "date"
    ).groupBy("feature", "value")
    aggregates = count("*").alias("test_rows"), F.min("date").alias("first_date")
    return (
        grouped.agg(*aggregates, bool_or("seen").alias("seen"))
        .filter(~col("seen"))
        .drop("seen")
    )


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each column's mean and scale. Both are None for a column with no values."""

    statistics: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def of(cls, statistics: DataFrame) -> "Scaler":
        """Build a scaler by collecting the twelve rows returned by `scaler_statistics`."""
        return cls(
            {row.column_name: (row.mean, row.scale) for row in statistics.collect()}
        )

    def sql(self, name: str) -> str:
        """Return a SQL expression that standardises the column."""
        mean, scale = map(sql_double, self.statistics[name])
        return f"try_divide({name} - {mean}, {scale})"

    def filled_sql(self, name: str) -> str:
        """Like `sql`, but impute missing values (such as coordinates) with the mean."""
        return f"coalesce(nanvl({self.sql(name)}, 0D), 0D)"

    def scaled(self, name: str) -> Column:
        return expr(self.sql(name)).alias(f"{name}_scaled")

    def unscaled(self, name: str, scaled: Column) -> Column:
        """Convert standardised values back to the original units of the named column."""
        mean, scale = self.statistics[name]
        return scaled * scale + mean


@dataclass(frozen=True)
class Encoding:
    """Preprocessing state (scaler and vocabulary) fitted on the training set."""

    scaler: Scaler
    vocabulary: DataFrame
    width: int
    train_rows: int

    @classmethod
    def learn(cls, train_df: DataFrame) -> "Encoding":
        vocabulary = stage(category_vocabulary(train_df), "vocabulary")
        n_slots, n_values = vocabulary.agg(count("*"), F.sum("train_rows")).first()
        train_rows = (n_values or 0) // len(CATEGORICAL_FEATURES)
        return cls(
            Scaler.of(scaler_statistics(train_df)),
            vocabulary,
            FIRST_CATEGORY_SLOT + n_slots,
            train_rows,
        )

    @classmethod
    def saved_in(cls, spark: SparkSession, version: Version) -> "Encoding":
        """Load an encoding from a published version's `vocabulary` table and `notes` metadata."""
        metadata = version.notes
        vocabulary = spark.read.parquet(f"{version.folder}/vocabulary")
        return cls(
            Scaler(metadata["scaler"]),
            vocabulary,
            metadata["width"],
            metadata["train_rows"],
        )

    def notes(self) -> dict[str, object]:
        """Return all fields except the vocabulary as JSON-serialisable metadata."""
        return {
            "scaler": self.scaler.statistics,
            "width": self.width,
            "train_rows": self.train_rows,
        }

    def repeatable(self) -> "Encoding":
        """Return a copy with the statistics rounded to remove floating-point noise caused by summation order.

        Otherwise, a price exactly on a split threshold could go left in one run and right in the next.
        """
        rounded = {}
        for name, stats in self.scaler.statistics.items():
            digits = 12 if name == TARGET else 8
            rounded[name] = tuple(
                None if value is None else float(f"{value:.{digits}g}")
                for value in stats
            )
        return replace(self, scaler=Scaler(rounded))

    def with_one_slots(self, df: DataFrame) -> DataFrame:
        """Add `one_slots`, the row's active one-hot indices in ascending order. Unseen categories are omitted."""
        encoded = df
        can_broadcast = fits_broadcast(self.vocabulary)
        for name in CATEGORICAL_FEATURES:
            lookup = self.vocabulary.filter(col("feature") == name).selectExpr(
                "value AS _value", f"slot AS _{name}"
            )
            encoded = encoded.withColumn("_value", fill_missing_category(name))
            if can_broadcast:
                encoded = encoded.join(broadcast(lookup), "_value", "left")
            else:
                encoded = lookup_join(encoded, lookup, ["_value"], "left")
        one_hot_indices = array_compact(
            array(*(f"_{name}" for name in CATEGORICAL_FEATURES))
        )
        return encoded.select(*df.columns, one_hot_indices.alias("one_slots"))

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the sparse feature vector as `vector_size`, `numeric_values` (nulls preserved) and `one_slots`."""
        scaled = array(*map(self.scaler.scaled, NUMERIC_FEATURES))
        return self.with_one_slots(df).withColumns(
            {"vector_size": lit(self.width), "numeric_values": scaled}
        )

    def slot_names(self) -> DataFrame:
        """Return a human-readable `feature` name for each `slot`."""
        numeric = posexplode(lit([f"num__{name}" for name in NUMERIC_FEATURES]))
        categorical = self.vocabulary.selectExpr(
            "slot", "concat('cat__', feature, '_', value) AS feature"
        )
        return categorical.union(
            self.vocabulary.sparkSession.range(1, numPartitions=1).select(numeric)
        )
