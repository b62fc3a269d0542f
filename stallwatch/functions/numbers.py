"""Numeric expressions that return null where plain arithmetic would produce infinity, NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. NaN is false because Spark orders it above infinity; null stays null."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(is_finite(number), number)


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike `dropna`, this predicate is pushed down to Parquet scans."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def all_finite(*col_names: str) -> Column:
    """Return true if all given columns are finite, and false or null otherwise."""
    return expr(
        " AND ".join(
            f"abs(double(`{name}`)) < double('infinity')" for name in col_names
        )
    )


def sql_double(number: float | None) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return "double(NULL)" if number is None else f"double('{number!r}')"
