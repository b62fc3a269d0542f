"""Lenient parsers that convert a named column of dirty strings to typed values, returning null for invalid input.

Spark's built-in casts are too permissive ('2011' as a date, '12d' as a number), so each cast is guarded by a
regex. These expressions run on every field of every row, so each tries a fast path for the common case first.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Missing-value markers found in exports from spreadsheets and data tools. Matching is case-sensitive.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Dates outside these years are treated as typos. The range also bounds the size of tables with one row per date.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_DATE_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_DECIMAL_PATTERN = r"[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?"
_INFINITY_PATTERN = r"[+-]?(?i:inf|infinity)"


def _full_match_pattern(pattern: str) -> str:
    """Build an anchored SQL regex literal for `pattern` that allows surrounding whitespace."""
    return rf"r'\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z'"


def _sql_string_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _trim_sql(name: str) -> str:
    return f"btrim({name}, '{WHITESPACE}')"


def read_text(name: str) -> Column:
    """Trim whitespace, returning null if the result is empty or a missing-value marker."""
    is_trimmed = f"{name} >= '!' AND {name} < '~' AND substring({name}, -1, 1) NOT IN ({_sql_string_list(WHITESPACE)})"
    return expr(
        f"""
        CASE WHEN {is_trimmed} AND {name} NOT IN ({_sql_string_list(MISSING_MARKERS)}) THEN {name}
             WHEN {_trim_sql(name)} NOT IN ({_sql_string_list(MISSING_MARKERS)}) THEN {_trim_sql(name)} END"""
    )


def parse_date(name: str) -> Column:
    """Parse a valid calendar date in year-month-day format."""
    in_range = f"BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR + 1}'"
    return expr(
        f"""
        CASE WHEN {name} NOT RLIKE {_full_match_pattern(_DATE_PATTERN)} THEN NULL
             WHEN {name} {in_range} AND substring({name}, -1, 1) <= '9' THEN try_cast({name} AS DATE)
             WHEN {_trim_sql(name)} {in_range} THEN try_cast({_trim_sql(name)} AS DATE) END"""
    )


def parse_double(name: str) -> Column:
    """Parse a decimal number or an infinity literal. Values that overflow a double become null."""
    cast_sql = f"try_cast({_trim_sql(name)} AS DOUBLE)"
    return expr(
        rf"""
        CASE WHEN {name} RLIKE r'\A-?[0-9.]{{1,300}}+\z' THEN try_cast({name} AS DOUBLE)
             WHEN {name} RLIKE {_full_match_pattern(_DECIMAL_PATTERN)} AND abs({cast_sql}) < double('infinity')
               OR {name} RLIKE {_full_match_pattern(_INFINITY_PATTERN)} THEN {cast_sql} END"""
    )


def parse_long(name: str) -> Column:
    """Parse a decimal number that represents a 64-bit integer, such as '00704', '704.0' or '7.04e2'.

    The integer check inspects the digits, because casting to double would make adjacent ids above 2**53 collide.
    """
    integer_part, fraction, exponent = (
        f"regexp_extract({name}, {_full_match_pattern(_DECIMAL_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    num_digits = f"length(trim(TRAILING '0' FROM {integer_part} || {fraction}))"
    return expr(
        rf"""
        CASE WHEN {name} RLIKE r'\A[0-9]++\z' THEN try_cast({name} AS BIGINT)
             WHEN {name} NOT RLIKE {_full_match_pattern(_DECIMAL_PATTERN)} THEN NULL
             WHEN {name} NOT RLIKE '^[^eE]*[1-9]' THEN 0
             WHEN {num_digits} - length({integer_part}) <= coalesce(try_cast({exponent} AS DOUBLE), 0)
             THEN try_cast(try_cast({_trim_sql(name)} AS DECIMAL(38, 0)) AS BIGINT) END"""
    )


def parse_as(name: str, data_type: str) -> Column:
    """Parse a string column as one of the data types used in the table schemas."""
    if data_type == "int":
        return parse_long(name).try_cast("int")
    return {
        "string": read_text,
        "date": parse_date,
        "double": parse_double,
        "bigint": parse_long,
    }[data_type](name)
