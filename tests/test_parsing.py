import datetime
import math
import sys

import pytest

from stallwatch.errors import ColumnError
from stallwatch.functions.parsing import MISSING_MARKERS, WHITESPACE
from stallwatch.operators import cleaning
from stallwatch.schema import require_columns, standardise_names

# The malformed values are synthetic test data.
PARSING_CASES = {
    "date": {
        "2011-02-15": datetime.date(2011, 2, 15),
        "\t2011-2-5\xa0": datetime.date(2011, 2, 5),
        "2012-02-29": datetime.date(2012, 2, 29),
        "1678-01-01": datetime.date(1678, 1, 1),
        "2261-12-31": datetime.date(2261, 12, 31),
        **dict.fromkeys(
            [
                "2011",
                "2011-02",
                "2011-02-30",
                "2011-13-01",
                "2011-00-10",
                "0211-02-15",
                "1677-12-31",
            ]
        ),
        **dict.fromkeys(
            [
                "2262-01-01",
                "15/02/2011",
                "2011-02-15 10:00:00",
                "2011-02-15T",
                "+2011-02-15",
                "#date",
                "",
            ]
        ),
    },
    "double": {
        " 12 ": 12.0,
        "+1.5": 1.5,
        "-900": -900.0,
        "5.": 5.0,
        ".5": 0.5,
        "1.7312E+03": 1731.2,
        "1e-999": 0.0,
        "0" * 400 + "7": 7.0,
        "inf": math.inf,
        "+Infinity": math.inf,
        "-INF": -math.inf,
        **dict.fromkeys(
            [
                "1,200",
                "12d",
                "12f",
                "0x10",
                "0x1p3",
                "1_000",
                "1e999",
                "9" * 400,
                "1e",
                "1.2.3",
                ".",
                "-",
            ]
        ),
        **dict.fromkeys(["NaN", "NAN", "+nan", "infinit", "١٢", "1 2", "--1", ""]),
    },
    "bigint": {
        "704": 704,
        "00704": 704,
        "704.0": 704,
        "+704.": 704,
        "7.04e2": 704,
        "70400e-2": 704,
        "1e3": 1000,
        "-0.0": 0,
        "0e999999999999": 0,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "704." + "0" * 60: 704,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e19",
                "704.5",
                "7.04e1",
                "704.00000000000000000000001",
                "1e-999999999",
            ]
        ),
        **dict.fromkeys(["1e999999999999", "inf", "tbd", "704L", ".", ""]),
    },
    "string": {
        "\u3000 Old  Mill\r\n": "Old  Mill",
        "\x85é ": "é",
        "é": "é",
        "a\nb": "a\nb",
        "\u200bx": "\u200bx",
        "\x00x\x01": "\x00x\x01",
        "~": "~",
        "na": "na",
        "NONE": "NONE",
        **dict.fromkeys([*MISSING_MARKERS, " NA\t", WHITESPACE]),
    },
}


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_cast_fields_parses_valid_values_and_nulls_invalid_ones(spark, kind):
    expected = {**PARSING_CASES[kind], None: None}
    raw_df = spark.createDataFrame(
        [(text, text) for text in expected], "sent string, value string"
    )
    assert dict(cleaning.cast_fields(raw_df, {"value": kind}).collect()) == expected


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITESPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_column_names_are_standardised(spark):
    df = spark.range(1).selectExpr("1", "2", "3").toDF(" Market Id ", "PRICE", "a  b")
    assert standardise_names(df).columns == ["market_id", "price", "a__b"]
    with pytest.raises(ColumnError, match="more than once: price"):
        standardise_names(df.toDF("price", " Price", "date"))


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(
        ColumnError, match="the export lacks required columns: date, price"
    ):
        require_columns(spark.range(1), ["date", "id", "price"], "the export")
