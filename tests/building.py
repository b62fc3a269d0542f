"""Test data builders. All names, prices and corrupted values are synthetic."""

import csv
import datetime
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stallwatch.schema import REQUEST_PRICE_COLUMNS, INPUT_TABLES, PRICE_FIELDS

START_TIME = datetime.datetime(2025, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_LINE = {
    "date": "2020-01-15",
    "admin1": "North",
    "admin2": "Hills",
    "market": "Old Mill",
    "market_id": "1",
    "latitude": "1.5",
    "longitude": "30.25",
    "category": "staple grains",
    "commodity": "Millet",
    "commodity_id": "7",
    "unit": "KG",
    "priceflag": "observed",
    "pricetype": "Retail",
    "currency": "UGX",
    "price": "100",
    "usdprice": "0.03",
}


def line(**overrides: object) -> dict:
    """Build a valid retail food price line and apply the given field overrides."""
    return _DEFAULT_LINE | overrides


def month(offset: int) -> str:
    """Return the ISO date for the 15th of the month `offset` months after January 2018."""
    return f"{2018 + offset // 12}-{offset % 12 + 1:02d}-15"


def make_series(prices: Iterable[object], **overrides: object) -> list[dict]:
    """Build a monthly series with one line per price."""
    return [
        line(date=month(i), price=price if price is None else str(price), **overrides)
        for i, price in enumerate(prices)
    ]


def with_line_metadata(lines: Iterable[Mapping]) -> list[dict]:
    """Add `line_no` and `received_at` to each line, preserving any existing values."""
    return [
        {"line_no": i, "received_at": START_TIME + datetime.timedelta(hours=i), **row}
        for i, row in enumerate(lines, 1)
    ]


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in INPUT_TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def raw_prices(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    return table(spark, "raw_prices", with_line_metadata(lines))


def write_file(path: Path, table_name: str, rows: Sequence[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all five input tables to the folder and return its path. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        write_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def to_csv_text(
    lines: Iterable[Mapping],
    columns: Sequence[str] = tuple(PRICE_FIELDS),
    **dialect: object,
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(lines)
    return buffer.getvalue()


def make_deliveries(contents: Iterable[str | None]) -> list[dict]:
    return [
        {
            "file_id": i,
            "file_name": "prices.csv",
            "delivered_at": START_TIME + datetime.timedelta(days=i),
            "content": content,
        }
        for i, content in enumerate(contents, 1)
    ]


def make_dirty_lines(count: int, seed: int) -> list[dict]:
    """Generate skewed, dirty lines in random order. One series holds over a third of them, mostly on a single date."""
    rng, lines = random.Random(seed), []

    def maybe_corrupt(value: object, *dirty_values: object) -> object:
        return rng.choice(dirty_values) if rng.random() < 0.08 else value

    while len(lines) < count:
        if lines and rng.random() < 0.1:
            original = rng.choice(lines)
            lines.append(
                original | {"price": original["price"] and f" {original['price']}\t"}
            )
            continue
        is_hot_key = rng.random() < 0.4
        commodity, market = (
            (0, 0) if is_hot_key else (rng.randrange(12), rng.randrange(3))
        )
        date = month(30 if is_hot_key and rng.random() < 0.7 else rng.randrange(40))
        price = f"{(commodity + 1) * 100 + rng.random() * 60:.3f}"
        lines.append(
            line(
                date=maybe_corrupt(
                    date, None, "2019", "2019-02-30", "15/02/2019", "2019-2-5", "NA"
                ),
                admin2=maybe_corrupt("Hills", None, "Plain"),
                market=maybe_corrupt(
                    ["Old Mill", "All", 'Düne, "East"\nGate'][market],
                    None,
                    " Old Mill\xa0",
                    "OLD MILL",
                ),
                market_id=maybe_corrupt(
                    str(2**40 + market), None, "tbd", f"{2**40 + market}.0"
                ),
                latitude=maybe_corrupt("1.5", None, "inf", "1,5"),
                category=maybe_corrupt(
                    ["staple grains", "roots", "Ölsaat"][commodity % 3],
                    None,
                    "Non-Food",
                    "All",
                ),
                commodity=maybe_corrupt(
                    f"Crop {commodity}", None, "N/A", "crop 0", "\U0001f33e", "～"
                ),
                commodity_id=maybe_corrupt(str(commodity), None, f"00{commodity}"),
                unit=maybe_corrupt("KG", None, "kg"),
                pricetype=maybe_corrupt("Retail", None, "RETAIL", "Wholesale"),
                price=maybe_corrupt(
                    price, None, "0", "-5", "inf", "1,200", f"{float(price) * 10:.3f}"
                ),
            )
        )
    arrival_times = (
        START_TIME + datetime.timedelta(days=rng.randrange(240)) for _ in lines
    )
    rows = with_line_metadata(
        {**row, "received_at": received_at}
        for row, received_at in zip(lines, arrival_times)
    )
    return rng.sample(rows, len(rows))


def make_dirty_inputs(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = make_dirty_lines(900, seed)
    headers = [
        rng.sample(list(PRICE_FIELDS), rng.choice([16, 16, 16, 15, 14]))
        for _ in range(12)
    ]
    contents = [to_csv_text(rng.sample(lines, 60), header) for header in headers]
    revisions = [
        {
            **row,
            "revision_id": i,
            "line_no": rng.choice([3, rng.randrange(1, 950)]),
            "revised_at": START_TIME + datetime.timedelta(days=rng.randrange(3)),
            "withdrawn": rng.choice([True, False, False, None]),
        }
        for i, row in enumerate(make_dirty_lines(90, seed + 1))
    ]
    dimensions = {
        "category": ["staple grains", "roots", None, "all"],
        "commodity": ["Crop 0", "Crop 1", "crop 0", None],
        "market": ["Old Mill", 'Düne, "East"\nGate', " Old Mill", None],
    }
    requests = [
        {
            "request_id": i,
            "requested_at": START_TIME + datetime.timedelta(minutes=i),
            **{
                name: rng.choice([*dimensions[name][:2] * 4, *dimensions[name], "All"])
                for name in ("commodity", "market")
            },
            **{
                name: (
                    rng.choice(
                        [0.0, -0.3, 2.5, -1500.5, 1e15, None, math.nan, math.inf]
                    )
                    if rng.random() < 0.2
                    else rng.uniform(90, 900)
                )
                for name in REQUEST_PRICE_COLUMNS
            },
        }
        for i in range(120)
    ]
    filters = [
        {
            "filter_id": i,
            "requested_at": START_TIME,
            **{
                name: rng.choice(["All"] * 6 + values)
                for name, values in dimensions.items()
            },
            "start_year": rng.choice(
                [-(2**31), 2018, 2018, 2018, 2019, 2020, 2021, None]
            ),
            "end_year": rng.choice([2**31 - 1, 2021, 2021, 2021, 2020, 2019, None]),
        }
        for i in range(300)
    ]
    return {
        "raw_prices": lines,
        "price_files": make_deliveries(
            [
                *contents,
                contents[0],
                contents[1] + "," * 20,
                None,
                "",
                "date,price,Price\n",
            ]
        ),
        "price_revisions": revisions + revisions[:10],
        "prediction_requests": requests + requests[:1] * 40,
        "dashboard_filters": filters,
    }
