import json
import random

import duckdb
import pyarrow as pa
import pytest

from stallwatch.errors import (
    MalformedCsvError,
    ColumnError,
    ConcurrentWriteError,
    MissingInputError,
)
from stallwatch.plans import preparation
from stallwatch.schema import ML_READY_SCHEMA, REFERENCE_SCHEMA, REQUIRED_FIELDS
from stallwatch.session import override_conf
from stallwatch.sources import csv_files, files, keyed_table, published, scratch, tables
from stallwatch.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from tests.building import to_csv_text, line, make_series


class SimulatedFailure(Exception):
    pass


def test_uncommitted_output_is_never_read(spark, tmp_path):
    path = str(tmp_path / "new" / "output")

    def fail_before_commit():
        with pytest.raises(SimulatedFailure), published.publish_version(
            spark, path
        ) as draft:
            spark.range(9).write.parquet(draft.folder)
            raise SimulatedFailure

    fail_before_commit()
    with pytest.raises(MissingInputError, match=path):
        published.read_table(spark, path)
    first_df = published.write_table(spark.range(1), path)
    fail_before_commit()
    assert published.read_table(spark, path).count() == 1
    published.write_table(spark.range(2), path)
    assert (first_df.count(), published.read_table(spark, path).count()) == (1, 2)
    superseded = published.list_superseded_folders(spark, path)
    assert (
        len(superseded) == 3 and published.resolve_path(spark, path) not in superseded
    )


def test_concurrent_writer_that_commits_last_fails(spark, tmp_path):
    with pytest.raises(ConcurrentWriteError), published.publish_version(
        spark, str(tmp_path)
    ):
        published.write_table(spark.range(1), str(tmp_path))


def test_publishing_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    published.write_table(spark.range(1), str(tmp_path))
    csv_files.write_csv(spark.range(3), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"
    assert tables.read_stored(spark, str(tmp_path)).count() == 3


def test_latest_version_lookup_avoids_directory_listing(spark, tmp_path, monkeypatch):
    (tmp_path / "_published").mkdir()
    for version in range(1, 3001):
        manifest = json.dumps({"number": version, "name": "folder", "notes": {}})
        (tmp_path / "_published" / f"{version:010d}.json").write_text(manifest)
    calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    monkeypatch.delattr(files, "_matches")
    assert (
        published.get_latest_version(spark, str(tmp_path)).number == 3000
        and len(calls) < 25
    )
    calls.clear()
    assert (
        published.get_latest_version(spark, str(tmp_path)).number == 3000
        and len(calls) == 2
    )


def test_retention_deletes_only_superseded_versions_created_in_its_scope(
    spark, tmp_path
):
    path = str(tmp_path)
    retention = published.Retention(spark, seconds=0)
    published.write_table(spark.range(1), path)
    table = KeyedTable(spark, f"{path}/merged", ["id"])
    with retention.watching():
        for count in range(2, 6):
            published.write_table(spark.range(count), path)
            table.merge(spark.range(count, count + 1))
    assert sorted(
        int(folder.name.split("-")[1]) for folder in tmp_path.glob("version-*")
    ) == [1, 5]
    assert (published.read_table(spark, path).count(), table.read().count()) == (5, 4)


def test_staged_tables_stay_in_checkpoint_folder_until_scope_exits(spark):
    with scratch.scope(spark):
        (staged_file,) = scratch.stage(
            spark.range(1, numPartitions=1), "numbers"
        ).inputFiles()
        assert scratch.checkpoint_folder(spark).removeprefix(
            "file:"
        ) in staged_file and files.exists(spark, staged_file)
    assert not files.exists(spark, staged_file)


@pytest.mark.parametrize("rewrite_share", [0.0, 1000.0])
def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch, rewrite_share
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 2)
    monkeypatch.setattr(keyed_table, "REWRITE_SHARE", rewrite_share)
    rng = random.Random(4)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch_id in range(6):
        changes = [
            {"key": key, "value": batch_id, TOMBSTONE_COLUMN: rng.random() < 0.3}
            for key in rng.sample(range(30), 12)
        ]
        table.merge(spark.createDataFrame(pa.Table.from_pylist(changes)))
        expected |= {
            change["key"]: None if change[TOMBSTONE_COLUMN] else batch_id
            for change in changes
        }
        assert sorted(table.read().collect()) == sorted(
            pair for pair in expected.items() if pair[1] is not None
        )
        assert max(map(len, table.version().notes["folders"].values())) <= 3
    superseded = published.list_superseded_folders(spark, str(tmp_path))
    assert superseded and not [
        file
        for file in table.read().inputFiles()
        if any(folder in file for folder in superseded)
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    strings = [
        "a,b",
        '"quoted"',
        'x""y',
        "two\nlines",
        "a\r\nb",
        "a\rb",
        "back\\slash\\",
        '\\"',
        "#1",
        "Ŋé\U0001f33e",
        None,
    ]
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -1e-7,
        2e23,
        1 / 3,
        1e7,
        -0.0,
        float("inf"),
        None,
        1.0,
    ]
    csv_files.write_csv(
        spark.createDataFrame(pa.table({"text": strings, "number": numbers})),
        str(tmp_path),
    )
    actual = (
        csv_files.read_csv(spark, str(tmp_path))
        .selectExpr("text", "double(number)")
        .collect()
    )
    assert dict(actual) == dict(zip(strings, numbers))


def test_csv_lines_are_numbered_in_file_order_across_splits_and_files(spark, tmp_path):
    lines = make_series(range(1, 301))
    header = ",".join(f" {name.replace('_', ' ').title()} " for name in REQUIRED_FIELDS)
    for name, part in {"1.csv": lines[:40], "2.csv": lines[40:]}.items():
        (tmp_path / name).write_text(
            header + "\r\n" + to_csv_text(part, REQUIRED_FIELDS).partition("\n")[2]
        )
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual = tables.read_price_lines(spark, str(tmp_path)).collect()
    prices = sorted((row.line_no, row.price, row.usdprice) for row in actual)
    assert prices == [(line_no, str(line_no), None) for line_no in range(1, 301)]


@pytest.mark.parametrize(
    ("field", "market"),
    [('"Mill, ""Old"""', 'Mill, "Old"'), ('Old 5" Mill', 'Old 5" Mill')],
)
def test_large_csv_is_split_into_partitions_regardless_of_quoting(
    spark, tmp_path, field, market
):
    (tmp_path / "2020" / "north").mkdir(parents=True)
    (tmp_path / "2020" / "north" / "export.csv").write_text(
        to_csv_text(make_series(range(200))).replace("Old Mill", field)
    )
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual_df = tables.read_stored(spark, tmp_path.as_uri()).selectExpr(
            "market", "spark_partition_id()"
        )
        markets, partition_ids = zip(*actual_df.collect())
    assert markets == (market,) * 200 and len(set(partition_ids)) > 4


def test_multi_line_fields_require_multi_line_option(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        to_csv_text(make_series(range(20), market="Old\nMill"))
    )
    with pytest.raises(MalformedCsvError, match="export.csv, line 2: .* multi-line"):
        tables.read_price_lines(spark, str(tmp_path))
    actual = (
        tables.read_price_lines(spark, str(tmp_path), multi_line=True)
        .select("line_no", "market")
        .collect()
    )
    assert sorted(actual) == [(line_no, "Old\nMill") for line_no in range(1, 21)]


@pytest.mark.parametrize("multi_line", [False, True])
def test_unclosed_quote_reports_line_and_preserves_existing_output(
    spark, tmp_path, multi_line
):
    source = tmp_path / "export.csv"
    output_paths = [str(tmp_path / name) for name in ("ml_ready", "reference")]
    lines = to_csv_text(make_series(range(1, 301), priceflag="seen, twice")).splitlines(
        keepends=True
    )
    source.write_text("".join(lines))
    preparation.prepare(spark, str(source), *output_paths)
    # Inject an unclosed quote; this corruption is synthetic.
    lines[210] = lines[210].replace("Old Mill", '"Old Mill')
    source.write_text("".join(lines))
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        with pytest.raises(MalformedCsvError, match="export.csv, line 211:"):
            preparation.prepare(
                spark, str(source), *output_paths, multi_line=multi_line
            )
    assert spark.read.csv(f"{output_paths[0]}/csv", header=True).count() == 298


def test_external_model_ready_rows_are_numbered_in_value_order(spark, tmp_path):
    rows = [
        {**dict.fromkeys(ML_READY_SCHEMA, "2"), **line(price=str(price))}
        for price in (10, 9, 30)
    ]
    for name, file_rows in {"one.csv": rows, "other.csv": rows[::-1]}.items():
        (tmp_path / name).write_text(to_csv_text(file_rows, list(ML_READY_SCHEMA)))
        actual = (
            tables.read_model_ready(spark, str(tmp_path / name))
            .select("line_no", "price")
            .collect()
        )
        assert dict(actual) == {1: 9, 2: 10, 3: 30}


def test_read_reference_casts_leniently_and_validates_input(spark, tmp_path):
    row = {**dict.fromkeys(REFERENCE_SCHEMA, "2.0"), **line(), "year": "2020.0"}
    rows = [
        row | {"latitude": "north", "market": "nan"},
        row | {"date": "x"},
        row | {"year": ""},
        row | {"price": "?"},
    ]
    path = tmp_path / "reference.csv"
    with pytest.raises(
        MissingInputError, match="reference table not found at .*reference.csv"
    ):
        tables.read_reference(spark, str(path))
    path.write_text(to_csv_text(rows, list(REFERENCE_SCHEMA)))
    (actual,) = tables.read_reference(spark, str(path), numbered=False).collect()
    assert (
        actual.year,
        actual.month,
        actual.latitude,
        actual.market,
        actual.price,
    ) == (2020, 2, None, None, 100.0)
    path.write_text(
        to_csv_text(
            rows, [name for name in REFERENCE_SCHEMA if name not in ("unit", "quarter")]
        )
    )
    with pytest.raises(ColumnError, match="quarter, unit"):
        tables.read_reference(spark, str(path), numbered=False)
