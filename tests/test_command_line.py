import csv
import pathlib

import pytest

from stallwatch import cli
from stallwatch.queries import shared
from stallwatch.schema import ML_READY_SCHEMA, REFERENCE_SCHEMA, REQUIRED_FIELDS
from stallwatch.sources import published
from tests import building


def run(spark, command, *flags, **options):
    args = [
        part
        for name, value in options.items()
        for part in ("--" + name.replace("_", "-"), str(value))
    ]
    return cli.main([command, *flags, *args], spark)


def read_csv_rows(spark, path):
    part_files = pathlib.Path(published.resolve_path(spark, str(path))).glob("*.csv")
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_prepare_overwrites_outputs_unless_source_is_invalid_or_missing(
    spark, tmp_path, capsys
):
    source = tmp_path / "export.csv"
    paths = {
        "source": source,
        "ml_ready_path": tmp_path / "a" / "ml_ready",
        "reference_path": tmp_path / "b" / "reference",
    }
    for prices in ([1, 2, 3, 4, 5], [10, 20, 30]):
        source.write_text("\ufeff" + building.to_csv_text(building.make_series(prices)))
        assert run(spark, "prepare", **paths) == 0
    assert capsys.readouterr().out.splitlines() == [
        "3 rows, 21 columns",
        "1 rows, 21 columns",
    ]

    source.write_text(
        building.to_csv_text(building.make_series([1, 2, 3]), REQUIRED_FIELDS[2:])
    )
    assert run(spark, "prepare", **paths) == 1
    assert "lacks required columns: date, admin1" in capsys.readouterr().err
    assert run(spark, "prepare", **paths | {"source": tmp_path / "absent.csv"}) == 0

    (row,) = read_csv_rows(spark, paths["ml_ready_path"])
    (reference_row,) = read_csv_rows(spark, paths["reference_path"])
    assert (list(row), list(reference_row)) == (
        list(ML_READY_SCHEMA),
        list(REFERENCE_SCHEMA),
    )
    assert (row["date"], row["price"], row["price_pct_change"]) == (
        "2018-02-15",
        "20.0",
        "1.0",
    )


def test_lenient_prepare_filters_on_price_type_only_when_present(
    spark, tmp_path, capsys
):
    source = tmp_path / "export.csv"
    paths = {
        "source": source,
        "ml_ready_path": tmp_path / "ml_ready",
        "reference_path": tmp_path / "reference",
    }
    lines = building.make_series(
        [1, 2, 3, 4], pricetype="Wholesale"
    ) + building.make_series([1, 2, 3])
    source.write_text(building.to_csv_text(lines))
    assert run(spark, "prepare", "--lenient", **paths) == 0
    source.write_text(
        building.to_csv_text(
            lines, [name for name in REQUIRED_FIELDS if name != "pricetype"]
        )
    )
    assert (
        run(spark, "prepare", **paths),
        run(spark, "prepare", "--lenient", **paths),
    ) == (1, 0)
    assert capsys.readouterr().out.splitlines() == [
        "1 rows, 21 columns",
        "2 rows, 21 columns",
    ]
    for name in ("ml_ready_path", "reference_path"):
        assert sorted(row["price"] for row in read_csv_rows(spark, paths[name])) == [
            "2.0",
            "3.0",
        ]


def test_strict_prepare_quarantines_or_fails_on_unparseable_dates(spark, tmp_path):
    lines = building.with_line_metadata(
        [building.line(date=" 15/02/2011"), *building.make_series(range(1, 9))]
    )
    paths = {"ml_ready_path": tmp_path / "strict", "set_aside_path": tmp_path / "aside"}
    paths["source"] = building.write_file(tmp_path / "raw.parquet", "raw_prices", lines)
    assert run(spark, "prepare-strictly", "--fail-on-unreadable-dates", **paths) == 1
    assert not paths["ml_ready_path"].exists()
    assert run(spark, "prepare-strictly", **paths) == 0
    assert len(read_csv_rows(spark, paths["ml_ready_path"])) == 2
    quarantined_df = published.read_table(spark, str(paths["set_aside_path"]))
    assert quarantined_df.select("line_no", "date").collect() == [(1, " 15/02/2011")]


def test_stream_reports_missing_feed_path(spark, tmp_path, capsys):
    assert (
        run(
            spark,
            "stream-latest-prices",
            "--once",
            feed=tmp_path / "absent",
            path=tmp_path / "board",
        )
        == 1
    )
    assert f"feed folder not found at {tmp_path}/absent" in capsys.readouterr().err


def test_predict_and_show_view_commands(spark, awkward_dir, trained, capsys):
    paths = {
        "reference_path": shared.get_workspace(spark, awkward_dir).price_history(),
        "model_path": trained.forest(),
    }
    prices = {
        "current_price": 2500,
        "previous_price": 2400,
        "price_3_month_avg": 2450,
        "price_6_month_avg": 2300,
    }
    assert (
        run(spark, "predict", commodity="Crop 1", market="Old Mill", **prices, **paths)
        == 0
    )
    assert "Market: Old Mill\nCurrent Price: UGX 2,500" in capsys.readouterr().out
    assert (
        run(
            spark,
            "show-view",
            commodity="Crop 0",
            start_year=2020,
            end_year=2020,
            **paths,
        )
        == 0
    )
    output = capsys.readouterr().out
    assert (
        output.count("2020-07-31") == 2
        and "2019-" not in output
        and "Crop 1" not in output
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert (
        exc_info.value.code == 0 and f"stallwatch {command}" in capsys.readouterr().out
    )
