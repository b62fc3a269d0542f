"""Tests for persisting the time split and feature encoding once and reusing them across training jobs."""

import json
import pathlib

import pytest

from stallwatch.errors import StallwatchError
from stallwatch.ml.encoding import Encoding
from stallwatch.ml.examples import Examples, publish_encoding, publish_split
from stallwatch.ml.split import TimeSplit
from stallwatch.ml.trees import ForestSettings
from stallwatch.plans import modelling
from stallwatch.queries import shared
from stallwatch.sources import published, scratch
from tests.comparing import assert_same_rows

SMALL_FOREST = ForestSettings(trees=2, max_depth=3)


def list_scratch_files(spark):
    return set(
        pathlib.Path(scratch.session_folder(spark).removeprefix("file:")).rglob(
            "*.parquet"
        )
    )


def test_saved_encoding_yields_same_forest_without_being_refitted(
    spark, small_dir, tmp_path, monkeypatch
):
    table_path = shared.get_workspace(spark, small_dir).price_history()
    files_before = list_scratch_files(spark)
    modelling.train_forest(
        spark, table_path, f"{tmp_path}/direct", f"{tmp_path}/direct_csv", SMALL_FOREST
    )
    publish_split(spark, table_path, f"{tmp_path}/split")
    assert (
        Examples.at(spark, f"{tmp_path}/split").split
        == Examples.at(spark, table_path).split
    )

    monkeypatch.delattr(TimeSplit, "of")
    publish_encoding(spark, f"{tmp_path}/split", f"{tmp_path}/encoding")
    monkeypatch.delattr(Encoding, "learn")
    modelling.train_forest(
        spark,
        f"{tmp_path}/encoding",
        f"{tmp_path}/saved",
        f"{tmp_path}/saved_csv",
        SMALL_FOREST,
    )

    direct_df, saved_df = (
        modelling.read_held_out_results(spark, f"{tmp_path}/{name}")
        for name in ("direct", "saved")
    )
    assert_same_rows(saved_df, direct_df.toArrow())
    assert files_before and list_scratch_files(spark) == files_before


def test_stale_split_is_rejected_after_source_table_changes(spark, small_dir, tmp_path):
    df = shared.read_ml_ready_rows(spark, small_dir)
    table_path = f"{tmp_path}/table"
    published.write_table(df, table_path)
    publish_split(spark, table_path, f"{tmp_path}/split")
    published.write_table(df.filter("year > 2015"), table_path)
    with pytest.raises(StallwatchError, match="split it again"):
        Examples.at(spark, f"{tmp_path}/split")


def test_empty_split_round_trips_through_json():
    split = TimeSplit(0, 0, None, None)
    assert TimeSplit.from_notes(json.loads(json.dumps(split.notes()))) == split
