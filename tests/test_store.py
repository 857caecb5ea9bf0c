import csv
from pathlib import Path

import pytest

from lendrisk.runtime import get_shared_dir, create_small_df
from lendrisk.sources import filesystem
from lendrisk.sources.store import Store, temporary_table
from tests.support import assert_same_rows, column, rows


@pytest.fixture
def store(spark, tmp_path):
    return Store.open(spark, tmp_path)


def test_write_replaces_table_and_preserves_previous_version(spark, store):
    previous_df = store.write("t", spark.range(2))
    store.write("t", spark.range(5, 6))
    assert column(store.read("t"), "id") == [5]
    assert sorted(column(previous_df, "id")) == [0, 1]


def test_failed_write_keeps_previous_version_current(spark, store):
    store.write("t", spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "t",
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert column(store.read("t"), "id") == [0]
    assert column(store.write("t", spark.range(7, 8)), "id") == [7]


def test_uncommitted_output_is_treated_as_missing(spark, store):
    spark.range(3).write.parquet(store.path("t/v000001"))
    assert not store.exists("t")
    with pytest.raises(FileNotFoundError):
        store.read("t")


def test_output_is_done_only_when_inputs_match_latest_version(spark, store):
    store.derived_from("a").write_json("doc", {"x": 1})
    assert store.derived_from("a").is_done("doc")
    assert not store.derived_from("a").is_done("doc", "other")
    store.derived_from("b").write_json("doc", {"x": 2})
    assert not store.derived_from("a").is_done("doc")
    assert not store.is_done("doc")


def test_csv_round_trip_is_lossless(spark, store):
    values = [
        (1, 0.1 + 0.2, ' a, "b" − \\ '),
        (2, 5e-324, "NA"),
        (3, -1.7976931348623157e308, None),
        (4, None, "é"),
    ]
    df = create_small_df(spark, values, "id int, x double, text string")
    assert sorted(rows(store.write_csv("t", df))) == values


@pytest.mark.parametrize(
    "text",
    ["id,x\n1,oops\n", "id,x\n1\n", "x,id\n1,2\n"],
    ids=["junk", "short", "swapped"],
)
def test_reading_malformed_csv_stage_fails(store, text):
    # The malformed input is synthetic.
    with store.new_version("t") as version_dir:
        Path(version_dir).mkdir(parents=True)
        Path(version_dir, "part.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        store.read_csv("t", "id int, x double").collect()


def test_extract_is_written_as_single_file_at_fixed_path(spark, store, tmp_path):
    store.write_extract("e", spark.range(9))
    assert_same_rows(rows(store.write_extract("e", spark.range(2))), [(0,), (1,)])
    assert list(csv.reader((tmp_path / "e.csv").read_text().splitlines())) == [
        ["id"],
        ["0"],
        ["1"],
    ]


def test_interrupted_extract_write_preserves_previous_file(
    spark, store, tmp_path, monkeypatch
):
    def simulate_partial_write(_, path, text):
        Path(path).write_text(text[:3])
        if ".csv" in path:
            raise OSError("the disk went away")

    store.write_extract("e", spark.range(1))
    monkeypatch.setattr(filesystem, "write_text", simulate_partial_write)
    with pytest.raises(OSError, match="went away"):
        store.write_extract("e", spark.range(5))
    assert (tmp_path / "e.csv").read_text().split() == ["id", "0"]


def test_current_version_is_resolved_without_directory_listing(store, monkeypatch):
    for value in range(3):
        store.write_json("doc", {"x": value})
    monkeypatch.setattr(filesystem, "list_names", None)
    assert store.read_json("doc") == {"x": 2}

    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "replace_text", lambda *_: None)
        store.write_json("doc", {"x": "complete, but stopped before the pointer moved"})
    Path(store.path("doc/v000005")).mkdir()
    assert store.current("doc").endswith("v000004")
    store.write_json("doc", {"x": 6})
    assert store.current("doc").endswith("v000006")


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3)) as table:
        assert table.count() == 3
    assert not any(filesystem.exists(spark, file) for file in table.inputFiles())


def test_default_output_dirs_are_unique_and_under_shared_dir(spark):
    first = Store.open(spark)
    second = Store.open(spark)
    assert first.root != second.root
    assert first.root.startswith(get_shared_dir(spark))
