"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import time
from collections import Counter
from pathlib import Path

import pytest

from lendrisk.operators.joins import filter_by_ids
from lendrisk.runtime import create_small_df
from lendrisk.sources.store import Store
from lendrisk.streaming import scores, scores_sql
from lendrisk.streaming.keyed_table import KeyedTable
from tests import samples
from tests.support import assert_matches_sql, rows

SINK_TABLES = {
    scores.stream_latest_scores: "latest_scores",
    scores.stream_high_tier_alerts: "alerts",
}
NUM_PARTS = 3


class IncrementalFileSource:
    """A source directory in which one table is written incrementally as Parquet part files."""

    def __init__(self, data_dir: Path, table: str) -> None:
        tables = samples.awkward_tables(seed=11)
        self.folder = data_dir
        self.table = table
        self.records = tables.pop(table)
        samples.write_tables(data_dir, tables)

    def deliver(self, *parts: int) -> None:
        for part in parts:
            path = self.folder / f"{self.table}.parquet" / f"part{part}.parquet"
            samples.write_parquet(
                temp_path := path.with_name(f"_{path.name}"),
                self.table,
                self.records[part::NUM_PARTS],
            )
            temp_path.rename(path)


def delete_last_checkpoint_commits(output_dir: Path) -> None:
    """Simulate a crash after the last micro-batch is written but before Spark commits it to the checkpoint."""
    for commits_dir in output_dir.rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_tier_cutoffs_stay_fixed_when_portfolio_changes(spark, tmp_path):
    source = IncrementalFileSource(tmp_path / "data", "score_log")
    source.deliver(0)
    scores.stream_daily_tier_counts(spark, source.folder, tmp_path / "out")
    source.deliver(1)
    samples.write_tables(source.folder, {"scored_book": []})
    counts_df = scores.stream_daily_tier_counts(spark, source.folder, tmp_path / "out")
    assert_matches_sql(
        counts_df,
        scores_sql.DAILY_TIER_COUNTS,
        IncrementalFileSource(source.folder, "score_log").folder,
    )


@pytest.mark.parametrize("share", [0, 100], ids=["folded at once", "left pending"])
def test_keyed_table_snapshot_is_always_consistent_and_current_after_compaction(
    spark, tmp_path, share
):
    store = Store.open(spark, tmp_path)
    ddl = "id int, value int"
    table = KeyedTable(
        store,
        "t",
        create_small_df(spark, [], ddl).schema,
        ["id"],
        max_pending_share=share,
    )
    batches = [{1: 1, 2: 2}, {2: None, 3: 3}, {2: 4}, {}, {1: 5, 4: 6}]
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.upsert(create_small_df(spark, batches[batch_id].items(), ddl), batch_id)
        expected |= batches[batch_id]
        assert Counter(rows(table.read())) == Counter(expected.items())
        assert Counter(rows(store.read("t"))) == Counter(
            (batches[0] if share else expected).items()
        )
    assert rows(table.read(only=create_small_df(spark, [(2,), (9,)], "id int"))) == [
        (2, 4)
    ]
    table.settle()
    assert Counter(rows(store.read("t"))) == Counter(expected.items())


def test_filter_by_ids_avoids_full_scan_for_small_id_set(spark, tmp_path):
    table = Store.open(spark, tmp_path).write(
        "t", spark.range(2_000_000, numPartitions=2)
    )
    ids = [*range(15), 999_999, 1_999_999]
    matched_df = filter_by_ids(table, create_small_df(spark, zip(ids), "id bigint"))
    assert sorted(row.id for row in matched_df.collect()) == ids
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000
    assert filter_by_ids(table, spark.range(0, 3_000_000, 1000)).count() == 2000
    assert filter_by_ids(table, spark.range(0)).count() == 0
