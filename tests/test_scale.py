"""Tests for scalability properties that matter on a large cluster but are not apparent with small tables."""

import re
from bisect import bisect_right
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from lendrisk.functions.borrower import is_train_row
from lendrisk.operators import intake, ordering, quantiles
from lendrisk.operators.joins import join_lookup
from lendrisk.operators.ordering import MAX_RANGES, SortRanges, running_totals, with_lag
from lendrisk.plans import cleaning, exploration, modelling, preparation, tiering
from lendrisk.runtime import get_shared_dir
from lendrisk.sources.store import Store
from lendrisk.sources.tables import INTAKE_LINES
from tests.support import get_max_partition_share, rows, spark_settings

# Without these settings, Spark would broadcast the small test tables or coalesce their shuffle partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        cleaning.impute_income,
        cleaning.cap_outliers,
        tiering.risk_tiers,
        modelling.stratified_split,
    ],
    ids=lambda job: job.__name__,
)
def test_row_level_jobs_do_not_shuffle(spark, small_tables, plan, job):
    assert not re.search("Exchange|Python|Window", plan(job(spark, small_tables)))


def test_reports_use_column_pruning_and_predicate_pushdown(spark, small_tables, plan):
    read_schemas = re.findall(
        "ReadSchema: struct<(.*)>",
        plan(exploration.default_rate_by_utilization(spark, small_tables)),
    )
    assert read_schemas == ["serious_dlq_2yrs:int,revolving_utilization:double"]
    migration_plan = plan(tiering.tier_migration(spark, small_tables))
    assert (
        "EqualTo(model_name,main)" in migration_plan
        and "error_text" not in migration_plan
    )


def test_source_filter_prunes_stored_table_partitions(spark, small_tables, plan):
    borrowers_df, _ = preparation.build_borrowers(Store.open(spark), small_tables)
    assert re.search(
        r"PartitionFilters: .*= train", plan(borrowers_df.filter(is_train_row()))
    )


@pytest.fixture
def cached_plans(spark, plan, monkeypatch):
    plans, df_class = [], type(spark.range(0))
    original_persist = df_class.persist

    def persist_spy(df):
        plans.append(plan(df))
        return original_persist(df)

    monkeypatch.setattr(df_class, "persist", persist_spy)
    return plans


def test_preparation_does_not_coalesce_final_aggregation(
    spark, awkward_tables, cached_plans
):
    preparation.prepare_borrowers(spark, awkward_tables)
    (aggregation_plan,) = cached_plans
    assert "HashAggregate" in aggregation_plan and "Coalesce" not in aggregation_plan


def test_exploration_does_not_coalesce_final_aggregation(
    spark, awkward_tables, cached_plans
):
    exploration.explore_borrowers(spark, awkward_tables)
    (aggregation_plan,) = cached_plans
    assert "HashAggregate" in aggregation_plan and "Coalesce" not in aggregation_plan


def test_preparation_reports_reuse_quantile_search_and_cached_aggregation(
    spark, awkward_tables, plan, monkeypatch
):
    original_search = quantiles.OrderStatistics
    original_write = Store.write
    searched_columns = []
    plans = {}

    def search_spy(df, columns, by):
        searched_columns.append(columns)
        return original_search(df, columns, by)

    def write_spy(store, name, df, **options):
        if name == "reports/feature_summary":
            plans[name] = plan(df)
        return original_write(store, name, df, **options)

    monkeypatch.setattr(quantiles, "OrderStatistics", search_spy)
    monkeypatch.setattr(Store, "write", write_spy)
    preparation.prepare_borrowers(spark, awkward_tables)
    assert (
        sum("payment_to_income_ratio" in columns for columns in searched_columns) == 1
    )
    assert "InMemoryTableScan" in plans["reports/feature_summary"]


def test_filtering_parsed_lines_does_not_duplicate_split_expression(
    spark, small_tables, plan
):
    valid_df = intake.select_valid_lines(
        intake.parse_lines(INTAKE_LINES.read(spark, small_tables))
    )
    assert plan(valid_df).count("split(") == len(["headers", "other lines"])


def test_hot_key_does_not_skew_lookup_join(spark):
    facts_df = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, 0, id % 500) AS key", "id AS line"
    )
    with spark_settings(spark, LARGE_SCALE_CONF):
        joined_df = join_lookup(
            facts_df,
            spark.range(500).selectExpr("id AS key", "-id AS value"),
            ["key"],
            "line",
            0,
        )
        assert get_max_partition_share(joined_df) < 0.2


def test_histogram_size_per_scan_is_bounded_for_large_inputs(spark, monkeypatch):
    sizes = []
    original_histograms = quantiles._histograms

    def histograms_spy(*args):
        histograms = original_histograms(*args)
        sizes.extend(map(len, histograms.values()))
        return histograms

    monkeypatch.setattr(quantiles, "_histograms", histograms_spy)
    dense_df = spark.range(20_000_001).selectExpr("1e9 + id / 16 AS x")
    assert quantiles.exact_medians(dense_df, ["x"]) == {"x": 1e9 + 10_000_000 / 16}
    assert len(sizes) <= 4 and max(sizes) <= quantiles.NUM_BINS + 2


def test_query_plans_scale_to_max_ranges(spark, plan):
    starts = range(5, 3 * MAX_RANGES, 3)
    ranges = SortRanges(
        ["id"], "struct<id:bigint>", [{"id": start} for start in starts]
    )
    assert all(
        range_id == bisect_right(starts, id)
        for id, range_id in rows(ranges.assign(spark.range(100_000)))
    )

    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    positions_df = running_totals(
        df, ["id"], {"position": lit(1)}, ranges=ranges
    ).filter("position > 5")
    lagged_df = with_lag(df, ["key"], ["id"], "id", "previous", ranges=ranges).filter(
        "previous > 5"
    )
    assert "BroadcastHashJoin" in plan(positions_df) and "BroadcastHashJoin" in plan(
        lagged_df
    )


def test_range_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 1000)
    positions_df = running_totals(spark.range(100_000), ["id"], {"position": lit(1)})
    assert (
        positions_df.filter("position != id + 1").isEmpty()
        and get_max_partition_share(positions_df) < 0.02
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
