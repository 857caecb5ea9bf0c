"""Check that results are unchanged when tables are too large to broadcast and jobs fall back to shuffle joins."""

from contextlib import contextmanager
from functools import partial

import pytest

from lendrisk.llm import frames, jobs
from lendrisk.llm.mixing import mix
from lendrisk.operators.joins import join_lookup
from lendrisk.runtime import run_in_parallel
from tests.llm.corpus import make_documents
from tests.support import assert_same_rows, rows, spark_settings

JOBS = [
    jobs.balanced_shards,
    jobs.host_quality_rules,
    jobs.source_mix,
    jobs.benchmark_contamination,
    jobs.near_duplicates,
    jobs.personal_data,
]
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def without_broadcasts(spark):
    with pytest.MonkeyPatch.context() as patch, spark_settings(spark, LARGE_SCALE_CONF):
        patch.setattr(join_lookup, "__defaults__", (-1,))
        patch.setattr(frames, "BROADCAST_ROWS", -1)
        yield


@pytest.fixture(scope="module")
def results(spark, small_tables):
    def run_all():
        return run_in_parallel(
            spark,
            *(partial(lambda job: rows(job(spark, small_tables)), job) for job in JOBS)
        )

    broadcast_results = run_all()
    with without_broadcasts(spark):
        return dict(zip(JOBS, zip(broadcast_results, run_all())))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffle_and_salted_joins_match_broadcast_joins(results, job):
    assert_same_rows(*results[job])


def test_mix_upsamples_duplicate_rows_without_broadcasts(spark):
    distinct_rows = [(None, "one two", None), (1, "three four", None)]
    with without_broadcasts(spark):
        assert_same_rows(
            rows(mix(make_documents(spark, distinct_rows * 100), jobs.MIXTURE_CONFIG)),
            distinct_rows * 150,
        )
