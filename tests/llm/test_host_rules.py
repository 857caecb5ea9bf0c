import numpy as np
import pytest
from pyspark.sql.functions import col

from lendrisk.llm import jobs
from lendrisk.llm.frames import extract_host
from lendrisk.llm.host_rules import fit_prior, evaluate_documents
from lendrisk.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.llm.test_text_statistics import compute_reference_counts
from tests.support import column, rows

HOSTS_SCHEMA = "host_documents bigint, host_failures bigint"


def test_rejects_low_quality_host_but_not_host_with_small_sample(spark):
    counts_by_host = {"junk": (6, 54), "unlucky": (1, 2), None: (1, 9)} | {
        f"fine{n}": (28, 2) for n in range(30)
    }
    input_rows = [
        (prose(1, n_words), host)
        for host, (n_valid, n_short) in counts_by_host.items()
        for n_words in [60] * n_valid + [10] * n_short
    ]
    result_df = evaluate_documents(
        make_documents(spark, ((n, *row) for n, row in enumerate(input_rows))),
        col("source"),
    )
    outcomes = set(rows(result_df, "host", "base_failed", "kept"))
    assert not any(kept for _, failed, kept in outcomes if failed)
    assert {host for host, failed, kept in outcomes if not failed and not kept} == {
        "junk"
    }


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    prior = fit_prior(
        create_small_df(spark, zip(sizes.tolist(), failures.tolist()), HOSTS_SCHEMA)
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[], [(5, 2)], [(1, 1), (1, 0)], [(9, 0), (4, 0)], [(10, 5), (20, 10)]]
)
def test_indistinguishable_hosts_yield_strong_prior(spark, hosts):
    assert fit_prior(create_small_df(spark, hosts, HOSTS_SCHEMA)).strength == 1000


def test_extracts_host_from_url(spark):
    urls = [
        "https://u:p@WWW.Example.org:80/a?b",
        "//m.example.org#x",
        "http://[::1]/",
        "no url",
        "file:///x",
        None,
    ]
    hosts_df = create_small_df(spark, zip(urls), "url string").select(
        extract_host("url").alias("host")
    )
    assert column(hosts_df, "host") == [
        "example.org",
        "m.example.org",
        "[::1]",
        None,
        None,
        None,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = rows(
        evaluate_documents(make_edge_case_documents(spark), col("source")),
        "doc_id",
        "n_words",
        "kept",
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert {
        (1, 0, False),
        (3, 0, False),
        (None, 80, True),
        (4, 80, True),
        (10, 250_000, True),
    } <= set(actual)
    assert actual.count((6, 80, True)) == 2
    assert evaluate_documents(make_documents(spark, []), col("source")).count() == 0


def test_job_matches_reference_counts_for_every_document(spark, medium_tables):
    texts = dict(
        rows(jobs.read_table(spark, medium_tables, "documents"), "doc_id", "text")
    )
    for row in jobs.host_quality_rules(spark, medium_tables).toArrow().to_pylist():
        counts = compute_reference_counts(texts.pop(row["doc_id"]))
        assert counts.items() <= row.items()
        assert row["base_failed"] == (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert row["kept"] == (not row["base_failed"] and not row["host_rejected"])
    assert not texts
