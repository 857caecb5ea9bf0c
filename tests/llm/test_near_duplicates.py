import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from lendrisk.llm import frames, jobs, near_duplicates
from lendrisk.llm.components import find_component_roots
from lendrisk.llm.crowded_buckets import rebucket_by_rare_shingles
from lendrisk.llm.frames import scratch_space
from lendrisk.llm.minhash import MinHash
from lendrisk.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from lendrisk.runtime import create_small_df
from tests.llm import corpus
from tests.llm.corpus import (
    duplicate_groups,
    perturb_text,
    documents_from_texts,
    prose,
    get_shingles,
)
from tests.support import column, rows, spark_settings


def span(prefix: object, start: int, end: int) -> str:
    return " ".join(f"{prefix}w{position}" for position in range(start, end))


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_are_unbiased_after_collision_correction(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    pairs = [
        (span(n, 0, 90), span(n, shift, 90 + shift))
        for shift in (90, 30, 10, 0)
        for n in range(200)
    ]
    signatures = (minhash.sketch(side)["signature"] for side in ("a", "b"))
    estimates_df = create_small_df(spark, pairs, "a string, b string").select(
        minhash.estimate(*signatures).alias("j")
    )
    estimates = np.reshape(column(estimates_df, "j"), (4, 200))
    assert estimates.mean(axis=1) == pytest.approx([0, 0.5, 0.8, 1], abs=0.012)
    assert estimates[2].min() >= minhash.lowest_plausible_estimate


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]
    with scratch_space(spark) as scratch:
        actual = rows(
            find_component_roots(
                create_small_df(spark, edges, "node bigint, partner bigint"), scratch
            )
        )
    expected = corpus.connected_components(range(600), edges)
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]


@pytest.fixture(scope="module")
def hard_texts():
    """Return near-threshold clusters, a chain, a shared passage, pairs at and just below Jaccard 0.8, and short texts."""
    base, passage = prose(1, 200), prose(2, 120)
    texts = [perturb_text(base, n % 9, n) for n in range(240)]
    texts += [
        perturb_text(perturb_text(base, 12, -n), 1, copy)
        for n in range(1, 20)
        for copy in range(2)
    ]
    texts += [span("chain", 8 * n, 8 * n + 100) for n in range(25)]
    texts += [f"{passage} {prose(100 + n // 2, 40)} {n}" for n in range(80)]
    texts += [span(f"at{n}", 0, end) for n in range(40) for end in (7, 8)]
    texts += [span(f"under{n}", 0, end) for n in range(10) for end in (82, 103)]
    texts += ["One two", "one\tTWO", "one two three", "É", "é", "", ""]
    return random.Random(0).sample(texts, len(texts))


def test_duplicate_groups_match_brute_force(spark, hard_texts):
    actual = rows(
        find_near_duplicates(
            documents_from_texts(spark, hard_texts), MinHash(shingle_words=4)
        )
    )
    groups = duplicate_groups(dict(enumerate(hard_texts)), 4)
    assert sorted(actual) == [
        (n, len(get_shingles(hard_texts[n], 4)), group, n == group)
        for n, group in groups.items()
    ]


def test_small_batches_and_shuffle_joins_preserve_duplicate_groups(
    spark, hard_texts, monkeypatch
):
    limits = {
        "TILE_NODES": 16,
        "SITE_SHINGLES": 3000,
        "VISITORS_PER_LANE": 10,
        "PAIRS_WORTH_NEW_PIVOTS": 0,
    }
    for name, value in limits.items():
        monkeypatch.setattr(near_duplicates, name, value)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, settings):
        actual = rows(
            find_near_duplicates(documents_from_texts(spark, hard_texts)),
            "doc_id",
            "component_id",
        )
    assert dict(actual) == duplicate_groups(dict(enumerate(hard_texts)), 5)


@pytest.mark.parametrize("percent", [50, 80])
def test_similar_sets_share_a_bucket_after_rebucketing(spark, percent):
    rng = random.Random(percent)
    sets = [
        set(rng.sample(range(14), rng.randint(1, 12)))
        | set(range(100 * n, 100 * n + n % 3))
        for n in range(700)
    ]
    shingles_df = create_small_df(
        spark, enumerate(map(sorted, sets)), "node bigint, shingles array<bigint>"
    )
    buckets = defaultdict(set)
    with scratch_space(spark) as scratch:
        for bucket, node in rows(
            rebucket_by_rare_shingles(shingles_df, percent, scratch), "bucket", "node"
        ):
            buckets[node].add(bucket)
    pairs = combinations(enumerate(sets), 2)
    similar = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    assert len(similar) > 100
    assert all(buckets[a] & buckets[b] for a, b in similar)


def test_avoids_pairwise_comparison_of_documents_sharing_only_a_long_passage(
    spark, monkeypatch
):
    """The shared passage makes up 65 to 85 percent of each text, and every tenth text has a near duplicate."""
    texts = [f"{span('passage', 0, 104)} {span(n, 0, 18 + n % 36)}" for n in range(600)]
    texts += [perturb_text(text, 2, n) for n, text in enumerate(texts[::10])]
    original_prefilter = near_duplicates._visits_across_families
    bucket_ids = []

    def spy_prefilter(members, minhash):
        bucket_ids.extend(column(members, "bucket"))
        return original_prefilter(members, minhash)

    monkeypatch.setattr(near_duplicates, "_visits_across_families", spy_prefilter)
    monkeypatch.setattr(near_duplicates, "STRAYS_WORTH_REGROUPING", 8)
    monkeypatch.setattr(near_duplicates, "STRAYS_OF_A_CROWD", 8)
    actual = rows(
        find_near_duplicates(documents_from_texts(spark, texts)),
        "doc_id",
        "component_id",
    )
    assert dict(actual) == duplicate_groups(dict(enumerate(texts)), 5)
    assert sum(size**2 for size in Counter(bucket_ids).values()) < len(texts)


def test_rebucketing_oversized_buckets_preserves_duplicate_groups(
    spark, hard_texts, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "STRAYS_WORTH_REGROUPING", 4)
    monkeypatch.setattr(near_duplicates, "STRAYS_OF_A_CROWD", 4)
    texts = [
        *hard_texts,
        *(f"{span('quote', 0, 80)} {span(n, 0, 20)}" for n in range(700)),
    ]
    actual = rows(
        find_near_duplicates(documents_from_texts(spark, texts)),
        "doc_id",
        "component_id",
    )
    assert dict(actual) == duplicate_groups(dict(enumerate(texts)), 5)


def test_shuffles_only_candidate_texts_and_selects_representatives_only_for_duplicates(
    spark, monkeypatch, capsys
):
    """The input mixes unrelated texts with three identical rows, a reused ID, null IDs and a null text."""
    text_a, text_b, text_c = (prose(seed, 200) for seed in (1, 2, 3))
    texts = [(5, text_a)] * 3 + [
        (4, f"{text_a} end"),
        (None, f"{text_a} fin"),
        (7, text_b),
        (5, f"{text_b} end"),
    ]
    texts += [
        (None, text_c),
        (8, text_c),
        (9, None),
        *((n, prose(n, 50)) for n in range(100, 140)),
    ]
    original_save = frames.ScratchDir.save
    shuffle_keys = Counter()
    representative_ids = []

    def spy_save(scratch, df):
        df.explain("formatted")
        text_shuffle_pattern = (
            r"Exchange\nInput .*\btext#.*\nArguments: hashpartitioning\((\w+)"
        )
        if "MapInArrow" in (plan := capsys.readouterr().out):
            shuffle_keys.update(re.findall(text_shuffle_pattern, plan))
        saved_df = original_save(scratch, df)
        if df.columns == ["root", "leader"]:
            representative_ids.extend(column(saved_df, "leader.doc_id"))
        return saved_df

    monkeypatch.setattr(frames.ScratchDir, "save", spy_save)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs = create_small_df(spark, texts, "doc_id bigint, text string")
        actual = rows(find_near_duplicates(docs), "doc_id", "component_id")
    expected_duplicates = [(5, 4)] * 3 + [
        (4, 4),
        (None, 4),
        (7, 5),
        (5, 5),
        (None, 8),
        (8, 8),
    ]
    assert Counter(actual) == Counter(
        expected_duplicates + [(n, n) for n in (9, *range(100, 140))]
    )
    assert shuffle_keys.keys() == {"site"}
    assert sorted(representative_ids) == [4, 5, 8]


def test_handles_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(spark)
    row_counts = Counter(rows(find_near_duplicates(docs)))
    assert row_counts.total() == len(corpus.EDGE_CASE_ROWS)
    assert [row for row in row_counts if not row[3]] == [(9, 76, 4, False)]
    assert {
        (1, 0, 1, True),
        (None, 0, None, True),
        (None, 76, None, True),
        (11, 1, 11, True),
    } <= row_counts.keys()
    assert row_counts[6, 76, 6, True] == row_counts[7, 76, 7, True] == 2
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(rows(deduplicated_df)) == Counter(
        {row for row in rows(docs) if row[0] != 9}
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(corpus.make_documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, medium_tables):
    texts = dict(
        rows(jobs.read_table(spark, medium_tables, "documents"), "doc_id", "text")
    )
    actual = rows(jobs.near_duplicates(spark, medium_tables), "doc_id", "component_id")
    assert dict(actual) == duplicate_groups(texts, 4)
