import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendrisk.llm import jobs
from lendrisk.llm.sharding import (
    ShardingConfig,
    assign_shards,
    select_feasible_moves,
    link_equal_texts,
    link_shared_passages,
    write_shards,
)
from lendrisk.runtime import create_small_df
from tests.llm.corpus import (
    make_documents,
    documents_from_texts,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

LINKS_SCHEMA = "doc_id bigint, linked_id bigint"


def build_moves_table(moves: list[tuple]) -> pa.Table:
    columns = np.array(moves, np.int64).reshape(-1, 5).T
    return pa.table(
        dict(zip(("shard", "destination", "lot", "size", "stranded"), columns))
    )


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_full_shards_can_swap_and_lowest_priority_moves_are_rejected_first():
    accepted, loads = select_feasible_moves(
        build_moves_table([(0, 1, 0, 10, 0), (0, 1, 5, 10, 0), (1, 0, 9, 10, 0)]),
        np.full(2, 50.0),
        50,
        50,
    )
    assert sorted(accepted["lot"].to_pylist()) == [0, 9]
    assert loads.tolist() == [50, 50]


def test_redirects_rejected_move_to_free_capacity_for_higher_priority_move():
    accepted, _ = select_feasible_moves(
        build_moves_table([(0, 1, 0, 10, 0), (1, 2, 9, 10, 1)]),
        np.full(3, 50.0),
        50,
        50,
    )
    assert sorted(
        zip(accepted["shard"].to_pylist(), accepted["target"].to_pylist())
    ) == [(0, 1), (1, 0)]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            *(
                st.integers(*bounds)
                for bounds in ((0, 3), (0, 3), (0, 5), (1, 30), (0, 1))
            )
        )
    )
)
def test_accepted_moves_respect_shard_load_bounds(moves):
    before = np.array([100.0, 80.0, 100.0, 120.0])
    accepted, after = select_feasible_moves(
        build_moves_table([move for move in moves if move[0] != move[1]]),
        before,
        90,
        110,
    )
    for batch in accepted.to_pylist():
        before[[batch["shard"], batch["target"]]] += (-batch["size"], batch["size"])
    assert after.tolist() == before.tolist()
    assert (after >= [90, 80, 90, 90]).all() and (after <= [110, 110, 110, 120]).all()


def test_colocates_communities_and_balances_shards_without_unlinked_documents(spark):
    rng = random.Random(5)
    ids = rng.sample(range(2400), 2400)
    links = [
        tuple(rng.sample(ids[start : start + 12], 2))
        for start in range(0, 2400, 12)
        for _ in range(48)
    ]
    links += [tuple(rng.sample(ids, 2)) for _ in range(100)] + [
        (1, None),
        (1, 1),
        (1, 99_999),
    ]
    sharded_df = assign_shards(
        documents_from_texts(spark, ["x" * 92] * 2400),
        create_small_df(spark, links, LINKS_SCHEMA),
        ShardingConfig(4),
    )
    shard_by_doc = dict(rows(sharded_df, "doc_id", "shard"))
    # An assignment that ignored the links would have an edge-cut ratio of about 75%.
    assert (
        np.mean([shard_by_doc[src] != shard_by_doc[dst] for src, dst in links[:-3]])
        < 0.1
    )
    assert all(588 <= count <= 612 for count in Counter(shard_by_doc.values()).values())


def test_splits_oversized_group_and_colocates_small_groups(spark):
    docs = documents_from_texts(
        spark, ("hot!" if n % 3 == 0 else f"{n // 6:04}" for n in range(1800))
    )
    assignments = rows(
        assign_shards(docs, link_equal_texts(docs), ShardingConfig(6)), "text", "shard"
    )
    assert all(
        294 <= count <= 306
        for count in Counter(shard for _, shard in assignments).values()
    )
    assert len({row for row in assignments if row[0] != "hot!"}) <= 300 * 1.15


def test_distributes_skewed_ids_across_shards(spark):
    input_rows = [(n, f"{n:04}", "web") for n in range(900)] + [
        (7, "hot!", "web"),
        (None, "anon", None),
    ] * 900
    docs = with_conflicting_columns(make_documents(spark, input_rows))
    assignments = rows(
        assign_shards(docs, link_equal_texts(docs), ShardingConfig(6)),
        "doc_id",
        "text",
        "source",
        "shard",
        "slot",
    )
    assert Counter(row[:3] for row in assignments) == Counter(input_rows)
    assert_contiguous_slots([row[3:] for row in assignments])
    assert all(
        441 <= count <= 459 for count in Counter(row[3] for row in assignments).values()
    )


def test_each_shared_long_line_links_once_to_first_document(spark):
    docs = documents_from_texts(
        spark,
        [
            "long one\nlong two\nab",
            "long two\nlong one\nlong one",
            "ab\nlong six",
            None,
            "long two",
        ],
    )
    assert sorted(rows(link_shared_passages(docs, min_bytes=5))) == [
        (1, 0),
        (1, 0),
        (4, 0),
    ]


def test_links_shared_passages_regardless_of_offset_and_line_breaks(spark):
    def make_text(n: int, separator: str) -> str:
        return separator.join(
            split_words(
                f"{prose(1000 + n, n)} {prose(n % 40, 51)} {prose(2000 + n, n % 7)}"
            )
        )

    docs = documents_from_texts(
        spark,
        [make_text(n, " \n\t"[n // 40]) for n in range(120)]
        + [None, "", prose(500, 300)],
    )
    links = set(rows(link_shared_passages(docs)))
    required_links = {(n, n % 40) for n in range(40, 120)}
    optional_links = {(n, n - 40) for n in range(80, 120)}
    assert links - optional_links == required_links


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    sharded_df = assign_shards(docs, link_equal_texts(docs), ShardingConfig(3))
    assert Counter(rows(sharded_df.drop("shard", "slot"))) == Counter(
        rows(docs.drop("shard", "slot"))
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    assignments = rows(
        spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard", "slot"
    )
    assert_contiguous_slots([row[1:] for row in assignments])
    for colocated_ids in ({6}, {7}, {4, 9}):
        assert (
            len({shard for doc_id, shard, _ in assignments if doc_id in colocated_ids})
            == 1
        )


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    docs = make_documents(spark, [])
    assert assign_shards(docs, link_equal_texts(docs), ShardingConfig(3)).count() == 0
    with pytest.raises(ValueError, match="between 1 and"):
        ShardingConfig(0)


def test_job_colocates_identical_texts_in_balanced_shards(spark, medium_tables):
    texts = dict(
        rows(jobs.read_table(spark, medium_tables, "documents"), "doc_id", "text")
    )
    manifest = rows(
        jobs.balanced_shards(spark, medium_tables),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    assert {row[0]: row[1:3] for row in manifest} == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert_contiguous_slots([row[3:] for row in manifest])
    loads = np.zeros(24)
    shards_by_text = defaultdict(set)
    for doc_id, size, _, shard, _ in manifest:
        loads[shard] += size
        shards_by_text[texts[doc_id]].add(shard)
    assert np.abs(loads / loads.mean() - 1).max() <= 0.03
    assert all(len(shards) == 1 for shards in shards_by_text.values())
