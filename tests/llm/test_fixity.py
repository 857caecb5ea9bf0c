"""Fixity audit tests. All archives and corruption in this file are synthetic."""

import gzip
import hashlib
import io
import random
import tracemalloc
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendrisk.llm.fixity import (
    MerkleTreeConfig,
    audit_replicas,
    find_suspect_leaves,
    build_merkle_levels,
)
from lendrisk.llm.frames import scratch_space
from lendrisk.llm.warc import (
    hash_records,
    read_replicas,
    build_resource_record,
    split_records,
)
from lendrisk.runtime import create_small_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import rows

ARCHIVES_SCHEMA = "replica string, archive string, content binary"
SMALL_TREE = MerkleTreeConfig(leaf_bytes=1024, fan_out=3, root_level=3)


def make_record(index: int, compressed: bool = True, seed: int | None = None) -> bytes:
    body = prose(seed or index, 90).encode()[:400]
    return build_resource_record(
        f"http://example.org/{index}",
        body,
        "2025-01-01T00:00:00Z",
        compressed=compressed,
    )


PACKED, PLAIN = (
    [make_record(index, compressed) for index in range(40)]
    for compressed in (True, False)
)


def corrupt_byte(data: bytes, position: int = -30) -> bytes:
    corrupted = bytearray(data)
    corrupted[position] ^= 4
    return bytes(corrupted)


def replace_record(records: list[bytes], index: int, replacement: bytes) -> bytes:
    return b"".join([*records[:index], replacement, *records[index + 1 :]])


def offset(records: list[bytes], index: int) -> int:
    return sum(map(len, records[:index]))


def test_records_round_trip_plain_and_compressed():
    assert gzip.decompress(b"".join(PACKED)) == b"".join(PLAIN)
    for compressed, records in ((True, PACKED), (False, PLAIN)):
        nested = build_resource_record(
            None,
            b"".join(PLAIN + PACKED) * 40,
            "2025-01-01T00:00:00Z",
            compressed=compressed,
        )
        parsed = list(split_records(io.BytesIO(b"".join([*records, nested]))))
        assert [(record.length, record.intact) for record in parsed] == [
            (len(data), True) for data in (*records, nested)
        ]
        assert (parsed[3].uri, parsed[-1].uri) == (
            "http://example.org/3",
            "about:blank",
        )


@settings(deadline=None, max_examples=400)
@given(
    st.sampled_from([PACKED[:4], PLAIN[:4]]),
    st.integers(0, 700),
    st.integers(0, 200),
    st.binary(max_size=9),
)
def test_splitting_corrupt_file_covers_all_bytes_and_recovers_intact_records(
    records, start, n_deleted, noise
):
    content = replace_record(
        records, 1, records[1][:start] + noise + records[1][start + n_deleted :]
    )
    parsed = list(split_records(io.BytesIO(content)))
    chunks = [
        content[record.offset : record.offset + record.length] for record in parsed
    ]
    assert b"".join(chunks) == content
    assert {records[0], records[2], records[3]} <= {
        chunk for chunk, record in zip(chunks, parsed) if record.intact
    }


@pytest.mark.parametrize("data", [PACKED[0], PLAIN[0]], ids=["compressed", "plain"])
def test_parser_resyncs_at_any_offset_after_corruption(data):
    for gap in range(2**13 - 12, 2**13 + 12):
        parsed = split_records(io.BytesIO(bytes(gap) + data))
        assert [(record.offset, record.intact) for record in parsed] == [
            (0, False),
            (gap, True),
        ]


def test_memory_is_bounded_for_large_records_and_corrupt_ranges(tmp_path):
    body = random.Random(1).randbytes(2**24)
    records = [
        build_resource_record(None, body, "2025-01-01T00:00:00Z", compressed=compressed)
        for compressed in (True, False)
    ]
    (tmp_path / "large.warc").write_bytes(b"".join([*records, bytes(2**24)]))
    tracemalloc.start()
    with (tmp_path / "large.warc").open("rb") as file:
        actual = [(record.length, record.intact) for record in split_records(file)]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [(len(records[0]), True), (len(records[1]), True), (2**24, False)]
    assert peak < 2**22


def test_merkle_root_matches_reference_and_traversal_isolates_corrupt_leaf(spark):
    level = {
        offset(PLAIN, n): hashlib.sha256(b"\0" + data).hexdigest()
        for n, data in enumerate(PLAIN)
    }
    width = 1024
    for height in range(4):
        children = defaultdict(list)
        for start, digest in level.items():
            children[start - start % width if height < 3 else 0].append(
                f"{start}:{digest}"
            )
        level = {
            start: hashlib.sha256(",".join(["\1", *entries]).encode()).hexdigest()
            for start, entries in children.items()
        }
        width *= 3

    replicas = [
        ("a", "x", b"".join(PLAIN)),
        ("b", "x", replace_record(PLAIN, 30, corrupt_byte(PLAIN[30]))),
    ]
    with scratch_space(spark) as scratch:
        levels = build_merkle_levels(
            hash_records(create_small_df(spark, replicas, ARCHIVES_SCHEMA)),
            SMALL_TREE,
            scratch,
        )
        assert dict(rows(levels[-1], "replica", "hash"))["a"] == level[0]
        assert (
            rows(find_suspect_leaves(levels, 2), "node")
            == [(offset(PLAIN, 30) // 1024,)] * 2
        )


def test_audit_reports_offset_and_replica_for_each_fault_type(spark):
    cases = {
        "sound": (PACKED, b"".join(PACKED)),
        "rotten": (PACKED, replace_record(PACKED, 7, corrupt_byte(PACKED[7]))),
        "forged": (
            PLAIN,
            replace_record(PLAIN, 9, make_record(9, compressed=False, seed=99)),
        ),
        "cut": (PACKED, b"".join(PACKED[:39])[:-10]),
        "shortened": (PACKED, replace_record(PACKED, 37, b"")),
        "extended": (PACKED, b"".join(PACKED) + make_record(77)),
    }
    replicas = [
        (replica, name, b"".join(records))
        for name, (records, _) in cases.items()
        for replica in "ab"
    ]
    replicas += [("c", name, content) for name, (_, content) in cases.items()]
    replicas += [(replica, "lost", PACKED[0]) for replica in "ab"]
    audit = audit_replicas(
        create_small_df(spark, replicas, ARCHIVES_SCHEMA), SMALL_TREE
    )
    assert set(rows(audit.filter("replica != 'c'"), "finding")) == {("intact",)}
    assert set(rows(audit.filter("roots_agree"), "archive")) == {("sound",)}
    assert set(
        rows(
            audit.filter("replica = 'c'"),
            "archive",
            "finding",
            "offset",
            "uri",
            "repair_from",
        )
    ) == {
        ("sound", "intact", None, None, None),
        ("rotten", "corrupt", offset(PACKED, 7), "http://example.org/7", "b"),
        ("forged", "altered", offset(PLAIN, 9), "http://example.org/9", "b"),
        ("cut", "corrupt", offset(PACKED, 38), "http://example.org/38", "b"),
        ("cut", "missing", offset(PACKED, 39), "http://example.org/39", "b"),
        ("shortened", "altered", offset(PACKED, 37), "http://example.org/37", "b"),
        ("shortened", "moved", offset(PACKED, 38), "http://example.org/38", "b"),
        ("shortened", "moved", offset(PACKED, 39), "http://example.org/39", "b"),
        ("extended", "unexpected", offset(PACKED, 40), "http://example.org/77", None),
        ("lost", "absent", None, None, None),
    }


@pytest.mark.parametrize("streamed", [False, True])
def test_audit_of_two_directories_reports_other_replica_as_repair_source(
    spark, tmp_path, streamed
):
    replica_dirs = {"east": tmp_path / "east", "west": tmp_path / "100% west"}
    for replica_dir, corrupt_index in zip(replica_dirs.values(), (2, 33)):
        replica_dir.mkdir()
        (replica_dir / "crawl.warc.gz").write_bytes(
            replace_record(PACKED, corrupt_index, corrupt_byte(PACKED[corrupt_index]))
        )
        (replica_dir / "notes.txt").write_text("not an archive")
    audit = audit_replicas(
        read_replicas(spark, {name: str(path) for name, path in replica_dirs.items()}),
        streamed=streamed,
    )
    assert sorted(
        rows(audit, "archive", "replica", "finding", "offset", "length", "repair_from")
    ) == [
        ("crawl.warc.gz", "east", "corrupt", offset(PACKED, 2), len(PACKED[2]), "west"),
        (
            "crawl.warc.gz",
            "west",
            "corrupt",
            offset(PACKED, 33),
            len(PACKED[33]),
            "east",
        ),
    ]


@pytest.mark.parametrize(
    ("copies", "findings"),
    [
        ([], []),
        (
            [
                ("a", None, None),
                (None, None, b""),
                ("a", "x", PLAIN[1]),
                ("a", "x", PLAIN[1]),
                (None, "x", PLAIN[2]),
            ],
            [
                ("", "", "corrupt"),
                ("", "a", "corrupt"),
                ("x", "", "disputed"),
                ("x", "a", "disputed"),
            ],
        ),
    ],
)
def test_handles_edge_case_rows_and_empty_input(spark, copies, findings):
    audit = audit_replicas(
        with_conflicting_columns(create_small_df(spark, copies, ARCHIVES_SCHEMA))
    )
    assert sorted(rows(audit, "archive", "replica", "finding")) == findings
