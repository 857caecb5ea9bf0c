"""Audit replicas of WARC archives with Merkle trees.

Records that start in the same offset range are hashed, in order, into a leaf node. Adjacent nodes are hashed into their
parent, up to one root per file. Replicas are compared from the root down, descending only into mismatched nodes until
individual records are reached. Because the ranges are fixed, corruption that splits or merges records does not affect
other branches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    every,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    map_from_entries,
    map_values,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lendrisk.llm.frames import ScratchDir, scratch_space, stored
from lendrisk.llm.warc import hash_records

_NODE_PREFIX = "\x01"
_MAX_REPLICAS = 64


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Tree shape: leaves span ``leaf_bytes``, spans grow by ``fan_out`` per level, and the root spans the whole file."""

    leaf_bytes: int = 2**16
    fan_out: int = 32
    root_level: int = 3


def audit_replicas(
    archives: DataFrame,
    config: MerkleTreeConfig = MerkleTreeConfig(),
    *,
    streamed: bool = False,
) -> DataFrame:
    """Compare the copies in ``archives`` (``replica``, ``archive``, ``content``) and report the faults in each.

    A healthy copy produces one row with the ``finding`` ``intact``; any other produces one row per fault. All rows have
    ``archive``, ``replica``, the copy's ``root`` hash and a ``roots_agree`` flag. Fault rows also have the ``offset``,
    ``length`` and ``uri`` of the affected record and a replica to ``repair_from``. The consensus record at each offset
    is the one that passes its own checksum in the most replicas, so two replicas are enough. The findings are:

    - ``corrupt``: unreadable bytes, even if identical in all replicas;
    - ``altered``: a valid record that differs from the consensus, or ``disputed`` if the vote is tied;
    - ``missing``, or ``moved`` if the record is at another offset;
    - ``unexpected``: a record that most replicas lack;
    - ``absent``: the replica lacks the whole archive.

    Only hashes are shuffled. A task loads one file at a time or, if ``streamed``, reads it in chunks from the path in
    ``location``, which suits files of a gigabyte or more. ``warc.read_replicas`` provides both columns.

    A null content or location is treated as an empty, corrupt file, and a null name as an empty string. Duplicate rows
    count once. Other columns are ignored, and empty input produces an empty result.
    """
    normalized = archives.select(
        *(
            coalesce(archives[name].cast("string"), lit("")).alias(name)
            for name in ("replica", "archive")
        ),
        (
            archives["location"]
            if streamed
            else archives["content"].cast("binary").alias("content")
        ),
    )
    with scratch_space(archives.sparkSession) as scratch:
        levels = build_merkle_levels(
            hash_records(normalized, streamed=streamed), config, scratch
        )
        distinct_replicas = (
            levels[-1].select("replica").distinct().limit(_MAX_REPLICAS + 1)
        )
        replicas = sorted(name for (name,) in distinct_replicas.collect())
        if len(replicas) > _MAX_REPLICAS:
            raise ValueError(f"at most {_MAX_REPLICAS} replicas can be compared")
        suspect_records = scratch.save(
            find_suspect_leaves(levels, len(replicas)).select(
                "archive", "replica", inline("records")
            )
        )
        report = _expected_copies(levels[-1], replicas).join(
            _find_replica_faults(suspect_records, replicas),
            ["archive", "replica"],
            "left",
        )
        has_copy = col("root").isNotNull()
        return stored(
            report.select(
                "archive",
                "replica",
                "root",
                "roots_agree",
                when(has_copy, coalesce("finding", lit("intact")))
                .otherwise("absent")
                .alias("finding"),
                *(
                    when(has_copy, col(name)).alias(name)
                    for name in ("offset", "length", "uri", "repair_from")
                ),
            ).distinct()
        )


def build_merkle_levels(
    records: DataFrame, config: MerkleTreeConfig, scratch: ScratchDir
) -> list[DataFrame]:
    """Build and materialize each tree level, from leaves to roots. Leaves (level 0) also keep their ``records``.

    Each level has ``replica``, ``archive``, ``node``, ``parent``, ``hash`` and an ``intact`` flag for the whole subtree.
    """

    def build_level(children: DataFrame, child_entry: Column, level: int) -> DataFrame:
        nodes = children.groupBy("replica", "archive", col("parent").alias("node")).agg(
            sort_array(collect_set(child_entry)).alias("records"),
            every("intact").alias("intact"),
        )
        entries = transform(
            "records", lambda entry: concat_ws(":", entry["offset"], entry["hash"])
        )
        parent = (
            expr(f"node div {config.fan_out:d}")
            if level + 1 < config.root_level
            else lit(0).cast("long")
        )
        digest = sha2(concat_ws(",", lit(_NODE_PREFIX), entries), 256)
        return nodes.withColumns({"parent": parent, "hash": digest})

    leaf_records = records.withColumns(
        {
            "parent": expr(f"offset div {config.leaf_bytes:d}"),
            "hash": lower(F.hex("digest")),
        }
    )
    levels = [
        scratch.save(
            build_level(
                leaf_records, struct("offset", "hash", "length", "intact", "uri"), 0
            )
        )
    ]
    for level in range(1, config.root_level + 1):
        start_offset = col("node") * (config.leaf_bytes * config.fan_out ** (level - 1))
        nodes = build_level(
            levels[-1], struct(start_offset.alias("offset"), "hash"), level
        )
        levels.append(scratch.save(nodes.drop("records")))
    return levels


def find_suspect_leaves(levels: list[DataFrame], n_replicas: int) -> DataFrame:
    """Return the leaves reached from the roots through nodes that are mismatched, under-replicated or corrupt."""

    def find_suspect_nodes(nodes: DataFrame) -> DataFrame:
        is_healthy = (
            (count("*") == n_replicas)
            & (F.min("hash") == F.max("hash"))
            & every("intact")
        )
        return (
            nodes.groupBy("archive", "node")
            .agg(is_healthy.alias("sound"))
            .filter("NOT sound")
            .drop("sound")
        )

    suspect_nodes = find_suspect_nodes(levels[-1])
    for nodes in reversed(levels[:-1]):
        suspect_nodes = find_suspect_nodes(
            nodes.join(
                suspect_nodes.toDF("archive", "parent"),
                ["archive", "parent"],
                "left_semi",
            )
        )
    return levels[0].join(suspect_nodes, ["archive", "node"], "left_semi")


def _explode_replicas(replicas: list[str]) -> Column:
    return explode(lit(replicas).cast("array<string>"))


def _expected_copies(roots: DataFrame, replicas: list[str]) -> DataFrame:
    """Return one row per expected (archive, replica) pair."""
    roots_agree = (size("roots") == len(replicas)) & (
        size(array_distinct(map_values("roots"))) == 1
    )
    return (
        roots.groupBy("archive")
        .agg(map_from_entries(collect_list(struct("replica", "hash"))).alias("roots"))
        .withColumn("replica", _explode_replicas(replicas))
        .select(
            "archive",
            "replica",
            col("roots")[col("replica")].alias("root"),
            roots_agree.alias("roots_agree"),
        )
    )


def _find_replica_faults(suspect_records: DataFrame, replicas: list[str]) -> DataFrame:
    """Select the consensus record at each suspect offset by vote, and classify how each replica deviates from it."""

    def count_votes(version: Column) -> Column:
        votes = size(
            F.filter("versions", lambda other: other["hash"] == version["hash"])
        )
        return struct(votes.alias("votes"), version.alias("record"))

    consensus = col("winner.record")
    replica_record = col("own")
    max_votes = col("winner.votes")
    comparisons = (
        suspect_records.groupBy("archive", "offset")
        .agg(
            sort_array(
                collect_list(struct("replica", "hash", "length", "intact", "uri"))
            ).alias("versions")
        )
        .withColumn(
            "ballots",
            transform(
                F.filter("versions", lambda version: version["intact"]), count_votes
            ),
        )
        .withColumn("winner", array_max("ballots"))
        .withColumn(
            "tied",
            size(F.filter("ballots", lambda other: other["votes"] == max_votes))
            > max_votes,
        )
        .withColumn("replica", _explode_replicas(replicas))
        .withColumn(
            "own",
            get(
                F.filter(
                    "versions", lambda version: version["replica"] == col("replica")
                ),
                0,
            ),
        )
        .withColumn("hash", consensus["hash"])
    )
    replicas_by_hash = suspect_records.groupBy("archive", "hash").agg(
        collect_set("replica").alias("holders")
    )
    expected_at_offset = 2 * size("versions") >= len(replicas)
    expected_in_archive = 2 * size("holders") >= len(replicas)
    moved_or_missing = when(
        array_contains("holders", col("replica")), "moved"
    ).otherwise("missing")
    finding = (
        when(~replica_record["intact"], "corrupt")
        .when(
            replica_record.isNull(),
            when(expected_at_offset & consensus.isNotNull(), moved_or_missing),
        )
        .when(~expected_at_offset, when(~expected_in_archive, "unexpected"))
        .when(col("tied"), "disputed")
        .when(replica_record["hash"] != consensus["hash"], "altered")
    )
    has_consensus = expected_at_offset & ~col("tied")
    affected_record = when(has_consensus, consensus).otherwise(
        coalesce(replica_record, consensus)
    )
    findings = comparisons.join(replicas_by_hash, ["archive", "hash"], "left").select(
        "archive",
        "replica",
        finding.alias("finding"),
        "offset",
        affected_record["length"].alias("length"),
        affected_record["uri"].alias("uri"),
        when(has_consensus, consensus["replica"]).alias("repair_from"),
    )
    return findings.filter("finding IS NOT NULL")
