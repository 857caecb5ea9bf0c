"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start on shards of equal size. In each iteration, every document proposes a move to the shard that
holds most of its neighbours, and moves are accepted in priority order, subject to the shard quotas. Unlinked documents
do not affect the edge cut, so they are assigned last to balance the shards.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    avg,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    md5,
    octet_length,
    pmod,
    row_number,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from lendrisk.llm.arrays import to_list_array, is_run_start, lengths_to_offsets
from lendrisk.llm.frames import ScratchDir, broadcast_if_small, scratch_space, stored
from lendrisk.llm.repeats import number_duplicates
from lendrisk.llm.words import TokenizedTexts, map_text_batches
from lendrisk.operators.joins import join_lookup
from lendrisk.operators.ordering import running_totals

# Storage overhead per row, in addition to its text.
ROW_OVERHEAD_BYTES = 8
# Moves are batched ("lots") by source, destination, cost grade and hash. This caps the batches collected to the driver.
_MAX_MOVE_BATCHES = 2**21
_MAX_SHARDS = 1024
_GRADES, _LOTS_PER_GRADE = 32, 32
# Propagation stops when two consecutive iterations reduce the edge cut by at most this fraction of the links.
_CONVERGENCE_THRESHOLD = 0.002
# Node tiers in assignment order. Small unlinked nodes come last because they allow the finest balancing.
_LINKED, _LARGE, _SMALL = range(3)


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. Final shard sizes are within ``tolerance`` of the mean, plus or minus the largest document.

    Up to ``max_together`` rows with the same id count as one document.
    """

    shards: int
    tolerance: float = 0.02
    max_iterations: int = 10
    max_together: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= _MAX_SHARDS:
            raise ValueError(
                f"the number of shards must lie between 1 and {_MAX_SHARDS}"
            )
        if self.max_together < 1:
            raise ValueError("a document has at least one row")


def row_size_bytes(text: Column | str) -> Column:
    return zeroifnull(octet_length(text)).cast("long") + ROW_OVERHEAD_BYTES


def link_equal_texts(docs: DataFrame) -> DataFrame:
    """Return links (``doc_id``, ``linked_id``) from each document to the lowest id with the same non-null text."""
    return _link_to_first(docs.select("doc_id", _digest(docs["text"])))


def link_shared_passages(
    docs: DataFrame, min_bytes: int = 200, min_words: int = 51
) -> DataFrame:
    """Return links from each document to the lowest id that contains the same passage.

    Each shared line of at least ``min_bytes`` adds one link. Word sequences are compared by winnowed fingerprints,
    regardless of position and line breaks, and add one more link per pair. A shared sequence of ``min_words`` words
    always has a shared fingerprint, and one over half that long may have one.
    """
    lines = docs.select(
        "doc_id", explode(array_distinct(split("text", "\n"))).alias("line")
    )
    long_lines = lines.filter(octet_length("line") >= min_bytes).select(
        "doc_id", _digest("line")
    )
    fingerprints = map_text_batches(
        "text", partial(_winnow_fingerprints, min_words=min_words), "array<bigint>"
    )
    doc_fingerprints = docs.select(
        "doc_id", explode_outer(fingerprints).alias("digest")
    )
    return _link_to_first(long_lines).union(_link_to_first(doc_fingerprints).distinct())


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    config: ShardingConfig,
    *,
    drop_text: bool = False,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous 0-based index within the shard) to ``docs`` (``doc_id``, ``text``).

    ``links`` (``doc_id``, ``linked_id``) are undirected. Duplicate links add weight, and links with a null or unknown
    endpoint are ignored. Slots are ordered by hash, so a shard is read in shuffled order. Ties are broken by id, so
    the result is deterministic.

    Rows that share an id are co-located, each in its own slot. Groups larger than ``max_together`` are split into
    chunks of that size, and only the first chunk keeps the links. Rows with a null id have no links. Null texts are
    sized as empty ones, and texts are never split, regardless of length. Other columns are preserved, but existing
    ``shard`` and ``slot`` columns are replaced. Empty input gives an empty result.

    Texts are shuffled once, or twice if their group is split. ``drop_text`` omits them and avoids that cost.
    """
    node_id = coalesce(
        docs["doc_id"].cast("long"), xxhash64(lit("no id"), docs["text"])
    )
    rows = docs.select(
        node_id.alias("node"),
        row_size_bytes("text").alias("size"),
        xxhash64("text").alias("text_hash"),
        struct("*")
        .dropFields("shard", "slot", *(["text"] if drop_text else []))
        .alias("document"),
    )
    with scratch_space(docs.sparkSession) as scratch:
        edges = scratch.save(_symmetrize_links(links))
        nodes = scratch.save(_build_nodes(rows, edges))
        oversized_nodes = nodes.filter(col("n_rows") > config.max_together)
        if not oversized_nodes.isEmpty():
            rows = _split_oversized_nodes(rows, oversized_nodes, config.max_together)
            nodes = scratch.save(_build_nodes(rows, edges))
        assignments = stored(
            _with_first_slots(
                scratch.save(_assign_node_shards(nodes, edges, config, scratch)),
                config.shards,
            )
        )
    slot_offset = row_number().over(Window.partitionBy("node").orderBy("text_hash")) - 1
    assigned_rows = rows.join(broadcast_if_small(assignments), "node")
    return assigned_rows.select(
        "document.*", "shard", (col("first_slot") + slot_offset).alias("slot")
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write one ``shard=N`` partition per shard, sorted by slot across its files. ``output_dir`` must not exist."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _digest(text: Column | str) -> Column:
    return unhex(md5(text)).alias("digest")


def _winnow_fingerprints(texts: pa.Array, min_words: int) -> pa.Array:
    """Return the minimum n-gram hash of each ``min_words`` window per text (Schleimer, Wilkerson and Aiken, 2003)."""
    words = TokenizedTexts(texts)
    ngram_size = min_words // 2 + 1
    hashes = words.windows(ngram_size).view(np.int64)
    min_hashes = hashes.copy()
    for shift in range(1, min_words - ngram_size + 1):
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    is_full_window = words.remaining() >= min_words
    min_hashes = min_hashes[is_full_window]
    text_ids = words.owner[is_full_window]
    is_new = is_run_start(min_hashes) | is_run_start(text_ids)
    return to_list_array(
        min_hashes[is_new],
        lengths_to_offsets(np.bincount(text_ids[is_new], minlength=len(texts))),
    )


def _link_to_first(doc_digests: DataFrame) -> DataFrame:
    """Link documents that share a ``digest`` to the lowest id, forming a star graph rather than all pairs."""
    digests = stored(doc_digests).dropna()
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("linked_id"), F.max("doc_id").alias("last_id")
    )
    first_ids = stored(groups.filter("linked_id < last_id").drop("last_id"))
    linked = join_lookup(digests, first_ids, ["digest"], spread_by="doc_id")
    return linked.filter("doc_id > linked_id").select("doc_id", "linked_id")


def _symmetrize_links(links: DataFrame) -> DataFrame:
    edges = links.select(
        col("doc_id").cast("long").alias("node"),
        col("linked_id").cast("long").alias("neighbour"),
    )
    return edges.union(edges.select("neighbour", "node")).filter("node != neighbour")


def _build_nodes(rows: DataFrame, edges: DataFrame) -> DataFrame:
    node_sizes = rows.groupBy("node").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    return node_sizes.join(
        edges.groupBy("node").agg(count("*").alias("degree")), "node", "left"
    )


def _split_oversized_nodes(
    rows: DataFrame, oversized_nodes: DataFrame, chunk_size: int
) -> DataFrame:
    """Split each oversized node's rows into chunks, assigning a new node id to every chunk except the first."""
    chunk_index = expr(f"repeat div {chunk_size:d}")
    node_id = when(chunk_index == 0, col("node")).otherwise(
        xxhash64("node", chunk_index)
    )
    return (
        number_duplicates(rows, "node", oversized_nodes)
        .withColumn("node", node_id)
        .drop("repeat")
    )


def _assign_node_shards(
    nodes: DataFrame, edges: DataFrame, config: ShardingConfig, scratch: ScratchDir
) -> DataFrame:
    """Return ``node``, ``n_rows`` and the final ``shard`` for both linked and unlinked nodes."""
    (mean_size,) = nodes.agg(zeroifnull(avg("size"))).first()
    tier = (
        when(col("degree") > 0, _LINKED)
        .when(col("size") > mean_size, _LARGE)
        .otherwise(_SMALL)
    )
    tiered = nodes.withColumns({"tier": tier, "draw": xxhash64("node")})
    node_offsets = scratch.save(
        running_totals(tiered, ["tier", "draw", "node"], {"end": col("size")})
    )
    tier_bytes = _sum_by_group(node_offsets, "tier", "size", _SMALL + 1)

    def assign_tier(tier: int, loads: np.ndarray) -> DataFrame:
        midpoint = col("end") - col("size") / 2 - int(tier_bytes[:tier].sum())
        shard = _shard_at_position(midpoint, _water_fill(loads, tier_bytes[tier]))
        return node_offsets.filter(col("tier") == tier).select(
            "node", "size", "n_rows", "degree", shard.alias("shard")
        )

    quotas = _linked_byte_quotas(tier_bytes[_LINKED], tier_bytes[_LARGE:].sum(), config)
    linked, loads = _propagate_labels(
        assign_tier(_LINKED, np.zeros(config.shards)), edges, quotas, config, scratch
    )
    large = assign_tier(_LARGE, loads)
    return linked.union(large).union(
        assign_tier(
            _SMALL, loads + _sum_by_group(large, "shard", "size", config.shards)
        )
    )


def _shard_at_position(position: Column, capacities: np.ndarray) -> Column:
    """Return the shard containing ``position``, where shards cover consecutive ranges sized by ``capacities``."""
    boundaries = from_json(
        lit(str(np.cumsum(capacities)[:-1].tolist())), "array<double>"
    )
    return F.size(F.filter(boundaries, lambda boundary: boundary <= position))


def _linked_byte_quotas(
    linked_bytes: int, unlinked_bytes: int, config: ShardingConfig
) -> tuple[float, float]:
    """Return the min and max linked bytes per shard that unlinked documents can still balance to within tolerance."""
    mean = (linked_bytes + unlinked_bytes) / config.shards
    slack = config.tolerance * mean
    unlinked_per_shard = unlinked_bytes / config.shards
    return (
        (0.0, mean)
        if unlinked_per_shard >= slack
        else (mean - slack - unlinked_per_shard, mean + slack)
    )


def _water_fill(loads: np.ndarray, extra_bytes: int) -> np.ndarray:
    """Allocate ``extra_bytes`` by water-filling, raising the least-loaded shards to a common level."""
    level = np.min(
        (np.cumsum(np.sort(loads)) + extra_bytes) / np.arange(1, len(loads) + 1)
    )
    return np.maximum(level - loads, 0)


def _sum_by_group(
    nodes: DataFrame, group_col: str, value_col: str, n_groups: int
) -> np.ndarray:
    totals = dict(nodes.groupBy(group_col).sum(value_col).collect())
    return np.array([totals.get(group, 0) for group in range(n_groups)])


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    quotas: tuple[float, float],
    config: ShardingConfig,
    scratch: ScratchDir,
) -> tuple[DataFrame, np.ndarray]:
    """Run label propagation until convergence or the iteration limit. Return the nodes and the bytes per shard."""
    loads = _sum_by_group(nodes, "shard", "size", config.shards).astype(float)
    n_links = edges.count() / 2
    previous_gain = float("inf")
    for iteration in range(config.max_iterations):
        proposals = scratch.save(_propose_moves(nodes, edges, iteration, config.shards))
        if proposals.isEmpty():
            break
        eligible = proposals.filter("due")
        batch_keys = ["shard", "destination", "lot", "stranded"]
        batches = (
            eligible.groupBy(*batch_keys)
            .agg(F.sum("size").alias("size"), F.sum("gain").alias("gain"))
            .toArrow()
        )
        accepted, loads = select_feasible_moves(batches, loads, *quotas)
        if len(accepted):
            batch_targets = broadcast(
                nodes.sparkSession.createDataFrame(
                    accepted.select([*batch_keys, "target"])
                )
            )
            moves = broadcast_if_small(
                eligible.join(batch_targets, batch_keys).select("node", "target")
            )
            updated_nodes = nodes.join(moves, "node", "left").withColumn(
                "shard", coalesce("target", "shard")
            )
            nodes = scratch.save(updated_nodes.drop("target"))
        gain = (
            accepted.filter(pc.field("target") == pc.field("destination"))["gain"]
            .to_numpy()
            .sum()
        )
        if gain + previous_gain <= _CONVERGENCE_THRESHOLD * n_links:
            break
        previous_gain = gain
    return nodes, loads


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, iteration: int, n_shards: int
) -> DataFrame:
    """Return the destination, gain and batch (``lot``) of each node with more links to another shard than to its own.

    Neighbours that move towards each other simultaneously would only swap shards. To prevent this, a move is eligible
    (``due``) in even iterations if it follows a neighbour with a smaller id, and in odd iterations a larger id.

    Batches rank moves by the bytes moved per link gained. Moves towards a hub get low priority, since its many
    neighbours may never fit in one shard and should not displace the small clusters that do.
    """

    def id_priority(id_col: str) -> Column:
        return col(id_col) if iteration % 2 else bitwise_not(id_col)

    current = broadcast_if_small(nodes.select("node", "size", "degree", "shard"))
    candidates = (
        edges.join(
            current.selectExpr("node AS neighbour", "shard AS destination", "degree"),
            "neighbour",
        )
        .groupBy("node", "destination")
        .agg(
            count("*").alias("links"),
            F.max(id_priority("neighbour")).alias("senior"),
            F.min("degree").alias("crowd"),
        )
        .groupBy("node")
        .agg(
            collect_list(struct("links", "senior", "destination", "crowd")).alias(
                "pulls"
            )
        )
    )
    best_candidate = array_max("pulls")
    local_candidate = get(
        F.filter("pulls", lambda candidate: candidate["destination"] == col("shard")), 0
    )
    n_batches = min(_MAX_MOVE_BATCHES // (2 * n_shards**2), _GRADES * _LOTS_PER_GRADE)
    cost = col("size") / col("gain") * best_candidate["crowd"]
    cost_grade = least(greatest(floor(log2(cost)), lit(0)), lit(_GRADES - 1))
    rank = cost_grade * _LOTS_PER_GRADE + pmod(
        xxhash64("node", lit(iteration)), lit(_LOTS_PER_GRADE)
    )
    return (
        candidates.join(current, "node")
        .withColumn(
            "gain", best_candidate["links"] - zeroifnull(local_candidate["links"])
        )
        .filter("gain > 0")
        .select(
            "node",
            "size",
            "shard",
            "gain",
            best_candidate["destination"].alias("destination"),
            (best_candidate["senior"] > id_priority("node")).alias("due"),
            local_candidate.isNull().alias("stranded"),
            floor(rank * n_batches / (_GRADES * _LOTS_PER_GRADE)).alias("lot"),
        )
    )


def select_feasible_moves(
    batches: pa.Table, loads: np.ndarray, min_load: float, max_load: float
) -> tuple[pa.Table, np.ndarray]:
    """Return the move batches that jointly fit the quotas, each with its ``target``, and the resulting shard loads.

    All batches start out accepted, so opposing moves offset each other. Overloaded shards then reject their
    lowest-priority incoming batches, and underloaded shards their lowest-priority outgoing ones, until no shard is
    further outside its quota than it started. A rejected ``stranded`` batch has no links to lose in its source shard,
    so it is redirected to the least-loaded shard if that improves the balance.
    """
    batches = batches.sort_by(
        [(name, "descending") for name in ("lot", "stranded", "shard", "destination")]
    )
    source = batches["shard"].to_numpy()
    size = batches["size"].to_numpy()
    target = batches["destination"].to_numpy().copy()
    can_redirect = batches["stranded"].to_numpy().copy()
    lower_bounds = np.minimum(loads, min_load)
    upper_bounds = np.maximum(loads, max_load)
    new_loads = (
        loads
        + np.bincount(target, size, len(loads))
        - np.bincount(source, size, len(loads))
    )

    def reassign(batch: int, shard: int) -> None:
        new_loads[target[batch]] -= size[batch]
        new_loads[shard] += size[batch]
        target[batch] = shard

    while (overloaded := (new_loads > upper_bounds).any()) or (
        new_loads < lower_bounds
    ).any():
        violation, endpoint = (
            (new_loads - upper_bounds, target)
            if overloaded
            else (lower_bounds - new_loads, source)
        )
        candidates = np.flatnonzero(
            (target != source) & (endpoint == violation.argmax())
        )
        for batch in candidates[
            : np.searchsorted(np.cumsum(size[candidates]), violation.max()) + 1
        ]:
            reassign(batch, source[batch])
            if (
                can_redirect[batch]
                and new_loads.min() + size[batch] < new_loads[source[batch]]
            ):
                reassign(batch, new_loads.argmin())
            can_redirect[batch] = False
    return (
        batches.append_column("target", pa.array(target)).filter(target != source),
        new_loads,
    )


def _with_first_slots(nodes: DataFrame, n_shards: int) -> DataFrame:
    counts = _sum_by_group(nodes, "shard", "n_rows", n_shards)
    shard_start = from_json(
        lit(str((np.cumsum(counts) - counts).tolist())), "array<bigint>"
    )[col("shard")]
    hashed_nodes = nodes.withColumn("draw", xxhash64(lit("slot"), "node"))
    node_offsets = running_totals(
        hashed_nodes, ["shard", "draw", "node"], {"end": col("n_rows")}
    )
    return node_offsets.select(
        "node", "shard", (col("end") - col("n_rows") - shard_start).alias("first_slot")
    )
