"""Near-duplicate detection using b-bit MinHash LSH candidates, verified by exact Jaccard similarity.

Every pair that shares an LSH band is covered without materializing all pairs in a bucket:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is compared with the *pivot* (the first node) of each of its buckets. The resulting connected components
   are *clusters* (the ``family`` column). This links any number of near-duplicates of a text in linear work, and is
   repeated with new pivots while it keeps shrinking very large buckets.
3. Buckets that still hold thousands of clusters, such as documents quoting the same long passage, are rebucketed by
   rare shingles, which loses no similar pair. Their nodes are then compared with the pivots of the smaller buckets.
4. Pairs within a cluster need no comparison. The remaining pairs in a bucket are filtered by signature, in tiles of
   bounded size.
5. Nodes that resemble the same pivot are grouped into *blocks* of bounded size (the ``site`` column). When a pair
   passes the filter, one node *probes* the other's block and is compared with all of its nodes at once.

Signature bits are therefore compared first, and texts are fetched only for pairs that pass.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    concat,
    count,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lendrisk.llm.arrays import (
    lengths_to_offsets,
    split_by_cost,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)
from lendrisk.llm.components import find_component_roots
from lendrisk.llm.crowded_buckets import rebucket_by_rare_shingles
from lendrisk.llm.frames import (
    ScratchDir,
    broadcast_if_small,
    filter_by_identity,
    identity,
    join_summary,
    hash_partition_id,
    scratch_space,
    stored,
)
from lendrisk.llm.minhash import MinHash
from lendrisk.llm.words import iter_text_slices
from lendrisk.operators.joins import join_lookup

# Work unit sizes. These control how comparisons are distributed across tasks and never skip any.
TILE_NODES = 256
SITE_SHINGLES = 250_000
VISITORS_PER_LANE = 1000
PAIRS_WORTH_NEW_PIVOTS = 10**9
# If any bucket exceeds the first limit, all buckets above the second are rebucketed, since their nodes largely overlap.
STRAYS_WORTH_REGROUPING = 4096
STRAYS_OF_A_CROWD = 64
_PAIRS_PER_BATCH = 100_000


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if the Jaccard similarity of their full texts meets the threshold. ``component_id`` is the
    smallest id in the connected component, and the document with that id is marked ``kept``.

    Null texts and texts without words are never linked. Duplicate rows produce duplicate results, and different texts
    with the same id are separate documents. Null ids sort last, so ``component_id`` is null only if the component has
    no other id. Other columns are ignored, and empty input returns an empty result.
    """
    return _with_representatives(docs, minhash).select(
        "identity.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("identity") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns, deduplicated by id and text."""
    duplicate_keys = stored(
        _with_representatives(docs, minhash)
        .groupBy("identity", (F.col("identity") == F.col("leader")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    exact_duplicates = filter_by_identity(
        docs, duplicate_keys.filter("leads"), keep=True
    )
    deduplicated = (
        exact_duplicates.select(
            identity(exact_duplicates).alias("identity"), struct("*").alias("document")
        )
        .groupBy("identity")
        .agg(
            min_by("document", xxhash64(F.col("document").cast("string"))).alias(
                "document"
            )
        )
    )
    return filter_by_identity(docs, duplicate_keys, keep=False).union(
        deduplicated.select("document.*")
    )


def _with_representatives(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``identity``, ``n_shingles`` and the identity of its component's representative, ``leader``."""
    sketched = docs.select(
        identity(docs).alias("identity"), minhash.sketch("text").alias("sketch")
    )
    with scratch_space(docs.sparkSession) as scratch:
        sketches = scratch.save(sketched.select("identity", "sketch.*"))
        sketch_aggs = (
            any_value(name).alias(name) for name in ("n_shingles", "bands", "signature")
        )
        nodes = scratch.save(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("identity").alias("identity"),
                count("*").alias("n_rows"),
                *sketch_aggs,
            )
            .withColumn("node", monotonically_increasing_id())
        )
        roots = find_component_roots(
            _find_duplicate_links(docs, nodes, minhash, scratch), scratch
        )
        representatives = scratch.save(_select_representatives(nodes, roots, scratch))
        joined = join_lookup(
            sketches.select("identity", "n_shingles", "digest"),
            representatives,
            ["digest"],
            spread_by="identity",
        )
        return stored(
            joined.select(
                "identity", "n_shingles", coalesce("leader", "identity").alias("leader")
            )
        )


def _select_representatives(
    nodes: DataFrame, roots: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return ``digest`` and ``leader`` for linked or multi-row nodes. Most nodes are neither and are not shuffled."""
    linked_nodes = scratch.save(
        roots.select(explode(array("node", "root")).alias("node"), "root").distinct()
    )
    duplicate_nodes = scratch.save(
        nodes.join(broadcast_if_small(linked_nodes), "node", "left")
        .filter("root IS NOT NULL OR n_rows > 1")
        .select("digest", "identity", coalesce("root", "node").alias("root"))
    )
    representatives = scratch.save(
        duplicate_nodes.groupBy("root").agg(F.min("identity").alias("leader"))
    )
    return join_lookup(
        duplicate_nodes, representatives, ["root"], spread_by="digest"
    ).select("digest", "leader")


def _find_duplicate_links(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Return enough verified links (``node``, ``partner``) to connect all similar nodes that share a band."""
    members = _non_pivot_members(
        nodes.select("node", explode("bands").alias("bucket")), F.min("node"), scratch
    )
    candidate_ids = scratch.save(
        members.select(explode(array("node", "pivot")).alias("node")).distinct()
    )
    candidates = scratch.save(
        nodes.drop("bands").join(broadcast_if_small(candidate_ids), "node", "left_semi")
    )
    texts = _get_candidate_texts(candidates, docs, scratch)

    clusters = _PivotClusters(candidates, texts, minhash, scratch)
    unresolved = clusters.gather(members)
    if unresolved.most_strays > STRAYS_WORTH_REGROUPING:
        unresolved = min(
            unresolved,
            clusters.gather(clusters.regroup(unresolved)),
            key=attrgetter("pairs"),
        )
    probes = scratch.save(_visits_across_families(unresolved.members, minhash))
    cross_cluster_links = _verify_candidates(
        probes, unresolved.residents, texts, minhash, scratch
    )
    return reduce(DataFrame.union, [*clusters.links, cross_cluster_links])


class _UnresolvedBuckets(NamedTuple):
    """The ``members`` of buckets that span multiple clusters, and the number of ``pairs`` left to screen."""

    members: DataFrame
    residents: DataFrame
    pairs: float
    most_strays: int


class _PivotClusters:
    """Accumulates the ``links`` found by comparing candidates with their bucket pivots."""

    def __init__(
        self,
        candidates: DataFrame,
        texts: DataFrame,
        minhash: MinHash,
        scratch: ScratchDir,
    ) -> None:
        self.candidates = candidates
        self.texts = texts
        self.minhash = minhash
        self.scratch = scratch
        self.links: list[DataFrame] = []
        self.visits: list[DataFrame] = []

    def gather(self, members: DataFrame) -> _UnresolvedBuckets:
        """Compare members with their pivots, repeating with new pivots while that eliminates enough pairs."""
        unresolved = self._meet_pivots(members)
        previous_pairs = math.inf
        while PAIRS_WORTH_NEW_PIVOTS < unresolved.pairs < 0.75 * previous_pairs:
            previous_pairs = unresolved.pairs
            unresolved = self._meet_pivots(
                _non_pivot_members(unresolved.members, F.min("node"), self.scratch)
            )
        return unresolved

    def regroup(self, unresolved: _UnresolvedBuckets) -> DataFrame:
        """Rebucket oversized buckets. The smallest set becomes the pivot, as it adds the least to a shared passage."""
        is_oversized = F.col("strays") > STRAYS_OF_A_CROWD
        member_texts = self.texts.join(
            unresolved.members.filter(is_oversized), "node", "left_semi"
        )
        shingle_sets = member_texts.select(
            "node", self.minhash.shingles("text").alias("shingles")
        )
        rebucketed = rebucket_by_rare_shingles(
            shingle_sets, self.minhash.threshold_percent, self.scratch
        )
        postings = self.scratch.save(
            rebucketed.union(
                unresolved.members.filter(~is_oversized).select(*rebucketed.columns)
            )
        )
        return _non_pivot_members(
            postings, F.min(struct("n_shingles", "node"))["node"], self.scratch
        )

    def _meet_pivots(self, members: DataFrame) -> _UnresolvedBuckets:
        save = self.scratch.save
        pivots = self.candidates.selectExpr("node", "node AS family", "node AS site")
        self.visits.append(save(_pivot_probes(members, self.candidates, self.minhash)))
        self.links.append(
            _verify_candidates(
                self.visits[-1], pivots, self.texts, self.minhash, self.scratch
            )
        )
        roots = find_component_roots(reduce(DataFrame.union, self.links), self.scratch)
        self.links = [roots.toDF("node", "partner")]
        assignments = save(
            _assign_clusters(
                self.candidates, roots, reduce(DataFrame.union, self.visits)
            )
        )
        clustered = (
            members.filter("bucket_size > 2")
            .select("bucket", "node")
            .join(broadcast_if_small(assignments), "node")
        )
        mixed_buckets = save(_multi_cluster_buckets(clustered))
        cost = mixed_buckets.selectExpr(
            "zeroifnull(sum(double(strays) * total))", "zeroifnull(max(strays))"
        ).first()
        block_members = assignments.select("node", "family", "site")
        return _UnresolvedBuckets(
            clustered.join(broadcast_if_small(mixed_buckets), "bucket"),
            block_members,
            *cost,
        )


def _non_pivot_members(
    postings: DataFrame, pivot_agg: Column, scratch: ScratchDir
) -> DataFrame:
    """Return ``bucket``, ``pivot``, ``bucket_size`` and ``node`` for each member not selected by ``pivot_agg``."""
    buckets = postings.groupBy("bucket").agg(
        pivot_agg.alias("pivot"), count("*").alias("bucket_size")
    )
    # Materializing the buckets makes this a plain join, so adaptive query execution can split its skewed keys.
    shared_buckets = broadcast_if_small(scratch.save(buckets.filter("bucket_size > 1")))
    return scratch.save(
        postings.select("bucket", "node")
        .join(shared_buckets, "bucket")
        .filter("node != pivot")
    )


def _get_candidate_texts(
    candidates: DataFrame, docs: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return one ``text`` per ``node``. Only multi-row nodes need deduplication, so only their texts are shuffled."""
    texts = docs.select(identity(docs).alias("identity"), "text")
    candidate_keys = broadcast_if_small(candidates.select("identity", "node", "n_rows"))
    matched = scratch.save(
        texts.join(candidate_keys, "identity").select("node", "n_rows", "text")
    )
    deduplicated = scratch.save(
        matched.filter("n_rows > 1").select("node", "text").dropDuplicates(["node"])
    )
    return matched.filter("n_rows = 1").select("node", "text").union(deduplicated)


def _pivot_probes(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    signatures = broadcast_if_small(candidates.select("node", "signature"))
    return (
        members.select("node", F.col("pivot").alias("site"))
        .distinct()
        .join(signatures, "node")
        .join(signatures.toDF("site", "pivot_signature"), "site")
        .filter(
            minhash.estimate("signature", "pivot_signature")
            >= minhash.lowest_plausible_estimate
        )
        .selectExpr("node", "node AS family", "site")
    )


def _assign_clusters(
    candidates: DataFrame, roots: DataFrame, pivot_probes: DataFrame
) -> DataFrame:
    """Assign each node a cluster (``family``) and a block (``site``) in the group of the first pivot it resembles.

    ``weight`` is the total number of shingles in that pivot group.
    """
    first_pivots = pivot_probes.groupBy("node").agg(F.min("site").alias("home"))
    assignments = (
        candidates.join(roots, "node", "left")
        .join(first_pivots, "node", "left")
        .selectExpr(
            "node",
            "n_shingles",
            "signature",
            "coalesce(root, node) AS family",
            "coalesce(home, node) AS home",
        )
    )
    weights = assignments.groupBy("home").agg(F.sum("n_shingles").alias("weight"))
    block_id = xxhash64(
        "home", hash_partition_id("node", ceil(F.col("weight") / SITE_SHINGLES))
    )
    return join_summary(
        assignments, weights, "home", "node", max_rows=candidates.count()
    ).withColumn("site", block_id)


def _multi_cluster_buckets(crowd: DataFrame) -> DataFrame:
    """Return buckets that span multiple clusters. ``strays`` counts the members outside the largest cluster."""
    return (
        crowd.groupBy("bucket", "family")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("total"),
            F.max(struct("count", "family")).alias("largest"),
        )
        .selectExpr(
            "bucket",
            "total",
            "total - largest.count AS strays",
            "largest.family AS largest_family",
        )
        .filter("strays > 0")
    )


def _visits_across_families(crowd: DataFrame, minhash: MinHash) -> DataFrame:
    """Generate probes by screening the nodes outside each bucket's largest cluster against all bucket members.

    Each bucket is split into a grid of tiles. A minority node is replicated as a query across one row, and every
    member is replicated as a target down one column.
    """
    n_rows, n_cols = (
        ceil(F.col(count_col) / TILE_NODES) for count_col in ("strays", "total")
    )

    def assign_tile(row: Column, col: Column, is_query: bool) -> Column:
        return struct(
            xxhash64("bucket", row, col).alias("tile"), lit(is_query).alias("seeking")
        )

    query_tiles = transform(
        sequence(lit(0), n_cols - 1),
        lambda col: assign_tile(hash_partition_id("node", n_rows), col, True),
    )
    target_tiles = transform(
        sequence(lit(0), n_rows - 1),
        lambda row: assign_tile(row, hash_partition_id("node", n_cols), False),
    )
    is_minority = F.col("family") != F.col("largest_family")
    assignments = inline(
        when(is_minority, concat(query_tiles, target_tiles)).otherwise(target_tiles)
    )
    replicated = crowd.select(
        assignments,
        is_minority.alias("stray"),
        "node",
        "n_shingles",
        "signature",
        "family",
        "weight",
        "site",
    )

    def screen_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _align_batches_to_tiles(batches):
            yield from _screen_tiles(tiles, minhash)

    partitioned = replicated.repartition("tile").sortWithinPartitions("tile", "seeking")
    return partitioned.mapInArrow(
        screen_partition, "node bigint, family bigint, site bigint"
    ).distinct()


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by tile so that no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = run_offsets(combined["tile"].to_numpy())[-2]
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _screen_tiles(tiles: pa.RecordBatch, minhash: MinHash) -> Iterator[pa.RecordBatch]:
    """For each query node, yield the blocks of the targets in its tile that may be similar to it."""
    tile, is_query, is_minority, node, size, cluster, weight, block = (
        tiles[name].to_numpy(zero_copy_only=False)
        for name in (
            "tile",
            "seeking",
            "stray",
            "node",
            "n_shingles",
            "family",
            "weight",
            "site",
        )
    )
    signatures = minhash.unpack(tiles["signature"])
    block_ids, block_index = np.unique(block, return_inverse=True)
    # A pair of minority nodes appears twice. Only the lower-ranked node, from the lower-weight pivot group, probes.
    rank = np.argsort(np.lexsort((node, weight)))
    rank[~is_minority] = len(tile)

    queries = np.flatnonzero(is_query)
    targets = np.flatnonzero(~is_query)
    target_starts, target_ends = (
        np.searchsorted(tile[targets], tile[queries], side)
        for side in ("left", "right")
    )
    for start, end in split_by_cost(target_ends - target_starts, _PAIRS_PER_BATCH):
        left = np.repeat(
            queries[start:end], target_ends[start:end] - target_starts[start:end]
        )
        right = targets[concat_ranges(target_starts[start:end], target_ends[start:end])]
        min_size = np.minimum(size[left], size[right])
        max_size = np.maximum(size[left], size[right])
        is_eligible = (rank[left] < rank[right]) & (cluster[left] != cluster[right])
        is_eligible &= 100 * min_size >= minhash.threshold_percent * max_size
        left = left[is_eligible]
        right = right[is_eligible]
        is_candidate = (
            minhash.similarity(signatures[left], signatures[right])
            >= minhash.lowest_plausible_estimate
        )
        probes = sorted_distinct(
            left[is_candidate] << 32 | block_index[right[is_candidate]]
        )
        probe_rows = probes >> 32
        yield pa.record_batch(
            {
                "node": node[probe_rows],
                "family": cluster[probe_rows],
                "site": block_ids[probes & 0xFFFFFFFF],
            }
        )


def _verify_candidates(
    probes: DataFrame,
    block_members: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    scratch: ScratchDir,
) -> DataFrame:
    """Link the clusters of probes and block members whose exact Jaccard similarity meets the threshold.

    Heavily probed blocks are salted: members are replicated to every salt (``lane``) and probes are split among them.
    """
    salt_counts = probes.groupBy("site").agg(
        ceil(count("*") / VISITORS_PER_LANE).alias("lanes")
    )
    combined = probes.withColumn("visiting", lit(True)).unionByName(
        block_members.withColumn("visiting", lit(False))
    )
    probe_salt = array(hash_partition_id("node", F.col("lanes")))
    all_salts = sequence(lit(0), F.col("lanes") - 1)
    salted = scratch.save(
        join_summary(combined, salt_counts, "site", "node", max_rows=probes.count())
        .filter("lanes IS NOT NULL")
        .withColumn(
            "lane", explode(when(F.col("visiting"), probe_salt).otherwise(all_salts))
        )
        .select("node", "site", "lane", "visiting", "family")
    )
    salted_texts = texts.join(broadcast_if_small(salted), "node").select(
        "site", "lane", "visiting", "family", "text"
    )

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            chunks = map(minhash.shingle_sets, iter_text_slices(batch["text"]))
            sets = (
                shingles[start:end].copy()
                for shingles, offsets in chunks
                for start, end in pairwise(offsets)
            )
            yield from zip(
                *(
                    batch[name].to_pylist()
                    for name in ("site", "lane", "visiting", "family")
                ),
                sets,
            )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for _, block_rows in groupby(iter_shingled_rows(batches), itemgetter(0, 1)):
            links.extend(
                _find_site_links(
                    (row[2:] for row in block_rows), minhash.threshold_percent
                )
            )
            if len(links) >= _PAIRS_PER_BATCH:
                yield _links_to_batch(links)
                links = []
        yield _links_to_batch(links)

    partitioned = salted_texts.repartition("site", "lane").sortWithinPartitions(
        "site", "lane", "visiting", "family"
    )
    return partitioned.mapInArrow(verify_partition, "node bigint, partner bigint")


def _links_to_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    node, partner = np.array(links, np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": node, "partner": partner})


def _find_site_links(
    rows: Iterator[tuple[bool, int, np.ndarray]], threshold_percent: int
) -> Iterator[tuple[int, int]]:
    """Index the block members, which must come first, then stream the probes. Yield only links that merge clusters."""
    sides = groupby(rows, itemgetter(0))
    _, member_clusters, shingle_sets = zip(*next(sides)[1])
    clusters = np.array(member_clusters)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = lengths_to_offsets(sizes)[:-1]
    vocabulary, vocabulary_indices = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    parents: dict[int, int] = {}
    for _, cluster, shingles in next(sides, (True, ()))[1]:
        while cluster in parents:
            cluster = parents[cluster]
        in_probe = shingles[np.searchsorted(shingles[:-1], vocabulary)] == vocabulary
        intersection_sizes = np.add.reduceat(
            in_probe[vocabulary_indices], starts, dtype=np.int64
        )
        is_similar = 100 * intersection_sizes >= threshold_percent * (
            sizes + len(shingles) - intersection_sizes
        )
        root, *others = sorted({cluster, *clusters[is_similar].tolist()})
        for other in others:
            yield other, root
            parents[other] = clusters[clusters == other] = root
