"""BM25 term weighting and threshold search with block-max WAND (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    log1p,
    row_number,
    size,
)

from lendrisk.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)
from lendrisk.llm.frames import ScratchDir
from lendrisk.operators.joins import join_lookup

# Compare upper bounds with a tolerance so that floating-point error cannot prune a match.
_ROUNDING_TOLERANCE = 1e-7
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class BM25:
    """BM25 weighting with stop word removal.

    A term found in more than ``stop_share`` of the units is dropped unless it is among a unit's ``rarest_terms``.
    """

    k1: float = 1.2
    b: float = 0.75
    stop_share: float = 0.05
    rarest_terms: int = 12

    def postings(self, units: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Build postings (``unit``, ``term``, ``weight``) from a materialized table of ``unit`` and ``terms``.

        Weights are normalized to sum to 1 per unit. A query containing all of a unit's terms scores 1 regardless of
        the unit's length, so a single threshold applies to all units.
        """
        n_units, mean_length = units.agg(count("*"), avg(size("terms"))).first()
        term_freqs = (
            units.select(
                "unit", size("terms").alias("length"), explode("terms").alias("term")
            )
            .groupBy("unit", "length", "term")
            .agg(count("*").alias("tf"))
        )
        doc_freqs = (
            units.select(explode(array_distinct("terms")).alias("term"))
            .groupBy("term")
            .count()
        )
        tf, df = col("tf"), col("count")
        idf = log1p((n_units - df + 0.5) / (df + 0.5))
        length_norm = self.k1 * (
            1 - self.b + self.b * col("length") / (mean_length or 1.0)
        )
        weight = idf * tf * (self.k1 + 1) / (tf + length_norm)
        unit_window = Window.partitionBy("unit")
        return (
            join_lookup(term_freqs, scratch.save(doc_freqs), ["term"], spread_by="unit")
            .withColumn("rarity", row_number().over(unit_window.orderBy(df, "term")))
            .where(
                (df <= self.stop_share * n_units)
                | (df == 1)
                | (col("rarity") <= self.rarest_terms)
            )
            .select(
                "unit",
                "term",
                (weight / F.sum(weight).over(unit_window)).alias("weight"),
            )
        )


class BlockMaxIndex:
    """Inverted index with posting lists sorted by unit and the maximum weight per list and per block.

    Unit ids are zero-based. Each list ends with a zero-weight sentinel posting for unit ``end`` (the last id plus 1),
    so a seek never overruns its list. A posting key packs the list id in the high 32 bits and the unit in the low 32.
    """

    def __init__(
        self,
        terms: np.ndarray,
        units: np.ndarray,
        weights: np.ndarray,
        block_size: int = 8,
    ) -> None:
        vocabulary, list_ids = np.unique(terms, return_inverse=True)
        self.vocabulary = pd.Index(vocabulary)
        self.end = int(units.max(initial=-1)) + 1
        keys = np.concatenate(
            (list_ids << 32 | units, np.arange(len(vocabulary)) << 32 | self.end)
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.weights = np.concatenate((weights, np.zeros(len(vocabulary))))[order]

        posting_list_ids = self.keys >> 32
        posting_units = self.keys & _LOW_32_BITS_MASK
        list_starts = run_offsets(posting_list_ids)[:-1]
        block_starts = np.flatnonzero(
            (np.arange(len(keys)) - list_starts[posting_list_ids]) % block_size == 0
        )
        self.block_last = np.maximum.reduceat(self.keys, block_starts)
        self.block_max = np.maximum.reduceat(self.weights, block_starts)

        # A cursor stores its posting's position in unit order, so sorting a query's cursors orders them by unit.
        unit_order = np.argsort(posting_units, kind="stable")
        self.place_of_posting = np.argsort(unit_order)
        self.first_place = self.place_of_posting[list_starts]
        self.unit_at = posting_units[unit_order]
        self.list_at = posting_list_ids[unit_order] << 32
        self.list_max_at = np.maximum.reduceat(self.weights, list_starts)[
            posting_list_ids[unit_order]
        ]
        self.unit_starts = np.searchsorted(self.unit_at, np.arange(self.end + 1))

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list id, or -1 for out-of-vocabulary terms."""
        return self.vocabulary.get_indexer(terms)

    def score(self, unit: int, terms: np.ndarray) -> float:
        """Score one unit against the query ``terms`` without applying a threshold."""
        list_ids = sorted_distinct(self.lists_of(terms))
        lookup_keys = list_ids[list_ids >= 0] << 32 | unit
        postings = np.searchsorted(self.keys, lookup_keys)
        return float(self.weights[postings][self.keys[postings] == lookup_keys].sum())

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, unit, score) with a score of at least ``threshold``, which must be positive.

        ``query_ids`` and ``list_ids`` pair each query with its terms' posting lists; duplicate terms count once.
        Each step is vectorized across all queries to avoid per-query Python overhead.
        """
        cursors = sorted_distinct(query_ids << 32 | self.first_place[list_ids])
        matches: list[tuple[int, int, float]] = []
        while len(cursors):
            cursors, (query, unit, score) = self._step(
                cursors, threshold - _ROUNDING_TOLERANCE
            )
            is_match = score >= threshold
            matches.extend(
                zip(
                    query[is_match].tolist(),
                    unit[is_match].tolist(),
                    score[is_match].tolist(),
                )
            )
        return matches

    def _step(
        self, cursors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Score or skip one pivot per query. Return the remaining cursors and the (query, pivot, score) arrays."""
        positions = cursors & _LOW_32_BITS_MASK
        offsets = run_offsets(cursors >> 32)

        # The pivot is the unit at which the cumulative list maxima reach the threshold. No earlier unit can match.
        upper_bounds = np.concatenate(([0.0], np.cumsum(self.list_max_at[positions])))
        pivot_index = (
            np.searchsorted(upper_bounds, upper_bounds[offsets[:-1]] + threshold) - 1
        )
        active = pivot_index < offsets[1:]
        starts = offsets[:-1][active]
        ends = offsets[1:][active]
        pivot = self.unit_at[positions[pivot_index[active]]]
        query = cursors[starts] >> 32
        after_pivot = np.searchsorted(
            cursors, query << 32 | self.unit_starts[pivot + 1]
        )
        n_to_advance = after_pivot - starts
        group_starts = lengths_to_offsets(n_to_advance)[:-1]
        list_prefixes = self.list_at[positions[concat_ranges(starts, after_pivot)]]

        # Block maxima give a tighter bound. If it is below the threshold, skip to the next block or cursor.
        pivot_keys = list_prefixes | np.repeat(pivot, n_to_advance)
        block = np.searchsorted(self.block_last, pivot_keys)
        is_candidate = np.add.reduceat(self.block_max[block], group_starts) >= threshold
        next_block = (
            np.minimum.reduceat(
                self.block_last[block] & _LOW_32_BITS_MASK, group_starts
            )
            + 1
        )
        next_cursor = np.where(
            after_pivot < ends,
            self.unit_at[positions.take(after_pivot, mode="clip")],
            self.end,
        )
        target = np.where(is_candidate, pivot, np.minimum(next_block, next_cursor))

        posting = np.searchsorted(
            self.keys, list_prefixes | np.repeat(target, n_to_advance)
        )
        on_pivot = self.keys[posting] == pivot_keys
        score = np.add.reduceat(self.weights[posting] * on_pivot, group_starts)
        new_positions = self.place_of_posting[posting + on_pivot]
        advanced = (np.repeat(query, n_to_advance) << 32 | new_positions)[
            new_positions < self.unit_starts[self.end]
        ]
        return np.sort(
            np.concatenate((advanced, cursors[concat_ranges(after_pivot, ends)]))
        ), (query, pivot, score)
