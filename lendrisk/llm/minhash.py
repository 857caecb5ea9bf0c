"""b-bit MinHash sketches (Li and König, 2010) over word shingles."""

import math
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lendrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    to_struct_array,
    is_run_start,
    list_array_to_matrix,
    matrix_to_list_array,
    lengths_to_offsets,
    mix64,
)
from lendrisk.llm.words import TokenizedTexts, map_text_batches

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
# Pairs whose estimate is this many standard errors below the threshold are pruned before the exact comparison.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and sketch parameters for b-bit MinHash.

    A text's shingle set holds the 64-bit hashes of its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. A shorter text is a single shingle. A signature keeps the low ``bits`` of each of the ``minima``
    MinHash values, and every ``band_rows`` values form an LSH band. With the defaults, a signature takes 64 bytes and
    the false negative rate for a pair exactly at the threshold is about five in a million.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    minima: int = 256
    bits: int = 2
    band_rows: int = 6

    def __post_init__(self) -> None:
        if self.minima % 64 or not 1 <= self.band_rows <= self.minima:
            raise ValueError(
                "the minima must be a multiple of 64 and fill at least one band"
            )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's size, its 128-bit digest, the LSH band keys and the packed signature."""
        fields = "n_shingles: bigint, digest: binary, bands: array<bigint>, signature: array<bigint>"
        return map_text_batches(text, self._sketch, f"struct<{fields}>")

    def shingles(self, text: Column | str) -> Column:
        """Return the full set of shingle hashes as an array column."""

        def compute_shingles(texts: pa.Array) -> pa.Array:
            shingles, offsets = self.shingle_sets(texts)
            return to_list_array(shingles.view(np.int64), offsets)

        return map_text_batches(text, compute_shingles, "array<bigint>")

    def estimate(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity from two signature columns."""

        @arrow_udf("double")
        def estimated_similarity(
            left_signatures: pa.Array, right_signatures: pa.Array
        ) -> pa.Array:
            return pa.array(
                self.similarity(
                    self.unpack(left_signatures), self.unpack(right_signatures)
                )
            )

        return estimated_similarity(left, right)

    @property
    def lowest_plausible_estimate(self) -> float:
        threshold = self.threshold_percent / 100
        p_collision = 0.5**self.bits
        p_match = p_collision + (1 - p_collision) * threshold
        return threshold - _STANDARD_ERRORS * math.sqrt(
            p_match * (1 - p_match) / self.minima
        ) / (1 - p_collision)

    def unpack(self, signatures: pa.ListArray) -> np.ndarray:
        """Reshape signatures to (text, bit plane, machine word). Each word holds the same bit of 64 MinHash values."""
        words_per_plane = self.minima // 64
        return (
            list_array_to_matrix(signatures, self.bits * words_per_plane)
            .view(np.uint64)
            .reshape(-1, self.bits, words_per_plane)
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the fraction of MinHash values whose retained bits all match, corrected for random collisions."""
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        p_collision = 0.5**self.bits
        return (1 - n_mismatches / self.minima - p_collision) / (1 - p_collision)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes in one flat array, along with per-text offsets."""
        words = TokenizedTexts(texts, _LOWER_CASE)
        is_shingle_start = words.remaining() >= np.repeat(
            np.minimum(words.counts, self.shingle_words), words.counts
        )
        shingles = words.windows(self.shingle_words)[is_shingle_start]
        text_indices = words.owner[is_shingle_start]
        for start, end in pairwise(
            lengths_to_offsets(np.bincount(text_indices)).tolist()
        ):
            shingles[start:end].sort()
        is_distinct = is_run_start(shingles) | is_run_start(text_indices)
        return shingles[is_distinct], lengths_to_offsets(
            np.bincount(text_indices[is_distinct], minlength=len(texts))
        )

    def _sketch(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingle_sets(texts)
        min_hashes = self._minima(shingles, offsets)
        n_bands = self.minima // self.band_rows
        bands = (
            min_hashes[:, : n_bands * self.band_rows]
            .reshape(-1, n_bands, self.band_rows)
            .sum(axis=2)
        )
        bit_planes = [
            np.packbits((min_hashes >> bit & 1).astype(np.uint8), axis=1)
            for bit in range(self.bits)
        ]
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return to_struct_array(
            {
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "bands": matrix_to_list_array(bands.view(np.int64)),
                "signature": matrix_to_list_array(np.hstack(bit_planes).view(np.int64)),
            }
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each text's minimum shingle hash per permutation, rehashed so that the low bits are uniform."""
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        non_empty = np.flatnonzero(np.diff(offsets))
        values = (shingles >> 32).astype(np.uint32) | 1
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        min_values = np.empty((self.minima, len(non_empty)), np.uint32)
        for i, odd_multiplier in enumerate(seeds.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(values, odd_multiplier, out=permuted),
                starts,
                out=min_values[i],
            )
        min_hashes = np.zeros((len(offsets) - 1, self.minima), np.uint64)
        min_hashes[non_empty] = min_values.T
        return mix64(min_hashes + seeds)
