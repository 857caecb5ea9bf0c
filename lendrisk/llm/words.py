"""Vectorized word tokenization and hashing for batches of texts, using NumPy on the UTF-8 bytes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lendrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    split_by_cost,
    mix64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2**20
_BYTES_PER_ROW = 256
_INLINE_HASH_BYTES = 32
_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays. A null text has no words.

    ``offsets`` holds the index of each text's first word, ``owner`` the text index of each word, and ``hashes`` a
    64-bit hash per word. ``translation`` is an optional ``bytes.translate`` table applied before tokenization.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None) -> None:
        self.texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad with spaces so that an eight-byte read at the start of any word stays in bounds.
        joined = b" ".join([b"", *self.texts, b" " * 8]).translate(translation)
        byte_values = np.frombuffer(joined, np.uint8)
        in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2]
        self.lengths = boundaries[1::2] - starts
        self.offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in self.texts])
        )
        self.counts = np.diff(self.offsets)
        self.owner = np.repeat(np.arange(len(self.texts)), self.counts)
        self.hashes = _hash_spans(joined, starts, self.lengths)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def windows(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        combined = self.hashes.copy()
        for shift in range(1, width):
            combined *= GOLDEN_RATIO_64
            combined[:-shift] += self.hashes[shift:] * (remaining[:-shift] > shift)
        return mix64(combined)

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner[mask], minlength=len(self.texts))


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans eight bytes at a time. Long spans are rare and are hashed individually with xxHash."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    def read_chunk(spans: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            uint64_view[starts[spans] + offset]
            & _LEADING_BYTE_MASKS[np.minimum(lengths[spans] - offset, 8)]
        )

    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_RATIO_64 + read_chunk(slice(None), 0)
    )
    pending_spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _INLINE_HASH_BYTES, 8):
        hashes[pending_spans] = mix64(
            hashes[pending_spans] + read_chunk(pending_spans, offset)
        )
        pending_spans = pending_spans[lengths[pending_spans] > offset + 8]
    for span in pending_spans:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about a megabyte to keep intermediate arrays small. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in split_by_cost(sizes + _BYTES_PER_ROW, _SLICE_BYTES):
        yield texts[start:end]


def map_text_batches(
    text: Column | str, batch_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF, one slice of texts at a time."""

    @arrow_udf(result_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return map_slices(text)
