"""Counts and ratios that describe a text, for quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from lendrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    to_struct_array,
    matrix_to_list_array,
    run_offsets,
)
from lendrisk.llm.words import TokenizedTexts, map_text_batches

COUNT_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "symbol_share",
    "capital_share",
    "digit_share",
    "exclamation_share",
    "stop_share",
    "other_punctuation_share",
    "duplicate_line_share",
    "repeated_window_share",
    "stutter_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
)

_SYMBOLS, _EXCLAMATIONS, _STOPS = "#*$%&|<>", "!?", ".,"
_OTHER_PUNCTUATION = "".join(
    sorted(set(string.punctuation) - set(_SYMBOLS + _EXCLAMATIONS + _STOPS))
)
_REPEAT_WINDOW = 3
_SHORT_WORD_BYTES = 3


def text_counts(text: Column | str) -> Column:
    """Return a struct of the ``COUNT_NAMES`` counts over the full text, all zero for a null or empty text.

    ``word_chars`` counts code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a word trigram that occurs more than once in the text.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        return to_struct_array(_compute_counts(words, _byte_histograms(words)))

    return map_text_batches(
        text,
        compute_batch,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_NAMES)}>",
    )


def text_statistics(text: Column | str) -> Column:
    """Return an array of finite statistics over the full text, in ``STATISTIC_NAMES`` order. No word list is needed."""
    return map_text_batches(text, _compute_statistics, "array<double>")


def _byte_histograms(words: TokenizedTexts) -> np.ndarray:
    histograms = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        for text in words.texts
    ]
    return np.array(histograms, np.int64).reshape(-1, 256)


def _count_characters(histograms: np.ndarray, characters: str) -> np.ndarray:
    return histograms[:, list(characters.encode())].sum(axis=1)


def _compute_counts(
    words: TokenizedTexts, histograms: np.ndarray
) -> dict[str, np.ndarray]:
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in words.texts
    ]
    code_points = histograms.sum(axis=1) - histograms[:, 0x80:0xC0].sum(axis=1)
    return {
        "n_words": words.counts,
        "word_chars": code_points - _count_characters(histograms, string.whitespace),
        "n_symbols": _count_characters(histograms, _SYMBOLS),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        "n_repeat_words": words.count_per_text(_repeated_window_mask(words)),
        "n_lines": np.array([len(lines) for lines in lines_per_text], np.int64),
    }


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= _REPEAT_WINDOW)
    keys = (
        words.windows(_REPEAT_WINDOW) + words.owner.astype(np.uint64) * GOLDEN_RATIO_64
    )[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    mask = np.zeros(len(words.hashes), bool)
    for shift in range(_REPEAT_WINDOW):
        mask[repeated_starts + shift] = True
    return mask


def _vocabulary_counts(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct words and the highest word frequency for each text."""
    keys = np.sort(words.owner << 44 | (words.hashes >> 20).astype(np.int64))
    offsets = run_offsets(keys)
    text_ids = keys[offsets[:-1]] >> 44
    top_word_counts = np.zeros(len(words.texts), np.int64)
    np.maximum.at(top_word_counts, text_ids, np.diff(offsets))
    return np.bincount(text_ids, minlength=len(words.texts)), top_word_counts


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    histograms = _byte_histograms(words)
    counts = _compute_counts(words, histograms)
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    n_distinct, top_word_counts = _vocabulary_counts(words)
    equals_next_word = (words.hashes == np.roll(words.hashes, -1)) & (
        words.remaining() > 1
    )
    columns = {
        "log_words": np.log1p(counts["n_words"]),
        "log_word_length": np.log1p(counts["word_chars"] / n_words),
        "log_line_length": np.log1p(counts["n_words"] / n_lines),
        "symbol_share": counts["n_symbols"] / n_chars,
        "capital_share": _count_characters(histograms, string.ascii_uppercase)
        / n_chars,
        "digit_share": _count_characters(histograms, string.digits) / n_chars,
        "exclamation_share": _count_characters(histograms, _EXCLAMATIONS) / n_chars,
        "stop_share": _count_characters(histograms, _STOPS) / n_chars,
        "other_punctuation_share": _count_characters(histograms, _OTHER_PUNCTUATION)
        / n_chars,
        "duplicate_line_share": counts["n_dup_lines"] / n_lines,
        "repeated_window_share": counts["n_repeat_words"] / n_words,
        "stutter_share": words.count_per_text(equals_next_word) / n_words,
        "short_word_share": words.count_per_text(words.lengths <= _SHORT_WORD_BYTES)
        / n_words,
        "distinct_word_share": n_distinct / n_words,
        "top_word_share": top_word_counts / n_words,
    }
    return matrix_to_list_array(
        np.column_stack([columns[name] for name in STATISTIC_NAMES])
    )
