from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lendrisk.llm.text_statistics import STATISTIC_NAMES, text_counts, text_statistics
from lendrisk.llm.words import TokenizedTexts, iter_text_slices
from tests.llm.corpus import EDGE_CASE_ROWS, documents_from_texts, prose, split_words
from tests.support import column

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\U0001f600",
    " ",
    "\n",
    "\t",
    "\r",
    "\x0b",
    "\x1c",
    "\xa0",
    "\x00",
    "#",
    "x" * 7,
    "y" * 31,
]


def compute_reference_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
    }


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_tokenization_matches_regex_split_without_hash_collisions(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = tokenized.hashes.tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_text_slices_concatenate_to_original_array():
    texts = pa.array([None, "x" * 3_000_000, *["y" * 100_000] * 30, ""])
    slices = list(iter_text_slices(texts))
    assert len(slices) > 3
    assert pa.concat_arrays(slices) == texts


def test_text_counts_match_reference_implementation(spark):
    rng = np.random.default_rng(0)
    short_words = ["a ", "b ", "c\n", "\n", "é#\r\n", " "]
    texts = [text for _, text, _ in EDGE_CASE_ROWS] + [
        "a b a b a",
        "a a a a",
        "x y z",
        "x y z",
        "l\nl\n\n\nl \nl",
    ]
    texts += ["".join(rng.choice(short_words, rng.integers(25))) for _ in range(300)]
    actual = column(
        documents_from_texts(spark, texts).select(text_counts("text").alias("counts")),
        "counts",
    )
    assert actual == [compute_reference_counts(text) for text in texts]


def test_statistics_are_finite_and_independent_of_adjacent_rows(spark):
    texts = [
        "GO go go go!",
        *(text for _, text, _ in EDGE_CASE_ROWS),
        prose(1, 50),
        "go!",
        "GO go go go!",
    ]
    stats = np.array(
        column(
            documents_from_texts(spark, texts).select(
                text_statistics("text").alias("values")
            ),
            "values",
        )
    )
    assert np.isfinite(stats).all()
    assert stats[0].tolist() == stats[-1].tolist()
    by_name = dict(zip(STATISTIC_NAMES, stats[0]))
    assert (
        by_name["stutter_share"],
        by_name["top_word_share"],
        by_name["distinct_word_share"],
    ) == (0.25, 0.5, 0.75)
    assert (by_name["capital_share"], by_name["exclamation_share"]) == (2 / 9, 1 / 9)
