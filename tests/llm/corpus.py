"""Synthetic texts and documents for tests, and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendrisk.runtime import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """identity node size shard slot copies origin document score statistics kept host counts leaks spans
    row part key repeat serial a.b""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words mixed with common stop words."""
    rng = random.Random(seed)
    stop_words = ("the", "of", "and", "to", "in", "a")
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 9)))
        )
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (85, 6, 6, 3))[0] for word in words
    ).rstrip()


def perturb_text(text: str, num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(num_partitions)


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents(
        spark, ((doc_id, text, "web") for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


# Covers nulls in every column, blank and very long texts, a duplicate row, a duplicate id and a duplicate text.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\r\n", None),
    (4, prose(4, 80), None),
    (None, prose(5, 80), "books"),
    (None, None, None),
    (6, prose(6, 80), "books"),
    (6, prose(6, 80), "books"),
    (7, prose(7, 80), "web"),
    (7, prose(8, 80), "web"),
    (9, prose(4, 80), "books"),
    (10, prose(10, 250_000), "web"),
    (11, "x" * 1_200_000, ""),
    (-12, "naïve \U0001f600 text with\x00odd spaces", "web"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def duplicate_groups(texts: dict[int, str | None], width: int) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, linking all pairs with Jaccard similarity >= 0.8."""
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        sizes = sorted((len(left), len(right)))
        return 5 * sizes[0] >= 4 * sizes[1] > 0 and 9 * len(left & right) >= 4 * sum(
            sizes
        )

    return connected_components(
        shingles,
        (
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ),
    )


def has_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
