import math
from collections import Counter

import numpy as np
import pytest

from lendrisk.llm import decontamination, jobs
from lendrisk.llm.bm25 import BM25, BlockMaxIndex
from lendrisk.llm.decontamination import (
    to_continuation_tasks,
    drop_contaminated,
    find_contamination,
)
from lendrisk.llm.frames import scratch_space
from lendrisk.runtime import create_small_df
from tests.llm import corpus
from tests.llm.corpus import perturb_text, documents_from_texts, prose, split_words
from tests.support import column, rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 3, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
def test_pruned_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    frequency = 1 / np.arange(1, 151) ** 0.7
    weights = (rng.random((200, 150)) < frequency) * rng.random((200, 150)) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    query_mask = rng.random((300, 150)) < frequency * 2 * rng.random((300, 1))
    units, terms = np.nonzero(weights)
    index = BlockMaxIndex(terms, units, weights[units, terms], block_size)
    queries, query_terms = np.nonzero(query_mask & weights.any(axis=0))
    hits = index.search(
        np.tile(queries, 2), index.lists_of(np.tile(query_terms, 2)), threshold
    )
    scores = query_mask @ weights.T
    assert sorted(row[:2] for row in hits) == list(
        zip(*np.nonzero(scores >= threshold))
    )
    assert [row[2] for row in hits] == pytest.approx([scores[row[:2]] for row in hits])


def test_weights_match_bm25_formula(spark):
    units = create_small_df(
        spark, [(0, [1, 1, 2]), (1, [2])], "unit int, terms array<bigint>"
    )
    with scratch_space(spark) as scratch:
        weights = {
            (unit, term): weight
            for unit, term, weight in rows(BM25().postings(units, scratch))
        }
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare = math.log(2) * 2 / (2 + length_norm)
    common = math.log(1.2) / (1 + length_norm)
    assert weights == pytest.approx(
        {(0, 1): rare / (rare + common), (0, 2): common / (rare + common), (1, 2): 1}
    )


@pytest.mark.parametrize("segment_words", [10**6, 600])
def test_detects_leaks_at_any_offset_without_false_positives(
    spark, monkeypatch, segment_words
):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", segment_words)
    items = [(n, prose(1000 + n, 40), prose(2000 + n, 6)) for n in range(20)]
    items += [
        (20, prose(1, 300), prose(2, 30)),
        (21, "Which river runs through Quenby?", "the slow green Ash"),
    ]
    item_texts = [f"{question}\n{answer}" for _, question, answer in items]
    cases = [
        (f"{prose(n, n)} {item_texts[n % 22]} {prose(-n, 150 - n)}", [n % 22])
        for n in range(3, 150)
    ]
    cases += [
        (item_texts[3].upper().replace(" ", " — "), [3]),
        (perturb_text(item_texts[4], 5, seed=1), [4]),
        (f"{item_texts[6]} {prose(500, 900)} {item_texts[5]} {item_texts[6]}", [5, 6]),
        (" ".join(split_words(item_texts[10])[-22:]), [10]),
        (items[7][1], [7]),
        (items[8][2], []),
        (" ".join(sorted(split_words(item_texts[9]))), []),
        (f"{items[21][1]} {prose(501, 400)} {items[21][2]}", []),
        (prose(502, 3000), []),
    ]
    result_df = find_contamination(
        documents_from_texts(spark, (text for text, _ in cases)),
        create_small_df(spark, items, ITEMS_SCHEMA),
    )
    leaks = dict(rows(result_df, "doc_id", "leaks"))
    assert [[leak["item_id"] for leak in leaks[n]] for n in range(len(cases))] == [
        expected for _, expected in cases
    ]
    assert leaks[0] == [
        {"item_id": 3, "bm25": 1, "question_overlap": 1, "answer_overlap": 1}
    ]
    assert leaks[len(cases) - 5][0]["answer_overlap"] == 0


def test_detects_leaked_answer_with_low_bm25_score(spark):
    words = [[f"w{n}x{position}" for position in range(60)] for n in range(20)]
    items = create_small_df(
        spark,
        (
            (n, " ".join(tokens[:45]), " ".join(tokens[45:]))
            for n, tokens in enumerate(words)
        ),
        ITEMS_SCHEMA,
    )
    cases = [(tokens[-13:], [(n, 13 / 60)]) for n, tokens in enumerate(words)] + [
        (words[0][-12:], [])
    ]
    cases += [
        (
            [
                word
                for start in (0, 20, 45, 50, 55)
                for word in (*words[1][start : start + 3], "gap")
            ],
            [(1, 0.25)],
        )
    ]
    docs = documents_from_texts(
        spark,
        (
            " ".join([prose(n, 11 * n), *leak, prose(-n, 90)])
            for n, (leak, _) in enumerate(cases)
        ),
    )
    leaks = dict(rows(find_contamination(docs, items), "doc_id", "leaks"))
    for n, (_, expected) in enumerate(cases):
        assert [(leak["item_id"], leak["bm25"]) for leak in leaks[n]] == [
            (i, round(score, 6)) for i, score in expected
        ]


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(split_words(prose(10, 250_000))[-20:])
    texts = [
        (1, None),
        (2, ""),
        (3, "the"),
        (None, prose(6, 80)),
        (4, suffix),
        (4, suffix),
        (5, suffix),
    ]
    items = to_continuation_tasks(
        corpus.with_conflicting_columns(
            create_small_df(spark, texts, "item_id bigint, text string")
        )
    )
    docs = corpus.make_edge_case_documents(spark)
    actual = rows(find_contamination(docs, items), "doc_id", "n_items")
    assert len(actual) == len(corpus.EDGE_CASE_ROWS)
    assert sorted(row for row in actual if row[1]) == [(6, 1), (6, 1), (10, 2)]
    answer_only = create_small_df(spark, [(1, None, prose(7, 80))], ITEMS_SCHEMA)
    expected = Counter(row for row in rows(docs) if row[1] != prose(7, 80))
    assert Counter(rows(drop_contaminated(docs, answer_only))) == expected


def test_handles_empty_inputs(spark):
    items = create_small_df(spark, [(1, prose(1, 20), "yes")], ITEMS_SCHEMA)
    assert find_contamination(corpus.make_documents(spark, []), items).count() == 0
    assert rows(
        find_contamination(documents_from_texts(spark, [prose(1, 20)]), items.limit(0))
    ) == [(0, False, 0, [])]


def test_job_flags_documents_containing_at_least_half_of_an_item(spark, medium_tables):
    items = [
        corpus.get_shingles(text, 4)
        for text in column(jobs.read_table(spark, medium_tables, "benchmark"), "text")
    ]
    texts = rows(jobs.read_table(spark, medium_tables, "documents"), "doc_id", "text")
    shingles_by_doc = {doc_id: corpus.get_shingles(text, 4) for doc_id, text in texts}
    expected = {
        doc_id: any(2 * len(item & shingles) >= len(item) for item in items)
        for doc_id, shingles in shingles_by_doc.items()
    }
    assert any(expected.values())
    assert (
        dict(
            rows(
                jobs.benchmark_contamination(spark, medium_tables),
                "doc_id",
                "contaminated",
            )
        )
        == expected
    )
