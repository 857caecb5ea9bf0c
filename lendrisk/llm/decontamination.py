"""Finding test items of benchmarks in training documents.

The items are indexed with BM25. Every passage of every document is a query, and each item that scores above a
threshold is verified by how much of its question and its answer stand in the document, in order, near the passage.
Passages overlap so that any piece of an item lies whole within one. Case and punctuation are ignored.

A leak may carry little of an item's weight, as an answer in common words does. So a second index holds the items' runs
of three words, and retrieves each item of which a document has enough runs that it could be convicted.
"""

import math
import string
from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
)

from lendrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from lendrisk.llm.bm25 import BM25, BlockMaxIndex
from lendrisk.llm.frames import (
    ScratchDir,
    filter_by_identity,
    identity,
    hash_partition_id,
    scratch_space,
    stored,
)
from lendrisk.llm.words import WORD_PATTERN, TokenizedTexts, map_text_batches

# Items are indexed in segments of about this many words. One at a time goes to all tasks, for a pass over the corpus.
SEGMENT_WORDS = 1_000_000

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# The spaces and punctuation of Latin-1, of the General Punctuation block and of the CJK symbols block.
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_NGRAM_SIZE = 3
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
_LEAKS_DDL = "array<struct<item_id: bigint, bm25: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class ContaminationConfig:
    """When an item counts as leaked.

    Items are indexed in pieces of at most ``piece_words``, and passages are twice as long. A piece is retrieved if a
    passage holds ``min_score`` of its BM25 weight; leaks that score less are retrieved by their runs.

    A word of the item is matched if it lies in three consecutive words that the document has too. The item has leaked
    if ``min_overlap`` of both its question and its answer are matched, or of either and ``lone_part_words`` words in
    all. Fewer than ``min_words`` matched words prove nothing unless they are the whole item, and items below
    ``shortest_item`` words cannot be told from chance at all.
    """

    piece_words: int = 64
    min_score: float = 0.3
    min_overlap: float = 0.5
    min_words: int = 8
    lone_part_words: int = 13
    shortest_item: int = 5
    bm25: BM25 = BM25()

    def convicts(self, question: np.ndarray, answer: np.ndarray) -> bool:
        """Judge by which words of the question and of the answer are matched."""
        present = [
            part.mean() >= self.min_overlap for part in (question, answer) if len(part)
        ]
        needed = (
            min(self.min_words, len(question) + len(answer))
            if all(present)
            else self.lone_part_words
        )
        return any(present) and question.sum() + answer.sum() >= needed

    def fewest_words(self, question_words: int, answer_words: int) -> int:
        """A lower bound on the matched words with which ``convicts`` accepts an item of these lengths."""
        parts = [
            math.floor(self.min_overlap * words)
            for words in (question_words, answer_words)
            if words
        ]
        both = max(sum(parts), min(self.min_words, question_words + answer_words))
        return max(min(both, max(min(parts), self.lone_part_words)), 1)


def to_continuation_tasks(
    benchmark: DataFrame, answer_share: float = 0.25
) -> DataFrame:
    """Read items that are one ``text`` as continuation tasks: the closing words are the answer to the rest."""
    words = benchmark.select(
        "item_id", regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
    )
    asked = ceil(size("words") * (1 - answer_share)).cast("int")
    return words.filter("words IS NOT NULL").select(
        "item_id",
        array_join(F.slice("words", 1, asked), " ").alias("question"),
        array_join(F.slice("words", asked + 1, size("words")), " ").alias("answer"),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    matching: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): whether it is ``contaminated``, by ``n_items``, and ``leaks``.

    ``items`` has ``item_id``, ``question`` and ``answer``. ``leaks`` lists by item id the BM25 score and the overlaps
    of the best passage. Whole texts are searched, and none is shuffled.

    A null or empty text is clean. A null question or answer is empty and has a null overlap. Repeated documents get
    repeated results, repeated items count once, equal items under different ids are all reported, and null ids pass
    through. Other columns are ignored. Without items all is clean, and without documents the result is empty.
    """
    with scratch_space(docs.sparkSession) as scratch:
        per_document = _find_leaks(docs, items, matching, scratch).groupBy("identity")
        found = stored(per_document.agg(sort_array(collect_set("leak")).alias("leaks")))
    leaks = coalesce("leaks", array())
    return (
        docs.select(identity(docs).alias("identity"))
        .join(found, "identity", "left")
        .select(
            "identity.doc_id",
            (size(leaks) > 0).alias("contaminated"),
            size(leaks).alias("n_items"),
            leaks.alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    matching: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``find_contamination`` finds clean."""
    with scratch_space(docs.sparkSession) as scratch:
        contaminated = stored(
            _find_leaks(docs, items, matching, scratch).select("identity").distinct()
        )
    return filter_by_identity(docs, contaminated, keep=False)


def _normalized_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.utf8_lower(pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")),
        _PUNCTUATION_TO_SPACE,
    )


def _term_hashes(text: str) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        words = _normalized_words(texts)
        return to_list_array(words.hashes.view(np.int64), words.offsets)

    return map_text_batches(text, compute, "array<bigint>")


def _find_leaks(
    docs: DataFrame,
    items: DataFrame,
    matching: ContaminationConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """``identity`` and ``leak`` for each row of ``docs`` and each item found in it.

    What a segment finds is saved before the next is built, so memory does not grow with the number of items.
    """
    analysed = scratch.save(
        items.select(
            col("item_id").cast("long"),
            _term_hashes("question").alias("q"),
            _term_hashes("answer").alias("a"),
        )
        .select(
            "item_id",
            size("q").alias("question_words"),
            concat("q", "a").alias("terms"),
        )
        .distinct()
        .withColumn("entry", monotonically_increasing_id())
    ).filter(size("terms") >= max(matching.shortest_item, _NGRAM_SIZE))
    n_pieces = ceil(size("terms") / matching.piece_words)
    start, end = (
        floor((col("piece") + step) * size("terms") / n_pieces).cast("int")
        for step in (0, 1)
    )
    pieces = analysed.withColumn(
        "piece", explode(sequence(lit(0), n_pieces - 1))
    ).select(
        struct("entry", "piece").alias("unit"),
        F.slice("terms", start + 1, end - start).alias("terms"),
    )
    postings = scratch.save(
        matching.bm25.postings(pieces, scratch).select("unit.*", "term", "weight")
    )
    n_segments = math.ceil(
        (analysed.agg(F.sum(size("terms"))).first()[0] or 1) / SEGMENT_WORDS
    )

    def search_segment(number: int) -> DataFrame:
        own = hash_partition_id("entry", n_segments) == number
        segment = _IndexSegment(
            analysed.filter(own).toArrow(), postings.filter(own).toArrow(), matching
        )
        leaks = map_text_batches("text", segment.leaks, _LEAKS_DDL)
        return scratch.save(
            docs.select(identity(docs).alias("identity"), explode(leaks).alias("leak"))
        )

    return reduce(DataFrame.union, map(search_segment, range(n_segments)))


class _IndexSegment:
    """Some items with their index, ready to be searched within a task."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, matching: ContaminationConfig
    ) -> None:
        items = items.sort_by("entry")
        terms = items["terms"].combine_chunks()
        self.matching = matching
        self.item_ids = items["item_id"].to_pylist()
        self.question_words = items["question_words"].to_pylist()
        self.terms = terms.flatten().to_numpy()
        self.offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
        item = np.searchsorted(items["entry"].to_numpy(), postings["entry"].to_numpy())
        pieces, units = np.unique(
            item << 32 | postings["piece"].to_numpy(), return_inverse=True
        )
        self.item_of_unit = (pieces >> 32).tolist()
        self.index = BlockMaxIndex(
            postings["term"].to_numpy(), units, postings["weight"].to_numpy()
        )
        self.unit_offsets = np.searchsorted(pieces >> 32, np.arange(len(items) + 1))
        self.run_index = self._index_runs()

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = _normalized_words(texts)
        stride = self.matching.piece_words
        terms = words.hashes.view(np.int64)
        best: dict[tuple[int, int], tuple] = {}

        def verify(start: int, item: int, score: float | None = None) -> None:
            text = int(words.owner[start])
            wanted = self._terms_of(item)
            near = np.clip(
                (start - len(wanted), start + 2 * stride + len(wanted)),
                *words.offsets[text : text + 2],
            )
            matched = _matched_word_mask(wanted, terms[near[0] : near[1]])
            parts = np.split(matched, [self.question_words[item]])
            if matched.any() and self.matching.convicts(*parts):
                if score is None:
                    passage = terms[start : min(start + 2 * stride, near[1])]
                    score = max(
                        self.index.score(unit, passage)
                        for unit in range(*self.unit_offsets[item : item + 2])
                    )
                evidence = (
                    matched.sum(),
                    round(score, 6),
                    *(part.mean() if len(part) else None for part in parts),
                )
                best[text, item] = max(evidence, best.get((text, item), evidence))

        for start, unit, score in self.index.search(
            *self._queries(words), self.matching.min_score
        ):
            verify(start, self.item_of_unit[unit], score)
        for start, item in self._retrieved_by_runs(words, convicted=set(best)):
            verify(start, item)
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (text, item), (_, *figures) in best.items():
            found[text].append((self.item_ids[item], *figures))
        return pa.array(found, pa.list_(_LEAK_ARROW_TYPE))

    def _terms_of(self, item: int) -> np.ndarray:
        return self.terms[self.offsets[item] : self.offsets[item + 1]]

    def _index_runs(self) -> BlockMaxIndex:
        """A run weighs the words that it can match, over the fewest that convict. So every leak scores above 1."""
        lengths = np.diff(self.offsets)
        fewest = np.array(
            [
                self.matching.fewest_words(q, n - q)
                for q, n in zip(self.question_words, lengths)
            ]
        )
        starts = concat_ranges(self.offsets[:-1], self.offsets[1:] - _NGRAM_SIZE + 1)
        owners = np.repeat(np.arange(len(lengths)), lengths - _NGRAM_SIZE + 1)
        (runs, items), counts = np.unique(
            np.stack((_hash_ngrams(self.terms)[starts], owners)),
            axis=1,
            return_counts=True,
        )
        # Half a word of slack keeps rounding from losing a leak of exactly the fewest words.
        return BlockMaxIndex(runs, items, _NGRAM_SIZE * counts / (fewest[items] - 0.5))

    def _retrieved_by_runs(
        self, words: TokenizedTexts, convicted: Container[tuple[int, int]]
    ) -> Iterator[tuple[int, int]]:
        """For the other items that a text's runs would convict if they stood together: each passage near one."""
        stride = self.matching.piece_words
        runs = _hash_ngrams(words.hashes.view(np.int64))
        lists = self.run_index.lists_of(runs)
        known = np.flatnonzero(
            (lists >= 0) & (words.remaining()[: len(runs)] >= _NGRAM_SIZE)
        )
        for text, item, _ in self.run_index.search(
            words.owner[known], lists[known], 1.0
        ):
            if (text, item) in convicted:
                continue
            wanted, (first, end) = self._terms_of(item), words.offsets[text : text + 2]
            own = known[slice(*np.searchsorted(known, (first, end)))]
            matched = _ngram_coverage_mask(np.isin(_hash_ngrams(wanted), runs[own]))
            if self.matching.convicts(*np.split(matched, [self.question_words[item]])):
                hits = own[np.isin(runs[own], _hash_ngrams(wanted))]
                starts = np.arange(first, max(end - stride, first + 1), stride)
                before, through = np.searchsorted(
                    hits, (starts - len(wanted), starts + 2 * stride + len(wanted))
                )
                yield from (
                    (start, item) for start in starts[before < through].tolist()
                )

    def _queries(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Pair each passage, named by its first word, with the posting lists of its words."""
        stride = self.matching.piece_words
        lists = self.index.lists_of(words.hashes.view(np.int64))
        known = np.flatnonzero(lists >= 0)
        lists, owner = lists[known], words.owner[known]
        text_start = words.offsets[owner]
        text_end = words.offsets[owner + 1]
        passage = known - (known - text_start) % stride
        in_previous = passage > text_start
        in_own = ~in_previous | (passage + stride < text_end)
        return (
            np.concatenate((passage[in_own], passage[in_previous] - stride)),
            np.concatenate((lists[in_own], lists[in_previous])),
        )


def _matched_word_mask(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Whether each word of ``item`` lies in a run of words that ``passage`` has too."""
    present = set(_hash_ngrams(passage).tolist())
    return _ngram_coverage_mask([run in present for run in _hash_ngrams(item).tolist()])


def _ngram_coverage_mask(shared_runs: np.ndarray | list[bool]) -> np.ndarray:
    return np.convolve(shared_runs, np.ones(_NGRAM_SIZE)) > 0


def _hash_ngrams(terms: np.ndarray) -> np.ndarray:
    """A hash of every three consecutive terms."""
    count = max(len(terms) - _NGRAM_SIZE + 1, 0)
    columns = (
        terms.view(np.uint64)[step : step + count] for step in range(_NGRAM_SIZE)
    )
    return reduce(
        lambda so_far, column: so_far * GOLDEN_RATIO_64 + column, columns
    ).view(np.int64)
