"""Detect identifiers in a single text: rule-based matches, and candidates that must be classified by context."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

# Identifier kinds that can be detected by format alone.
FORMAT_KINDS = ("email", "ip", "card", "phone")
# Labels that determine the kind of the next value when followed by a colon or an equals sign.
LABELS_BY_KIND = {
    "credential": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "account": ("iban", "ssn", "passport", "account"),
}

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehinds do not affect the matches. They avoid retrying a long run from each of its characters.
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_OR_AT = re.compile(r"[0-9@]")
_HINT = re.compile(r"[0-9@]|[\[(]at[\])]| dot ")
# A candidate is an obfuscated email address, a sequence of digit groups, or a single token.
_CANDIDATE = re.compile(
    r"""\w++(?:[.+-]\w++)*+ (?: \ ?[\[(]at[\])]\ ? [\w-]++ (?:(?:\.|\ ?[\[(]dot[\])]\ ?)[\w-]++)++
                              | \ at\ [\w-]++ (?:\ dot\ [\w-]++)++ )
      | [(+]?[0-9]++ (?:[ ()./-]{1,2}[0-9]++(?!\w))++
      | [\w@]++ (?:[.+/-][\w@]++)*+""",
    re.VERBOSE,
)
_MIN_CANDIDATE_LENGTH = 6
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARS, _CONTEXT_TOKENS = 60, 3
_KIND_BY_LABEL = {
    label: kind for kind, labels in LABELS_BY_KIND.items() for label in labels
}
_LINE_HINTS = (*"0123456789@:=", "[at]", "[at)", "(at]", "(at)", " dot ")
# A labelled value is either a quoted string or everything up to the next whitespace, minus trailing punctuation.
_LABELLED = re.compile(
    rf"""\b((?a:{"|".join(_KIND_BY_LABEL)})) ["']? [ \t]*+ [:=] [ \t]*+
        (?: "([^"]++)" | '([^']++)' | (?!""|''|[:=>]++\s) ["']?+ (\S*[^\s.,;"')\]}}]) )""",
    re.VERBOSE | re.IGNORECASE,
)
_WITHIN_WORD = re.compile(r"(?<=\w)\w")
# Above this many words, one substring search per word costs about as much as tokenizing the text.
_MAX_WORDS_TO_SEARCH = 32


class Mention(NamedTuple):
    """A span in code points, end exclusive. ``kind`` is None for a candidate."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_format_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each kind's leftmost non-overlapping matches that pass validation. Invalid matches are not retried."""
    position = 0 if "@" in text else len(text)
    while email := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield "email", *email.span()
        position = email.end()
    for address in _IP.finditer(text):
        if all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in address[0].split(".")
        ):
            yield "ip", *address.span()
    for number in _CARD.finditer(text):
        if 13 <= len(digits := _digits(number[0])) <= 19 and passes_luhn(digits):
            yield "card", *number.span()
    for number in _PHONE.finditer(text):
        if 9 <= len(_digits(number[0])) <= 15:
            yield "phone", *number.span()


def mentions(text: str) -> list[Mention]:
    """Return all format matches, labelled values and candidates.

    Candidates contain a digit or an @, which may be obfuscated, e.g. as ``[at]``.
    """
    spans: list[tuple[str | None, int, int]] = []
    # Spans never cross lines, so only scan lines with a candidate hint, a colon or an equals sign.
    for start, end in _find_hint_lines(text):
        spans += [
            (kind, start + rel_start, start + rel_end)
            for kind, rel_start, rel_end in _find_line_spans(text[start:end])
        ]
    return [_build_mention(text, *span) for span in spans]


def finder_of_values(values: set[str]) -> Callable[[str], list[Mention]]:
    """Build a whole-word matcher for lowercase ``values`` of any format, excluding overlaps with ``mentions``."""
    lengths_by_first_token = defaultdict(set)
    for value in values:
        if first_token := _CONTEXT_TOKEN.match(value):
            lengths_by_first_token[first_token[0]].add(len(value))

    def find_matches(text: str) -> list[Mention]:
        spans = []
        for token in _CONTEXT_TOKEN.finditer(text):
            for length in lengths_by_first_token.get(token[0].lower(), ()):
                start, end = token.start(), token.start() + length
                if (
                    end <= len(text)
                    and text[start:end].lower() in values
                    and not _WITHIN_WORD.match(text, end)
                ):
                    spans.append((start, end))
        return _additional_mentions(text, spans)

    return find_matches


def finder_of_patterns(patterns: set[str]) -> Callable[[str], list[Mention]]:
    """Build a matcher for tokens of any format with a context in ``patterns``, excluding overlaps with ``mentions``."""
    by_longest_word = defaultdict(list)
    anchors_by_punctuation = defaultdict(set)
    for pattern in patterns:
        words = sorted(
            (word for word in pattern.split(" ") if word not in ("_", "#")), key=len
        ) or ["_"]
        by_longest_word[words[-1]].append(words)
        anchors_by_punctuation[
            frozenset(word for word in words if len(word) == 1 and not word.isalnum())
        ].add(words[-1])
    all_punctuation = set().union(*anchors_by_punctuation)

    def may_contain_pattern(lower_text: str) -> bool:
        """Prefilter with cheap substring searches: a match requires the pattern's punctuation and longest word."""
        text_punctuation = {char for char in all_punctuation if char in lower_text}
        anchor_sets = [
            anchors
            for required, anchors in anchors_by_punctuation.items()
            if required <= text_punctuation
        ]
        exceeds_search_limit = sum(map(len, anchor_sets)) > _MAX_WORDS_TO_SEARCH
        return exceeds_search_limit or any(
            anchor in lower_text for anchors in anchor_sets for anchor in anchors
        )

    def find_matches(text: str) -> list[Mention]:
        if not may_contain_pattern(lower_text := text.lower()):
            return []
        text_tokens = _distinct_tokens(lower_text)
        anchors = by_longest_word.keys() & text_tokens
        candidate_patterns = [
            words
            for anchor in anchors
            for words in by_longest_word[anchor]
            if text_tokens.issuperset(words)
        ]
        spans = []
        for token in _CANDIDATE.finditer(text) if candidate_patterns else ():
            context = text[
                max(token.start() - _CONTEXT_CHARS, 0) : token.end() + _CONTEXT_CHARS
            ].lower()
            if any(
                words[0] in context and words[-1] in context
                for words in candidate_patterns
            ):
                spans.append(token.span())
        return [
            mention
            for mention in _additional_mentions(text, spans)
            if not patterns.isdisjoint(mention.patterns)
        ]

    return find_matches


def _find_hint_lines(text: str) -> list[tuple[int, int]]:
    """Return the spans of lines containing a hint. Substring searches are much faster here than a single regex."""
    lines = set()
    for hint in _LINE_HINTS:
        end = 0
        while (position := text.find(hint, end)) >= 0:
            end = newline if (newline := text.find("\n", position)) >= 0 else len(text)
            lines.add((text.rfind("\n", 0, position) + 1, end))
    return sorted(lines)


def _distinct_tokens(text: str) -> set[str]:
    """Return the distinct word and punctuation tokens in a text.

    Most whitespace-delimited chunks are already single words and can skip the regex.
    """
    chunks = set(text.split())
    words = set(filter(str.isalnum, chunks))
    return words.union(_CONTEXT_TOKEN.findall(" ".join(chunks - words)))


def _additional_mentions(text: str, spans: list[tuple[int, int]]) -> list[Mention]:
    existing = [mention[:3] for mention in mentions(text)] if spans else []
    return [
        _build_mention(text, None, *span)
        for span in _drop_overlapping_spans(existing, spans)
    ]


def _drop_overlapping_spans(
    existing: list[tuple[str | None, int, int]], spans: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    existing = sorted(existing, key=lambda span: span[1])
    starts = [start for _, start, _ in existing]
    running_max_end = list(accumulate((end for _, _, end in existing), max, initial=0))
    return [
        (start, end)
        for start, end in spans
        if running_max_end[bisect_left(starts, end)] <= start
    ]


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _find_labelled_spans(line: str) -> Iterator[tuple[str, int, int]]:
    for match in _LABELLED.finditer(line):
        start, end = match.span(match.lastindex)
        # Extend the span, since digit groups and obfuscated email addresses can contain spaces.
        for token in _CANDIDATE.finditer(line, start):
            if token.start() >= end:
                break
            end = max(end, token.end())
        yield _KIND_BY_LABEL[match[1].lower()], start, end


def _find_line_spans(line: str) -> list[tuple[str | None, int, int]]:
    rule_spans = sorted(find_format_spans(line), key=lambda span: span[1])
    format_offsets = {span[1:] for span in rule_spans}
    rule_spans += [
        span for span in _find_labelled_spans(line) if span[1:] not in format_offsets
    ]
    tokens = (
        (token.span() for token in _CANDIDATE.finditer(line))
        if _HINT.search(line)
        else ()
    )
    candidates = (
        span
        for span in tokens
        if span[1] - span[0] >= _MIN_CANDIDATE_LENGTH and _HINT.search(line, *span)
    )
    return rule_spans + [
        (None, *span) for span in _drop_overlapping_spans(rule_spans, candidates)
    ]


def _context_tokens(snippet: str) -> list[str]:
    """Tokenize a snippet into lowercase words and punctuation, dropping quotes.

    Other identifiers are masked so that they do not leak into patterns.
    """
    tokens = _CONTEXT_TOKEN.findall(snippet.lower())
    return [
        "#" if _DIGIT_OR_AT.search(token) else token
        for token in tokens
        if token not in "\"'"
    ]


def _build_mention(text: str, kind: str | None, start: int, end: int) -> Mention:
    before = _context_tokens(text[max(start - _CONTEXT_CHARS, 0) : start])[
        -_CONTEXT_TOKENS:
    ]
    after = _context_tokens(text[end : end + _CONTEXT_CHARS])[:_CONTEXT_TOKENS]
    if kind is None and len(before) >= 2 and before[-1] in (":", "="):
        kind = _KIND_BY_LABEL.get(before[-2])
    contexts = [
        (before[-1:], []),
        (before[-2:], []),
        (before, []),
        (before[-1:], after[:1]),
        ([], after),
    ]
    patterns = (
        " ".join([*left, "_", *right])
        for left, right in contexts
        if any(map(str.isidentifier, left + right))
    )
    return Mention(kind, start, end, text[start:end], list(dict.fromkeys(patterns)))
