"""PII detection tests. All addresses, numbers and credentials in this file are synthetic."""

import hashlib
import re
import time
from unittest.mock import Mock

from hypothesis import given, settings
from hypothesis import strategies as st

from lendrisk.llm import identifiers, jobs
from lendrisk.llm.identifiers import FORMAT_KINDS, finder_of_patterns, mentions
from lendrisk.llm.personal_data import BootstrapConfig, find_personal_data, redact
from lendrisk.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    documents_from_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import column, rows

TEXT_FRAGMENTS = [
    *"@.+-_ (\né٣a1",
    "00",
    "256",
    "1.2",
    "10.0.0.",
    "a@b.c",
    "4111 1111 1111 1111",
    "+1 (555) 010-99",
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_format_spans_match_reference_regexes(text):
    assert sorted(
        mention[:3] for mention in mentions(text) if mention.kind in FORMAT_KINDS
    ) == sorted(find_reference_spans(text))


def test_scans_repetitive_input_in_linear_time():
    start = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "+1", "a.", "@", "(1", "1-a"):
        mentions(f"{fragment * 200_000} @")
    assert time.process_time() - start < 20


def test_candidates_include_numbers_codes_handles_and_obfuscated_emails():
    values = [
        "(020) 7946-0000",
        "AB-12/x9",
        "@some_one",
        "j.doe [at] example [dot] org",
        "jo at example dot org",
    ]
    candidates = mentions(", or at ".join(["plain words in 1999", *values]))
    assert [(mention.kind, mention.value) for mention in candidates] == [
        (None, value) for value in values
    ]


def test_detects_labeled_values_regardless_of_format():
    cases = {
        "password: correcthorse": [("credential", "correcthorse")],
        "My Account: 48213.": [("account", "48213")],
        '{"secret": "open sesame", "passwd":"a!b"}': [
            ("credential", "open sesame"),
            ("credential", "a!b"),
        ],
        "token=x#y$z, ssn: 000 00 0000": [
            ("credential", "x#y$z"),
            ("account", "000 00 0000"),
        ],
        "account: jo@example.org": [("email", "jo@example.org")],
        'password = "", token == other, betoken: this, account:\nThe end': [],
    }
    assert {
        text: [(mention.kind, mention.value) for mention in mentions(text)]
        for text in cases
    } == cases


def test_skips_tokenization_when_no_pattern_can_match(monkeypatch):
    tokenizer = Mock(wraps=identifiers._CONTEXT_TOKEN)
    monkeypatch.setattr(identifiers, "_CONTEXT_TOKEN", tokenizer)
    find = finder_of_patterns({"login : _", "= _ the", "signed by _"})
    assert [
        find(text)
        for text in ("", " \n", prose(1, 500), "the login page", "note: this")
    ] == [[]] * 5
    tokenizer.findall.assert_not_called()


def test_matches_pattern_in_small_and_large_pattern_sets():
    texts = [
        "é LOGIN:quux",
        "x = quux the end",
        "Signed\nby 'quux'",
        "",
        "relogin: quux",
    ]
    for n_extra in (0, 500):
        extra_patterns = {
            f"{word}zz _" for word in re.findall(r"\w+", prose(2, n_extra))
        }
        find = finder_of_patterns(
            {"login : _", "= _ the", "signed by _", *extra_patterns}
        )
        assert [[mention.value for mention in find(text)] for text in texts] == [
            ["quux"]
        ] * 3 + [[], []]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, *"[]):=\r\x1c\xa0", "at", " dot "])
        | st.text(max_size=2)
    ).map("".join)
)
def test_hint_lines_and_tokens_match_reference_regexes(text):
    expected = [
        line.span()
        for line in re.finditer(".+", text)
        if re.search(r"[0-9@:=]|[\[(]at[\])]| dot ", line[0])
    ]
    assert identifiers._find_hint_lines(text) == expected
    assert identifiers._distinct_tokens(text) == set(re.findall(r"\w+|[^\w\s]", text))


def detect_pii_values(spark, texts, **options):
    spans = dict(
        rows(find_personal_data(documents_from_texts(spark, texts), **options))
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans[n]]
        for n, text in enumerate(texts)
    ]


def test_bootstrapping_iteratively_discovers_new_formats_and_patterns(spark):
    texts = [
        f"{prose(n, 9)} Ring me on +1 555 010 {n:04} {prose(-n, 9)}" for n in range(30)
    ]
    texts += [f"{prose(n, 8)} ring me on 020 7946 {n:04}" for n in range(12)]
    texts += [f"{prose(n, 7)} whose landline is 020 7946 {n:04}" for n in range(12)]
    texts += [
        "whose landline is 01632/960001",
        "See ISBN 978-0-00-000000 for more",
        "\U0001f600 password: hunter22",
    ]
    detections = detect_pii_values(spark, texts)
    assert detections[0] == [("phone", "+1 555 010 0000")]
    assert detections[30] == detections[42] == [("likely_phone", "020 7946 0000")]
    assert detections[-3:] == [
        [("likely_phone", "01632/960001")],
        [],
        [("credential", "hunter22")],
    ]
    assert (
        detect_pii_values(
            spark, texts, bootstrapping=BootstrapConfig(max_iterations=1)
        )[-3]
        == []
    )


def test_rejects_patterns_with_mixed_kinds_or_single_distinct_seed(spark):
    texts = [
        f"see the {value}"
        for n in range(20)
        for value in (f"u{n}@example.org", f"10.0.0.{n}")
    ]
    texts += ["write to u1@example.org"] * 50 + [
        "see the ISO-8601",
        "write to room-4711",
    ]
    assert detect_pii_values(spark, texts)[-2:] == [[], []]


def test_supports_custom_seed_kinds(spark):
    seed_rows = [("patient", f"px-{n:05}") for n in range(8)]
    seeds = create_small_df(
        spark, [*seed_rows, (None, None)], "kind string, value string"
    )
    detections = detect_pii_values(
        spark, [f"admitted under chart PX-{n:05}" for n in range(10)], seeds=seeds
    )
    assert detections[9] == [("likely_patient", "PX-00009")]


def test_detects_alphabetic_names_from_seeds_and_high_precision_patterns(spark):
    names = [f"zed{letter}" for letter in "abcdefghij"] + ["Jo Exampleton"]
    seeds = create_small_df(
        spark, (("user", name) for name in names), "kind string, value string"
    )
    texts = [f"logged in as {name}" for name in [*names, "quux"]] + [
        "ask ZEDA, not zedax"
    ]
    texts += [f"as {prose(n, 1)}" for n in range(60)]
    detections = detect_pii_values(spark, texts, seeds=seeds)
    assert (
        detections
        == [[("likely_user", name)] for name in [*names, "quux", "ZEDA"]] + [[]] * 60
    )


def test_redaction_covers_overlapping_spans(spark):
    docs = documents_from_texts(
        spark, ["é 10.0.0.1@example.org, 10.0.0.2.", "nothing", None]
    )
    docs_with_spans = docs.join(find_personal_data(docs), "doc_id").orderBy("doc_id")
    redacted_df = docs_with_spans.select(redact("text", "spans").alias("text"))
    assert column(redacted_df, "text") == ["é [EMAIL], [IP].", "nothing", None]


def test_handles_edge_case_rows_and_empty_input(spark):
    pii_rows = [
        (None, "a@b.org", None),
        (6, "é a@b.org", None),
        (20, f"{prose(1, 200_000)} a@b.org", None),
    ]
    actual = rows(
        find_personal_data(
            with_conflicting_columns(
                make_documents(spark, EDGE_CASE_ROWS + pii_rows + pii_rows)
            )
        )
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 6
    span_ends = sorted(
        (spans[0]["end"], doc_id or 0) for doc_id, spans in actual if spans
    )
    assert span_ends == sorted(
        (len(text), doc_id or 0) for doc_id, text, _ in pii_rows + pii_rows
    )
    assert find_personal_data(make_documents(spark, [])).count() == 0


def test_job_counts_and_digest_match_reference_spans(spark, medium_tables):
    texts = dict(
        rows(jobs.read_table(spark, medium_tables, "documents"), "doc_id", "text")
    )
    for doc_id, *counts, digest, spans in rows(
        jobs.personal_data(spark, medium_tables)
    ):
        expected = find_reference_spans(texts.pop(doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in FORMAT_KINDS
        ]
        assert digest == hashlib.sha256(serialized.encode()).hexdigest()
        assert spans.startswith(serialized)
    assert not texts
