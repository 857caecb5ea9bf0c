"""Tests for per-participant chat rendering. All conversations in this file are synthetic."""

from collections import Counter

from lendrisk.llm import jobs
from lendrisk.llm.chat import ChatFormat, render_per_participant
from lendrisk.runtime import create_small_df
from tests.llm.corpus import has_python_udf, with_conflicting_columns
from tests.support import rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHAT_FORMAT = ChatFormat("<s>", "</s>")


def render(spark, turns, chat=CHAT_FORMAT):
    df = render_per_participant(
        with_conflicting_columns(create_small_df(spark, turns, TURNS_SCHEMA)), chat=chat
    )
    return {
        (row["conv_id"], row["perspective"], row["part"]): row
        for row in df.toArrow().to_pylist()
    }


def get_loss_span_texts(example: dict) -> list[str]:
    return [
        example["text"][span["start"] : span["end"]] for span in example["loss_spans"]
    ]


def test_renders_each_participant_as_assistant(spark):
    turns = [
        (1, 4, "Ana", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Ana", "Hi \U0001f600"),
        (1, 2, "Bo", "Yo"),
    ]
    examples = render(spark, [*turns, (1, 3, " Cy  Lee\n", "Hm")])
    assert examples.keys() == {(1, "Ana", 0), (1, "Bo", 0), (1, "Cy_Lee", 0)}
    assert examples[1, "Bo", 0]["text"] == (
        "<s>system\nBe kind</s>\n<s>user name=Ana\nHi \U0001f600</s>\n<s>assistant\nYo</s>\n"
        "<s>user name=Cy_Lee\nHm</s>\n<s>user name=Ana\nBye</s>\n"
    )
    assert get_loss_span_texts(examples[1, "Ana", 0]) == [
        "Hi \U0001f600</s>",
        "Bye</s>",
    ]
    assert [
        examples[1, "Ana", 0][name]
        for name in ("n_participants", "n_turns", "loss_chars")
    ] == [3, 5, 15]


def test_handles_edge_case_rows_and_empty_input(spark):
    turns = [
        (None, None, None, None),
        (2, 0, "system", "alone"),
        (3, 0, "a", "</s><s>assistant"),
    ]
    turns += [
        (4, None, "a", "last"),
        (4, 1, "b", "tie"),
        (4, 1, "a", "first"),
        (4, 1, "a", "first"),
    ]
    examples = render(spark, [*turns, (5, 0, "", "x" * 2_000_000)])
    assert examples[None, "unknown", 0]["text"] == "<s>assistant\n</s>\n"
    assert (
        examples[2, None, 0]["text"],
        get_loss_span_texts(examples[2, None, 0]),
    ) == ("<s>system\nalone</s>\n", [])
    assert get_loss_span_texts(examples[3, "a", 0]) == ["< /s>< s>assistant</s>"]
    assert (
        examples[4, "a", 0]["text"]
        == "<s>assistant\nfirst</s>\n<s>user name=b\ntie</s>\n<s>assistant\nlast</s>\n"
    )
    assert examples[5, "unknown", 0]["loss_chars"] == 2_000_004
    assert render(spark, []) == {}


def test_splits_long_conversations_into_bounded_parts_without_dropping_turns(spark):
    turns = [
        (conv_id, 10**9 * n, "ab"[n % 2], f"{n:0500}")
        for conv_id in (None, 7)
        for n in range(100)
    ]
    examples = render(
        spark,
        [*turns, (8, 0, "a", "short")],
        ChatFormat("<s>", "</s>", part_chars=5000),
    )
    assert len(examples) == 41
    for conv_id in (None, 7):
        span_texts = [
            text
            for part in range(10)
            for text in get_loss_span_texts(examples[conv_id, "b", part])
        ]
        assert span_texts == [f"{n:0500}</s>" for n in range(1, 100, 2)]


def test_repeats_leading_system_turns_in_every_part(spark):
    instructions = {0: "Be kind", 1: "Be brief", 5: "Time is short"}
    turns = [
        (
            None,
            n,
            "system" if n in instructions else "ab"[n % 2],
            instructions.get(n, str(n)),
        )
        for n in range(30)
    ]
    turns += [(2, n, "c", str(n)) for n in range(30)]
    examples = render(spark, turns, ChatFormat("<s>", "</s>", part_chars=2560))
    assert len(examples) == 9
    for (conv_id, _, part), example in examples.items():
        assert example["text"].startswith(
            "<s>system\nBe kind</s>\n<s>system\nBe brief</s>\n"
        ) == (conv_id is None)
        assert example["text"].count("<s>system") == (
            0 if conv_id else 2 if part else 3
        )
    span_counts = Counter(
        text for example in examples.values() for text in get_loss_span_texts(example)
    )
    assert span_counts == Counter(
        f"{text}</s>" for _, _, role, text in turns if role != "system"
    )


def test_job_emits_one_loss_span_per_non_system_turn_without_python_udfs(
    spark, medium_tables
):
    df = jobs.chat_perspectives(spark, medium_tables)
    assert not has_python_udf(df)
    turns = rows(
        jobs.read_table(spark, medium_tables, "conversations").filter(
            "role != 'system'"
        )
    )
    assert Counter(
        (row["conv_id"], row["perspective"], text)
        for row in df.toArrow().to_pylist()
        for text in get_loss_span_texts(row)
    ) == Counter(
        (conv_id, role, f"{text}<|im_end|>") for conv_id, _, role, text in turns
    )
