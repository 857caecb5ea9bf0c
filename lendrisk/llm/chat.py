"""Convert multi-speaker dialogues into chat training examples using only DataFrame functions.

Each dialogue is rendered once per participant, with that participant as the assistant and all others as named users.
The loss mask covers the assistant's turns, so every participant turn is a training target exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lendrisk.llm.frames import ScratchDir, scratch_space, stored
from lendrisk.operators.joins import join_lookup
from lendrisk.operators.ordering import running_totals

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
# Minimum length counted per turn when splitting a dialogue, which bounds the number of turns in a part.
_MIN_TURN_CHARS = 256


@dataclass(frozen=True)
class ChatFormat:
    """Chat template settings: the turn delimiters and the approximate number of dialogue characters per example."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    part_chars: int = 1_000_000

    def defuse(self, text: Column) -> Column:
        """Escape turn delimiters in the text by inserting a space, so that a speaker cannot inject a turn."""
        for delimiter in (self.turn_start, self.turn_end):
            text = replace(text, lit(delimiter), lit(f"{delimiter[0]} {delimiter[1:]}"))
        return text

    def header(self, speaker: Column, perspective: Column) -> Column:
        named_user = concat(lit("user name="), speaker)
        role = (
            when(speaker == SYSTEM, SYSTEM)
            .when(speaker == perspective, "assistant")
            .otherwise(named_user)
        )
        return concat(lit(self.turn_start), role, lit("\n"))


def render_per_participant(
    turns: DataFrame, speaker: str = "role", chat: ChatFormat = ChatFormat()
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``text`` and the ``speaker`` column) once per participant.

    The result has ``conv_id``, ``perspective``, ``part``, ``n_participants``, ``n_turns``, ``text``, ``loss_spans``
    and ``loss_chars``. A span covers an assistant turn's text and end delimiter, in code points, end exclusive.
    ``system`` turns keep their role and are never a perspective. Dialogues longer than ``part_chars`` are split at turn
    boundaries into parts numbered in ascending order, counting each turn as at least 256 characters. Each part starts
    with the dialogue's leading system turns and is rendered for its own speakers. Turns are never split or truncated.

    Null text is treated as empty, a null or blank speaker becomes ``unknown``, and whitespace within a name becomes
    ``_``. Null turn numbers sort last, with ties broken by speaker and text hash. Rows are deduplicated on all four
    columns, and rows with a null ``conv_id`` form one dialogue. A system-only dialogue is rendered once, with a
    null perspective and no spans. Other columns are ignored, and empty input produces empty output.
    """
    name = regexp_replace(
        regexp_replace(chat.defuse(turns[speaker].cast("string")), r"^\s+|\s+$", ""),
        r"\s+",
        "_",
    )
    text = chat.defuse(coalesce(turns["text"], lit("")))
    sort_key = struct(
        turns["turn"].isNull().alias("unnumbered"),
        zeroifnull(turns["turn"]).alias("turn"),
        coalesce(nullif(name, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        xxhash64(text).alias("text_hash"),
    )
    messages = turns.select(
        struct("conv_id").alias("dialogue"), sort_key.alias("place"), text.alias("text")
    )
    speakers = array_remove(array_distinct("messages.place.speaker"), SYSTEM)
    parts = (
        _assign_parts(messages, chat.part_chars)
        .groupBy("dialogue", "part")
        .agg(sort_array(collect_set(struct("place", "text"))).alias("messages"))
        .withColumn("n_participants", size(speakers))
        .withColumn("perspective", explode_outer(speakers))
    )

    def render_turn(message: Column) -> Column:
        turn_speaker = message["place"]["speaker"]
        perspective = col("perspective")
        return struct(
            chat.header(turn_speaker, perspective).alias("header"),
            concat(message["text"], lit(chat.turn_end)).alias("body"),
            turn_speaker.eqNullSafe(perspective).alias("trained"),
        )

    examples = parts.withColumn("turns", transform("messages", render_turn)).select(
        "dialogue.conv_id",
        "perspective",
        "part",
        "n_participants",
        size("turns").alias("n_turns"),
        concat_ws(
            "",
            transform("turns", lambda turn: concat(turn.header, turn.body, lit("\n"))),
        ).alias("text"),
        _loss_spans(col("turns")).alias("loss_spans"),
    )
    loss_chars = aggregate(
        "loss_spans", lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return examples.withColumn("loss_chars", loss_chars)


def _loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + length(turn["header"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + 1).alias("offset"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("offset"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(turns, initial, accumulate_spans)["spans"]


def _assign_parts(messages: DataFrame, part_chars: int) -> DataFrame:
    """Assign each message a ``part`` by its start offset, and copy the leading system turns into later parts.

    Offsets in long dialogues are computed across multiple tasks from the lengths alone, without the text column.
    """
    with scratch_space(messages.sparkSession) as scratch:
        chars = greatest(length("text"), lit(_MIN_TURN_CHARS)).alias("chars")
        lengths = scratch.save(messages.select("dialogue", "place", chars).distinct())
        long_dialogues = scratch.save(
            lengths.groupBy("dialogue")
            .agg(F.sum("chars").alias("total"))
            .filter(col("total") > part_chars)
        )
        if long_dialogues.isEmpty():
            return messages.withColumn("part", lit(0).cast("long"))
        end_offsets = scratch.save(
            running_totals(long_dialogues, ["dialogue"], {"dialogue_end": col("total")})
        )
        turns_to_assign = join_lookup(
            lengths, end_offsets, ["dialogue"], spread_by="place"
        ).filter("total IS NOT NULL")
        turn_offsets = running_totals(
            turns_to_assign, ["dialogue", "place"], {"turn_end": col("chars")}
        )
        part = expr(
            f"(turn_end - chars - (dialogue_end - total)) div {part_chars:d} AS part"
        )
        turn_parts = scratch.save(turn_offsets.select("dialogue", "place", part))
        parts = stored(
            turn_parts.unionByName(_repeated_system_turns(turn_parts, scratch))
        )
    return messages.join(parts, ["dialogue", "place"], "left").withColumn(
        "part", zeroifnull("part")
    )


def _repeated_system_turns(parts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Pair each later ``part`` of a dialogue with the ``place`` of every leading system turn in its first part."""
    is_system = col("place.speaker") == SYSTEM
    first_parts = parts.filter("part = 0").groupBy("dialogue")
    first_part_summary = first_parts.agg(
        collect_list(when(is_system, col("place"))).alias("instructions"),
        F.min(when(~is_system, col("place"))).alias("first_spoken"),
    )
    leading_keys = F.filter(
        "instructions", lambda key: isnull("first_spoken") | (key < col("first_spoken"))
    )
    leading_turns = scratch.save(
        first_part_summary.select("dialogue", explode(leading_keys).alias("place"))
    )
    later_parts = parts.filter("part > 0").select("dialogue", "part").distinct()
    return join_lookup(
        later_parts, leading_turns, ["dialogue"], spread_by="part"
    ).filter("place IS NOT NULL")
