"""Chat formatting from each participant's perspective, using only built-in DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.binding import let, once
from affinity.llm.rows import text_or_empty
from affinity.operators.joins import LookupTable
from affinity.operators.ranking import with_row_index
from affinity.runtime import materialize_counting

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, ``naming`` and the speaker name (user turns only),
    a newline, the text, ``closing`` and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    naming: str = " name="

    def defused(self, text: Column) -> Column:
        """Escape turn markers by inserting a space, so the text cannot inject another turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``.
    Other speakers are rendered as named users. ``system`` keeps its role and is not a participant,
    so a conversation with only system turns produces no rows.

    The result has ``conv_id``, ``participant``, ``part``, ``text``, ``trained_chars`` and ``mask``.
    The loss mask has one entry per turn: ``role``, ``speaker``, the ``start`` and ``end``
    (exclusive) code point offsets of its text and closing marker, and ``trained``, which is true
    for the participant's own turns. Conversations longer than ``turns_per_part`` turns are split
    into parts numbered from 0, which concatenate in order to the full rendering. No task holds
    more than one part at a time.

    Turns are sorted by ``turn`` (nulls last), speaker and text, and duplicate rows are preserved.
    Null text is treated as empty, a null speaker becomes ``unknown``, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input gives an empty result.
    """
    turn_struct = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_or_empty().alias("text"),
    )
    keyed_turns = turns.select(
        F.struct("conv_id").alias("conversation"), turn_struct.alias("said")
    )
    perspectives = _expand_by_participant(keyed_turns, turns_per_part).filter(
        F.col("participant") != SYSTEM
    )
    messages = F.transform(
        "turns", lambda turn: _build_message(turn, F.col("participant"), template)
    )
    perspectives = perspectives.withColumn("messages", once(messages))
    rendered_turns = F.transform(
        "messages", lambda m: F.concat(m["header"], m["body"], F.lit("\n"))
    )
    assistant_messages = F.filter("messages", lambda m: m["role"] == ASSISTANT)
    trained_chars = F.aggregate(
        assistant_messages, F.lit(0), lambda acc, m: acc + F.length(m["body"])
    )
    return perspectives.select(
        "conversation.conv_id",
        "participant",
        "part",
        F.array_join(rendered_turns, "").alias("text"),
        trained_chars.alias("trained_chars"),
        _build_loss_mask(F.col("messages")).alias("mask"),
    )


def _expand_by_participant(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per conversation part and speaker, with the part's sorted ``turns``."""
    sorted_turns = F.sort_array(F.collect_list("said")).alias("turns")
    turn_counts = turns.groupBy("conversation").count()
    oversized, n_oversized = materialize_counting(
        turn_counts.filter(F.col("count") > turns_per_part)
    )

    def expand_single_part(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("conversation").agg(
            F.lit(0).cast("long").alias("part"), sorted_turns
        )
        return grouped.withColumn(
            "participant", F.explode(F.array_distinct("turns.speaker"))
        )

    if not n_oversized:
        return expand_single_part(turns)
    oversized_lookup = LookupTable(oversized, "conversation")
    indexed = with_row_index(
        oversized_lookup.attach(turns, "left_semi"), ["conversation", "said"], "place"
    )
    start_indices = indexed.groupBy("conversation").agg(F.min("place").alias("first"))
    part = F.floor((F.col("place") - F.col("first")) / turns_per_part).alias("part")
    parts = (
        LookupTable(start_indices, "conversation")
        .attach(indexed)
        .groupBy("conversation", part)
    )
    speakers = indexed.select(
        "conversation", F.col("said.speaker").alias("participant")
    ).distinct()
    expanded_parts = LookupTable(speakers, "conversation").attach(
        parts.agg(sorted_turns)
    )
    return expand_single_part(oversized_lookup.attach(turns, "left_anti")).unionByName(
        expanded_parts
    )


def _build_message(turn: Column, participant: Column, template: ChatTemplate) -> Column:
    speaker = turn["speaker"]
    role = (
        F.when(speaker == participant, ASSISTANT)
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(USER)
    )
    name = F.concat(
        F.lit(template.naming), F.regexp_replace(template.defused(speaker), r"\s", "_")
    )
    header = F.concat_ws(
        "", F.lit(template.opening), role, F.when(role == USER, name), F.lit("\n")
    )
    body = F.concat(template.defused(turn["text"]), F.lit(template.closing))
    return F.struct(
        role.alias("role"),
        speaker.alias("speaker"),
        header.alias("header"),
        body.alias("body"),
    )


def _build_loss_mask(messages: Column) -> Column:
    def append_offset(offsets: Column, message: Column) -> Column:
        length = F.length(message["header"]) + F.length(message["body"]) + 1
        return F.array_append(offsets, F.element_at(offsets, -1) + length)

    def build_entries(offsets: Column) -> Column:
        return F.transform(
            messages,
            lambda message, i: F.struct(
                message["role"].alias("role"),
                message["speaker"].alias("speaker"),
                (offsets[i] + F.length(message["header"])).alias("start"),
                (offsets[i + 1] - 1).alias("end"),
                (message["role"] == ASSISTANT).alias("trained"),
            ),
        )

    return let(F.aggregate(messages, F.array(F.lit(0)), append_offset), build_entries)
