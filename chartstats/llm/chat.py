"""Render each conversation once per participant, assigning that participant the assistant role."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from chartstats.llm.frames import running_sums, to_valid_text, with_struct_fields
from chartstats.operators.joins import join_lookup
from chartstats.workspace import checkpoint, materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Role headers and message delimiters for rendering a conversation. Defaults to ChatML."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name={name}\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    unnamed: str = "unknown"


def build_perspective_examples(
    turns_df: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 512,
) -> DataFrame:
    """Build one training example per conversation, participant and segment.

    ``turns_df`` must contain conv_id, turn, text and ``speaker_col``; other columns are ignored.
    ``system_speakers`` always have the system role, and all other speakers are participants. In
    each example, the ``perspective`` participant is the assistant and the rest are named users.
    An example contains ``messages`` (role, name, content), the rendered ``text``, a ``loss_mask``
    with one flag per message, and ``loss_spans``: the [start, end) code point ranges of assistant
    content and end markers. Masks are computed from lengths, so template markers in the message
    content cannot shift them.

    Conversations are aggregated by segment rather than in full. A segment covers ``segment_turns``
    turn numbers; segments skewed by repeated turn numbers are split further by turn and ``part``.
    Concatenating a perspective's texts in order of first_turn (nulls last) and part reconstructs
    the full conversation. Text is shuffled only once.

    Identical rows are deduplicated. Ties on turn are broken by content hash, and messages with a
    null turn form the last segment. Null text is treated as empty. A null speaker is an unnamed
    user with no perspective, and a conversation without participants has one null perspective.
    Rows with a null conv_id form a single conversation. Empty input produces no rows.
    """
    messages_df = _assign_segments(turns_df, speaker_col, segment_turns)
    perspectives_df = _join_participants(messages_df, system_speakers)
    message = struct(
        isnull("turn").alias("is_unplaced"), "turn", "tie", "speaker", "text"
    )
    segments_df = messages_df.groupBy("segment").agg(
        sort_array(collect_set(message)).alias("said")
    )
    examples_df = segments_df.join(perspectives_df, "segment").select(
        "segment.conv_id",
        "perspective",
        array_min("said.turn").alias("first_turn"),
        "segment.part",
        transform(
            "said", lambda turn: _to_chat_message(turn, system_speakers, template)
        ).alias("messages"),
    )
    return _apply_chat_template(examples_df, template)


def _assign_segments(
    turns_df: DataFrame, speaker_col: str, segment_turns: int
) -> DataFrame:
    """Assign a ``segment`` key to each message. Struct keys make the joins null-safe."""
    messages_df = turns_df.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        col(speaker_col).cast("string").alias("speaker"),
        to_valid_text("text").alias("text"),
    ).selectExpr(
        "*",
        "shiftrightunsigned(xxhash64(speaker, text), 33) AS tie",
        f"struct(conv_id, turn div {segment_turns} AS number) AS block",
    )
    skewed_df = materialize(
        messages_df.groupBy("block").count().filter(f"count > {2 * segment_turns}")
    )
    part = f"coalesce(shiftright(tie * ceil(count / {segment_turns}), 31), 0) AS part"
    segment = (
        f"struct(conv_id, block.number, if(count > 0, turn, NULL) AS only_turn, {part})"
    )
    return join_lookup(messages_df, skewed_df, ["block"], "left").withColumn(
        "segment", expr(segment)
    )


def _join_participants(
    messages_df: DataFrame, system_speakers: Sequence[str]
) -> DataFrame:
    """Join each segment to all participants in its conversation, even those absent from it."""
    speakers_df = checkpoint(
        messages_df.selectExpr(
            "struct(conv_id) AS conversation", "segment", "speaker"
        ).distinct()
    )
    is_participant = col("speaker").isNotNull() & ~col("speaker").isin(
        list(system_speakers)
    )
    participants_df = speakers_df.filter(is_participant).selectExpr(
        "conversation", "speaker AS perspective"
    )
    segments_df = speakers_df.select("conversation", "segment").distinct()
    return join_lookup(
        segments_df, materialize(participants_df.distinct()), ["conversation"], "left"
    )


def _to_chat_message(
    turn: Column, system_speakers: Sequence[str], template: ChatTemplate
) -> Column:
    role = (
        when(turn.speaker == col("perspective"), "assistant")
        .when(turn.speaker.isin(list(system_speakers)), "system")
        .otherwise("user")
    )
    name = when(role == "user", coalesce(turn.speaker, lit(template.unnamed)))
    return struct(role.alias("role"), name.alias("name"), turn.text.alias("content"))


def _apply_chat_template(df: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_message(message: Column) -> Column:
        one_line_name = regexp_replace(message["name"], r"\R", " ")
        header = (
            when(message.role == "assistant", template.assistant)
            .when(message.role == "system", template.system)
            .otherwise(replace(lit(template.user), lit("{name}"), one_line_name))
        )
        return concat(header, message.content, lit(template.end + template.separator))

    def get_loss_span(message: Column, message_end: Column) -> Column:
        end = message_end - len(template.separator)
        start = end - len(template.end) - length(message.content)
        return when(
            message.role == "assistant", struct(start.alias("start"), end.alias("end"))
        )

    message_ends = running_sums(transform("pieces", length))
    return with_struct_fields(
        df, struct(transform("messages", render_message).alias("pieces"))
    ).select(
        *df.columns,
        array_join("pieces", "").alias("text"),
        transform("messages", lambda message: message.role == "assistant").alias(
            "loss_mask"
        ),
        array_compact(zip_with("messages", message_ends, get_loss_span)).alias(
            "loss_spans"
        ),
    )
