"""Render a conversation once per participant, with that participant as the assistant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsync.llm.columns import text_or_empty
from reqsync.operators.joins import lookup_join
from reqsync.operators.ranking import add_row_numbers
from reqsync.operators.shape import map_columns
from reqsync.workspace import materialize

# Special tokens that delimit a ChatML message.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_SEGMENT_KEYS = ["conversation", "stretch"]


def rotate_perspectives(
    turns: DataFrame,
    stretch_turns: int = 1000,
    conv_id: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Render every turn as ChatML, once for each participant in its conversation.

    The participant gets the `assistant` role and everyone else gets `user name=<speaker>`. The
    `system` speaker keeps its role and is not a participant. Returns `conv_id`, the participant as
    `speaker`, and the turn's 0-based `position`, `role`, rendered `text` and loss mask `trained`.

    Concatenating a participant's texts by position gives the full, untruncated conversation.
    `start` is the turn's code point offset in that string, and [`loss_start`, `loss_end`) spans
    the participant's message content, including the end token. Conversations are split into
    segments of `stretch_turns` turns so no task holds all of a long one. The segment size does not
    affect the result.

    Turns are ordered by number, nulls last, with ties broken by speaker and text. Duplicate rows
    count once. Null text is treated as empty, a null or blank speaker becomes `unknown`, and rows
    with a null conversation ID form one conversation. To prevent message injection, special tokens
    in texts and names are escaped with a space, and whitespace in names becomes `_`. Other columns
    are ignored. Empty input and system-only conversations produce no rows.
    """
    if stretch_turns < 1:
        raise ValueError("stretch_turns must be at least 1")
    speaker_name = F.col(speaker).cast("string")
    messages = turns.select(
        F.struct(F.col(conv_id).alias("id")).alias("conversation"),
        F.struct(
            F.col(turn).isNull().alias("unnumbered"),
            F.col(turn).alias("turn"),
            F.when(speaker_name.rlike(r"\S"), speaker_name)
            .otherwise(UNKNOWN_SPEAKER)
            .alias("speaker"),
            text_or_empty(text).alias("text"),
        ).alias("message"),
    )
    short_convs, long_convs = _split_into_segments(messages, stretch_turns)
    participants = F.array_remove(F.array_distinct("messages.speaker"), SYSTEM)
    viewers = F.when(F.isnull("viewer"), participants).otherwise(F.array("viewer"))
    rendered = (
        short_convs.unionByName(long_convs)
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.sort_array(F.collect_set("message")).alias("messages"))
        .join(_compute_segment_offsets(long_convs), _SEGMENT_KEYS, "left")
        .withColumn("viewer", F.explode(viewers))
        .select(
            *_SEGMENT_KEYS,
            "viewer",
            "before",
            F.posexplode("messages").alias("at", "message"),
        )
        .withColumn(
            "shown",
            _render(F.col("message"), F.col("message.speaker") == F.col("viewer")),
        )
        .select(*_SEGMENT_KEYS, "viewer", "before", "at", "shown.*")
    )
    length, start = F.length("text"), F.col("start")
    running_length = F.sum(length).over(
        Window.partitionBy(*_SEGMENT_KEYS, "viewer").orderBy("at")
    )
    header_length = len(MESSAGE_START) + F.length("role") + 1
    return map_columns(
        rendered.withColumn("start", F.zeroifnull("before") + running_length - length),
        conv_id="conversation.id",
        speaker="viewer",
        position=F.col("stretch") * stretch_turns + F.col("at"),
        **{name: name for name in ("role", "text", "trained", "start")},
        loss_start=F.when(F.col("trained"), start + header_length),
        loss_end=F.when(F.col("trained"), start + length - 1),
    )


def _split_into_segments(
    messages: DataFrame, stretch_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the turns of short and long conversations, with the segment index in `stretch`."""
    turn_counts = messages.groupBy("conversation").count()
    long_ids = materialize(
        turn_counts.filter(F.col("count") > stretch_turns).select("conversation")
    )
    short_convs = lookup_join(messages, long_ids, "conversation", "left_anti")
    long_convs = lookup_join(messages, long_ids, "conversation", "left_semi").distinct()
    numbered = add_row_numbers(long_convs, "conversation", "position", ["message"])
    segmented = numbered.withColumn(
        "stretch", F.floor((F.col("position") - 1) / stretch_turns)
    )
    return short_convs.withColumn("stretch", F.lit(0).cast("long")), segmented.drop(
        "position"
    )


def _compute_segment_offsets(messages: DataFrame) -> DataFrame:
    """Compute each segment's code point offset (`before`) from every `viewer`'s perspective.

    Includes viewers with no turns in a segment. The prefix sum reads one row per segment, no text.
    """
    user_length, assistant_length = (
        F.length(_render(F.col("message"), F.lit(is_assistant)).text)
        for is_assistant in (False, True)
    )
    speaker_lengths = materialize(
        messages.groupBy(*_SEGMENT_KEYS, F.col("message.speaker").alias("viewer")).agg(
            F.sum(user_length).alias("heard"),
            F.sum(assistant_length - user_length).alias("change"),
        )
    )
    viewers = (
        speaker_lengths.filter(F.col("viewer") != SYSTEM)
        .select("conversation", "viewer")
        .distinct()
    )
    segment_lengths = speaker_lengths.groupBy(*_SEGMENT_KEYS).agg(
        F.sum("heard").alias("size")
    )
    viewer_segments = lookup_join(segment_lengths, viewers, "conversation", "inner")
    length = F.col("size") + F.zeroifnull("change")
    running_length = F.sum(length).over(
        Window.partitionBy("conversation", "viewer").orderBy("stretch")
    )
    return viewer_segments.join(
        speaker_lengths, [*_SEGMENT_KEYS, "viewer"], "left"
    ).select(*_SEGMENT_KEYS, "viewer", (running_length - length).alias("before"))


def _render(message: Column, is_assistant: Column) -> Column:
    speaker_name = F.regexp_replace(
        _escape_special_tokens(message.speaker), r"\s+", "_"
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(message.speaker == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), speaker_name))
    )
    body = F.concat(_escape_special_tokens(message.text), F.lit(f"{MESSAGE_END}\n"))
    text = F.concat(F.lit(MESSAGE_START), role, F.lit("\n"), body)
    return F.struct(
        role.alias("role"), text.alias("text"), is_assistant.alias("trained")
    )


def _escape_special_tokens(text: Column) -> Column:
    for token in (MESSAGE_START, MESSAGE_END):
        text = F.replace(text, F.lit(token), F.lit(token.replace("<", "< ")))
    return text
