"""Convert multi-party conversations into per-participant chat training examples, using only DataFrame functions.

In each participant's view, their own messages get the assistant role and contribute to the loss, while other speakers
become named users. System messages keep the system role in every view.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tickloom.functions.numbers import floor_div
from tickloom.llm.expressions import offsets, clean_text
from tickloom.llm.frames import skew_join
from tickloom.operators.rows import with_optimization_barrier
from tickloom.operators.series import Series, running_sum
from tickloom.sources.scratch import materialize

UNNAMED_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatFormat:
    """Chat template that renders a message as ``opening``, role, newline, content, ``closing``, newline.

    Set ``part_messages`` to split conversations into consecutive parts of that many messages. Conversations larger
    than ``part_bytes`` are always split to limit row size. If a conversation starts with a system prompt, the prompt
    is repeated at the start of every part.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speaker: str = "system"
    part_messages: int | None = None
    part_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if self.part_bytes < 1 or (
            self.part_messages is not None and self.part_messages < 1
        ):
            raise ValueError("a part must be able to hold a message")


def rotate_perspectives(
    messages: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    speaker_col: str = "role",
) -> DataFrame:
    """Render ``(conv_id, turn, <speaker_col>, text)`` rows once per conversation participant.

    Returns ``conv_id, participant, part``, the ``messages`` with reassigned roles, the rendered ``text``,
    ``loss_spans`` and their total length ``n_loss_chars``. Each span is a half-open range of code points covering the
    content and closing marker of one of the participant's messages. ``part`` is 0 for an unsplit conversation and
    increases otherwise; ``has_loss`` is false if the participant has no messages in the part. Template markers in
    contents and names are escaped to prevent message injection.

    Texts are never truncated. Null text is treated as empty, a null or blank speaker becomes ``unknown``, and rows with
    a null ``conv_id`` form one conversation. Messages are ordered by turn (nulls last), speaker and text hash, and
    deduplicated on all four input columns. Empty input and conversations with only system messages produce no rows.
    Other columns are ignored.
    """
    speaker = trim(
        regexp_replace(
            _sanitize_text(clean_text(speaker_col), chat_format), r"\s+", " "
        )
    )
    speaker = when(speaker == "", UNNAMED_SPEAKER).otherwise(speaker).alias("speaker")
    text_hash = xxhash64(clean_text()).alias("text_hash")
    size = (
        octet_length(clean_text()) + len(chat_format.opening + chat_format.closing)
    ).alias("size")
    normalized = messages.select(
        struct("conv_id").alias("conversation"),
        struct(
            isnull("turn").alias("is_unplaced"), "turn", speaker, text_hash, size
        ).alias("place"),
        _sanitize_text(clean_text(), chat_format).alias("content"),
    )
    views = _build_participant_views(normalized, chat_format)

    def assign_role(turn: Column) -> Column:
        role = (
            when(turn["speaker"] == col("participant"), "assistant")
            .when(turn["speaker"] == chat_format.system_speaker, "system")
            .otherwise("user")
        )
        user_name = when(role == "user", turn["speaker"])
        return struct(
            role.alias("role"),
            user_name.alias("name"),
            turn["content"].alias("content"),
        )

    views = views.select(
        "conversation.conv_id",
        "participant",
        "part",
        transform("turns", assign_role).alias("messages"),
    )
    return _render_views(views, chat_format)


def _sanitize_text(text: Column, chat_format: ChatFormat) -> Column:
    for marker in (chat_format.opening, chat_format.closing):
        text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def _build_participant_views(messages: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Return one row per part and participant, with the part's ``turns`` in order.

    Messages are numbered without their contents, in blocks for long conversations, so no task holds more than one part.
    """
    message_keys = ["conversation", "place"]
    part_keys = ["conversation", "part"]
    position = col("position")
    size = col("place.size")
    ordered = Series.of(
        materialize(messages.select(*message_keys).distinct()),
        message_keys[:1],
        message_keys[1:],
    )
    numbered = ordered.running(
        position=running_sum(lit(1), "count"), filled=running_sum(size, "total")
    ).to_frame()

    def get_part_index(preceding_messages: Column, preceding_bytes: Column) -> Column:
        by_count = (
            floor_div(preceding_messages, chat_format.part_messages)
            if chat_format.part_messages
            else 0
        )
        return floor_div(preceding_bytes, chat_format.part_bytes) + by_count

    part = get_part_index(position - 1, col("filled") - size)
    last_part = get_part_index(col("count") - 1, col("total"))
    assignments = materialize(
        numbered.select(
            *message_keys, position, part.alias("part"), last_part.alias("last_part")
        )
    )
    is_system_prompt = (position == 1) & (
        col("place.speaker") == chat_format.system_speaker
    )
    target_parts = explode(
        sequence(
            "part", when(is_system_prompt, col("last_part")).otherwise(col("part"))
        )
    )

    speakers = assignments.select(
        "conversation", col("place.speaker").alias("participant")
    ).distinct()
    participants = speakers.where(col("participant") != chat_format.system_speaker)
    part_participants = skew_join(
        assignments.select(*part_keys).distinct(), participants, ["conversation"]
    )
    turns = sort_array(
        collect_list(struct("position", "place.speaker", "content"))
    ).alias("turns")
    part_messages = messages.dropDuplicates(message_keys).join(
        assignments.withColumn("part", target_parts), message_keys
    )
    return (
        part_messages.groupBy(*part_keys).agg(turns).join(part_participants, part_keys)
    )


def _render_views(views: DataFrame, chat_format: ChatFormat) -> DataFrame:
    def render_message(message: Column) -> Column:
        header = concat_ws(" name=", message["role"], message["name"])
        return concat(
            lit(chat_format.opening),
            header,
            lit("\n"),
            message["content"],
            lit(f"{chat_format.closing}\n"),
        )

    def get_loss_span(message: Column, index: Column) -> Column:
        end = col("starts")[index + 1] - 1
        start = end - len(chat_format.closing) - length(message["content"])
        return when(
            message["role"] == "assistant",
            struct(start.alias("start"), end.alias("end")),
        )

    rendered = views.withColumn("blocks", transform("messages", render_message))
    starts = offsets(transform("blocks", lambda block: length(block)))
    with_offsets = with_optimization_barrier(
        rendered.withColumn("starts", starts), "starts"
    )
    spans = array_compact(transform("messages", get_loss_span)).alias("loss_spans")
    n_loss_chars = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    text = array_join("blocks", "").alias("text")
    loss_cols = {"n_loss_chars": n_loss_chars, "has_loss": F.size("loss_spans") > 0}
    return with_offsets.select(*views.columns, text, spans).withColumns(loss_cols)
