"""Convert multi-speaker conversations into training samples, one from each speaker's perspective.

In a speaker's sample, their own turns take the assistant role and are included in the loss mask, while all other
participants appear as named users. Each turn is therefore trained on exactly once, with the other turns as context.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    floor,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from caudal.llm.expressions import null_to_empty
from caudal.operators.combine import lookup, union_by_name
from caudal.operators.numbering import with_row_number
from caudal.sources.storage import materialize

TURNS_PER_PART = 512
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a message, and the speakers treated as the system role rather than as participants."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speakers: Sequence[str] = ("system",)

    def takes_part(self, speaker: Column) -> Column:
        return speaker.isNotNull() & ~speaker.isin(list(self.system_speakers))

    def defused(self, text: Column) -> Column:
        """Escape any markers in the text by inserting a space, so that a message cannot inject a fake turn."""
        markers = "|".join(re.escape(marker) for marker in (self.start, self.end))
        return regexp_replace(text, f"(?={markers})(.)", "$1 ")

    def header(self, message: Column) -> Column:
        role = concat_ws(" name=", message["role"], message["name"])
        return concat(lit(self.start), role, lit("\n"))

    def body(self, message: Column) -> Column:
        return concat(message["content"], lit(self.end))


def _collect_turns(turns: DataFrame, part: Column) -> DataFrame:
    """Collect the distinct turns of each conversation ``part`` into a sorted ``turns`` array."""
    turn = struct(
        col("turn").isNull().alias("unnumbered"), "turn", "speaker", "content"
    )
    grouped = turns.groupBy("conv_id", part.cast("long").alias("part"))
    return grouped.agg(sort_array(collect_set(turn)).alias("turns"))


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["position"] + F.length(template.header(message))
        length = F.length(template.body(message))
        appended = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(message["role"] == "assistant", appended).otherwise(acc["spans"])
        return struct((start + length + 1).alias("position"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start:int,length:int>>")
    return aggregate(
        messages,
        struct(lit(0).alias("position"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Replace ``turns`` with ``messages``, ``text`` and ``loss_spans``, rendered from each row's ``perspective``."""

    def to_message(turn: Column) -> Column:
        speaker = turn["speaker"]
        role = when(speaker.isin(list(template.system_speakers)), "system")
        role = role.when(speaker == col("perspective"), "assistant").otherwise("user")
        name = regexp_replace(
            template.defused(coalesce(speaker, lit(UNKNOWN_SPEAKER))), r"\s", "_"
        )
        user_name = when(role == "user", name)
        return struct(
            role.alias("role"),
            user_name.alias("name"),
            turn["content"].alias("content"),
        )

    def render_message(message: Column) -> Column:
        return concat(template.header(message), template.body(message), lit("\n"))

    return (
        parts.withColumn("messages", transform("turns", to_message))
        .withColumn("text", array_join(transform("messages", render_message), ""))
        .withColumn("loss_spans", _loss_spans(col("messages"), template))
        .drop("turns")
    )


def _render_unsplit(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    participants = F.filter(
        array_distinct("turns.speaker"), lambda speaker: template.takes_part(speaker)
    )
    samples = _collect_turns(turns, lit(0)).withColumn(
        "perspective", explode_outer(participants)
    )
    return _render_parts(samples, template).withColumns(
        {"n_parts": lit(1), "text_offset": lit(0)}
    )


def _render_in_parts(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Render each part for every participant in the whole conversation. Only lengths go through the offset window."""
    ranked = with_row_number(
        turns.distinct(),
        "rank",
        [asc_nulls_last("turn"), "speaker", "content"],
        by=["conv_id"],
    )
    participant_turns = turns.filter(template.takes_part(col("speaker")))
    participants = participant_turns.select(
        "conv_id", col("speaker").alias("perspective")
    ).distinct()
    parts = _collect_turns(ranked, floor((col("rank") - 1) / turns_per_part))
    segments = materialize(
        _render_parts(
            lookup(parts, participants, ["conv_id"], nulls_match=True), template
        )
    )

    sample_window = Window.partitionBy("conv_id", "perspective")
    part_keys = ["conv_id", "perspective", "part"]
    offsets = segments.select(*part_keys, F.length("text").alias("length")).select(
        *part_keys,
        count("*").over(sample_window).alias("n_parts"),
        (F.sum("length").over(sample_window.orderBy("part")) - col("length")).alias(
            "text_offset"
        ),
    )
    return lookup(segments, offsets, part_keys, nulls_match=True)


def render_per_participant(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each full conversation once per participant, identified by the ``perspective`` column.

    A sample has ``messages`` (role, name, content), the rendered ``text``, and the loss mask ``loss_spans``: the
    start and length, in code points within the row's text, of each assistant message including its end marker.

    ``turns`` requires ``conv_id``, ``turn``, ``text`` and ``speaker_col``; other columns are ignored. To bound task
    memory, a sample with more than ``turns_per_part`` distinct turns is split into ``n_parts`` rows. These are not
    independent samples: concatenated in ``part`` order, each at its ``text_offset``, they reproduce the full
    rendering exactly. No turn is dropped and no text is truncated.

    Duplicate rows count once, and turn numbers are only used for ordering. Ties are broken by speaker and text, and
    null turn numbers sort last. Null text is treated as empty, and null ids are grouped as one conversation. A null
    speaker appears as the user ``unknown`` and gets no sample. A conversation with no participants produces one sample
    with a null perspective and no loss spans. Empty input returns no rows.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        col(speaker_col).cast("string").alias("speaker"),
        template.defused(null_to_empty("text")).alias("content"),
    )
    long_conv_ids = materialize(
        normalized.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .select("conv_id")
    )
    short_convs = lookup(
        normalized, long_conv_ids, ["conv_id"], "left_anti", nulls_match=True
    )
    long_convs = lookup(
        normalized, long_conv_ids, ["conv_id"], "left_semi", nulls_match=True
    )
    return union_by_name(
        [
            _render_unsplit(short_convs, template),
            _render_in_parts(long_convs, template, turns_per_part),
        ]
    )
