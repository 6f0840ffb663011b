"""Rendering each dialogue from the side of every participant, in built-in functions alone."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworth.operators.numbering import number_rows
from sessionworth.sources.scratch import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


class ChatTemplate(NamedTuple):
    """A turn is a header, its text, ``end`` and ``separator``. The default is ChatML."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name={name}\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def build_examples_per_speaker(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    max_turns: int = 512,
) -> DataFrame:
    """One training example per participant, who is the assistant while the others are named users.

    A row ``(conv_id, turn, role, text)`` is one turn, and ``role`` names its speaker. ``system``
    turns keep their role and are nobody's perspective. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, the rendered ``text``, a ``turn_mask``
    of the speaker's turns, and the ``loss_spans`` to train on: ``(start, end)`` code points, from
    0 with exclusive ends, of each of those turns' text and end mark. A conversation of more than
    ``max_turns`` goes on in parts 1, 2, ..., each rotated over those who speak in it.

    Turns ascend by ``turn``, null first, and tied ones by role and text. Repeated rows count once.
    A null role is the speaker ``unknown`` and a null text is empty. A row without a ``conv_id``
    belongs to no conversation, and a part without a participant gives no example.
    """
    speakers = F.array_remove(F.array_distinct("turns.role"), SYSTEM)
    rotated = _split_conversations(conversations, max_turns).withColumn(
        "speaker", F.explode(speakers)
    )

    def message(turn: Column) -> Column:
        is_own = turn.role == F.col("speaker")
        name = F.regexp_replace(turn.role, r"\s", "_")
        header = (
            F.when(is_own, template.assistant)
            .when(turn.role == SYSTEM, template.system)
            .otherwise(F.replace(F.lit(template.user), F.lit("{name}"), name))
        )
        rendered = F.concat(header, turn.text, F.lit(template.end + template.separator))
        return F.struct(
            is_own.alias("is_own"),
            F.length(header).alias("header"),
            rendered.alias("text"),
        )

    return rotated.withColumn("messages", F.transform("turns", message)).select(
        "conv_id",
        "part",
        "speaker",
        F.size("messages").alias("n_turns"),
        F.array_join("messages.text", "").alias("text"),
        F.col("messages.is_own").alias("turn_mask"),
        _loss_spans(F.col("messages"), len(template.separator)).alias("loss_spans"),
    )


def _split_conversations(conversations: DataFrame, max_turns: int) -> DataFrame:
    """The ordered ``turns`` of each part. Long conversations are numbered by a range sort."""
    turns = conversations.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_SPEAKER)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    long = materialize(
        turns.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    )
    parted = turns.join(long, "conv_id", "left_anti").withColumn(
        "part", F.lit(0).cast("long")
    )
    if not long.isEmpty():
        of_long = turns.join(long, "conv_id", "left_semi").distinct()
        numbered, _ = number_rows(of_long, order=turns.columns)
        openings = materialize(
            numbered.groupBy("conv_id").agg(F.min("row_no").alias("opening"))
        )
        part = F.expr(f"(row_no - opening) div {max_turns}")
        parted = parted.union(
            numbered.join(openings, "conv_id").select(*turns.columns, part)
        )
    in_order = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return parted.groupBy("conv_id", "part").agg(in_order.alias("turns"))


def _loss_spans(messages: Column, separator_length: int) -> Column:
    def advance(done: Column, message: Column) -> Column:
        reached = done.reached + F.length(message.text)
        start = done.reached + message.header
        end = reached - separator_length
        with_own = F.array_append(
            done.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.is_own, with_own).otherwise(done.spans)
        return F.struct(reached.alias("reached"), spans.alias("spans"))

    nothing = F.struct(F.lit(0), F.array()).cast(
        "struct<reached: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(messages, nothing, advance).spans
