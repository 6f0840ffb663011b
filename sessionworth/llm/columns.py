"""Column expressions for text processing."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression used directly in a higher-order array function is re-evaluated per element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Return a join key that distinguishes documents even when IDs are null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""

    def to_lower(value: Column) -> Column:
        is_ascii = F.octet_length(value) == F.length(value)
        slow_path = F.translate(value, ascii_uppercase, ascii_lowercase)
        return F.when(is_ascii, F.lower(value)).otherwise(slow_path)

    return bind_once(text, to_lower)


def count_span_words(spans: Column) -> Column:
    """Count the words covered by non-overlapping spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, non-overlapping spans from the text, leaving the rest unchanged."""
    starts = F.concat(F.array(F.lit(0)), spans.end_byte.cast("array<int>"))
    ends = F.concat(spans.first_byte.cast("array<int>"), F.array(F.octet_length(text)))

    def join_parts(raw: Column) -> Column:
        parts = F.zip_with(
            starts, ends, lambda start, end: raw.substr(start + 1, end - start)
        )
        return F.array_join(parts.cast("array<string>"), "")

    return F.when(
        F.size(spans) > 0, bind_once(text.cast("binary"), join_parts)
    ).otherwise(text)
