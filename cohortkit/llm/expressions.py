"""Column expressions for words and spans. Spans have a zero-based `start` and exclusive `end`."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def join_word_slice(words: Column, start: Column, count: Column | int) -> Column:
    """Join `count` words with spaces, beginning at index `start`."""
    return F.array_join(F.slice(words, start + 1, count), " ")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def union(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given by their bounds, into sorted, disjoint spans.

    With starts and ends sorted independently, gaps are exactly where a start exceeds the prior end.
    """

    def merge(bounds: Column) -> Column:
        merged_starts = F.filter(
            bounds.starts,
            lambda start, i: (i == 0) | (start > F.get(bounds.ends, i - 1)),
        )
        merged_ends = F.filter(
            bounds.ends,
            lambda end, i: F.coalesce(end < F.get(bounds.starts, i + 1), F.lit(True)),
        )
        return F.zip_with(merged_starts, merged_ends, span)

    sorted_bounds = F.struct(
        F.sort_array(starts).alias("starts"), F.sort_array(ends).alias("ends")
    )
    return let(sorted_bounds, merge)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint `spans`, up to `length`."""
    return F.zip_with(
        F.array_prepend(spans.end, 0), F.array_append(spans.start, length), span
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )


def replace_byte_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each disjoint byte span in `text` with `replacement`, returning UTF-8 bytes."""

    def replace_spans(data: Column) -> Column:
        segments = F.transform(
            complement_spans(spans, F.length(data)),
            lambda gap: data.substr(gap.start + 1, gap.end - gap.start).cast("string"),
        )
        return F.array_join(segments, replacement).cast("binary")

    return let(text.cast("binary"), replace_spans)
