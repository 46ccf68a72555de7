"""Splitting raw text lines into fields and tokens, as Column expressions.

All of these stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate tokens: space, tab,
# line feed, vertical tab, form feed and carriage return. No-break and
# ideographic spaces are ordinary characters.
WHITESPACE = " \t\n\x0b\f\r"
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# An optional sign followed by ASCII digits, and nothing else.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def space_fields(line: Column) -> Column:
    """Fields of a line split at every single space (U+0020).

    Empty fields at the end are dropped, so ``'k 5 '`` gives ``[k, 5]`` and
    ``''`` gives no fields; leading and repeated spaces still give empty
    fields, so ``'k  5'`` gives ``[k, '', 5]``.
    """
    stripped = F.rtrim(line, F.lit(" "))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1))


def field(fields: Column, position: int) -> Column:
    """The 1-based field of a split, or null when the line is too short."""
    return F.try_element_at(fields, F.lit(position))


def whitespace_tokens(line: Column) -> Column:
    """Tokens of a line split at every single ASCII whitespace character.

    The run of separators at the end of the line is removed first. An empty
    line gives one empty token; a non-empty line of separators only gives
    none; leading and repeated separators give empty tokens. Case,
    punctuation and Unicode are kept as they are.
    """
    stripped = F.rtrim(line, F.lit(WHITESPACE))
    return (F.when((stripped == "") & (line != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, WHITESPACE_CLASS, -1)))


def seconds_to_ms(text: Column) -> Column:
    """Whole epoch seconds given as signed ASCII digits, in milliseconds.

    Null when the text is not a signed integer or the millisecond value does
    not fit a 64-bit integer.
    """
    return F.when(text.rlike(SIGNED_DIGITS),
                  F.try_multiply(text.try_cast("bigint"), F.lit(1000)))
