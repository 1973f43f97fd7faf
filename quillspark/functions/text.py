"""Text expressions: code-point lengths, character bigrams, byte decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookahead keeps windows overlapping; the final "." consumes one code point,
# so a character above U+FFFF is one character and never split.
_BIGRAM_PATTERN = "(?s)(?=(..))."
_ABOVE_BMP = "([\\x{10000}-\\x{10FFFF}])"

CODE_POINT = "code_point"
UTF16 = "utf16"


def code_points(col: Column) -> Column:
    """Length in Unicode code points, nothing trimmed."""
    return F.char_length(col)


def bracketed(col: Column) -> Column:
    """``[text]``, with ``[null]`` for a missing text."""
    return F.concat(F.lit("["), F.coalesce(col, F.lit("null")), F.lit("]"))


def code_point_bigrams(col: Column) -> Column:
    """Every overlapping pair of adjacent code points, in text order.

    A one-code-point text is its own single term; empty text gives none.
    """
    pairs = F.regexp_extract_all(col, F.lit(_BIGRAM_PATTERN), F.lit(1))
    return F.when(F.char_length(col) == 1, F.array(col)).otherwise(pairs)


def utf16_bigrams(col: Column) -> Column:
    """Bigrams over UTF-16 code units, rendered as the JVM renders them.

    Each character above U+FFFF occupies two units.  Marking it with a
    following ``?`` gives a string whose code points line up one to one with
    the units: the character stands for its high half, the ``?`` for its low
    half.  A window starting on a complete pair is that character; a window
    ending on a high half shows ``?`` for it, and a lone low half already
    reads ``?``.  Array position equals the starting unit.
    """
    marked = F.regexp_replace(col, _ABOVE_BMP, "$1?")
    pairs = F.regexp_extract_all(marked, F.lit(_BIGRAM_PATTERN), F.lit(1))

    def render(pair: Column) -> Column:
        first = F.substring(pair, 1, 1)
        second = F.substring(pair, 2, 1)
        second_shown = F.when(F.octet_length(second) == 4, F.lit("?")).otherwise(second)
        return F.when(F.octet_length(first) == 4, first).otherwise(F.concat(first, second_shown))

    single_unit = (F.char_length(col) == 1) & (F.octet_length(col) < 4)
    return F.when(single_unit, F.array(col)).otherwise(F.transform(pairs, render))


def bigrams(col: Column, unit: str = CODE_POINT) -> Column:
    """Character bigrams by code point (default) or by UTF-16 unit."""
    if unit == CODE_POINT:
        return code_point_bigrams(col)
    if unit == UTF16:
        return utf16_bigrams(col)
    raise ValueError(f"unknown bigram unit {unit!r}")


def decode_utf8(col: Column) -> Column:
    """Decode bytes as UTF-8; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def is_valid_utf8(col: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null bytes)."""
    return F.is_valid_utf8(col.cast("string"))
