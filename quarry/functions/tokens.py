"""Splitting raw lines into fields and tokens, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate fields of a whitespace-delimited line: U+0009-U+000D,
# U+001C-U+0020, U+1680, U+2000-U+2006, U+2008-U+200A, U+2028, U+2029, U+205F and
# U+3000.  The no-break spaces U+00A0, U+2007 and U+202F are not separators.
WHITESPACE_CLASS = (
    "\\t-\\r\\x1C-\\x20\\u1680\\u2000-\\u2006\\u2008-\\u200A"
    "\\u2028\\u2029\\u205F\\u3000"
)
# A token is a maximal run of non-separator characters (Java regex syntax).
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"

# The same separators as code-point ranges, for the regex-free tokenizer.
WHITESPACE_RANGES = [(0x09, 0x0D), (0x1C, 0x20), (0x1680, 0x1680), (0x2000, 0x2006),
                     (0x2008, 0x200A), (0x2028, 0x2029), (0x205F, 0x205F), (0x3000, 0x3000)]
WHITESPACE_CHARS = "".join(chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1))


def whitespace_tokens(line: Column | str) -> Column:
    """Array of the maximal runs of non-whitespace characters of ``line``.

    A null line gives null; an empty or blank line gives an empty array.  Every
    separator becomes a space, the line is split at single spaces and the empty
    pieces are dropped: the same tokens as ``TOKEN_PATTERN``, without a regex.
    """
    col = F.col(line) if isinstance(line, str) else line
    spaced = F.translate(col, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_remove(F.split(spaced, " ", -1), "")


def space_split(line: Column | str) -> Column:
    """Split at every single U+0020 space, keeping empty tokens.

    A line with s spaces gives s + 1 tokens; tabs and CR stay inside tokens.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, " ", -1)


def first_tab_split(line: Column | str) -> tuple[Column, Column]:
    """Key and value of a line split at its first tab.

    Without a tab the key is the whole line and the value is the empty string;
    later tabs stay in the value.
    """
    col = F.col(line) if isinstance(line, str) else line
    parts = F.split(col, "\t", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))
