"""Text predicates and clean-ups that follow the lead table's conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: ASCII, next-line, no-break and the other Unicode spaces,
# line and paragraph separators, and the byte-order mark. Spelled out as a class
# because the Unicode-class regex flag is several times slower.
SPACE_CLASS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_EDGE_SPACE = "^" + SPACE_CLASS + "+|" + SPACE_CLASS + "+$"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """A field is present when it is neither NULL nor the empty string."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """The empty string is stored as NULL."""
    return F.nullif(col(c), F.lit(""))


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind (tabs, no-break spaces, ...)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def collapse_space(c: str | Column) -> Column:
    """Runs of white space become one space, and the edges are trimmed."""
    return trim_space(F.regexp_replace(col(c), SPACE_CLASS + "+", " "))


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col(c), _UPPER, _LOWER)


def digits_only(c: str | Column) -> Column:
    """Keep the ASCII digits 0-9, in order."""
    return F.regexp_replace(col(c), "[^0-9]", "")


def like_contains_pattern(fragment: str) -> str:
    """A LIKE pattern matching values that contain ``fragment``.

    ``%`` and ``_`` inside the fragment stay wildcards and there is no escape
    character, so a backslash is doubled to be taken literally.
    """
    return "%" + fragment.replace("\\", "\\\\") + "%"
