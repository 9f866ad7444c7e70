"""Reading text that must be one valid JSON value from its first to its last character."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*[,}\]])"
# From the last match on: whole strings and anything else up to the next number value.
_NUMBER_VALUE = rf'\G((?:[^":,\[]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[:,\[](?!\s*{_NUMBER}))*+[:,\[]\s*+)({_NUMBER})'


def _parse(text: Column, kind: str, last: str) -> Column:
    """``text`` as one value: it is read as the first of two array elements, of which the second is a mark of its own.

    Anything after the value, or a value that ends the array early, puts the mark out of place.
    """
    mark = F.xxhash64(text).cast("string")
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), F.format_string(last, mark), F.lit("]")), f"array<{kind}>", _OPTIONS)
    found = F.get(both, 1)
    found = F.get(found, 0) if kind.startswith("array") else found
    return F.when((F.size(both) == 2) & (found["_end"] == mark), F.get(both, 0))


def _struct(fields: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"{f}: variant" for f in fields) + ", _end: string>"


def json_object(text: Column, fields: Sequence[str]) -> Column:
    """Struct of the given fields as variants; NULL if ``text`` isn't one JSON object. The last of repeated keys counts.

    Numbers become strings that keep their digits as written.
    """
    quoted = F.regexp_replace(text, _NUMBER_VALUE, '$1"$2"')
    return _parse(quoted, _struct(fields), '{"_end":"%s"}')


def json_objects(text: Column, fields: Sequence[str]) -> Column:
    """Array of structs of the given fields as variants; NULL if ``text`` isn't one JSON array."""
    return _parse(text, f"array<{_struct(fields)}>", '[{"_end":"%s"}]')

