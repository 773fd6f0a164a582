"""Shell-style globs (``*``, ``?``, ``[seq]``, ``[!seq]``) as Java regexes.

Ignore patterns are applied with ``regexp_like`` on the JVM, so each glob is
translated once, on the small profile table, into an anchored Java regex.
Semantics are those of case-sensitive shell globs as in Python's
``fnmatch.fnmatchcase``: ``*`` matches any run of characters including
``/`` and newlines, ``?`` any one character, a bracket set one character in
(or, with ``!``, not in) the set; a ``[`` without a closing ``]`` is literal;
ranges whose start is after their end match nothing.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A regex that never matches, used for an empty pattern list.
NEVER = r"(?!)"


def _char(c: str) -> str:
    if c.isascii() and c.isalnum():
        return c
    return "\\x{%x}" % ord(c)


def _set_items(body: str) -> list[tuple[str, str]]:
    """The (low, high) items of a bracket set; single characters have low == high.

    Read from the left, a character followed by a hyphen and another character is
    a range, and everything else stands for itself. Reversed ranges match nothing.
    """
    items, at = [], 0
    while at < len(body):
        if body[at + 1:at + 2] == "-" and at + 2 < len(body):
            low, high = body[at], body[at + 2]
            at += 3
        else:
            low = high = body[at]
            at += 1
        if low <= high:
            items.append((low, high))
    return items


# The parts of a glob: a run of stars, a closed bracket set, or one character. A ']'
# right after the opening belongs to the set; an open '[' is a character like others.
_PARTS = re.compile(r"(?P<stars>\*+)|\[(?P<not>!?+)(?P<set>\]?+[^]]*+)\]|(?P<one>.)", re.DOTALL)


def _part_regex(part: re.Match) -> str:
    if part["stars"]:
        return ".*"
    if part["one"]:
        return "." if part["one"] == "?" else _char(part["one"])
    items = "".join(_char(low) if low == high else f"{_char(low)}-{_char(high)}"
                    for low, high in _set_items(part["set"]))
    if not items:
        return "." if part["not"] else NEVER
    return f"[^{items}]" if part["not"] else f"[{items}]"


def glob_body(pattern: str) -> str:
    """Unanchored Java regex for one glob."""
    return _PARTS.sub(_part_regex, pattern)


def globs_regex(patterns: list[str] | None) -> str:
    """One anchored regex matching a string that matches any of ``patterns``."""
    if not patterns:
        return NEVER
    alternatives = "|".join(f"(?:{glob_body(p)})" for p in patterns if p is not None)
    if not alternatives:
        return NEVER
    return f"(?s)\\A(?:{alternatives})\\z"


def glob_regex(pattern: str) -> str:
    """Anchored regex for a single glob."""
    return globs_regex([pattern])


@F.pandas_udf(T.StringType())
def globs_regex_udf(patterns: pd.Series) -> pd.Series:
    """Column form of :func:`globs_regex`, for the small profile table."""
    return patterns.map(lambda ps: globs_regex(None if ps is None else list(ps)))


@F.pandas_udf(T.ArrayType(T.StringType()))
def glob_regexes_udf(patterns: pd.Series) -> pd.Series:
    """One anchored regex per glob, in the list's order."""
    return patterns.map(lambda ps: [] if ps is None else [glob_regex(p) for p in ps])


def matches(text: Column, regex: Column) -> Column:
    """True when ``text`` fully matches ``regex``; false for null text."""
    return F.coalesce(F.regexp_like(text, regex), F.lit(False))
