"""Licence notices in texts: known phrases, and the expressions behind identifier tags.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a single
pass over a text's words, whatever punctuation or line breaks stand between them. What
follows a tag is read as a licence expression, such as ``(MIT OR GPL-2.0) AND BSD``: a
shunting-yard parser turns it into the licences it names and into how much it
restricts, from 0 (nothing asked) to 1 (strictest):

* ``AND``: all terms hold, so the strictest one counts;
* ``OR``: the reader may choose, so the mildest one counts;
* ``WITH``: the exception on the right makes the licence on the left one step milder.

Defined results: null and empty texts have no words and no notices; repeated rows are
treated alike; a tag without an expression names no licence and restricts nothing; an
empty table gives an empty result; input columns named like a result column are
replaced by it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folderflow.llm.storage import map_batches
from folderflow.llm.words import text_slices

# How much a licence restricts, by the start of its identifier.
FAMILIES = {
    "0bsd": 0.0, "cc0": 0.0, "unlicense": 0.0,
    "apache-2": 0.25, "bsd": 0.25, "cc-by": 0.25, "isc": 0.25, "mit": 0.25,
    "epl": 0.5, "lgpl": 0.5, "mpl": 0.5,
    "agpl": 0.75, "cc-by-sa": 0.75, "gpl": 0.75,
    "cc-by-nc": 1.0, "cc-by-nd": 1.0,
}
STEP = 0.25
STRICTEST = 1.0

# Phrases of licence notices, in lower case, and the licence that each one names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9.:+-]+)")
# Lower case for A-Z; every other ASCII character that is no letter or digit becomes a space.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def family(identifier: str) -> tuple[str, float]:
    """The licence family of a lower-case identifier, and how much it restricts.

    Identifiers of no known family stand for themselves and count as strictest.
    """
    parts = re.split(r"(?<=[a-z0-9])(?=[-.+])", identifier)
    for end in range(len(parts), 0, -1):
        name = "".join(parts[:end])
        if name in FAMILIES:
            return name, FAMILIES[name]
    return identifier, STRICTEST


def read_expression(text: str) -> tuple[list[str], float]:
    """Licences named by the expression at the start of ``text``, and how much it restricts.

    Reading ends where the expression does; what follows it does not matter.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, (right, strict_right), (left, strict_left) = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left, max(0.0, strict_left - STEP)))
        else:
            values.append((left | right, (max if operator == "and" else min)(strict_left, strict_right)))

    at, operand_due = 0, True
    text = text.lower()
    while token := _TOKEN.match(text, at):
        word = token[1]
        if operand_due:
            if word == "(":
                operators.append(word)
            elif word == ")" or word in _PRECEDENCE:
                break
            else:
                name, strictness = family(word)
                values.append(({name}, strictness))
                operand_due = False
        elif word == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
        elif word in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[word]:
                apply()
            operators.append(word)
            operand_due = True
        else:
            break
        at = token.end()
    if operand_due:
        # An operator or bracket at the end has nothing to its right.
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    labels, strictness = values[0] if values else (set(), 0.0)
    return sorted(labels), strictness


class NoticeFinder:
    """The automaton over all phrases and the tag; it finds them at word borders only."""

    def __init__(self, notices: dict[str, str]):
        self.notices = notices
        self.automaton = ahocorasick.Automaton()
        for phrase in (*notices, TAG):
            self.automaton.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
        self.automaton.make_automaton()

    def find(self, text: bytes) -> tuple[int, list[dict]]:
        """Number of words of a UTF-8 text, and all notices in it by place."""
        folded = text.translate(_FOLDED)
        words = folded.split()
        # One character for each byte: phrases are plain ASCII, and so are the borders.
        line = " " + b" ".join(words).decode("latin-1") + " "
        found, passed, before, ends = [], 0, 0, None
        for end, (phrase, size) in self.automaton.iter(line):
            passed += line.count(" ", before, end)
            before = end
            start = passed - size
            if phrase == TAG:
                ends = ends or [m.end() for m in re.finditer(rb"\S+", folded)]
                rest = text[ends[start + size - 1]:].split(b"\n", 1)[0].decode("utf-8", "replace")
                labels, strictness = read_expression(rest.lstrip(": \t\"'"))
            else:
                label = self.notices[phrase]
                labels, strictness = [label], family(label)[1]
            found.append({"word": start, "phrase": phrase, "labels": labels, "strictness": strictness})
        return len(words), sorted(found, key=lambda f: (f["word"], f["phrase"]))


def scan_licenses(texts: DataFrame, *, text: str = "text", notices: dict[str, str] = NOTICES) -> DataFrame:
    """Add the number of words of each text and the licence notices in it.

    ``notices`` maps phrases, in lower-case words with single spaces, to the licence
    they name. Each entry of the new column ``notices`` holds the number of its first
    ``word`` (from 0), the ``phrase`` found, the ``labels`` of the licences named, and
    their ``strictness``. Whole texts are scanned. All other columns are kept.
    """
    added = ["n_words", "notices"]
    kept = [c for c in texts.columns if c not in (text, *added)]
    entry = pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("labels", pa.list_(pa.string())),
                                ("strictness", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            named = batch.rename_columns([*(f"c{i}" for i in range(len(kept))), "text"])
            for part in text_slices(named):
                found = [finder.find(t or b"") for t in part.column("text").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([n for n, _ in found], pa.int64()), pa.array([f for _, f in found], entry)],
                    names=[*kept, *added])

    schema = StructType([*[texts.schema[c] for c in kept], *StructType.fromDDL(
        "n_words bigint, notices array<struct<word: bigint, phrase: string, labels: array<string>, strictness: double>>")])
    return map_batches(texts.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string")), scan, schema)
