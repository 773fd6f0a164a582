"""Ignore globs on the JVM match exactly what case-sensitive shell globs match."""

from __future__ import annotations

import fnmatch
import random

from pyspark.sql import functions as F

from folderflow.functions.globs import glob_regex, globs_regex


def cases() -> list[tuple[str, str]]:
    rng = random.Random(11)
    pattern_chars = ["a", "b", "A", "*", "?", "[", "]", "!", "-", "/", ".", "x", "\\", "^", "$"]
    text_chars = ["a", "b", "A", "B", "/", ".", "x", "-", "]", "!", "\n", "é", "\\", "^", "$"]
    out = [("*.tmp", "x.tmp/a.csv"), ("*.tmp", "a.tmp"), ("cache/*", "cache/a/b"),
           ("[~]*", "~lock"), ("[!a]*", "abc"), ("[]]", "]"), ("[!]]", "a"), ("[a-", "[a-"),
           ("[z-a]", "m"), ("*", "line\nbreak"), ("*.PART", "x.part"), ("a?c", "a/c")]
    for _ in range(3000):
        p = "".join(rng.choice(pattern_chars) for _ in range(rng.randint(0, 6)))
        t = "".join(rng.choice(text_chars) for _ in range(rng.randint(0, 6)))
        out.append((p, t))
    return out


def test_globs_match_fnmatchcase(spark):
    rows = cases()
    df = spark.createDataFrame([(p, t, glob_regex(p)) for p, t in rows],
                               "pattern string, text string, regex string")
    got = [r.m for r in df.select(F.regexp_like("text", F.col("regex")).alias("m")).collect()]
    expected = [fnmatch.fnmatchcase(t, p) for p, t in rows]
    bad = [(p, t, g) for (p, t), g, e in zip(rows, got, expected) if g != e]
    assert bad == []


def test_empty_pattern_list_matches_nothing(spark):
    df = spark.createDataFrame([("anything",)], "text string")
    assert df.select(F.regexp_like("text", F.lit(globs_regex([])))).first()[0] is False
