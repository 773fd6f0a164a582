"""Secret scans that tell live-looking credentials from widely copied examples.

Patterns alone cannot tell a leaked key from the one printed in every tutorial.
This scan hashes each candidate value and counts, over the whole corpus, in how
many repositories and from how many owners it occurs. A value known to few
owners looks live; a value that many owners share is an example.

Kinds of span, positions in code points, end exclusive:

* ``assign``: a name such as ``password`` or ``api_key`` given a value of 12 or
  more characters; ``access``: an access key id of 18 or more characters;
  ``hex``: 16 or more hexadecimal digits. These are reported always.
* ``bare``: a run of 20 or more key characters with both letters and digits,
  outside the spans above. It is reported only if its value looks live.

Defined results: null and empty texts have no spans; repeated rows and rows with
a null key are kept one by one; null repositories and owners count as one
unnamed repository and owner; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from folderflow.llm.storage import map_batches, materialize, numbered

KINDS = ("assign", "access", "hex", "bare")
BASE_KINDS = KINDS[:3]
MASK = "[secret]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_BARE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("kind", IntegerType()),
                              StructField("end", IntegerType()), StructField("value", StringType())]))
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()),
                                 ("end", pa.int32()), ("value", pa.string())]))


def candidate_spans(text: str) -> list[tuple[int, int, int, str]]:
    """All candidates of a text as (start, kind number, end, secret value)."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = list(found)
    for m in _BARE.finditer(text):
        value = m[0]
        if (any(map(str.isdigit, value)) and any(map(str.isalpha, value))
                and not any(start < m.end() and m.start() < end for start, _, end, _ in taken)):
            found.append((m.start(), 3, m.end(), value))
    return sorted(found)


def _add_candidates(position: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[(start, kind, end, hashlib.sha256(value.encode()).hexdigest()[:32])
                      for start, kind, end, value in candidate_spans(text or "")]
                     for text in map(pa.StringScalar.as_py, batch.column(position))]
            rows = [[dict(zip(("start", "kind", "end", "value"), span)) for span in row]
                    for row in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, _SPAN_TYPE)],
                                             names=[*batch.schema.names, "_spans"])
    return scan


def value_ownership(candidates: DataFrame) -> DataFrame:
    """Per secret value: distinct ``repositories`` and ``owners``, and ``copies``.

    Takes rows of ``value, repository, owner``. Counting starts from distinct
    triples, so a value that fills a third of the corpus shrinks before it moves.
    """
    unnamed = F.lit("")
    return candidates.groupBy(
        "value", F.coalesce("repository", unnamed).alias("repository"),
        F.coalesce("owner", unnamed).alias("owner"),
    ).agg(F.count("*").alias("n")).groupBy("value").agg(
        F.countDistinct("repository").alias("repositories"),
        F.countDistinct("owner").alias("owners"), F.sum("n").alias("copies"))


def scan_secrets(documents: DataFrame, *, text: str = "text", repository: str = "source",
                 owner: str = "source", max_repositories: int = 2, max_owners: int = 2,
                 keep_text: bool = False) -> DataFrame:
    """Every input row with ``secrets``, its spans in order of start and kind.

    ``secrets`` is an array of ``start, kind, end, live``; ``live`` is true for
    values found with at most ``max_owners`` owners in at most
    ``max_repositories`` repositories. The text column is dropped unless
    ``keep_text``. A column named ``secrets`` in the input is replaced; all
    other columns stay, whatever their names.
    """
    kept = [c for c in documents.columns if c != "secrets" or c == text]
    own = {c: f"c{i}" for i, c in enumerate(kept)}
    rows = numbered(documents.select(*[F.col(f"`{c}`") for c in kept]))
    found = map_batches(rows, _add_candidates(kept.index(text)),
                        StructType([*rows.schema.fields, StructField("_spans", _SPANS)]))
    columns = [own[c] for c in kept if keep_text or c != text]
    # Written once: the corpus is scanned a single time, and row numbers stay as they are.
    found = materialize(found.select(
        *columns, "_spans", F.monotonically_increasing_id().alias("_row")))

    spans = found.where(F.size("_spans") > 0).select(
        "_row", F.col(own[repository]).cast("string").alias("repository"),
        F.col(own[owner]).cast("string").alias("owner"), F.inline("_spans"))
    known = value_ownership(spans).select(
        "value", ((F.col("owners") <= max_owners)
                  & (F.col("repositories") <= max_repositories)).alias("live"))
    judged = spans.join(known, "value").where(
        F.col("live") | (F.col("kind") < len(BASE_KINDS))).groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("secrets"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean>>")
    clean = found.where(F.size("_spans") == 0).select(*columns, none.alias("secrets"))
    marked = found.where(F.size("_spans") > 0).join(judged, "_row", "left").select(
        *columns, F.coalesce("secrets", none).alias("secrets"))
    return clean.union(marked).toDF(*[c for c in kept if keep_text or c != text], "secrets")


def describe_spans(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def count_kind(secrets: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(secrets, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def mask_live_secrets(documents: DataFrame, *, text: str = "text", repository: str = "source",
                      owner: str = "source", **limits) -> DataFrame:
    """Replace each live-looking secret in the text with ``[secret]``.

    All rows and columns stay, whatever their names; texts without such a secret
    are unchanged.
    """
    position = documents.columns.index(text)
    rows = numbered(documents)
    scanned = scan_secrets(rows, text=f"c{position}", keep_text=True, **limits, **{
        name: f"c{documents.columns.index(column)}" for name, column in (("repository", repository), ("owner", owner))})

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, spans in zip(batch.column(position).to_pylist(),
                                    batch.column("secrets").to_pylist()):
                parts, at = [], 0
                for span in spans:
                    if span["end"] > at:
                        parts += [value[at:max(at, span["start"])], MASK]
                        at = span["end"]
                texts.append("".join([*parts, value[at:]]))
            columns = batch.columns[:-1]
            columns[position] = pa.array(texts, batch.schema.field(position).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    live = scanned.withColumn("secrets", F.filter("secrets", lambda s: s["live"]))
    clean = live.where(F.size("secrets") == 0).drop("secrets")
    return clean.union(map_batches(live.where(F.size("secrets") > 0), mask, rows.schema)).toDF(*documents.columns)
