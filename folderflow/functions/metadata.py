"""Session ids from metadata files.

A metadata file counts when its bytes decode as UTF-8 and parse as a JSON
object holding the key ``session_id``. The value becomes text the way the
ingestion service always rendered it: strings as they are, integers in
decimal, booleans as ``True``/``False``, null as ``None`` and any other value
as compact JSON. Files that do not count give null, so the next metadata file
(or the folder name) is used instead.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def session_id_text(content: bytes | None) -> str | None:
    """The id a metadata file's bytes give, or None when the file does not count."""
    if content is None:
        return None
    try:
        data = json.loads(bytes(content).decode("utf-8"))
    except (ValueError, RecursionError):
        # Not UTF-8, not JSON, or nested deeper than any real metadata.
        return None
    if not isinstance(data, dict) or "session_id" not in data:
        return None
    value = data["session_id"]
    if isinstance(value, str):
        # An escaped half of a surrogate pair is no character and cannot be stored.
        return value if not any("\ud800" <= c <= "\udfff" for c in value) else None
    if value is None:
        return "None"
    if isinstance(value, bool):
        return "True" if value else "False"
    if isinstance(value, int):
        return str(value)
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return text if not any("\ud800" <= c <= "\udfff" for c in text) else None


@F.pandas_udf(T.StringType())
def session_id_from_metadata(content: pd.Series) -> pd.Series:
    """Column form of :func:`session_id_text`, run in Arrow batches."""
    return content.map(session_id_text)
