"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed three-byte grams of its letters, weighted by
TF-IDF and scaled to length one. Each language is described by a few clustered
centroids, because texts of one language differ by topic, length and layout.
The language of the centroid with the highest cosine wins. A text further from
every centroid than labelled texts of its length that the centroids were not
clustered from is marked as rejected. Length counts different grams, so a text that
repeats a few words is held to the limit of short texts.

Document frequencies come from every training row. The centroids are fitted on
at most about ``sample_rows`` of them, chosen by a hash of id and text. Of rows
that are alike in both, a share is taken as well, but their text moves only once.

Defined results: null texts and texts without any letter are ``und`` with score
0 and rejected; a training table without usable rows makes every text ``und``;
rows with a null language teach nothing; repeated rows count repeatedly; ties
between centroids go to the language that sorts first. All input columns are
kept, and the operator's own columns replace columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from folderflow.llm.storage import map_batches
from folderflow.llm.words import text_bytes, text_slices

DIMENSIONS = 4096
SLICE_ROWS = 512
UNDETERMINED = "und"
FOLDS = 4
FEWEST_MEASURED = 20
BELOW_LOWEST = 0.8

# Letters keep their (lower-case) byte, everything else in ASCII becomes a space.
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each) with their language, term weights and rejection limits.

    ``floors[b]`` is the smallest accepted cosine of a text with 2**b to
    2**(b+1) different grams.
    """

    languages: tuple[str, ...]
    centroids: np.ndarray
    weights: np.ndarray
    floors: np.ndarray


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed three-byte grams, one row per text."""
    rows = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((rows, DIMENSIONS), np.float32)
    codes = _LETTERS[data]
    grams = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    row = np.repeat(np.arange(rows), np.diff(offsets))
    keep = (row[2:] == row[:-2]) & (codes[1:-1] != 32)
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(20)
    flat = row[2:][keep] * DIMENSIONS + buckets[keep]
    return np.bincount(flat, minlength=rows * DIMENSIONS).reshape(rows, DIMENSIONS).astype(np.float32)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scaled TF-IDF vectors, computed in place of the counts."""
    np.log1p(counts, out=counts)
    counts *= weights
    norms = np.linalg.norm(counts, axis=1, keepdims=True)
    counts /= np.where(norms == 0, 1, norms)
    return counts


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    present, rows = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for part in text_slices(batch, max_rows=SLICE_ROWS):
            present += (gram_counts(*text_bytes(part.column("text"))) > 0).sum(axis=0)
            rows += part.num_rows
    yield pa.RecordBatch.from_pydict({
        "gram": pa.array(np.arange(-1, DIMENSIONS), pa.int32()),
        "documents": pa.array(np.concatenate(([rows], present)), pa.int64())})


def _sampled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, max_rows=SLICE_ROWS):
            counts = gram_counts(*text_bytes(part.column("text"))).astype(np.float32)
            yield pa.RecordBatch.from_pydict({
                "language": part.column("language"), "taken": part.column("taken"),
                "counts": pa.array([row.tobytes() for row in counts], pa.binary())})


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from the vector least like the ones chosen so far."""
    centroids = [vectors.mean(axis=0)]
    while len(centroids) < min(k, len(vectors)):
        nearest = (vectors @ np.stack(centroids).T).max(axis=1)
        centroids.append(vectors[int(np.argmin(nearest))])
    found = np.stack(centroids)
    for _ in range(rounds):
        owner = np.argmax(vectors @ found.T, axis=1)
        found = np.stack([vectors[owner == c].mean(axis=0) if (owner == c).any() else found[c]
                          for c in range(len(found))])
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)
    return found.astype(np.float32)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(np.count_nonzero(counts, axis=1), 1)).astype(int)


def _centroids(vectors: np.ndarray, labels: np.ndarray, rows: np.ndarray, k: int) -> tuple[list[str], np.ndarray]:
    """Up to ``k`` centroids of each language among the selected rows, with their languages."""
    names, found = [], []
    for name in np.unique(labels[rows]):
        own = vectors[rows & (labels == name)]
        # A fixed order makes the clustering independent of how rows arrive.
        clusters = _cluster(own[np.lexsort(own[:, :8].T)], k)
        names += [str(name)] * len(clusters)
        found.append(clusters)
    return names, np.concatenate(found)


def _floors(length: np.ndarray, cosine: np.ndarray) -> np.ndarray:
    """Just below the lowest cosine measured for each length, never falling with length.

    One text in a thousand is passed over, and a single text far below all others
    lowers a floor to half of theirs at most. Lengths with few measured texts
    take the floor of the next shorter length. Below the shortest measured length,
    the floor halves with the length, because fewer grams are shared by chance.
    """
    floors = np.full(64, np.nan)
    for size in range(64):
        own = np.sort(cosine[length == size])
        if len(own) >= FEWEST_MEASURED:
            passed = len(own) // 1000
            floors[size] = BELOW_LOWEST * max(own[passed], own[passed + 1] / 2)
        elif size:
            floors[size] = floors[size - 1]
    if np.isnan(floors).all():
        return np.zeros(64)
    shortest = int(np.argmin(np.isnan(floors)))
    floors[shortest:] = np.minimum.accumulate(floors[shortest:][::-1])[::-1]
    floors[:shortest] = floors[shortest] / 2.0 ** np.arange(shortest, 0, -1)
    return floors


def _measured_floors(vectors: np.ndarray, labels: np.ndarray, length: np.ndarray, usable: np.ndarray,
                     k: int) -> np.ndarray:
    """Floors from the cosine of each text with centroids clustered without its fold."""
    fold = np.empty(len(labels), int)
    fold[np.lexsort((*vectors[:, :8].T, labels))] = np.arange(len(labels)) % FOLDS
    cosine = np.full(len(labels), np.nan)
    for left_out in range(FOLDS):
        rest = usable & (fold != left_out)
        if rest.any():
            names, found = _centroids(vectors, labels, rest, k)
            # A language with all its texts in one fold says nothing about known texts.
            rows = usable & (fold == left_out) & np.isin(labels, names)
            cosine[rows] = (vectors[rows] @ found.T).max(axis=1)
    known = ~np.isnan(cosine)
    return _floors(length[known], cosine[known])


def fit_languages(labelled: DataFrame, *, text: str = "text", language: str = "lang",
                  key: str = "doc_id", centroids: int = 4,
                  sample_rows: int = 4000) -> LanguageModel | None:
    """Fit a model to labelled texts; ``None`` if no row has both text and language.

    The driver receives one row per gram, one per language, and the gram counts
    of about ``sample_rows`` texts, spread evenly over the languages.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).cast("string").alias("language"),
        F.xxhash64(F.col(key).cast("string"), F.col(text)).alias("pick"))
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return None
    present = {r["gram"]: r["n"] for r in map_batches(
        rows.select("text"), _count_documents, "gram int, documents long").groupBy("gram").agg(
        F.sum("documents").alias("n")).collect()}
    total = present[-1]
    weights = np.array([np.log((1 + total) / (1 + present[g])) for g in range(DIMENSIONS)],
                       dtype=np.float32) + 0.1

    each = max(1, sample_rows // len(sizes))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, each / n))])
    # Of n equal rows, the whole part of n * share is taken, and one more as the hash decides.
    taken = F.floor(F.col("copies") * share[F.col("language")] + F.pmod("pick", F.lit(1 << 20)) / (1 << 20))
    picked = rows.groupBy("language", "pick").agg(F.count("*").alias("copies")).select(
        "language", "pick", taken.cast("int").alias("taken")).where("taken > 0")
    texts = rows.join(F.broadcast(picked), ["language", "pick"]).groupBy("language", "pick", "taken").agg(
        F.first("text").alias("text"))
    sample = map_batches(texts.select("language", "taken", "text"), _sampled_counts,
                         "language string, taken int, counts binary").toArrow()
    if not len(sample):
        return None
    copies = sample.column("taken").to_numpy()
    labels = np.repeat(np.array(sample.column("language").to_pylist()), copies)
    counts = np.empty((len(labels), DIMENSIONS), np.float32)
    for end, n, value in zip(np.cumsum(copies), copies, sample.column("counts")):
        counts[end - n:end] = np.frombuffer(value.as_buffer(), np.float32)
    del sample
    usable, length = counts.any(axis=1), _length_class(counts)
    if not usable.any():
        return None
    vectors = _vectors(counts, weights)
    names, found = _centroids(vectors, labels, usable, centroids)
    return LanguageModel(tuple(names), found, weights,
                         _measured_floors(vectors, labels, length, usable, centroids))


def _has_letter(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letters = ((data | 32) >= 97) & ((data | 32) <= 122)
    total = np.concatenate(([0], np.cumsum(letters)))
    found = total[offsets[1:]] > total[offsets[:-1]]
    for row in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[row] = any(map(str.isalpha, part.column("text")[int(row)].as_py()))
    return found


def identify_languages(texts: DataFrame, model: LanguageModel | None, *,
                       text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (best cosine) and ``rejected`` to every row."""
    added = ["lang_pred", "score", "rejected"]
    kept = [c for c in texts.columns if c not in added or c == text]
    schema = StructType([texts.schema[c] for c in kept] + [
        StructField("lang_pred", StringType()), StructField("score", DoubleType()),
        StructField("rejected", BooleanType())])
    languages = model.languages if model else ()
    names = np.array([*languages, UNDETERMINED], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.schema.get_field_index(text)
            named = batch.rename_columns(
                ["text" if i == position else f"c{i}" for i in range(batch.num_columns)])
            for part in text_slices(named, max_rows=SLICE_ROWS):
                data, offsets = text_bytes(part.column("text"))
                best = np.full(part.num_rows, len(languages))
                score, rejected = np.zeros(part.num_rows), np.ones(part.num_rows, bool)
                if model:
                    counts = gram_counts(data, offsets)
                    length = _length_class(counts)
                    cosine = _vectors(counts, model.weights) @ model.centroids.T
                    known = _has_letter(part, data, offsets)
                    best = np.where(known, np.argmax(cosine, axis=1), best)
                    score = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0.0)
                    rejected = ~known | (score < model.floors[length])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[best], pa.string()),
                     pa.array(score.astype(float), pa.float64()), pa.array(rejected)],
                    names=[*kept, *added])

    return map_batches(texts.select(*[F.col(f"`{c}`") for c in kept]), predict, schema)
