"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, each with a learned vector, so a
misspelling never seen in training still shares most vectors with the word it
hides. The word vectors of a short window are averaged and a linear softmax turns
the average into a probability; vectors and softmax are trained jointly. A text
scores as high as its most toxic window, so one insult counts as much in a long
text as in a short one. Every window of every text is scored.

The model is linear up to the softmax. Applying it therefore needs one number per
n-gram, not one vector.

The model is fitted on at most ``sample_rows`` labelled rows, half of each
label where there are enough; it sees nothing but text and label.

Defined results: null texts and texts without words get the score of an empty
average, the model's bias; without labelled rows of both kinds every score is 0;
rows with a null label teach nothing; repeated rows are scored alike; all input
columns are kept, and the operator's own column replaces one of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from folderflow.llm.storage import map_batches
from folderflow.llm.words import mix, text_bytes, text_slices, word_hashes, word_spans

BUCKETS = 1 << 16
DIMENSIONS = 8
GRAM_BYTES = (3, 4, 5)
WINDOW_WORDS = 3
STEPS = 60
LEARNING_RATE = 0.1
SAMPLE_TEXT_BYTES = 200_000

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram bucket and a bias, in log-odds."""

    weights: np.ndarray
    bias: float


def word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all words, and the word each belongs to.

    Words are lower-cased (A-Z) and framed by a space on either side, so that
    n-grams at their edges are told from those inside.
    """
    lengths = ends - starts + 2
    first = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(starts)), lengths)
    within = np.arange(len(word)) - first[word]
    letters = np.full(len(word), 32, np.uint64)
    inside = (within > 0) & (within < lengths[word] - 1)
    letters[inside] = _LOWER[data[(starts[word] + within - 1)[inside]]]
    left = lengths[word] - within
    buckets, owners = [], []
    for n in GRAM_BYTES:
        if len(letters) < n:
            continue
        code = np.full(len(letters) - n + 1, n, np.uint64)
        for k in range(n):
            code = (code << np.uint64(8)) | letters[k:len(letters) - n + 1 + k]
        fits = left[:len(code)] >= n
        buckets.append((mix(code[fits]) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(word[:len(code)][fits])
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(owners)


class _Windows:
    """All windows of a run of texts, over its distinct words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, first = word_spans(data, offsets)
        _, at, self.word = np.unique(word_hashes(data, starts, ends, lower=True),
                                     return_index=True, return_inverse=True)
        self.bucket, self.owner = word_grams(data, starts[at], ends[at])
        self.grams = np.maximum(np.bincount(self.owner, minlength=len(at)), 1)
        words = np.diff(first)
        windows = np.maximum(words - WINDOW_WORDS + 1, np.minimum(words, 1))
        self.filled = np.flatnonzero(windows)
        self.text = np.repeat(np.arange(len(words)), windows)
        self.edges = (np.cumsum(windows) - windows)[self.filled]
        self.start = np.arange(len(self.text)) - (np.cumsum(windows) - windows)[self.text] + first[:-1][self.text]
        self.length = np.minimum(words, WINDOW_WORDS)[self.text]

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Log-odds of each window."""
        words = np.bincount(self.owner, weights[self.bucket], len(self.grams)) / self.grams
        total = np.concatenate(([0.0], np.cumsum(words[self.word])))
        return (total[self.start + self.length] - total[self.start]) / self.length + bias

    def gram_gradient(self, gradient: np.ndarray) -> np.ndarray:
        """The gradient of each bucket's weight, from that of each window."""
        change = np.zeros(len(self.word) + 1)
        np.add.at(change, self.start, gradient / self.length)
        np.add.at(change, self.start + self.length, -gradient / self.length)
        words = np.bincount(self.word, np.cumsum(change)[:-1], len(self.grams)) / self.grams
        return np.bincount(self.bucket, words[self.owner], BUCKETS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Fit n-gram vectors and the softmax over them by gradient descent.

    All windows of a text share its label at first. With every step, those that
    score higher take a larger part, until only the highest one counts.
    """
    windows = _Windows(*text_bytes(texts))
    random = np.random.default_rng(11)
    parameters = [random.normal(0, 0.1, (BUCKETS, DIMENSIONS)), random.normal(0, 0.3, (DIMENSIONS, 2)), np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    labels = toxic[windows.filled]
    sizes = np.diff(np.append(windows.edges, len(windows.text)))
    for step in range(1, STEPS + 1):
        vectors, output, bias = parameters
        direction = output[:, 1] - output[:, 0]
        scores = windows.scores(vectors @ direction, bias[1] - bias[0])
        sharpness = 10 * step / STEPS
        top = np.maximum.reduceat(scores, windows.edges)
        part = np.exp(sharpness * (scores - np.repeat(top, sizes)))
        part /= np.repeat(np.add.reduceat(part, windows.edges), sizes)
        pooled = np.add.reduceat(part * scores, windows.edges)
        error = (_sigmoid(pooled) - labels) / len(labels)
        grams = windows.gram_gradient(part * np.repeat(error, sizes))
        along = vectors.T @ grams
        total = error.sum()
        gradients = [np.outer(grams, direction), np.stack((-along, along), axis=1), np.array([-total, total])]
        for value, gradient, (mean, square) in zip(parameters, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    vectors, output, bias = parameters
    return ToxicityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def pick_labelled(labels: DataFrame, *, label: str = "toxic", key: str = "doc_id", sample_rows: int = 2000) -> DataFrame:
    """``key`` and ``label`` of at most ``sample_rows`` rows: half of each label where there are enough.

    Those with the smallest hash of the key are taken, so reruns agree. Texts are not
    needed for this: fetch them for the picked rows only.
    """
    rows = labels.select(F.col(f"`{key}`"), F.col(f"`{label}`").cast("int").alias(label)).dropDuplicates([key])
    halves = [rows.where(F.col(f"`{label}`") == value).orderBy(F.xxhash64(F.col(f"`{key}`").cast("string"))).limit(sample_rows // 2)
              for value in (0, 1)]
    return halves[0].unionByName(halves[1])


def fit_toxicity(labelled: DataFrame, *, text: str = "text", label: str = "toxic", key: str = "doc_id",
                 sample_rows: int = 2000) -> ToxicityModel | None:
    """Fit a model to rows labelled 0 or 1; ``None`` unless both labels occur.

    At most half of ``sample_rows`` rows of each label are used, those with the smallest
    hash of key and text, with at most ``SAMPLE_TEXT_BYTES`` bytes each.
    """
    rows = labelled.where(F.octet_length(text) <= SAMPLE_TEXT_BYTES).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
        F.xxhash64(F.col(key).cast("string"), text).alias("pick"))
    halves = [rows.where(F.col("label") == value).orderBy("pick", "text").limit(sample_rows // 2) for value in (0, 1)]
    sample = halves[0].unionByName(halves[1]).select("text", "label").toArrow()
    labels = sample.column("label").to_numpy()
    if len(set(labels)) < 2:
        return None
    return train(sample.column("text").combine_chunks(), labels.astype(float))


def score_toxicity(texts: DataFrame, model: ToxicityModel | None, *, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row."""
    kept = [c for c in texts.columns if c != "score" or c == text]
    position = kept.index(text)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            named = batch.rename_columns(["text" if i == position else f"c{i}" for i in range(batch.num_columns)])
            for part in text_slices(named):
                found = np.zeros(part.num_rows)
                if model:
                    windows = _Windows(*text_bytes(part.column("text")))
                    found += _sigmoid(np.array(model.bias))
                    if len(windows.filled):
                        found[windows.filled] = _sigmoid(np.maximum.reduceat(
                            windows.scores(model.weights, model.bias), windows.edges))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], names=[*kept, "score"])

    return map_batches(texts.select(*[F.col(f"`{c}`") for c in kept]), score,
                       StructType([*[texts.schema[c] for c in kept], StructField("score", DoubleType())]))
