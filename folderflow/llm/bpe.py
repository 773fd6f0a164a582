"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary.

The vocabulary file lower-cases text, drops white space and marks the end of
each word. Words are short, so each is merged in a contiguous array: part
boundaries and, beside them, the rank of every adjacent pair. The smallest rank
is found by scanning, its boundary is deleted and the two neighbouring ranks are
looked up again. That needs no heap and no linked list, and new words of one
length are merged side by side, as the rows of one array.

Corpora repeat words, so each task remembers the ids of words it has seen. The
memory is bounded in bytes, starts over when full and is given up when the task ends.

Defined results: null and empty texts have no ids and decode to an empty text;
repeated rows are encoded one by one; characters the vocabulary lacks are
spelled by their bytes.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from folderflow.llm.storage import map_batches

MEMORY_BYTES = 96 << 20
# What an entry of the memory takes besides the bytes of word and ids.
ENTRY_BYTES = 250
NO_RANK = 1 << 60
# Pieces are merged side by side if so many have the same length, up to so many bytes.
FEWEST_ROWS = 4
WIDEST_ROW = 64


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    for b in range(256):
        letters.setdefault(b, chr(256 + len(letters) - len(printable)))
    return [letters[b] for b in range(256)]


class WordTokenizer:
    """Encoder and decoder for a vocabulary given as the text of its JSON file."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model = content["model"]
        vocabulary = model["vocab"]
        self.ending = model["end_of_word_suffix"] or ""
        self.ids = vocabulary
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        split = next(p["pattern"]["Regex"] for p in content["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self.pieces = regex.compile(split)
        # The same merges for whole arrays: sorted pairs, each with its rank and new id in one number.
        pairs_in_order = sorted((a << 32 | b, rank << 32 | new) for (a, b), (rank, new) in self.merges.items())
        self.pair_keys, self.pair_ranks = np.array([*pairs_in_order, (NO_RANK, NO_RANK)], np.int64).T.copy()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.tokens = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.letters = byte_letters()
        self.inner, self.last = (np.array([vocabulary[c + end] for c in self.letters], np.int64)
                                 for end in ("", self.ending))
        self.forget()

    def forget(self) -> None:
        """Start over with an empty memory of words."""
        self.words: dict[bytes, bytes] = {}
        self.held = 0

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece by repeated deletion of the boundary with the smallest rank."""
        symbols = [self.letters[b] for b in piece.encode()]
        symbols[-1] += self.ending
        parts = [self.ids[s] for s in symbols]
        merges, none = self.merges, (NO_RANK, 0)
        ranks = [merges.get(pair, none) for pair in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best is none:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [best[1]]
            del ranks[at]
            if at:
                ranks[at - 1] = merges.get((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = merges.get((parts[at], parts[at + 1]), none)
        return parts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and new id of each pair of neighbours, ``NO_RANK`` where they never merge."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pair_keys, pairs)
        return np.where(self.pair_keys[at] == pairs, self.pair_ranks[at], NO_RANK)

    def _merge_rows(self, pieces: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """Position and ids of each of ``pieces``, all of one length, merged as :meth:`merge` does."""
        letters = np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)
        parts = self.inner[letters]
        parts[:, -1] = self.last[letters[:, -1]]
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(pieces))
        while len(rows):
            width = parts.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NO_RANK)
            ended = best == NO_RANK
            if ended.any():
                ids = parts[ended].astype("<u4").tobytes()
                for i, row in enumerate(rows[ended].tolist()):
                    yield row, ids[4 * width * i:4 * width * (i + 1)]
                parts, ranks, rows, at, best = (x[~ended] for x in (parts, ranks, rows, at, best))
                if not len(rows):
                    break
            every, columns = np.arange(len(rows)), np.arange(width)
            parts[every, at] = best & 0xFFFFFFFF
            parts = parts[columns != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(len(rows), width - 2)
            for touched, left in ((at > 0, at - 1), (at < width - 2, at)):
                row, left = every[touched], left[touched]
                ranks[row, left] = self._ranks(parts[row, left], parts[row, left + 1])

    def _merge_all(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Ids of each piece."""
        merged, by_length = {}, defaultdict(list)
        for piece in pieces:
            by_length[len(piece) if piece.isascii() else len(piece.encode())].append(piece)
        for length, alike in by_length.items():
            if len(alike) < FEWEST_ROWS or length > WIDEST_ROW:
                merged.update((p, np.array(self.merge(p), "<u4").tobytes()) for p in alike)
            else:
                merged.update((alike[i], ids) for i, ids in self._merge_rows([p.encode() for p in alike]))
        return merged

    def _pieces(self, word: str) -> list[str | bytes]:
        """The pieces of a word that are merged on their own; special tokens as their ids."""
        found: list[str | bytes] = []
        for part in self.special_text.split(word):
            if part in self.special:
                found.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            # Lower-cased one character at a time: no rule may look at its neighbours.
            found += self.pieces.findall(part.lower() if part.isascii() else "".join(
                map(str.lower, unicodedata.normalize("NFC", part))))
        return found

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Ids of UTF-8 texts as little-endian unsigned 32-bit integers.

        No id ever spans ASCII white space, so texts are cut there first.
        """
        memory, new = self.words, set()
        for text in texts:
            new.update(text.split())
        pieces = {word: self._pieces(word.decode()) for word in new if word not in memory}
        merged = self._merge_all({p for found in pieces.values() for p in found if isinstance(p, str)})
        for word, found in pieces.items():
            ids = memory[word] = merged[found[0]] if len(found) == 1 and found[0] in merged else b"".join(
                [merged.get(p, p) for p in found])
            self.held += len(word) + len(ids) + ENTRY_BYTES
        encoded = [b"".join([memory[word] for word in text.split()]) for text in texts]
        if self.held > MEMORY_BYTES:
            self.forget()
        return encoded

    def encode_bytes(self, text: bytes) -> bytes:
        """Ids of one UTF-8 text, as :meth:`encode_all` gives them."""
        return self.encode_all([text])[0]

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_bytes(text.encode()), "<u4").tolist()

    def decode_bytes(self, ids: bytes) -> bytes:
        """The tokens of encoded ids, joined by spaces, in UTF-8."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(np.array(ids, "<u4").tobytes()).decode()


_LOADED: dict[str, WordTokenizer] = {}


def loaded_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker and definition."""
    name = hashlib.sha256(definition.encode()).hexdigest()
    if name not in _LOADED:
        _LOADED[name] = WordTokenizer(definition)
    return _LOADED[name]


def read_definition(path: str | None = None) -> str:
    """The vocabulary file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        return file.read()


def encode_texts(texts: DataFrame, *, text: str = "text", output: str = "ids",
                 tokenizer_path: str | None = None) -> DataFrame:
    """Replace the text column with ``output``: its ids as little-endian 32-bit integers."""
    kept = [c for c in texts.columns if c not in (text, output)]
    definition = texts.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded_tokenizer(definition.value)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = tokenizer.encode_all(
                    [t or b"" for t in part.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(ids, pa.binary())], names=[*kept, output])
        tokenizer.forget()

    schema = StructType([*[texts.schema[c] for c in kept], StructField(output, BinaryType())])
    return map_batches(texts.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`")), encode, schema)


def decode_texts(encoded: DataFrame, *, ids: str = "ids", output: str = "decoded",
                 tokenizer_path: str | None = None) -> DataFrame:
    """Add ``output``: the text that the ids in column ``ids`` stand for; null ids are empty."""
    kept = [c for c in encoded.columns if c != output]
    position = kept.index(ids)
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded_tokenizer(definition.value)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [tokenizer.decode_bytes(i or b"") for i in part.column(position).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=[*kept, output])

    schema = StructType([*[encoded.schema[c] for c in kept], StructField(output, StringType())])
    return map_batches(encoded.select(*[F.col(f"`{c}`") for c in kept]), decode, schema)
