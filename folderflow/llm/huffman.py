"""Token ids as compact binary files: canonical Huffman codes in independent blocks.

The code is built from the counts of all ids, with no codeword longer than the
decoding table allows, and is canonical: the length of each id's codeword is all a
reader needs. Ids are written in ascending order of the documents' keys.

A file row is one block of whole documents:

* ``part``, ``start``: the block's range of keys, and the number of ids before it in
  that range;
* ``keys``, ``sizes``: the documents of the block and their number of ids;
* ``bits``: the codewords of all ids, one after the other, first bit highest;
* ``checkpoints``: the bit offset of every 256th id. Decoding can start at each,
  so a block is decoded at all of its checkpoints at once.

The files are Parquet, so that Spark commits them: a task that is repeated after
the loss of an executor leaves no half-written file behind.

Defined results: null and empty texts consist of the end id alone; null keys come
first; repeated rows are written one by one; an empty table gives empty files.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from folderflow.llm.bpe import byte_letters, read_definition
from folderflow.llm.storage import discard, map_batches, materialize

CHECKPOINT_IDS = 256
BLOCK_IDS = 1 << 20
MEMORY_WORDS = 1_000_000
LONGEST_CODE = 16


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Codeword length of each id that minimises the total, none above ``longest``; 0 for unused ids.

    Package-merge: in each of ``longest`` levels, the two cheapest items become
    one of the next level. An id's length is how often it is among the cheapest.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    packages, levels = leaves[:0], []
    for _ in range(longest):
        items = np.concatenate((leaves, packages))
        at = np.argsort(items, kind="stable")
        levels.append(at < len(leaves))
        packages = items[at][:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        chosen = int(np.count_nonzero(is_leaf[:taken]))
        lengths[order[:chosen]] += 1
        taken = 2 * (taken - chosen)
    return lengths


class HuffmanCode:
    """The canonical code of given lengths: shorter codewords first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = max(1, int(lengths.max(initial=0)))
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        # Each codeword fills an equal share of the table of all ``longest``-bit values.
        width = np.int64(1) << (self.longest - self.lengths[used])
        first = np.cumsum(width) - width
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[used] = first >> (self.longest - self.lengths[used])
        self.symbols = np.zeros(1 << self.longest, np.uint32)
        self.symbols[:int(width.sum())] = np.repeat(used, width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The joined codewords, and the bit offset of every checkpoint."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        length = self.lengths[ids]
        end = np.cumsum(length)
        start = end - length
        word, room = start >> 6, 64 - (start & 63) - length
        code = self.codes[ids].astype(np.uint64)
        whole = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64),
                         code >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        words = np.zeros(int(end[-1] + 63 >> 6), np.uint64)
        words[word[first]] = np.bitwise_or.reduceat(whole, first)
        over = np.flatnonzero(room < 0)
        words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[:int(end[-1] + 7 >> 3)], start[::CHECKPOINT_IDS]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """All ids of a block, one table look-up per id, at all checkpoints side by side."""
        data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        here = data[:-3] << np.uint32(24) | data[1:-2] << np.uint32(16) | data[2:-1] << np.uint32(8) | data[3:]
        at = checkpoints.astype(np.int64)
        ids = np.zeros((CHECKPOINT_IDS, len(at)), np.uint32)
        mask, last = (1 << self.longest) - 1, 8 * len(bits)
        for step in range(min(CHECKPOINT_IDS, count)):
            value = (here[at >> 3].astype(np.int64) >> (32 - self.longest - (at & 7))) & mask
            ids[step] = self.symbols[value]
            # Only the last checkpoint can run out of ids; it then stays at the end.
            at = np.minimum(at + self.lengths[ids[step]], last)
        return ids.T.reshape(-1)[:count]


class KnownWords(dict):
    """Ids of words with a space before them, learned when first asked for."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise KeyError(word)
        ids = self[word] = self.learn(word)
        return ids


class TextEncoder:
    """Ids of whole texts by the ``tokenizers`` library, remembering the words it has seen.

    For a byte-level vocabulary, no token spans the border before a space that a
    character other than white space follows. Texts are cut there and each new word
    is encoded once. Words of Latin letters, common punctuation and single line ends
    fall into pieces that no token spans either, and these recur even more often.

    Ids take 16 bits each where the vocabulary allows it, else 32.
    """

    PIECES = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+| ?[.,;:!?*%&$]+|\n(?=\\S))")

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.stored = [i.tobytes() for i in np.arange(size, dtype=self.kind)]
        self.words = KnownWords(self._learn)
        self.pieces: dict[str, bytes] = {}

    def _learn(self, word: str) -> bytes:
        """The ids of a word with a space before it."""
        pieces = self.pieces
        if word.isascii() and word.isalpha():
            parts = (" " + word,)
        else:
            # Every other part lies between pieces and is empty if the pieces cover the word.
            parts = self.PIECES.split(" " + word)
            if any(parts[::2]):
                return self._plain(" " + word)
            parts = parts[1::2]
        for piece in parts:
            if piece not in pieces:
                spelled = piece.encode().decode("latin-1").translate(self.letters)
                pieces[piece] = b"".join([self.stored[t.id] for t in self.model.tokenize(spelled)])
        return pieces[parts[0]] if len(parts) == 1 else b"".join([pieces[p] for p in parts])

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned integers of type ``kind``."""
        first, *words = text.split(" ")
        memory = self.words
        if len(memory) > MEMORY_WORDS:
            memory.clear()
            self.pieces = {}
        try:
            return self._plain(first) + b"".join(map(memory.__getitem__, words))
        except KeyError:
            odd = {w for w in words if not w or w[0].isspace()}
        # A space beside other white space is no border: such words stay with the one before.
        ids, held, known = [], first, False
        for word in words:
            if word in odd:
                held, known = (" " + held if known else held) + " " + word, False
            else:
                ids.append(memory[held] if known else self._plain(held))
                held, known = word, True
        ids.append(memory[held] if known else self._plain(held))
        return b"".join(ids)

    def _plain(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids,
                        self.kind).tobytes() if piece else b""


_ENCODERS: dict[str, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    name = hashlib.sha256(definition.encode()).hexdigest()
    if name not in _ENCODERS:
        _ENCODERS[name] = TextEncoder(definition)
    return _ENCODERS[name]


def encode_documents(rows: DataFrame, definition, end_id: int) -> DataFrame:
    """Rows of ``key, text`` as ``key, ids``: the ids of each text and the end id, as the encoder stores them."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = encoder.stored[end_id]
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [encoder.encode(text.as_py() or "") + end for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["key", "ids"])

    return map_batches(rows, encode, StructType([rows.schema["key"], StructField("ids", BinaryType())]))


def count_ids(encoded: DataFrame, kind: np.dtype) -> np.ndarray:
    """How often each id occurs in the column ``ids`` of all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids), "n": pa.array(total[ids])})

    rows = map_batches(encoded.select("ids"), count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(rows.column("id").to_pylist(), default=0) + 1, np.int64)
    counts[rows.column("id").to_numpy()] = rows.column("n").to_numpy()
    return counts


def write_token_files(documents: DataFrame, path: str, *, key: str = "doc_id", text: str = "text",
                      end_id: int = 0, tokenizer_path: str | None = None) -> None:
    """Encode whole texts and write their ids, each text closed by ``end_id``.

    ``path/blocks`` receives the blocks, ``path/code`` the codeword length of each id.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    content = read_definition(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    kind = TextEncoder(content).kind
    # Texts are encoded once; their ids are counted, sorted and written from this table.
    encoded = materialize(encode_documents(rows, spark.sparkContext.broadcast(content), end_id))
    lengths = code_lengths(count_ids(encoded, kind))
    spark.createDataFrame(pa.table({"id": pa.array(range(len(lengths)), pa.int32()), "bits": pa.array(
        lengths.astype(np.int32))})).where("bits > 0").coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast(lengths)
    ordered = encoded.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("ids"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(shared.value)
        part, start = TaskContext.get().partitionId(), 0
        keys, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            bits, checkpoints = code.encode(np.frombuffer(b"".join(held), kind))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()),
                "keys": pa.array([[k.as_py() for k in keys]], pa.list_(keys[0].type)),
                "sizes": pa.array([[len(h) // kind.itemsize for h in held]], pa.list_(pa.int64())),
                "bits": pa.array([bits], pa.binary()), "checkpoints": pa.array([checkpoints], pa.list_(pa.int64()))})

        for batch in batches:
            for name, ids in zip(batch.column("key"), batch.column("ids")):
                keys.append(name)
                held.append(ids.as_py())
                size += len(held[-1]) // kind.itemsize
                if size >= BLOCK_IDS:
                    yield block()
                    start += size
                    keys, held, size = [], [], 0
        if held:
            yield block()

    key_type = rows.schema["key"].dataType.simpleString()
    map_batches(ordered, write, f"part int, start long, keys array<{key_type}>, sizes array<long>, bits binary, "
                                "checkpoints array<long>").write.parquet(f"{path}/blocks")
    discard(encoded)


def read_token_files(spark, path: str, *, key: str = "doc_id", keep_ids: bool = True) -> DataFrame:
    """One row per document: key, ``start``, ``n_tokens``, ``ids_crc32`` and, if wanted, ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers, to which the checksum refers.
    """
    code = spark.read.parquet(f"{path}/code").toArrow()
    lengths = np.zeros(max(code.column("id").to_pylist(), default=0) + 1, np.uint8)
    lengths[code.column("id").to_numpy()] = code.column("bits").to_numpy()
    blocks = spark.read.parquet(f"{path}/blocks")
    total, before = 0, {}
    for row in blocks.groupBy("part").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)")).alias("n")).orderBy(
            "part").collect():
        before[row["part"]] = total
        total += row["n"]
    shared = spark.sparkContext.broadcast((lengths, before))
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, before = shared.value
        code = HuffmanCode(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, bits = (batch.column(c)[row].as_py() for c in ("part", "start", "bits"))
                keys, sizes, checkpoints = (batch.column(c)[row].values for c in ("keys", "sizes", "checkpoints"))
                sizes = sizes.to_numpy()
                ids = code.decode(bits, checkpoints.to_numpy(), int(sizes.sum())).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                own = [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                columns = {key: keys, "start": pa.array(ends - sizes + start + before[part]),
                           "n_tokens": pa.array(sizes), "ids_crc32": pa.array(map(zlib.crc32, own), pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(own, pa.binary())} if keep_ids else {}))

    return map_batches(blocks, read, f"`{key}` {kind}, start long, n_tokens long, ids_crc32 long"
                       + ", ids binary" * keep_ids)
