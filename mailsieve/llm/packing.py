"""Packs documents into training sequences of fixed length, similar documents together.

Each document's hashed bag of tokens is projected to a few dimensions, and its place on a
Hilbert curve through them is its sort key: documents close on the curve are alike. A
range sort lays the documents along the curve, and each range is cut into sequences.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mailsieve.llm.texts import arrow_schema, map_batches, narrow, written

BUCKETS, DIMENSIONS, BITS = 1024, 4, 12

#: Chunks of text whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_500_000

#: Split pattern of the byte-level vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_ranks(path: str) -> dict[bytes | str, int]:
    """Ids by piece of a byte-level BPE vocabulary in the format of the tokenizers library.

    The file writes each byte as a printable character: itself where it is one, else the
    next free character from U+0100 on. Added tokens, which stand for themselves wherever a
    text has them, are the keys of type ``str``.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    if any(t.lstrip or t.rstrip or t.single_word for t in tokenizer.get_added_tokens_decoder().values()):
        raise ValueError("added tokens that depend on what surrounds them are not supported")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(other)}
    return {bytes(map(byte.__getitem__, piece)): i
            for piece, i in tokenizer.get_vocab(with_added_tokens=True).items() if piece not in added} | added


class _Ids(dict):
    """Token ids, as packed 16-bit numbers, of the chunks of text seen so far.

    A chunk runs from a space to the next; the pattern never joins a word to what stands
    before its space, so chunks are encoded independently. Nor does it join anything across
    an added token.
    """

    def __init__(self, ranks: dict[bytes | str, int]):
        import tiktoken

        super().__init__()
        self.encode = tiktoken.Encoding("packing", pat_str=SPLIT, special_tokens={},
                                        mergeable_ranks={k: i for k, i in ranks.items() if isinstance(k, bytes)}).encode_ordinary
        self.added = {k: array("H", [i]).tobytes() for k, i in ranks.items() if isinstance(k, str)}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.parts = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if self.added else lambda text: [text]

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = ids = array("H", self.encode(" " + chunk)).tobytes()
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(self.added[part] if k % 2 else self.between(part) for k, part in enumerate(self.parts(text)))

    def between(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        first, *rest = text.split(" ")
        if any(not c or c[0].isspace() for c in rest):  # white space runs are split as a whole
            return array("H", self.encode(text)).tobytes()
        return array("H", self.encode(first)).tobytes() + b"".join(map(self.__getitem__, rest))


_shared: dict[int, _Ids] = {}


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (rows) of ``bits`` bits a dimension.

    The transposed form of the index: undo the excess work of each level from the highest
    bit down, Gray-encode, then interleave the bits.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def tokenized(docs: DataFrame, ranks: dict[bytes | str, int], end_id: int) -> DataFrame:
    """``doc_id``, ``curve_key`` and ``ids`` (compressed 16-bit ids with ``end_id`` last)."""
    if max(ranks.values(), default=0) > 0xFFFF or end_id > 0xFFFF:
        raise ValueError("token ids must fit 16 bits")
    random = np.random.default_rng(0)
    bucket = random.integers(0, BUCKETS, 0x10000)
    axes = random.choice([-1.0, 1.0], (BUCKETS, DIMENSIONS))
    end = array("H", [end_id]).tobytes()
    version = hash(frozenset(ranks.items()))

    def start():
        import zstandard

        pack = zstandard.ZstdCompressor(level=1).compress
        if version not in _shared:  # a worker process serves many tasks
            _shared[version] = _Ids(ranks)
        known = _shared[version]

        def encode(doc_ids, texts):
            ids, places = [], np.empty((len(texts), DIMENSIONS))
            for k, text in enumerate(texts):
                own = known.of(text) + end
                weights = np.sqrt(np.bincount(bucket[np.frombuffer(own, np.uint16)], minlength=BUCKETS))
                places[k] = weights @ axes / np.linalg.norm(weights)
                ids.append(pack(own))
            grid = ((1 << BITS) - 1) / (1 + np.exp(-2 * places))
            return doc_ids, hilbert_keys(grid, BITS), ids
        return encode

    return map_batches(narrow(docs), start, "doc_id long, curve_key long, ids binary")


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple]]:
    """Sequences of one range, each a list of (doc_id, start, ids, doc_tokens)."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    open_pieces, room = [], length
    for batch in batches:
        for doc_id, packed in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
            ids = np.frombuffer(unpack(packed), np.uint16).astype("<u4")
            at = 0
            while at < len(ids):
                piece = ids[at:at + room]
                open_pieces.append((doc_id, at, piece, len(ids)))
                at, room = at + len(piece), room - len(piece)
                if not room:
                    yield open_pieces
                    open_pieces, room = [], length
    left = length - room
    while left:  # the end of the range: full sequences of the powers of two in what is left
        size = room = 1 << (left.bit_length() - 1)
        sequence = []
        while room:
            doc_id, at, ids, total = open_pieces.pop(0)
            sequence.append((doc_id, at, ids[:room], total))
            if len(ids) > room:
                open_pieces.insert(0, (doc_id, at + room, ids[room:], total))
            room -= len(sequence[-1][2])
        yield sequence
        left -= size


def pack_documents(docs: DataFrame, ranks: dict[bytes | str, int], length: int = 2048, end_id: int = 1) -> DataFrame:
    """All documents as pieces of sequences of ``length`` tokens.

    Returns per piece ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence. Every document ends with ``end_id``; a null or empty text is that id
    alone, and repeated rows are packed as often as they occur. Sequences are full. What is
    left at the end of a range of the curve goes to sequences whose lengths are powers of
    two, so nothing is padded.
    """
    schema = arrow_schema(PIECES)
    tokens = written(tokenized(docs, ranks, end_id), "packing")

    def run(batches):
        task = TaskContext.get().partitionId() << 33
        rows, size = [], 0
        for number, sequence in enumerate(_cut(batches, length)):
            offset = 0
            for doc_id, at, ids, total in sequence:
                rows.append((doc_id, at, len(ids), ids.tobytes(), total, task + number, offset))
                offset += len(ids)
            size += offset
            if size >= 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    along = tokens.repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
    return along.select("doc_id", "ids").mapInArrow(run, PIECES)
