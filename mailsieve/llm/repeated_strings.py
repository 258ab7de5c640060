"""Removes every long string that stands in the corpus more than once.

Each 400-byte window of a text belongs to an anchor, its smallest 64-byte part by hash. The
windows that share an anchor form a block. Where an anchor occurs once, nothing of its
block repeats. Where all its occurrences agree on everything that the block covers, all of
it repeats. For the others the different contents of the block go to one task. That task
joins them to a text, takes its Burrows-Wheeler transform, and derives how long neighbouring
suffixes agree: first those that agree on nothing, then by backward extension those that
agree on one byte, two bytes, and so on. It stops at the minimum length, and what has not
been told apart by then repeats.

Contents that share an anchor are never compared all at once. A window that holds an anchor has at
least half of its other bytes on one side of it. So each content is cut into two pieces, the
windows that reach far before the anchor and those that reach far behind it, and only
pieces that agree on those bytes go to the same task. If a group is still too large for one task, its
pieces are halved again, which makes them agree on more, down to single windows if need be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.rolling import Spans, anchored_blocks, byte_values, slices
from mailsieve.llm.texts import arrow_schema, keyed, spread_join, written

LENGTH, SEED = 400, 64

#: A run of windows: its first byte, times 512, plus the number of windows.
_SHIFT = 9

#: Bytes of contents, about, that are transformed together; larger groups of them are divided.
PACK = 1 << 20

_PIECES = "anchor long, content long, start long, place long, low long, high long, context long, bytes binary"


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Rotations of ``text`` in the order of at least their first ``length`` bytes, by doubling."""
    key = np.zeros(len(text), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | np.roll(text, -k)
    known = 8
    while True:
        order = np.argsort(key, kind="stable")
        if known >= length:
            return order
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        key = rank << np.uint64(32) | np.roll(rank, -known)
        known *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, ``length`` at most.

    If suffixes i-1 and i part after k bytes, so do, after one byte more, the two that
    extend them backward by the same byte with nothing of that byte between them.
    """
    n = len(text)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    back, forth = place[order - 1], place[(order + 1) % n]
    first = text[order]
    shared = np.full(n, length)
    parted = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
    shared[parted] = 0
    gap = np.diff(forth, prepend=0)
    next_to = gap == 1
    far = np.flatnonzero((shared > 0) & (gap > 1))
    low, high = forth[far - 1], forth[far]
    for size in range(1, length):
        if not len(parted):
            break
        near = back[parted]
        near = near[next_to[near] & (shared[near] == length)]
        if len(far):
            parted.sort()
            hit = np.searchsorted(parted, low, "right") < np.searchsorted(parted, high, "right")
            near = np.concatenate([near, far[hit]])
            far, low, high = far[~hit], low[~hit], high[~hit]
        parted = near
        shared[parted] = size
    return shared


def repeated_windows(contents: list[bytes], length: int) -> list[np.ndarray]:
    """For each content, which of its windows of ``length`` bytes occur again in any of them."""
    text = np.frombuffer(b"\xff".join(contents) + b"\xff", np.uint8)  # no byte of UTF-8
    order = suffix_order(text, length)
    long = common_prefixes(text, order, length) >= length
    again = np.empty(len(text), bool)
    again[order] = long | np.append(long[1:], False)
    starts = np.cumsum([0, *(len(c) + 1 for c in contents)])
    return [again[a:a + len(c) - length + 1] for a, c in zip(starts, contents)]


def _runs(flags: np.ndarray) -> np.ndarray:
    """Runs of set flags as first position times 512 plus length."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2] << _SHIFT | edges[1::2] - edges[::2]


def _blocks(texts: DataFrame, length: int, seed: int) -> DataFrame:
    ddl = "key long, block long, anchor long, content long"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in slices(batch):
                found = anchored_blocks(Spans(byte_values(data)), offsets, length, seed)
                row = np.searchsorted(offsets, found.first, "right") - 1
                block = found.first - offsets[row] << _SHIFT | found.last - found.first + 1
                columns = keys[first:last][row], block, found.anchors.view(np.int64), found.contents.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return texts.mapInArrow(run, ddl)


def _contents(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``wanted`` blocks of each text."""
    def run(batches):
        for batch in batches:
            wanted = batch.column("wanted")
            for first, last, data, offsets in slices(batch):
                own = wanted.slice(first, last - first)
                block, anchor, content = (own.flatten().field(k) for k in range(3))
                start = (block.to_numpy() >> _SHIFT) + np.repeat(offsets[:-1], own.value_lengths().to_numpy())
                end = start + (block.to_numpy() & (1 << _SHIFT) - 1) + length - 1
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [anchor, content, pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())],
                    ["anchor", "content", "bytes"])

    return texts.mapInArrow(run, "anchor long, content long, bytes binary")


def _pieces(contents: DataFrame, length: int, seed: int) -> DataFrame:
    """Two pieces of each row of ``contents``, which holds contents or earlier pieces.

    A piece has the windows that reach from ``low`` to ``high`` (exclusive) bytes beyond the anchor. ``context`` is
    a hash of what all such windows cover. ``start`` is the piece's first byte in its content, and
    ``place`` the anchor's first byte in the piece.
    """
    schema, around = arrow_schema(_PIECES), length - seed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "content", "start", "place", "low", "high")]
            for first, last, data, offsets in slices(batch, "bytes"):
                anchor, content, start, place, low, high = (c[first:last] for c in columns)
                spans, sizes, raw = Spans(byte_values(data)), np.diff(offsets), data.tobytes()
                if (place < 0).any():
                    at = np.arange(len(data) - seed + 1)
                    found = np.flatnonzero(spans.hashes(at, at + seed).view(np.int64) == np.repeat(anchor, sizes)[:len(at)])
                    place = found[np.searchsorted(found, offsets[:-1])] - offsets[:-1]
                middle = (low + high) // 2
                for low_, high_ in ((low, middle), (middle, high)):
                    least, most = np.maximum(low_, around - place), np.minimum(high_ - 1, sizes - place - seed)
                    some = np.flatnonzero(least <= most)
                    own, lows, highs = place[some], low_[some], high_[some]
                    begin, end = own - around + least[some], own + seed + most[some]
                    at = offsets[:-1][some]
                    context = spans.hashes(at + own - around + highs - 1, at + own + seed + lows) + (lows << _SHIFT | highs).astype(np.uint64)
                    out = (anchor[some], content[some], start[some] + begin, own - begin, lows, highs, context.view(np.int64),
                           [raw[i:j] for i, j in zip((at + begin).tolist(), (at + end).tolist())])
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)

    return contents.mapInArrow(run, _PIECES)


def _transformed(groups: DataFrame, length: int) -> DataFrame:
    """``runs`` of windows of each piece that occur again among the pieces of its group."""
    def run(batches):
        waiting, size = [], 0

        def found():
            flags = repeated_windows([w[-1] for w in waiting], length)
            return pa.RecordBatch.from_arrays(
                [pa.array([w[k] for w in waiting], pa.int64()) for k in (0, 2)]
                + [pa.array([_runs(f) + (w[3] << _SHIFT) for f, w in zip(flags, waiting)], pa.list_(pa.int64()))], ["anchor", "content", "runs"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "context", "content", "start", "bytes"))):
                if waiting and row[:3] == waiting[-1][:3]:  # from an equal row
                    continue
                if size >= PACK and row[:2] != waiting[-1][:2]:
                    yield found()
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[-1])
        if waiting:
            yield found()

    key = ["anchor", "context"]
    return (groups.select(*key, "content", "start", "bytes").repartition(*key).sortWithinPartitions(*key, "content")
            .mapInArrow(run, "anchor long, content long, runs array<long>"))


def _repeated_runs(contents: DataFrame, length: int, seed: int) -> DataFrame:
    """The ``runs`` of windows of each content that another content of its anchor has too."""
    runs = None
    rest = contents.select("anchor", "content", F.lit(0).cast("long").alias("start"), F.lit(-1).cast("long").alias("place"),
                           F.lit(0).cast("long").alias("low"), F.lit(length - seed + 1).cast("long").alias("high"), "bytes")
    while runs is None or not rest.isEmpty():
        pieces = written(_pieces(rest, length, seed), "repeated_strings")
        groups = written(pieces.groupBy("anchor", "context").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.length("bytes")).alias("size"), (F.min("content") != F.max("content")).alias("shared"))
            .where("shared").drop("shared"), "repeated_strings")
        shared = written(spread_join(pieces, groups, ["anchor", "context"]), "repeated_strings")
        is_large, is_window = F.col("size") > PACK, F.col("high") - F.col("low") == 1
        whole = F.array(F.shiftleft("start", _SHIFT) + 1)  # a window that is its own context
        found = _transformed(shared.where(~is_large), length).union(shared.where(is_large & is_window).select("anchor", "content", whole))
        runs = found if runs is None else runs.union(found)
        rest = shared.where(is_large & ~is_window).select(rest.columns)
    return runs.groupBy("anchor", "content").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def repeated_strings(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Where strings of ``length`` bytes start that also start anywhere else in ``docs``.

    Returns ``key``, as ``texts.keyed`` gives it, and ``repeats``, an array of runs: first byte
    times 512 plus the number of successive starts. Texts are UTF-8; a null text is empty;
    matches never cross documents. Documents without repeats have no row.
    """
    if length - seed + 1 >= 1 << _SHIFT:
        raise ValueError("a string may be at most 510 bytes longer than its seed")
    texts = keyed(docs)
    blocks = _blocks(texts, length, seed)
    anchors = written(blocks.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1"), "repeated_strings")
    shared = written(spread_join(blocks, anchors, ["anchor"]), "repeated_strings")
    differ = shared.where("differ")
    kinds = differ.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "block")).alias("one"))
    wanted = kinds.groupBy(F.col("one.key").alias("key")).agg(
        F.collect_list(F.struct("one.block", "anchor", "content")).alias("wanted"))
    contents = written(_contents(texts.join(wanted, "key"), length), "repeated_strings")
    runs = _repeated_runs(contents, length, seed)
    start, n = F.shiftright("block", _SHIFT), F.col("block").bitwiseAND((1 << _SHIFT) - 1)
    several = kinds.where("copies > 1").select("anchor", "content", F.lit(True).alias("copied"))
    parts = (differ.join(runs, ["anchor", "content"], "left").join(several, ["anchor", "content"], "left")
             .select("key", F.explode(F.when(F.col("copied"), F.array(n)).otherwise(F.col("runs"))).alias("run"), start.alias("start"))
             .select("key", (F.shiftleft("start", _SHIFT) + F.col("run")).alias("block")))
    return (shared.where("not differ").select("key", "block").union(parts)
            .groupBy("key").agg(F.collect_set("block").alias("repeats")))


def without_strings(docs: DataFrame, repeats: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``bytes`` left of each row.

    Bytes, because a repeat may begin or end inside a character.
    """
    ddl = "doc_id long, n_bytes long, n_removed long, n_spans long, bytes binary"
    schema = arrow_schema(ddl)

    def run(batches):
        for batch in batches:
            ids, repeats = batch.column("doc_id"), batch.column("repeats").to_pylist()
            for first, last, data, offsets in slices(batch):
                rows = []
                for k in range(first, last):
                    own = data[offsets[k - first]:offsets[k - first + 1]]
                    if not repeats[k]:
                        rows.append((len(own), 0, 0, own.tobytes()))
                        continue
                    runs, edges = np.array(repeats[k]), np.zeros(len(own) + 1, np.int64)
                    np.add.at(edges, runs >> _SHIFT, 1)
                    np.add.at(edges, (runs >> _SHIFT) + (runs & (1 << _SHIFT) - 1) + length - 1, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                    rows.append((len(own), np.count_nonzero(gone), spans, own[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first), *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:]))], schema=schema)

    return keyed(docs).join(repeats, "key", "left").mapInArrow(run, ddl)
