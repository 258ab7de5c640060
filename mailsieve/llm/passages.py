"""Removes passages that an earlier document already has.

A passage is any run of 50 or more words that also stands in a document with a smaller id.
Documents meet on anchors: of every 50-word window, the smallest 16-word part by hash. The
windows that share an anchor form a block, about a dozen of them. If all documents with an
anchor agree on everything around it, the whole block is a match. Where they differ, near
the ends of a match, its windows are compared one by one, which extends the match to
exactly where it ends. Comparing goes through groups of equal content that keep only their
smallest ``doc_id``, never through pairs of documents, so a passage may stand in any share
of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.rolling import BASES, Spans, anchored_blocks, mixed, slices, words_of
from mailsieve.llm.texts import arrow_schema, keyed, written

WINDOW, SEED = 50, 16

#: A block within its document: its first word, times 64, plus its number of windows.
_SHIFT = 6

#: Stands for a null id: such a document comes after those with an id.
_LAST = (1 << 63) - 1


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _blocks(docs: DataFrame, window: int, seed: int) -> DataFrame:
    ddl = "key long, doc_id long, block long, anchor long, content long"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "doc_id"))
            for first, last, data, offsets in slices(batch):
                words = words_of(data, offsets)
                found = anchored_blocks(Spans(words.hashes), words.rows, window, seed)
                row = np.searchsorted(words.rows, found.first, "right") - 1
                block = (found.first - words.rows[row] << _SHIFT) + found.last - found.first + 1
                columns = keys[first:last][row], ids[first:last][row], block, _signed(found.anchors), _signed(found.contents)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.mapInArrow(run, ddl)


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """The windows of the given ``blocks`` of each text, with two hashes of their words."""
    ddl = "key long, doc_id long, start long, one long, two long"
    schema = arrow_schema(ddl)

    def run(batches):
        for batch in batches:
            keys, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "doc_id"))
            blocks = batch.column("blocks")
            for first, last, data, offsets in slices(batch):
                words = words_of(data, offsets)
                own = blocks.slice(first, last - first)
                row = np.repeat(np.arange(last - first), own.value_lengths().to_numpy())
                block = own.flatten().to_numpy()
                sizes = block & (1 << _SHIFT) - 1
                row = np.repeat(row, sizes)
                start = np.repeat((block >> _SHIFT) - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                at = start + words.rows[row]
                hashes = [_signed(Spans(mixed(words.hashes + np.uint64(i)), base).hashes(at, at + window))
                          for i, base in enumerate(BASES)]
                columns = keys[first:last][row], ids[first:last][row], start, *hashes
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return texts.mapInArrow(run, ddl)


def repeated_passages(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Where windows of ``window`` words start that also stand in a document with a smaller id.

    Returns ``key``, as ``texts.keyed`` gives it, and ``repeats``, an array of blocks: first
    word times 64 plus the number of successive windows. Documents without such windows have
    no row. Of documents with the same id none is earlier; those without an id come last.
    """
    if window - seed + 1 >= 1 << _SHIFT:
        raise ValueError("a window may be at most 62 words longer than its seed")
    texts = keyed(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(_LAST)))
    blocks = _blocks(texts, window, seed)
    anchors = (blocks.groupBy("anchor")
               .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                    (F.min("content") != F.max("content")).alias("differ"))
               .where("first_doc < last_doc").drop("last_doc"))
    shared = written(blocks.drop("content").join(anchors, "anchor")
                     .where("differ or first_doc < doc_id").select("key", "block", "differ"), "passages")
    unclear = shared.where("differ").groupBy("key").agg(F.collect_set("block").alias("blocks"))
    windows = written(_windows(texts.join(unclear, "key"), window), "passages")
    owners = windows.groupBy("one", "two").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    later = (windows.join(owners.where("first_doc < last_doc").drop("last_doc"), ["one", "two"])
             .where("first_doc < doc_id").select("key", (F.col("start") * (1 << _SHIFT) + 1).alias("block")))
    return (shared.where("not differ").select("key", "block").union(later)
            .groupBy("key").agg(F.collect_set("block").alias("repeats")))


def without_passages(docs: DataFrame, repeats: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text`` of each row once ``repeats`` are gone.

    The words left are joined by single spaces; a null text is empty.
    """
    schema = arrow_schema("doc_id long, n_words long, n_removed long, text string")

    def run(batches):
        for batch in batches:
            ids, repeats = batch.column("doc_id"), batch.column("repeats").to_pylist()
            for first, last, data, offsets in slices(batch):
                words = words_of(data, offsets)
                raw, columns = data.tobytes(), ([], [], [])
                for k in range(first, last):
                    low, high = words.rows[k - first], words.rows[k - first + 1]
                    keep = np.ones(high - low, bool)
                    if repeats[k]:
                        block = np.array(repeats[k])
                        start, edges = block >> _SHIFT, np.zeros(high - low + 1, np.int64)
                        np.add.at(edges, start, 1)
                        np.add.at(edges, start + (block & (1 << _SHIFT) - 1) + window - 1, -1)
                        keep = np.cumsum(edges)[:-1] == 0
                    own = zip(words.starts[low:high][keep].tolist(), words.ends[low:high][keep].tolist())
                    for column, value in zip(columns, (high - low, high - low - keep.sum(), b" ".join([raw[a:b] for a, b in own]))):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.binary()).cast(pa.string())], schema=schema)

    return (keyed(docs).join(repeats, "key", "left")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, text string"))
