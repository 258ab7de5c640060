"""Near-duplicate documents by weighted MinHash signatures.

A document is a multiset of shingles of five successive words. Two documents are near
duplicates if the weighted Jaccard similarity of their multisets is at least 0.8.
Signatures come from Poisson processes: each shingle owns one process for each dyadic range
of weights, (0,1], (1,2], (2,4], (4,8] and so on, whose points fall at random times, weights
and components. A document sees the points below its own weight for that shingle and keeps
the earliest in each component. Two documents agree in a component with a probability equal
to their similarity. Points are drawn in order of time, and a process ends once it can't be
earliest anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.components import connected_components
from mailsieve.llm.rolling import BASES, Spans, mixed, slices, words_of
from mailsieve.llm.texts import narrow, written

SHINGLE, SIMILARITY = 5, 0.8

#: Signatures have BANDS * ROWS components. Documents at the threshold share a band with
#: probability 1 - (1 - 0.8**5)**20, which is above 0.9996.
BANDS, ROWS = 20, 5

#: Buckets of up to so many different texts are compared pair by pair.
SMALL = 16

#: Texts, about, that wait in a task at once for the others of a larger bucket.
APART = 256

#: Places for marks that tell most texts without a shared band from the others.
MARKS = 1 << 24

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight of the distinct shingles of a slice's rows.

    A text of fewer words than a shingle is one shingle.
    """
    counts = np.diff(words.rows)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), n)
    start = words.rows[row] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    hashes = Spans(words.hashes).hashes(start, np.minimum(start + size, words.rows[row + 1]))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (hashes[1:] != hashes[:-1])])) if len(row) else row
    return row[new], hashes[new], np.diff(np.append(new, len(row)))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def signatures(row: np.ndarray, hashes: np.ndarray, weights: np.ndarray, rows: int, size: int) -> np.ndarray:
    """The earliest time in each of ``size`` components for each of ``rows`` rows."""
    earliest = np.full((rows, size), np.inf)
    flat = earliest.reshape(-1)
    low, high = 0, 1
    while len(row):
        state, time, own, weight = mixed(hashes + np.uint64(high)), np.zeros(len(row)), row, weights
        while len(own):
            state = state + _STEP
            time = time - np.log(_uniform(mixed(state))) / (high - low)
            draw = mixed(state ^ _STEP)
            seen = low + (high - low) * _uniform(mixed(draw)) <= weight
            at = own * size + (draw % np.uint64(size)).astype(np.int64)
            np.minimum.at(flat, at[seen], time[seen])
            change = np.concatenate([[True], own[1:] != own[:-1]])
            latest = earliest[own[change]].max(1)
            on = time < latest[np.cumsum(change) - 1]
            state, time, own, weight = state[on], time[on], own[on], weight[on]
        low, high = high, 2 * high
        more = weights > low
        row, hashes, weights = row[more], hashes[more], weights[more]
    return earliest


def _signed(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id``, two hashes of all words, and one hash for each band (none without words)."""
    ddl = "doc_id long, one long, two long, bands array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch):
                words, n = words_of(data, offsets), last - first
                whole = [Spans(mixed(words.hashes + np.uint64(i)), base).hashes(words.rows[:-1], words.rows[1:]).view(np.int64)
                         for i, base in enumerate(BASES)]
                times = signatures(*shingles(words), n, bands * rows).view(np.uint64).reshape(n, bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands))
                for k in range(rows):
                    keys = mixed(keys * _STEP + times[:, :, k])
                some = np.diff(words.rows) > 0
                ends = np.concatenate([[0], np.cumsum(some * bands)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), *map(pa.array, whole),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[some].ravel().view(np.int64)))],
                    ["doc_id", "one", "two", "bands"])

    return texts.mapInArrow(run, ddl)


def _marked(texts: DataFrame, ids: DataFrame, marks: int = MARKS) -> DataFrame:
    """The rows of ``texts`` with a ``doc_id`` among ``ids``, and a few others.

    Each id sets one of ``marks`` bits. These are broadcast, at most one row for each 64 of them, so
    no text is shuffled, at any size.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(marks))
    word, bit = F.shiftright(place, 6).alias("_word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {marks}) & 63 as int))")
    bits = ids.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (texts.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
            .select(texts.columns))


def _units(texts: DataFrame) -> DataFrame:
    """``doc_id`` and its multiset as a set: one 32-bit number for each shingle and occurrence."""
    def run(batches):
        for batch in batches:
            for first, last, data, offsets in slices(batch):
                row, hashes, weights = shingles(words_of(data, offsets))
                turn = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
                units = (mixed(np.repeat(hashes, weights) + turn.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
                ends = np.searchsorted(np.repeat(row, weights), np.arange(last - first + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(units.view(np.int32)))], ["doc_id", "units"])

    return texts.mapInArrow(run, "doc_id long, units array<int>")


def _similar(pairs: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose multisets are as similar as asked."""
    left, right = units.toDF("a", "of_a"), units.toDF("b", "of_b")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(both >= similarity * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


class _Apart:
    """Some texts of a bucket that are not connected with its leader, to meet all its texts."""

    def __init__(self, similarity: float):
        self.similarity, self.own, self.merged, self.units = similarity, [], {}, None

    def _group(self, component: int) -> int:
        while component in self.merged:
            component = self.merged[component]
        return component

    def meet(self, text: int, component: int, units: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of a text that connect components, found through an index of units."""
        if self.units is None:
            sizes = np.array([len(u) for _, _, u in self.own])
            units_of, who = np.concatenate([u for _, _, u in self.own]), np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(units_of, kind="stable")
            self.units, self.who, self.sizes = units_of[order], who[order], sizes
        low, high = np.searchsorted(self.units, units), np.searchsorted(self.units, units, "right")
        n = high - low
        hits = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(self.who[hits], minlength=len(self.sizes))
        for k in np.flatnonzero(both >= self.similarity * (self.sizes + len(units) - both)).tolist():
            other, its, _ = self.own[k]
            if (a := self._group(component)) != (b := self._group(its)):
                self.merged[a] = b
                yield text, other


def _bridges(members: DataFrame, components: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """Links within buckets that connect what their leaders left in different components.

    In each bucket the texts apart from the leader's component meet all texts of the bucket.
    """
    placed = (members.join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("band", "id", "leader", F.coalesce("component", "id").alias("component")))
    first = placed.where("id = leader").select("band", F.col("component").alias("first"))
    placed = placed.join(first, "band").drop("leader")
    apart = placed.where("component <> first")
    blocks = apart.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / APART).alias("blocks"))
    own = apart.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("visits", F.lit(0))
    guests = (placed.join(blocks, "band").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
              .withColumn("visits", F.lit(1)))
    columns = ["band", "block", "visits", "id", "component"]
    rows = (own.select(columns).union(guests.select(columns)).join(units.withColumnRenamed("doc_id", "id"), "id")
            .repartition("band", "block").sortWithinPartitions("band", "block", "visits"))

    def run(batches):
        place = apart = None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("band", "block", "visits", "id", "component")]
            found = []
            for band, block, visits, text, component, own in zip(*columns, batch.column("units")):
                if (band, block) != place:
                    place, apart = (band, block), _Apart(similarity)
                own = own.values.to_numpy()
                if not visits:
                    apart.own.append((text, component, own))
                elif apart.own:
                    found += apart.meet(text, component, own)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over near duplicates; that document is
    kept. Null texts and texts without words are duplicates of nothing.

    Texts with equal words are one text from the start. Texts that share a band form a
    bucket. In a small bucket all pairs are verified. In a larger one all are verified
    against one of them, the leader: the one that shares its buckets with most others, as an
    original does with its altered copies. Texts that this leaves apart from the leader's
    component then meet every text of the bucket. So no link that connects two components is
    left out, and no table holds all pairs of a bucket.
    """
    texts = narrow(docs)
    signed = written(_signed(texts, bands, rows), "near_dedup")
    classes = (signed.where(F.size("bands") > 0).groupBy("one", "two")
               .agg(F.min("doc_id").alias("id"), F.min("bands").alias("bands")))
    members = classes.select("id", F.explode("bands").alias("band"))
    members = written(members.join(members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band"),
                      "near_dedup")
    central = members.groupBy("id").agg((-F.sum("n")).alias("order"))
    members = members.join(central, "id")
    leader = F.min(F.struct("order", "id"))["id"].alias("leader")
    members = written(members.join(members.groupBy("band").agg(leader), "band"), "near_dedup")
    units = written(_units(_marked(texts, members.select(F.col("id").alias("doc_id")))), "near_dedup")

    small = members.where(F.col("n") <= SMALL).select("band", "id")
    pairs = (small.withColumnRenamed("id", "a").join(small.withColumnRenamed("id", "b"), "band").where("a < b")
             .select("a", "b"))
    large = members.where(F.col("n") > SMALL)
    pairs = written(pairs.union(large.where("leader <> id").select(F.least("leader", "id"), F.greatest("leader", "id")))
                    .distinct(), "near_dedup")
    links = written(_similar(pairs, units, similarity), "near_dedup")
    bridges = written(_bridges(large, connected_components(links), units, similarity), "near_dedup")
    components = connected_components(links.union(bridges))
    found = (classes.select("one", "two", "id").join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("one", "two", F.coalesce("component", "id").alias("component_id")))
    some = signed.where(F.size("bands") > 0).join(found, ["one", "two"]).select("doc_id", "component_id")
    none = signed.where(F.size("bands") == 0).select("doc_id", "doc_id")
    return some.union(none).withColumn("kept", F.col("doc_id") == F.col("component_id"))
