"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are rotated at random and coded by the signs of their coordinates. Stored beside each
code is its alignment, how far the vector reaches along the code. What the code leaves over
is coded again, a few times, and the length of the last remainder is stored too. An anchor's
coordinates are rounded to a few bits, so its product with a code is a matter of counting
common bits. By the Cauchy-Schwarz inequality the true score is within a known distance of that
estimate. Only rows whose interval reaches among the best are scored in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.llm.texts import written
from mailsieve.llm.vectors import lists, matrix

#: Codes of each vector: every further one halves the interval, about.
CODES = 4

#: Bits for each coordinate of an anchor.
BITS = 6

#: Rows, and anchors, that one task compares with each other.
ROWS, ANCHORS = 1 << 16, 1 << 14

#: Rows scored at once.
SLICE = 1 << 16

_CODED = "turn long, id long, label long, anchor boolean, vector array<int>, codes array<long>, alignments array<double>, rest double"


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A random rotation of a space whose dimensions fill whole 64-bit words."""
    turned, triangle = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return turned * np.sign(np.diag(triangle))


def _words(bits: np.ndarray) -> np.ndarray:
    """The last axis packed into 64-bit words."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def coded(rows: np.ndarray, codes: int = CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (row, code, word), alignments (row, code) and remaining length of rotated rows."""
    signs, alignments, rest = [], [], rows
    for _ in range(codes):
        sign, alignment = rest > 0, np.abs(rest).mean(1)
        rest = rest - np.where(sign, alignment[:, None], -alignment[:, None])
        signs.append(_words(sign))
        alignments.append(alignment)
    return np.stack(signs, 1), np.stack(alignments, 1), np.linalg.norm(rest, axis=1)


class Block:
    """Rows of one task, by their codes."""

    def __init__(self, rows: pa.Table):
        self.vectors = matrix(rows.column("vector"))
        self.turns, self.ids, self.labels = (rows.column(c).to_numpy() for c in ("turn", "id", "label"))
        self.alignments = matrix(rows.column("alignments"), float).T.copy()
        codes = matrix(rows.column("codes")).view(np.uint64)
        self.codes = codes.reshape(len(codes), len(self.alignments), -1).transpose(1, 2, 0).copy()
        self.rest, self.lengths = rows.column("rest").to_numpy(), np.linalg.norm(self.vectors, axis=1)

    def intervals(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Between which two numbers each row's score with a rotated anchor lies."""
        step = np.abs(turned).max() / ((1 << BITS - 1) - 1) or 1.0
        steps = np.rint(turned / step).astype(np.int64)
        common = np.zeros((len(self.codes), len(self.ids)), np.int64)
        for bit in range(BITS):
            plane = _words(steps >> bit & 1 > 0)
            ones = np.bitwise_count(self.codes & plane[:, None]).sum(1, dtype=np.int64)
            common += -(ones << bit) if bit == BITS - 1 else ones << bit
        estimate = step * (self.alignments * (2 * common - steps.sum())).sum(0)
        size, lost = step * np.linalg.norm(steps), np.linalg.norm(turned - step * steps)
        away = self.rest * size + self.lengths * (lost + 1e-9 * size) + 1e-6  # the latter for rounding
        return estimate - away, estimate + away

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        parts = [self.vectors[rows[at:at + SLICE]] @ anchor for at in range(0, len(rows), SLICE)]
        return np.concatenate(parts) if parts else np.empty(0, np.int64)

    def best(self, rows: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
        """Places of the ``n`` highest scores, ties by smaller id."""
        return np.lexsort((self.turns[rows], self.ids[rows], -scores))[:n]


def _least(sure: np.ndarray, n: int) -> float:
    """What a score must reach to be among the best ``n``, given scores that are surely reached."""
    return np.partition(sure, len(sure) - n)[len(sure) - n] if len(sure) >= n else -np.inf


def _positives(block: Block, anchor: dict, turned: np.ndarray, n: int) -> list[tuple]:
    low, high = block.intervals(turned)
    same = (block.labels == anchor["label"]) & (block.turns != anchor["turn"])
    rows = np.flatnonzero(same & (high >= _least(low[same], n)))
    scores = block.scores(rows, anchor["vector"])
    return [(anchor["turn"], anchor["id"], block.turns[rows[k]], block.ids[rows[k]], scores[k]) for k in block.best(rows, scores, n)]


def _negatives(block: Block, anchor: dict, turned: np.ndarray, n: int, share: int) -> list[tuple]:
    low, high = block.intervals(turned)
    other, wanted = block.labels != anchor["label"], np.zeros(len(low), bool)
    for positive in anchor["positives"]:
        top, least = positive["score"], share * positive["score"] / 100
        sure = low[other & (low >= least) & (high <= top)]
        wanted |= other & (low <= top) & (high >= max(least, _least(sure, n)))
    rows, found = np.flatnonzero(wanted), []
    scores = block.scores(rows, anchor["vector"])
    for positive in anchor["positives"]:
        top = positive["score"]
        fit = np.flatnonzero((scores <= top) & (100 * scores >= share * top))
        found += [(anchor["turn"], anchor["id"], positive["turn"], positive["id"], top, block.turns[rows[k]], block.ids[rows[k]], scores[k])
                  for k in fit[block.best(rows[fit], scores[fit], n)]]
    return found


def _compared(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, turn: np.ndarray,
              find: Callable[[Block, dict, np.ndarray], list[tuple]], ddl: str) -> DataFrame:
    """What ``find`` gives for every anchor and every block of rows.

    Blocks of rows meet parts of the anchors, so a task holds a bounded number of both.
    """
    blocks, parts = -(-n_rows // ROWS) or 1, -(-n_anchors // ANCHORS) or 1
    own, all_blocks, all_parts = F.xxhash64("turn"), F.sequence(F.lit(0), F.lit(blocks - 1)), F.sequence(F.lit(0), F.lit(parts - 1))
    rows = rows.withColumn("block", F.pmod(own, F.lit(blocks)).cast("int")).withColumn("part", F.explode(all_parts))
    anchors = anchors.toDF(*anchors.columns)  # the same rows, but columns of their own
    anchors = anchors.withColumn("part", F.pmod(own, F.lit(parts)).cast("int")).withColumn("block", F.explode(all_blocks))
    names, types = zip(*(c.split() for c in ddl.split(", ")))

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            block, vectors = Block(rows), matrix(anchors.column("vector"))
            wide = np.pad(vectors, ((0, 0), (0, len(turn) - vectors.shape[1]))) @ turn
            for anchor, vector, turned in zip(anchors.drop(["vector"]).to_pylist(), vectors, wide):
                found += find(block, anchor | {"vector": vector}, turned)
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(names), names)

    return rows.groupBy("block", "part").cogroup(anchors.groupBy("block", "part")).applyInArrow(run, ddl)


def _ranked(found: DataFrame, by: list[str], score: str, kind: str, n: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), f"{kind}_id", kind)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 5, share: int = 80, codes: int = CODES) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``vectors`` has ``id``, ``label``, ``anchor`` (whether the row is one) and ``vector``, an array of
    whole numbers. A score is an inner product; higher ones come first, ties by smaller id. An
    anchor's positives are its best other rows of the same label. Its negatives for a positive are the best rows
    of other labels that score at most as high as the positive and at least ``share`` percent of that.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null in any of these columns take no part. A shorter vector
    counts as if filled up with zeros. Rows that share an id count one by one.
    """
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "anchor", "vector").dropna()
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    turn = rotation(max(1, -(-dimensions // 64)) * 64)
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(dimensions) - F.size("vector")))

    def code(batches):
        for batch in batches:
            own = matrix(batch.column("vector")) if len(batch) else np.zeros((0, dimensions))
            signs, alignments, rest = coded(np.pad(own, ((0, 0), (0, len(turn) - own.shape[1]))) @ turn, codes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists(signs.reshape(len(own), -1).view(np.int64)), lists(alignments), pa.array(rest)],
                [c.split()[0] for c in _CODED.split(", ")])

    rows = rows.select(F.monotonically_increasing_id().alias("turn"), "id", "label", "anchor", filled.alias("vector"))
    rows = written(rows.mapInArrow(code, _CODED), "hard_negatives")
    anchors = rows.where("anchor").select("turn", "id", "label", "vector")
    counts = rows.count(), anchors.count()
    rows = rows.drop("anchor")
    near = _compared(rows, anchors, *counts, turn, lambda *a: _positives(*a, positives),
                     "anchor long, anchor_id long, positive long, positive_id long, score long")
    own = (_ranked(near, ["anchor"], "score", "positive", positives).groupBy(F.col("anchor").alias("turn"))
           .agg(F.collect_list(F.struct(F.col("positive").alias("turn"), F.col("positive_id").alias("id"), "score")).alias("positives")))
    anchors = written(anchors.join(own, "turn"), "hard_negatives")
    found = _compared(rows, anchors, *counts, turn, lambda *a: _negatives(*a, negatives, share),
                      "anchor long, anchor_id long, positive long, positive_id long, positive_score long, "
                      "negative long, negative_id long, negative_score long")
    return _ranked(found, ["anchor", "positive"], "negative_score", "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
