"""Near-duplicate embeddings by an exact range join in a metric space.

Pivots split the vectors into cells, each vector going to its nearest pivot. Two vectors
within the threshold lie in one cell or near the border between two. By the triangle
inequality a vector x of pivot p can only have a partner in the cell of q if its distance
to the border between them is at most the search radius, so only then does x also visit
that cell. Cells are then searched independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.components import connected_components
from mailsieve.llm.texts import arrow_schema, written

PIVOTS = 32

#: Vectors of a cell that are held in memory at once; larger cells are searched in blocks.
BLOCK = 4096

#: Visitors of a block, about, that one task handles.
VISITORS = 1 << 18

LINKS = "id long, n_links long, linked long"


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # so that no square overflows
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class _Block:
    """Vectors of one cell, compared with each other and with visitors as these stream by.

    Links are counted. Of the links themselves only those are passed on that connect what
    was not connected before, so a group of alike vectors yields a tree, not all its pairs.
    Results are (ids, links to add, a linked id) in arrays.
    """

    def __init__(self, threshold: float, compare_own: bool):
        self.threshold, self.compare_own = threshold, compare_own
        self.waiting, self.ids = [], None

    def add(self, ids: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> None:
        self.waiting.append((ids, sizes, rows))

    def _fill(self) -> Iterator[tuple]:
        self.ids, self.sizes, self.vectors = map(np.concatenate, zip(*self.waiting))
        self.links, self.group = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))
        if self.compare_own:
            yield from self._compare(self.ids, self.sizes, self.vectors, own=True)

    def visit(self, ids: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
        if not self.waiting:
            return
        if self.ids is None:
            yield from self._fill()
        yield from self._compare(ids, sizes, rows, own=False)

    def _compare(self, ids: np.ndarray, sizes: np.ndarray, rows: np.ndarray, own: bool) -> Iterator[tuple]:
        for at in range(0, len(ids), 1024):
            near = rows[at:at + 1024] @ self.vectors.T >= self.threshold
            if own:
                here = np.arange(len(near))
                near[here, here + at] = False
            some = np.flatnonzero(near.any(1))
            if not len(some):
                continue
            near, who = near[some], ids[at:at + 1024][some]
            if not own:
                self.links += sizes[at:at + 1024][some] @ near
            first = near.argmax(1)
            yield who, near @ self.sizes, self.ids[first]
            lowest = np.where(near, self.group, len(self.ids)).min(1)
            for k in np.flatnonzero(np.where(near, self.group, -1).max(1) != lowest):
                target = self.group[first[k]]
                for member in np.flatnonzero(near[k]):
                    if self.group[member] != target:
                        yield self.ids[[member]], np.zeros(1, np.int64), self.ids[[first[k]]]
                        self.group[self.group == self.group[member]] = target

    def finish(self) -> Iterator[tuple]:
        if self.waiting and self.ids is None:
            yield from self._fill()
        if self.waiting:
            yield self.ids, self.links, self.ids


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Successive rows of one block and one role."""
    for batch in batches:
        if not len(batch):
            continue
        place = np.stack([batch.column(c).to_numpy() for c in ("cell", "block", "part", "visits")])
        columns = batch.column("id").to_numpy(), batch.column("size").to_numpy(), _matrix(batch.column("vector"))
        ends = [*(np.flatnonzero((np.diff(place) != 0).any(0)) + 1), len(batch)]
        for a, b in zip([0, *ends], ends):
            yield tuple(place[:3, a].tolist()), bool(place[3, a]), *(c[a:b] for c in columns)


def _search(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[tuple]:
    """Links of blocks whose rows arrive in order, a block's own vectors before its visitors."""
    place = block = None
    for now, visits, *columns in _runs(batches):
        if now != place:
            if block:
                yield from block.finish()
            place, block = now, _Block(threshold, compare_own=now[2] == 0)
        if visits:
            yield from block.visit(*columns)
        else:
            block.add(*columns)
    if block:
        yield from block.finish()


def _places(classes: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """``id``, the cell of each vector, and the other cells that it visits.

    Of two cells only one sends visitors to the other, which is enough to meet every pair.
    """
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    cells = np.arange(len(pivots))
    sends = np.where((cells[:, None] + cells) % 2 == 1, cells[:, None] > cells, cells[:, None] < cells)
    ddl = "id long, home int, visited array<int>"

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            near = _matrix(batch.column("vector")) @ pivots.T
            home = near.argmax(1)
            beyond = near[np.arange(len(near)), home][:, None] - near
            visits = (beyond <= reach * apart[home] + 1e-9) & sends[home]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(home, pa.int32()),
                 pa.array([np.flatnonzero(v).tolist() for v in visits], pa.list_(pa.int32()))], ["id", "home", "visited"])

    return classes.select("id", "vector").mapInArrow(run, ddl)


def link_embeddings(vectors: DataFrame, threshold: float = 0.95, pivots: int = PIVOTS,
                    block: int = BLOCK, visitors: int = VISITORS) -> DataFrame:
    """Links every two rows of ``vectors`` whose ``embedding`` has a cosine of ``threshold`` or more.

    Returns for each row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest ``vec_id`` reachable by links) and ``kept``, true for that smallest one.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing. A shorter vector counts as if it were filled up with zeros. Equal vectors are
    searched once and counted as often as they occur.

    The result is exact for any number of ``pivots``; more of them prune better. How much
    the triangle inequality prunes depends on the vectors: where all are about equally far
    from each other, most visit most cells.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    usable = F.coalesce(F.expr("forall(vector, x -> x is not null and abs(x) < double('infinity') and not isnan(x)) "
                               "and exists(vector, x -> x <> 0)"), F.lit(False))
    longest = rows.where(usable).agg(F.max(F.size("vector"))).first()[0] or 0
    zero = F.array_repeat(F.lit(0).cast(vectors.schema["embedding"].dataType.elementType), F.lit(longest) - F.size("vector"))
    full = rows.where(usable).withColumn("vector", F.concat("vector", zero))
    classes = written(full.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("size")), "embeddings")
    chosen = classes.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").toArrow().column("vector").combine_chunks()
    if not len(chosen):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    places = written(_places(classes, _matrix(chosen), float(np.sqrt(max(0.0, 2 - 2 * threshold)))), "embeddings")
    held = {r["home"]: r["count"] for r in places.groupBy("home").count().collect()}
    blocks = F.array(*[F.lit(-(-held.get(c, 0) // block)) for c in range(len(chosen))])
    parts = F.lit(-(-sum(held.values()) // visitors))
    own = F.pmod(F.xxhash64("id"), F.element_at(blocks, F.col("home") + 1)).cast("int")
    here = places.withColumn("own", own)
    span = "case when {0} > 0 then sequence(0, {0} - 1) else array() end"
    home = here.select("id", F.col("home").alias("cell"), F.col("own").alias("block"),
                       F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(0).alias("visits"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), parts).cast("int").alias("part")
    calls = here.select("id", part, "home", "own", F.explode(F.concat("visited", F.array("home"))).alias("cell"))
    calls = (calls.withColumn("blocks", F.when(F.col("cell") == F.col("home"), F.col("own"))
                              .otherwise(F.element_at(blocks, F.col("cell") + 1)))
             .select("id", "cell", F.explode(F.expr(span.format("blocks"))).alias("block"), "part", F.lit(1).alias("visits")))
    placed = (home.union(calls.select(home.columns)).join(classes, "id")
              .repartition("cell", "block", "part").sortWithinPartitions("cell", "block", "part", "visits"))
    schema = arrow_schema(LINKS)

    def run(batches):
        for columns in _search(batches, threshold):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    links = written(placed.mapInArrow(run, LINKS), "embeddings")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    found = (classes.join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("n_links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = full.join(found, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
