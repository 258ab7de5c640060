"""Clusters and hard negatives against brute-force versions, over small vectors made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsieve.llm import clusters, hard_negatives, jobs

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, score string, rank string"


def vectors(n: int = 400, dimensions: int = 64) -> list[tuple]:
    r = np.random.default_rng(1)
    x = (r.standard_normal((n, dimensions)) / 8).astype(np.float32)
    x[50:90] = x[50]  # copies
    x[90:120] = x[50] + r.standard_normal((30, dimensions)) / 500
    return [(i, v.tolist(), i % 10) for i, v in enumerate(x)]


def odd() -> list[tuple]:
    row = [0.5] * 64
    return [(900, None, 1), (901, row[:-1] + [None], 1), (902, row[:-1] + [float("nan")], 2), (903, row[:-1] + [float("inf")], 2),
            (904, [], 3), (905, row[:-1] + [3e38], 3)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(5)


def brute_clusters(rows: list[tuple], k: int = 8) -> list[tuple]:
    ids, x = [r[0] for r in rows], np.floor(1024 * np.array([r[1] for r in rows], float)).astype(int)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    c = x[first].copy()
    for turn in range(11):
        distance = ((x[:, None] - c) ** 2).sum(2)
        own = distance.argmin(1)
        if turn < 10:
            for j in set(own):
                c[j] = x[own == j].sum(0) // (own == j).sum()
    least = distance.min(1)
    return sorted((i, o, d, least[own == o].sum(), least.sum(), c[o].tolist()) for i, o, d in zip(ids, own, least))


def test_clusters_equal_plain_k_means(spark):
    for rows in (vectors(), vectors()[:5], vectors()[:1], [(i, [0.25] * 64, 0) for i in range(20)]):
        got = clusters.cluster(frame(spark, rows + odd()))
        assert sorted(map(tuple, got.collect())) == brute_clusters(rows)


def test_clusters_of_nothing(spark):
    assert clusters.cluster(frame(spark, odd())).collect() == []
    assert clusters.cluster(spark.createDataFrame([], SCHEMA)).collect() == []


def brute_negatives(rows: list[tuple]) -> list[tuple]:
    """Rows are (id, label, whole vector)."""
    found = []
    for a, (anchor, label, vector) in enumerate(rows):
        if anchor % 10:
            continue
        scored = sorted((-int(np.dot(v, vector)), i, k) for k, (i, _, v) in enumerate(rows))
        for top, positive, _ in [s for s in scored if rows[s[2]][1] == label and s[2] != a][:5]:
            fit = [s for s in scored if rows[s[2]][1] != label and 80 * -top <= 100 * -s[0] <= 100 * -top][:5]
            found += [(anchor, positive, rank + 1, i, -top, -score) for rank, (score, i, _) in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize("rows, anchors", [(1 << 16, 1 << 14), (64, 7)])
def test_hard_negatives_equal_scoring_all(spark, monkeypatch, rows, anchors):
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    whole = [(i, label, np.floor(256 * np.array(v, float)).astype(int).tolist()) for i, v, label in vectors()]
    nothing = [(910, None, [1] * 64), (911, 1, None), (None, 1, [1] * 64)]
    df = (spark.createDataFrame(whole + nothing, "id long, label int, vector array<int>").withColumn("anchor", F.col("id") % 10 == 0)
          .withColumn("rank", F.lit("x")).repartition(5))
    assert sorted(map(tuple, hard_negatives.hard_negatives(df).collect())) == brute_negatives(whole)


def test_hard_negatives_of_nothing(spark):
    df = spark.createDataFrame([], "id long, label int, anchor boolean, vector array<int>")
    assert hard_negatives.hard_negatives(df).collect() == []


def test_intervals_hold_the_scores(spark):
    r = np.random.default_rng(2)
    for size in (1, 300, 1 << 20):
        x, turn = r.integers(-size, size + 1, (200, 100)), hard_negatives.rotation(128)
        wide = np.pad(x, ((0, 0), (0, 28))) @ turn
        block = object.__new__(hard_negatives.Block)
        codes, alignments, block.rest = hard_negatives.coded(wide)
        block.codes, block.alignments = codes.transpose(1, 2, 0), alignments.T
        block.ids, block.lengths = np.arange(200), np.linalg.norm(x, axis=1)
        for vector, turned in zip(x, wide):
            low, high = block.intervals(turned)
            assert ((low <= x @ vector) & (x @ vector <= high)).all()


def test_jobs(spark, tmp_path):
    frame(spark, vectors() + odd()).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.embedding_clusters(spark, str(tmp_path)).collect()
    want = {r[0]: r for r in brute_clusters(vectors())}
    assert {r["vec_id"]: r["centroid_sha256"] for r in found} == {
        i: hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest() for i, r in want.items()}
    labels = [(i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in vectors()]
    want = [r for r in brute_negatives(labels) if r[0] % 100 == 0]
    assert sorted(map(tuple, jobs.embedding_hard_negatives(spark, str(tmp_path)).collect())) == want
