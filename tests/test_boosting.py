"""Second-order trees, recomputed node by node. The mail is made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from mailsieve.models.config import VectorizerSettings
from mailsieve.plans import models

SETTINGS = VectorizerSettings(min_df=2)


def mail(n: int = 160) -> list[tuple]:
    r = random.Random(4)
    rows = [(i, " ".join(r.choices("aa bb cc dd ee ff gg hh ii".split(), k=r.randint(1, 12)))) for i in range(n)]
    return [(i, t, int(t.count("aa") + t.count("bb") > t.count("cc") or r.random() < 0.1)) for i, t in rows] + [(n, None, 1), (n, None, 1)]


def gain(g, h, right) -> float:
    (gl, hl), (gr, hr) = (g[~right].sum(), h[~right].sum()), (g[right].sum(), h[right].sum())
    return gl * gl / (hl + 1) + gr * gr / (hr + 1) - g.sum() ** 2 / (h.sum() + 1) if hl >= 1 and hr >= 1 else -np.inf


def check(nodes: dict, rounds: int, counts: list[Counter], y: np.ndarray) -> np.ndarray:
    """That each node is what its rows make it; returns the scores."""
    terms, score = sorted({t for c in counts for t in c}), np.zeros(len(y))
    for tree in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-score))
        waiting = [(1, np.arange(len(y)))]
        while waiting:
            node, rows = waiting.pop()
            found, g, h = nodes.pop((tree, node)), (p - y)[rows], (p * (1 - p))[rows]
            assert found["n_rows"] == len(rows)
            columns = {t: np.array([counts[k][t] for k in rows]) for t in terms}
            best = max(gain(g, h, c >= n) for c in columns.values() for n in set(c)) if node < 64 else -np.inf
            if found["term"] is None:
                assert best <= 1e-6 + 1e-9 and found["threshold"] is None
                assert found["weight"] == pytest.approx(-0.3 * g.sum() / (h.sum() + 1))
                score[rows] += found["weight"]
            else:
                right = columns[found["term"]] >= found["threshold"]
                assert found["weight"] is None and gain(g, h, right) == pytest.approx(best)
                waiting += [(2 * node, rows[~right]), (2 * node + 1, rows[right])]
    assert not nodes
    return score


def test_job_trains_on_the_train_split(spark, tiny_root):
    nodes = models.train_second_order_trees(spark, tiny_root, rounds=2).collect()
    n_train = models.split_documents(spark, tiny_root).where("split = 'train'").count()
    assert {r["tree"]: r["n_rows"] for r in nodes if r["node"] == 1} == {1: n_train, 2: n_train}
