"""Monthly retraining: areas against a count of all pairs, months without a model."""

from __future__ import annotations

import random
import tempfile
from datetime import date

import pytest
from mailsieve.models.backtest import backtest
from mailsieve.models.config import ClassifierSettings, ModelConfig, VectorizerSettings

CONFIG = ModelConfig(1, vectorizer=VectorizerSettings(min_df=2), classifier=ClassifierSettings(tol=1e-10, max_iter=1000))


def area(scores: list[tuple[int, float]]) -> float:
    pairs = [(s, h) for y, s in scores if y for z, h in scores if not z]
    return sum(1.0 if s > h else 0.5 if s == h else 0.0 for s, h in pairs) / len(pairs)


def test_months_without_a_model_or_a_class(spark):
    rows = [(1, date(2024, 1, 1), "offer offer", 1), (2, date(2024, 2, 1), None, 0), (3, date(2024, 4, 1), "", 0), (4, date(2024, 4, 1), "offer", 1)]
    docs = spark.createDataFrame(rows, "email_id bigint, month date, body string, y int")
    path = tempfile.mkdtemp(prefix="backtest-")
    got = sorted(tuple(r) for r in backtest(docs, CONFIG, f"{path}/models").collect())
    # No term is in two of the training texts, so April has no model either.
    assert got == [(date(2024, 1, 1), 0, 1, 1, None, None), (date(2024, 2, 1), 1, 1, 0, None, None), (date(2024, 4, 1), 2, 2, 1, None, None)]
    assert backtest(docs.limit(0), CONFIG, f"{path}/none").count() == 0
