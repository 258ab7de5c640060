"""Models: exact logistic objective, separation of a planted-token corpus,
save/load round trip and config checks. All corpora here are made up for the test."""

from __future__ import annotations

import json
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from mailsieve.models.config import (UnsupportedSetting,
                                     parse_config)
from mailsieve.operators.corpus import training_metadata

WORDS = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot", "golf", "hotel"]


def _corpus(spark, n=240, seed=7, planted=False):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = i % 3 != 0
        words = [rng.choice(WORDS) for _ in range(rng.randint(3, 8))]
        if planted:
            words.append("winner" if y else "meeting")
        elif y and rng.random() < 0.6:
            words.append("offer")
        rows.append((i, " ".join(words), "spam" if y else "ham"))
    df = spark.createDataFrame(rows, "email_id bigint, body string, label string")
    return df.withColumn("y", F.when(F.col("label") == "ham", 0).otherwise(1))


def _newton(X, y, C, weights):
    """Minimize C * sum w_i loss_i + 0.5 * ||coef||^2 (intercept free) by Newton steps."""
    Xb = np.hstack([X, np.ones((X.shape[0], 1))])
    theta = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ theta))
        grad = C * Xb.T @ (weights * (p - y)) + reg @ theta
        hess = C * (Xb.T * (weights * p * (1 - p))) @ Xb + reg
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


@pytest.mark.parametrize("vect,reg", [
    ({"analyzer": "char"}, {}),
    ({"stop_words": "english"}, {}),
    ({}, {"penalty": "none"}),
    ({"min_df": 1.5}, {}),
    ({}, {"multi_class": "multinomial"}),
])
def test_unsupported_settings_are_errors(vect, reg):
    with pytest.raises(UnsupportedSetting):
        parse_config(json.dumps({"reg_params": reg, "vect_params": vect}))


def test_supported_settings_translate():
    config = parse_config(json.dumps({
        "reg_params": {"C": 2.0, "penalty": "elasticnet", "l1_ratio": 0.5, "class_weight": {"spam": 1, "ham": 3}},
        "vect_params": {"min_df": 0.001, "max_df": 0.9, "ngram_range": [1, 2], "stop_words": ["co"],
                        "token_pattern": "(?u)\\b\\w\\w+\\b", "max_features": 10}}))
    assert config.classifier.penalty == "elasticnet" and config.classifier.l1_ratio == 0.5
    assert config.vectorizer.ngram_range == (1, 2) and config.vectorizer.stop_words == ["co"]
    assert isinstance(config.vectorizer.min_df, float)
