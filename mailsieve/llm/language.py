"""Language identification by ranked n-gram profiles.

A language's profile is the list of its most frequent character n-grams. A document's own
list is compared with each profile by out-of-place distance: how far each n-gram stands
from its rank in the profile, or the longest distance if the profile lacks it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.llm.texts import map_batches, narrow

#: Length of a profile, and of the part of a document's list that is compared with it.
RANKS = 400

#: Labelled documents of each language, about, that a profile is learned from.
SAMPLE = 2000

#: Predicted for a text without any letter.
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three characters of a text, and how often each occurs.

    Letters are lower-cased and anything between words is one space. An n-gram is a number
    with 21 bits for each character.
    """
    letters = _NO_LETTERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, letters)):  # what is left may be digits of other kinds
        return np.empty(0, np.int64), np.empty(0, np.int64)
    one = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    grams, counts = np.unique(np.concatenate([one[one != 32], two, three]), return_counts=True)
    return grams, counts


def ranked(grams: np.ndarray, counts: np.ndarray, ranks: int = RANKS) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by n-gram."""
    return grams[np.argsort(-counts, kind="stable")[:ranks]]


@dataclass(frozen=True)
class Profiles:
    """Ranks of n-grams in each language: row i is for ``grams[i]``, ``RANKS`` if it is absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str) -> tuple[str, float]:
        """The nearest language, and 1 less its distance as a share of the longest."""
        own = ranked(*ngram_counts(text))
        if not len(own):
            return UNDETERMINED, 0.0
        if not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        places = np.abs(self.ranks[at] - np.arange(len(own))[:, None])
        away = np.where(known[:, None] & (self.ranks[at] < RANKS), places, RANKS).sum(0)
        best = int(np.argmin(away))
        return self.languages[best], 1 - float(away[best]) / (RANKS * len(own))


def learn_profiles(docs: DataFrame, sample: int = SAMPLE) -> Profiles:
    """Profiles of every non-null ``lang`` in ``docs``.

    About ``sample`` documents of each language, chosen by a hash of their ids, are
    counted. Only the profiles reach the driver. Without labelled text there are none.
    """
    labelled = docs.where("lang is not null and text is not null").select(
        F.col("lang").cast("string").alias("lang"), "text", F.xxhash64("doc_id").alias("draw"))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # One short row for each language: fewer rows than the profiles that the driver holds.
    drawn = labelled.join(F.broadcast(sizes), "lang").where(
        F.pmod("draw", F.lit(1 << 30)) < F.lit(float(sample << 30)) / F.col("n"))

    def start():
        def count(langs, texts):
            rows = []
            for lang, text in zip(langs, texts):
                grams, counts = ngram_counts(text)
                rows.append(([lang] * len(grams), grams, counts))
            if not rows:
                return [], [], []
            return ([x for r in rows for x in r[0]], np.concatenate([r[1] for r in rows]),
                    np.concatenate([r[2] for r in rows]))
        return count

    counts = (map_batches(drawn.select("lang", "text"), start, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= RANKS).collect()
    languages = sorted({r["lang"] for r in rows})
    grams = np.array(sorted({r["gram"] for r in rows}), np.int64)
    ranks = np.full((len(grams), len(languages)), RANKS)
    for r in rows:
        ranks[np.searchsorted(grams, r["gram"]), languages.index(r["lang"])] = r["place"] - 1
    return Profiles(languages, grams, ranks)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each row, from its whole text.

    A null text, or one without letters, is ``und`` with score 0; ties go to the language
    that sorts first.
    """
    def start():
        def predict(ids, texts):
            found = [profiles.nearest(t) for t in texts]
            return ids, [f[0] for f in found], [f[1] for f in found]
        return predict

    return map_batches(narrow(docs), start, "doc_id long, lang_pred string, score double")


def language_score(text: Column, profiles: Profiles) -> Column:
    """The score alone, as a column to filter by without a join; 0 for ``und``."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([profiles.nearest(t or "")[1] for t in texts], dtype="float64")

    return score(text)
