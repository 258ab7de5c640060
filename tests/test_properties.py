"""Properties of samples, splits, codecs and plans."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from mailsieve.functions.email import decode_fields, encode_fields
from mailsieve.operators import ranking as R
from mailsieve.plans import training_data as TD
from mailsieve.sources.tables import read_table


def test_splits_are_disjoint_complete_and_sized(spark, small_root):
    chrono = TD.chronological_split_corpus(spark, small_root).collect()
    n = len(chrono)
    assert len({r.email_id for r in chrono}) == n
    assert sum(r.split == "train" for r in chrono) == int(n * 0.7)
    assert sum(r.split == "validation" for r in chrono) == int(n * 0.1)
    strat = TD.stratified_split_corpus(spark, small_root).collect()
    hold = TD.holdout_rows(spark, small_root).collect()
    drawn = {r.email_id for r in strat if r.split == "train"}
    assert drawn.isdisjoint({r.email_id for r in hold})
    assert len(drawn) + len(hold) == len(strat)


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_seeded_results_ignore_partitioning(spark, partitions):
    df = spark.range(500).select(F.col("id").alias("email_id"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    base = sorted(tuple(r) for r in R.shuffle_rows(df, 5).collect())
    again = sorted(tuple(r) for r in R.shuffle_rows(df.repartition(partitions), 5).collect())
    assert base == again
    assert sorted(r[-1] for r in again) == list(range(1, 501))
    under = sorted(r.email_id for r in R.undersample(df.repartition(partitions), "y", 5).collect())
    assert under == sorted(r.email_id for r in R.undersample(df, "y", 5).collect())


def test_exact_rank_handles_empty_input(spark):
    empty = spark.createDataFrame([], "k bigint")
    assert R.exact_rank(empty, ["k"]).count() == 0


def test_decode_inverts_encode(spark, small_root):
    stored = read_table(spark, small_root, "mail_store")
    fields = stored.select("email_id", *decode_fields(F.col("email_object")))
    again = fields.select("email_id", encode_fields(F.col("to_addr"), F.col("from_addr"), F.col("subject"),
                                                    F.col("body")).alias("o"))
    round_trip = again.select("email_id", *decode_fields(F.col("o")))
    assert sorted(map(tuple, fields.collect())) == sorted(map(tuple, round_trip.collect()))
    sample = json.loads(again.first().o)
    assert list(sample) == ["to", "from", "subject", "body"]


def test_large_vocabulary_split_join_is_exact(spark):
    """With a tiny broadcast limit the common terms go by broadcast and the rest by
    shuffle; the result equals a plain join."""
    from mailsieve.operators.features import join_vocabulary
    rows = spark.createDataFrame([(i, f"t{i % 7}") for i in range(200)] + [(999, "zzz")],
                                 "email_id bigint, term string")
    vocab = spark.createDataFrame([(f"t{j}", j, 100 - j) for j in range(6)],
                                  "term string, term_index int, doc_freq bigint")
    split = join_vocabulary(rows, vocab, limit=2)
    plain = rows.join(vocab, "term")
    assert sorted(map(tuple, split.select("email_id", "term", "term_index").collect())) == \
        sorted(map(tuple, plain.select("email_id", "term", "term_index").collect()))
    semi = join_vocabulary(rows, vocab.select("term"), "left_semi", limit=2)
    assert semi.count() == rows.join(vocab, "term", "left_semi").count()


@pytest.mark.parametrize("few", [0, 3, 1000])
def test_samples_are_the_first_rows_in_seeded_order(spark, monkeypatch, few):
    """However few rows may be sorted at the cut, the sample is what a full sort gives."""
    monkeypatch.setattr(R, "FEW", few)
    classes = {i: "a" if i % 7 else "b" for i in range(3000)}
    df = spark.createDataFrame(list(classes.items()), "email_id bigint, kind string").repartition(5)
    order = sorted(classes, key=lambda i: (hashlib.md5(f"4:{i}".encode()).hexdigest(), i))
    for share in (0.0, 0.37, 1.0):
        ordered = [[i for i in order if classes[i] == kind] for kind in "ab"]
        want = {i for rows in ordered for i in rows[:int(len(rows) * share)]}
        split = R.stratified_split(df, "kind", share, seed=4).where("split = 'train'")
        assert {r.email_id for r in split.collect()} == want
