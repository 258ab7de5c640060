"""Tables that are replaced in one step, and the scoring of words that half of all mail has."""

from __future__ import annotations

import pytest

from mailsieve.operators import published
from mailsieve.plans import corpus
from mailsieve.session import table_folder
from mailsieve.sources.releases import Release, read_current
from tests.conftest import rows_of_spark


def test_readers_see_whole_releases_only(spark, tmp_path):
    folder = str(tmp_path / "tables")
    with pytest.raises(FileNotFoundError):
        read_current(spark, folder, "numbers")
    first = Release(spark, folder)
    first.write("numbers", spark.range(3))
    first.write("words", spark.createDataFrame([("a", None), ("b", 2)], "word STRING, n INT"), "json")
    with pytest.raises(FileNotFoundError):
        read_current(spark, folder, "numbers")
    assert first.publish() == 1
    before = read_current(spark, folder, "numbers")
    second = Release(spark, folder)
    second.write("numbers", spark.range(5))  # a job stopped here changes nothing
    assert read_current(spark, folder, "numbers").count() == 3
    assert rows_of_spark(read_current(spark, folder, "words")) == [("a", None), ("b", 2)]
    assert second.publish() == 2
    assert read_current(spark, folder, "numbers").count() == 5 and before.count() == 3
    with pytest.raises(FileNotFoundError):
        read_current(spark, folder, "words")  # the second release has no such table
    empty = Release(spark, folder)
    empty.write("numbers", spark.range(0))
    assert empty.publish() == 3 and read_current(spark, folder, "numbers").count() == 0


@pytest.mark.parametrize("job, name", [(corpus.build_labelled_corpus, "labelled_corpus"),
                                       (corpus.build_labelled_corpus_by_state, "labelled_corpus_by_state")])
def test_each_corpus_replaces_the_last_one(spark, tiny_root, odd_root, job, name):
    for root in (odd_root, tiny_root):
        written = rows_of_spark(job(spark, root))
        assert rows_of_spark(read_current(spark, table_folder(spark, name), "corpus")) == written


@pytest.mark.parametrize("share", [0.001, 0.2, 2.0])
def test_points_are_the_same_however_many_words_are_common(spark, monkeypatch, share):
    monkeypatch.setattr(published, "COMMON", share)
    docs = spark.createDataFrame([(1, ["the", "the", "offer"]), (2, ["the", "unknown"]), (3, []), (4, None), (5, ["unknown"])],
                                 "email_id INT, tokens ARRAY<STRING>")
    terms = spark.createDataFrame([("a", "the", 0.5), ("a", "offer", 2.0), ("b", "the", -1.0)],
                                  "model_id STRING, term STRING, weight DOUBLE")
    got = {(r.email_id, r.model_id): float(r.points) for r in published.term_points(docs, terms, "email_id").collect()}
    assert got == {(1, "a"): 3.0, (1, "b"): -2.0, (2, "a"): 0.5, (2, "b"): -1.0}
    assert published.term_points(docs.limit(0), terms, "email_id").count() == 0
