"""Hand-built edge cases: every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from mailsieve.operators import corpus as C
from mailsieve.operators import ingest as I
from mailsieve.operators import labeling as LB
from mailsieve.operators import ranking as R
from mailsieve.operators.features import fit_vocabulary, term_counts, with_tokens
from mailsieve.operators.logs import mailbox_events, parse_event_times
from mailsieve.operators.predictions import reconcile
from mailsieve.operators.logs import prediction_records
from mailsieve.streaming.archive import parse_archived, split_lines

UTC = dt.timezone.utc


def _log(spark, events):
    """Mailbox log rows from (dict or raw text) events, one file, lines 1..n."""
    rows = [("f.log", i + 1, e if isinstance(e, str) else json.dumps(e)) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")


def _emails(spark, ids):
    rows = [(i, dt.datetime(2024, 1, 1, tzinfo=UTC), json.dumps({"to": "a", "from": "b", "subject": "s",
                                                                 "body": f"body {i}"})) for i in ids]
    return spark.createDataFrame(rows, "email_id bigint, received_timestamp timestamp, email_object string")


def _ev(event, email_id=None, label=None, folder=None, ts="2024-01-01T09:00:00.000001Z"):
    out = {"event": event, "timestamp": ts}
    for k, v in (("email_id", email_id), ("label", label), ("folder", folder)):
        if v is not None:
            out[k] = v
    return out


PUT, DELETE = "email::id::label::put", "email::id::label::delete"


def test_spam_events_rule_and_state_rule(spark):
    events = mailbox_events(_log(spark, [
        _ev(PUT, "1", "spam"),
        _ev(PUT, "2", "spam"), _ev(PUT, "2", "spam", ts="2024-01-01T09:00:01Z"),
        _ev(PUT, "3", "spam"), _ev(DELETE, "3", "spam", ts="2024-01-01T10:00:00Z"),
        _ev(PUT, "4", "read"),
    ]))
    emails = _emails(spark, [1, 2, 3, 4])
    by_events = LB.label_by_events(emails, events).collect()
    assert len(by_events) == 6
    assert {r.email_id for r in by_events if r.label == "ham"} == {4}
    by_state = {r.email_id: r.label for r in LB.label_by_state(emails, events).collect()}
    assert by_state == {1: "spam", 2: "spam", 3: "ham", 4: "ham"}


def test_log_ids_never_fail_and_leading_zeros_match(spark):
    events = mailbox_events(_log(spark, [_ev(PUT, "abc", "spam"), _ev(PUT, "1.5", "spam"),
                                         _ev(PUT, None, "spam"), _ev(PUT, "007", "spam")]))
    rows = LB.label_by_events(_emails(spark, [7, 8]), events).collect()
    assert sorted((r.email_id, r.label, r.log_email_id) for r in rows) == [(7, "spam", "007"),
                                                                        (8, "ham", None)]


def test_validation_keys(spark):
    # Made-up posted emails.
    payloads = [(1, '{"to": "a", "from": "b", "body": "c"}'),
                (2, '{"to": "a", "from": "b", "subject": null, "body": "c"}'),
                (3, '  {"to": "a", "from": "b", "subject": "s", "body": "c", "cc": "d"}\n'),
                (4, '{"to": "a"'), (5, '[1]'), (6, '')]
    df = spark.createDataFrame(payloads, "request_id bigint, payload string")
    got = {r.request_id: (r.status, r.missing_keys, r.extra_keys) for r in I.validate(df).collect()}
    assert got[1] == ("rejected", ["subject"], [])
    assert got[2] == ("accepted", [], [])
    assert got[3] == ("accepted", [], ["cc"])
    assert got[4] == got[5] == got[6] == ("malformed", None, None)




def test_encode_label_values(spark):
    df = spark.createDataFrame([("ham",), ("spam",), ("Ham",), (None,), (" ham",)], "label string")
    assert [r.y for r in df.select(C.target(F.col("label")).alias("y")).collect()] == [0, 1, 1, 1, 1]


def test_nul_removed_lookalike_kept(spark):
    payload = json.dumps({"to": "a\u0000b", "from": "x", "subject": "see C:\\u0000", "body": 42})
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, tzinfo=UTC), payload)],
                               "request_id bigint, arrived_at timestamp, payload string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = I.clean_fields(I.parse_payloads(df)).first()
    assert fields.to_addr == "ab" and fields.subject == "see C:\\u0000" and fields.had_nul
    stored = json.loads(I.accepted_requests(df).first().email_object)
    assert stored == {"to": "ab", "from": "x", "subject": "see C:\\u0000", "body": 42}
    assert list(stored) == ["to", "from", "subject", "body"]


def test_iso_offsets(spark):
    log = _log(spark, [{"event": "e", "timestamp": "2023-01-20T10:15:30.123-06:00"},
                       {"event": "e", "timestamp": "2023-01-20 10:15:30Z"},
                       {"event": "e"}, "not json"])
    got = {r.line_no: r.event_time for r in parse_event_times(log).collect()}
    assert got == {1: dt.datetime(2023, 1, 20, 16, 15, 30, 123000), 2: None, 3: None}


def test_ids_continue_after_stored_maximum(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(i, base + dt.timedelta(minutes=10 - i)) for i in (1, 2, 3)]
    df = spark.createDataFrame(rows, "request_id bigint, arrived_at timestamp")
    got = {r.request_id: r.email_id for r in I.assign_ids(df, 9).collect()}
    assert got == {3: 10, 2: 11, 1: 12}


def test_undersample_and_weights(spark):
    rows = [(i, 1) for i in range(7)] + [(10 + i, 0) for i in range(3)]
    df = spark.createDataFrame(rows, "email_id bigint, y int")
    sample = R.undersample(df, "y", seed=3).collect()
    assert sorted(sum(1 for r in sample if r.y == c) for c in (0, 1)) == [3, 3]
    weights = {r.y: r.weight for r in C.balanced_weights(df).select("y", "weight").distinct().collect()}
    assert weights[1] == pytest.approx(10 / 14) and weights[0] == pytest.approx(10 / 6)


def test_stratified_split_sizes(spark):
    rows = [(i, True) for i in range(7)] + [(10 + i, False) for i in range(3)]
    df = spark.createDataFrame(rows, "email_id bigint, is_spam boolean")
    out = R.stratified_split(df, "is_spam", 0.8, seed=0).collect()
    train = [r for r in out if r.split == "train"]
    assert sum(r.is_spam for r in train) == 5 and sum(not r.is_spam for r in train) == 2


def test_chronological_split_uses_time_not_load_order(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(i, base + dt.timedelta(hours=i)) for i in reversed(range(90))]
    df = spark.createDataFrame(rows, "email_id bigint, received_timestamp timestamp").repartition(7)
    out = R.chronological_split(df).collect()
    sizes = {s: sum(1 for r in out if r.split == s) for s in ("train", "validation", "test")}
    assert sizes == {"train": 62, "validation": 9, "test": 19}
    assert {r.email_id for r in out if r.split == "train"} == set(range(62))
    assert sorted(r.position for r in out) == list(range(1, 91))


def test_tokens(spark):
    df = spark.createDataFrame([(1, json.dumps({"body": "Don't pay $0.089 a_b x9 Café"})),
                                (2, json.dumps({"body": "İSTANBUL ΟΔΟΣ"})),
                                (3, json.dumps({"body": 42})), (4, json.dumps({"subject": "no body"}))],
                               "email_id bigint, email_object string")
    got = {r.email_id: r.tokens for r in with_tokens(df).collect()}
    assert got[1] == ["don", "pay", "089", "a_b", "x9", "café"]
    assert got[2] == ["stanbul", "οδος"]
    assert got[3] == [] and got[4] == []


def test_min_df_counts_documents_not_occurrences(spark):
    rows = [(i, ["common"] + (["busy"] * 50 if i < 9 else [])) for i in range(10)]
    docs = spark.createDataFrame(rows, "email_id bigint, tokens array<string>")
    vocab = fit_vocabulary(docs, 10).collect()
    assert [(r.term, r.term_index, r.doc_freq) for r in vocab] == [("common", 0, 10)]


def test_empty_bodies_give_zero_vectors(spark):
    docs = spark.createDataFrame([(1, None), (2, json.dumps({"body": ""})),
                                  (3, json.dumps({"body": "zzz qqq"})),
                                  (4, json.dumps({"body": "known known"}))],
                                 "email_id bigint, email_object string")
    vocab = spark.createDataFrame([("known", 0)], "term string, term_index int")
    counts = term_counts(with_tokens(docs), vocab).collect()
    assert [(r["email_id"], r["term"], r["count"]) for r in counts] == [(4, "known", 2)]


def test_buckets_are_closed_at_start(spark):
    log = _log(spark, [{"timestamp": "2024-01-01T09:14:59Z"}, {"timestamp": "2024-01-01T09:15:00Z"},
                       {"timestamp": "2024-01-01T09:01:00Z"}, "{broken", {"level": "x"}])
    archived, set_aside = split_lines(parse_archived(log, ["log_file", "line_no"]), ["log_file", "line_no"])
    got = {r.line_no: r.bucket for r in archived.collect()}
    assert got == {1: dt.datetime(2024, 1, 1, 9, 15), 2: dt.datetime(2024, 1, 1, 9, 30),
                   3: dt.datetime(2024, 1, 1, 9, 15)}
    assert {r.line_no: r.reason for r in set_aside.collect()} == {4: "unparseable", 5: "no_timestamp"}


def test_reconcile_counts_only(spark):
    local = _log(spark, [{"label": "spam"}, {"label": "ham"}, "bad"])
    archived = _log(spark, [{"label": "ham"}, {"label": "spam"}])
    rows = reconcile(spark, prediction_records(local), prediction_records(archived)).collect()
    assert all(r.agree for r in rows) and {r.side: r.bad_lines for r in rows} == {"local": 1, "archive": 0}
    empty = _log(spark, [])
    rows = reconcile(spark, prediction_records(empty), prediction_records(empty)).collect()
    assert len(rows) == 2 and all(r.agree and r.total == 0 for r in rows)


def test_terms_are_counted_without_a_shuffle(spark):
    rows = [(1, ["b", "a", "b", "", "b"]), (2, []), (3, None), (4, ["x"])]
    docs = spark.createDataFrame(rows, "email_id bigint, tokens array<string>")
    vocab = spark.createDataFrame([("", 0), ("a", 1), ("b", 2)], "term string, term_index int")
    counts = term_counts(docs, vocab)
    assert sorted(tuple(r) for r in counts.collect()) == [(1, "", 0, 1), (1, "a", 1, 1), (1, "b", 2, 3)]
    assert "hashpartitioning" not in counts._jdf.queryExecution().toString()
