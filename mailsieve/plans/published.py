"""Jobs that score mail with the published classifier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.times import micro_name
from mailsieve.operators import published as P
from mailsieve.operators.features import with_tokens
from mailsieve.operators.labeling import HAM, SPAM, spam_state
from mailsieve.operators.logs import mailbox_events
from mailsieve.plans.corpus import SPAM_STATE_CTE
from mailsieve.plans.features import TOKEN_SQL, TOKENIZE_BODIES_SQL
from mailsieve.plans.ingest import ACCEPTED_CTE, ingest_inbound_mail
from mailsieve.plans.sql_parts import MAILBOX_EVENTS_CTE
from mailsieve.session import prepare_session, run_folder
from mailsieve.sources.files import append_event_log, read_written, write_table
from mailsieve.sources.tables import read_or_empty, read_table

POINTS_SCHEMA = "email_id BIGINT, model_id BIGINT, points DECIMAL(38,18), is_spam BOOLEAN"
FILTERED_SCHEMA = ("request_id BIGINT, email_id BIGINT, model_id BIGINT, log_odds DOUBLE, predicted_class STRING, "
                   "received_timestamp TIMESTAMP")


def evaluate_stored_models(spark: SparkSession, root: str) -> DataFrame:
    """How well each published version tells the mail that users now label spam from the
    rest, over all stored mail: the basis for choosing the version that serves."""
    prepare_session(spark)
    emails, versions = read_table(spark, root, "mail_store"), read_table(spark, root, "model_registry")
    state = spam_state(mailbox_events(read_table(spark, root, "mailbox_log")))
    is_spam = F.coalesce("is_spam", F.lit(False)).alias("is_spam")
    path = run_folder(spark, "stored_models")
    write_table(state.where("is_spam"), f"{path}/spam")
    spam = read_written(spark, f"{path}/spam", "email_id BIGINT, is_spam BOOLEAN")
    points = P.term_points(with_tokens(emails), read_table(spark, root, "model_terms"), "email_id")
    write_table(points.join(spam, "email_id", "left").select("email_id", "model_id", "points", is_spam), f"{path}/points")
    n_spam = emails.join(spam, "email_id", "left_semi").count()
    counts = P.score_counts(read_written(spark, f"{path}/points", POINTS_SCHEMA), versions.select("model_id", "intercept"),
                            n_spam, emails.count() - n_spam)
    return versions.select("model_id", "model_version").join(P.version_metrics(counts), "model_id")


EVALUATE_STORED_MODELS_SQL = f"""WITH {MAILBOX_EVENTS_CTE}, {SPAM_STATE_CTE},
words AS (SELECT email_id, unnest(tokens) AS term FROM ({TOKENIZE_BODIES_SQL})),
points AS (SELECT email_id, model_id, sum(CAST(weight AS DECIMAL(28,18))) AS points
           FROM words JOIN model_terms USING (term) GROUP BY 1, 2),
scored AS (
  SELECT r.model_id, CAST(CAST(r.intercept AS DECIMAL(28,18)) + COALESCE(p.points, 0) AS DOUBLE) AS score,
         COALESCE(s.is_spam, FALSE) AS y
  FROM model_registry r CROSS JOIN mail_store m
  LEFT JOIN points p ON p.email_id = m.email_id AND p.model_id = r.model_id
  LEFT JOIN spam_state s ON s.email_id = m.email_id),
per_score AS (SELECT model_id, score, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg
              FROM scored GROUP BY 1, 2),
below AS (SELECT *, sum(neg) OVER (PARTITION BY model_id ORDER BY score) - neg AS lower FROM per_score),
c AS (
  SELECT model_id, CAST(sum(pos) FILTER (WHERE score > 0) AS BIGINT) AS tp, CAST(sum(neg) FILTER (WHERE score > 0) AS BIGINT) AS fp,
         CAST(sum(pos) FILTER (WHERE score <= 0) AS BIGINT) AS fn, CAST(sum(neg) FILTER (WHERE score <= 0) AS BIGINT) AS tn,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (lower + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
  FROM below GROUP BY 1),
full_c AS (SELECT model_id, COALESCE(tp, 0) AS tp, COALESCE(fp, 0) AS fp, COALESCE(fn, 0) AS fn, COALESCE(tn, 0) AS tn, auc FROM c)
SELECT r.model_id, r.model_version, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall, auc
FROM model_registry r JOIN full_c USING (model_id)"""


def stop_word_candidates(spark: SparkSession, root: str) -> DataFrame:
    """For each term of the latest published version, how many stored emails it would classify
    rightly, and how many wrongly, if the term were a stop word."""
    prepare_session(spark)
    latest = read_table(spark, root, "model_registry").orderBy(F.desc("published_at"), F.desc("model_id")).select("model_id", "intercept").first()
    if latest is None:
        return spark.createDataFrame([], "term STRING, weight DOUBLE, n_emails BIGINT, n_corrected BIGINT, n_spoiled BIGINT")
    terms = read_table(spark, root, "model_terms").filter(F.col("model_id") == latest.model_id)
    state = spam_state(mailbox_events(read_table(spark, root, "mailbox_log")))
    effects = P.removal_effects(with_tokens(read_table(spark, root, "mail_store")), state.filter("is_spam"), terms, F.lit(latest.intercept))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_emails", "n_corrected", "n_spoiled")]
    return terms.join(effects, "term", "left").select("term", "weight", *counts)


STOP_WORD_CANDIDATES_SQL = f"""WITH {MAILBOX_EVENTS_CTE}, {SPAM_STATE_CTE},
model AS (SELECT model_id, CAST(intercept AS DECIMAL(28,18)) AS intercept FROM model_registry
          ORDER BY published_at DESC, model_id DESC LIMIT 1),
terms AS (SELECT term, weight FROM model_terms JOIN model USING (model_id)),
words AS (SELECT email_id, unnest(tokens) AS term FROM ({TOKENIZE_BODIES_SQL})),
parts AS (SELECT email_id, term, sum(CAST(weight AS DECIMAL(28,18))) AS part FROM words JOIN terms USING (term) GROUP BY 1, 2),
totals AS (SELECT email_id, sum(part) AS points FROM parts GROUP BY 1),
judged AS (
  SELECT term, (CAST(intercept + points AS DOUBLE) > 0) = COALESCE(is_spam, FALSE) AS before,
         (CAST(intercept + points - part AS DOUBLE) > 0) = COALESCE(is_spam, FALSE) AS after
  FROM parts JOIN totals USING (email_id) LEFT JOIN spam_state USING (email_id) CROSS JOIN model)
SELECT t.term, t.weight, count(before) AS n_emails, count(*) FILTER (WHERE NOT before AND after) AS n_corrected,
       count(*) FILTER (WHERE before AND NOT after) AS n_spoiled
FROM terms t LEFT JOIN judged USING (term) GROUP BY t.term, t.weight"""


def filter_inbound_mail(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Takes in posted mail, classifies each stored email with the latest published version
    and logs the prediction.

    ``target`` is the email table, as in :func:`ingest_inbound_mail`. Predictions are appended
    to ``<target>_predictions`` as JSON lines. A rerun logs only the emails that have no line
    there yet. Without a published version nothing is classified or logged.
    """
    table = target or f"{run_folder(spark, 'filter')}/emails"
    emails = with_tokens(ingest_inbound_mail(spark, root, table))
    latest = (read_table(spark, root, "model_registry").orderBy(F.desc("published_at"), F.desc("model_id"))
              .select("model_id", "intercept").first())
    model_id, intercept = latest or (None, None)
    terms = read_table(spark, root, "model_terms").where(F.col("model_id") == F.lit(model_id).cast("bigint"))
    points = P.term_points(emails, terms, "request_id").drop("model_id")
    score = P.log_odds(F.lit(intercept).cast("double"), F.col("points")).alias("log_odds")
    scored = emails.join(points, "request_id", "left").select(
        "request_id", "email_id", F.lit(model_id).cast("bigint").alias("model_id"), score, "received_timestamp")
    label = F.when(F.col("log_odds") > 0, SPAM).when(F.col("log_odds") <= 0, HAM)
    path = run_folder(spark, "filtered")
    write_table(scored.withColumn("predicted_class", label), path)
    filtered = read_written(spark, path, FILTERED_SCHEMA)

    log = f"{table}_predictions"
    logged = read_or_empty(spark, log, "email_id BIGINT", "json")
    at = F.col("received_timestamp")
    append_event_log(filtered.where("model_id is not null").join(logged, "email_id", "left_anti").select(
        micro_name(at).alias("name"), F.lit("model_prediction").alias("event"), F.col("predicted_class").alias("label"),
        at.alias("timestamp"), "email_id"), log)
    return filtered.drop("received_timestamp")


FILTER_INBOUND_MAIL_SQL = f"""WITH {ACCEPTED_CTE},
latest AS (SELECT model_id, intercept FROM model_registry ORDER BY published_at DESC, model_id DESC LIMIT 1),
bodies AS (SELECT request_id, CASE WHEN json_type(doc, '$.body') = 'VARCHAR'
                                   THEN replace(json_extract_string(doc, '$.body'), chr(0), '') END AS body FROM numbered),
words AS (SELECT request_id, unnest({TOKEN_SQL}) AS term FROM bodies),
points AS (SELECT request_id, sum(CAST(weight AS DECIMAL(28,18))) AS points
           FROM words JOIN model_terms USING (term) JOIN latest USING (model_id) GROUP BY 1),
scored AS (SELECT n.request_id, n.email_id, l.model_id,
                  CAST(CAST(l.intercept AS DECIMAL(28,18)) + COALESCE(p.points, 0) AS DOUBLE) AS log_odds
           FROM numbered n LEFT JOIN latest l ON TRUE LEFT JOIN points p ON p.request_id = n.request_id)
SELECT *, CASE WHEN log_odds > 0 THEN 'spam' WHEN log_odds <= 0 THEN 'ham' END AS predicted_class FROM scored"""
