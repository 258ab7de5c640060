"""Jobs that prepare training data from the labelled corpus: targets, profiles,
weights, samples and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators import corpus as C
from mailsieve.operators import ranking as R
from mailsieve.session import prepare_session
from mailsieve.sources.tables import read_table


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "spam_corpus")


def _distinct_keys(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Distinct corpus rows, narrowed to ``cols`` before deduplication."""
    corpus = _corpus(spark, root)
    return C.distinct_rows(corpus.select("email_id", *[c for c in cols if c != "email_id"]))


DISTINCT_CORPUS_CTE = "dc AS (SELECT DISTINCT * FROM spam_corpus)"


def encode_corpus_labels(spark: SparkSession, root: str) -> DataFrame:
    """Numeric target per distinct corpus row: 0 for exactly 'ham', else 1."""
    rows = _distinct_keys(spark, root, "label")
    return rows.select("email_id", "label", C.target(F.col("label")).alias("y"))


ENCODE_CORPUS_LABELS_SQL = f"""WITH {DISTINCT_CORPUS_CTE}
SELECT email_id, label, CAST(CASE WHEN label IS NOT DISTINCT FROM 'ham' THEN 0 ELSE 1 END AS INTEGER) AS y FROM dc"""


def corpus_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per non-null label as stored, repeats counted."""
    return C.class_counts(_corpus(spark, root))


CORPUS_CLASS_COUNTS_SQL = """SELECT label, count(*) AS n_rows FROM spam_corpus
WHERE label IS NOT NULL GROUP BY label"""


def profile_training_frame(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-null count of each decoded training-frame column, with the row count."""
    return C.profile_columns(C.training_frame(_corpus(spark, root)))


def training_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Class-count map and earliest/latest email time of the corpus."""
    return C.training_metadata(_corpus(spark, root))


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Row weights n / (2 * n_class) over distinct corpus rows."""
    rows = C.with_target(_distinct_keys(spark, root, "label"))
    return C.balanced_weights(rows.select("email_id", "y")).select("email_id", "y", "weight")


BALANCED_CLASS_WEIGHTS_SQL = f"""WITH {DISTINCT_CORPUS_CTE},
t AS (SELECT email_id, CAST(CASE WHEN label IS NOT DISTINCT FROM 'ham' THEN 0 ELSE 1 END AS INTEGER) AS y FROM dc)
SELECT email_id, y, (count(*) OVER ()) / (2.0 * count(*) OVER (PARTITION BY y)) AS weight FROM t"""


def undersample_corpus(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Seeded sample of each class down to the smallest class size, exactly."""
    rows = C.with_target(_distinct_keys(spark, root, "label")).select("email_id", "y")
    return R.undersample(rows, "y", seed)


def _hash_sql(seed: int = 0) -> str:
    return f"md5('{seed}' || ':' || CAST(email_id AS VARCHAR))"


UNDERSAMPLE_CORPUS_SQL = f"""WITH {DISTINCT_CORPUS_CTE},
t AS (SELECT email_id, CAST(CASE WHEN label IS NOT DISTINCT FROM 'ham' THEN 0 ELSE 1 END AS INTEGER) AS y FROM dc),
r AS (SELECT email_id, y, row_number() OVER (PARTITION BY y ORDER BY {_hash_sql()}, email_id) AS rk FROM t)
SELECT email_id, y FROM r WHERE rk <= (SELECT min(c) FROM (SELECT count(*) AS c FROM t GROUP BY y))"""


def stratified_split_corpus(spark: SparkSession, root: str, split: float = 0.8,
                            seed: int = 0) -> DataFrame:
    """Seeded train/test split keeping the spam share: int(n_s*split) per stratum to train."""
    rows = _distinct_keys(spark, root, "label").select(
        "email_id", F.coalesce(F.col("label") == F.lit("spam"), F.lit(False)).alias("is_spam"))
    return R.stratified_split(rows, "is_spam", split, seed)


STRATIFIED_SPLIT_CTE = f"""s AS (SELECT email_id, COALESCE(label = 'spam', FALSE) AS is_spam FROM dc),
sr AS (SELECT email_id, is_spam,
              row_number() OVER (PARTITION BY is_spam ORDER BY {_hash_sql()}, email_id) AS rk,
              count(*) OVER (PARTITION BY is_spam) AS ns FROM s),
split AS (SELECT email_id, is_spam,
                 CASE WHEN rk <= CAST(floor(ns * 0.8::DOUBLE) AS BIGINT) THEN 'train' ELSE 'test' END AS split
          FROM sr)"""

STRATIFIED_SPLIT_CORPUS_SQL = f"""WITH {DISTINCT_CORPUS_CTE}, {STRATIFIED_SPLIT_CTE}
SELECT email_id, is_spam, split FROM split"""


def holdout_rows(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Rows not drawn into the seeded stratified training sample, by id."""
    split = stratified_split_corpus(spark, root, seed=seed)
    drawn = split.filter(F.col("split") == "train")
    return R.holdout(split.select("email_id", "is_spam"), drawn)


HOLDOUT_ROWS_SQL = f"""WITH {DISTINCT_CORPUS_CTE}, {STRATIFIED_SPLIT_CTE}
SELECT email_id, is_spam FROM split WHERE split = 'test'"""


def chronological_split_corpus(spark: SparkSession, root: str, train: float = 0.7,
                               val: float = 0.1) -> DataFrame:
    """Oldest 70% train, next 10% validation, the rest test, by (time, id)."""
    rows = _distinct_keys(spark, root, "received_timestamp")
    return R.chronological_split(rows, train, val).select("email_id", "position", "split")


CHRONO_SPLIT_CTE = """ch AS (SELECT email_id, row_number() OVER (ORDER BY received_timestamp, email_id) AS position,
               count(*) OVER () AS n FROM dc),
chrono AS (SELECT email_id, position,
                  CASE WHEN position <= CAST(floor(n * 0.7::DOUBLE) AS BIGINT) THEN 'train'
                       WHEN position <= CAST(floor(n * 0.7::DOUBLE) AS BIGINT) + CAST(floor(n * 0.1::DOUBLE) AS BIGINT)
                       THEN 'validation' ELSE 'test' END AS split FROM ch)"""

CHRONOLOGICAL_SPLIT_CORPUS_SQL = f"""WITH {DISTINCT_CORPUS_CTE}, {CHRONO_SPLIT_CTE}
SELECT email_id, position, split FROM chrono"""


def shuffle_corpus(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Seeded random permutation of the distinct corpus rows."""
    return R.shuffle_rows(_distinct_keys(spark, root), seed)


SHUFFLE_CORPUS_SQL = f"""WITH {DISTINCT_CORPUS_CTE}
SELECT email_id, row_number() OVER (ORDER BY {_hash_sql()}, email_id) AS position FROM dc"""


def spam_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct corpus emails that are spam, per UTC day received."""
    rows = C.with_target(_distinct_keys(spark, root, "received_timestamp", "label"))
    return C.spam_share_by_day(rows)


SPAM_SHARE_BY_DAY_SQL = f"""WITH {DISTINCT_CORPUS_CTE},
t AS (SELECT received_timestamp, CASE WHEN label IS NOT DISTINCT FROM 'ham' THEN 0 ELSE 1 END AS y FROM dc)
SELECT CAST(timezone('UTC', received_timestamp) AS DATE) AS day, count(*) AS n, CAST(sum(y) AS BIGINT) AS n_spam,
       sum(y) / count(*) AS spam_share FROM t GROUP BY 1"""


PROFILE_TRAINING_FRAME_SQL = """WITH d AS (
  SELECT *, CASE WHEN json_valid(email_object) THEN CASE WHEN json_type(email_object) = 'OBJECT'
            THEN email_object END END AS doc FROM spam_corpus),
f AS (SELECT json_extract_string(doc, '$.to') AS to_addr, json_extract_string(doc, '$.from') AS from_addr,
             json_extract_string(doc, '$.subject') AS subject, json_extract_string(doc, '$.body') AS body,
             label, received_timestamp FROM d),
c AS (SELECT count(*) AS n, count(to_addr) AS a, count(from_addr) AS b, count(subject) AS s,
             count(body) AS bd, count(label) AS l, count(received_timestamp) AS r FROM f)
SELECT 1 AS position, 'to_addr' AS column_name, 'string' AS data_type, a AS non_null, n AS n_rows FROM c
UNION ALL SELECT 2, 'from_addr', 'string', b, n FROM c
UNION ALL SELECT 3, 'subject', 'string', s, n FROM c
UNION ALL SELECT 4, 'body', 'string', bd, n FROM c
UNION ALL SELECT 5, 'label', 'string', l, n FROM c
UNION ALL SELECT 6, 'received_timestamp', 'timestamp', r, n FROM c"""

TRAINING_METADATA_SQL = """SELECT
  (SELECT map_from_entries(list((label, n))) FROM
     (SELECT label, count(*) AS n FROM spam_corpus WHERE label IS NOT NULL GROUP BY label)) AS value_counts,
  (SELECT min(received_timestamp) FROM spam_corpus) AS earliest_email,
  (SELECT max(received_timestamp) FROM spam_corpus) AS latest_email"""
