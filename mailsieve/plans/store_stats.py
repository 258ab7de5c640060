"""Approximate statistics of the stored email table.

Both use mergeable sketches: ``approx_count_distinct`` (HyperLogLog++) per day
and ``percentile_approx`` (a quantile summary) over all bodies. Each task builds
a small sketch and only sketches are shuffled, so a day or a corpus of any size
costs a fixed amount of memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.email import decode_fields, strip_space
from mailsieve.plans.sql_parts import decoded_sql
from mailsieve.session import prepare_session
from mailsieve.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch: 1% keeps 95% of
# estimates within about 2% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_senders_daily(spark: SparkSession, root: str) -> DataFrame:
    """Emails and estimated distinct senders (trimmed, lowercased) per UTC day."""
    prepare_session(spark)
    stored = read_table(spark, root, "mail_store")
    sender = F.lower(strip_space(decode_fields(F.col("email_object"))[1]))
    return (stored.select(F.to_date("received_timestamp").alias("day"), sender.alias("sender"))
            .groupBy("day")
            .agg(F.count("*").alias("n_emails"),
                 F.approx_count_distinct("sender", DISTINCT_RSD).alias("approx_senders")))


def approx_body_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Count and approximate quartiles and 99th percentile of body length (code points)."""
    prepare_session(spark)
    stored = read_table(spark, root, "mail_store")
    length = F.char_length(decode_fields(F.col("email_object"))[3])
    return (stored.select(length.alias("len")).filter(F.col("len").isNotNull())
            .agg(F.count("*").alias("n"), F.percentile_approx("len", [0.25, 0.5, 0.75, 0.99],
                                                              QUANTILE_ACCURACY).alias("q"))
            .select("n", *[F.col("q")[i].cast("bigint").alias(f"p{p}")
                           for i, p in enumerate((25, 50, 75, 99))]))


# Exact counterparts, for checking the estimates.
EXACT_DISTINCT_SENDERS_DAILY_SQL = f"""WITH d AS ({decoded_sql('mail_store')})
SELECT CAST(timezone('UTC', received_timestamp) AS DATE) AS day, count(*) AS n_emails,
       count(DISTINCT lower(trim(from_addr))) AS senders
FROM d GROUP BY 1"""

EXACT_BODY_LENGTHS_SQL = f"""WITH d AS ({decoded_sql('mail_store')})
SELECT length(body) AS len FROM d WHERE body IS NOT NULL"""
