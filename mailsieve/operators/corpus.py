"""Training-frame preparation over a labelled corpus.

A corpus row is ``email_id, received_timestamp, email_object, label``. Repeated
rows are whole copies sharing an ``email_id``; "distinct rows" keeps one per id.
The numeric target is 0 only for the exact label ``ham``; any other value,
null included, counts as spam.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.functions.email import decode_fields

HAM = "ham"


def target(label: Column) -> Column:
    """0 for the exact label 'ham' (case-sensitive, untrimmed), else 1."""
    return F.when(label.eqNullSafe(F.lit(HAM)), F.lit(0)).otherwise(F.lit(1)).cast("int")


#: Whole emails that a task sorts at once, about.
ROWS_AT_ONCE = 25_000


def distinct_rows(corpus: DataFrame) -> DataFrame:
    """One row per email id (repeats are whole-row copies).

    The more rows there are, the more tasks share them, so that none has to hold more of them.
    """
    tasks = -(-corpus.count() // ROWS_AT_ONCE)
    if tasks > int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        corpus = corpus.repartition(tasks, "email_id")
    return corpus.dropDuplicates(["email_id"])


def with_target(corpus: DataFrame) -> DataFrame:
    return corpus.withColumn("y", target(F.col("label")))


def class_counts(df: DataFrame, col: str = "label") -> DataFrame:
    """Rows per non-null value of ``col`` (as stored), repeats counted each time."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count("*").alias("n_rows")))


def training_frame(corpus: DataFrame) -> DataFrame:
    """Decoded fields next to label and time."""
    return corpus.select(*decode_fields(F.col("email_object")), "label", "received_timestamp")


def profile_columns(frame: DataFrame) -> DataFrame:
    """Position, name, type, non-null count and row count per column, in one pass."""
    counts = frame.agg(F.count("*").alias("n_rows"),
                       *[F.count(c).alias(f"nn_{i}") for i, c in enumerate(frame.columns)])
    stack = ", ".join(
        f"{i + 1}, '{c}', '{frame.schema[c].dataType.simpleString()}', nn_{i}"
        for i, c in enumerate(frame.columns))
    return counts.selectExpr(
        f"stack({len(frame.columns)}, {stack}) AS (position, column_name, data_type, non_null)",
        "n_rows").select(F.col("position").cast("int"), "column_name", "data_type",
                         "non_null", "n_rows")


def training_metadata(corpus: DataFrame) -> DataFrame:
    """Class-count map and earliest/latest email time (by value, not load order)."""
    per_label = corpus.groupBy("label").agg(F.count("*").alias("n"),
                                            F.min("received_timestamp").alias("lo"),
                                            F.max("received_timestamp").alias("hi"))
    return per_label.agg(
        F.map_from_entries(F.filter(F.collect_list(F.struct("label", "n")),
                                    lambda e: e["label"].isNotNull())).alias("value_counts"),
        F.min("lo").alias("earliest_email"), F.max("hi").alias("latest_email"))


def balanced_weights(df: DataFrame, col: str = "y") -> DataFrame:
    """Row weight ``n / (classes * n_class)``; each class's weights sum to n / classes.

    The class sizes are one row per class, broadcast back to the rows.
    """
    sizes = df.groupBy(col).agg(F.count("*").alias("_n_class"))
    every = Window.partitionBy(F.lit(1))  # one row per class
    weights = sizes.select(col, (F.sum("_n_class").over(every)
                                 / (F.count("*").over(every) * F.col("_n_class"))).alias("weight"))
    return df.join(F.broadcast(weights), col)


def spam_share_by_day(df: DataFrame) -> DataFrame:
    """Rows, spam rows and spam share per UTC day received (``df`` has ``y``)."""
    return (df.groupBy(F.to_date("received_timestamp").alias("day"))
            .agg(F.count("*").alias("n"), F.sum("y").cast("bigint").alias("n_spam"))
            .withColumn("spam_share", F.col("n_spam") / F.col("n")))

