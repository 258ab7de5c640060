"""What monthly retraining would have gained over the corpus' history.

Each month's mail is scored by the model trained on everything before that month, and by the model of the
month before. Models are tables of term weights, so all months are scored in one pass.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.models.config import ModelConfig, VectorizerSettings
from mailsieve.models.term_weights import fit_term_weights
from mailsieve.models.vectorize import with_terms
from mailsieve.operators.published import log_odds, term_points, version_metrics
from mailsieve.sources.files import read_written, write_table

WEIGHTS = "trained INT, term STRING, weight DOUBLE"
MONTHS = "position INT, month DATE, n_train BIGINT, n_test BIGINT, n_test_spam BIGINT"
#: How many months a model serves before the one that scores a month was trained.
AGES = (0, 1)


def month_sizes(docs: DataFrame) -> list[tuple]:
    """``MONTHS`` of each month with rows, in order."""
    sizes = sorted(tuple(r) for r in docs.groupBy("month").agg(F.count(F.lit(1)), F.sum("y")).collect())
    before = accumulate((n for _, n, _ in sizes), initial=0)
    return [(i, month, n_train, n, n_spam) for i, ((month, n, n_spam), n_train) in enumerate(zip(sizes, before))]


def train_monthly(docs: DataFrame, months: list[tuple], config: ModelConfig, path: str) -> DataFrame:
    """Term weights of each month's model, written to ``path``; the null term is the intercept.

    A month has no model if the rows before it lack a class or none of their terms is kept.
    """
    spark = docs.sparkSession
    write_table(spark.createDataFrame([], WEIGHTS), path)
    n_spam = 0
    for position, month, n_train, _, n_test_spam in months:
        if 0 < n_spam < n_train:
            weights = fit_term_weights(docs.where(F.col("month") < F.lit(month)), config.vectorizer, config.classifier)
            write_table(weights.select(F.lit(position).alias("trained"), "term", F.col("coefficient").alias("weight")), path, mode="append")
        n_spam += n_test_spam
    weights = read_written(spark, path, WEIGHTS)
    return weights.join(F.broadcast(weights.where("term is not null").select("trained").distinct()), "trained", "left_semi")


def of_month(position: Column, term: Column) -> Column:
    """A term as a word of one month, so that mail meets only the models that score its month."""
    return F.concat_ws(" ", position, term)


def scored_months(docs: DataFrame, weights: DataFrame, vectorizer: VectorizerSettings) -> DataFrame:
    """``position, age, auc``: how well a model of each of the ``AGES`` ranks the mail of each month.

    ``docs`` have the ``position`` of their month.
    """
    n_ages = len(AGES)
    serving = (weights.withColumn("age", F.explode(F.array(*map(F.lit, AGES))))
               .withColumn("position", F.col("trained") + F.col("age"))
               .withColumn("model_id", F.col("position") * n_ages + F.col("age")))
    terms = serving.where("term is not null").select("model_id", of_month(F.col("position"), F.col("term")).alias("term"), "weight")
    intercepts = serving.where("term is null").select("position", "model_id", F.col("weight").alias("intercept"))
    words = F.array_distinct("terms") if vectorizer.binary else F.col("terms")
    tokens = with_terms(docs, vectorizer).select(
        "email_id", F.transform(words, lambda term: of_month(F.col("position"), term)).alias("tokens"))
    # At most two rows a month, so the intercepts are always small.
    scores = (docs.select("email_id", "position", "y").join(F.broadcast(intercepts), "position")
              .join(term_points(tokens, terms, "email_id"), ["email_id", "model_id"], "left")
              .select("model_id", "y", log_odds(F.col("intercept"), F.col("points")).alias("log_odds")))
    counts = scores.groupBy("model_id", "log_odds").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    return version_metrics(counts).select(
        F.floor(F.col("model_id") / n_ages).cast("int").alias("position"), (F.col("model_id") % n_ages).alias("age"), "auc")


def backtest(docs: DataFrame, config: ModelConfig, path: str) -> DataFrame:
    """One row per month of ``docs`` (``email_id, month, body, y``): the size of its training and test data, and
    the ROC area of its own model (``auc``) and of the month before's (``previous_auc``).

    An area is null where the model doesn't exist or the month lacks a class. The models are written to ``path``.
    """
    months = month_sizes(docs)
    sizes = docs.sparkSession.createDataFrame(months, MONTHS)
    weights = train_monthly(docs, months, config, path)
    numbered = docs.join(F.broadcast(sizes.select("month", "position")), "month")
    areas = scored_months(numbered, weights, config.vectorizer).groupBy("position").agg(
        F.max(F.when(F.col("age") == 0, F.col("auc"))).alias("auc"), F.max(F.when(F.col("age") == 1, F.col("auc"))).alias("previous_auc"))
    return sizes.join(areas, "position", "left").drop("position")
