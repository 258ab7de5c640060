"""Scores of published classifier versions, which are tables of term weights.

A version's log-odds of spam are its intercept plus the weight of every occurrence of its
terms in the body. Weights are added as decimals of 18 places, so the sum does not depend on
the order of the words or of the tasks, and equal bodies have equal scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.operators.evaluation import ratio
from mailsieve.operators.ranking import running_totals

EXACT = "decimal(28,18)"
#: The share of all tokens from which a word counts as common.
COMMON = 0.001


def known_words(docs: DataFrame, terms: DataFrame, key: str) -> DataFrame:
    """``key``, ``term``, ``model_id`` and ``weight`` of each token of ``docs`` that a version knows.

    Words that make up at least the share ``COMMON`` of all tokens, of which there are at most
    ``1 / COMMON``, are looked up in a broadcast table. Only the rarer words are shuffled, so that no task
    receives all occurrences of a common word.
    """
    weights = terms.select("model_id", "term", F.col("weight").cast(EXACT).alias("weight"))
    words = docs.select(key, F.explode("tokens").alias("term"))
    n_words = docs.agg(F.sum(F.greatest(F.size("tokens"), F.lit(0)))).first()[0] or 0
    common = [r.term for r in words.groupBy("term").count().filter(F.col("count") >= max(COMMON * n_words, 1)).collect()]
    is_common = F.col("term").isin(common)
    return (words.filter(is_common).join(F.broadcast(weights.filter(is_common)), "term")
            .unionByName(words.filter(~is_common).join(weights.filter(~is_common), "term")))


def term_points(docs: DataFrame, terms: DataFrame, key: str) -> DataFrame:
    """``key``, ``model_id`` and the summed weights (``points``) of the tokens of ``docs``,
    where the version knows any of them."""
    return known_words(docs, terms, key).groupBy(key, "model_id").agg(F.sum("weight").alias("points"))


def removal_effects(docs: DataFrame, spam: DataFrame, terms: DataFrame, intercept: Column) -> DataFrame:
    """What each term of one version does to the classes of ``docs``: ``n_emails`` that hold it,
    ``n_corrected`` that are classified rightly only without it, ``n_spoiled`` only with it.

    ``spam`` has the ``email_id`` of each spam email. Terms that no email holds are not in the result.
    """
    parts = known_words(docs, terms, "email_id").groupBy("email_id", "term").agg(F.sum("weight").alias("part"))
    total = F.sum("part").over(Window.partitionBy("email_id"))
    is_spam = F.col("is_spam").isNotNull()
    scored = (parts.withColumn("points", total.cast("decimal(38,18)"))
              .join(spam.select("email_id", F.lit(True).alias("is_spam")), "email_id", "left")
              .select("term", ((log_odds(intercept, F.col("points")) > 0) == is_spam).alias("before"),
                      ((log_odds(intercept, F.col("points") - F.col("part")) > 0) == is_spam).alias("after")))
    return scored.groupBy("term").agg(F.count(F.lit(1)).alias("n_emails"), F.count_if(~F.col("before") & F.col("after")).alias("n_corrected"),
                                      F.count_if(F.col("before") & ~F.col("after")).alias("n_spoiled"))


def log_odds(intercept: Column, points: Column) -> Column:
    """The score in double precision; null points count as none."""
    return (intercept.cast(EXACT) + F.coalesce(points, F.lit(0).cast(EXACT))).cast("double")


def score_counts(points: DataFrame, versions: DataFrame, n_spam: int, n_ham: int) -> DataFrame:
    """``model_id, log_odds, pos, neg``: spam and ham emails at each score of each version.

    ``points`` has a boolean ``is_spam``. Emails without known terms are not in it; they are
    what is missing to ``n_spam`` and ``n_ham``, and have the intercept as their score.
    """
    known = (points.groupBy("model_id", "points")
             .agg(F.count_if("is_spam").alias("pos"), F.count_if(~F.col("is_spam")).alias("neg")))
    sums = known.groupBy("model_id").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    rest = versions.join(sums, "model_id", "left").select(
        "model_id", log_odds(F.col("intercept"), F.lit(None)).alias("log_odds"),
        (F.lit(n_spam) - F.coalesce("pos", F.lit(0))).alias("pos"), (F.lit(n_ham) - F.coalesce("neg", F.lit(0))).alias("neg"))
    scored = known.join(versions, "model_id").select(
        "model_id", log_odds(F.col("intercept"), F.col("points")).alias("log_odds"), "pos", "neg")
    return scored.union(rest).groupBy("model_id", "log_odds").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def version_metrics(counts: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and exact ROC area of each version.

    One running total over all versions' scores serves every version: what earlier versions
    added to it is the total before the version's first score.
    """
    totals = running_totals(counts.withColumn("down", -F.col("log_odds")), ["model_id", "down"], ["pos", "neg"])
    spam, wide = F.col("log_odds") > 0, {c: F.col(c).cast("double") for c in ("pos", "neg", "cum_pos")}
    none = F.lit(0)
    found = totals.groupBy("model_id").agg(
        F.sum(F.when(spam, F.col("pos")).otherwise(none)).alias("tp"), F.sum(F.when(spam, F.col("neg")).otherwise(none)).alias("fp"),
        F.sum(F.when(spam, none).otherwise(F.col("pos"))).alias("fn"), F.sum(F.when(spam, none).otherwise(F.col("neg"))).alias("tn"),
        F.sum(wide["neg"] * (2 * wide["cum_pos"] - wide["pos"])).alias("area"),
        F.min(wide["cum_pos"] - wide["pos"]).alias("before"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    spams, hams = (tp + fn).cast("double"), (fp + tn).cast("double")
    return found.select("model_id", "tp", "fp", "fn", "tn", ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                        ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
                        F.try_divide(F.col("area") - 2 * F.col("before") * hams, 2 * spams * hams).alias("auc"))
