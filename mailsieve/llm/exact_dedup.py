"""Exact deduplication of documents that stays even when one text has countless copies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.texts import SPACE, narrow, written

#: Groups into which the tasks' winners of one digest are merged first.
SALTS = 32


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Texts are equal when identical after replacing each run of white space by one space; a
    null text is empty. The smallest ``doc_id`` of equal texts stays. Rows that share a
    ``doc_id`` count one by one and share their fate.

    Copies are combined three times, and each time by their full text as well as its
    digest: inside each task before anything is shuffled, then in salted groups, then
    over the salts. So a text sends one row per task and then one per salt, however many
    copies it has. Finally each document finds its group by digest alone. Should two texts
    ever share a digest, the documents are also compared with the text that stays.
    """
    texts = narrow(docs).withColumn("text", F.regexp_replace("text", SPACE, " "))
    texts = texts.withColumn("digest", digest(F.col("text")))
    salted = (texts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
              .groupBy("digest", "text", "salt")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups = written(salted.groupBy("digest", "text")
                     .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
                     .drop("text"), "exact_dedup")
    shared = groups.groupBy("digest").count().where("count > 1")
    if shared.isEmpty():
        found = texts.drop("text").join(groups, "digest")
    else:
        stays = texts.select(F.col("doc_id").alias("keep_id"), "digest", F.col("text").alias("kept_text"))
        found = (texts.join(groups.join(stays.distinct(), ["keep_id", "digest"]), "digest")
                 .where(F.col("text") == F.col("kept_text")))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")
