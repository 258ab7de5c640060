"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it keeps, with
the same columns; the last returns the pieces of the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.llm import exact_dedup, language, mixing, near_dedup, packing
from mailsieve.llm.jobs import tokenizer_file
from mailsieve.llm.texts import written
from mailsieve.sources.tables import read_table

#: A text whose frequent letter groups fit no profile better than this is in no known language.
LEAST_SCORE = 0.2

#: Numbers the documents of a stage, since their ids may be null or repeated.
ROW = "_row"


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and texts that are like no language of the labelled ones.

    If no text is labelled, any language may be meant, and all texts with letters stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_score(F.col("text"), profiles) >= LEAST_SCORE)


def with_row(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own each, whatever their ids, in a written table."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "pipeline")


def without_dropped(rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``rows`` that ``deduplicate`` keeps, which knows them by number."""
    dropped = deduplicate(rows.select(F.col(ROW).alias("doc_id"), "text")).where("not kept")
    return rows.join(dropped.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").drop(ROW)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return without_dropped(with_row(docs), exact_dedup.deduplicate).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_dropped(with_row(docs), near_dedup.near_duplicates).select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that the sources have their target weights."""
    rows = with_row(docs)
    plan = mixing.mix(rows.select(F.col(ROW).alias("doc_id"), "source", "text"))
    mixed = mixing.apply_mix(rows, plan, ROW)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.byte_ranks(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("language", in_known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mix", mixed_by_source),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each writes its result, and the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return docs
