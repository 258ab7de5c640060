"""The operators applied to whole tables: each job takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.llm import (clusters, embedding_dedup, exact_dedup, hard_negatives, language, mixing, near_dedup, packing,
                           page_text, passages, repeated_strings, secret_scan, token_counts)
from mailsieve.llm.vectors import usable, whole
from mailsieve.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str, pieces: str | None = None) -> DataFrame:
    """Words and word-piece tokens of every document, for budgeting a training run."""
    vocabulary = token_counts.read_pieces(pieces or tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, root, "documents"), vocabulary)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    ranks = packing.byte_ranks(tokenizer or tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.pack_documents(read_table(spark, root, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a third of them, by id, is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify_languages(docs, language.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.deduplicate(read_table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents less the passages of 50 or more words that an earlier document has."""
    docs = read_table(spark, root, "documents")
    left = passages.without_passages(docs, passages.repeated_passages(docs))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document, and which one stays."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 1, 2, 3 takes."""
    return mixing.mix(read_table(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every embedding, and which one stays."""
    return embedding_dedup.link_embeddings(read_table(spark, root, "embeddings"))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Documents less every 400-byte string that occurs more than once."""
    docs = read_table(spark, root, "documents")
    left = repeated_strings.without_strings(docs, repeated_strings.repeated_strings(docs))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("bytes", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document, by position."""
    return secret_scan.scan_secrets(read_table(spark, root, "documents"))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, in steps of 1/256.

    Every seventh row counts under the next label, as if it were mislabelled.
    """
    rows = read_table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(usable(F.col("embedding"), 256)).select(
        F.col("vec_id").alias("id"), label.alias("label"), (F.col("vec_id") % 100 == 0).alias("anchor"),
        whole(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.hard_negatives(vectors)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, as text."""
    return page_text.main_text(read_table(spark, root, "pages"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings, and a digest of each one's centroid."""
    found = clusters.cluster(read_table(spark, root, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
