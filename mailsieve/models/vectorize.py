"""Vectorizers from settings: the term expression, vocabulary fitting, long-form
features and the Spark ML stages that reproduce them at scoring time."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.models.config import VectorizerSettings
from mailsieve.operators.corpus import distinct_rows
from mailsieve.operators.features import (body_of, counted, document_frequency, index_terms,
                                          join_vocabulary)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def terms_sql(settings: VectorizerSettings, body: str = "body") -> str:
    """SQL expression for the terms of ``body``: tokens, stop words removed, n-grams."""
    text = f"coalesce({body}, '')"
    if settings.lowercase:
        text = f"lower({text})"
    tokens = f"regexp_extract_all({text}, {_sql_string(settings.pattern)}, 0)"
    if settings.stop_words:
        stops = ", ".join(_sql_string(w) for w in settings.stop_words)
        tokens = f"filter({tokens}, t -> NOT array_contains(array({stops}), t))"
    low, high = settings.ngram_range
    if (low, high) == (1, 1):
        return tokens
    parts = []
    for n in range(low, high + 1):
        if n == 1:
            parts.append("tk")
        else:
            parts.append(f"CASE WHEN size(tk) >= {n} THEN transform(sequence(0, size(tk) - {n}), "
                         f"i -> array_join(slice(tk, i + 1, {n}), ' ')) ELSE array() END")
    joined = parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"
    # Bind the token array once, then build every n-gram list from it.
    return f"aggregate(array({tokens}), cast(array() AS array<string>), (acc, tk) -> {joined})"


def terms_stage(settings: VectorizerSettings, body: str = "body", out: str = "terms") -> SQLTransformer:
    """A saveable pipeline stage adding the term array of ``body``."""
    return SQLTransformer(statement=f"SELECT *, {terms_sql(settings, body)} AS {out} FROM __THIS__")


def with_terms(df: DataFrame, settings: VectorizerSettings, body: str = "body",
               out: str = "terms") -> DataFrame:
    return df.withColumn(out, F.expr(terms_sql(settings, body)))


def fit_terms(docs: DataFrame, settings: VectorizerSettings, terms: str = "terms") -> DataFrame:
    """``term, term_index`` of the vocabulary fitted on ``docs`` (each row a document).

    Document-frequency bounds: an integer is a count, a float a share of the
    documents, both inclusive. ``max_features`` keeps the terms with the largest
    total count, ties by term. A fixed vocabulary replaces fitting.
    """
    spark = docs.sparkSession
    if settings.vocabulary is not None:
        fixed = spark.createDataFrame([(t,) for t in dict.fromkeys(settings.vocabulary)], "term string")
        return index_terms(fixed)
    dfreq = document_frequency(docs, terms)
    n_docs = None
    bounds = []
    for value, is_min in ((settings.min_df, True), (settings.max_df, False)):
        if isinstance(value, float):
            n_docs = docs.count() if n_docs is None else n_docs
            limit = F.lit(value * n_docs)
        else:
            limit = F.lit(value)
        bounds.append(F.col("doc_freq") >= limit if is_min else F.col("doc_freq") <= limit)
    kept = dfreq.filter(bounds[0] & bounds[1]).select("term")
    if settings.max_features is not None:
        totals = (docs.select(F.explode(F.col(terms)).alias("term")).groupBy("term")
                  .agg(F.count("*").alias("total")))
        # Top-k by total count is the feature here, so the limit is part of the rule.
        kept = (totals.join(kept, "term", "left_semi")
                .orderBy(F.col("total").desc(), F.col("term").asc())
                .limit(settings.max_features).select("term"))
    return index_terms(kept)


def vocabulary_list(vocab: DataFrame) -> list[str]:
    """Terms in index order, for a Spark ML vectorizer (the model holds its vocabulary)."""
    return [r["term"] for r in vocab.orderBy("term_index").select("term").collect()]


def count_stage(vocabulary: list[str], binary: bool, terms: str = "terms",
                out: str = "features") -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(vocabulary, inputCol=terms, outputCol=out,
                                                binary=binary)


def vectorize_long(corpus: DataFrame, settings: VectorizerSettings) -> DataFrame:
    """``email_id, term, value`` for all corpus rows under the settings.

    Document frequencies count every row (repeats are documents too); the output
    has one row per distinct (email_id, term): the count, or 1 when binary.
    """
    def docs(rows: DataFrame) -> DataFrame:
        return with_terms(rows.select("email_id", body_of(F.col("email_object")).alias("body")), settings)

    vocab = fit_terms(docs(corpus), settings)
    exploded = docs(distinct_rows(corpus)).select("email_id", F.inline(counted(F.col("terms"))).alias("term", "value"))
    counts = join_vocabulary(exploded, vocab.select("term"), "left_semi")
    if settings.binary:
        counts = counts.withColumn("value", F.lit(1).cast("bigint"))
    return counts.select("email_id", "term", "value")
