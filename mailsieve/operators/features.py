"""Bag-of-words features.

Tokens are runs of two or more Unicode letters, digits or underscores in the
(lowercased) body. A vocabulary is the set of terms found in at least ``min_df``
training documents, indexed in ascending code-point order. Vectors are kept in
long form ``(email_id, term, term_index, count)`` for analysis, and as sparse
Spark ML vectors for training.

Every step is an explode, a join or an aggregate: a document's tokens never
leave its task until they are reduced to distinct (document, term) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.email import body_text
from mailsieve.functions.text import tokenize
from mailsieve.operators.ranking import exact_rank

# Vocabularies up to this many terms are broadcast to the token rows (a term
# row is a short string and an int, so about 40 MB); of larger ones only this
# many of the most frequent terms are, and the rest is joined with a shuffle.
BROADCAST_TERMS = 1_000_000


def body_of(email_object: Column) -> Column:
    """Text that is tokenized: the body when it is a JSON string, else null."""
    return body_text(email_object)


def with_tokens(df: DataFrame, lowercase: bool = True) -> DataFrame:
    """Adds ``tokens`` from the decoded body of ``email_object`` (null body: no tokens)."""
    return df.withColumn("tokens", tokenize(body_of(F.col("email_object")), lowercase))


def document_frequency(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``term, doc_freq``: documents (rows) holding each term at least once."""
    terms = docs.select(F.explode(F.array_distinct(F.col(tokens))).alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias("doc_freq"))


def index_terms(terms: DataFrame) -> DataFrame:
    """Adds a 0-based ``term_index`` in ascending code-point order of ``term``."""
    ranked = exact_rank(terms, ["term"], rank_col="_r")
    return ranked.withColumn("term_index", (F.col("_r") - 1).cast("int")).drop("_r")


def fit_vocabulary(train_docs: DataFrame, min_df: int = 10) -> DataFrame:
    """``term, term_index, doc_freq`` for terms in at least ``min_df`` training documents."""
    kept = document_frequency(train_docs).filter(F.col("doc_freq") >= F.lit(min_df))
    return index_terms(kept).select("term", "term_index", "doc_freq")


def join_vocabulary(rows: DataFrame, vocab: DataFrame, how: str = "inner",
                    limit: int = BROADCAST_TERMS) -> DataFrame:
    """Join token rows (one per occurrence, column ``term``) to a vocabulary.

    A vocabulary of at most ``limit`` terms (counted first) is broadcast. A larger
    one is split: its ``limit`` most frequent terms (by ``doc_freq`` when given)
    are broadcast, since common terms would otherwise send most token rows to a
    few tasks, and only the rarer rest is joined with a shuffle.
    """
    n_terms = vocab.count()
    if n_terms <= limit:
        return rows.join(F.broadcast(vocab), "term", how)
    if "doc_freq" not in vocab.columns:
        return rows.join(vocab, "term", how)
    ranked = exact_rank(vocab.withColumn("_neg", -F.col("doc_freq")), ["_neg", "term"], rank_col="_r")
    common = ranked.filter(F.col("_r") <= limit).drop("_neg", "_r")
    rare = ranked.filter(F.col("_r") > limit).drop("_neg", "_r")
    cols = rows.columns + [c for c in vocab.columns if c != "term"] if how != "left_semi" else rows.columns
    hot = rows.join(F.broadcast(common), "term", how)
    cold = rows.join(F.broadcast(common.select("term")), "term", "left_anti").join(rare, "term", how)
    return hot.select(*cols).unionByName(cold.select(*cols))


def _index_columns(vocab: DataFrame) -> DataFrame:
    keep = ["term", "term_index"] + (["doc_freq"] if "doc_freq" in vocab.columns else [])
    return vocab.select(*keep)


def counted(tokens: Column) -> Column:
    """Structs of each distinct ``term`` of a token array and its number ``n``.

    Equal tokens of a sorted array lie side by side, so a term's number is the distance to the next term.
    """
    def runs(found: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: (i == 0) | (F.get(found, i) != F.get(found, i - 1)))
        return F.transform(F.array(first), lambda starts: F.transform(starts, lambda at, k: F.struct(
            F.get(found, at).alias("term"), (F.coalesce(F.get(starts, k + 1), F.size(found)) - at).cast("long").alias("n"))))[0]

    # The array in an array binds the sorted tokens once for all steps.
    return F.when(F.size(tokens) > 0, F.transform(F.array(F.sort_array(tokens)), runs)[0])


def term_counts(docs: DataFrame, vocab: DataFrame, key: str = "email_id",
                tokens: str = "tokens") -> DataFrame:
    """``key, term, term_index, count`` for vocabulary terms present in each document.

    ``key`` must be unique: terms are counted inside each row, so that nothing is
    shuffled or held for it. A null or all-unknown body gives no rows (a zero vector).
    """
    exploded = docs.select(key, F.inline(counted(F.col(tokens))).alias("term", "count"))
    known = join_vocabulary(exploded, _index_columns(vocab))
    return known.select(key, "term", "term_index", "count")


def term_presence(docs: DataFrame, vocab: DataFrame, key: str = "email_id",
                  tokens: str = "tokens") -> DataFrame:
    """``key, term, term_index, value`` with value 1 for each vocabulary term present."""
    exploded = docs.select(key, F.explode(F.array_distinct(F.col(tokens))).alias("term"))
    known = join_vocabulary(exploded, _index_columns(vocab))
    return known.select(key, "term", "term_index", F.lit(1).alias("value"))


def matrix_stats(docs: DataFrame, min_df: int = 10) -> DataFrame:
    """Documents, vocabulary terms and non-zero cells of the document-term matrix.

    A document's non-zero cells are its distinct vocabulary terms, so the total
    is the sum of the kept terms' document frequencies: no per-document pass.
    """
    dfreq = document_frequency(docs).filter(F.col("doc_freq") >= F.lit(min_df))
    kept = dfreq.agg(F.count("*").alias("n_terms"),
                     F.coalesce(F.sum("doc_freq"), F.lit(0)).cast("bigint").alias("nonzeros"))
    n_docs = docs.agg(F.count("*").alias("n_documents"))
    return _one_row(n_docs, kept).select("n_documents", "n_terms", "nonzeros")


def _one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Side-by-side of two single-row aggregates (joined on a constant key)."""
    return (left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k")
            .drop("_k"))


def document_frequency_by_class(train_docs: DataFrame, min_df: int = 10) -> DataFrame:
    """``term, spam_docs, ham_docs`` for vocabulary terms (``train_docs`` has ``y``)."""
    terms = train_docs.select("y", F.explode(F.array_distinct("tokens")).alias("term"))
    per_term = terms.groupBy("term").agg(F.count_if(F.col("y") == 1).alias("spam_docs"),
                                         F.count_if(F.col("y") == 0).alias("ham_docs"))
    return per_term.filter(F.col("spam_docs") + F.col("ham_docs") >= F.lit(min_df))


def ngrams(tokens: Column, n: int) -> Column:
    """Word n-grams of a token array joined by one space, in order."""
    if n == 1:
        return tokens
    return F.transform(F.sequence(F.lit(0), F.size(tokens) - n),
                       lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))


def ngram_range(tokens: Column, low: int, high: int) -> Column:
    """All n-grams for n in [low, high], concatenated (empty when too short)."""
    parts = [F.when(F.size(tokens) >= n, ngrams(tokens, n)).otherwise(F.array().cast("array<string>"))
             for n in range(low, high + 1)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)
