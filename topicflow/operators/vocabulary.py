"""Vocabularies and bags of n-grams.

Terms are exploded to one row per occurrence only after the analyzer has run,
then joined to the vocabulary.  The join is left to the optimizer: a cut
vocabulary is broadcast by adaptive execution, an uncut one (which grows with
the corpus) is shuffle-joined.  Per-article aggregates group on the article
key, which the article table is already partitioned by, so they add no
exchange of their own; document frequencies are pre-aggregated map-side, so
a term that occurs in every article is never a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.operators.analyze import counted_terms, exploded_terms
from topicflow.operators.ordinals import assign_dense_ids

ARTICLE_KEYS = ["file_path", "ordinal"]
BAG_TYPE = "array<struct<term_id:bigint,n:bigint>>"


def build_vocabulary(analyzed: DataFrame, keys: list[str] = ARTICLE_KEYS, terms_col: str = "terms") -> DataFrame:
    """Every distinct term, sorted by code point, with dense ids: ``term_id, term``."""
    distinct = exploded_terms(analyzed, keys, terms_col).select("term").distinct()
    return assign_dense_ids(distinct, ["term"], "term_id").select("term_id", "term")


def document_frequencies(analyzed: DataFrame, keys: list[str] = ARTICLE_KEYS, terms_col: str = "terms") -> DataFrame:
    """``term, df``: the number of articles whose terms contain each term."""
    per_article = analyzed.select(*keys, F.array_distinct(terms_col).alias("_u"))
    return (
        exploded_terms(per_article, keys, "_u")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def frequent_term_vocabulary(
    analyzed: DataFrame, min_df: int = 5, keys: list[str] = ARTICLE_KEYS, terms_col: str = "terms"
) -> DataFrame:
    """Terms found in at least ``min_df`` articles, dense ids in code-point order."""
    kept = document_frequencies(analyzed, keys, terms_col).where(F.col("df") >= min_df)
    return assign_dense_ids(kept, ["term"], "term_id").select("term_id", "term", "df")


def distinct_term_estimate(analyzed: DataFrame, keys: list[str] = ARTICLE_KEYS, terms_col: str = "terms") -> DataFrame:
    """One row: estimated distinct terms (HyperLogLog++, ~1% error), exact articles and occurrences.

    A single pass over the exploded terms; no distinct set is ever built.
    """
    occ = analyzed.select(*keys, F.posexplode_outer(terms_col).alias("pos", "term"))
    return occ.agg(
        F.approx_count_distinct("term", rsd=0.01).cast("double").alias("n_terms"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_articles"),
        F.count("term").alias("n_occurrences"),
    )


def encoded_occurrences(
    analyzed: DataFrame, vocab_ids: DataFrame, keys: list[str] = ARTICLE_KEYS, terms_col: str = "terms"
) -> DataFrame:
    """``(keys..., pos, term, term_id)`` for occurrences of vocabulary terms."""
    return exploded_terms(analyzed, keys, terms_col).join(vocab_ids, "term", "inner")


def term_counts(
    analyzed: DataFrame, vocab_ids: DataFrame, keys: list[str] = ARTICLE_KEYS, terms_col: str = "terms"
) -> DataFrame:
    """``(keys..., term_id, n)``: occurrences of each known term in each article."""
    return (
        encoded_occurrences(analyzed, vocab_ids, keys, terms_col)
        .groupBy(*keys, "term_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _per_article_lists(
    analyzed: DataFrame, vocab_ids: DataFrame, keys: list[str], terms_col: str, found: str = "term_id"
) -> DataFrame:
    # Left join so that every article, known terms or not, reaches the
    # per-article aggregate.  Of the unknown occurrences, which are most, only
    # an article's first goes on: the lists are sorted, and would spill.
    occ = analyzed.select(*keys, F.posexplode_outer(terms_col).alias("pos", "term"))
    return occ.join(vocab_ids, "term", "left").where(F.col(found).isNotNull() | F.col("pos").isNull() | (F.col("pos") == 0))


def vocabulary_encode(
    analyzed: DataFrame, vocab_ids: DataFrame, keys: list[str] = ARTICLE_KEYS, terms_col: str = "terms"
) -> DataFrame:
    """``(keys..., term_ids)``: ids of the known terms in text order; empty if none."""
    occ = _per_article_lists(analyzed, vocab_ids, keys, terms_col)
    known = F.when(F.col("term_id").isNotNull(), F.struct("pos", "term_id"))
    return occ.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(known)), lambda s: s["term_id"]).alias("term_ids")
    )


def vocabulary_filter(
    analyzed: DataFrame, vocab_terms: DataFrame, keys: list[str] = ARTICLE_KEYS, terms_col: str = "terms"
) -> DataFrame:
    """``(keys..., terms)``: the terms found in the vocabulary, in order, repeats kept."""
    vocab = vocab_terms.select("term").distinct().withColumn("_known", F.lit(True))
    occ = _per_article_lists(analyzed, vocab, keys, terms_col, "_known")
    known = F.when(F.col("_known"), F.struct("pos", "term"))
    return occ.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(known)), lambda s: s["term"]).alias("terms")
    )


def ngram_bags(
    analyzed: DataFrame, vocab_ids: DataFrame, keys: list[str] = ARTICLE_KEYS, terms_col: str = "terms"
) -> DataFrame:
    """``(keys..., bag)``: sorted ``(term_id, n)`` pairs per article; empty if none known."""
    # Counted within each article before the join; then one shuffle by article serves both aggregates.
    known = counted_terms(analyzed, keys, terms_col).join(vocab_ids, "term", "left").select(*keys, "term_id", "n")
    counted = known.repartition(*keys).groupBy(*keys, "term_id").agg(F.sum("n").alias("n"))
    pair = F.when(F.col("term_id").isNotNull(), F.struct(F.col("term_id"), F.col("n")))
    return counted.groupBy(*keys).agg(F.array_sort(F.collect_list(pair)).cast(BAG_TYPE).alias("bag"))
