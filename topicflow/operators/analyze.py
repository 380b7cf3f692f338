"""DataFrame-level analyzers: text column in, token or term arrays out.

Each stage is its own projection, so an array that later steps read more than
once (the stop-word-free tokens feed both unigrams and n-grams) is computed
once per row; the optimizer keeps such non-trivial columns instead of
inlining them into every consumer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions import text as tx

ANALYZERS = ("standard", "raw", "tagged")


def with_clean(df: DataFrame, text_col: str = "text", out: str = "clean") -> DataFrame:
    return df.withColumn(out, tx.letters_only(text_col))


def with_split_tokens(df: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tx.split_tokens(tx.letters_only(text_col)))


def with_word_tokens(df: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tx.word_tokens(tx.letters_only(text_col)))


def with_stopfree_tokens(
    df: DataFrame, stopwords: Iterable[str], text_col: str = "text", out: str = "tokens"
) -> DataFrame:
    words = with_word_tokens(df, text_col, "_words")
    return words.withColumn(out, tx.remove_stopwords("_words", stopwords)).drop("_words")


def with_terms(
    df: DataFrame,
    analyzer: str = "standard",
    stopwords: Iterable[str] = (),
    max_n: int = tx.DEFAULT_MAX_N,
    text_col: str = "text",
    out: str = "terms",
) -> DataFrame:
    """Add the term array of ``text_col`` under one of the three analyzers."""
    if analyzer == "standard":
        staged = with_stopfree_tokens(df, stopwords, text_col, "_tok").withColumn(
            "_low", F.transform("_tok", F.lower)
        )
        terms = F.concat(
            tx.standard_unigrams("_tok"), tx.ngram_range("_low", tx.STANDARD_NGRAM_PREFIX, max_n)
        )
    elif analyzer == "raw":
        staged = with_split_tokens(df, text_col, "_tok")
        terms = tx.raw_terms_from_tokens("_tok", max_n)
    elif analyzer == "tagged":
        staged = with_word_tokens(df, text_col, "_words").withColumn("_tok", tx.tag_capitalized("_words")).drop("_words")
        terms = F.concat(F.col("_tok"), tx.ngram_range("_tok", tx.BARE_NGRAM_PREFIX, max_n))
    else:
        raise ValueError(f"unknown analyzer {analyzer!r}; expected one of {ANALYZERS}")
    return staged.withColumn(out, terms).drop("_tok", "_low")


def exploded_terms(df: DataFrame, keys: list[str], terms_col: str = "terms") -> DataFrame:
    """``(keys..., pos, term)`` for every term occurrence; articles without terms drop out.

    ``posexplode_outer`` plus a NULL filter keeps the optimizer from inferring
    a non-empty filter on the computed array and pushing a second copy of the
    analyzer below the generator.
    """
    return (
        df.select(*keys, F.posexplode_outer(terms_col).alias("pos", "term"))
        .where(F.col("pos").isNotNull())
    )


def counted_terms(df: DataFrame, keys: list[str], terms_col: str = "terms") -> DataFrame:
    """``(keys..., term, n)``: each row's distinct terms with their occurrences, plus one NULL-term row where there are none.

    Counted within the row: equal terms stand together once the list is sorted.
    """
    ordered = df.select(*keys, F.sort_array(terms_col).alias("_all"))
    new = lambda term, i: F.when((i == 0) | (term != F.get("_all", i - 1)), i)
    runs = ordered.withColumn("_from", F.filter(F.transform("_all", new), lambda i: i.isNotNull()))
    pair = lambda i, k: F.struct(F.get("_all", i).alias("term"), (F.coalesce(F.get("_from", k + 1), F.size("_all")) - i).cast("bigint").alias("n"))
    return runs.select(*keys, F.inline_outer(F.transform("_from", pair)))


def term_occurrences(df: DataFrame, keys: list[str], extra: list[str] = (), terms_col: str = "terms") -> DataFrame:
    """``(keys..., extra..., term)`` per term occurrence, plus one NULL-term row per
    article without terms, so that every article reaches per-article aggregates."""
    return df.select(*keys, *extra, F.explode_outer(terms_col).alias("term"))
