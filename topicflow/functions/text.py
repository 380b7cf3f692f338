"""Column expressions that turn article text into tokens and terms.

Every function here takes and returns ``Column`` objects built from Spark's
built-in string and higher-order array functions, so the whole analyzer runs
inside the JVM, row by row, with no Python worker and no shuffle.  The three
analyzers differ in how they treat empty tokens, stop words and capitals:

* ``standard_terms``: stop words removed, capitalized words tagged ``zzz_`` and
  moved to the front, then 2..n-grams of the lower-cased words, prefix ``zzz_``.
* ``raw_terms``: tokens exactly as split on single spaces (empty ones kept),
  then n-grams of those tokens with a bare ``zzz`` prefix.
* ``tagged_terms``: word tokens with capitals tagged in place and stop words
  kept, then n-grams of the tagged tokens with a bare ``zzz`` prefix.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of a capitalized unigram in the standard and tagged analyzers.
CAPITAL_TAG = "zzz_"
# N-gram prefix of the standard analyzer and of the raw/tagged analyzers.
STANDARD_NGRAM_PREFIX = "zzz_"
BARE_NGRAM_PREFIX = "zzz"
# Longest n-gram produced by default.
DEFAULT_MAX_N = 5

# Contractions that the English word tokenizer splits in two; each pair is
# (first part, second part), matched as whole words, ignoring case.
SPLIT_CONTRACTIONS = [
    ("can", "not"),
    ("gim", "me"),
    ("gon", "na"),
    ("got", "ta"),
    ("lem", "me"),
    ("wan", "na"),
]



def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letters_only(text: Column | str) -> Column:
    """Replace every code point outside ``a-zA-Z`` by one space; NULL gives ``''``."""
    return F.regexp_replace(F.coalesce(_col(text), F.lit("")), "[^a-zA-Z]", " ")


def split_tokens(clean: Column | str) -> Column:
    """Split on every single space, keeping empty tokens (``''`` gives ``['']``)."""
    return F.split(_col(clean), " ", -1)


def _split_contractions(clean: Column) -> Column:
    # One pass for all pairs: no second part is the first part of another.
    firsts = "|".join(rf"{first}(?={second}\b)" for first, second in SPLIT_CONTRACTIONS)
    return F.regexp_replace(clean, rf"(?i)\b({firsts})", "$1 ")


def word_tokens(clean: Column | str) -> Column:
    """Maximal letter runs of cleaned text, with the contraction splits applied."""
    pieces = F.split(_split_contractions(_col(clean)), " ", -1)
    return F.filter(pieces, lambda w: w != F.lit(""))


def remove_stopwords(tokens: Column | str, stopwords: Iterable[str]) -> Column:
    """Drop tokens whose lower case is a stop word; keep order, case and repeats."""
    stops = sorted({w.lower() for w in stopwords})
    if not stops:
        return _col(tokens)
    return F.filter(_col(tokens), lambda w: ~F.lower(w).isin(stops))


def _is_capitalized(w: Column) -> Column:
    return w != F.lower(w)


def tag_capitalized(tokens: Column | str) -> Column:
    """Tokens with any upper-case letter become ``zzz_`` + lower case, in place."""
    return F.transform(
        _col(tokens),
        lambda w: F.when(_is_capitalized(w), F.concat(F.lit(CAPITAL_TAG), F.lower(w))).otherwise(w),
    )


def ngram_range(tokens: Column | str, prefix: str, max_n: int = DEFAULT_MAX_N) -> Column:
    """All contiguous n-grams for n = 2..max_n, ordered by n then start position.

    Each n-gram is ``prefix`` followed by its tokens joined by ``_``.  ``L``
    tokens give ``max(L - n + 1, 0)`` n-grams of each ``n``; no padding.
    ``tokens`` should name a column, as it is read once per n.  Each n-gram is
    the shorter one that starts at the same token, and one token more.
    """
    t = _col(tokens)
    if max_n < 2:
        return empty_strings()

    def with_longer(grams: Column, n: Column) -> Column:
        """``grams``, a list for each length so far, with the list for length ``n``."""
        shorter = F.element_at(grams, -1)
        longer = F.transform(F.slice(t, n, F.size(t)), lambda w, i: F.concat(F.get(shorter, i), F.lit("_"), w))
        return F.concat(grams, F.array(longer))

    single = F.transform(t, lambda w: F.concat(F.lit(prefix), w))
    grams = F.aggregate(F.sequence(F.lit(2), F.lit(max_n)), F.array(single), with_longer)
    return F.coalesce(F.flatten(F.slice(grams, 2, max_n - 1)), empty_strings())


def standard_unigrams(tokens: Column | str) -> Column:
    """Tagged capitalized tokens first, then the all-lower-case ones, text order."""
    t = _col(tokens)
    tagged = F.transform(
        F.filter(t, _is_capitalized), lambda w: F.concat(F.lit(CAPITAL_TAG), F.lower(w))
    )
    lower = F.filter(t, lambda w: ~_is_capitalized(w))
    return F.concat(tagged, lower)


def raw_terms_from_tokens(split: Column | str, max_n: int = DEFAULT_MAX_N) -> Column:
    """Raw terms from a column of space-split tokens (empty tokens included)."""
    s = _col(split)
    return F.concat(s, ngram_range(s, BARE_NGRAM_PREFIX, max_n))
