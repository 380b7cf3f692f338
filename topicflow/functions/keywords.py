"""Predicates that decide whether an article mentions a sector company.

Keyword lists are small, fixed parameters of a job (a few hundred names at
most), so they are folded into the plan as one literal regular expression:
the match is a code-generated ``rlike`` on each row and needs no join or
shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicflow.functions.text import letters_only

_NON_LETTERS = re.compile(r"[^a-zA-Z]")
_ASCII_LOWER_WORD = re.compile(r"[a-z]+")


def keyword_words(keyword: str) -> list[str]:
    """Words of a keyword: letters only, lower case, split on spaces."""
    return _NON_LETTERS.sub(" ", keyword).lower().split()


def is_whole_word_keyword(keyword: str) -> bool:
    """True when the whole-word filter can ever match the keyword.

    Tokens of cleaned text are runs of ASCII letters, so a keyword can only
    equal one when its lower case is a non-empty run of ``a-z``.
    """
    return _ASCII_LOWER_WORD.fullmatch(keyword.lower()) is not None


def lowered_letters(text: Column | str) -> Column:
    """Lower-cased text with every non-ASCII-letter code point replaced by a space."""
    return F.lower(letters_only(text))


def words_of(text: Column | str) -> Column:
    """Words of a text or name: letters only, lower case, split on spaces; NULL has none."""
    return F.filter(F.split(lowered_letters(text), " ", -1), lambda w: w != "")


def mentions_keyword(text: Column | str, keywords: Iterable[str]) -> Column:
    """Some token of the lower-cased letters-only text equals a keyword.

    Keywords are lower-cased and otherwise unchanged; those that can never
    equal a token (spaces, punctuation, non-ASCII letters) drop out.
    """
    kws = sorted({k.lower() for k in keywords if k is not None and is_whole_word_keyword(k)})
    if not kws:
        return F.lit(False)
    pattern = r"(?<![a-z])(?:" + "|".join(kws) + r")(?![a-z])"
    return lowered_letters(text).rlike(pattern)


def mentions_phrase(text: Column | str, keywords: Iterable[str]) -> Column:
    """The words of some keyword occur as a contiguous run of the text's words.

    Words hold letters only, so a run of keyword words separated by any number
    of spaces, and not glued to a further letter, is exactly a run of text
    words.  Keywords without words are ignored.
    """
    phrases = sorted({tuple(ws) for ws in (keyword_words(k) for k in keywords if k) if ws})
    if not phrases:
        return F.lit(False)
    alternatives = "|".join(" +".join(ws) for ws in phrases)
    pattern = r"(?<![a-z])(?:" + alternatives + r")(?![a-z])"
    return lowered_letters(text).rlike(pattern)
