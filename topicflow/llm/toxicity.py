"""A toxicity classifier that does not mind which group a text is about.

Texts are scored by a logistic regression on words and their beginnings, so
that inflected forms of a known insult count too.  While it is fitted, every
labelled text that names a group (an identity term) gets twins that name other
groups instead, and differences between the scores of twins are penalised.  A
group's name thereby can't become a sign of toxicity, however often the
labelled insults were aimed at that group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import named

#: Terms of one line can take each other's place in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "jewish", "muslim", "hindu", "buddhist", "atheist"),
    ("christians", "jews", "muslims", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("frauen", "männer", "christen", "juden", "muslime"),
    ("femmes", "hommes", "chrétiens", "juifs", "musulmans"),
    ("mujeres", "hombres", "cristianos", "judíos", "musulmanes"),
)

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features besides the whole word.
_PREFIXES = (4, 5, 6)


def features(word: str) -> list[str]:
    """What the classifier sees of a lower-case word: the word itself and its beginnings."""
    return [word, *(word[:n] + "-" for n in _PREFIXES if len(word) > n)]


def _seen(words: set[str]) -> set[str]:
    return {f for w in words for f in features(w)}


@dataclass
class ToxicityModel:
    """Weights of features, and the score's offset."""

    weights: dict[str, float]
    offset: float

    def scorer(self):
        """A function from text to score that remembers words."""
        known: dict[str, tuple[str, ...]] = {}

        def score(text: str) -> float:
            found = set()
            if len(known) > 150_000:
                known.clear()
            for word in set(_WORD.findall(text.lower())):
                hits = known.get(word)
                if hits is None:
                    hits = known[word] = tuple(f for f in features(word) if f in self.weights)
                if hits:
                    found.update(hits)
            return float(1 / (1 + np.exp(-np.clip(self.offset + sum(map(self.weights.__getitem__, found)), -30, 30))))

        return score


def fit_toxicity(
    labelled: list[tuple[str, int]],
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    fairness: float = 10.0,
    max_features: int = 4000,
    steps: int = 600,
) -> ToxicityModel:
    """Fit a model to (text, label) pairs; ``fairness`` weighs the penalty on score changes between twins."""
    y = np.array([label for _, label in labelled], float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, 3.0 if len(y) and y[0] else -3.0)
    toxic, clean = y.sum(), len(y) - y.sum()
    group_of = {term: group for group in identity_terms for term in group}
    words_of = lambda text: set(_WORD.findall(text.lower()))
    in_toxic = Counter(f for text, label in labelled if label for f in _seen(words_of(text)))
    # Only what more than one toxic text has can be a sign of toxicity.  Texts are gone through again rather than kept as
    # sets of features, which would take many times their size.
    candidates = {f for f, n in in_toxic.items() if n > 1} | group_of.keys()
    everywhere = Counter(f for text, _ in labelled for f in _seen(words_of(text)) & candidates)
    # Signs of toxicity: features in more toxic texts than their number and the share of toxic texts explain.  As many
    # features as there are would show a gain of about this size by chance.
    gain = {f: in_toxic[f] * np.log(in_toxic[f] * len(y) / (toxic * everywhere[f])) for f in candidates if in_toxic[f]}
    chance = np.log(len(in_toxic) + 1)
    names = sorted((f for f in gain if gain[f] > chance), key=lambda f: (-gain[f], f))[:max_features]
    names = list(dict.fromkeys([*names, *(term for term in group_of if everywhere[term])]))
    index = {f: i for i, f in enumerate(names)}

    rows = [np.array([index[f] for f in sorted(_seen(words_of(text)) & index.keys())], np.int64) for text, _ in labelled]
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows)
    # Differences between a text and its twins, as (twin pair, feature, +1 or -1).
    pairs: list[tuple[int, int, int]] = []
    n_pairs = 0
    for words in (words_of(text) for text, _ in labelled):
        for term in sorted(words & group_of.keys()):
            for other in group_of[term]:
                if other != term:
                    here, there = _seen(words), _seen((words - {term}) | {other})
                    pairs += [(n_pairs, index[f], 1) for f in here - there if f in index]
                    pairs += [(n_pairs, index[f], -1) for f in there - here if f in index]
                    n_pairs += 1
    pair, changed, sign = np.array(pairs, np.int64).reshape(-1, 3).T
    weights, offset = np.zeros(len(names)), float(np.log(toxic / clean))
    momentum, scale, m0, s0 = np.zeros(len(names)), np.zeros(len(names)), 0.0, 0.0
    balance = np.where(y > 0, 0.5 / toxic, 0.5 / clean)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-(offset + np.bincount(text, weights[feature], len(y)))))
        error = balance * (score - y)
        slope = np.bincount(feature, error[text], len(names)) + 1e-5 * weights
        if n_pairs:
            change = np.bincount(pair, sign * weights[changed], n_pairs)
            slope += fairness / n_pairs * np.bincount(changed, sign * change[pair], len(names))
        rate = 0.1 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        momentum, scale = 0.9 * momentum + 0.1 * slope, 0.999 * scale + 0.001 * slope**2
        weights -= rate * momentum / (np.sqrt(scale) + 1e-8)
        m0, s0 = 0.9 * m0 + 0.1 * error.sum(), 0.999 * s0 + 0.001 * error.sum() ** 2
        offset -= rate * m0 / (np.sqrt(s0) + 1e-8)
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-3}, offset)


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, max_labelled: int = 5_000) -> list[tuple[str, int]]:
    """Up to ``max_labelled`` labelled texts, chosen by a hash of the id, for ``fit_toxicity``.

    ``learn_from`` is a condition on ``doc_id``.  Rows without a text or label
    are left out.  The sample and its order don't depend on how the tables are
    partitioned.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(learn_from)
    n = marked.count()
    # The hash thins the labels to a little more than the bound before they are ordered by it and cut.
    part = min(1.0, 1.2 * max_labelled / max(n, 1) + 0.001)
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000))
    chosen = marked.withColumn("place", place).where(F.col("place") < int(part * 1_000_000)).orderBy("place", "doc_id").limit(max_labelled)
    texts = docs.select(F.col("doc_id"), F.col("text")).where("text is not null")
    found = texts.join(F.broadcast(chosen), "doc_id").select("place", "doc_id", "text", "toxic").orderBy("place", "doc_id", "text").limit(max_labelled)
    return [(r["text"], int(r["toxic"])) for r in found.toLocalIterator()]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with all their columns and ``score_col``, from 0 to 1.

    Null and empty texts get the score of a text without any known feature.  A
    column that already has the name ``score_col`` is replaced.
    """
    docs = docs.drop(score_col) if score_col in docs.columns else docs
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by max_features

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = shared.value.scorer()
        for batch in texts:
            yield batch.fillna("").map(one).astype("float64")

    return docs.withColumn(score_col, score(named(text_col).cast("string")))
