"""Topic scores and mixes: term counts times a stored topic matrix.

The matrix is used as stored, never normalized: ``score[d, t]`` is the sum
over the document's known terms of ``n[d, w] * weight[w, t]``, and a topic
mix divides each score by the document's total.  This is a linear projection
of counts, not an inference by the model.

The matrix is reshaped once into a "wide" lookup, one row per term with its
k weights as an array.  Each term occurrence (or count row) is joined to
that lookup and the k scores of a document are k sums in a single
per-document aggregate.  The aggregate groups by the document key, which the
article rows are already partitioned by, so scoring adds no shuffle of its
own when the lookup is broadcast; articles without any known term still
reach the aggregate (left joins) and come out with NULL shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.session import bounded_values

# A topic model has a handful of topics; the ids become a literal array and
# each topic one sum of the per-document aggregate.
MAX_TOPICS = 1_000


def topic_ids(topic_weights: DataFrame) -> list[int]:
    """The distinct topics of a matrix, sorted."""
    return sorted(bounded_values(topic_weights, "topic", MAX_TOPICS, "topic_weights.topic"))


def wide_matrix(topic_weights: DataFrame, topics: list[int]) -> DataFrame:
    """``term_id, w``: each term's weights in ``topics`` order, 0 where absent."""
    weights = [
        F.coalesce(F.max(F.when(F.col("topic") == t, F.col("weight"))), F.lit(0.0)) for t in topics
    ]
    return topic_weights.groupBy("term_id").agg(F.array(*weights).alias("w"))


def term_weights(vocab_ids: DataFrame, topic_weights: DataFrame, topics: list[int], shift: int = 0) -> DataFrame:
    """``term, term_id, w``: every vocabulary term with the matrix row at ``term_id + shift``.

    ``w`` is NULL for a term whose matrix row is missing.
    """
    wide = wide_matrix(topic_weights, topics).withColumnRenamed("term_id", "_row")
    return vocab_ids.join(wide, (F.col("term_id") + shift) == F.col("_row"), "left").select("term", "term_id", "w")


def document_scores(
    rows: DataFrame, keys: list[str], topics: list[int], multiplier: Column | None = None, extra: list[str] = ()
) -> DataFrame:
    """Per document: ``scores`` (k sums of ``multiplier * w``), ``n_known``, ``missing``.

    ``rows`` carries ``keys``, ``term_id`` (NULL for an unknown term), ``w``
    (NULL when the matrix has no row) and any ``extra`` columns, which are
    constant per document and passed through.  ``n_known`` counts rows with a
    term id; ``missing`` is true when a known term found no matrix row.
    """
    m = multiplier if multiplier is not None else F.lit(1.0)
    sums = [F.coalesce(F.sum(m * F.col("w")[i]), F.lit(0.0)) for i in range(len(topics))]
    return rows.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in extra],
        F.array(*sums).alias("scores"),
        F.count("term_id").alias("n_known"),
        F.coalesce(F.max(F.col("term_id").isNotNull() & F.col("w").isNull()), F.lit(False)).alias("missing"),
    )


def _explode_topics(per_doc: DataFrame, keys: list[str], extra: list[str], topics: list[int], value: Column, name: str) -> DataFrame:
    topic_array = F.array(*[F.lit(t) for t in topics])
    # The outer form keeps the optimizer from inferring a non-empty filter that
    # would evaluate ``value`` twice; k >= 1, so no row is NULL-padded.
    exploded = per_doc.select(*keys, *extra, F.posexplode_outer(value).alias("_i", name))
    return exploded.select(*keys, *extra, topic_array[F.col("_i")].cast("int").alias("topic"), name)


def scores_rows(per_doc: DataFrame, keys: list[str], topics: list[int]) -> DataFrame:
    """``(keys..., topic, score)`` for documents with at least one known term."""
    known = per_doc.where(F.col("n_known") > 0)
    return _explode_topics(known, keys, [], topics, F.col("scores"), "score")


def total_of(scores: Column) -> Column:
    return F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + s)


def shares_of(scores: Column) -> Column:
    """Each score over the sum of the array; NULL shares when the sum is 0."""
    total = total_of(scores)
    return F.transform(scores, lambda s: F.try_divide(s, total))


def share_rows(
    per_doc: DataFrame, keys: list[str], topics: list[int], extra: list[str] = (), null_when_missing: bool = False
) -> DataFrame:
    """``(keys..., extra..., topic, topic_share)``, k rows per document."""
    staged = per_doc.withColumn("_shares", shares_of(F.col("scores")))
    if null_when_missing:
        staged = staged.withColumn(
            "_shares",
            F.when(F.col("missing"), F.transform("scores", lambda s: F.lit(None).cast("double"))).otherwise(F.col("_shares")),
        )
    return _explode_topics(staged, keys, list(extra), topics, F.col("_shares"), "topic_share")


def article_scores(
    occurrences: DataFrame,
    vocab_ids: DataFrame,
    topic_weights: DataFrame,
    keys: list[str],
    extra: list[str] = (),
    shift: int = 0,
) -> tuple[DataFrame, list[int]]:
    """Per-article scores from term occurrences ``(keys..., extra..., term)``.

    Occurrences with a NULL term (articles without terms) keep the article
    in the result with zero scores.
    """
    topics = topic_ids(topic_weights)
    lookup = term_weights(vocab_ids, topic_weights, topics, shift)
    joined = occurrences.join(lookup, "term", "left")
    return document_scores(joined, keys, topics, extra=list(extra)), topics


def topic_mix(
    occurrences: DataFrame,
    vocab_ids: DataFrame,
    topic_weights: DataFrame,
    keys: list[str],
    extra: list[str] = (),
    shifted: bool = False,
) -> DataFrame:
    """k rows per article of ``occurrences`` with its topic share, and its ``total_score`` over all topics.

    With ``shifted``, each term id ``w`` meets matrix row ``w + 1``, as older
    results did; an article with a known term lacking that row gets NULL
    shares for every topic.
    """
    per_doc, topics = article_scores(occurrences, vocab_ids, topic_weights, keys, extra, 1 if shifted else 0)
    totalled = per_doc.withColumn("total_score", total_of(F.col("scores")))
    return share_rows(totalled, keys, topics, [*extra, "total_score"], null_when_missing=shifted)


def count_scores(counts: DataFrame, topic_weights: DataFrame, keys: list[str]) -> tuple[DataFrame, list[int]]:
    """Per-document scores from count rows ``(keys..., term_id, n)``."""
    topics = topic_ids(topic_weights)
    wide = wide_matrix(topic_weights, topics)
    joined = counts.join(wide, "term_id", "left")
    return document_scores(joined, keys, topics, multiplier=F.col("n").cast("double")), topics


def top_topic_terms(topic_weights: DataFrame, n: int = 20) -> DataFrame:
    """Per topic, the ``n`` terms of highest weight share; ties to the smaller id.

    The per-topic totals are a partially aggregated sum (k rows); the rank is
    a window whose ``rank <= n`` filter the optimizer turns into a per-task
    group limit before the shuffle, so no task sorts a whole topic column.
    """
    from pyspark.sql import Window

    totals = topic_weights.groupBy("topic").agg(F.sum("weight").alias("_total"))
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term_id"))
    ranked = (
        topic_weights.select("topic", "term_id", "weight", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= n)
    )
    return ranked.join(totals, "topic").select(
        F.col("topic").cast("int").alias("topic"),
        F.col("rank").cast("int").alias("rank"),
        F.col("term_id").cast("bigint").alias("term_id"),
        (F.col("weight") / F.col("_total")).alias("probability"),
    )


def label_topic_terms(top_terms: DataFrame, vocab_lines: DataFrame) -> DataFrame:
    """Attach the vocabulary word at ``pos == term_id`` to each top term."""
    words = vocab_lines.select(F.col("pos").cast("bigint").alias("term_id"), "term")
    return top_terms.join(words, "term_id", "left").select("topic", "rank", "term_id", "term", "probability")


# Reference SQL (DuckDB) over views ``topic_weights`` and ``vocab_lines``.
TOP_20_TOPIC_TERMS_SQL = """
WITH totals AS (SELECT topic, sum(weight) AS total FROM topic_weights GROUP BY topic),
ranked AS (
  SELECT topic, term_id, weight, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term_id) AS rank
  FROM topic_weights
)
SELECT r.topic::INTEGER AS topic, r.rank::INTEGER AS rank, r.term_id, r.weight / t.total AS probability
FROM ranked r JOIN totals t ON t.topic = r.topic
WHERE r.rank <= 20
"""

LABELLED_TOP_10_TOPIC_TERMS_SQL = """
WITH totals AS (SELECT topic, sum(weight) AS total FROM topic_weights GROUP BY topic),
ranked AS (
  SELECT topic, term_id, weight, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term_id) AS rank
  FROM topic_weights
)
SELECT r.topic::INTEGER AS topic, r.rank::INTEGER AS rank, r.term_id, v.term, r.weight / t.total AS probability
FROM ranked r JOIN totals t ON t.topic = r.topic LEFT JOIN vocab_lines v ON v.pos = r.term_id
WHERE r.rank <= 10
"""
