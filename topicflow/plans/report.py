"""Model training and reporting jobs over the bag-of-words files.

``train_topic_model`` fits LDA to the docword files; ``topic_report`` turns a
fitted model into each topic's heaviest terms labelled with words;
``load_or_retrain_matrix`` gives scoring jobs one validated matrix table;
``score_docword_files`` writes the topic mix of every document of docword
files, with or without their three header lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import DistributedLDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators import model as lda
from topicflow.operators.scoring import count_scores, label_topic_terms, share_rows, top_topic_terms
from topicflow.plans.inputs import NewsTables
from topicflow.sources.docword import count_vectors, docword_bad_lines, docword_header, docword_triples


@dataclass
class FittedModel:
    """A fitted model, saved at ``path``."""

    model: DistributedLDAModel
    path: str
    k: int
    vocab_size: int
    n_docs: int
    iterations: int

    def matrix(self, spark: SparkSession) -> DataFrame:
        return lda.topic_matrix(spark, self.path, self.vocab_size)


def training_vocab_size(lines: DataFrame) -> int:
    """V from header line 2; all files must agree, since one model spans them."""
    sizes = docword_header(lines).select("n_terms").distinct().limit(2).collect()
    values = {r[0] for r in sizes}
    if len(values) != 1 or None in values:
        raise ValueError(f"docword files disagree on, or lack, the vocabulary size: {sorted(map(str, values))}")
    return int(values.pop())


def matrix_vocab_size(topic_weights: DataFrame) -> int:
    """V of a matrix: its highest 0-based term id plus one (0 for an empty matrix)."""
    top = topic_weights.agg(F.max("term_id")).first()[0]
    return 0 if top is None else int(top) + 1


def score_docword_files(lines: DataFrame, topic_weights: DataFrame, out: str, has_header: bool | None = True) -> DataFrame:
    """Topic mix (``file, doc_id, topic, topic_share``) of every docword document, written to ``out``.

    With ``has_header`` word ids are bounded by line 2 of each file; a
    headerless file (triples from its first line on) is bounded by the
    matrix's own size, the only V it has.  With None each file is looked at:
    it has a header if its first three lines are single integers.  Rejected lines go to
    ``<out>/bad_lines``, the mix to ``<out>/shares``, which is read back.
    """
    spark = lines.sparkSession
    vocab_size = None if has_header else matrix_vocab_size(topic_weights)
    triples = docword_triples(lines, has_header, vocab_size)
    docword_bad_lines(lines, has_header, vocab_size).write.mode("overwrite").parquet(f"{out}/bad_lines")
    keys = ["file", "doc_id"]
    per_doc, topics = count_scores(triples, topic_weights, keys)
    share_rows(per_doc, keys, topics).write.mode("overwrite").parquet(f"{out}/shares")
    return spark.read.parquet(f"{out}/shares")


def train_topic_model(
    lines: DataFrame, model_path: str, k: int = lda.DEFAULT_K, max_iter: int = lda.DEFAULT_ITERATIONS, seed: int = 0
) -> FittedModel:
    """Fit k topics by EM to every document of the docword files and save the model."""
    return train_on_vectors(count_vectors(lines), training_vocab_size(lines), model_path, k, max_iter, seed)


def train_on_vectors(
    vectors: DataFrame, vocab_size: int, model_path: str, k: int = lda.DEFAULT_K, max_iter: int = lda.DEFAULT_ITERATIONS, seed: int = 0
) -> FittedModel:
    """Fit k topics by EM to count vectors (``file, doc_id, size, indices, values``) and save the model."""
    model, n_docs = lda.fit_lda(lda.training_corpus(vectors, vocab_size), k=k, max_iter=max_iter, seed=seed)
    lda.save_model(model, model_path)
    return FittedModel(model, model_path, k, vocab_size, n_docs, max_iter)


def reloaded_matrix(spark: SparkSession, fitted: FittedModel, copy: str) -> DataFrame:
    """The matrix of the model loaded back from where it was saved, as that model writes it to ``copy``."""
    lda.save_model(lda.load_model(fitted.path), copy)
    return lda.topic_matrix(spark, copy, fitted.vocab_size)


def fit_summary(spark: SparkSession, fitted: FittedModel) -> DataFrame:
    return spark.createDataFrame(
        [(fitted.k, fitted.vocab_size, fitted.n_docs, fitted.iterations)],
        "k int, vocab_size bigint, n_docs bigint, iterations int",
    )


def topic_report(tables: NewsTables, store: str, k: int = 10, max_iter: int = 100, n: int = 10, seed: int = 0) -> DataFrame:
    """Fit topics, then label each topic's ``n`` heaviest terms; written as a table."""
    fitted = train_topic_model(tables.docword_lines(), f"{store}/model", k, max_iter, seed)
    matrix = fitted.matrix(tables.spark)
    report = label_topic_terms(top_topic_terms(matrix, n), tables.vocab_lines())
    report.write.mode("overwrite").parquet(f"{store}/topic_report")
    return tables.spark.read.parquet(f"{store}/topic_report")


def load_or_retrain_matrix(tables: NewsTables, store: str, retrain: bool = False, seed: int = 0) -> DataFrame:
    """The matrix scoring jobs read: stored, or retrained when asked; validated and written.

    Validation checks the matrix against the vocabulary file: every
    ``(term_id 0..V-1, topic)`` once, with a positive weight (or 0, if retrained).
    """
    if retrain:
        matrix = train_topic_model(tables.docword_lines(), f"{store}/model", seed=seed).matrix(tables.spark)
    else:
        matrix = tables.topic_weights()
    v = tables.vocab_lines().count()
    # Terms that the training files never use have weight 0 in a retrained matrix.
    lda.validate_matrix(matrix, v, allow_zero=retrain)
    matrix.select(
        F.col("term_id").cast("bigint"), F.col("topic").cast("int"), F.col("weight").cast("double")
    ).write.mode("overwrite").parquet(f"{store}/topic_matrix")
    return tables.spark.read.parquet(f"{store}/topic_matrix")


# Reference SQL (DuckDB): without retraining, the validated matrix is the
# stored one, unchanged.
STORED_TOPIC_MATRIX_SQL = "SELECT term_id, topic, weight FROM topic_weights"
