"""From raw documents to packed training sequences.

Each stage takes and returns documents, so that stages can be run, checked and
resumed one by one; ``run`` writes what each returns and reads it back for the
next.  The last stage returns the pieces of the packed sequences.  Every stage
takes an empty table and gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import queries
from topicflow.llm.exact_dedup import mark_copies
from topicflow.llm.mixing import mix_sources
from topicflow.llm.near_dedup import near_duplicates
from topicflow.llm.packing import pack_documents
from topicflow.llm.tables import keep_marked, unused
from topicflow.llm.toxicity import score_toxicity
from topicflow.session import new_run_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model of the folder's labels.  Those without a text stay, and repeated rows too."""
    score = unused(docs, "toxicity")
    scored = score_toxicity(docs, queries.toxicity_model(spark, sf_dir), score_col=score)
    return scored.where(F.col(score) < queries.TOXIC).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; null counts as empty, and rows equal in id and text as one."""
    return keep_marked(docs, mark_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies; rows without an id stay."""
    return keep_marked(docs, near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mixture; with one epoch at most, none comes twice."""
    return mix_sources(docs, queries.MIXTURE).where("epochs > 0").drop("epochs")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
