"""Small helpers shared by the operators: reading columns by role, checked broadcasts, keeping or dropping rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.session import checkpointed

#: Rows below which a narrow table (a few numbers a row) is sent to every executor: some tens of megabytes at most.
BROADCAST_ROWS = 500_000


def named(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def small(df: DataFrame) -> DataFrame:
    """Ask for a broadcast of ``df`` if a count shows that it is small; else leave the join to Spark.  ``df`` should be materialized."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def keep_marked(docs: DataFrame, marked: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``marked`` (``doc_id, text_sha256, kept``) doesn't drop, with all their columns.

    Rows are told apart by id and text together, so dropping one text never
    takes another of the same id along.  Of rows equal in both one stays.
    Rows with a null id stay.
    """
    verdicts = checkpointed(marked.select("doc_id", "text_sha256", "kept"))
    row_id, digest = unused(docs, "dropped_id"), unused(docs, "dropped_text")
    gone = verdicts.where("not kept").select(F.col("doc_id").alias(row_id), F.col("text_sha256").alias(digest)).distinct()
    text = F.sha2(F.coalesce(named(text_col), F.lit("")), 256)
    left = docs.join(gone, (named(id_col) == F.col(row_id)) & (text == F.col(digest)), "left_anti")
    if verdicts.where("kept and doc_id is not null").groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        return left
    # Only now, as it moves every text: ids are unique in most tables.
    row = left.withColumn(digest, text)
    several = row.where(named(id_col).isNotNull()).dropDuplicates([id_col, digest])
    return several.union(row.where(named(id_col).isNull())).drop(digest)
