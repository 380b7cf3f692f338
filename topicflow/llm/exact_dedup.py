"""Exact deduplication of whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.filters import repeated_fingerprints
from topicflow.llm.tables import named, small
from topicflow.session import checkpointed

#: What ``mark_copies`` returns, for tables that an SQL engine can hold whole.
COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``.

    Counting quotient filters, one or more per partition, merge into the exact
    counts of all 64-bit fingerprints.  Only texts whose fingerprint counts
    above one are then compared byte by byte (grouped by the text itself, with
    one row per distinct text and task leaving the scan).

    Null texts equal empty ones.  A null id ranks below every other id.  Rows
    that repeat an id with the same text share one verdict.  An empty table
    gives an empty result; other columns are not read.
    """
    rows = docs.select(
        named(id_col).alias("doc_id"), F.coalesce(named(text_col), F.lit("")).alias("text")
    ).withColumn("fingerprint", F.xxhash64("text"))
    repeated = checkpointed(repeated_fingerprints(rows.select("fingerprint"), docs.count()))
    groups = (
        rows.join(small(repeated), "fingerprint", "left_semi")
        .groupBy("fingerprint", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        rows.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, ["fingerprint", "text_sha256"], "left")
        .select(
            "doc_id",
            F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
            (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            "text_sha256",
        )
    )
