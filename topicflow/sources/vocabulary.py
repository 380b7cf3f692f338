"""The vocabulary file: one term per line, the 0-based line position is its id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vocabulary_scan(vocab_lines: DataFrame) -> DataFrame:
    """Every line as ``(term_id, term)``, unsorted and with repeats, exactly as stored."""
    return vocab_lines.select(F.col("pos").cast("bigint").alias("term_id"), F.col("term"))


def vocabulary_ids(vocab_lines: DataFrame) -> DataFrame:
    """The id used for encoding each distinct term: the smallest line holding it."""
    return vocab_lines.groupBy("term").agg(F.min("pos").cast("bigint").alias("term_id"))


def vocabulary_duplicates(vocab_lines: DataFrame) -> DataFrame:
    """Terms listed on two or more lines, with the id they encode to."""
    return (
        vocab_lines.groupBy("term")
        .agg(F.min("pos").cast("bigint").alias("first_pos"), F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_lines") > 1)
    )


# Reference SQL (DuckDB) over a view ``vocab_lines``.
VOCABULARY_SCAN_SQL = "SELECT pos AS term_id, term FROM vocab_lines"

VOCABULARY_DUPLICATES_SQL = """
SELECT term, min(pos) AS first_pos, count(*) AS n_lines
FROM vocab_lines GROUP BY term HAVING count(*) > 1
"""
