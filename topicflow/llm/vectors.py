"""Reading vectors as whole numbers, for operators that calculate with them exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import named
from topicflow.session import new_run_dir


def whole_vectors(table: DataFrame, scale: int, vector_col: str, **more: str) -> DataFrame:
    """``x``, each component c as ``floor(scale * c)`` (bigint), after the columns ``more`` (new name = SQL type and column).

    Rows with a null vector, an empty one, or a null or non-finite component
    are left out, and so are vectors of another length than most.
    """
    rows = table.select(*[named(column).cast(kind).alias(name) for name, (kind, column) in more.items()], named(vector_col).alias("x")).where(
        "x is not null and size(x) > 0 and forall(x, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    )
    length = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    scaled = F.transform("x", lambda c: F.floor(c.cast("double") * scale).cast("bigint"))
    return rows.where(F.size("x") == (length["n"] if length else 0)).withColumn("x", scaled)


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: small whole numbers take about a byte there."""
    path = new_run_dir(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
