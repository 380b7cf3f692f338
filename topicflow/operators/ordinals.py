"""Dense 0-based ids in a global sort order, computed without a single-partition window.

A global ``row_number()`` would pull every row into one task.  Instead rows
are range-partitioned on the sort key, sorted and numbered inside each partition
without another shuffle, and shifted by the row count of all earlier partitions.  The numbered
rows are materialized once in the shared checkpoint folder, so the partition
each row landed in, and therefore every offset, is fixed even if a task is
re-run; the result is the same under any input partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.session import checkpointed


def assign_dense_ids(
    df: DataFrame, order_by: list[str | Column], id_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``id_col``: the 0-based position of each row in ``order_by`` order.

    ``order_by`` must identify rows uniquely for the ids to be deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    # The partition's number in the upper bits, the row's place in it in the lower 33.
    ranged = checkpointed(ordered.withColumn("_row", F.monotonically_increasing_id()))
    part, local = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    # One row per partition: small by construction, so the running sum over it
    # and the broadcast back are bounded by the partition count.
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (local + F.col("_offset")).cast("bigint"))
        .drop("_part", "_row", "_offset")
    )
