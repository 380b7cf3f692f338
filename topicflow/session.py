"""Session-level helpers: reading named tables, shared work folders, small lists.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  A session without one gets a private temporary
folder only when it runs in local mode; on a cluster the job refuses to guess
a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none.

    Reads ``spark.checkpoint.dir``; in local mode, where it is unset, a fresh
    temporary folder is used.  Lineage cuts (``DataFrame.checkpoint``) and job
    outputs both live under it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="topicflow-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Path of a fresh folder for one run of ``job`` under the shared folder; whoever writes there creates it."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{job}-{uuid.uuid4().hex[:12]}"


def bounded_values(df: DataFrame, column: str, limit: int, what: str) -> list:
    """Distinct values of a small parameter table, refusing more than ``limit``.

    Used for fixed lists such as stop words, sector keywords and topic ids,
    which become literals in the plan.  The bound is checked, so a table that
    grows with the data is never pulled to the driver by mistake.
    """
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} distinct values; too many to inline")
    return [r[0] for r in rows]


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
