"""Where jobs keep what they write, and size-checked broadcasting.

Jobs never invent machine-local folders: stored tables live under the
session's ``spark.sql.warehouse.dir`` and lineage cuts go to the cluster's
``spark.checkpoint.dir``.  Only when a session names no checkpoint folder
does :func:`ensure_checkpoint_dir` set one, inside the warehouse directory.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of stored tables: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def input_key(tables_dir: str) -> str:
    """Short stable name for a set of input tables, so outputs of different inputs never mix.

    A location with a scheme (``s3a://...``) is a name by itself; a plain path
    is taken from the working directory.
    """
    location = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(location.encode()).hexdigest()[:12]


def job_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Folder under the warehouse where ``job`` stores its tables for these inputs."""
    return f"{warehouse_root(spark)}/barnacle/{input_key(tables_dir)}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{warehouse_root(spark)}/barnacle/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def bounded_broadcast(
    df: DataFrame,
    probe: DataFrame | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Broadcast hint for ``df`` only if it is proven to hold at most ``max_rows`` rows.

    The proof is ``known_rows`` (an upper bound already counted, such as the
    size of the company list), else the limited count of ``probe``, a cheaper
    DataFrame with at least as many rows as ``df``, else of ``df`` itself.
    Beyond the bound ``df`` is returned unhinted and Spark plans a shuffle join.
    """
    if known_rows is None:
        proof = probe if probe is not None else df
        known_rows = proof.limit(max_rows + 1).count()
    if known_rows <= max_rows:
        return F.broadcast(df)
    return df
