"""Stored tables with all-or-nothing visibility, using only Spark readers and writers.

A *table set* is a folder holding immutable versions and a small append-only
commit log.  Writers put a new version under ``versions/<id>/<table>`` and
then append one commit row; readers resolve the latest committed version.
A crash before the commit leaves readers on the previous version, and
several tables written under one version are always seen together.
A progress log records finished stages of a run, so a restarted run skips
them instead of writing them twice.

Every log entry has a folder of its own, so writers that run at the same time
never touch each other's files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
PROGRESS = "_progress"
_COMMIT_SCHEMA = "version STRING, committed_at TIMESTAMP, note STRING"
_PROGRESS_SCHEMA = "version STRING, stage STRING, attempt STRING, finished_at TIMESTAMP"


def _read_log(spark: SparkSession, path: str, schema: str) -> list | None:
    """All rows of a small log table, or None when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(f"{path}/entry-*").collect()
    except AnalysisException:
        return None


def _append(spark: SparkSession, path: str, schema: str, row: tuple) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{path}/entry-{uuid.uuid4().hex}")


def committed_version(spark: SparkSession, root: str, note: str | None = None) -> str | None:
    """The latest committed version of the table set at ``root`` (with ``note``, if given), or None."""
    log = _read_log(spark, f"{root}/{COMMITS}", _COMMIT_SCHEMA) or []
    rows = [r for r in log if note is None or r["note"] == note]
    if not rows:
        return None
    return max(rows, key=lambda r: (r["committed_at"], r["version"]))["version"]


def commit_log(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(version, note) of every commit of the table set at ``root``, oldest first."""
    log = _read_log(spark, f"{root}/{COMMITS}", _COMMIT_SCHEMA) or []
    ordered = sorted(log, key=lambda r: (r["committed_at"], r["version"]))
    return [(r["version"], r["note"]) for r in ordered]


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Every committed version of the table set at ``root``, oldest first."""
    return list(dict.fromkeys(v for v, _ in commit_log(spark, root)))


def is_committed(spark: SparkSession, root: str, version: str) -> bool:
    log = _read_log(spark, f"{root}/{COMMITS}", _COMMIT_SCHEMA) or []
    return any(r["version"] == version for r in log)


def commit(spark: SparkSession, root: str, version: str, note: str = "") -> None:
    """Make ``version`` the current one for every reader."""
    _append(spark, f"{root}/{COMMITS}", _COMMIT_SCHEMA, (version, dt.datetime.now(dt.timezone.utc), note))


def finished_stages(spark: SparkSession, root: str, version: str) -> dict[str, str]:
    """The finished stages of a version, each with the attempt that finished it first."""
    log = [r for r in _read_log(spark, f"{root}/{PROGRESS}", _PROGRESS_SCHEMA) or [] if r["version"] == version]
    return {r["stage"]: r["attempt"] for r in sorted(log, key=lambda r: (r["finished_at"], r["attempt"]), reverse=True)}


def mark_finished(spark: SparkSession, root: str, version: str, stage: str, attempt: str) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    _append(spark, f"{root}/{PROGRESS}", _PROGRESS_SCHEMA, (version, stage, attempt, now))


def table_path(root: str, version: str, table: str) -> str:
    return f"{root}/versions/{version}/{table}"


def write_table(df: DataFrame, root: str, version: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write (or rewrite, after a crash) one table of an uncommitted version."""
    path = table_path(root, version, table)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(
    spark: SparkSession, root: str, table: str, version: str | None = None, schema: str | None = None
) -> DataFrame:
    """A table of the given (default: latest committed) version; ``schema`` skips inference."""
    version = version or committed_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, version, table))
