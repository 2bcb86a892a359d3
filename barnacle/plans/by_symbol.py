"""The bar history stored by symbol, for jobs that go through each symbol's bars by date.

The table is bucketed by symbol, with one file per bucket sorted by symbol
and date.  Spark knows this layout from the catalog, so windows over a
symbol's bars in date order need neither a shuffle nor a sort.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barnacle import schemas as S
from barnacle.plans.analytics import close_to_close_returns, moving_average_close, rolling_volatility
from barnacle.sources import storage

BARS_PER_BUCKET = 2_000_000
TABLE = "history"


def _catalog_name(version: str) -> str:
    return f"bars_by_symbol_{version}"


def store_by_symbol(spark: SparkSession, history: DataFrame, root: str, label: str, buckets: int | None = None) -> str:
    """Store ``history`` as the new content of the table at ``root``; returns its version.

    Readers see the earlier content until all files are written.
    """
    if buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), history.count() // BARS_PER_BUCKET)
    version = uuid.uuid4().hex
    # Dealt out like the buckets, so that every bucket is written by one task into one file.
    history.repartition(buckets, "symbol").write.bucketBy(buckets, "symbol").sortBy("symbol", "date").option(
        "path", storage.table_path(root, version, TABLE)).saveAsTable(_catalog_name(version))
    storage.commit(spark, root, version, f"{buckets} buckets, {label}")
    return version


def read_by_symbol(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The table's rows, with their layout known to Spark also in a session that did not write them.

    Sets the session to trust the order inside bucket files, which
    :func:`store_by_symbol` guarantees for its tables.
    """
    version = version or storage.committed_version(spark, root)
    note = dict(storage.commit_log(spark, root))[version]
    path = storage.table_path(root, version, TABLE).replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_catalog_name(version)} ({S.HISTORY}) USING parquet "
              f"CLUSTERED BY (symbol) SORTED BY (symbol, date) INTO {note.split()[0]} BUCKETS LOCATION '{path}'")
    spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
    return spark.table(_catalog_name(version))


def trend_measures(history: DataFrame) -> DataFrame:
    """return_pct, ma20 and vol20 per symbol and date, in one pass over each symbol's bars."""
    returns = close_to_close_returns(history, keep=["close"])
    averages = moving_average_close(returns, keep=["return_pct"])
    return rolling_volatility(averages, keep=["return_pct", "ma20"]).select("symbol", "date", "return_pct", "ma20", "vol20")
