"""Global ranking without funnelling the table through one task.

``Window.orderBy(...)`` without a partition moves every row into a single
task.  :func:`global_rank` instead range-buckets the rows by approximate
quantiles of the ordering value, ranks inside each bucket with a window
partitioned by bucket, and adds the number of rows in earlier buckets.
Only bounded metadata reaches the driver: at most ``buckets - 1`` boundary
values and one row count per bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket below which extra buckets are not worth a shuffle.
MIN_BUCKET_ROWS = 50_000


def _sort_key(df: DataFrame, order_col: str, descending: bool) -> Column:
    """The ordering value in its own type, so neighbouring large integers stay apart."""
    dtype = dict(df.dtypes)[order_col]
    key = F.unix_date(order_col) if dtype == "date" else F.col(order_col)
    if not descending:
        return key
    # The complement reverses integers without overflow.
    return F.bitwise_not(key) if dtype in ("date", "tinyint", "smallint", "int", "bigint") else -key


def global_rank(
    df: DataFrame,
    order_col: str,
    out_col: str,
    descending: bool = False,
    buckets: int | None = None,
    min_bucket_rows: int = MIN_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out_col`` = 1 + number of rows whose ``order_col`` comes strictly first.

    Ties share a rank and the next rank is skipped; when the ordering values
    are distinct this is a dense 1..n key.  Rows whose value is NULL rank
    after all others, sharing 1 + the number of non-NULL rows.  Works for
    numeric and date columns.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = df.withColumn("_rank_key", _sort_key(df, order_col, descending))
    present = keyed.where(F.col("_rank_key").isNotNull())
    grid = [i / buckets for i in range(1, buckets)]
    stats = present.agg(
        F.count(F.lit(1)).alias("n"),
        *([F.percentile_approx("_rank_key", grid, 1000).alias("bounds")] if grid else []),
    ).first()
    total = int(stats["n"])
    wanted = max(1, min(buckets, math.ceil(total / min_bucket_rows)))
    bounds: list = []
    if wanted > 1 and stats["bounds"]:
        step = buckets / wanted
        picked = [stats["bounds"][int(round(step * j)) - 1] for j in range(1, wanted)]
        bounds = sorted(set(b for b in picked if b is not None))
    if bounds:
        bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col("_rank_key")))
    else:
        bucket = F.lit(0)
    bucketed = present.withColumn("_rank_bucket", bucket)
    if bounds:
        sizes = dict(bucketed.groupBy("_rank_bucket").count().collect())
        offsets, running = [], 0
        for b in range(len(bounds) + 1):
            offsets.append(running)
            running += sizes.get(b, 0)
        offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_rank_bucket") + 1)
    else:
        offset = F.lit(0).cast("bigint")
    window = Window.partitionBy("_rank_bucket").orderBy("_rank_key")
    ranked = bucketed.withColumn(out_col, (F.rank().over(window) + offset).cast("int"))
    missing = keyed.where(F.col("_rank_key").isNull()).withColumn(
        out_col, F.lit(total + 1).cast("int")
    )
    return ranked.drop("_rank_bucket", "_rank_key").unionByName(missing.drop("_rank_key"))


def dense_date_key(dates: DataFrame, date_col: str, out_col: str) -> DataFrame:
    """Add a dense 1..n key in date order to rows with distinct dates, lazily.

    Dates fall into calendar years, each holding at most 366 dates, so the
    year is a natural range bucket: dates are numbered inside their year by a
    window partitioned by year, and each year is offset by the number of
    dates in earlier years.  The offset table has one row per year.  No
    action runs while the plan is built.
    """
    d = F.col(date_col)
    with_year = dates.withColumn("_key_year", F.year(d))
    per_year = with_year.groupBy("_key_year").agg(F.count(F.lit(1)).alias("_n"))
    # One row per calendar year, so this window is bounded by the span of years.
    before = Window.orderBy("_key_year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_year.select(
        "_key_year", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    in_year = Window.partitionBy("_key_year").orderBy(d)
    keyed = with_year.join(F.broadcast(offsets), "_key_year").withColumn(
        out_col, (F.row_number().over(in_year) + F.col("_offset")).cast("int")
    )
    return keyed.drop("_key_year", "_offset")
