"""Small monthly summaries of the bar history that answer questions about any period.

A summary counts returns exactly and holds two mergeable sketches, one of the
symbols and one of the returns' distribution.  Its size is bounded however
many bars it covers.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barnacle.plans.star import dim_company
from barnacle.sources import storage

# Sizes for errors well below 5 % of the symbols and 2 % of the ranks.
SYMBOL_SKETCH = 13
RETURN_SKETCH = 800
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def monthly_summaries(history: DataFrame, listings: DataFrame, sector_map: DataFrame) -> DataFrame:
    """One row per sector and month with bars."""
    sectors = dim_company(listings, sector_map).select("symbol", "sector")
    return history.join(sectors, "symbol").groupBy("sector", F.trunc("date", "month").alias("month")).agg(
        F.count("daily_change_pct").alias("n_returns"),
        F.hll_sketch_agg("symbol", SYMBOL_SKETCH).alias("symbols"),
        F.kll_sketch_agg_double("daily_change_pct", RETURN_SKETCH).alias("returns"),
    )


def store_summaries(spark: SparkSession, summaries: DataFrame, root: str, label: str) -> str:
    version = uuid.uuid4().hex
    storage.write_table(summaries, root, version, "summaries")
    storage.commit(spark, root, version, label)
    return version


def period_summary(summaries: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Returns, active symbols and return quantiles per sector from the month of ``first`` to that of ``last``, both included."""
    if first is not None:
        summaries = summaries.where(F.col("month") >= F.trunc(F.lit(first), "month"))
    if last is not None:
        summaries = summaries.where(F.col("month") <= F.lit(last))
    merged = summaries.groupBy("sector").agg(
        F.sum("n_returns").alias("n_returns"), F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("active_symbols"),
        F.kll_merge_agg_double("returns").alias("returns"))
    return merged.select("sector", "n_returns", "active_symbols", *[
        F.when(F.col("n_returns") > 0, F.kll_sketch_get_quantile_double("returns", F.lit(q))).alias(name) for name, q in QUANTILES.items()])
