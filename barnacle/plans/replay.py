"""Reports as they would have looked in the past, from what had landed by then.

A company's current document changes at most once a month here, so each
document is unnested once and summed up in one row.  Those rows, not the bars,
are repeated for the months in which their document was current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barnacle import schemas as S
from barnacle.functions.dates import utc_date
from barnacle.functions.numeric import mean_parts, merged_mean
from barnacle.operators.latest import latest_per_key
from barnacle.plans.bars import checked_documents, typed_entries
from barnacle.plans.star import dim_company
from barnacle.session import bounded_broadcast, ensure_checkpoint_dir
from barnacle.sources.documents import decode, entries, one_copy, spread, triage


def documents_by_month(triaged: DataFrame) -> DataFrame:
    """symbol, doc_id, status and the months (``first`` to ``last``) at whose end a document was the current one.

    Months are counted from year 0.  Failed fetches are never current, but the
    newest of all landings ends the last month.
    """
    landed = utc_date(F.col("landed_at"))
    dated = triaged.withColumn("first", F.year(landed) * 12 + F.month(landed) - 1)
    newest = dated.agg(F.max("first")).scalar()
    accepted = dated.where(F.col("status").isin(*S.ACCEPTED_STATUSES))
    monthly = latest_per_key(accepted, ["symbol", "first"], ["fetched_at", "doc_id"], ["status"])
    # One row per symbol and month, so a window holds no more rows than there are months.
    in_order = Window.partitionBy("symbol").orderBy("first")
    current = monthly.select(
        "symbol", "first", F.max(F.struct("fetched_at", "doc_id", "status")).over(in_order).alias("_document"),
        F.lead("first").over(in_order).alias("_next"))
    return current.select(
        "symbol", "_document.doc_id", "_document.status", "first", F.coalesce(F.col("_next") - 1, newest).alias("last"))


def sector_report_replay(quote_documents: DataFrame, listings: DataFrame, sector_map: DataFrame) -> DataFrame:
    """The sector report as a refresh at the end of every month would have shown it.

    A document counts from the month in which it landed.  Stops, like daily
    bars, on a faulty document that was current at the end of some month.
    """
    ensure_checkpoint_dir(quote_documents.sparkSession)
    periods = documents_by_month(triage(quote_documents).checkpoint()).where(F.col("status") == S.OK)
    periods = periods.join(listings.select("symbol").distinct(), "symbol", "left_semi").checkpoint()
    used = bounded_broadcast(periods.select("doc_id").distinct())
    documents = one_copy(quote_documents.join(used, "doc_id", "left_semi"))
    cells = entries(checked_documents(decode(spread(documents), ["doc_id"])), ["doc_id"])
    sums = typed_entries(cells, ["doc_id"]).groupBy("doc_id").agg(
        mean_parts(F.col("daily_change_pct"), 2).alias("_pct"), mean_parts(F.col("close"), 4).alias("_close"))
    # A symbol listed twice belongs to its first company.
    sectors = dim_company(listings, sector_map).groupBy("symbol").agg(F.min_by("sector", "symbol_id").alias("sector"))
    months = periods.join(sums, "doc_id").join(sectors, "symbol").withColumn("_month", F.explode(F.sequence("first", "last")))
    return months.groupBy("_month", "sector").agg(
        F.count(F.lit(1)).alias("num_companies"),
        merged_mean(F.col("_pct"), 3, 2).alias("avg_daily_return_pct"),
        merged_mean(F.col("_close"), 2, 4).alias("avg_close_price"),
    ).select(
        F.floor(F.col("_month") / 12).cast("int").alias("year"), (F.col("_month") % 12 + 1).cast("int").alias("month"),
        "sector", "num_companies", "avg_daily_return_pct", "avg_close_price",
    ).orderBy("year", "month", "sector")
