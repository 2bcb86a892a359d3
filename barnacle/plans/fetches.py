"""What was known of a company when it was requested, and what the response added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barnacle import schemas as S
from barnacle.functions.dates import parse_date_key
from barnacle.operators.prefix import max_before
from barnacle.plans.history import bar_versions
from barnacle.session import bounded_broadcast
from barnacle.sources.documents import decode, requests, spread
from barnacle.sources.landing import file_symbol


def bars_known_at_fetch(quote_documents: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per document of a listed symbol: the newest bar known just before its fetch, and how many later days it has.

    Once a date has a bar it keeps one, so the newest known date is the
    greatest that landed before, and its current version the last that began
    before.  Both come from one running maximum, which is split by symbol and
    day: a symbol fetched far more often than others is spread over tasks.
    """
    bar = F.struct("date", "valid_from", "close", "source_doc_id")
    landed = bar_versions(quote_documents, listings).groupBy("symbol", "valid_from").agg(F.max(bar).alias("bar"))
    listed = bounded_broadcast(listings.select("symbol").distinct())
    fetches = requests(quote_documents).join(listed, "symbol", "left_semi")
    events = landed.select("symbol", F.col("valid_from").alias("instant"), "bar").unionByName(
        fetches.select("symbol", F.col("fetched_at").alias("instant"), "doc_id"), allowMissingColumns=True)
    known = max_before(events, "symbol", "instant", F.col("bar"), "known").where("doc_id IS NOT NULL")

    rows = spread(quote_documents).join(
        listed.withColumnRenamed("symbol", "_listed"), file_symbol(F.col("file_path")) == F.col("_listed"), "left_semi")
    days = F.array_distinct(F.transform("series_keys", parse_date_key))
    series = decode(rows, ["doc_id"], with_series=False).where(F.col("status") == S.OK).select("doc_id", days.alias("days"))
    later = F.filter("days", lambda d: F.col("known.date").isNull() | (d > F.col("known.date")))
    new = known.join(series, "doc_id", "left").select(
        "doc_id", "symbol", F.col("instant").alias("fetched_at"), F.col("known.date").alias("known_date"),
        F.col("known.close").alias("known_close"), F.col("known.source_doc_id").alias("known_doc_id"),
        F.coalesce(F.array_size(later), F.lit(0)).cast("bigint").alias("new_bars"))
    # Repeated deliveries of a document have the same series.
    return new.dropDuplicates(["doc_id"])
