"""The star schema: company and date dimensions around the price fact table.

Both dimensions are small by nature: one row per configured company and one
per observed trading date (bounded by the calendar).  They are joined to the
facts by broadcast, so the fact rows are never shuffled to get their keys.
Keys are dense ranks within one load, so the three tables are always built
and replaced together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barnacle.functions.dates import is_month_end, quarter_of, weekday_name
from barnacle.operators.ranking import dense_date_key, global_rank
from barnacle.session import bounded_broadcast

UNKNOWN_SECTOR = "Unknown"


@dataclass(frozen=True)
class Star:
    """One consistent load of the warehouse."""

    dim_company: DataFrame
    dim_date: DataFrame
    fact: DataFrame
    listings: DataFrame
    listing_rows: int | None = None


def dim_company(listings: DataFrame, sector_map: DataFrame) -> DataFrame:
    """One row per listings row; symbol_id is the 1-based rank of position (list order),
    sector the exactly matching sector_map entry or Unknown."""
    with_sector = listings.join(sector_map.select("symbol", "sector"), "symbol", "left")
    keyed = global_rank(with_sector, "position", "symbol_id")
    return keyed.select(
        F.col("symbol_id").cast("int"),
        "symbol",
        "company_name",
        F.coalesce(F.col("sector"), F.lit(UNKNOWN_SECTOR)).alias("sector"),
    )


def dim_date(dates: DataFrame) -> DataFrame:
    """One row per distinct date of ``dates.date``, keyed 1..n in date order, with
    calendar attributes."""
    distinct = dates.select(F.col("date").alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    keyed = dense_date_key(distinct, "full_date", "date_id")
    d = F.col("full_date")
    return keyed.select(
        F.col("date_id").cast("int"),
        "full_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        quarter_of(d).alias("quarter"),
        weekday_name(d).alias("day_of_week"),
        is_month_end(d).alias("is_month_end"),
    )


def fact_table(
    bars: DataFrame, companies: DataFrame, dates: DataFrame, listings: DataFrame, listing_rows: int | None = None
) -> DataFrame:
    """One row per bar with its date_id and symbol_id and the eight measures.

    dim_date has at most one row per calendar day, so it is broadcast as is;
    dim_company is broadcast when the company list proves it small.  A symbol
    listed twice has two companies; its facts belong to the first.
    """
    date_keys = F.broadcast(dates.select("date_id", F.col("full_date").alias("date")))
    first = companies.groupBy("symbol").agg(F.min("symbol_id").alias("symbol_id"))
    company_keys = bounded_broadcast(first, probe=listings, known_rows=listing_rows)
    keyed = bars.join(date_keys, "date", "left").join(company_keys, "symbol", "left")
    return keyed.select(
        "date_id", "symbol_id", "open", "high", "low", "close", "volume",
        "daily_change", "daily_change_pct", "daily_range",
    )


def build_star(bars: DataFrame, listings: DataFrame, sector_map: DataFrame, listing_rows: int | None = None) -> Star:
    """Dimensions and facts of one load, from the bars and the company list."""
    companies = dim_company(listings, sector_map)
    dates = dim_date(bars)
    fact = fact_table(bars, companies, dates, listings, listing_rows)
    return Star(companies, dates, fact, listings, listing_rows)


def star_facts(star: Star, with_dates: bool = True) -> DataFrame:
    """Facts joined to their company (and, optionally, date) attributes.

    Reports that need no calendar attribute skip the date join.
    """
    companies = bounded_broadcast(star.dim_company, probe=star.listings, known_rows=star.listing_rows)
    joined = star.fact.join(companies, "symbol_id", "inner")
    if with_dates:
        joined = joined.join(F.broadcast(star.dim_date), "date_id", "inner")
    return joined


FLAT_COLUMNS = [
    "date", "symbol", "company_name", "sector", "year", "month", "quarter", "day_of_week",
    "open", "high", "low", "close", "volume", "daily_change", "daily_change_pct", "daily_range",
]


def flat_rows(star: Star) -> DataFrame:
    """The sixteen flat-view columns, unordered (for jobs that aggregate them)."""
    joined = star_facts(star).withColumnRenamed("full_date", "date")
    return joined.select(*FLAT_COLUMNS)


def flat_view(star: Star) -> DataFrame:
    """The sixteen-column flat dataset behind the dashboard, ordered by date, symbol."""
    return flat_rows(star).orderBy("date", "symbol")
