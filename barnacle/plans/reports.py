"""Warehouse reports over the star schema.

Every report aggregates with partial (map-side) aggregation, joins the
dimensions by broadcast and skips the date dimension when it needs no
calendar attribute.  Rounded means use the exact decimal formula of
:func:`barnacle.functions.numeric.exact_mean`; top-k filters use ranking
windows that Spark pre-limits inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barnacle.functions.dates import days_between
from barnacle.functions.numeric import exact_mean
from barnacle.plans.star import Star, star_facts



def _pct():
    return F.col("daily_change_pct")


def pct_mean(places: int = 3):
    """Mean daily percent change (two-decimal inputs) to ``places`` places."""
    return exact_mean(_pct(), places, 2)


def close_mean(places: int = 2):
    """Mean close (four-decimal prices) to ``places`` places."""
    return exact_mean(F.col("close"), places, 4)


def newest_date(star: Star):
    """Scalar subquery: the greatest full_date of the date dimension."""
    return star.dim_date.agg(F.max("full_date")).scalar()


def newest_date_id(star: Star):
    """Scalar subquery: the key of the newest date (keys are dense in date order)."""
    return star.dim_date.agg(F.max("date_id")).scalar()


def latest_close(star: Star) -> DataFrame:
    """Each company's close on the warehouse's newest date, highest first.

    One date for all companies, so a company without a bar that day is absent.
    The filter is on the fact's own date key, so it reaches the fact scan and
    skips row groups of stored facts, which are sorted by date key.
    """
    newest = star.fact.where(F.col("date_id") == newest_date_id(star))
    facts = star_facts(Star(star.dim_company, star.dim_date, newest, star.listings, star.listing_rows))
    return facts.select(
        "symbol", "company_name", F.col("full_date").alias("latest_date"),
        F.col("close").alias("latest_close"),
    ).orderBy(F.desc_nulls_last("latest_close"), "symbol")


def monthly_returns(star: Star) -> DataFrame:
    """Plain mean of daily percent changes (3 places) and mean close (2) per company and month."""
    return star_facts(star).groupBy("symbol", "year", "month").agg(
        pct_mean().alias("avg_daily_return_pct"), close_mean().alias("avg_close")
    ).orderBy("symbol", "year", "month")


def returns_cube(star: Star) -> DataFrame:
    """Mean daily percent change and mean close by all levels of company (all, sector, symbol) and period (all, year, month).

    The level columns tell a subtotal from a group, so a NULL is never both.
    """
    companies = {"all": [], "sector": ["sector"], "symbol": ["sector", "symbol"]}
    periods = {"all": [], "year": ["year"], "month": ["year", "month"]}
    sets = [[F.col(x) for x in (*c, *p)] for c in companies.values() for p in periods.values()]

    def level(fine: str, coarse: str):
        return F.when(F.grouping(fine) == 0, fine).when(F.grouping(coarse) == 0, coarse).otherwise("all")

    return star_facts(star).groupingSets(sets, "sector", "symbol", "year", "month").agg(
        level("symbol", "sector").alias("company_level"), level("month", "year").alias("period_level"),
        F.count(F.lit(1)).alias("facts"), pct_mean().alias("avg_daily_return_pct"), close_mean().alias("avg_close"),
    ).select("company_level", "period_level", "sector", "symbol", "year", "month", "facts", "avg_daily_return_pct", "avg_close")


def volatility_ranking(star: Star) -> DataFrame:
    """Mean range, mean absolute percent change and largest range per company."""
    facts = star_facts(star, with_dates=False)
    return facts.groupBy("symbol_id", "symbol", "company_name").agg(
        exact_mean(F.col("daily_range"), 2, 2).alias("avg_daily_range"),
        exact_mean(F.abs(_pct()), 2, 2).alias("avg_abs_change_pct"),
        F.max("daily_range").alias("max_single_day_range"),
    ).select(
        "symbol", "company_name", "avg_daily_range", "avg_abs_change_pct", "max_single_day_range"
    ).orderBy(F.desc_nulls_last("avg_abs_change_pct"), "symbol")


def best_day(star: Star) -> DataFrame:
    """Every day on which a company reached its greatest percent change (ties kept)."""
    facts = star_facts(star).where(_pct().isNotNull())
    top = Window.partitionBy("symbol_id").orderBy(F.desc("daily_change_pct"))
    best = facts.withColumn("_rank", F.rank().over(top)).where(F.col("_rank") == 1)
    return best.select(
        "symbol", F.col("full_date").alias("best_day"), F.col("daily_change_pct").alias("pct_gain")
    ).orderBy(F.desc("pct_gain"), "symbol", "best_day")


def sector_performance(star: Star) -> DataFrame:
    """Per sector: companies with facts, mean daily percent change and mean close, by fact."""
    facts = star_facts(star, with_dates=False)
    return facts.groupBy("sector").agg(
        F.count_distinct("symbol").alias("num_companies"),
        pct_mean().alias("avg_daily_return_pct"),
        close_mean().alias("avg_close_price"),
    ).orderBy(F.desc_nulls_last("avg_daily_return_pct"), "sector")


def monthly_winner(monthly: DataFrame) -> DataFrame:
    """Companies with the best mean daily percent change of each month (ties kept)."""
    ranked = monthly.where(F.col("avg_daily_return_pct").isNotNull()).withColumn(
        "_rank",
        F.rank().over(Window.partitionBy("year", "month").orderBy(F.desc("avg_daily_return_pct"))),
    )
    return ranked.where(F.col("_rank") == 1).select(
        "year", "month", "symbol", "avg_daily_return_pct"
    ).orderBy("year", "month", "symbol")


def sector_monthly_returns(star: Star) -> DataFrame:
    """Per sector and month: companies with facts and mean daily percent change by fact."""
    return star_facts(star).groupBy("sector", "year", "month").agg(
        F.count_distinct("symbol").alias("num_companies"), pct_mean().alias("avg_daily_return_pct")
    ).orderBy("sector", "year", "month")


def quarterly_returns(star: Star) -> DataFrame:
    """Per company and calendar quarter: bars, mean daily percent change and mean close."""
    return star_facts(star).groupBy("symbol", "year", "quarter").agg(
        F.count(F.lit(1)).alias("bars"), pct_mean().alias("avg_daily_return_pct"),
        close_mean().alias("avg_close"),
    ).orderBy("symbol", "year", "quarter")


def month_end_closes(star: Star) -> DataFrame:
    """Closes on calendar month-end dates present in the warehouse."""
    facts = star_facts(star).where(F.col("is_month_end") == 1)
    return facts.select("symbol", F.col("full_date").alias("date"), "close").orderBy("date", "symbol")


def stale_symbols(star: Star) -> DataFrame:
    """Companies with facts but none on the newest date, and how far behind they are."""
    newest = newest_date(star)
    last = star_facts(star).groupBy("symbol").agg(F.max("full_date").alias("last_date"))
    return last.where(F.col("last_date") < newest).select(
        "symbol", "last_date", days_between(newest, F.col("last_date")).alias("days_behind")
    ).orderBy("symbol")


def biggest_movers(star: Star, top: int = 3) -> DataFrame:
    """The ``top`` biggest gainers and losers by percent change on each date (ties kept)."""
    facts = star_facts(star).where(_pct().isNotNull()).select(
        F.col("full_date").alias("date"), "symbol", "daily_change_pct"
    )
    sides = []
    for side, order in (("gainer", F.desc("daily_change_pct")), ("loser", F.asc("daily_change_pct"))):
        ranked = facts.withColumn("mover_rank", F.rank().over(Window.partitionBy("date").orderBy(order)))
        sides.append(
            ranked.where(F.col("mover_rank") <= top).select(
                "date", F.lit(side).alias("side"), "symbol", "daily_change_pct",
                F.col("mover_rank").cast("int"),
            )
        )
    return sides[0].unionByName(sides[1]).orderBy("date", "side", "mover_rank", "symbol")


def sector_index_series(star: Star) -> DataFrame:
    """Equal-weighted daily sector index: mean percent change of member facts, 3 places."""
    facts = star_facts(star).where(_pct().isNotNull())
    return facts.groupBy("sector", F.col("full_date").alias("date")).agg(
        F.count(F.lit(1)).alias("members"), pct_mean().alias("index_pct")
    ).orderBy("sector", "date")


def sector_breadth(star: Star) -> DataFrame:
    """Advancing, declining and unchanged companies per sector and date."""
    change = F.col("daily_change")
    return star_facts(star).groupBy("sector", F.col("full_date").alias("date")).agg(
        F.count(F.when(change > 0, 1)).alias("advancers"),
        F.count(F.when(change < 0, 1)).alias("decliners"),
        F.count(F.when(change == 0, 1)).alias("unchanged"),
    ).orderBy("sector", "date")


def sector_correlation(star: Star, min_days: int = 20) -> DataFrame:
    """Pearson correlation of each company's daily percent change with its sector index.

    The index is computed with a window over (sector, date), so facts are
    shuffled once for it and once per symbol, never joined back.
    """
    facts = star_facts(star).where(_pct().isNotNull())
    day = Window.partitionBy("sector", "full_date")
    paired = facts.withColumn("index_pct", exact_mean(_pct(), 3, 2, over=day))
    stats = paired.groupBy("symbol", "sector").agg(
        F.count(F.lit(1)).alias("n_days"), F.covar_pop(_pct(), "index_pct").alias("_together"),
        (F.stddev_pop(_pct()) * F.stddev_pop("index_pct")).alias("_apart"),
    )
    # NULL where either side never changes.
    stats = stats.select("symbol", "sector", "n_days", F.try_divide("_together", "_apart").alias("correlation"))
    return stats.where(F.col("n_days") >= min_days).orderBy("symbol")


def approx_sector_return_percentiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of daily percent change per sector.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    sector with most of the facts is still reduced before the shuffle.
    """
    facts = star_facts(star, with_dates=False).where(_pct().isNotNull())
    q = F.percentile_approx(_pct(), [0.05, 0.5, 0.95], accuracy)
    return facts.groupBy("sector").agg(F.count(_pct()).alias("n_facts"), q.alias("_q")).select(
        "sector", "n_facts", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    ).orderBy("sector")
