"""Time-series analytics over the merged bar history.

Windows are partitioned by symbol and ordered by date.  A symbol's history
holds at most one row per trading day, so every window partition is
bounded by the calendar, however often the symbol was fetched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barnacle.functions.numeric import round2
from barnacle.operators.ranking import dense_date_key, global_rank



def _by_date():
    """A symbol's rows in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def _whole_symbol():
    """All rows of a symbol."""
    return Window.partitionBy("symbol")

TREND_ORIGIN = dt.date(2000, 1, 1)
EXACT_CLOSE_LIMIT = 1e14


def _pct_change(new: Column, old: Column) -> Column:
    """r((new - old) / old * 100), NULL when either is NULL or ``old`` is 0."""
    return F.when(old != 0, round2(F.try_divide(new - old, old) * 100.0))


def close_to_close_returns(history: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Percent change of each close from the previous bar's close; ``keep`` names columns of the history to carry along."""
    prev_date = F.lag("date").over(_by_date())
    prev_close = F.lag("close").over(_by_date())
    columns = dict.fromkeys(["symbol", "date", "close", *(keep or [])])
    rows = history.select(*columns, prev_date.alias("prev_date"), prev_close.alias("prev_close"))
    return rows.select(
        "symbol", "date", *(keep or []), "prev_date", "prev_close",
        _pct_change(F.col("close"), F.col("prev_close")).alias("return_pct"),
    )


def moving_average_close(history: DataFrame, bars: int = 20, keep: list[str] | None = None) -> DataFrame:
    """Trailing mean of the non-NULL closes over the last ``bars`` rows (unrounded)."""
    frame = _by_date().rowsBetween(-(bars - 1), 0)
    enough = F.row_number().over(_by_date()) >= bars
    return history.select("symbol", "date", *(keep or []), F.when(enough, F.avg("close").over(frame)).alias(f"ma{bars}"))


def rolling_volatility(returns: DataFrame, bars: int = 20, keep: list[str] | None = None) -> DataFrame:
    """Trailing sample standard deviation of close-to-close returns over ``bars`` rows."""
    frame = _by_date().rowsBetween(-(bars - 1), 0)
    enough = (F.row_number().over(_by_date()) >= bars) & (F.count("return_pct").over(frame) >= 2)
    return returns.select(
        "symbol", "date", *(keep or []), F.when(enough, F.stddev_samp("return_pct").over(frame)).alias(f"vol{bars}")
    )


def max_drawdown(history: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall in close per symbol, with peak and trough dates."""
    closes = history.where(F.col("close").isNotNull()).select("symbol", "date", "close")
    peak = F.max("close").over(_by_date().rowsBetween(Window.unboundedPreceding, 0))
    # A peak of 0 leaves nothing to fall.
    with_peak = closes.withColumn("_peak", peak).withColumn(
        "_dd", F.coalesce(F.try_divide(F.col("_peak") - F.col("close"), F.col("_peak")) * 100.0, F.lit(0.0))
    )
    candidate = F.struct((-F.col("_dd")).alias("neg_dd"), F.col("date"), F.col("_peak"))
    worst = F.min(F.when(F.col("_dd").isNotNull(), candidate)).over(_whole_symbol())
    marked = with_peak.withColumn("_worst", worst)
    return marked.groupBy("symbol").agg(
        F.first(-F.col("_worst.neg_dd")).alias("max_drawdown_pct"),
        F.min(F.when(F.col("_peak") == F.col("_worst._peak"), F.col("date"))).alias("peak_date"),
        F.first(F.col("_worst.date")).alias("trough_date"),
    ).select("symbol", (F.col("max_drawdown_pct") + 0.0).alias("max_drawdown_pct"), "peak_date", "trough_date")


def new_52_week_highs(history: DataFrame) -> DataFrame:
    """Closes above every close of the preceding 364 days, for symbols with a year of history."""
    closes = history.where(F.col("close").isNotNull()).select("symbol", "date", "close")
    day = F.unix_date(F.col("date"))
    prior = Window.partitionBy("symbol").orderBy(day).rangeBetween(-364, -1)
    rows = closes.withColumn("prior_high", F.max("close").over(prior)).withColumn(
        "_first", F.min("date").over(_whole_symbol())
    )
    return rows.where(
        (F.col("_first") <= F.date_sub(F.col("date"), 365))
        & F.col("prior_high").isNotNull()
        & (F.col("close") > F.col("prior_high"))
    ).select("symbol", "date", "close", "prior_high")


def opening_gaps(history: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Bars that opened at least ``threshold`` percent away from the previous close."""
    prev_close = F.lag("close").over(_by_date())
    rows = history.select("symbol", "date", prev_close.alias("prev_close"), "open")
    gapped = rows.withColumn("gap_pct", _pct_change(F.col("open"), F.col("prev_close")))
    return gapped.where(F.col("gap_pct").isNotNull() & (F.abs(F.col("gap_pct")) >= threshold))


def monthly_close_return(history: DataFrame) -> DataFrame:
    """Month-over-month return from each month's last non-NULL close."""
    closes = history.where(F.col("close").isNotNull())
    monthly = closes.groupBy("symbol", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.max(F.struct("date", "close")).alias("_last")
    ).select("symbol", "year", "month", F.col("_last.close").alias("last_close"))
    by_month = Window.partitionBy("symbol").orderBy("year", "month")
    with_prev = monthly.withColumn("prev_close", F.lag("last_close").over(by_month))
    return with_prev.withColumn(
        "return_pct", _pct_change(F.col("last_close"), F.col("prev_close"))
    ).select("symbol", "year", "month", "last_close", "prev_close", "return_pct")


def weekly_returns(history: DataFrame) -> DataFrame:
    """Week-over-week return from each week's last non-NULL close; weeks start on Monday."""
    closes = history.where(F.col("close").isNotNull())
    weekly = closes.groupBy("symbol", F.trunc("date", "week").alias("week_start")).agg(
        F.max(F.struct("date", "close")).alias("_last")
    ).select("symbol", "week_start", F.col("_last.close").alias("last_close"))
    by_week = Window.partitionBy("symbol").orderBy("week_start")
    with_prev = weekly.withColumn("prev_close", F.lag("last_close").over(by_week))
    return with_prev.withColumn("return_pct", _pct_change(F.col("last_close"), F.col("prev_close")))


def momentum_deciles(history: DataFrame, k: int = 3) -> DataFrame:
    """Next-month return of companies grouped by how much they rose over the ``k`` months before.

    For month m the momentum is the last close of m-1 over that of m-1-k;
    calendar months without a close are not bridged.  Decile 10 is the strongest.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    monthly = monthly_close_return(history).select(
        "symbol", "year", "month", "last_close", (F.col("year") * 12 + F.col("month")).alias("_m"))
    by_month = Window.partitionBy("symbol").orderBy("_m")

    def months_ago(n: int) -> Column:
        return F.max("last_close").over(by_month.rangeBetween(-n, -n))

    taking_part = monthly.select("*", months_ago(1).alias("_before"), months_ago(1 + k).alias("_start")).where(
        (F.col("last_close") > 0) & (F.col("_before") > 0) & (F.col("_start") > 0))
    scored = taking_part.select("year", "month", (F.col("_before") / F.col("_start")).alias("_momentum"),
                                ((F.col("last_close") / F.col("_before") - 1.0) * 100.0).alias("_return"))
    month = Window.partitionBy("year", "month")
    weaker = F.rank().over(month.orderBy("_momentum")) - 1
    decile = F.floor(weaker * 10 / F.count(F.lit(1)).over(month)).cast("int") + 1
    return scored.select("year", "month", decile.alias("decile"), "_return").groupBy("year", "month", "decile").agg(
        F.count(F.lit(1)).alias("companies"), F.avg("_return").alias("mean_return_pct"))


def fetch_plan(history: DataFrame, listings: DataFrame, seconds_apart: int = 12, compact_days: int = 100) -> DataFrame:
    """When to request each listed company, and whether a compact response closes its gaps.

    A compact response holds the latest ``compact_days`` market dates, so a
    company with a missing date before them, or without bars, needs its full history.
    """
    market = dense_date_key(history.select("date").distinct(), "date", "_key")
    old = F.coalesce(market.agg(F.max("_key")).scalar(), F.lit(0)) - compact_days
    per_symbol = history.join(F.broadcast(market), "date").groupBy("symbol").agg(
        F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_bars"),
        F.count(F.when(F.col("_key") <= old, 1)).alias("_old_bars"))
    gaps = per_symbol.select(
        "symbol", (old + compact_days - F.col("_first") + 1 - F.col("_bars")).cast("bigint").alias("gap_days"),
        F.greatest(old - F.col("_first") + 1 - F.col("_old_bars"), F.lit(0)).cast("bigint").alias("old_gap_days"))
    ordered = global_rank(listings.select("position", "symbol"), "position", "request_no")
    compact = F.col("old_gap_days") == 0
    return ordered.join(gaps, "symbol", "left").select(
        "symbol", F.col("request_no").cast("bigint"),
        ((F.col("request_no") - 1) * seconds_apart).cast("bigint").alias("start_second"),
        "gap_days", "old_gap_days", F.when(compact, "compact").otherwise("full").alias("output_size"))


def yearly_summary(history: DataFrame) -> DataFrame:
    """Per symbol and year: bars, first and last date, first open, last close, range and volume."""
    return history.groupBy("symbol", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(F.struct("date", "open")).alias("_first"),
        F.max(F.struct("date", "close")).alias("_last"),
        F.max("high").alias("year_high"),
        F.min("low").alias("year_low"),
        F.sum("volume").alias("total_volume"),
    ).select(
        "symbol", "year", "bars", "first_date", "last_date",
        F.col("_first.open").alias("first_open"), F.col("_last.close").alias("last_close"),
        "year_high", "year_low", "total_volume",
    )


def bar_coverage(history: DataFrame) -> DataFrame:
    """Market dates between each symbol's first and last bar on which it has no bar.

    Market dates get dense keys in date order, so the number of market dates
    in [first, last] is a difference of keys.
    """
    market = dense_date_key(history.select("date").distinct(), "date", "_key")
    per_symbol = history.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("bars")
    )
    keyed = per_symbol.join(
        F.broadcast(market.select(F.col("date").alias("first_date"), F.col("_key").alias("_k1"))), "first_date"
    ).join(F.broadcast(market.select(F.col("date").alias("last_date"), F.col("_key").alias("_k2"))), "last_date")
    return keyed.select(
        "symbol", "first_date", "last_date", "bars",
        (F.col("_k2") - F.col("_k1") + 1 - F.col("bars")).cast("bigint").alias("missing_days"),
    )


def top_volume_days(history: DataFrame, top: int = 5) -> DataFrame:
    """Each symbol's ``top`` highest-volume days, ties at the boundary kept."""
    ranked = history.where(F.col("volume").isNotNull()).withColumn(
        "volume_rank", F.rank().over(Window.partitionBy("symbol").orderBy(F.desc("volume")))
    )
    return ranked.where(F.col("volume_rank") <= top).select(
        "symbol", "date", "volume", F.col("volume_rank").cast("int")
    )


def volume_weighted_close(history: DataFrame) -> DataFrame:
    """Exact volume-weighted mean close per symbol and month, 4 places half away from zero.

    A month with a close of :data:`EXACT_CLOSE_LIMIT` or more, which has no
    decimals to be exact about, gets the mean in double arithmetic.
    """
    rows = history.where(F.col("close").isNotNull() & F.col("volume").isNotNull())
    small = F.abs("close") < EXACT_CLOSE_LIMIT
    weighted = F.when(small, F.col("close")).cast("decimal(18,4)") * F.col("volume").cast("decimal(20,0)")
    sums = rows.groupBy("symbol", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum(weighted).cast("decimal(38,4)").alias("_num"), F.sum("volume").alias("volume"),
        F.count(F.when(~small, 1)).alias("_huge"), F.sum(F.col("close") * F.col("volume")).alias("_plain"),
    ).where(F.col("volume") > 0)
    scaled = (F.abs(F.col("_num")) * 10000).cast("decimal(38,0)")
    den = F.col("volume").cast("decimal(38,0)")
    twice = (scaled * 2 + den).cast("decimal(38,0)")
    q = ((twice - twice % (den * 2)) / (den * 2)).cast("decimal(38,0)")
    exact = F.signum(F.col("_num")) * q.cast("double") / 10000.0 + 0.0
    vwap = F.when(F.col("_huge") > 0, F.col("_plain") / F.col("volume")).otherwise(exact)
    return sums.select("symbol", "year", "month", "volume", vwap.alias("vwap"))


def approx_range_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily range per symbol."""
    rows = history.where(F.col("daily_range").isNotNull())
    q = F.percentile_approx("daily_range", [0.5, 0.9], accuracy)
    return rows.groupBy("symbol").agg(F.count("daily_range").alias("n_bars"), q.alias("_q")).select(
        "symbol", "n_bars", F.col("_q")[0].alias("p50_range"), F.col("_q")[1].alias("p90_range")
    )


def approx_active_symbols(history: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct symbols with a bar in each calendar month (HyperLogLog++)."""
    return history.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.approx_count_distinct("symbol", rsd).alias("active_symbols")
    )


def return_trend_fit(history: DataFrame) -> DataFrame:
    """Least-squares growth rate of log close against calendar days, per year and in percent."""
    rows = history.where(F.col("close") > 0).select(
        "symbol",
        F.datediff(F.col("date"), F.lit(TREND_ORIGIN)).cast("double").alias("_x"),
        F.ln("close").alias("_y"),
    )
    fit = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count_distinct("_x").alias("_dates"),
        F.regr_slope(F.col("_y"), F.col("_x")).alias("_slope"),
    ).where((F.col("n_bars") >= 2) & (F.col("_dates") >= 2))
    per_year = F.col("_slope") * 365.0
    return fit.select(
        "symbol", "n_bars", per_year.alias("slope_per_year"), ((F.exp(per_year) - 1.0) * 100.0).alias("growth_pct")
    )


def return_anomalies(history: DataFrame, sigmas: float = 4.0) -> DataFrame:
    """Days whose percent change lies more than ``sigmas`` sample deviations from the symbol's mean."""
    rows = history.where(F.col("daily_change_pct").isNotNull())
    m = F.avg("daily_change_pct").over(_whole_symbol())
    s = F.stddev_samp("daily_change_pct").over(_whole_symbol())
    scored = rows.select("symbol", "date", "daily_change_pct", m.alias("_m"), s.alias("_s"))
    dev = F.col("daily_change_pct") - F.col("_m")
    return scored.where((F.col("_s") > 0) & (F.abs(dev) > sigmas * F.col("_s"))).select(
        "symbol", "date", "daily_change_pct", (dev / F.col("_s")).alias("z_score")
    )


def split_adjusted_history(history: DataFrame, largest: int = 20, tolerance: float = 0.05) -> DataFrame:
    """Prices and volumes of all bars as if every later stock split had already happened.

    A bar starts a split of n to 1 (or 1 to n) if it opens at about an n-th (or
    n times) of the close on the market date just before, for a whole n from 2
    to ``largest``.  A company without a bar on that date starts none.
    """
    market = history.select("date").distinct()
    # One row per trading date, so the calendar bounds both this window and the broadcast.
    before = market.select("date", F.lag("date").over(Window.partitionBy(F.lit(0)).orderBy("date")).alias("_before"))
    last = {c: F.lag(c).over(_by_date()) for c in ("date", "close")}
    rows = history.select("symbol", "date", "open", "high", "low", "close", "volume", last["date"].alias("_last"), last["close"].alias("_close"))
    x = F.greatest(F.try_divide("_close", "open"), F.try_divide("open", "_close"))
    n = F.floor(x + 0.5).cast("double")
    split = (F.col("open") > 0) & (F.col("_close") > 0) & (F.col("_last") == F.col("_before")) & n.between(2, largest) & (F.abs(x / n - 1) <= tolerance)
    ratio = F.when(split, F.when(F.col("_close") > F.col("open"), n).otherwise(1 / n)).otherwise(1.0)
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.join(F.broadcast(before), "date").withColumn("split_ratio", ratio)
    factored = marked.withColumn("_factor", F.coalesce(F.product("split_ratio").over(later), F.lit(1.0)))
    prices = [(F.col(c) / F.col("_factor")).alias(f"adj_{c}") for c in ("open", "high", "low", "close")]
    return factored.select("symbol", "date", "split_ratio", *prices, (F.col("volume") * F.col("_factor")).alias("adj_volume"))
