"""Gaps in the bar history, and how many companies miss the same days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barnacle.operators.ranking import dense_date_key
from barnacle.session import ensure_checkpoint_dir


def _runs(history: DataFrame, market: DataFrame) -> DataFrame:
    """Per gap: symbol, the keys ``a`` and ``b`` of its first and last missing market date, and the next gap's ``a``."""
    by_date = Window.partitionBy("symbol").orderBy("k")
    keyed = history.select("symbol", "date").join(F.broadcast(market), "date").select("symbol", "k")
    gaps = keyed.select("symbol", (F.col("k") + 1).alias("a"), (F.lead("k").over(by_date) - 1).alias("b")).where("a <= b")
    return gaps.withColumn("next_a", F.lead("a").over(Window.partitionBy("symbol").orderBy("a")))


def market_gaps_overlap(history: DataFrame) -> DataFrame:
    """Every run of market dates that a symbol misses, with the numbers of others that miss some or all of them.

    No two gaps are compared.  Equal gaps become one row with a count, as a
    day without data makes as many as there are companies; the calendar
    bounds the rows that are left.  Another symbol shares a day with a gap if
    one of its own gaps overlaps it.  Overlapping gaps are all but those that
    end before or begin after; of each symbol they are neighbours, so taking
    away the pairs of neighbours that both overlap counts each symbol once.
    """
    ensure_checkpoint_dir(history.sparkSession)
    market = dense_date_key(history.select("date").distinct(), "date", "k").checkpoint()
    gaps = _runs(history, market).checkpoint()
    same = gaps.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    # Each missing date of every different gap.
    dates = same.select("a", "b", "n", F.explode(F.sequence("a", "b")).alias("k"))

    # Gaps that begin no later than a and end no earlier than b cover date a and end at b or after.
    by_end = Window.partitionBy("k").orderBy(F.desc("b"))
    covering = dates.groupBy("k", "b").agg(F.sum("n").alias("n")).select(
        F.col("k").alias("a"), "b", F.sum("n").over(by_end).alias("throughout"))

    # Neighbouring gaps of a symbol both overlap a..b if the first ends at a or after and the next begins by b.
    pairs = gaps.where("next_a IS NOT NULL").groupBy(F.col("next_a").alias("k"), F.col("b").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    asked = dates.select("k", F.col("a").alias("at"), F.lit(0).alias("n"), "a", "b").unionByName(pairs, allowMissingColumns=True)
    from_end = Window.partitionBy("k").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    twice = asked.withColumn("m", F.sum("n").over(from_end)).where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("m").alias("twice"))

    # One row per market date, so these windows are bounded by the calendar.
    ends = market.select("k").join(same.groupBy(F.col("b").alias("k")).agg(F.sum("n").alias("ended")), "k", "left").join(
        same.groupBy(F.col("a").alias("k")).agg(F.sum("n").alias("begun")), "k", "left")
    up_to = Window.orderBy("k")
    so_far = ends.select("k", F.coalesce(F.sum("ended").over(up_to.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                         F.coalesce(F.sum("begun").over(up_to), F.lit(0)).alias("begun"))
    counted = same.join(covering, ["a", "b"]).join(twice, ["a", "b"]).join(
        F.broadcast(so_far.select(F.col("k").alias("a"), "before")), "a").join(
        F.broadcast(so_far.select(F.col("k").alias("b"), "begun")), "b").select(
        "a", "b", (F.col("begun") - F.col("before") - F.col("twice") - 1).alias("also_missing"),
        (F.col("throughout") - 1).alias("missing_throughout"))
    first, last = (market.select(F.col("k").alias(k), F.col("date").alias(name)) for k, name in (("a", "first_missing"), ("b", "last_missing")))
    named = counted.join(F.broadcast(first), "a").join(F.broadcast(last), "b")
    return gaps.join(named, ["a", "b"]).select(
        "symbol", "first_missing", "last_missing", (F.col("b") - F.col("a") + 1).cast("bigint").alias("missing_days"),
        F.col("also_missing").cast("bigint"), F.col("missing_throughout").cast("bigint"))
