"""Running maximum over strictly earlier rows, split so no key sits in one task.

For every row, :func:`max_before` finds the greatest value among rows of the
same key whose ordering instant is strictly earlier.  A plain window
partitioned by key would send all rows of a hot key to one task.  Here the
rows are split by (key, UTC day of the instant): each day is scanned by its
own window, and the maximum of all earlier days is carried in from a small
per-(key, day) summary whose rows are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barnacle.functions.dates import utc_date


def max_before(df: DataFrame, key: str, instant: str, value: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: max of ``value`` over rows with the same ``key`` and an
    earlier ``instant`` (NULL when there is none)."""
    micros = F.unix_micros(F.col(instant))
    rows = df.withColumn("_pm_value", value).withColumn("_pm_t", micros).withColumn(
        "_pm_day", utc_date(F.col(instant))
    )
    # Within one (key, day): rows of strictly smaller instant.
    same_day = (
        Window.partitionBy(key, "_pm_day").orderBy("_pm_t").rangeBetween(Window.unboundedPreceding, -1)
    )
    local = rows.withColumn("_pm_local", F.max("_pm_value").over(same_day))
    # Per (key, day) summary, then the maximum over all earlier days of the key.
    daily = rows.groupBy(key, "_pm_day").agg(F.max("_pm_value").alias("_pm_day_max"))
    earlier_days = Window.partitionBy(key).orderBy("_pm_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = daily.select(key, "_pm_day", F.max("_pm_day_max").over(earlier_days).alias("_pm_carry"))
    joined = local.join(carry, [key, "_pm_day"], "left")
    best = F.greatest(F.col("_pm_local"), F.col("_pm_carry"))
    return joined.withColumn(out_col, best).drop("_pm_value", "_pm_t", "_pm_day", "_pm_local", "_pm_carry")
