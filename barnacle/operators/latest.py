"""Pick one row per key by a total order, with map-side pre-aggregation.

``max(struct(order..., payload...))`` is an ordinary aggregate, so Spark
reduces each key inside every map task before the shuffle: a key that holds
a third of all rows still sends at most one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: list[str], order: list[str], payload: list[str], oldest: bool = False
) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or smallest) ``order`` tuple.

    Returns ``keys + order + payload`` columns.  ``order`` should make the
    choice unique (for example fetched_at, then doc_id); NULL sorts lowest.
    """
    packed = F.struct(*[F.col(c) for c in order + payload])
    pick = F.min(packed) if oldest else F.max(packed)
    picked = df.groupBy(*keys).agg(pick.alias("_pick"))
    return picked.select(*keys, *[F.col("_pick").getField(c).alias(c) for c in order + payload])
