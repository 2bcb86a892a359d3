"""Rendezvous hashing of records over weighted shards, with built-in expressions only.

Every shard draws a score from the record's key; the highest score wins.  A
new shard changes no other score, so it only takes records into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to; shards get keys in proportion to their weights.

    The draw u in (0, 1) gives the score -weight / ln(u).  Equal keys share a
    shard, null keys count as one key, and a shard of weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    name = F.coalesce(key.cast("string"), F.lit(""))

    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 11) + 0.5) / 2.0**53
        return F.struct((F.lit(-float(weight)) / F.log(draw)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(df: DataFrame, shard: str, slot: str = "slot", buckets: int = 1024) -> DataFrame:
    """Numbers the rows of each shard from 0 without gaps, in column ``slot``.

    A shard is never sorted as a whole: rows fall into ``buckets`` hash buckets
    of the shard, are numbered there, and get the count of the buckets before
    theirs added.  Those counts, at most shards times buckets, are broadcast.
    """
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    # Rows travel as one column, so that no name can clash.
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"), F.col(shard).alias("_own"), spread.alias("_hash")).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    counts = rows.groupBy(F.col("_own").alias("_shard"), F.col("_bucket").alias("_before")).count()
    earlier = Window.partitionBy("_shard").orderBy("_before").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_shard", "_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_own", "_bucket").orderBy("_hash")) - 1
    numbered = rows.withColumn("_within", within).join(
        F.broadcast(offsets), F.col("_own").eqNullSafe(F.col("_shard")) & (F.col("_bucket") == F.col("_before"))
    )
    kept = [F.col(f"_row.`{c}`") for c in df.columns if c.lower() != slot.lower()]
    return numbered.select(*kept, (F.col("_offset") + F.col("_within")).alias(slot))
