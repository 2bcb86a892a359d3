"""Watching the landing stream: periods of failing requests, and companies that fall silent.

Each micro-batch appends the few columns that matter of its own rows to a log.
What the log says does not depend on batches, repeats or arrival order, so
late rows count fully and a restart neither loses nor repeats anything.
Long logs are summarised before they are put in order: rows that are surely
part of one period, or of no silence, become one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barnacle import schemas as S
from barnacle.sources.documents import decode
from barnacle.streaming.landing import landing_stream, read_or_none, run_to_end

TRANSIENT = (S.RATE_LIMITED, S.HTTP_ERROR)
FAILURES = "doc_id BIGINT, symbol STRING, fetched_at TIMESTAMP"
LANDINGS = "symbol STRING, landed_at TIMESTAMP"
_DAY = 86_400_000_000


def outages(failures: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Periods of failures of which none comes more than ``gap_minutes`` after the one before it.

    Failures within one slot of that length always belong together.  Slots,
    whose number the calendar bounds, are put in order instead of failures.
    """
    gap = gap_minutes * 60_000_000
    once = failures.dropDuplicates(["doc_id"]).select("symbol", F.unix_micros("fetched_at").alias("t"))
    slots = once.groupBy(F.floor(F.col("t") / gap).alias("slot"), "symbol").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n"))
    bounds = slots.groupBy("slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = bounds.select("slot", begins.cast("int").alias("begins")).select("slot", F.sum("begins").over(in_order).alias("outage"))
    return slots.join(F.broadcast(numbered), "slot").groupBy("outage").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("n").alias("failures"), F.count_distinct("symbol").alias("symbols")).drop("outage")


def polling_outages(spark: SparkSession, landing_path: str, out_dir: str, gap_minutes: int = 60, files_per_batch: int | None = None) -> DataFrame:
    """Stream landed documents and return the :func:`outages` among all failed calls and refusals so far."""
    log = f"{out_dir}/failures"

    def handle(batch: DataFrame, batch_id: int) -> None:
        statuses = decode(batch, ["doc_id", "fetched_at"], with_series=False)
        statuses.where(F.col("status").isin(*TRANSIENT)).select("doc_id", "symbol", "fetched_at").write.mode("append").parquet(log)

    stream = landing_stream(spark, landing_path, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoints/failures")
    stored = read_or_none(spark, log, FAILURES)
    return outages(stored if stored is not None else spark.createDataFrame([], FAILURES), gap_minutes)


def silences(landings: DataFrame, now_micros: int | None, days: int = 30) -> DataFrame:
    """Symbols without a landing for ``days`` after their last one, up to ``now_micros``: one row per silence.

    No silence of a day or more lies between landings of one day, so only the
    first and the last of each day are put in order.
    """
    if days < 1:
        raise ValueError("a silence lasts at least a day")
    t = F.unix_micros("landed_at")
    daily = landings.groupBy("symbol", F.floor(t / _DAY).alias("day")).agg(F.min(t).alias("first"), F.max(t).alias("last"))
    after = F.lead("first").over(Window.partitionBy("symbol").orderBy("day"))
    alert = F.col("last") + days * _DAY
    return daily.select("symbol", "last", after.alias("after"), alert.alias("alert")).where(
        (F.col("alert") <= F.lit(now_micros)) & (F.col("after").isNull() | (F.col("after") > F.col("alert")))
    ).select("symbol", F.timestamp_micros("last").alias("last_landed_at"), F.timestamp_micros("alert").alias("alert_at"))


def stalled_symbols(spark: SparkSession, landing_path: str, listings: DataFrame, out_dir: str, days: int = 30, files_per_batch: int | None = None) -> DataFrame:
    """Stream landed documents and return one alert for each of the :func:`silences` of listed symbols so far.

    The clock is the latest landing of any document.
    """
    log, clock = f"{out_dir}/landings", f"{out_dir}/clock"

    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = decode(batch, ["landed_at"], with_series=False).where(F.col("status") == S.OK)
        usable.select("symbol", "landed_at").distinct().write.mode("append").parquet(log)
        batch.agg(F.max("landed_at").alias("landed_at")).where("landed_at IS NOT NULL").write.mode("append").parquet(clock)

    stream = landing_stream(spark, landing_path, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoints/landings")
    stored, clocks = read_or_none(spark, log, LANDINGS), read_or_none(spark, clock, "landed_at TIMESTAMP")
    if stored is None or clocks is None:
        return silences(spark.createDataFrame([], LANDINGS), None, days)
    now = clocks.agg(F.unix_micros(F.max("landed_at"))).first()[0]
    return silences(stored.join(listings.select("symbol").distinct(), "symbol", "left_semi"), now, days)
