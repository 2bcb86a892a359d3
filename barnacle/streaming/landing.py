"""Continuous ingestion of the landing table with Structured Streaming.

The landing table is read as a file stream and every micro-batch is applied
by ``foreachBatch`` to stored tables whose updates are idempotent:

* the de-duplicated landing copy uses streaming de-duplication and the
  exactly-once Parquet file sink,
* bars merged inside each batch are an entry of a log whose max-merge
  (newest fetch wins) is the bar history, and which is compacted now and then,
* rejected documents are appended to a folder, and
* fetch counts are a streaming aggregation whose changed totals replace
  rows of a small counts table.

Progress lives in the stream's checkpoint, so a stopped query restarted on
the same checkpoint neither loses nor repeats rows; a batch replayed after a
crash changes nothing because each sink is idempotent.
"""

from __future__ import annotations

import uuid
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barnacle import schemas as S
from barnacle.functions.dates import utc_date
from barnacle.plans import history
from barnacle.sources import storage
from barnacle.sources.documents import decode

_turns: dict[str, Lock] = {}

# What one batch reads at most (at least one file), so that a first run over a large table is cut into batches.
BYTES_PER_BATCH = 64 << 30


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def landing_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed quote documents as a streaming DataFrame.

    ``landing_path`` is a folder of Parquet files, one such file, or a folder and a
    file-name pattern written ``folder/pattern`` (for example ``.../quote_documents*.parquet``).
    """
    folder, _, pattern = landing_path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(S.QUOTE_DOCUMENTS)
    if "*" in pattern or not is_folder(spark, landing_path):
        reader = reader.option("pathGlobFilter", pattern)
    else:
        folder = landing_path
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.parquet(folder)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now and stop.

    Runs over the same checkpoint take turns: Spark would stop the first one
    when the second starts, and its caller would read half the rows.
    """
    with _turns.setdefault(checkpoint, Lock()):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(1).collect()
        return df
    except AnalysisException:
        return None


def deduplicated_landing(spark: SparkSession, landing_path: str, out_dir: str) -> DataFrame:
    """Stream the landing table into a copy holding every response exactly once.

    Streaming de-duplication keeps the seen doc_ids in the query's state
    store (checkpointed, so a restart remembers them) and the Parquet file
    sink commits each batch exactly once through its metadata log.
    """
    target = f"{out_dir}/landing"
    once = landing_stream(spark, landing_path).dropDuplicates(["doc_id"])
    run_to_end(once.writeStream.format("parquet").option("path", target), f"{out_dir}/_checkpoints/landing")
    return spark.read.schema(S.QUOTE_DOCUMENTS).parquet(target)


REJECTS_SCHEMA = "doc_id BIGINT, symbol STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP, status STRING"


def bar_ingest(
    spark: SparkSession, landing_path: str, listings: DataFrame, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream landed documents into the bar history; failures go to a rejects table.

    Each micro-batch writes its own merged bars (one row per symbol and date
    it touches, with the fetch that won inside the batch) as one log entry,
    and appends its rejected documents to a folder.  The history is the newest
    fetch per (symbol, date) over all entries, so the result depends neither
    on batch boundaries nor on arrival order, and a replayed batch is skipped.

    The history follows the company list: bars of symbols that left it are not
    returned, and symbols that joined it since the last run are built from all
    documents landed so far.
    """
    bars, lists, rejects = f"{out_dir}/bars", f"{out_dir}/lists", f"{out_dir}/rejects"
    listed = listings.select("symbol").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch, ["doc_id", "fetched_at", "landed_at"]).select(
            "doc_id", "symbol", "fetched_at", "landed_at", "status", "series").persist()
        try:
            decoded.where(F.col("status") != S.OK).drop("series").write.mode("append").parquet(rejects)
            history.apply_batch(spark, bars, history.merged_batch(decoded, listed), f"batch-{batch_id:012d}", False)
        finally:
            decoded.unpersist()

    stream = landing_stream(spark, landing_path, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoints/bars")
    before = storage.committed_version(spark, lists)
    if before is not None:
        joined = listed.join(storage.read_table(spark, lists, "symbols", before, "symbol STRING"), "symbol", "left_anti")
        if not joined.isEmpty():
            landed = spark.read.schema(S.QUOTE_DOCUMENTS).parquet(landing_path)
            history.apply_batch(spark, bars, history.bar_history(landed, joined), f"joined-{uuid.uuid4().hex}", False)
    version = uuid.uuid4().hex
    storage.write_table(listed, lists, version, "symbols")
    storage.commit(spark, lists, version, "company list of the last run")
    merged = history.stored_history(spark, bars)
    if merged is None:
        return spark.createDataFrame([], S.HISTORY)
    return merged.join(listed, "symbol", "left_semi").select(*history.HISTORY_COLUMNS)


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected documents of the bar stream, each once, with their status."""
    stored = read_or_none(spark, f"{out_dir}/rejects", REJECTS_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], REJECTS_SCHEMA)
    return stored.dropDuplicates(["doc_id"])


def latest_close(history_rows: DataFrame) -> DataFrame:
    """Each symbol's latest bar date, close and source in the streamed history."""
    last = history_rows.groupBy("symbol").agg(F.max(F.struct("date", "close", "source_doc_id")).alias("_l"))
    return last.select(
        "symbol", F.col("_l.date").alias("latest_date"), F.col("_l.close").alias("close"),
        F.col("_l.source_doc_id").alias("source_doc_id"),
    )


COUNTS_SCHEMA = "fetch_date DATE, status STRING, documents BIGINT"


def fetch_counts(spark: SparkSession, landing_path: str, out_dir: str) -> DataFrame:
    """Distinct fetched documents per UTC fetch day and status, late arrivals included.

    Documents are de-duplicated by doc_id in the stream's state and counted
    by a streaming aggregation whose state keeps every day open, so a
    document landing days late still counts in its fetch day.  Each batch
    emits the new totals of the days it changed (update mode); they replace
    those rows of a small counts table, committed as a new version, so a
    replayed batch writes the same totals again.
    """
    root = f"{out_dir}/counts"
    decoded = decode(landing_stream(spark, landing_path), ["doc_id", "fetched_at"], with_series=False)
    documents = decoded.select(
        "doc_id", utc_date(F.col("fetched_at")).alias("fetch_date"), "status"
    ).dropDuplicates(["doc_id"])
    totals = documents.groupBy("fetch_date", "status").agg(F.count(F.lit(1)).alias("documents"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = storage.committed_version(spark, root)
        changed = batch.select("fetch_date", "status", "documents")
        if previous is not None:
            kept = storage.read_table(spark, root, "counts", previous, COUNTS_SCHEMA).join(
                changed.select("fetch_date", "status"), ["fetch_date", "status"], "left_anti"
            )
            changed = kept.unionByName(changed)
        version = f"batch-{batch_id:012d}"
        storage.write_table(changed, root, version, "counts")
        storage.commit(spark, root, version, f"fetch counts batch {batch_id}")

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(handle), f"{out_dir}/_checkpoints/counts")
    version = storage.committed_version(spark, root)
    if version is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return storage.read_table(spark, root, "counts", version, COUNTS_SCHEMA)
