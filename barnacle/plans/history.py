"""The full bar history: every usable document merged, the most recent fetch winning.

Each ok document of a listed symbol contributes its entries.  Per (symbol,
date) the contribution with the greatest (fetched_at, doc_id) wins.  This is
a max-merge: it does not depend on landing order, repeated deliveries or how
the documents are split into batches, so re-applying rows changes nothing.
The merge is an aggregate keyed by (symbol, date): a heavily polled symbol
spreads over its dates and is pre-reduced in every map task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barnacle import schemas as S
from barnacle.operators.latest import latest_per_key
from barnacle.plans.bars import checked_documents, typed_entries
from barnacle.plans.star import Star, dim_company, dim_date, fact_table
from barnacle.session import bounded_broadcast, ensure_checkpoint_dir
from barnacle.sources import storage
from barnacle.sources.landing import file_symbol
from barnacle.sources.documents import decode, entries, requests, spread

MEASURES = S.MEASURES
HISTORY_COLUMNS = ["symbol", "date", *MEASURES, "source_doc_id"]


def contributions(quote_documents: DataFrame, listings: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed entries of every ok document of a listed symbol, with doc_id, fetched_at and ``extra`` landed columns.

    Fails, like daily bars, on a bad or repeated date key or a fractional volume.
    """
    # Unlisted symbols go before their bodies are parsed and their series unnested.
    known = bounded_broadcast(listings.select(F.col("symbol").alias("_listed")).distinct())
    rows = spread(quote_documents).join(known, file_symbol(F.col("file_path")) == F.col("_listed"), "left_semi")
    kept = ["doc_id", "fetched_at", *(extra or [])]
    listed = decode(rows, kept).where(F.col("status") == S.OK)
    cells = entries(checked_documents(listed), ["symbol", *kept])
    return typed_entries(cells, ["symbol", *kept])


def merge_history(contrib: DataFrame) -> DataFrame:
    """One row per (symbol, date): the values of the latest contribution and its doc_id."""
    merged = latest_per_key(contrib, ["symbol", "date"], ["fetched_at", "doc_id"], MEASURES)
    return merged.withColumnRenamed("doc_id", "source_doc_id")


def bar_history(quote_documents: DataFrame, listings: DataFrame) -> DataFrame:
    """The merged history with source_doc_id (fetched_at of the source kept for merges)."""
    return merge_history(contributions(quote_documents, listings))


def merged_batch(decoded: DataFrame, listings: DataFrame) -> DataFrame:
    """Merge the ok documents of one decoded batch of landed rows, for :func:`apply_batch`."""
    ok = decoded.where(F.col("status") == S.OK).join(listings.select("symbol").distinct(), "symbol", "left_semi")
    cells = entries(checked_documents(ok), ["doc_id", "symbol", "fetched_at"])
    return merge_history(typed_entries(cells, ["doc_id", "symbol", "fetched_at"]))


def revised_bars(contrib: DataFrame) -> DataFrame:
    """(symbol, date) pairs whose contributions disagree, with first and last close."""
    values = F.struct(*[F.col(c) for c in ("open", "high", "low", "close", "volume")])
    order = [F.col("fetched_at"), F.col("doc_id"), F.col("close")]
    grouped = contrib.groupBy("symbol", "date").agg(
        F.count_distinct(values).alias("versions"),
        F.min(F.struct(*order)).alias("_first"),
        F.max(F.struct(*order)).alias("_last"),
    )
    return grouped.where(F.col("versions") > 1).select(
        "symbol", "date", "versions",
        F.col("_first.close").alias("first_close"), F.col("_last.close").alias("last_close"),
    ).orderBy("symbol", "date")


def _same(a: str, b: str):
    return F.col(f"a.{a}").eqNullSafe(F.col(f"b.{b}"))


def merge_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bars inserted or changed when ``after`` (a later merge) replaces ``before``."""
    joined = after.alias("a").join(before.alias("b"), ["symbol", "date"], "left")
    unchanged = None
    for m in MEASURES:
        same = _same(m, m)
        unchanged = same if unchanged is None else unchanged & same
    action = F.when(F.col("b.source_doc_id").isNull(), F.lit("insert")).when(~unchanged, F.lit("update"))
    return joined.select(
        "symbol", "date", action.alias("action"),
        F.col("b.close").alias("old_close"), F.col("a.close").alias("new_close"),
        F.col("a.source_doc_id").alias("source_doc_id"),
    ).where(F.col("action").isNotNull()).orderBy("symbol", "date")


def history_star(history: DataFrame, listings: DataFrame, sector_map: DataFrame) -> Star:
    """Star schema over the full history: its own date dimension, same company dimension."""
    companies = dim_company(listings, sector_map)
    dates = dim_date(history)
    return Star(companies, dates, fact_table(history, companies, dates, listings), listings)


# Stored history ----------------------------------------------------------------
#
# The stored history is an append-only log: every applied batch writes only
# its own merged rows as one committed entry, and the history is the newest
# fetch per (symbol, date) over all committed entries.  Writing a batch costs
# what the batch holds, never a rewrite of the history, and because the merge
# is a maximum the order and repetition of batches do not matter.

STORED_COLUMNS = ["symbol", "date", "fetched_at", "source_doc_id", *MEASURES]
STORED_SCHEMA = (
    "symbol STRING, date DATE, fetched_at TIMESTAMP, source_doc_id BIGINT, open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, volume BIGINT, daily_change DOUBLE, daily_change_pct DOUBLE, daily_range DOUBLE"
)


def _merge_stored(rows: DataFrame) -> DataFrame:
    merged = latest_per_key(
        rows.withColumnRenamed("source_doc_id", "doc_id"), ["symbol", "date"], ["fetched_at", "doc_id"], MEASURES
    )
    return merged.withColumnRenamed("doc_id", "source_doc_id").select(*STORED_COLUMNS)


COMPACTION_NOTE = "history compaction"
COMPACT_AFTER = 32


def live_entries(spark, root: str) -> list[str]:
    """Log entries a reader needs: all but those that a compaction names as merged into it."""
    log = storage.commit_log(spark, root)
    merged = {v for _, note in log if note.startswith(COMPACTION_NOTE) for v in note.removeprefix(COMPACTION_NOTE).split()}
    return [v for v in dict.fromkeys(v for v, _ in log) if v not in merged]


def compact(spark, root: str) -> str:
    """Commit one entry holding the merged history, so reads start from it."""
    entries = live_entries(spark, root)
    merged = stored_history(spark, root, entries)
    version = "compaction-" + uuid.uuid4().hex
    storage.write_table(merged, root, version, "history")
    storage.commit(spark, root, version, " ".join([COMPACTION_NOTE, *entries]))
    return version


def stored_history(spark, root: str, batches: list[str] | None = None) -> DataFrame | None:
    """The history over the live log entries (or the given ones), or None when there are none."""
    batches = batches if batches is not None else live_entries(spark, root)
    if not batches:
        return None
    paths = [storage.table_path(root, b, "history") for b in batches]
    return _merge_stored(spark.read.schema(STORED_SCHEMA).parquet(*paths))


def apply_batch(
    spark, root: str, merged: DataFrame, batch_id: str, report_changes: bool = True,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame | None:
    """Upsert a merged batch into the stored history by (symbol, date).

    The newest (fetched_at, doc_id) wins, so re-applying rows cannot change a
    bar; a batch id that was already committed is skipped outright.  After
    ``compact_after`` entries the log is compacted.  Returns the bars
    inserted or changed by this batch, or None when it was skipped.
    """
    if batch_id in storage.committed_versions(spark, root):
        return None
    earlier = live_entries(spark, root)
    storage.write_table(merged.select(*STORED_COLUMNS), root, batch_id, "history")
    changes = None
    if report_changes:
        after = stored_history(spark, root, earlier + [batch_id])
        before = stored_history(spark, root, earlier)
        before = before if before is not None else after.limit(0)
        changes = merge_changes(before.select(*HISTORY_COLUMNS), after.select(*HISTORY_COLUMNS))
        ensure_checkpoint_dir(spark)
        changes = changes.checkpoint()
    storage.commit(spark, root, batch_id, f"history batch {batch_id}")
    if len(earlier) + 1 > compact_after:
        compact(spark, root)
    return changes


def history_for(spark, quote_documents: DataFrame, listings: DataFrame, root: str, label: str) -> DataFrame:
    """The history of exactly these documents and listed symbols, stored once under ``label``.

    It is merged into the latest stored history: only new documents are
    decoded.  Symbols that were newly listed, or lost a document, are built
    anew from all their documents; bars of unlisted symbols go.
    """
    version = storage.committed_version(spark, root, label)
    if version is None:
        version = uuid.uuid4().hex
        landed = requests(quote_documents).select("doc_id", "symbol")
        listed = listings.select("symbol").distinct()
        base = storage.committed_version(spark, root)
        if base is None:
            merged = bar_history(quote_documents, listings)
        else:
            seen = storage.read_table(spark, root, "documents", base)
            lost = seen.join(landed, "doc_id", "left_anti").select("symbol")
            anew = lost.union(listed.join(storage.read_table(spark, root, "symbols", base), "symbol", "left_anti")).distinct()
            ids = landed.join(seen, "doc_id", "left_anti").unionByName(landed.join(anew, "symbol", "left_semi"))
            ensure_checkpoint_dir(spark)
            ids = bounded_broadcast(ids.select("doc_id").distinct().checkpoint())
            fresh = quote_documents.join(ids, "doc_id", "left_semi")
            kept = storage.read_table(spark, root, "history", base, STORED_SCHEMA).join(
                listed, "symbol", "left_semi").join(anew, "symbol", "left_anti")
            merged = _merge_stored(kept.select(*STORED_COLUMNS).unionByName(
                merged_batch(decode(fresh, ["doc_id", "fetched_at"]), listings).select(*STORED_COLUMNS)))
        storage.write_table(merged.select(*STORED_COLUMNS), root, version, "history")
        storage.write_table(landed, root, version, "documents")
        storage.write_table(listed, root, version, "symbols")
        storage.commit(spark, root, version, label)
    return storage.read_table(spark, root, "history", version, STORED_SCHEMA)


def bar_versions(quote_documents: DataFrame, listings: DataFrame) -> DataFrame:
    """Every version of every bar with the period in which it was current.

    At any instant a bar has the values of the newest fetch that had landed by
    then.  A period starts when these values change and ends when the next
    one starts; a document that lands behind a newer fetch starts none.
    """
    values = F.struct("open", "high", "low", "close", "volume").alias("values")
    contrib = contributions(quote_documents, listings, ["landed_at"]).select(
        "symbol", "date", "landed_at", F.struct("fetched_at", "doc_id", values).alias("_bar"))
    # One candidate per bar and landing instant, reduced before the shuffle.
    landed = contrib.groupBy("symbol", "date", "landed_at").agg(F.max("_bar").alias("_bar"))
    by_landing = Window.partitionBy("symbol", "date").orderBy("landed_at")
    current = landed.select("symbol", "date", "landed_at", F.max("_bar").over(by_landing).alias("_bar"))
    before = F.lag("_bar.values").over(by_landing)
    starts = current.withColumn("_same", F.col("_bar.values").eqNullSafe(before)).where(~F.col("_same"))
    return starts.select(
        "symbol", "date", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_landing).alias("valid_to"),
        "_bar.values.*", F.col("_bar.doc_id").alias("source_doc_id"),
    )
