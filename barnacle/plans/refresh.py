"""The full refresh: landed documents and company list to star schema, reports and exports.

Stages run in order and each records its completion in the table set's
progress log, so a refresh stopped at any point resumes where it stopped
when started again on the same input.  The run is named by a fingerprint
of its input; all its tables live in one version that is committed last,
so readers switch from the previous load to the new one at once, and a
restart after a completed run changes nothing.  Every attempt writes to
folders of its own: two refreshes of one input at the same time both finish,
and each stage is read from the attempt that finished it first.

A refresh can start from an earlier one.  Then it decodes only documents that
landed since, and unnests only those that became some company's current one;
all other bars are taken over.  Keys are dense ranks over all dates, so the
warehouse tables, reports and exports are still written as a whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barnacle.plans import reports
from barnacle.plans import warehouse as wh
from barnacle.plans.archive import store_newer
from barnacle.plans.audits import accepted_documents, refresh_blockers
from barnacle.plans.bars import daily_bars, used_document_ids
from barnacle.plans.star import Star, dim_company, dim_date, fact_table, flat_rows
from barnacle.session import bounded_broadcast, ensure_checkpoint_dir
from barnacle.sources import storage
from barnacle.sources.documents import requests, triage
from barnacle.sources.landing import Inputs, input_fingerprint

STORED = ["bars", "dim_company", "dim_date", "fact_stock_prices", "flat_view"]
REPORTS = {
    "latest_close": reports.latest_close,
    "monthly_returns": reports.monthly_returns,
    "volatility_ranking": reports.volatility_ranking,
    "best_day": reports.best_day,
    "sector_performance": reports.sector_performance,
}
STAGE_OF = {
    "documents": "triage", "rejects": "triage", "bars": "bars", "dim_company": "dimensions", "dim_date": "dimensions",
    "fact_stock_prices": "facts", "flat_view": "flat_view", **{f"report_{name}": "reports" for name in REPORTS},
}
STAGES = ["triage", "archive", "bars", "dimensions", "facts", "flat_view", "reports", "exports"]


class RefreshBlocked(RuntimeError):
    """The input has faults that forbid a load; nothing was written."""

    def __init__(self, faults: dict[str, int]):
        super().__init__("refresh refused, see refresh_blockers: " + ", ".join(f"{n} x {kind}" for kind, n in faults.items()))
        self.kinds = set(faults)


class RefreshInterrupted(RuntimeError):
    """Raised on purpose after a given stage (used to exercise resumption)."""


def stored_table(
    spark: SparkSession, root: str, run: str, table: str, done: dict[str, str] | None = None
) -> DataFrame:
    """One table of a run; ``done`` gives the attempt of each stage when it is already known."""
    done = storage.finished_stages(spark, root, run) if done is None else done
    return storage.read_table(spark, root, table, f"{run}/{done[STAGE_OF[table]]}")


def stored_counts(spark: SparkSession, root: str, run: str) -> DataFrame:
    """table_name and row_count of every stored table of a run."""
    out, done = None, storage.finished_stages(spark, root, run)
    for name in STORED:
        df = stored_table(spark, root, run, name, done).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = df if out is None else out.unionByName(df)
    return out


def stored_star(spark: SparkSession, root: str, run: str, listings: DataFrame, done: dict[str, str]) -> Star:
    def read(table: str) -> DataFrame:
        return stored_table(spark, root, run, table, done)

    return Star(read("dim_company"), read("dim_date"), read("fact_stock_prices"), listings)


def triage_since(quote_documents: DataFrame, known: DataFrame) -> DataFrame:
    """The triage of all landed documents, given that of those ``known`` before; only the others are decoded."""
    landed = requests(quote_documents).select("doc_id")
    ensure_checkpoint_dir(quote_documents.sparkSession)
    new = bounded_broadcast(landed.join(known, "doc_id", "left_anti").checkpoint())
    fresh = triage(quote_documents.join(new, "doc_id", "left_semi"))
    return known.join(landed, "doc_id", "left_semi").select(*fresh.columns).unionByName(fresh)


def refresh(
    spark: SparkSession, inputs: Inputs, root: str, archive_path: str, stop_after: str | None = None,
    base: str | None = None,
) -> DataFrame:
    """Run (or resume) the refresh of ``inputs`` into the table set at ``root``.

    ``base`` names a committed run of the same table set to start from.  The
    stored result is the same with and without it.
    """
    run = input_fingerprint(inputs)
    if storage.is_committed(spark, root, run):
        if storage.committed_version(spark, root) != run:  # an earlier input is back
            storage.commit(spark, root, run, "refresh")
        return stored_counts(spark, root, run)
    done = storage.finished_stages(spark, root, run)
    attempt = uuid.uuid4().hex
    own = f"{run}/{attempt}"
    qd, listings = inputs.quote_documents, inputs.listings

    def unchanged(statuses: DataFrame) -> DataFrame | None:
        """Symbols whose bars come from the same document as in ``base``."""
        if base is None:
            return None
        before = used_document_ids(qd, stored_table(spark, root, base, "dim_company"), stored_table(spark, root, base, "documents"))
        return used_document_ids(qd, listings, statuses).join(before, ["symbol", "doc_id"], "left_semi").select("symbol")

    if "triage" not in done:
        ensure_checkpoint_dir(spark)
        statuses = triage(qd) if base is None else triage_since(qd, stored_table(spark, root, base, "documents"))
        statuses = statuses.checkpoint()
        # One row per kind of fault; refresh_blockers lists every one of them.
        faults = refresh_blockers(qd, listings, statuses, unchanged(statuses)).groupBy("kind").count().orderBy("kind").collect()
        if faults:
            raise RefreshBlocked({f["kind"]: f["count"] for f in faults})

    def triaged() -> DataFrame:
        """Statuses stored by the triage stage; later stages read them instead of decoding again."""
        return stored_table(spark, root, run, "documents", done)

    def stage(name: str, action) -> None:
        if name not in done:
            action()
            storage.mark_finished(spark, root, run, name, attempt)
            done[name] = attempt
        if stop_after == name:
            raise RefreshInterrupted(f"stopped after {name}")

    def do_triage() -> None:
        storage.write_table(statuses, root, own, "documents")
        storage.write_table(statuses.where(F.col("status") != "ok"), root, own, "rejects")

    def do_bars() -> None:
        same, statuses = unchanged(triaged()), triaged()
        if same is not None:
            statuses = statuses.join(same, "symbol", "left_anti")
        bars = daily_bars(qd, listings, inputs.listing_rows(), statuses)
        if same is not None:
            bars = bars.unionByName(stored_table(spark, root, base, "bars").join(same, "symbol", "left_semi"))
        storage.write_table(bars, root, own, "bars")

    def do_dimensions() -> None:
        bars = stored_table(spark, root, run, "bars", done)
        storage.write_table(dim_company(listings, inputs.sector_map), root, own, "dim_company")
        storage.write_table(dim_date(bars), root, own, "dim_date")

    def do_facts() -> None:
        bars, companies, dates = (stored_table(spark, root, run, t, done) for t in ("bars", "dim_company", "dim_date"))
        fact = fact_table(bars, companies, dates, listings)
        storage.write_table(fact.sortWithinPartitions("date_id", "symbol_id"), root, own, "fact_stock_prices")

    def do_flat() -> None:
        storage.write_table(flat_rows(stored_star(spark, root, run, listings, done)), root, own, "flat_view")

    def do_reports() -> None:
        star = stored_star(spark, root, run, listings, done)
        for name, report in REPORTS.items():
            storage.write_table(report(star), root, own, f"report_{name}")

    def do_exports() -> None:
        star = stored_star(spark, root, run, listings, done)
        out = storage.table_path(root, own, "exports")
        wh.export_tables_csv(spark, star, out).collect()
        wh.export_flat_csv(spark, stored_table(spark, root, run, "flat_view", done), out).limit(1).collect()

    stage("triage", do_triage)
    stage("archive", lambda: store_newer(spark, qd, accepted_documents(qd, triaged()), archive_path))
    stage("bars", do_bars)
    stage("dimensions", do_dimensions)
    stage("facts", do_facts)
    stage("flat_view", do_flat)
    stage("reports", do_reports)
    stage("exports", do_exports)
    storage.commit(spark, root, run, "refresh")
    return stored_counts(spark, root, run)


def replaced_documents(spark: SparkSession, root: str, before: str | None, after: str) -> DataFrame:
    """Listed companies whose current document differs between two stored runs, and what that did to their bars.

    Without a run ``before``, every current document is new.  Bars are counted
    by date: only in the new document, only in the old one, or in both with
    other prices or volume.
    """
    def current(run: str, name: str) -> DataFrame:
        documents = stored_table(spark, root, run, "documents")
        return accepted_documents(documents, documents).select("symbol", F.col("doc_id").alias(name))

    def bars(run: str, name: str) -> DataFrame:
        return stored_table(spark, root, run, "bars").select("symbol", "date", F.struct("open", "high", "low", "close", "volume").alias(name))

    first = before or after
    old, old_bars = current(first, "old_doc_id"), bars(first, "_old")
    if before is None:
        old, old_bars = old.limit(0), old_bars.limit(0)
    listed = stored_table(spark, root, after, "dim_company").select("symbol").distinct()
    replaced = current(after, "new_doc_id").join(listed, "symbol", "left_semi").join(old, "symbol", "left").where(
        ~F.col("old_doc_id").eqNullSafe(F.col("new_doc_id")))
    both = old_bars.join(replaced, "symbol", "left_semi").join(
        bars(after, "_new").join(replaced, "symbol", "left_semi"), ["symbol", "date"], "full")
    gone, came = F.col("_new").isNull(), F.col("_old").isNull()
    counts = both.groupBy("symbol").agg(
        F.count_if(came).alias("bars_added"), F.count_if(gone).alias("bars_removed"),
        F.count_if(~came & ~gone & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("bars_changed"))
    return replaced.join(counts, "symbol", "left").select(
        "symbol", "old_doc_id", "new_doc_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[1:]])


def incremental_refresh(spark: SparkSession, inputs: Inputs, cutoff, root: str, archive_path: str) -> DataFrame:
    """Refresh the documents landed up to ``cutoff``, then bring all that is stored up to date with the later ones.

    Returns the replaced documents.  When the earlier ones give no bars,
    nothing is stored of them.  Any other fault stops the job and leaves the
    stored tables as they were.
    """
    earlier = Inputs(inputs.quote_documents.where(F.col("landed_at") <= F.lit(cutoff)), inputs.listings, inputs.sector_map)
    base = None
    try:
        refresh(spark, earlier, root, archive_path)
        base = storage.committed_version(spark, root)
    except RefreshBlocked as blocked:
        if blocked.kinds != {"no_bars"}:
            raise
    refresh(spark, inputs, root, archive_path, base=base)
    return replaced_documents(spark, root, base, storage.committed_version(spark, root))
