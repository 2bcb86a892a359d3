"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (``quote_documents``, ``listings``, ``sector_map`` as Parquet) and
returns a DataFrame.  Jobs that store tables write under the session's
warehouse directory and return what they read back.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barnacle import schemas
from barnacle.plans import (
    analytics, archive, audits, by_symbol, companions, dashboard, fetches, gaps, history, levels, loads, models, refresh,
    replay, reports, sketches, warehouse,
)
from barnacle.plans import bars as bars_plan
from barnacle.plans import star as star_plan
from barnacle.session import job_root
from barnacle.sources import documents, storage
from barnacle.sources.landing import input_fingerprint, read_inputs
from barnacle.streaming import landing as streaming
from barnacle.streaming import monitoring


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of the stored warehouse load of these inputs (built once)."""
    return loads.stored_bars(spark, read_inputs(spark, tables_dir), job_root(spark, tables_dir, "warehouse"))


def _star(spark: SparkSession, tables_dir: str) -> star_plan.Star:
    """Star schema of the stored warehouse load of these inputs (built once)."""
    return loads.stored_star(spark, read_inputs(spark, tables_dir), job_root(spark, tables_dir, "warehouse"))


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-view rows of the stored warehouse load, unordered."""
    return star_plan.flat_rows(_star(spark, tables_dir))


# Ingestion -----------------------------------------------------------------

def triage_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every distinct landed document: ok or one kind of failure.

    Stores all statuses as table ``documents`` and those that are not ok as ``rejects``.
    """
    inputs = read_inputs(spark, tables_dir)
    root, label = job_root(spark, tables_dir, "triage"), "triage " + input_fingerprint(inputs)
    version = storage.committed_version(spark, root, label)
    if version is None:
        version = uuid.uuid4().hex
        storage.write_table(documents.triage(inputs.quote_documents), root, version, "documents")
        triaged = storage.read_table(spark, root, "documents", version)
        storage.write_table(triaged.where(F.col("status") != schemas.OK), root, version, "rejects")
        storage.commit(spark, root, version, label)
    return storage.read_table(spark, root, "documents", version)


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily bars of each listed symbol's current quote document, decoded from the landing table."""
    inputs = read_inputs(spark, tables_dir)
    return bars_plan.daily_bars(inputs.quote_documents, inputs.listings, inputs.listing_rows())


def bar_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars whose prices or volume break the shape of a daily bar."""
    return bars_plan.bar_sanity_violations(_bars(spark, tables_dir))


# Star schema ---------------------------------------------------------------

def dim_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company dimension: dense keys in list order and a sector for every company."""
    inputs = read_inputs(spark, tables_dir)
    return star_plan.dim_company(inputs.listings, inputs.sector_map)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension over observed trading dates."""
    return star_plan.dim_date(_bars(spark, tables_dir))


def fact_stock_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price fact table: one row per bar with both dimension keys."""
    return _star(spark, tables_dir).fact


def flat_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts joined with both dimensions, ordered by date and symbol."""
    return star_plan.flat_view(_star(spark, tables_dir))


# Reports -------------------------------------------------------------------

def latest_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close of every company on the newest warehouse date."""
    return reports.latest_close(_star(spark, tables_dir))


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily percent change and mean close per company and month."""
    return reports.monthly_returns(_star(spark, tables_dir))


def volatility_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies ranked by mean absolute daily percent change."""
    return reports.volatility_ranking(_star(spark, tables_dir))


def best_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's best trading day(s) by percent change."""
    return reports.best_day(_star(spark, tables_dir))


def sector_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sectors compared by companies, mean daily percent change and mean close."""
    return reports.sector_performance(_star(spark, tables_dir))


def returns_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean returns and closes with all subtotals by sector, company, year and month."""
    return reports.returns_cube(_star(spark, tables_dir))


def monthly_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best company of each month by mean daily percent change."""
    return reports.monthly_winner(reports.monthly_returns(_star(spark, tables_dir)))


def sector_monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector and month: companies and mean daily percent change."""
    return reports.sector_monthly_returns(_star(spark, tables_dir))


def quarterly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and quarter: bars, mean daily percent change and mean close."""
    return reports.quarterly_returns(_star(spark, tables_dir))


def month_end_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes on calendar month-end dates."""
    return reports.month_end_closes(_star(spark, tables_dir))


def stale_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies missing from the newest date."""
    return reports.stale_symbols(_star(spark, tables_dir))


def biggest_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three gainers and losers of every date."""
    return reports.biggest_movers(_star(spark, tables_dir))


def moves_together(spark: SparkSession, tables_dir: str, min_dates: int = 5) -> DataFrame:
    """Groups of companies that are among the biggest gainers, or losers, on the same dates."""
    return companions.moves_together(biggest_movers(spark, tables_dir), min_dates)


def similar_companies(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The companies whose daily moves follow each company's own most closely."""
    return companions.similar_companies(star_plan.star_facts(_star(spark, tables_dir), with_dates=False), k)


def sector_index_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weighted daily sector index."""
    return reports.sector_index_series(_star(spark, tables_dir))


def sector_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advancers, decliners and unchanged companies per sector and date."""
    return reports.sector_breadth(_star(spark, tables_dir))


def sector_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each company's daily moves with its sector index."""
    return reports.sector_correlation(_star(spark, tables_dir))


def approx_sector_return_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of daily percent change per sector."""
    return reports.approx_sector_return_percentiles(_star(spark, tables_dir))


# Dashboard -----------------------------------------------------------------

def close_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close over time per company."""
    return dashboard.close_series(_flat(spark, tables_dir))


def return_by_month_slice(
    spark: SparkSession, tables_dir: str, year: int | None = None, months=None
) -> DataFrame:
    """Mean daily percent change per company over a chosen year and months."""
    return dashboard.return_by_month_slice(_flat(spark, tables_dir), year, months)


def latest_close_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest close per company at its own last date."""
    return dashboard.latest_close_cards(_flat(spark, tables_dir))


def range_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies ranked by mean daily range."""
    return dashboard.range_ranking(_flat(spark, tables_dir))


def weekday_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily percent change by day of the week."""
    return dashboard.weekday_effect(_flat(spark, tables_dir))


def sampled_flat_view(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Per-row random sample of the flat view, at the same rate in every sector."""
    return dashboard.sampled_flat_view(_flat(spark, tables_dir), fraction, seed)


# Landing audits --------------------------------------------------------------

def _triaged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.triage(read_inputs(spark, tables_dir).quote_documents)


def triage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per landing day and status."""
    return audits.triage_summary(_triaged(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses delivered more than once."""
    return audits.duplicate_deliveries(read_inputs(spark, tables_dir).quote_documents)


def late_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that landed after a newer fetch of the same symbol."""
    return audits.late_documents(documents.requests(read_inputs(spark, tables_dir).quote_documents))


def document_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata block of every accepted document."""
    return audits.document_metadata(read_inputs(spark, tables_dir).quote_documents)


def symbol_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted documents whose metadata names another symbol than their file."""
    return audits.symbol_mismatches(document_metadata(spark, tables_dir))


def raw_bar_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series entries of every ok document as text cells."""
    return audits.raw_bar_cells(read_inputs(spark, tables_dir).quote_documents)


def bad_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unparseable and fractional leaves per symbol and field."""
    return audits.bad_value_counts(raw_bar_cells(spark, tables_dir))


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols to request again."""
    inputs = read_inputs(spark, tables_dir)
    return audits.retry_queue(inputs.quote_documents, inputs.listings)


def unlisted_symbol_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of symbols missing from the company list."""
    inputs = read_inputs(spark, tables_dir)
    return audits.unlisted_symbol_documents(inputs.quote_documents, inputs.listings)


def symbol_fetch_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median hours between fetches and share of failed ones per symbol."""
    return audits.symbol_fetch_cadence(read_inputs(spark, tables_dir).quote_documents)


def company_list_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untidy, unmapped or never-fetched companies of the list."""
    inputs = read_inputs(spark, tables_dir)
    return audits.company_list_issues(inputs.listings, inputs.sector_map, inputs.quote_documents)


def sector_map_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector entries of unlisted symbols or with variant spellings."""
    inputs = read_inputs(spark, tables_dir)
    return audits.sector_map_gaps(inputs.sector_map, inputs.listings)


def refresh_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input faults that stop a refresh."""
    inputs = read_inputs(spark, tables_dir)
    return audits.refresh_blockers(inputs.quote_documents, inputs.listings)


def document_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How recent each listed symbol's requests, documents and bars are."""
    inputs = read_inputs(spark, tables_dir)
    bars = _bars(spark, tables_dir)
    return audits.document_freshness(documents.triage(inputs.quote_documents), bars, inputs.listings)


# Bar history ---------------------------------------------------------------

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bar history after merging every document of these inputs."""
    inputs = read_inputs(spark, tables_dir)
    root = job_root(spark, tables_dir, "bar_history")
    return history.history_for(
        spark, inputs.quote_documents, inputs.listings, root, "all-landed-" + input_fingerprint(inputs)
    )


def _history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir).select(*history.HISTORY_COLUMNS)


def revised_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose values differ between documents."""
    inputs = read_inputs(spark, tables_dir)
    return history.revised_bars(history.contributions(inputs.quote_documents, inputs.listings))


def history_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table over the whole merged history, stored with its own date dimension."""
    inputs = read_inputs(spark, tables_dir)
    star = history.history_star(_history(spark, tables_dir), inputs.listings, inputs.sector_map)
    root = job_root(spark, tables_dir, "history_warehouse")
    version = warehouse.store_star(spark, star, root)
    return storage.read_table(spark, root, "fact_stock_prices", version, schemas.FACT)


def close_to_close_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change from the previous bar's close."""
    return analytics.close_to_close_returns(_history_rows(spark, tables_dir))


def moving_average_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar trailing mean close."""
    return analytics.moving_average_close(_history_rows(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar trailing deviation of close-to-close returns."""
    returns = analytics.close_to_close_returns(_history_rows(spark, tables_dir))
    return analytics.rolling_volatility(returns)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest peak-to-trough fall per symbol."""
    return analytics.max_drawdown(_history_rows(spark, tables_dir))


def new_52_week_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes above every close of the preceding year."""
    return analytics.new_52_week_highs(_history_rows(spark, tables_dir))


def opening_gaps(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Bars opening far from the previous close."""
    return analytics.opening_gaps(_history_rows(spark, tables_dir), threshold)


def monthly_close_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compounded month-over-month return from last closes."""
    return analytics.monthly_close_return(_history_rows(spark, tables_dir))


def weekly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compounded week-over-week return from last closes."""
    return analytics.weekly_returns(_history_rows(spark, tables_dir))


def momentum_deciles(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Next-month returns by decile of the momentum over ``k`` months."""
    return analytics.momentum_deciles(_history_rows(spark, tables_dir), k)


def fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order, start and size of each company's next request."""
    return analytics.fetch_plan(_history_rows(spark, tables_dir), read_inputs(spark, tables_dir).listings)


def bar_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every bar with the period in which it was current."""
    inputs = read_inputs(spark, tables_dir)
    return history.bar_versions(inputs.quote_documents, inputs.listings)


def history_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history by symbol in date order; return, moving average and volatility of every bar, computed as it lies."""
    root, label = job_root(spark, tables_dir, "history_by_symbol"), input_fingerprint(read_inputs(spark, tables_dir))
    version = by_symbol.store_by_symbol(spark, _history_rows(spark, tables_dir), root, label)
    return by_symbol.trend_measures(by_symbol.read_by_symbol(spark, root, version))


def bars_known_at_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest bar known at every fetch, and how many new days the response added."""
    inputs = read_inputs(spark, tables_dir)
    return fetches.bars_known_at_fetch(inputs.quote_documents, inputs.listings)


def market_gaps_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gap in a company's history with the number of others that miss the same days."""
    return gaps.market_gaps_overlap(_history_rows(spark, tables_dir))


def price_level_shifts(spark: SparkSession, tables_dir: str, penalty: float = 1.0) -> DataFrame:
    """Dates on which a company's price moved to a lastingly different level."""
    return levels.price_level_shifts(_history_rows(spark, tables_dir), penalty)


def sketch_store(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    """Store monthly summaries per sector; approximate figures of a period (by default, all months) from them alone."""
    inputs, root = read_inputs(spark, tables_dir), job_root(spark, tables_dir, "sketch_store")
    summaries = sketches.monthly_summaries(_history_rows(spark, tables_dir), inputs.listings, inputs.sector_map)
    version = sketches.store_summaries(spark, summaries, root, input_fingerprint(inputs))
    return sketches.period_summary(storage.read_table(spark, root, "summaries", version), first, last)


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and year summary of the history."""
    return analytics.yearly_summary(_history_rows(spark, tables_dir))


def bar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing market dates per symbol."""
    return analytics.bar_coverage(_history_rows(spark, tables_dir))


def top_volume_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five highest-volume days per symbol."""
    return analytics.top_volume_days(_history_rows(spark, tables_dir))


def volume_weighted_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted mean close per symbol and month."""
    return analytics.volume_weighted_close(_history_rows(spark, tables_dir))


def approx_range_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily range per symbol."""
    return analytics.approx_range_quantiles(_history_rows(spark, tables_dir))


def approx_active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of trading symbols per month."""
    return analytics.approx_active_symbols(_history_rows(spark, tables_dir))


def return_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run growth rate per symbol from a log-linear fit."""
    return analytics.return_trend_fit(_history_rows(spark, tables_dir))


def return_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with extreme percent changes for their symbol."""
    return analytics.return_anomalies(_history_rows(spark, tables_dir))


# Stored tables, exports and the refresh ------------------------------------

def archive_latest_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive each symbol's latest accepted payload; return the archive."""
    inputs = read_inputs(spark, tables_dir)
    path = job_root(spark, tables_dir, "archive")
    return archive.update_archive(spark, inputs.quote_documents, audits.accepted_documents(inputs.quote_documents), path)


def bar_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every usable document into the stored bar history; return the history."""
    return _history_rows(spark, tables_dir)


def split_adjusted_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full price history adjusted for stock splits."""
    return analytics.split_adjusted_history(_history_rows(spark, tables_dir))


def default_cutoff(quote_documents: DataFrame, column: str = "landed_at"):
    """Start of the UTC day of the latest landing (or fetch): documents landed
    since form the new batch."""
    day = 86_400_000_000
    last = F.unix_micros(F.max(column))
    return quote_documents.select(F.timestamp_micros(last - F.pmod(last, F.lit(day)))).first()[0]


def history_merge_changes(spark: SparkSession, tables_dir: str, cutoff=None, stored: str | None = None) -> DataFrame:
    """Merge documents into a stored history; return the bars inserted or changed.

    With ``stored``, the folder of a history, all documents are merged into
    it; merging the same input there again changes and reports nothing.
    Otherwise the documents landed after ``cutoff`` are merged into a new
    history of those landed before.
    """
    inputs = read_inputs(spark, tables_dir)
    qd, listings = inputs.quote_documents, inputs.listings
    if stored is not None:
        changes = history.apply_batch(spark, stored, history.bar_history(qd, listings), "all-" + input_fingerprint(inputs))
        return changes if changes is not None else spark.createDataFrame([], schemas.BAR_CHANGES)
    cutoff = cutoff if cutoff is not None else default_cutoff(qd)
    root = f"{job_root(spark, tables_dir, 'history_merge')}/{uuid.uuid4().hex}"
    early = qd.where(F.col("landed_at") <= F.lit(cutoff))
    history.apply_batch(spark, root, history.bar_history(early, listings), "landed-before-cutoff", False)
    # The merge is associative, so merging the later rows into the stored
    # history equals merging every row at once.
    later = qd.where(F.col("landed_at") > F.lit(cutoff))
    return history.apply_batch(spark, root, history.bar_history(later, listings), "landed-after-cutoff")


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the three warehouse tables together and check them read back."""
    root = job_root(spark, tables_dir, "warehouse")
    warehouse.store_star(spark, _star(spark, tables_dir), root)
    return warehouse.load_report(spark, root)


def warehouse_sql(spark: SparkSession, tables_dir: str, statement: str = warehouse.SECTOR_VOLUME) -> DataFrame:
    """Answer any SQL query over dim_company, dim_date and fact_stock_prices; by default, volume per sector and year."""
    root = job_root(spark, tables_dir, "warehouse")
    warehouse.register_views(spark, root, loads.load_version(spark, read_inputs(spark, tables_dir), root))
    return spark.sql(statement)


def expire_warehouse_versions(spark: SparkSession, tables_dir: str, keep: int = 1) -> DataFrame:
    """Store three loads, delete all but the ``keep`` newest, and count what is left of each table."""
    star = _star(spark, tables_dir)
    own = warehouse.ExpiringLoads(spark, job_root(spark, tables_dir, "expiring_warehouse"))
    for _ in range(3):
        own.store(star)
    removed = own.expire(keep)
    counts = warehouse.load_report(spark, own.root)
    return counts.select("table_name", F.lit(removed).cast("bigint").alias("versions_removed"),
                         F.lit(len(own.stored)).cast("bigint").alias("versions_kept"), "row_count")


def export_tables_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the warehouse tables as CSV; report header and rows of each."""
    return warehouse.export_tables_csv(spark, _star(spark, tables_dir), job_root(spark, tables_dir, "csv"))


def export_flat_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat view as CSV in date, symbol order; return it parsed back."""
    return warehouse.export_flat_csv(spark, _flat(spark, tables_dir), job_root(spark, tables_dir, "csv"))


def flat_view_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat view partitioned by year and month; rows per written month."""
    path = job_root(spark, tables_dir, "flat_view_by_month")
    return warehouse.write_flat_partitioned(spark, _flat(spark, tables_dir), path)


def refresh_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every table a refresh produces."""
    star = _star(spark, tables_dir)
    tables = {
        "bars": _bars(spark, tables_dir),
        "dim_company": star.dim_company,
        "dim_date": star.dim_date,
        "fact_stock_prices": star.fact,
        "flat_view": star_plan.flat_rows(star),
    }
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh into the stored warehouse; row counts of the stored tables."""
    inputs = read_inputs(spark, tables_dir)
    return refresh.refresh(
        spark, inputs, job_root(spark, tables_dir, "refresh"), job_root(spark, tables_dir, "refresh_archive")
    )


def incremental_refresh(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Refresh what landed up to ``cutoff``, then bring it up to date with the rest; the documents that were replaced.

    By default the cutoff is the start of the UTC day of the latest fetch.
    """
    inputs = read_inputs(spark, tables_dir)
    cutoff = cutoff if cutoff is not None else default_cutoff(inputs.quote_documents, "fetched_at")
    root = f"{job_root(spark, tables_dir, 'incremental_refresh')}/{uuid.uuid4().hex}"
    return refresh.incremental_refresh(spark, inputs, cutoff, f"{root}/warehouse", f"{root}/archive")


def report_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sector report as a refresh at the end of every past month would have shown it."""
    inputs = read_inputs(spark, tables_dir)
    return replay.sector_report_replay(inputs.quote_documents, inputs.listings, inputs.sector_map)


def overlapping_refreshes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh twice at the same time on new shared storage; row counts as each run reports them."""
    inputs = read_inputs(spark, tables_dir)
    root = f"{job_root(spark, tables_dir, 'overlapping_refreshes')}/{uuid.uuid4().hex}"
    with ThreadPoolExecutor(2) as pool:
        started = [pool.submit(refresh.refresh, spark, inputs, f"{root}/warehouse", f"{root}/archive") for _ in range(2)]
        first, second = (run.result() for run in started)
    return first.select(F.lit(1).alias("run"), "*").unionByName(second.select(F.lit(2).alias("run"), "*"))


def resume_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish an interrupted refresh of these inputs (or confirm a finished one)."""
    return full_refresh(spark, tables_dir)


# Streaming -------------------------------------------------------------------

def _landing_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/quote_documents.parquet"


def deduplicated_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing table into a copy with each response once."""
    return streaming.deduplicated_landing(spark, _landing_path(tables_dir), job_root(spark, tables_dir, "stream_landing_copy"))


def _streamed_bars(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The bar history of a stream of its own, so that jobs can run beside each other on different machines."""
    listings = read_inputs(spark, tables_dir).listings
    return streaming.bar_ingest(spark, _landing_path(tables_dir), listings, job_root(spark, tables_dir, job))


def streaming_bar_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed documents into the bar history."""
    return _streamed_bars(spark, tables_dir, "stream_bar_log")


def streaming_latest_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest bar date and close per symbol, kept up to date by a bar stream."""
    return streaming.latest_close(_streamed_bars(spark, tables_dir, "stream_latest_close"))


def streaming_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per UTC fetch day and status, from the landing stream."""
    return streaming.fetch_counts(spark, _landing_path(tables_dir), job_root(spark, tables_dir, "stream_fetch_counts"))


def polling_outages(spark: SparkSession, tables_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Periods in which requests kept failing, from the landing stream."""
    return monitoring.polling_outages(spark, _landing_path(tables_dir), job_root(spark, tables_dir, "stream_outages"), gap_minutes)


def stalled_symbols_alert(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """One alert per listed company and silence of ``days`` without a usable document, from the landing stream."""
    listings = read_inputs(spark, tables_dir).listings
    return monitoring.stalled_symbols(spark, _landing_path(tables_dir), listings, job_root(spark, tables_dir, "stream_stalled"), days)


# Models ----------------------------------------------------------------------

def volatility_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies grouped into volatility regimes."""
    return models.volatility_clusters(_star(spark, tables_dir))


def next_day_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of whether each symbol's next close rises."""
    return models.next_day_direction_model(_history_rows(spark, tables_dir))
