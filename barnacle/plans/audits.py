"""Audits of the landing area and the company list.

They report what a refresh will use, skip or refuse: delivery problems,
failed fetches, metadata drift, untidy reference data and faults that must
stop a load.  Landed bodies are decoded where they are read; only small
per-document projections are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barnacle import schemas as S
from barnacle.functions.dates import days_between, parse_date_key, utc_date
from barnacle.functions.numeric import is_fractional, is_numeric
from barnacle.operators.latest import latest_per_key
from barnacle.operators.prefix import max_before
from barnacle.plans.bars import current_documents, document_statuses, used_document_ids, used_documents
from barnacle.session import bounded_broadcast, ensure_checkpoint_dir
from barnacle.sources.documents import decode, entries, one_copy, repeated_keys, requests, spread, triage
from barnacle.sources.landing import file_symbol

_META_SCHEMA = "map<string,string>"


def triage_summary(triaged: DataFrame) -> DataFrame:
    """Distinct documents per UTC landing day and status."""
    return triaged.groupBy(utc_date(F.col("landed_at")).alias("landed_date"), "status").agg(
        F.count(F.lit(1)).alias("documents")
    ).orderBy("landed_date", "status")


def duplicate_deliveries(quote_documents: DataFrame) -> DataFrame:
    """Responses that landed more than once, with their number of copies."""
    counted = quote_documents.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("file_path").alias("file_path")
    )
    return counted.where(F.col("copies") > 1).select(
        "doc_id", file_symbol(F.col("file_path")).alias("symbol"), "copies"
    ).orderBy("doc_id")


def late_documents(fetches: DataFrame) -> DataFrame:
    """Documents that landed after a newer fetch of the same symbol had already landed.

    ``fetches`` holds doc_id, symbol, fetched_at and landed_at of every document.
    The newest fetch among documents that landed strictly earlier is a
    running maximum in landing order; when it was fetched after this
    document, this document is late and that fetch is its newer_doc_id.
    """
    newest = F.struct(F.col("fetched_at"), F.col("doc_id"))
    with_prior = max_before(fetches, "symbol", "landed_at", newest, "_prior")
    late = with_prior.where(F.col("_prior.fetched_at") > F.col("fetched_at"))
    return late.select(
        "doc_id", "symbol", "fetched_at", "landed_at", F.col("_prior.doc_id").alias("newer_doc_id")
    ).orderBy("doc_id")


def document_metadata(quote_documents: DataFrame) -> DataFrame:
    """Metadata block, bar count and key range of every accepted document."""
    decoded = decode(spread(quote_documents), ["doc_id", "fetched_at"], with_series=False).where(
        F.col("status").isin(*S.ACCEPTED_STATUSES))
    meta = F.from_json(F.col("top")[S.META_KEY], _META_SCHEMA)
    keys = F.col("series_keys")
    projected = decoded.select(
        "doc_id", "symbol", "fetched_at",
        *[meta[raw].alias(name) for name, raw in S.META_FIELDS],
        F.greatest(F.coalesce(F.size(keys), F.lit(0)), F.lit(0)).alias("bar_count"),
        F.array_min(keys).alias("first_key"),
        F.array_max(keys).alias("last_key"),
    )
    return projected.dropDuplicates(["doc_id"])


def symbol_mismatches(metadata: DataFrame) -> DataFrame:
    """Accepted documents whose metadata names another symbol than their file (exact comparison)."""
    return metadata.where(
        F.col("meta_symbol").isNotNull() & (F.col("meta_symbol") != F.col("symbol"))
    ).select("doc_id", "symbol", "meta_symbol", "fetched_at")


def raw_bar_cells(quote_documents: DataFrame) -> DataFrame:
    """One text row per series entry of every distinct ok document.

    Repeated deliveries go before the bodies are parsed, so the entries are
    never shuffled, and a key that a document writes twice keeps both rows.
    """
    decoded = decode(one_copy(spread(quote_documents)), ["doc_id", "fetched_at"]).where(F.col("status") == S.OK)
    exploded = decoded.select("doc_id", "symbol", "fetched_at", F.explode("series").alias("date_key", "entry_json"))
    entry = F.from_json(F.col("entry_json"), "struct<" + ", ".join(f"`{raw}`: string" for _, raw in S.BAR_FIELDS) + ">")
    return exploded.select(
        "doc_id", "symbol", "fetched_at", "date_key",
        *[entry.getField(raw).alias(f"{name}_text") for name, raw in S.BAR_FIELDS],
    )


def bad_value_counts(cells: DataFrame) -> DataFrame:
    """Missing, unparseable and fractional leaves per file-name symbol and field."""
    fields = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"{name}_text").alias("text"))
        for name, _ in S.BAR_FIELDS
    ]))
    leaves = cells.select("symbol", fields.alias("leaf")).select("symbol", "leaf.field", "leaf.text")
    numeric = is_numeric(F.col("text"))
    fractional = (F.col("field") == "volume") & is_fractional(F.col("text"))
    counts = leaves.groupBy("symbol", "field").agg(
        F.count(F.when(F.col("text").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("text").isNotNull() & ~numeric, 1)).alias("unparseable"),
        F.count(F.when(fractional, 1)).alias("fractional"),
    )
    return counts.where(
        (F.col("missing") > 0) | (F.col("unparseable") > 0) | (F.col("fractional") > 0)
    ).orderBy("symbol", "field")


def retry_queue(quote_documents: DataFrame, listings: DataFrame) -> DataFrame:
    """Listed symbols to fetch again: latest request failed transiently, or never requested.

    The latest request of each symbol is chosen without reading bodies; only
    those documents are parsed.
    """
    listed = listings.select("symbol").distinct()
    newest = latest_per_key(requests(quote_documents), ["symbol"], ["fetched_at", "doc_id"], [])
    ids = bounded_broadcast(newest.join(listed, "symbol", "left_semi").select("doc_id"), probe=listings)
    latest = triage(quote_documents.join(ids, "doc_id", "left_semi")).select("symbol", "fetched_at", "status")
    joined = listed.join(latest, "symbol", "left")
    reason = (
        F.when(F.col("status").isNull(), F.lit("missing"))
        .when(F.col("status").isin(S.RATE_LIMITED, S.HTTP_ERROR), F.col("status"))
    )
    return joined.select("symbol", reason.alias("reason"), F.col("fetched_at").alias("last_fetched_at")).where(
        F.col("reason").isNotNull()
    ).orderBy("symbol")


def unlisted_symbol_documents(quote_documents: DataFrame, listings: DataFrame) -> DataFrame:
    """Documents whose file-name symbol is not in the company list (exact match); only these are parsed."""
    listed = bounded_broadcast(listings.select(F.col("symbol").alias("_listed")))
    unlisted = quote_documents.join(listed, file_symbol(F.col("file_path")) == F.col("_listed"), "left_anti")
    return triage(unlisted).select("doc_id", "symbol", "status", "fetched_at").orderBy("doc_id")


def fetch_gaps(fetches: DataFrame) -> DataFrame:
    """symbol, gap (microseconds between successive fetches) and n, how often that gap occurs.

    Fetches are ordered within their UTC day; the gap to the symbol's previous
    day with a fetch comes from one row per day, so a heavily polled symbol
    is spread over its days.
    """
    timed = fetches.select("symbol", F.unix_micros("fetched_at").alias("_t"), utc_date(F.col("fetched_at")).alias("_day"))
    in_day = Window.partitionBy("symbol", "_day").orderBy("_t")
    within = timed.select("symbol", (F.col("_t") - F.lag("_t").over(in_day)).alias("gap"))
    days = timed.groupBy("symbol", "_day").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    by_day = Window.partitionBy("symbol").orderBy("_day")
    between = days.select("symbol", (F.col("_first") - F.lag("_last").over(by_day)).alias("gap"))
    return within.unionByName(between).where("gap IS NOT NULL").groupBy("symbol", "gap").agg(F.count(F.lit(1)).alias("n"))


def symbol_fetch_cadence(quote_documents: DataFrame) -> DataFrame:
    """Per file-name symbol: fetches, exact median hours between successive ones, and the share that failed.

    An empty response was delivered, so it is no failure.  The median is the
    mean of the two middle gaps, found by a running count over distinct gaps.
    """
    by_gap = Window.partitionBy("symbol").orderBy("gap")
    counted = fetch_gaps(requests(quote_documents)).select(
        "symbol", "gap", F.sum("n").over(by_gap).alias("_upto"), F.sum("n").over(Window.partitionBy("symbol")).alias("_all"))
    lower = F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col("gap")))
    upper = F.min(F.when(F.col("_upto") * 2 > F.col("_all"), F.col("gap")))
    medians = counted.groupBy("symbol").agg(((lower + upper) / 2 / 3_600_000_000.0).alias("median_gap_hours"))
    failed = F.count(F.when(~F.col("status").isin(*S.ACCEPTED_STATUSES), 1))
    fetched = triage(quote_documents).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("fetches"), (failed / F.count(F.lit(1))).alias("failed_share"))
    return fetched.join(medians, "symbol", "left").select("symbol", "fetches", "median_gap_hours", "failed_share")


_EDGE_SPACE = r"^\s+|\s+$"


def company_list_issues(listings: DataFrame, sector_map: DataFrame, quote_documents: DataFrame) -> DataFrame:
    """Listed companies with a missing or untidy name, no sector entry, or no landed document."""
    name = F.col("company_name")
    with_flags = listings.select(
        "position", "symbol", name,
    ).join(
        sector_map.select("symbol", F.lit(True).alias("_has_sector")), "symbol", "left"
    ).join(
        quote_documents.select(file_symbol(F.col("file_path")).alias("symbol")).distinct()
        .withColumn("_has_docs", F.lit(True)),
        "symbol", "left",
    )
    issues = F.array(
        F.when(name.isNull(), F.lit("null_name")),
        F.when(name != F.regexp_replace(name, _EDGE_SPACE, ""), F.lit("untrimmed_name")),
        F.when(F.col("_has_sector").isNull(), F.lit("no_sector")),
        F.when(F.col("_has_docs").isNull(), F.lit("no_documents")),
    )
    return with_flags.select("position", "symbol", F.explode(F.array_compact(issues)).alias("issue")).orderBy(
        "position", "issue"
    )


def sector_map_gaps(sector_map: DataFrame, listings: DataFrame) -> DataFrame:
    """Sector entries naming unlisted symbols, and sector values spelled several ways."""
    unlisted = sector_map.join(listings.select("symbol"), "symbol", "left_anti").select(
        "symbol", "sector", F.lit("unlisted").alias("issue")
    )
    norm = F.lower(F.regexp_replace(F.col("sector"), _EDGE_SPACE, ""))
    spellings = sector_map.groupBy(norm.alias("_norm")).agg(
        F.count_distinct("sector").alias("_spellings")
    ).where(F.col("_spellings") > 1)
    variants = sector_map.withColumn("_norm", norm).join(spellings, "_norm", "left_semi").select(
        "symbol", "sector", F.lit("variant_spelling").alias("issue")
    )
    return unlisted.unionByName(variants).orderBy("symbol", "issue")


def _fault(kind: str, symbol: Column | None = None, date_key: Column | None = None, value: Column | None = None) -> Column:
    named = {"symbol": symbol, "date_key": date_key, "value": value}
    return F.struct(F.lit(kind).alias("kind"), *[
        (F.lit(None) if c is None else c).cast("string").alias(name) for name, c in named.items()
    ])


def refresh_blockers(
    quote_documents: DataFrame, listings: DataFrame, statuses: DataFrame | None = None, sound: DataFrame | None = None
) -> DataFrame:
    """Every input fault that must stop a refresh before anything is written.

    bad_date_key, repeated_date_key and fractional_volume are found in the
    used documents (current ok documents of listed symbols), in one pass over
    their entries; duplicate_listing in the company list; no_bars when no
    document is used, as every ok document has an entry.  ``statuses``
    (doc_id, symbol, fetched_at, status) are those of all documents, when
    already known.  The used documents of ``sound`` symbols had no fault
    before and are not read again.
    """
    if statuses is None:
        ensure_checkpoint_dir(quote_documents.sparkSession)
        statuses = document_statuses(quote_documents).checkpoint()
    unread = statuses if sound is None else statuses.join(sound, "symbol", "left_anti")
    docs = used_documents(quote_documents, listings, checked=False, statuses=unread)
    keys = F.map_keys("series")
    repeated = F.when(repeated_keys(F.col("series")), F.filter(
        F.array_distinct(keys), lambda k: F.size(F.filter(keys, lambda other: other == k)) > 1))
    cells = entries(docs.withColumn("_repeated", repeated), ["symbol", "_repeated"])
    symbol, key, volume = F.col("symbol"), F.col("date_key"), F.col("volume_text")
    found = F.array_compact(F.array(
        F.when(parse_date_key(key).isNull(), _fault("bad_date_key", symbol, key)),
        F.when(F.array_contains("_repeated", key), _fault("repeated_date_key", symbol, key)),
        F.when(is_fractional(volume), _fault("fractional_volume", symbol, key, volume)),
    ))
    in_entries = cells.select(F.inline(found))
    listed_twice = listings.groupBy("symbol").count().where(F.col("count") > 1).select(
        _fault("duplicate_listing", symbol).alias("fault")).select("fault.*")
    used = used_document_ids(quote_documents, listings, statuses)
    no_bars = used.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0).select(
        _fault("no_bars").alias("fault")).select("fault.*")
    return in_entries.unionByName(listed_twice).unionByName(no_bars).distinct()


def document_freshness(triaged: DataFrame, bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listed symbol: latest request, latest ok document, latest bar and days behind."""
    fetched = triaged.groupBy("symbol").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(F.col("status") == S.OK, F.col("fetched_at"))).alias("last_ok_fetched_at"),
    )
    last_bar = bars.groupBy("symbol").agg(F.max("date").alias("last_bar_date"))
    newest = bars.agg(F.max("date")).scalar()
    joined = listings.select("symbol").join(fetched, "symbol", "left").join(last_bar, "symbol", "left")
    return joined.select(
        "symbol", "last_fetched_at", "last_ok_fetched_at", "last_bar_date",
        days_between(newest, F.col("last_bar_date")).alias("days_behind"),
    ).orderBy("symbol")


def accepted_documents(quote_documents: DataFrame, statuses: DataFrame | None = None) -> DataFrame:
    """symbol, fetched_at and doc_id of each file-name symbol's current accepted document.

    ``statuses`` (doc_id, symbol, fetched_at, status), such as a stored
    triage, saves decoding the landing table again.
    """
    if statuses is None:
        statuses = document_statuses(quote_documents)
    return current_documents(statuses.select("doc_id", "symbol", "fetched_at", "status")).drop("status")
