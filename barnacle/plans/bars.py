"""Daily bars: the current document of every listed symbol as typed, enriched rows.

Plan shape: decode and triage every landed row where it is read (no
shuffle), reduce to one current document per symbol with a pre-aggregated
``max``, fetch only those documents' bodies through a semi-join whose small
side is bounded by the company list, then explode and type the entries in
one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barnacle import schemas as S
from barnacle.functions.dates import parse_date_key
from barnacle.functions.numeric import (
    is_fractional,
    lenient_double,
    lenient_volume,
    round2,
)
from barnacle.operators.latest import latest_per_key
from barnacle.session import bounded_broadcast
from barnacle.sources.documents import decode, entries, repeated_keys, spread


def measures(open_: Column, high: Column, low: Column, close: Column) -> list[Column]:
    """daily_change, daily_change_pct (from the rounded change) and daily_range."""
    change = round2(close - open_)
    pct = F.when(open_ != 0, round2(F.try_divide(change, open_) * 100.0))
    return [
        change.alias("daily_change"),
        pct.alias("daily_change_pct"),
        round2(high - low).alias("daily_range"),
    ]


def current_documents(triaged: DataFrame) -> DataFrame:
    """Per file-name symbol, its accepted (ok or empty) document with the greatest
    fetched_at, ties by greatest doc_id.  Failed fetches never count."""
    accepted = triaged.where(F.col("status").isin(*S.ACCEPTED_STATUSES))
    return latest_per_key(accepted, ["symbol"], ["fetched_at", "doc_id"], ["status"])


def _fail(message: Column) -> Column:
    return F.raise_error(message)


def checked_documents(decoded: DataFrame) -> DataFrame:
    """Stop the job when a used document writes an entry key twice."""
    guard = F.when(
        repeated_keys(F.col("series")),
        _fail(F.concat(F.lit("repeated date key in document "), F.col("doc_id").cast("string"))),
    ).otherwise(F.lit(True))
    return decoded.where(guard)


def typed_entries(cells: DataFrame, extra: list[str]) -> DataFrame:
    """Type the text cells of series entries into bars with derived measures.

    Stops the job on an entry key that is not a real YYYY-MM-DD date, or on a
    numeric volume with a fraction.  The checks sit in a filter, so they hold
    whichever columns a later step keeps.
    """
    date = parse_date_key(F.col("date_key"))
    bad_date = date.isNull()
    fractional = is_fractional(F.col("volume_text"))
    guard = (
        F.when(
            bad_date,
            _fail(F.concat(F.lit("invalid date key '"), F.coalesce(F.col("date_key"), F.lit("")),
                           F.lit("' in document "), F.col("doc_id").cast("string"))),
        )
        .when(
            fractional,
            _fail(F.concat(F.lit("fractional volume '"), F.col("volume_text"),
                           F.lit("' in document "), F.col("doc_id").cast("string"))),
        )
        .otherwise(F.lit(True))
    )
    typed = cells.where(guard).select(
        *extra,
        date.alias("date"),
        *[lenient_double(F.col(f"{c}_text")).alias(c) for c in S.PRICE_COLUMNS],
        lenient_volume(F.col("volume_text")).alias("volume"),
    )
    return typed.select(
        *extra, "date", "open", "high", "low", "close", "volume",
        *measures(F.col("open"), F.col("high"), F.col("low"), F.col("close")),
    )


def document_statuses(quote_documents: DataFrame) -> DataFrame:
    """doc_id, symbol, fetched_at and status of every landed row (repeats kept)."""
    return decode(spread(quote_documents), ["doc_id", "fetched_at"], with_series=False).select(
        "doc_id", "symbol", "fetched_at", "status"
    )


def used_document_ids(
    quote_documents: DataFrame, listings: DataFrame, statuses: DataFrame | None = None
) -> DataFrame:
    """doc_id and symbol of the current document of each listed symbol, when it is ok.

    ``statuses`` (doc_id, symbol, fetched_at, status), such as a stored
    triage, saves decoding the landing table again.  Repeated deliveries
    cannot change a maximum, so rows are not de-duplicated before the choice.
    """
    if statuses is None:
        statuses = document_statuses(quote_documents)
    current = current_documents(statuses.select("doc_id", "symbol", "fetched_at", "status"))
    listed = listings.select("symbol").distinct()
    return current.where(F.col("status") == S.OK).join(listed, "symbol", "left_semi").select(
        "doc_id", "symbol"
    )


def used_documents(
    quote_documents: DataFrame,
    listings: DataFrame,
    checked: bool = True,
    listing_rows: int | None = None,
    statuses: DataFrame | None = None,
) -> DataFrame:
    """Landed rows of the used documents, one copy each, decoded (and checked)."""
    ids = used_document_ids(quote_documents, listings, statuses)
    # One used document per listed symbol at most, so the company list bounds this side.
    small = bounded_broadcast(ids.select("doc_id"), probe=listings, known_rows=listing_rows)
    rows = quote_documents.join(small, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    decoded = decode(rows, ["doc_id", "fetched_at"])
    return checked_documents(decoded) if checked else decoded


def daily_bars(
    quote_documents: DataFrame,
    listings: DataFrame,
    listing_rows: int | None = None,
    statuses: DataFrame | None = None,
) -> DataFrame:
    """Typed daily bars of every listed symbol's current ok document.

    Columns: date, open, high, low, close, volume, symbol, daily_change,
    daily_change_pct, daily_range; one row per series entry.  ``listing_rows``
    is the size of the company list when already counted; ``statuses`` are
    the documents' statuses when already triaged.
    """
    docs = used_documents(quote_documents, listings, listing_rows=listing_rows, statuses=statuses)
    cells = entries(docs, ["doc_id", "symbol"])
    bars = typed_entries(cells, ["symbol"])
    return bars.select(
        "date", "open", "high", "low", "close", "volume", "symbol",
        "daily_change", "daily_change_pct", "daily_range",
    )


def bar_sanity_violations(bars: DataFrame) -> DataFrame:
    """One row per bar and broken shape rule; a rule involving NULL is not broken."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    rules = [
        ("low_above_high", lo > h),
        ("open_outside_range", (o < lo) | (o > h)),
        ("close_outside_range", (c < lo) | (c > h)),
        ("nonpositive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
        ("negative_volume", v < 0),
    ]
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return bars.select("symbol", "date", F.explode(F.array_compact(broken)).alias("rule"))
