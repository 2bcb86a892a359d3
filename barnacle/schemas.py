"""Names and schemas of the quote-document format and of every output table."""

# Top-level keys of a quote document, and the keys of one daily entry.
META_KEY = "Meta Data"
SERIES_KEY = "Time Series (Daily)"
ERROR_KEY = "Error Message"
NOTE_KEY = "Note"

# Daily entry field names as the price service writes them, paired with the
# plain column names used everywhere else.
BAR_FIELDS = [
    ("open", "1. open"),
    ("high", "2. high"),
    ("low", "3. low"),
    ("close", "4. close"),
    ("volume", "5. volume"),
]
PRICE_COLUMNS = ["open", "high", "low", "close"]

# Metadata fields kept for lineage checks, paired with their output names.
META_FIELDS = [
    ("meta_symbol", "2. Symbol"),
    ("last_refreshed", "3. Last Refreshed"),
    ("output_size", "4. Output Size"),
    ("time_zone", "5. Time Zone"),
]

# Document statuses, in the order in which triage tests them.
HTTP_ERROR = "http_error"
CORRUPT = "corrupt"
ERROR = "error"
RATE_LIMITED = "rate_limited"
EMPTY = "empty"
OK = "ok"
ACCEPTED_STATUSES = (OK, EMPTY)

MEASURES = [
    "open", "high", "low", "close", "volume",
    "daily_change", "daily_change_pct", "daily_range",
]

BARS = (
    "date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "symbol STRING, daily_change DOUBLE, daily_change_pct DOUBLE, daily_range DOUBLE"
)
DIM_COMPANY = "symbol_id INT, symbol STRING, company_name STRING, sector STRING"
DIM_DATE = (
    "date_id INT, full_date DATE, year INT, month INT, day INT, quarter INT, "
    "day_of_week STRING, is_month_end INT"
)
FACT = (
    "date_id INT, symbol_id INT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, daily_change DOUBLE, daily_change_pct DOUBLE, daily_range DOUBLE"
)
FLAT = (
    "date DATE, symbol STRING, company_name STRING, sector STRING, year INT, month INT, "
    "quarter INT, day_of_week STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, daily_change DOUBLE, daily_change_pct DOUBLE, daily_range DOUBLE"
)
HISTORY = (
    "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, daily_change DOUBLE, daily_change_pct DOUBLE, daily_range DOUBLE, "
    "source_doc_id BIGINT"
)
QUOTE_DOCUMENTS = (
    "doc_id BIGINT, file_path STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP, "
    "http_status INT, body STRING"
)
LISTINGS = "position BIGINT, symbol STRING, company_name STRING"
SECTOR_MAP = "symbol STRING, sector STRING"

BAR_CHANGES = "symbol STRING, date DATE, action STRING, old_close DOUBLE, new_close DOUBLE, source_doc_id BIGINT"
