"""Triage of landed documents and decoding of their series."""

from __future__ import annotations

import json

import pytest

from barnacle.plans.bars import daily_bars
from barnacle.sources.documents import triage
from tests.helpers import at, landed_row, quote_body

GOOD = quote_body("AAA", {"2024-01-31": ("100.0000", "103.0000", "99.0000", "102.0000", "1000")})

# Bodies below are made up for the test, including the failure responses.
CASES = [
    (GOOD, 200, "ok"),
    (GOOD, None, "ok"),
    (GOOD, 500, "http_error"),
    (None, 200, "http_error"),
    ('{"Error Message": "bad symbol"}', 200, "error"),
    ('{"Note": "slow down"}', 200, "rate_limited"),
    ('{"Information": "premium only"}', 200, "empty"),
    ('{"Meta Data": {}, "Time Series (Daily)": {}}', 200, "empty"),
    ('{"Time Series (Daily)": "none"}', 200, "empty"),
    ("<html><body>502 Bad Gateway</body></html>", 200, "corrupt"),
    ("", 200, "corrupt"),
    ("   ", 200, "corrupt"),
    (GOOD[:200], 200, "corrupt"),
    (GOOD + " trailing text", 200, "corrupt"),
    ("[1, 2]", 200, "corrupt"),
    (GOOD.replace('"', "'"), 200, "corrupt"),
    (GOOD + "] junk }", 200, "corrupt"),
    (GOOD + "] , [" + GOOD, 200, "corrupt"),
    (json.dumps({"Time Series (Daily)": json.dumps({"2024-01-31": {"1. open": "1"}})}), 200, "empty"),
    (json.dumps({"Information": 'a "Time Series (Daily)": "text"'} | json.loads(GOOD)), 200, "ok"),
]


@pytest.mark.parametrize("body,http,expected", CASES)
def test_triage_status(spark, body, http, expected):
    row = landed_row(1, "AAA", body, at("2024-02-01"), status=http)
    docs = spark.createDataFrame([row], "doc_id bigint, file_path string, fetched_at timestamp, "
                                 "landed_at timestamp, http_status int, body string")
    assert triage(docs).first().status == expected


# Made-up bodies: two objects in a row, text around an object, closed brackets, single quotes, and documents without a series.
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_one_complete_object_is_a_document(spark, ansi):
    good = quote_body("AAA", {"2024-01-31": ("1", "2", "1", "2", "10")})
    bodies = {good: "ok", f" {good}\n": "ok", good + good: "corrupt", good + "," + good: "corrupt", good + " x}": "corrupt", good + "] junk }": "corrupt", good + "] , [" + good: "corrupt", good.replace('"', "'"): "corrupt", json.dumps({"Time Series (Daily)": good}): "empty", '{"Meta Data": {}}': "empty", "[" + good + "]": "corrupt"}
    rows = [landed_row(i, "AAA", body, at("2024-02-01")) for i, body in enumerate(bodies)]
    docs = spark.createDataFrame(rows, "doc_id bigint, file_path string, fetched_at timestamp, landed_at timestamp, http_status int, body string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert [r.status for r in triage(docs).orderBy("doc_id").collect()] == list(bodies.values())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_repeated_delivery_counts_once_and_file_name_wins(spark):
    body = quote_body("AAA", {"2024-01-31": ("1", "2", "1", "2", "10")}, meta_symbol="aaa")
    rows = [landed_row(1, "AAA", body, at("2024-02-01"))] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, file_path string, fetched_at timestamp, "
                                 "landed_at timestamp, http_status int, body string")
    out = triage(docs).collect()
    assert len(out) == 1 and out[0].symbol == "AAA"
    listings = spark.createDataFrame([(1, "AAA", "A Inc")], "position bigint, symbol string, company_name string")
    assert daily_bars(docs, listings).count() == 1


def test_used_document_with_repeated_key_stops_the_job(spark):
    # Made-up document whose series writes one date twice.
    body = ('{"Meta Data": {}, "Time Series (Daily)": {"2024-01-02": {"1. open": "1"}, '
            '"2024-01-02": {"1. open": "2"}}}')
    docs = spark.createDataFrame([landed_row(1, "AAA", body, at("2024-02-01"))],
                                 "doc_id bigint, file_path string, fetched_at timestamp, "
                                 "landed_at timestamp, http_status int, body string")
    listings = spark.createDataFrame([(1, "AAA", "A Inc")], "position bigint, symbol string, company_name string")
    with pytest.raises(Exception, match="repeated date key"):
        daily_bars(docs, listings).collect()


@pytest.mark.parametrize("key,volume,message", [("2024-02-30", "1", "invalid date key"),
                                                 ("2024-01-02", "12.5", "fractional volume")])
def test_bad_entries_stop_the_job(spark, key, volume, message):
    body = quote_body("AAA", {key: ("1", "2", "1", "2", volume)})
    docs = spark.createDataFrame([landed_row(1, "AAA", body, at("2024-03-01"))],
                                 "doc_id bigint, file_path string, fetched_at timestamp, "
                                 "landed_at timestamp, http_status int, body string")
    listings = spark.createDataFrame([(1, "AAA", "A Inc")], "position bigint, symbol string, company_name string")
    with pytest.raises(Exception, match=message):
        daily_bars(docs, listings).select("date").collect()


def test_landed_files_read_whole_and_feed_daily_bars(spark, scratch_dir):
    import os

    from barnacle.sources.landing import read_landed_files

    # Made-up responses written as files, one per symbol, multi-line JSON.
    os.makedirs(f"{scratch_dir}/raw")
    bodies = {
        "A B+%20é": '{"Note": "slow\\r\\n down"}\r\n',
        "AAA": quote_body("AAA", {"2024-01-30": ("1", "2", "1", "2", "10"), "2024-01-31": ("2", "3", "2", "3", "12")}),
        "BBB": '{"Error Message": "bad symbol"}',
    }
    for sym, body in bodies.items():
        with open(f"{scratch_dir}/raw/{sym}_raw.json", "w", newline="") as fh:
            fh.write(body)
    landed = read_landed_files(spark, f"{scratch_dir}/raw")
    got = {r.body for r in landed.collect()}
    assert got == set(bodies.values())
    statuses = {r.symbol: r.status for r in triage(landed).collect()}
    assert statuses == {"AAA": "ok", "BBB": "error", "A B+%20é": "rate_limited"}
    listings = spark.createDataFrame([(1, "AAA", "A Inc"), (2, "BBB", "B Inc")],
                                     "position bigint, symbol string, company_name string")
    bars = daily_bars(landed, listings).orderBy("date").collect()
    assert [(str(b.date), b.close, b.daily_change) for b in bars] == [("2024-01-30", 2.0, 1.0), ("2024-01-31", 3.0, 1.0)]


def test_refresh_blockers_report_every_kind(spark, scratch_dir):
    from barnacle.plans.audits import refresh_blockers

    # Made-up documents with each fault a refresh must refuse.
    repeated = ('{"Meta Data": {}, "Time Series (Daily)": {"2024-01-02": {"1. open": "1"}, '
                '"2024-01-02": {"1. open": "2"}}}')
    docs = spark.createDataFrame([
        landed_row(1, "AAA", quote_body("AAA", {"2024-02-30": ("1", "2", "1", "2", "10")}), at("2024-03-01")),
        landed_row(2, "BBB", repeated, at("2024-03-01")),
        landed_row(3, "CCC", quote_body("CCC", {"2024-01-02": ("1", "2", "1", "2", "12.5")}), at("2024-03-01")),
    ], "doc_id bigint, file_path string, fetched_at timestamp, landed_at timestamp, http_status int, body string")
    listings = spark.createDataFrame([(1, "AAA", "A"), (2, "BBB", "B"), (3, "CCC", "C"), (4, "CCC", "C again")],
                                     "position bigint, symbol string, company_name string")
    got = sorted(tuple(r) for r in refresh_blockers(docs, listings).collect())
    assert got == [
        ("bad_date_key", "AAA", "2024-02-30", None),
        ("duplicate_listing", "CCC", None, None),
        ("fractional_volume", "CCC", "2024-01-02", "12.5"),
        ("repeated_date_key", "BBB", "2024-01-02", None),
    ]
    empty = spark.createDataFrame([landed_row(9, "AAA", '{"Note": "slow down"}', at("2024-03-01"))],
                                  "doc_id bigint, file_path string, fetched_at timestamp, landed_at timestamp, "
                                  "http_status int, body string")
    assert [r.kind for r in refresh_blockers(empty, listings.limit(1)).collect()] == ["no_bars"]


def test_retry_queue_reasons_and_ties(spark):
    from barnacle.plans.audits import retry_queue

    good = quote_body("X", {"2024-01-02": ("1", "2", "1", "2", "10")})
    t = at("2024-03-01")
    # Made-up fetch history: AAA's newest fetch was rate limited, BBB's failed,
    # CCC's newest two share a fetch time and the larger doc_id is ok, DDD's is
    # an unknown-symbol error, EEE was never requested.
    rows = [
        landed_row(1, "AAA", good, at("2024-02-01")), landed_row(2, "AAA", '{"Note": "slow down"}', t),
        landed_row(3, "BBB", None, t, status=503),
        landed_row(4, "CCC", '{"Note": "slow down"}', t), landed_row(5, "CCC", good, t),
        landed_row(6, "DDD", '{"Error Message": "bad symbol"}', t),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, file_path string, fetched_at timestamp, "
                                 "landed_at timestamp, http_status int, body string")
    listings = spark.createDataFrame([(i, s, s) for i, s in enumerate(["AAA", "BBB", "CCC", "DDD", "EEE"])],
                                     "position bigint, symbol string, company_name string")
    got = {r.symbol: (r.reason, r.last_fetched_at is None) for r in retry_queue(docs, listings).collect()}
    assert got == {"AAA": ("rate_limited", False), "BBB": ("http_error", False), "EEE": ("missing", True)}


def test_late_documents_across_landing_days(spark):
    import datetime as dt

    from barnacle.plans.audits import late_documents

    base = at("2024-03-01", 0)

    def row(doc, sym, fetched_h, landed_h):
        return landed_row(doc, sym, '{"Note": "x"}', base + dt.timedelta(hours=fetched_h),
                          base + dt.timedelta(hours=landed_h))

    # Made-up deliveries: doc 1 is fetched first but lands two days later,
    # after docs 2 and 3 (newer fetches, doc 3 the newest); doc 4 lands in
    # order; doc 5 of another symbol is never late.
    rows = [row(1, "AAA", 0, 50), row(2, "AAA", 1, 2), row(3, "AAA", 3, 30), row(4, "AAA", 60, 61),
            row(5, "BBB", 0, 70)]
    docs = spark.createDataFrame(rows, "doc_id bigint, file_path string, fetched_at timestamp, "
                                 "landed_at timestamp, http_status int, body string")
    got = [(r.doc_id, r.newer_doc_id) for r in late_documents(triage(docs)).collect()]
    expected = []
    for d, s, f, l, *_ in rows:
        newer = [(f2, d2) for d2, s2, f2, l2, *_ in rows if s2 == s and f2 > f and l2 < l]
        if newer:
            expected.append((d, max(newer)[1]))
    assert got == sorted(expected) == [(1, 3)]


def test_cells_of_repeated_deliveries_and_repeated_keys(spark):
    from barnacle.plans.audits import raw_bar_cells

    # Made-up documents: the first landed three times and writes one date twice.
    repeated = ('{"Time Series (Daily)": {"2024-01-02": {"1. open": "1"}, "2024-01-02": {"1. open": "2"}}}')
    other = quote_body("BBB", {"2024-01-02": ("1", "2", "1", " 2", "10")})
    rows = [landed_row(1, "AAA", repeated, at("2024-03-01"))] * 3 + [landed_row(2, "BBB", other, at("2024-03-01"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, file_path string, fetched_at timestamp, landed_at timestamp, "
                                       "http_status int, body string")
    got = sorted((r.doc_id, r.symbol, r.date_key, r.open_text, r.close_text) for r in raw_bar_cells(docs).collect())
    assert got == [(1, "AAA", "2024-01-02", "1", None), (1, "AAA", "2024-01-02", "2", None),
                   (2, "BBB", "2024-01-02", "1", " 2")]
