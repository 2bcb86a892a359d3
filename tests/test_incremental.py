"""Refreshing from new documents only, and reports as of past months."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from barnacle import jobs
from barnacle.plans import archive, refresh
from barnacle.sources import storage
from barnacle.sources.landing import Inputs, read_inputs
from tests.helpers import at, landed_row, quote_body, write_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _bars(*closes: str) -> dict:
    return {f"2024-01-{2 + i:02d}": ("1", "9", "1", close, "10") for i, close in enumerate(closes)}


LISTINGS = [(1, "AAA", "A Inc"), (2, "BBB", "B Inc"), (3, "CCC", "C Inc"), (4, "DDD", "D Inc")]


def _documents() -> list[tuple]:
    """Made-up landings of two months, in which each company meets another kind of news."""
    empty = '{"Meta Data": {"2. Symbol": "CCC"}, "Time Series (Daily)": {}}'
    return [
        landed_row(1, "AAA", quote_body("AAA", _bars("2", "3")), at("2024-01-05")),
        landed_row(2, "BBB", quote_body("BBB", _bars("4")), at("2024-01-20")),
        landed_row(3, "CCC", quote_body("CCC", _bars("5", "6")), at("2024-01-05")),
        # One bar changed and one came; an older fetch came late; a company lost its bars; another is new.
        landed_row(4, "AAA", quote_body("AAA", _bars("2", "8", "9")), at("2024-02-05")),
        landed_row(5, "BBB", quote_body("BBB", _bars("7", "7")), at("2024-01-06"), at("2024-02-06")),
        landed_row(6, "CCC", empty, at("2024-02-05")),
        landed_row(7, "DDD", quote_body("DDD", _bars("1")), at("2024-02-05")),
    ]


def _tables(spark, folder: str, documents: list[tuple]) -> str:
    return write_tables(spark, folder, documents, LISTINGS, [("AAA", "Tech"), ("BBB", "Tech")])


def test_replaced_documents_and_their_bars(spark, scratch_dir):
    tables = _tables(spark, f"{scratch_dir}/in", _documents())
    assert _rows(jobs.incremental_refresh(spark, tables, at("2024-01-31"))) == [
        ("AAA", 1, 4, 1, 0, 1), ("CCC", 3, 6, 0, 2, 0), ("DDD", None, 7, 1, 0, 0)]
    everything_new = _rows(jobs.incremental_refresh(spark, tables, at("2023-01-01")))
    assert everything_new == [("AAA", None, 4, 3, 0, 0), ("BBB", None, 2, 1, 0, 0), ("CCC", None, 6, 0, 0, 0), ("DDD", None, 7, 1, 0, 0)]
    assert _rows(jobs.incremental_refresh(spark, tables, at("2024-03-01"))) == []


def test_incremental_refresh_stores_what_a_full_one_does(spark, data_root, scratch_dir):
    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    middle = inputs.quote_documents.select(F.timestamp_micros(F.percentile_approx(F.unix_micros("landed_at"), 0.7))).first()[0]
    one, two = f"{scratch_dir}/one", f"{scratch_dir}/two"
    refresh.incremental_refresh(spark, inputs, middle, one, f"{one}_archive")
    refresh.refresh(spark, inputs, two, f"{two}_archive")
    assert len(storage.committed_versions(spark, one)) == 2
    run = storage.committed_version(spark, one)
    assert run == storage.committed_version(spark, two)
    for table in refresh.STAGE_OF:
        assert _rows(refresh.stored_table(spark, one, run, table)) == _rows(refresh.stored_table(spark, two, run, table)), table
    assert _rows(archive.read_archive(spark, f"{one}_archive")) == _rows(archive.read_archive(spark, f"{two}_archive"))


def test_only_new_documents_are_read_again(spark, scratch_dir):
    inputs = read_inputs(spark, _tables(spark, f"{scratch_dir}/in", _documents()))
    early = Inputs(inputs.quote_documents.where(F.col("doc_id") <= 3), inputs.listings, inputs.sector_map)
    root = f"{scratch_dir}/wh"
    refresh.refresh(spark, early, root, f"{scratch_dir}/archive")
    base = storage.committed_version(spark, root)
    # Bodies of documents known before are gone, which only matters to who reads them.
    emptied = inputs.quote_documents.withColumn("body", F.when(F.col("doc_id") > 3, F.col("body")))
    refresh.refresh(spark, Inputs(emptied, inputs.listings, inputs.sector_map), root, f"{scratch_dir}/archive", base=base)
    closes = refresh.stored_table(spark, root, storage.committed_version(spark, root), "flat_view").select("symbol", "close")
    assert _rows(closes) == [("AAA", 2.0), ("AAA", 8.0), ("AAA", 9.0), ("BBB", 4.0), ("DDD", 1.0)]


def test_faulty_news_leaves_the_stored_tables(spark, scratch_dir):
    # Made-up document with an impossible date key.
    faulty = landed_row(8, "BBB", quote_body("BBB", {"2024-02-30": ("1", "2", "1", "2", "10")}), at("2024-02-07"))
    inputs = read_inputs(spark, _tables(spark, f"{scratch_dir}/in", [*_documents(), faulty]))
    root = f"{scratch_dir}/wh"
    with pytest.raises(refresh.RefreshBlocked, match="bad_date_key"):
        refresh.incremental_refresh(spark, inputs, at("2024-01-31"), root, f"{scratch_dir}/archive")
    assert len(storage.committed_versions(spark, root)) == 1
    assert archive.read_archive(spark, f"{scratch_dir}/archive").count() == 3


def test_past_sector_reports(spark, scratch_dir):
    quiet = landed_row(9, "AAA", None, at("2024-04-02"))
    tables = _tables(spark, f"{scratch_dir}/in", [*_documents(), quiet])
    got = {(r["month"], r["sector"]): tuple(r)[3:] for r in jobs.report_replay(spark, tables).collect()}
    assert {key: (n, close) for key, (n, _, close) in got.items()} == {
        (1, "Tech"): (2, 3.0), (1, "Unknown"): (1, 5.5),
        **{(month, "Tech"): (2, 5.75) for month in (2, 3, 4)}, **{(month, "Unknown"): (1, 1.0) for month in (2, 3, 4)}}


def test_last_replayed_report_is_the_present_one(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    replayed = [tuple(r) for r in jobs.report_replay(spark, tables).collect()]
    last = max(r[:2] for r in replayed)
    assert sorted(r[2:] for r in replayed if r[:2] == last) == _rows(jobs.sector_performance(spark, tables))
