"""Inputs with one unusual value, each made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from barnacle import jobs
from barnacle.plans import analytics, archive, loads
from barnacle.plans.audits import accepted_documents
from barnacle.sources import storage
from barnacle.sources.landing import read_inputs
from tests.helpers import at, landed_row, quote_body, write_tables

BODY = quote_body("AAA", {"2024-01-02": ("1", "9", "1", "2", "10")})


def test_a_symbol_listed_twice_has_each_fact_once(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, [landed_row(1, "AAA", BODY, at("2024-01-03"))], [(4, "AAA", "A"), (9, "AAA", "A again")], [])
    assert [r.symbol_id for r in jobs.fact_stock_prices(spark, folder).collect()] == [1]


def test_updates_write_a_folder_per_symbol_and_nothing_without_news(spark, scratch_dir):
    rows = [landed_row(1, "AAA", BODY, at("2024-01-03")), landed_row(2, "", BODY, at("2024-01-03"))]
    documents = spark.createDataFrame(rows, read_inputs(spark, write_tables(spark, f"{scratch_dir}/in", rows, [], [])).quote_documents.schema)
    root = f"{scratch_dir}/archive"
    for _ in range(2):
        stored = archive.update_archive(spark, documents, accepted_documents(documents), root)
        assert sorted((r.symbol, r.doc_id, r.body) for r in stored.collect()) == [("", 2, BODY), ("AAA", 1, BODY)]
    [version] = storage.committed_versions(spark, root)
    assert f"{archive.FOLDER}=AAA" in os.listdir(storage.table_path(root, version, "payloads"))
    nothing = archive.update_archive(spark, documents.limit(0), accepted_documents(documents.limit(0)), f"{scratch_dir}/none")
    assert nothing.collect() == [] and not os.path.exists(f"{scratch_dir}/none")


def test_a_folder_without_files_gives_an_empty_warehouse(spark, scratch_dir):
    inputs = read_inputs(spark, write_tables(spark, f"{scratch_dir}/in", [], [(1, "AAA", "A")], []))
    assert loads.warehouse_from_files(spark, f"{scratch_dir}/missing", inputs.listings, inputs.sector_map, f"{scratch_dir}/w").collect() == []


def test_saved_files_are_not_opened_again_after_the_load(spark, scratch_dir):
    inputs = read_inputs(spark, write_tables(spark, f"{scratch_dir}/in", [], [(1, "AAA", "A")], []))
    os.mkdir(f"{scratch_dir}/files")
    with open(f"{scratch_dir}/files/AAA_raw.json", "w") as out:
        out.write(BODY)
    loaded = loads.warehouse_from_files(spark, f"{scratch_dir}/files", inputs.listings, inputs.sector_map, f"{scratch_dir}/w")
    os.rename(f"{scratch_dir}/files", f"{scratch_dir}/away")
    assert [(r.symbol, r.listed, r.bars) for r in loaded.collect()] == [("AAA", True, 1)]


def test_huge_and_zero_closes(spark):
    day = dt.date(2024, 1, 2)
    rows = [("BIG", day, 1e15, 3), ("BIG", dt.date(2024, 1, 3), 1.0, 1), ("NIL", day, 0.0, 1), ("NIL", dt.date(2024, 1, 3), 0.0, 1)]
    history = spark.createDataFrame(rows, "symbol string, date date, close double, volume bigint")
    assert {r.symbol: r.vwap for r in analytics.volume_weighted_close(history).collect()} == {"BIG": (3e15 + 1) / 4, "NIL": 0.0}
    falls = {r.symbol: tuple(r)[1:] for r in analytics.max_drawdown(history).collect()}
    assert falls["NIL"] == (0.0, day, day)


def test_no_facts_give_no_clusters(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, [], [(1, "AAA", "A")], [])
    assert jobs.volatility_clusters(spark, folder).collect() == []
