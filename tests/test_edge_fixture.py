"""A small warehouse with every edge case: tied best days, a stale symbol,
bad numbers, a leap day, an unmapped sector and a failed document."""

from __future__ import annotations

import pytest

from barnacle import jobs
from tests.helpers import at, landed_row, quote_body, write_tables

NA = "n/a"


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    # Companies, prices and the failure response below are made up for the test.
    docs = [
        landed_row(1, "AAA", quote_body("AAA", {
            "2024-01-31": ("100", "103", "99", "102", "1000"),
            "2024-02-01": ("50", "52", "49", "51", "1000"),
            "2024-02-29": ("100", "101", "95", "96", "1000"),
        }), at("2024-02-29")),
        landed_row(2, "BBB", quote_body("BBB", {"2024-01-31": ("20", "22", "20", "21", "500")}), at("2024-01-31")),
        landed_row(3, "CCC", quote_body("CCC", {
            "2024-02-01": (NA, "11", "9", "10", NA),
            "2024-02-29": ("10", "10", "9", "9", "200"),
        }), at("2024-02-29")),
        landed_row(4, "DDD", '{"Error Message": "bad symbol"}', at("2024-02-29")),
    ]
    listings = [(10, "AAA", "Alpha Inc"), (20, "BBB", "Beta, \"B\" Corp"), (30, "CCC", " Gamma "), (40, "DDD", None)]
    sectors = [("AAA", "Tech"), ("BBB", "Tech"), ("DDD", "Energy")]
    return write_tables(spark, folder, docs, listings, sectors)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_dimensions(spark, edge_dir):
    assert rows(jobs.dim_company(spark, edge_dir).orderBy("symbol_id"), "symbol_id", "symbol", "sector") == [
        (1, "AAA", "Tech"), (2, "BBB", "Tech"), (3, "CCC", "Unknown"), (4, "DDD", "Energy")]
    got = rows(jobs.dim_date(spark, edge_dir).orderBy("date_id"), "date_id", "full_date", "day_of_week", "is_month_end")
    assert [(a, str(b), c, d) for a, b, c, d in got] == [
        (1, "2024-01-31", "Wednesday", 1), (2, "2024-02-01", "Thursday", 0), (3, "2024-02-29", "Thursday", 1)]


def test_reports(spark, edge_dir):
    assert [(s, str(d), c) for s, d, c in rows(jobs.latest_close(spark, edge_dir), "symbol", "latest_date", "latest_close")] == [
        ("AAA", "2024-02-29", 96.0), ("CCC", "2024-02-29", 9.0)]
    assert rows(jobs.monthly_returns(spark, edge_dir), "symbol", "year", "month", "avg_daily_return_pct", "avg_close") == [
        ("AAA", 2024, 1, 2.0, 102.0), ("AAA", 2024, 2, -1.0, 73.5), ("BBB", 2024, 1, 5.0, 21.0), ("CCC", 2024, 2, -10.0, 9.5)]
    assert rows(jobs.volatility_ranking(spark, edge_dir), "symbol", "avg_daily_range", "avg_abs_change_pct",
                "max_single_day_range") == [("CCC", 1.5, 10.0, 2.0), ("BBB", 2.0, 5.0, 2.0), ("AAA", 4.33, 2.67, 6.0)]
    assert [(s, str(d), p) for s, d, p in rows(jobs.best_day(spark, edge_dir), "symbol", "best_day", "pct_gain")] == [
        ("BBB", "2024-01-31", 5.0), ("AAA", "2024-01-31", 2.0), ("AAA", "2024-02-01", 2.0), ("CCC", "2024-02-29", -10.0)]
    assert rows(jobs.sector_performance(spark, edge_dir), "sector", "num_companies", "avg_daily_return_pct",
                "avg_close_price") == [("Tech", 2, 1.25, 67.5), ("Unknown", 1, -10.0, 9.5)]


def test_dashboard(spark, edge_dir):
    cards = rows(jobs.latest_close_cards(spark, edge_dir), "symbol", "latest_date", "latest_close")
    assert [(s, str(d), c) for s, d, c in cards] == [
        ("AAA", "2024-02-29", 96.0), ("BBB", "2024-01-31", 21.0), ("CCC", "2024-02-29", 9.0)]
    assert rows(jobs.range_ranking(spark, edge_dir), "symbol", "avg_daily_range", "range_rank") == [
        ("AAA", 4.33, 1), ("BBB", 2.0, 2), ("CCC", 1.5, 3)]


def test_bad_numbers_become_null(spark, edge_dir):
    bad = jobs.daily_bars(spark, edge_dir).where("symbol = 'CCC' AND date = DATE'2024-02-01'").first()
    assert bad.open is None and bad.volume is None and bad.daily_change is None
    assert bad.daily_change_pct is None and bad.daily_range == 2.0


def test_stale_symbol_and_counts(spark, edge_dir):
    assert [(s, str(d), n) for s, d, n in rows(jobs.stale_symbols(spark, edge_dir), "symbol", "last_date", "days_behind")] == [
        ("BBB", "2024-01-31", 29)]
    counts = dict(rows(jobs.refresh_row_counts(spark, edge_dir), "table_name", "row_count"))
    assert counts == {"bars": 6, "dim_company": 4, "dim_date": 3, "fact_stock_prices": 6, "flat_view": 6}


def test_company_names_survive_csv(spark, edge_dir):
    back = jobs.export_flat_csv(spark, edge_dir)
    names = {r.symbol: r.company_name for r in back.collect()}
    assert names["BBB"] == 'Beta, "B" Corp' and names["CCC"] == " Gamma "
    assert {r.date for r in back.collect()} >= {"2024-01-31 00:00:00"}


def test_table_csvs_parse_back_to_the_tables(spark, edge_dir):
    from barnacle import schemas as S
    from barnacle.plans.warehouse import read_csv
    from barnacle.session import job_root

    report = {r.table_name: r for r in jobs.export_tables_csv(spark, edge_dir).collect()}
    assert report["dim_company"].header == "symbol_id,symbol,company_name,sector"
    folder = job_root(spark, edge_dir, "csv")
    back = read_csv(spark, f"{folder}/dim_company", S.DIM_COMPANY)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in jobs.dim_company(spark, edge_dir).collect())
    dates = read_csv(spark, f"{folder}/dim_date", S.DIM_DATE.replace("full_date DATE", "full_date STRING")).collect()
    assert sorted(r.full_date for r in dates) == ["2024-01-31 00:00:00", "2024-02-01 00:00:00", "2024-02-29 00:00:00"]
    facts = read_csv(spark, f"{folder}/fact_stock_prices", S.FACT)
    assert [(r.symbol_id, r.date_id) for r in facts.collect()] == sorted((r.symbol_id, r.date_id) for r in facts.collect())
    assert sorted(tuple(r) for r in facts.collect()) == sorted(tuple(r) for r in jobs.fact_stock_prices(spark, edge_dir).collect())


def test_partitioned_flat_view_reads_back_whole(spark, edge_dir):
    from barnacle import schemas as S
    from barnacle.session import job_root

    months = {(r.year, r.month): r.rows for r in jobs.flat_view_partitioned_write(spark, edge_dir).collect()}
    assert months == {(2024, 1): 2, (2024, 2): 4}
    stored = spark.read.schema(S.FLAT).parquet(job_root(spark, edge_dir, "flat_view_by_month"))
    flat = jobs.flat_view(spark, edge_dir)
    assert sorted(tuple(r) for r in stored.select(*flat.columns).collect()) == sorted(tuple(r) for r in flat.collect())
