"""Bar versions, incremental histories and jobs over them, on small made-up tables with worked-out results."""

from __future__ import annotations

import datetime as dt

import pytest

from barnacle import jobs, schemas
from barnacle.operators.ranking import global_rank
from barnacle.plans import analytics, history, warehouse
from barnacle.session import input_key, job_root
from barnacle.sources import storage
from barnacle.sources.landing import read_inputs
from tests.helpers import at, landed_row, quote_body, write_tables

HISTORY = "symbol string, date date, close double"


def _bar(close: str, volume: str = "10") -> tuple:
    return ("1", "9", "1", close, volume)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_bar_versions(spark, scratch_dir):
    day = "2024-01-02"
    # Made-up fetches of one bar: 3 lands behind the newer 2 and changes nothing, 4 repeats the
    # values of 2, 5 changes them and 6 brings them back.
    docs = [
        landed_row(1, "AAA", quote_body("AAA", {day: _bar("2")}), at("2024-01-02"), at("2024-01-02")),
        landed_row(2, "AAA", quote_body("AAA", {day: _bar("3")}), at("2024-01-04"), at("2024-01-04")),
        landed_row(3, "AAA", quote_body("AAA", {day: _bar("7")}), at("2024-01-03"), at("2024-01-05")),
        landed_row(4, "AAA", quote_body("AAA", {day: _bar("3")}), at("2024-01-06"), at("2024-01-06")),
        landed_row(5, "AAA", quote_body("AAA", {day: _bar("N/A")}), at("2024-01-07"), at("2024-01-07")),
        landed_row(6, "AAA", quote_body("AAA", {day: _bar("3")}), at("2024-01-08"), at("2024-01-08")),
        landed_row(7, "ZZZ", quote_body("ZZZ", {day: _bar("3")}), at("2024-01-08"), at("2024-01-08")),
    ]
    folder = write_tables(spark, f"{scratch_dir}/in", docs + docs[:2], [(1, "AAA", "A")], [])
    got = jobs.bar_version_history(spark, folder).selectExpr(
        "day(valid_from)", "day(valid_to)", "close", "source_doc_id").collect()
    assert sorted(tuple(r) for r in got) == [(2, 4, 2.0, 1), (4, 7, 3.0, 2), (7, 8, None, 5), (8, None, 3.0, 6)]


def test_history_follows_its_input(spark, scratch_dir):
    def doc(i, symbol, day, close):
        return landed_row(i, symbol, quote_body(symbol, {"2024-01-02": _bar(close), day: _bar(close)}), at(day))

    one, two, three, four, five = (doc(1, "AAA", "2024-01-03", "2"), doc(2, "AAA", "2024-01-04", "3"),
                                   doc(3, "BBB", "2024-01-03", "4"), doc(4, "CCC", "2024-01-03", "5"),
                                   doc(5, "AAA", "2024-01-05", "6"))
    states = [
        ([one, two, three, four], ["AAA", "BBB"]),
        ([one, two, three, four, five], ["AAA", "BBB"]),  # one more document
        ([one, two, three, four, five], ["AAA", "CCC"]),  # BBB removed, CCC newly listed
        ([one, three, four], ["AAA", "CCC"]),  # the newest documents withdrawn
    ]
    for i, (docs, symbols) in enumerate(states):
        folder = write_tables(spark, f"{scratch_dir}/{i}", docs, [(j, s, s) for j, s in enumerate(symbols)], [])
        inputs = read_inputs(spark, folder)
        stored = history.history_for(spark, inputs.quote_documents, inputs.listings, f"{scratch_dir}/history", str(i))
        whole = history.bar_history(inputs.quote_documents, inputs.listings)
        assert _rows(stored.select(*history.HISTORY_COLUMNS)) == _rows(whole.select(*history.HISTORY_COLUMNS)), i


def test_merging_the_same_input_again_reports_nothing(spark, scratch_dir):
    docs = [landed_row(1, "AAA", quote_body("AAA", {"2024-01-02": _bar("2")}), at("2024-01-03"))]
    folder = write_tables(spark, f"{scratch_dir}/in", docs, [(1, "AAA", "A")], [])
    first = jobs.history_merge_changes(spark, folder, stored=f"{scratch_dir}/history")
    again = jobs.history_merge_changes(spark, folder, stored=f"{scratch_dir}/history")
    assert [r.action for r in first.collect()] == ["insert"]
    assert again.collect() == [] and again.columns == first.columns


def test_weeks_run_from_monday_across_the_year(spark):
    rows = [("A", _day(d), c) for d, c in [("2024-12-30", 10.0), ("2025-01-03", 20.0), ("2025-01-04", None),
                                           ("2025-01-20", 25.0)]]
    got = analytics.weekly_returns(spark.createDataFrame(rows, HISTORY))
    assert _rows(got) == [("A", _day("2024-12-30"), 20.0, None, None), ("A", _day("2025-01-20"), 25.0, 20.0, 25.0)]


def test_momentum_deciles(spark):
    # Twenty companies, company i rising by i percent in February and 2i in March; one has no January.
    rows = [(f"S{i:02}", _day(f"2024-{m:02}-15"), c) for i in range(1, 21)
            for m, c in [(1, 100.0), (2, 100.0 + i), (3, (100.0 + i) * (1 + 2 * i / 100))]]
    rows += [("NEW", _day("2024-02-15"), 1.0), ("NEW", _day("2024-03-15"), 9.0)]
    got = analytics.momentum_deciles(spark.createDataFrame(rows, HISTORY), k=1).orderBy("decile").collect()
    assert [(r.year, r.month, r.decile, r.companies) for r in got] == [(2024, 3, d, 2) for d in range(1, 11)]
    assert [r.mean_return_pct for r in got] == pytest.approx([4 * d - 1 for d in range(1, 11)])


def test_fetch_plan(spark):
    days = [_day("2024-01-01") + dt.timedelta(days=i) for i in range(6)]
    have = {"ALL": days, "OLD": [days[0], *days[2:]], "NEW": [*days[:4], days[5]], "LATE": days[4:]}
    rows = [(s, d, 1.0) for s, ds in have.items() for d in ds]
    listings = spark.createDataFrame([(9, "NEW"), (2, "OLD"), (5, "ALL"), (11, "LATE"), (30, "NONE")],
                                     "position bigint, symbol string")
    got = analytics.fetch_plan(spark.createDataFrame(rows, HISTORY), listings, compact_days=3)
    assert _rows(got) == [
        ("ALL", 2, 12, 0, 0, "compact"), ("LATE", 4, 36, 0, 0, "compact"), ("NEW", 3, 24, 1, 0, "compact"),
        ("NONE", 5, 48, None, None, "full"), ("OLD", 1, 0, 1, 1, "full"),
    ]


def test_large_positions_keep_their_order(spark):
    positions = [2**53 + i for i in range(40)]
    df = spark.createDataFrame([(p,) for p in positions], "position bigint")
    for descending in (False, True):
        got = dict(global_rank(df, "position", "r", descending=descending, min_bucket_rows=5).collect())
        assert [got[p] for p in sorted(positions, reverse=descending)] == list(range(1, 41))


def test_empty_names_and_nulls_survive_csv(spark, scratch_dir):
    rows = [(1, "A", "", "x"), (2, "B", None, ' "q", '), (3, "C", '""', "Unknown")]
    warehouse.write_csv(spark.createDataFrame(rows, schemas.DIM_COMPANY), f"{scratch_dir}/csv")
    assert _rows(warehouse.read_csv(spark, f"{scratch_dir}/csv", schemas.DIM_COMPANY)) == rows


def test_locations_with_a_scheme_do_not_depend_on_the_working_directory(monkeypatch, tmp_path):
    names = input_key("s3a://bucket/tables/"), input_key("tables")
    monkeypatch.chdir(tmp_path)
    assert input_key("s3a://bucket/tables") == names[0] and input_key("tables") != names[1]


def test_rejects_versions_and_overlapping_refreshes(spark, scratch_dir):
    docs = [landed_row(1, "AAA", quote_body("AAA", {"2024-01-02": _bar("2")}), at("2024-01-03")),
            landed_row(2, "AAA", "<html>", at("2024-01-04"))]
    folder = write_tables(spark, f"{scratch_dir}/in", docs, [(1, "AAA", "A")], [("AAA", "Tech")])
    assert jobs.triage_documents(spark, folder).count() == 2
    rejects = storage.read_table(spark, job_root(spark, folder, "triage"), "rejects")
    assert [(r.doc_id, r.status) for r in rejects.collect()] == [(2, "corrupt")]
    for keep, left in ((1, (2, 1, 1)), (3, (0, 3, 1))):
        report = jobs.expire_warehouse_versions(spark, folder, keep).collect()
        assert {r.table_name for r in report} == set(warehouse.WAREHOUSE_TABLES)
        assert {tuple(r)[1:] for r in report} == {left}
    assert _rows(jobs.overlapping_refreshes(spark, folder)) == sorted(
        (run, table, 1) for run in (1, 2)
        for table in ("bars", "dim_company", "dim_date", "fact_stock_prices", "flat_view"))
    assert [tuple(r) for r in jobs.warehouse_sql(spark, folder).collect()] == [("Tech", 2024, 1, 10)]
    assert jobs.warehouse_sql(spark, folder, "SELECT count(*) AS n FROM dim_date").first().n == 1
