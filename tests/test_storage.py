"""Stored outputs: resumable refresh, refused refresh, archive, history batches, CSV."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barnacle.plans import archive, history, refresh
from barnacle.plans.audits import accepted_documents
from barnacle.sources import storage
from barnacle.sources.landing import read_inputs
from tests.helpers import at, landed_row, quote_body, write_tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_interrupted_refresh_resumes_to_the_same_result(spark, data_root, scratch_dir):
    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    straight = refresh.refresh(spark, inputs, f"{scratch_dir}/a", f"{scratch_dir}/a_archive")
    with pytest.raises(refresh.RefreshInterrupted):
        refresh.refresh(spark, inputs, f"{scratch_dir}/b", f"{scratch_dir}/b_archive", stop_after="facts")
    assert storage.committed_version(spark, f"{scratch_dir}/b") is None
    resumed = refresh.refresh(spark, inputs, f"{scratch_dir}/b", f"{scratch_dir}/b_archive")
    assert _rows(straight) == _rows(resumed)
    run = storage.committed_version(spark, f"{scratch_dir}/a")
    for table in refresh.STORED + ["report_best_day", "rejects"]:
        a = refresh.stored_table(spark, f"{scratch_dir}/a", run, table)
        b = refresh.stored_table(spark, f"{scratch_dir}/b", run, table)
        assert _rows(a) == _rows(b), table
    again = refresh.refresh(spark, inputs, f"{scratch_dir}/b", f"{scratch_dir}/b_archive")
    assert _rows(again) == _rows(resumed)
    assert storage.committed_version(spark, f"{scratch_dir}/b") == run


def test_refreshes_at_once_and_a_returning_input(spark, scratch_dir):
    def tables(name: str, close: str):
        body = quote_body("AAA", {"2024-01-02": ("1", "9", "1", close, "10"), "2024-01-03": ("1", "9", "1", close, "10")})
        docs = [landed_row(len(name), "AAA", body, at("2024-01-04"))]
        return read_inputs(spark, write_tables(spark, f"{scratch_dir}/{name}", docs, [(1, "AAA", "A Inc")], [("AAA", "Tech")]))

    first, second, root = tables("a", "2"), tables("bb", "3"), f"{scratch_dir}/wh"
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(refresh.refresh, spark, first, root, f"{scratch_dir}/archive0") for _ in range(2)]
        counts = [_rows(x.result()) for x in runs]
    assert counts[0] == counts[1] and ("bars", 2) in counts[0]
    run = storage.committed_version(spark, root)
    refresh.refresh(spark, second, root, f"{scratch_dir}/archive0")
    assert storage.committed_version(spark, root) != run
    refresh.refresh(spark, first, root, f"{scratch_dir}/archive0")
    assert storage.committed_version(spark, root) == run
    assert {r["close"] for r in refresh.stored_table(spark, root, run, "bars").collect()} == {2.0}


def test_blocked_refresh_writes_nothing(spark, scratch_dir):
    # Made-up document with an impossible date key.
    body = quote_body("AAA", {"2024-02-30": ("1", "2", "1", "2", "10")})
    folder = write_tables(spark, f"{scratch_dir}/in", [landed_row(1, "AAA", body, at("2024-03-01"))],
                          [(1, "AAA", "A Inc")], [("AAA", "Tech")])
    with pytest.raises(refresh.RefreshBlocked, match="bad_date_key"):
        refresh.refresh(spark, read_inputs(spark, folder), f"{scratch_dir}/wh", f"{scratch_dir}/arch")
    assert not os.path.exists(f"{scratch_dir}/wh") and not os.path.exists(f"{scratch_dir}/arch")


def _archive(spark, tables: str, path: str):
    documents = read_inputs(spark, tables).quote_documents
    return archive.update_archive(spark, documents, accepted_documents(documents), path)


def test_archive_replaces_only_newer_documents(spark, scratch_dir):
    old = quote_body("AAA", {"2024-01-02": ("1", "2", "1", "2", "10")})
    new = quote_body("AAA", {"2024-01-03": ("1", "2", "1", "2", "10")})
    first = write_tables(spark, f"{scratch_dir}/one", [landed_row(1, "AAA", new, at("2024-01-03"))],
                         [(1, "AAA", "A")], [])
    path = f"{scratch_dir}/archive"
    _archive(spark, first, path)
    # An older fetch and a failed fetch arrive later; neither may replace the stored copy.
    second = write_tables(spark, f"{scratch_dir}/two", [
        landed_row(2, "AAA", old, at("2024-01-02")),
        landed_row(3, "AAA", '{"Note": "slow down"}', at("2024-01-04")),
    ], [(1, "AAA", "A")], [])
    stored = _archive(spark, second, path)
    row = stored.first()
    assert stored.count() == 1 and row.doc_id == 1 and row.body == new


def test_history_batches_are_idempotent_and_order_free(spark, data_root, scratch_dir):
    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    qd, listings = inputs.quote_documents, inputs.listings
    whole = history.bar_history(qd, listings).select(*history.HISTORY_COLUMNS)
    cut = qd.select(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    late = qd.where(F.unix_micros("landed_at") > cut)
    early = qd.where(F.unix_micros("landed_at") <= cut)
    root = f"{scratch_dir}/history"
    history.apply_batch(spark, root, history.bar_history(late, listings), "late")
    history.apply_batch(spark, root, history.bar_history(early, listings), "early")
    assert history.apply_batch(spark, root, history.bar_history(early, listings), "early") is None
    stored = history.stored_history(spark, root).select(*history.HISTORY_COLUMNS)
    assert _rows(stored) == _rows(whole)


def test_committed_load_is_queryable_with_sql(spark, data_root, scratch_dir):
    from barnacle.plans import warehouse
    from barnacle.plans.bars import daily_bars
    from barnacle.plans.star import build_star

    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    star = build_star(daily_bars(inputs.quote_documents, inputs.listings), inputs.listings, inputs.sector_map)
    root = f"{scratch_dir}/warehouse"
    version = warehouse.store_star(spark, star, root)
    assert warehouse.register_views(spark, root) == version
    got = spark.sql(
        "SELECT c.symbol, count(*) AS n FROM fact_stock_prices f "
        "JOIN dim_company c ON f.symbol_id = c.symbol_id GROUP BY c.symbol"
    )
    expected = star.fact.join(star.dim_company, "symbol_id").groupBy("symbol").count()
    assert _rows(got) == _rows(expected)
    report = {r.table_name: (r.row_count, r.unresolved_keys) for r in warehouse.load_report(spark, root).collect()}
    assert report["fact_stock_prices"] == (star.fact.count(), 0)


def test_history_log_compaction_keeps_the_same_history(spark, data_root, scratch_dir):
    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    qd, listings = inputs.quote_documents, inputs.listings
    whole = history.bar_history(qd, listings).select(*history.HISTORY_COLUMNS)
    ntiles = qd.withColumn("_part", F.ntile(5).over(Window.orderBy("landed_at", "doc_id")))
    root = f"{scratch_dir}/history"
    for part in range(1, 6):
        rows = ntiles.where(F.col("_part") == part).drop("_part")
        history.apply_batch(spark, root, history.bar_history(rows, listings), f"part-{part}", False, compact_after=2)
    assert len(history.live_entries(spark, root)) <= 3
    assert history.apply_batch(spark, root, history.bar_history(qd, listings), "part-1", False, 2) is None
    assert _rows(history.stored_history(spark, root).select(*history.HISTORY_COLUMNS)) == _rows(whole)
