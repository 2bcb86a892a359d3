"""Plan shape and invariance: broadcast dimension joins, no Python in any plan,
results independent of partition count and session time zone."""

from __future__ import annotations

import os

from barnacle import jobs
from barnacle.plans import reports
from barnacle.plans.bars import daily_bars
from barnacle.plans.star import build_star
from barnacle.sources.landing import read_inputs

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_reports_broadcast_dimensions_and_stay_in_the_jvm(spark, data_root):
    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    star = build_star(daily_bars(inputs.quote_documents, inputs.listings), inputs.listings, inputs.sector_map,
                      inputs.listing_rows())
    for report in (reports.monthly_returns, reports.latest_close, reports.best_day, reports.sector_performance):
        plan = _plan(report(star))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_no_registered_plan_runs_python(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("daily_bars", "triage_documents", "raw_bar_cells", "late_documents", "bar_history_upsert",
                 "close_to_close_returns", "range_ranking", "sector_correlation"):
        plan = _plan(getattr(jobs, name)(spark, tables))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_results_do_not_depend_on_partitions_or_time_zone(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    inputs = read_inputs(spark, tables)

    def snapshot():
        bars = daily_bars(inputs.quote_documents, inputs.listings)
        star = build_star(bars, inputs.listings, inputs.sector_map)
        return [sorted(tuple(r) for r in df.collect()) for df in (bars, star.dim_date, star.fact,
                                                                   jobs.triage_summary(spark, tables))]

    before = snapshot()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before[:3] == after[:3]
    assert before[3] == after[3]


def test_series_entries_are_not_shuffled(spark, data_root):
    plan = _plan(jobs.raw_bar_cells(spark, os.path.join(data_root, "sf0.001")))
    above_entries = plan[:plan.index("Generate explode(series")]
    assert "Exchange" not in above_entries
