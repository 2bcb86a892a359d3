"""Jobs that ask more of the history than single bars, against plain searches over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from barnacle import jobs
from barnacle.plans import by_symbol, sketches
from barnacle.plans.gaps import market_gaps_overlap
from barnacle.session import job_root
from barnacle.sources import storage
from barnacle.sources.landing import read_inputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_measures_of_the_table_by_symbol(spark, tables):
    got = jobs.history_by_symbol(spark, tables)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort [" not in plan
    expected = defaultdict(dict)
    for name, job in (("return_pct", jobs.close_to_close_returns), ("ma20", jobs.moving_average_close), ("vol20", jobs.rolling_volatility)):
        for r in job(spark, tables).collect():
            expected[r.symbol, r.date][name] = r[name]
    rows = got.collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        assert r.asDict() == {"symbol": r.symbol, "date": r.date} | {k: pytest.approx(v) for k, v in expected[r.symbol, r.date].items()}
    stored = by_symbol.read_by_symbol(spark, job_root(spark, tables, "history_by_symbol"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, jobs.bar_history_upsert(spark, tables).collect()))


def test_known_bars(spark, tables):
    versions = defaultdict(list)
    for v in jobs.bar_version_history(spark, tables).collect():
        versions[v.symbol].append(v)
    bodies = dict(read_inputs(spark, tables).quote_documents.select("doc_id", "body").collect())
    listed = {r.symbol for r in read_inputs(spark, tables).listings.collect()}
    expected = []
    for d in jobs.triage_documents(spark, tables).collect():
        if d.symbol in listed:
            known = [v for v in versions[d.symbol] if v.valid_from < d.fetched_at and (v.valid_to is None or v.valid_to >= d.fetched_at)]
            last = max(known, key=lambda v: v.date, default=None)
            days = json.loads(bodies[d.doc_id])["Time Series (Daily)"] if d.status == "ok" else []
            new = len({x for x in days if last is None or x > last.date.isoformat()})
            expected.append((d.doc_id, d.symbol, d.fetched_at, *((last.date, last.close, last.source_doc_id) if last else (None,) * 3), new))
    assert sorted(map(tuple, jobs.bars_known_at_fetch(spark, tables).collect())) == sorted(expected) != []


def overlaps(rows: list[tuple]) -> list[tuple]:
    """symbol, first and last date, days, symbols that share a date and that miss all dates, of every gap among (symbol, date) rows."""
    market = sorted({d for _, d in rows})
    have = defaultdict(set)
    for s, d in rows:
        have[s].add(d)
    gaps = []
    for s, dates in have.items():
        run = []
        for d in [x for x in market if min(dates) <= x <= max(dates)]:
            if d not in dates:
                run.append(d)
            elif run:
                gaps.append((s, run))
                run = []
    return sorted((s, g[0], g[-1], len(g), len({o for o, h in gaps if o != s and set(g) & set(h)}),
                   len({o for o, h in gaps if o != s and set(g) <= set(h)})) for s, g in gaps)


def test_overlapping_gaps(spark, tables):
    history = jobs.bar_history_upsert(spark, tables).select("symbol", "date")
    assert sorted(map(tuple, jobs.market_gaps_overlap(spark, tables).collect())) == overlaps([tuple(r) for r in history.collect()])


def test_overlaps_of_many_gaps(spark):
    # Made-up pattern: symbol i misses the days whose number divided by i + 2 leaves 1, 2 or nothing in stretches.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [(f"S{i}", d) for i in range(12) for j, d in enumerate(days) if j in (0, 39) or (j * (i + 3)) % 7 > i % 4]
    got = market_gaps_overlap(spark.createDataFrame(rows, "symbol string, date date"))
    assert sorted(map(tuple, got.collect())) == overlaps(rows) != []


@pytest.mark.parametrize("period", [(None, None), (dt.date(2022, 3, 1), dt.date(2024, 2, 29))])
def test_summaries_answer_within_their_bounds(spark, tables, period):
    sectors = {r.symbol: r.sector for r in jobs.dim_company(spark, tables).collect()}
    returns, symbols = defaultdict(list), defaultdict(set)
    for r in jobs.bar_history_upsert(spark, tables).collect():
        if period[0] is None or period[0] <= r.date <= period[1]:
            symbols[sectors[r.symbol]].add(r.symbol)
            returns[sectors[r.symbol]] += [r.daily_change_pct] if r.daily_change_pct is not None else []
    jobs.sketch_store(spark, tables)
    stored = storage.read_table(spark, job_root(spark, tables, "sketch_store"), "summaries")
    got = {r.sector: r for r in sketches.period_summary(stored, *period).collect()}
    assert set(got) == set(symbols)
    for sector, r in got.items():
        values = sorted(returns[sector])
        n = len(values)
        assert r.n_returns == n and abs(r.active_symbols - len(symbols[sector])) <= 0.05 * len(symbols[sector])
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            places = [i for i, v in enumerate(values, 1) if v == value]
            assert (value is None) if n == 0 else min(abs(i - -(-q * n // 1)) for i in places) <= 0.02 * n


def test_cube_levels_add_up(spark, tables):
    cube = jobs.returns_cube(spark, tables).collect()
    facts = jobs.fact_stock_prices(spark, tables).count()
    total = defaultdict(int)
    for r in cube:
        total[r.company_level, r.period_level] += r.facts
        assert (r.sector is None, r.symbol is None) == (r.company_level == "all", r.company_level != "symbol")
        assert (r.year is None, r.month is None) == (r.period_level == "all", r.period_level != "month")
    assert total == {(c, p): facts for c in ("all", "sector", "symbol") for p in ("all", "year", "month")}
    finest = sorted((r.symbol, r.year, r.month, r.avg_daily_return_pct, r.avg_close) for r in cube if (r.company_level, r.period_level) == ("symbol", "month"))
    assert finest == sorted(map(tuple, jobs.monthly_returns(spark, tables).collect()))
