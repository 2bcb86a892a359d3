"""Floating-point and approximate jobs against brute-force pandas answers."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from barnacle import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def hist(spark, tables) -> pd.DataFrame:
    df = jobs.bar_history_upsert(spark, tables).toPandas()
    return df.sort_values(["symbol", "date"]).reset_index(drop=True)


def _close(a, b, tol=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (
            b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_moving_average_close(spark, tables, hist):
    got = jobs.moving_average_close(spark, tables).toPandas().set_index(["symbol", "date"])["ma20"]
    for sym, g in hist.groupby("symbol"):
        closes = g["close"].tolist()
        for i, d in enumerate(g["date"]):
            window = [c for c in closes[max(0, i - 19): i + 1] if c is not None and not math.isnan(c)]
            expected = (sum(window) / len(window)) if i >= 19 and window else None
            assert _close(got[(sym, d)], expected)


def test_rolling_volatility(spark, tables, hist):
    returns = jobs.close_to_close_returns(spark, tables).toPandas().sort_values(["symbol", "date"])
    got = jobs.rolling_volatility(spark, tables).toPandas().set_index(["symbol", "date"])["vol20"]
    for sym, g in returns.groupby("symbol"):
        vals = g["return_pct"].tolist()
        for i, d in enumerate(g["date"]):
            window = [v for v in vals[max(0, i - 19): i + 1] if v is not None and not math.isnan(v)]
            expected = float(np.std(window, ddof=1)) if i >= 19 and len(window) >= 2 else None
            assert _close(got[(sym, d)], expected, 1e-7)


def test_return_anomalies_and_trend_fit(spark, tables, hist):
    anomalies = jobs.return_anomalies(spark, tables).toPandas()
    expected = []
    for sym, g in hist.groupby("symbol"):
        x = g["daily_change_pct"].dropna()
        if len(x) < 2:
            continue
        m, s = x.mean(), x.std(ddof=1)
        for d, v in zip(g.loc[x.index, "date"], x):
            if s > 0 and abs(v - m) > 4 * s:
                expected.append((sym, d, (v - m) / s))
    assert sorted((s, d) for s, d, _ in expected) == sorted(zip(anomalies.symbol, anomalies.date))
    fit = jobs.return_trend_fit(spark, tables).toPandas().set_index("symbol")
    for sym, g in hist[hist.close > 0].groupby("symbol"):
        if len(g) < 2:
            continue
        x = np.array([(d - pd.Timestamp("2000-01-01").date()).days for d in g["date"]], dtype=float)
        slope = np.polyfit(x, np.log(g["close"].to_numpy()), 1)[0] * 365
        assert _close(fit.loc[sym, "slope_per_year"], slope, 1e-6)


def test_approximate_quantiles_are_within_one_percent_of_rank(spark, tables, hist):
    got = jobs.approx_range_quantiles(spark, tables).toPandas().set_index("symbol")
    for sym, g in hist.groupby("symbol"):
        vals = sorted(v for v in g["daily_range"] if v is not None and not math.isnan(v))
        if not vals:
            continue
        n = len(vals)
        assert got.loc[sym, "n_bars"] == n
        for q, col in ((0.5, "p50_range"), (0.9, "p90_range")):
            pos = max(1, math.ceil(q * n))
            allowed = {vals[p - 1] for p in range(1, n + 1) if abs(p - pos) <= 0.01 * n}
            assert got.loc[sym, col] in allowed


def test_active_symbols_estimate(spark, tables, hist):
    got = jobs.approx_active_symbols(spark, tables).toPandas()
    h = hist.assign(year=[d.year for d in hist.date], month=[d.month for d in hist.date])
    exact = h.groupby(["year", "month"]).symbol.nunique()
    errors = [abs(r.active_symbols - exact[(r.year, r.month)]) / exact[(r.year, r.month)] for r in got.itertuples()]
    assert len(errors) == len(exact)
    assert max(errors) <= 0.05 and sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_sampled_flat_view_is_a_reproducible_subset(spark, tables):
    flat = jobs.flat_view(spark, tables).select("date", "symbol", "sector", "close", "daily_change_pct")
    sample = jobs.sampled_flat_view(spark, tables, fraction=0.2, seed=42)
    rows = sorted(tuple(r) for r in sample.collect())
    assert rows == sorted(tuple(r) for r in jobs.sampled_flat_view(spark, tables, fraction=0.2, seed=42).collect())
    assert set(rows) <= set(tuple(r) for r in flat.collect()) and len(set(rows)) == len(rows)
    per_sector = flat.groupBy("sector").count().toPandas().set_index("sector")["count"]
    kept = sample.groupBy("sector").count().toPandas().set_index("sector")["count"]
    for sector, n in per_sector.items():
        k = kept.get(sector, 0)
        assert abs(k - n * 0.2) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_sector_correlation(spark, tables):
    flat = jobs.flat_view(spark, tables).toPandas()
    index = jobs.sector_index_series(spark, tables).toPandas().set_index(["sector", "date"])["index_pct"]
    got = jobs.sector_correlation(spark, tables).toPandas().set_index("symbol")
    rows = flat.dropna(subset=["daily_change_pct"])
    for sym, g in rows.groupby("symbol"):
        if len(g) < 20:
            assert sym not in got.index
            continue
        idx = [index[(s, d)] for s, d in zip(g.sector, g.date)]
        expected = np.corrcoef(g.daily_change_pct.to_numpy(), np.array(idx))[0, 1]
        assert _close(got.loc[sym, "correlation"], float(expected), 1e-6)


def test_history_merge_changes_matches_two_full_merges(spark, tables):
    from pyspark.sql import functions as F

    from barnacle.plans import history
    from barnacle.sources.landing import read_inputs

    inputs = read_inputs(spark, tables)
    cutoff = jobs.default_cutoff(inputs.quote_documents)
    before = history.bar_history(inputs.quote_documents.where(F.col("landed_at") <= F.lit(cutoff)), inputs.listings)
    after = history.bar_history(inputs.quote_documents, inputs.listings)
    expected = history.merge_changes(before.select(*history.HISTORY_COLUMNS), after.select(*history.HISTORY_COLUMNS))
    got = jobs.history_merge_changes(spark, tables, cutoff)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_return_by_month_slice_with_parameters(spark, tables):
    from decimal import ROUND_HALF_UP, Decimal

    flat = jobs.flat_view(spark, tables).toPandas()
    year = int(flat.year.mode()[0])
    months = [1, 2, 12]
    got = {r.symbol: r.avg_daily_return_pct for r in jobs.return_by_month_slice(spark, tables, year, months).collect()}
    chosen = flat[(flat.year == year) & flat.month.isin(months)]
    expected = {}
    for sym, g in chosen.groupby("symbol"):
        values = [Decimal(str(v)) for v in g.daily_change_pct if v is not None and not math.isnan(v)]
        expected[sym] = (float((sum(values) / len(values)).quantize(Decimal("0.001"), ROUND_HALF_UP))
                         if values else None)
    assert got == expected


def test_opening_gaps_with_a_lower_threshold(spark, tables, hist):
    got = {(r.symbol, r.date): r.gap_pct for r in jobs.opening_gaps(spark, tables, threshold=2.0).collect()}
    expected = {}
    for sym, g in hist.groupby("symbol"):
        prev = None
        for d, o, c in zip(g.date, g.open, g.close):
            if prev is not None and not math.isnan(prev) and prev != 0 and o is not None and not math.isnan(o):
                gap = float(np.rint(((o - prev) / prev * 100) * 100) / 100 + 0.0)
                if abs(gap) >= 2.0:
                    expected[(sym, d)] = gap
            prev = c if c is not None else float("nan")
    assert got == expected
