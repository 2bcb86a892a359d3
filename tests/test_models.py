"""Learned views checked on made-up histories with a known structure."""

from __future__ import annotations

import datetime as dt
import random

from barnacle import schemas as S
from barnacle.plans import models
from barnacle.plans.star import build_star


def _bars(symbol: str, closes: list[float], start=dt.date(2020, 1, 1)):
    rows = []
    for i, c in enumerate(closes):
        o = closes[i - 1] if i else c
        hi, lo = max(o, c) * 1.001, min(o, c) * 0.999
        change = round(c - o, 2)
        rows.append((start + dt.timedelta(days=i), o, hi, lo, c, 1000 + i, symbol, change,
                     round(change / o * 100, 2) if o else None, round(hi - lo, 2)))
    return rows


def test_direction_model_beats_chance_on_persistent_trends(spark):
    # Made-up prices whose daily direction persists with probability 0.95.
    rng = random.Random(11)
    rows = []
    for s in range(8):
        price, up = 100.0, True
        closes = []
        for _ in range(400):
            up = up if rng.random() < 0.95 else not up
            price *= 1.01 if up else 0.99
            closes.append(round(price, 4))
        rows += _bars(f"S{s}", closes)
    history = spark.createDataFrame(rows, S.BARS)
    scored = models.next_day_direction_model(history)
    n = scored.count()
    correct = scored.where("predicted_up = actual_up").count()
    assert n > 500 and correct / n > 0.85
    assert scored.where("prob_up < 0 OR prob_up > 1").count() == 0


def test_volatility_clusters_separate_calm_and_wild_companies(spark):
    # Made-up calm companies move 0.1% a day, wild ones 5% a day.
    rng = random.Random(5)
    rows, listings, sectors = [], [], []
    for i in range(12):
        step = 0.001 if i < 6 else 0.05
        price, closes = 100.0, []
        for _ in range(60):
            price *= 1 + step * rng.choice([-1, 1])
            closes.append(round(price, 4))
        rows += _bars(f"C{i:02d}", closes)
        listings.append((i, f"C{i:02d}", f"Company {i}"))
        sectors.append((f"C{i:02d}", "Tech"))
    bars = spark.createDataFrame(rows, S.BARS)
    star = build_star(bars, spark.createDataFrame(listings, S.LISTINGS), spark.createDataFrame(sectors, S.SECTOR_MAP))
    clusters = {r.symbol: r.cluster for r in models.volatility_clusters(star, k=2).collect()}
    assert {clusters[f"C{i:02d}"] for i in range(6)} == {0}
    assert {clusters[f"C{i:02d}"] for i in range(6, 12)} == {1}
