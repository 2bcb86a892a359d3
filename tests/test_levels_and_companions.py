"""Price levels and common movers, against searches over all possibilities on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from barnacle.plans.analytics import split_adjusted_history
from barnacle.plans.companions import moves_together, similar_companies
from barnacle.plans.levels import best_runs, price_level_shifts


def cheapest(y: list[float], penalty: float) -> list[int]:
    def cost(starts: tuple[int, ...]) -> float:
        runs = [y[a:b] for a, b in zip((0, *starts), (*starts, len(y)))]
        return sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs) + penalty * len(runs)

    divisions = [d for n in range(len(y)) for d in combinations(range(1, len(y)), n)]
    return [0, *min(divisions, key=lambda d: (round(cost(d), 9), len(d)))]


def test_the_cheapest_division_is_found():
    pick = random.Random(5)
    for _ in range(40):
        y = [pick.choice([0.0, 0.1, 2.0, 5.0]) for _ in range(pick.randint(1, 9))]
        got, expected = (f(y) for f in (lambda y: best_runs(np.array(y), 0.7), lambda y: cheapest(y, 0.7)))
        assert len(got) == len(expected)
        costs = [sum(float(((r := np.array(y[a:b])) - r.mean()) @ (r - r.mean())) for a, b in zip(s, [*s[1:], len(y)])) for s in (got, expected)]
        assert costs[0] == pytest.approx(costs[1])


def test_planted_shifts_are_found_and_quiet_series_have_none(spark):
    pick, day = random.Random(1), dt.date(2023, 1, 2)
    rows = []
    for i in range(400):
        noise = math.exp(pick.gauss(0, 0.02))
        rows += [("QUIET", day + dt.timedelta(days=i), 50 * noise), ("SHIFT", day + dt.timedelta(days=i), (10 if i < 150 else 30) * noise)]
    rows += [("SHIFT", day - dt.timedelta(days=1), None), ("ZERO", day, 0.0), ("ONE", day, 3.0)]
    frame = spark.createDataFrame(rows, "symbol string, date date, close double")
    for factor in (1, 1000):
        [r] = price_level_shifts(frame.withColumn("close", frame.close * factor)).collect()
        assert (r.symbol, r.shift_date) == ("SHIFT", day + dt.timedelta(days=150))
        assert (r.level_before, r.level_after) == (pytest.approx(10 * factor, rel=0.01), pytest.approx(30 * factor, rel=0.01))


@pytest.mark.parametrize("symbols", ["ABCDEFGHIJ", "ABCD"])
def test_groups_of_movers(spark, symbols):
    pick, rows, dates = random.Random(2), [], defaultdict(set)
    for i in range(60):
        for side in ("gainer", "loser"):
            chosen = sorted(pick.sample(symbols, pick.choice([1, 3, 4])))
            rows += [(dt.date(2024, 1, 1) + dt.timedelta(days=i), side, s) for s in chosen]
            for n in range(2, len(chosen) + 1):
                for group in combinations(chosen, n):
                    dates[group].add(i)
    got = moves_together(spark.createDataFrame(rows, "date date, side string, symbol string"), 6)
    assert sorted(map(tuple, got.collect())) == sorted((",".join(g), len(g), len(d)) for g, d in dates.items() if len(d) >= 6)
    assert moves_together(spark.createDataFrame([], "date date, side string, symbol string")).collect() == []


@pytest.mark.parametrize("block", [1000, 7])
def test_closest_companies(spark, block):
    pick, moves = random.Random(3), defaultdict(dict)
    common = [pick.gauss(0, 2) for _ in range(90)]
    for i in range(30):
        for day in pick.sample(range(90), pick.choice([50, 75, 90])):
            moves[f"S{i:02}"][day] = 0.5 if i == 4 else round(common[day] * (i % 4) / 3 + pick.gauss(0, 1), 2)
    moves["S07"] = dict(moves["S06"])
    expected = []
    for a, own in moves.items():
        near = []
        for b, other in moves.items():
            days = sorted(own.keys() & other.keys())
            x, y = [own[d] for d in days], [other[d] for d in days]
            if a != b and len(days) >= 60 and len(set(x)) > 1 and len(set(y)) > 1:
                near.append((-round(float(np.corrcoef(x, y)[0, 1]), 9), b, len(days)))
        expected += [(a, b, n, -c) for c, b, n in sorted(near)[:5]]
    rows = [(s, d, v) for s, own in moves.items() for d, v in own.items()] + [("S01", 200, None)]
    frame = spark.createDataFrame(rows, "symbol string, date_id int, daily_change_pct double")
    got = [(*r[:3], round(r[3], 9)) for r in similar_companies(frame, block=block).collect()]
    assert sorted(got) == sorted(expected)
    # With few blocks, each is compared in parts.
    few = similar_companies(frame, block=block, most_blocks=2)
    assert sorted((*r[:3], round(r[3], 9)) for r in few.collect()) == sorted(expected)
    assert similar_companies(frame.limit(0)).collect() == []


def test_prices_before_a_split_are_adjusted(spark):
    def bars(symbol: str, prices: dict[int, tuple]) -> list[tuple]:
        return [(symbol, dt.date(2024, 1, d), o, o, None, c, 10) for d, (o, c) in prices.items()]

    rows = bars("TWICE", {1: (120.0, 120.0), 2: (40.0, 41.0), 3: (41.0, 40.0), 4: (81.0, 80.0)})
    rows += bars("GAP", {1: (100.0, 100.0), 3: (50.0, 50.0), 4: (0.0, 50.0)}) + bars("FALL", {1: (100.0, 100.0), 2: (70.0, 70.0), 3: (3.0, None), 4: (1.0, 1.0)})
    frame = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume long")
    got = {(r.symbol, r.date.day): r for r in split_adjusted_history(frame).collect()}
    assert len(got) == len(rows)
    assert [got["TWICE", d].split_ratio for d in (1, 2, 3, 4)] == [1, 3, 1, 0.5]
    assert [got["TWICE", d].adj_open for d in (1, 2, 3, 4)] == pytest.approx([80, 80, 82, 81])
    assert [got["TWICE", d].adj_volume for d in (1, 2, 3, 4)] == pytest.approx([15, 5, 5, 10])
    assert all(r.split_ratio == 1 and r.adj_low is None for (s, _), r in got.items() if s != "TWICE")
