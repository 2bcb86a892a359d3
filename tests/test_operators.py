"""Distributed operators checked against brute-force answers on small inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from barnacle.operators.latest import latest_per_key
from barnacle.operators.prefix import max_before
from barnacle.operators.ranking import dense_date_key, global_rank


def test_global_rank_matches_brute_force_with_ties_nulls_and_buckets(spark):
    rng = random.Random(7)
    values = [rng.choice([None, *range(40)]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    for descending in (False, True):
        got = dict(global_rank(df, "v", "r", descending=descending, min_bucket_rows=20).select("id", "r").collect())
        present = [v for v in values if v is not None]
        for i, v in enumerate(values):
            if v is None:
                expected = len(present) + 1
            else:
                expected = 1 + sum(1 for w in present if (w > v if descending else w < v))
            assert got[i] == expected


def test_dense_date_key_is_dense_in_date_order(spark):
    days = sorted({dt.date(2015, 1, 1) + dt.timedelta(days=random.Random(i).randint(0, 3000)) for i in range(300)})
    df = spark.createDataFrame([(d,) for d in reversed(days)], "d date")
    got = dict((r.d, r.k) for r in dense_date_key(df, "d", "k").collect())
    assert [got[d] for d in days] == list(range(1, len(days) + 1))


def test_max_before_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, rng.choice("ab"), base + dt.timedelta(hours=rng.randint(0, 200)), rng.randint(0, 50))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k string, t timestamp, v int")
    got = dict(max_before(df, "k", "t", F.col("v"), "m").select("id", "m").collect())
    for i, k, t, _ in rows:
        earlier = [v for _, k2, t2, v in rows if k2 == k and t2 < t]
        assert got[i] == (max(earlier) if earlier else None)


def test_latest_per_key_breaks_ties_by_second_column(spark):
    df = spark.createDataFrame([("a", 1, 5, "x"), ("a", 1, 7, "y"), ("a", 0, 9, "z"), ("b", None, 1, "w")],
                               "k string, t int, id int, p string")
    got = {r.k: r.p for r in latest_per_key(df, ["k"], ["t", "id"], ["p"]).collect()}
    assert got == {"a": "y", "b": "w"}
