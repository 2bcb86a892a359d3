"""Outages and silences on the landing stream, against plain searches over all landed rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from barnacle.sources.documents import triage
from barnacle.sources.landing import read_inputs
from barnacle.streaming import monitoring


def plain_outages(documents, gap: dt.timedelta) -> list[tuple]:
    runs: list[list] = []
    for d in sorted((d for d in documents if d.status in ("rate_limited", "http_error")), key=lambda d: d.fetched_at):
        if runs and d.fetched_at - runs[-1][-1].fetched_at <= gap:
            runs[-1].append(d)
        else:
            runs.append([d])
    return [(r[0].fetched_at, r[-1].fetched_at, len(r), len({d.symbol for d in r})) for r in runs]


def plain_silences(documents, listed: set[str], length: dt.timedelta) -> list[tuple]:
    now, landings = max(d.landed_at for d in documents), defaultdict(set)
    for d in documents:
        if d.status == "ok" and d.symbol in listed:
            landings[d.symbol].add(d.landed_at)
    return sorted((s, t, t + length) for s, times in landings.items() for t in times
                  if t + length <= now and not any(t < x <= t + length for x in times))


def test_any_batches_and_restarts_give_what_all_rows_give(spark, data_root, scratch_dir):
    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    documents = triage(inputs.quote_documents).collect()
    listed = {r.symbol for r in inputs.listings.collect()}
    landing = f"{scratch_dir}/landing"
    for part in range(3):
        # Rows of all times are in every part, and some come twice.
        rows = inputs.quote_documents.where((F.xxhash64("doc_id") % 3 == part) | (F.xxhash64("doc_id") % 3 == part - 3) | (F.col("doc_id") % 10 == 0))
        rows.repartition(2).write.mode("append").parquet(landing)
        for _ in range(1 + part // 2):
            failed = monitoring.polling_outages(spark, landing, f"{scratch_dir}/outages", 24 * 60, files_per_batch=1)
            silent = monitoring.stalled_symbols(spark, landing, inputs.listings, f"{scratch_dir}/stalled", 30, files_per_batch=1)
    expected = plain_outages(documents, dt.timedelta(days=1))
    assert sorted(map(tuple, failed.collect())) == expected != []
    assert sorted(map(tuple, silent.collect())) == plain_silences(documents, listed, dt.timedelta(days=30)) != []


def test_failures_exactly_the_gap_apart_are_one_outage(spark):
    start = dt.datetime(2024, 1, 1, 0, 59, 59, tzinfo=dt.timezone.utc)
    minutes = [0, 60, 120, 181, 181, 300]
    failures = spark.createDataFrame([(i, "A", start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)], monitoring.FAILURES)
    assert [r.failures for r in monitoring.outages(failures).orderBy("started_at").collect()] == [3, 2, 1]


def test_an_empty_stream_has_neither(spark, data_root, scratch_dir):
    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    inputs.quote_documents.limit(0).write.parquet(f"{scratch_dir}/landing")
    assert monitoring.polling_outages(spark, f"{scratch_dir}/landing", f"{scratch_dir}/a").collect() == []
    assert monitoring.stalled_symbols(spark, f"{scratch_dir}/landing", inputs.listings, f"{scratch_dir}/b").collect() == []
