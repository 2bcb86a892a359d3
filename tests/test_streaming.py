"""Streaming ingestion over a landing folder split into several files and runs."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Window
from pyspark.sql import functions as F

from barnacle.plans import history
from barnacle.sources.documents import triage
from barnacle.sources.landing import read_inputs
from barnacle.streaming import landing as streaming


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_in_batches_with_restart_equals_batch_history(spark, data_root, scratch_dir):
    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    qd = inputs.quote_documents
    landing = f"{scratch_dir}/landing"
    ordered = qd.withColumn("_part", F.ntile(3).over(Window.orderBy("landed_at", "doc_id")))
    out = f"{scratch_dir}/out"
    for part in (1, 2, 3):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(landing)
        # Each run stops after the files present now; the next one resumes from the checkpoint.
        got = streaming.bar_ingest(spark, landing, inputs.listings, out)
    expected = history.bar_history(qd, inputs.listings).select(*history.HISTORY_COLUMNS)
    assert _rows(got) == _rows(expected)
    again = streaming.bar_ingest(spark, landing, inputs.listings, out)
    assert _rows(again) == _rows(expected)
    rejects = streaming.stream_rejects(spark, out)
    triaged = triage(qd).where("status <> 'ok'").select(*rejects.columns)
    assert _rows(rejects) == _rows(triaged)
    landed = streaming.deduplicated_landing(spark, landing, f"{scratch_dir}/dedup")
    assert landed.count() == qd.select("doc_id").distinct().count()
    counts = streaming.fetch_counts(spark, landing, f"{scratch_dir}/counts")
    assert counts.agg(F.sum("documents")).first()[0] == qd.select("doc_id").distinct().count()


def test_a_table_is_streamed_whole_as_a_file_and_as_a_folder(spark, data_root, scratch_dir):
    file = os.path.join(data_root, "sf0.001", "quote_documents.parquet")
    folder = f"{scratch_dir}/quote_documents.parquet"
    docs = spark.read.parquet(file)
    docs.repartition(3).write.parquet(folder)
    expected = _rows(docs.distinct())
    for name, path in (("file", file), ("folder", folder)):
        assert _rows(streaming.deduplicated_landing(spark, path, f"{scratch_dir}/{name}").select(*docs.columns)) == expected


def test_ingests_started_together_both_return_everything(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    listings = read_inputs(spark, tables).listings

    def ingest(_) -> int:
        return streaming.bar_ingest(spark, f"{tables}/quote_documents.parquet", listings, f"{scratch_dir}/log").count()

    with ThreadPoolExecutor(3) as pool:
        counts = set(pool.map(ingest, range(3)))
    assert len(counts) == 1 and counts.pop() > 0


def test_the_streamed_history_follows_the_company_list(spark, data_root, scratch_dir):
    inputs = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    landing, symbols = f"{scratch_dir}/landing", sorted(r.symbol for r in inputs.listings.collect())
    documents = inputs.quote_documents.repartition(4)
    documents.where("doc_id % 2 = 0").write.parquet(landing)
    # One company leaves, another joins, and then the first one comes back.
    for left_out in (symbols[0], symbols[1], symbols[-1]):
        listings = inputs.listings.where(F.col("symbol") != left_out)
        got = streaming.bar_ingest(spark, landing, listings, f"{scratch_dir}/out", files_per_batch=2)
        expected = history.bar_history(spark.read.parquet(landing), listings).select(*history.HISTORY_COLUMNS)
        assert _rows(got) == _rows(expected)
        documents.where("doc_id % 2 = 1").where(F.lit(left_out == symbols[0])).write.mode("append").parquet(landing)
