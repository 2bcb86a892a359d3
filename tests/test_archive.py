"""What an update of the raw archive reads and writes."""

from __future__ import annotations

import os

import pytest

from barnacle.plans import archive, refresh
from barnacle.plans.audits import accepted_documents
from barnacle.sources import storage
from barnacle.sources.landing import read_inputs
from tests.helpers import at, landed_row, quote_body, write_tables

BODY = quote_body("AAA", {"2024-01-02": ("1", "9", "1", "2", "10")})


def _documents(spark, folder: str, *symbols: str):
    rows = [landed_row(i, symbol, BODY, at("2024-01-03")) for i, symbol in enumerate(symbols)]
    return read_inputs(spark, write_tables(spark, folder, rows, [(1, "AAA", "A")], [])).quote_documents


def test_an_update_opens_no_stored_payload(spark, scratch_dir):
    documents, root = _documents(spark, f"{scratch_dir}/in", "AAA"), f"{scratch_dir}/archive"
    archive.store_newer(spark, documents, accepted_documents(documents), root)
    [version] = storage.committed_versions(spark, root)
    payloads = storage.table_path(root, version, "payloads")
    os.rename(payloads, f"{payloads}_away")
    archive.store_newer(spark, documents, accepted_documents(documents), root)
    assert storage.committed_versions(spark, root) == [version]


def test_a_symbol_has_one_file_in_its_folder(spark, scratch_dir):
    documents, root = _documents(spark, f"{scratch_dir}/in", "AAA", "B:C", "", "Ü 1"), f"{scratch_dir}/archive"
    stored = archive.update_archive(spark, documents, accepted_documents(documents), root)
    assert sorted((r.symbol, r.doc_id, r.body) for r in stored.collect()) == [("", 2, BODY), ("AAA", 0, BODY), ("B:C", 1, BODY), ("Ü 1", 3, BODY)]
    payloads = storage.table_path(root, storage.committed_version(spark, root), "payloads")
    assert {name: os.listdir(f"{payloads}/{name}") for name in os.listdir(payloads)} == {
        f"{archive.FOLDER}={name}": ["payload.parquet"] for name in ("", "AAA", "B%3AC", "Ü 1")}


def test_a_refresh_does_not_read_the_archive_back(spark, scratch_dir, monkeypatch):
    _documents(spark, f"{scratch_dir}/in", "AAA")
    monkeypatch.setattr(archive, "read_archive", None)
    with pytest.raises(refresh.RefreshInterrupted):
        refresh.refresh(spark, read_inputs(spark, f"{scratch_dir}/in"), f"{scratch_dir}/w", f"{scratch_dir}/archive", stop_after="archive")
    assert len(storage.committed_versions(spark, f"{scratch_dir}/archive")) == 1


def test_bodies_stay_in_the_task_that_reads_them(spark, scratch_dir, monkeypatch):
    documents, root = _documents(spark, f"{scratch_dir}/in", "AAA", "BBB"), f"{scratch_dir}/archive"
    written, write = [], archive._write_payloads
    monkeypatch.setattr(archive, "_write_payloads", lambda payloads, folder: (written.append(payloads), write(payloads, folder)))
    twice = documents.unionByName(documents.where("doc_id = 1"))
    stored = archive.update_archive(spark, twice, accepted_documents(twice), root)
    assert stored.count() == 2
    # Only copies of a document that landed twice are brought together.
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lstrip().startswith("Union") and "first(body" not in stored._jdf.queryExecution().optimizedPlan().toString()
