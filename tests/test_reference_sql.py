"""Every job that has a DuckDB statement returns exactly the rows it states."""

from __future__ import annotations

import os

import pytest

from barnacle import jobs
from barnacle.plans import reference_sql
from tests.compare import assert_same_rows, duck

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql_on_odd_tables(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    assert_same_rows(getattr(jobs, name)(spark, tables), duck(tables, STATEMENTS[name]))


@pytest.mark.parametrize("name", ["daily_bars", "monthly_returns", "bar_history_upsert", "late_documents"])
def test_matches_reference_sql_on_small_tables(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, tables), duck(tables, STATEMENTS[name]))
