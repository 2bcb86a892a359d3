"""Builders of small landed tables for tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from barnacle import schemas as S

UTC = dt.timezone.utc


def quote_body(symbol: str, bars: dict[str, tuple], meta_symbol: str | None = None) -> str:
    """A quote document in the price service's layout; every leaf is text."""
    series = {
        day: {raw: value for (name, raw), value in zip(S.BAR_FIELDS, values) if value is not ...}
        for day, values in sorted(bars.items(), reverse=True)
    }
    meta = {
        "1. Information": "Daily prices",
        "2. Symbol": meta_symbol or symbol,
        "3. Last Refreshed": max(bars) if bars else "2024-01-01",
        "4. Output Size": "Compact",
        "5. Time Zone": "US/Eastern",
    }
    return json.dumps({"Meta Data": meta, "Time Series (Daily)": series}, indent=4)


def landed_row(doc_id: int, symbol: str, body: str | None, fetched: dt.datetime,
               landed: dt.datetime | None = None, status: int | None = 200) -> tuple:
    path = f"landing/quotes/{fetched.date().isoformat()}/{symbol}_raw.json"
    return (doc_id, path, fetched, landed or fetched + dt.timedelta(seconds=30), status, body)


def write_tables(spark: SparkSession, folder: str, docs: list[tuple], listings: list[tuple],
                 sectors: list[tuple]) -> str:
    """Write the three landed tables as Parquet under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(docs, S.QUOTE_DOCUMENTS).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/quote_documents.parquet")
    spark.createDataFrame(listings, S.LISTINGS).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/listings.parquet")
    spark.createDataFrame(sectors, S.SECTOR_MAP).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/sector_map.parquet")
    return folder


def at(day: str, hour: int = 22) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)
