"""Warehouse loads that reports read instead of re-decoding the landing table.

A load is the bars, both dimensions and the fact table of one input, stored
as one committed version of a table set and labelled with the input's
fingerprint.  Reports look the load up by fingerprint and build it only
when it is missing, the way a warehouse is refreshed once and queried many
times.  A changed input has another fingerprint, so a report never reads
tables built from other data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barnacle import schemas as S
from barnacle.plans.bars import daily_bars
from barnacle.plans.star import Star, dim_company, dim_date, fact_table
from barnacle.session import ensure_checkpoint_dir
from barnacle.sources import storage
from barnacle.sources.landing import Inputs, file_symbol, input_fingerprint, read_landed_files

LOAD_TABLES = {"bars": S.BARS, "dim_company": S.DIM_COMPANY, "dim_date": S.DIM_DATE, "fact_stock_prices": S.FACT}


def load_version(spark: SparkSession, inputs: Inputs, root: str, fingerprint: str | None = None) -> str:
    """Version holding the load of ``inputs`` under ``root``, building it if needed.

    ``fingerprint`` names the inputs when they are copies of what was landed.
    """
    note = "load " + (fingerprint or input_fingerprint(inputs))
    version = storage.committed_version(spark, root, note)
    if version is not None:
        return version
    version = uuid.uuid4().hex
    rows = inputs.listing_rows()

    def read(table: str) -> DataFrame:
        return storage.read_table(spark, root, table, version)

    storage.write_table(daily_bars(inputs.quote_documents, inputs.listings, rows), root, version, "bars")
    storage.write_table(dim_company(inputs.listings, inputs.sector_map), root, version, "dim_company")
    storage.write_table(dim_date(read("bars")), root, version, "dim_date")
    fact = fact_table(read("bars"), read("dim_company"), read("dim_date"), inputs.listings, rows)
    # Facts are sorted by date key inside files, so date filters skip row groups.
    storage.write_table(fact.sortWithinPartitions("date_id", "symbol_id"), root, version, "fact_stock_prices")
    storage.commit(spark, root, version, note)
    return version


def stored_bars(spark: SparkSession, inputs: Inputs, root: str, fingerprint: str | None = None) -> DataFrame:
    version = load_version(spark, inputs, root, fingerprint)
    return storage.read_table(spark, root, "bars", version, LOAD_TABLES["bars"])


def stored_star(spark: SparkSession, inputs: Inputs, root: str) -> Star:
    """The star schema of the stored load of ``inputs``."""
    version = load_version(spark, inputs, root)

    def read(table: str) -> DataFrame:
        return storage.read_table(spark, root, table, version, LOAD_TABLES[table])

    return Star(read("dim_company"), read("dim_date"), read("fact_stock_prices"), inputs.listings,
                inputs.listing_rows())


def warehouse_from_files(
    spark: SparkSession, folder: str, listings: DataFrame, sector_map: DataFrame, root: str
) -> DataFrame:
    """Build and store the warehouse from a folder of saved responses, one ``{symbol}_raw.json`` per symbol.

    Returns what each file gave: symbol (the file's name, whatever its
    metadata says), whether it is listed, its number of loaded bars and their
    first and last date.  Files of unlisted symbols give no bars.

    Opening many small files takes longer than decoding them, so all further
    steps read a copy of them in a few large ones.
    """
    files = read_landed_files(spark, folder)
    fingerprint = input_fingerprint(Inputs(files, listings, sector_map))
    copy = f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    files.write.parquet(copy)
    landed = spark.read.schema(files.schema).parquet(copy)
    bars = stored_bars(spark, Inputs(landed, listings, sector_map), root, fingerprint)
    loaded = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    listed = listings.select("symbol", F.lit(True).alias("listed")).distinct()
    symbols = landed.select(file_symbol(F.col("file_path")).alias("symbol"))
    return symbols.join(listed, "symbol", "left").join(loaded, "symbol", "left").select(
        "symbol", F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"), "first_date", "last_date")
