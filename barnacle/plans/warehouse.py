"""Storing the warehouse and exporting it for the dashboard tool.

The three warehouse tables carry keys that are valid for one load only,
so they are written into one version of a table set and committed together.
CSV exports keep a header row, write NULL as an empty field, keep leading and
trailing spaces, quote with doubled quotes and render dates with a midnight
time.  Exports are directories of part files written in key order, so very
large tables are written by many tasks and still read back in order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barnacle import schemas as S
from barnacle.plans.star import FLAT_COLUMNS, Star
from barnacle.sources import storage

WAREHOUSE_TABLES = ["dim_company", "dim_date", "fact_stock_prices"]
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Unquoted nothing is NULL and a quoted nothing an empty text: NULL needs a mark that no text holds.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0", "emptyValue": ""}
MIDNIGHT_FORMAT = "yyyy-MM-dd 00:00:00"


def star_tables(star: Star) -> dict[str, DataFrame]:
    return {"dim_company": star.dim_company, "dim_date": star.dim_date, "fact_stock_prices": star.fact}


def store_star(spark: SparkSession, star: Star, root: str, version: str | None = None) -> str:
    """Write the three warehouse tables as one new version and commit it."""
    version = version or uuid.uuid4().hex
    for name, df in star_tables(star).items():
        if name == "fact_stock_prices":
            # Sorted by date key inside files, so date filters skip row groups.
            df = df.sortWithinPartitions("date_id", "symbol_id")
        storage.write_table(df, root, version, name)
    storage.commit(spark, root, version, "warehouse load")
    return version


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the committed warehouse tables read back, and fact rows whose
    date_id or symbol_id has no row in the stored dimension (0 for dimensions)."""
    version = storage.committed_version(spark, root)
    tables = {name: storage.read_table(spark, root, name, version) for name in WAREHOUSE_TABLES}
    dates = tables["dim_date"].select("date_id", F.lit(True).alias("_date_ok"))
    companies = tables["dim_company"].select("symbol_id", F.lit(True).alias("_company_ok"))
    flagged = tables["fact_stock_prices"].select("date_id", "symbol_id").join(
        F.broadcast(dates), "date_id", "left"
    ).join(companies, "symbol_id", "left")
    fact_row = flagged.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("_date_ok").isNull() | F.col("_company_ok").isNull(), 1)).alias("unresolved_keys"),
    ).select(F.lit("fact_stock_prices").alias("table_name"), "row_count", "unresolved_keys")
    out = None
    for name in ("dim_company", "dim_date"):
        row = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(0).cast("bigint").alias("unresolved_keys")
        )
        out = row if out is None else out.unionByName(row)
    return out.unionByName(fact_row)


def csv_ready(df: DataFrame) -> DataFrame:
    """Dates rendered with a midnight time, as the dashboard tool expects."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        cols.append(F.date_format(c, MIDNIGHT_FORMAT).alias(name) if dtype == "date" else c)
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


_CSV_SCHEMAS = {
    "dim_company": S.DIM_COMPANY,
    "dim_date": S.DIM_DATE.replace("full_date DATE", "full_date STRING"),
    "fact_stock_prices": S.FACT,
}


def export_tables_csv(spark: SparkSession, star: Star, out_dir: str) -> DataFrame:
    """Write each warehouse table as CSV and report its header line and data rows read back."""
    order = {
        "dim_company": ["symbol_id"],
        "dim_date": ["date_id"],
        "fact_stock_prices": ["symbol_id", "date_id"],
    }
    results = []
    for name, df in star_tables(star).items():
        path = f"{out_dir}/{name}"
        write_csv(csv_ready(df).orderBy(*order[name]), path)
        back = read_csv(spark, path, _CSV_SCHEMAS[name])
        header = ",".join(df.columns)
        results.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(header).alias("header"), "row_count"
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


FLAT_CSV_SCHEMA = S.FLAT.replace("date DATE", "date STRING")


def export_flat_csv(spark: SparkSession, flat: DataFrame, out_dir: str) -> DataFrame:
    """Write the flat view as CSV ordered by date, symbol; return the rows parsed back."""
    path = f"{out_dir}/flat_view"
    write_csv(csv_ready(flat.select(*FLAT_COLUMNS)).orderBy("date", "symbol"), path)
    return read_csv(spark, path, FLAT_CSV_SCHEMA).orderBy("date", "symbol")


def write_flat_partitioned(spark: SparkSession, flat: DataFrame, path: str) -> DataFrame:
    """Write the flat view partitioned by year and month, replacing earlier contents.

    Rows are range-partitioned by date and symbol first, so each task holds a
    contiguous period and writes few files; returns rows per written month.
    """
    spread = flat.select(*FLAT_COLUMNS).repartitionByRange("date", "symbol")
    spread.write.mode("overwrite").partitionBy("year", "month").parquet(path)
    back = spark.read.schema(S.FLAT).parquet(path)
    return back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows")).orderBy("year", "month")


def register_views(spark: SparkSession, root: str, version: str | None = None) -> str:
    """Expose the committed (or given) warehouse load as temporary views for Spark SQL.

    Registers ``dim_company``, ``dim_date`` and ``fact_stock_prices`` from one
    version, so SQL over them never mixes loads; returns that version.
    """
    version = version or storage.committed_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed warehouse load under {root}")
    for name in WAREHOUSE_TABLES:
        storage.read_table(spark, root, name, version).createOrReplaceTempView(name)
    return version


SECTOR_VOLUME = """
SELECT c.sector, d.year, count(DISTINCT c.symbol) AS companies, sum(f.volume) AS total_volume
FROM fact_stock_prices f JOIN dim_company c ON f.symbol_id = c.symbol_id JOIN dim_date d ON f.date_id = d.date_id
GROUP BY c.sector, d.year
"""


class ExpiringLoads:
    """Warehouse loads that one run stores in a new folder of its own, and may delete again.

    Loads of other runs are never touched.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.spark, self.root = spark, f"{parent}/{uuid.uuid4().hex}"
        self.stored: list[str] = []

    def store(self, star: Star) -> str:
        self.stored.append(store_star(self.spark, star, self.root))
        return self.stored[-1]

    def expire(self, keep: int = 1) -> int:
        """Delete all but the ``keep`` newest loads, whole loads at a time; returns how many went."""
        if keep < 1:
            raise ValueError("at least one load must stay readable")
        old, self.stored = self.stored[:-keep], self.stored[-keep:]
        for version in old:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions/{version}")
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return len(old)
