"""Readers for the landed inputs: quote documents, the company list and the sector map."""

from __future__ import annotations

import hashlib

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barnacle import schemas as S


@dataclass
class Inputs:
    """The three landed input tables of one warehouse."""

    quote_documents: DataFrame
    listings: DataFrame
    sector_map: DataFrame
    _listing_rows: int | None = field(default=None, repr=False)

    def listing_rows(self) -> int:
        """Rows of the company list (counted once; Parquet answers from its footers)."""
        if self._listing_rows is None:
            self._listing_rows = self.listings.count()
        return self._listing_rows


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """One Parquet table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    """The landed quote documents, company list and sector map of ``tables_dir``."""
    return Inputs(
        quote_documents=read_table(spark, tables_dir, "quote_documents", S.QUOTE_DOCUMENTS),
        listings=read_table(spark, tables_dir, "listings", S.LISTINGS),
        sector_map=read_table(spark, tables_dir, "sector_map", S.SECTOR_MAP),
    )


def file_symbol(file_path: Column) -> Column:
    """Requested symbol: the file name of the landing path without ``_raw.json``."""
    name = F.regexp_extract(file_path, r"[^/]*$", 0)
    return F.regexp_replace(name, r"_raw\.json$", "")


def _file_identity(df: DataFrame) -> list:
    """Path and modification time of each row's file, when the rows come from files."""
    try:
        df.select("_metadata.file_path", "_metadata.file_modification_time").schema
        return [F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")]
    except AnalysisException:
        return []


def _table_hash(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    h = F.pmod(F.xxhash64(*[F.col(c) for c in cols], *_file_identity(df)), F.lit(2147483647))
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).select(F.lit(name).alias("t"), "n", "h")


def input_fingerprint(inputs: Inputs) -> str:
    """A name for one state of the inputs, from the landed rows' identities and files.

    Every row's small columns, file path and file modification time are
    hashed where the rows are read and summed; only three (count, sum) pairs
    reach the driver, never a file listing, and bodies are never read.
    """
    parts = _table_hash(
        inputs.quote_documents, "q", ["doc_id", "file_path", "fetched_at", "landed_at", "http_status"]
    ).unionByName(
        _table_hash(inputs.listings, "l", ["position", "symbol", "company_name"])
    ).unionByName(
        _table_hash(inputs.sector_map, "s", ["symbol", "sector"])
    ).collect()
    text = str(sorted(tuple(r) for r in parts))
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def read_landed_files(spark: SparkSession, folder: str, pattern: str = "*_raw.json") -> DataFrame:
    """Raw response files (one JSON document per file) as rows shaped like the landing table.

    Each file is read whole, so a multi-line document stays one row; files
    are spread over tasks by Spark's file splitting.  The file's modification
    time stands for both fetch and landing time, the HTTP status is unknown
    (NULL) and doc_id is a hash of the path and that time, so a rewritten file
    counts as a new response.  A folder that does not exist yet holds no files.
    """
    try:
        raw = spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], S.QUOTE_DOCUMENTS)
    # Spark gives the path as a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    when = F.col("_metadata.file_modification_time")
    return raw.select(
        F.xxhash64(path, when).alias("doc_id"),
        path.alias("file_path"),
        when.alias("fetched_at"),
        when.alias("landed_at"),
        F.lit(None).cast("int").alias("http_status"),
        F.col("value").alias("body"),
    )
