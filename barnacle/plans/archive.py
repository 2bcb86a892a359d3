"""The raw archive: the latest accepted payload of every symbol, byte for byte.

Each update stores only payloads that are newer than the archived copy of
their symbol, each in a folder of its symbol, as one committed entry, and
readers take the newest payload per symbol.  So a failed or older fetch never
replaces a good copy, an update without news writes nothing, and updates may
run at the same time.  An index beside the payloads tells which documents an
entry holds, so an update opens none of the stored payloads.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barnacle.operators.latest import latest_per_key
from barnacle.session import bounded_broadcast, ensure_checkpoint_dir
from barnacle.sources import storage
from barnacle.sources.documents import one_copy

INDEX_SCHEMA = "symbol STRING, doc_id BIGINT, fetched_at TIMESTAMP"
ARCHIVE_SCHEMA = f"{INDEX_SCHEMA}, body STRING"
# Names the folders; the symbol itself is stored as well, as a folder's name cannot be empty.
FOLDER = "payload_of"
INDEXED = "indexed payloads"
# By the note of an entry, the table that tells its documents; the first archives had no index.
INDEX_OF = {INDEXED: "index", "payloads": "payloads"}


def _entries(spark: SparkSession, root: str, index: bool) -> DataFrame | None:
    """The payloads of all entries, or only their index, with the name of their ``entry``; None before the first one."""
    paths = [storage.table_path(root, v, INDEX_OF[note] if index else "payloads") for v, note in storage.commit_log(spark, root)]
    if not paths:
        return None
    reader = spark.read.schema(INDEX_SCHEMA if index else ARCHIVE_SCHEMA).option("recursiveFileLookup", "true")
    return reader.parquet(*paths).withColumn("entry", F.regexp_extract("_metadata.file_path", ".*/versions/([^/]+)/", 1))


def read_archive(spark: SparkSession, root: str) -> DataFrame | None:
    """symbol, doc_id, fetched_at and body of each symbol's newest payload, or None before the first update."""
    index = _entries(spark, root, index=True)
    if index is None:
        return None
    # An entry holds a symbol once; of equal payloads that two updates stored at the same time, one is taken.
    newest = latest_per_key(index, ["symbol"], ["fetched_at", "doc_id", "entry"], []).select("symbol", "entry")
    return _entries(spark, root, index=False).join(bounded_broadcast(newest), ["symbol", "entry"], "left_semi").select(
        "symbol", "doc_id", "fetched_at", "body")


def _write_payloads(payloads: DataFrame, folder: str) -> None:
    """One Parquet file per row, in a folder of its symbol.

    On a local or mounted file system the tasks write the files themselves:
    Spark's writer starts several processes for each, to set permissions.
    """
    spark = payloads.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    address = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    if not address.startswith("file:"):
        payloads.withColumn(FOLDER, F.col("symbol")).write.partitionBy(FOLDER).parquet(folder)
        return
    top, label = re.sub("^file:/+", "/", address), FOLDER

    def write(batches):
        from pyarrow.fs import LocalFileSystem

        files = LocalFileSystem()
        for batch in batches:
            for i, symbol in enumerate(batch["symbol"].to_pylist()):
                name = re.sub(r"[^\w .$&+,;@~()!-]", lambda sign: f"%{ord(sign[0]):02X}", symbol)
                place = f"{top}/{label}={name}"
                files.create_dir(place)
                # Readers pass over names that start with an underscore, so they never see half a file.
                started = f"{place}/_{uuid.uuid4().hex}"
                pq.write_table(pa.Table.from_batches([batch.slice(i, 1)]), started, filesystem=files)
                files.move(started, f"{place}/payload.parquet")
            yield batch.select(["doc_id"])

    payloads.mapInArrow(write, "doc_id BIGINT").write.format("noop").mode("overwrite").save()


def store_newer(spark: SparkSession, quote_documents: DataFrame, accepted: DataFrame, root: str) -> None:
    """Store the ``accepted`` documents (symbol, fetched_at, doc_id) that are newer than the archive.

    The choice is made on the small columns; only the chosen documents' bodies
    are read, and they are written by the tasks that read them.
    """
    index = _entries(spark, root, index=True)
    newer = accepted.select("symbol", "doc_id", "fetched_at")
    if index is not None:
        kept = latest_per_key(index, ["symbol"], ["fetched_at", "doc_id"], []).select(
            "symbol", F.struct("fetched_at", "doc_id").alias("_kept"))
        newer = newer.join(kept, "symbol", "left").where(
            F.col("_kept").isNull() | (F.struct("fetched_at", "doc_id") > F.col("_kept"))).drop("_kept")
    ensure_checkpoint_dir(spark)
    chosen = newer.checkpoint()
    if chosen.isEmpty():
        return
    payloads = one_copy(quote_documents.select("doc_id", "body").join(bounded_broadcast(chosen), "doc_id"))
    version = uuid.uuid4().hex
    _write_payloads(payloads.select("symbol", "doc_id", "fetched_at", "body"), storage.table_path(root, version, "payloads"))
    storage.write_table(chosen, root, version, "index")
    storage.commit(spark, root, version, INDEXED)


def update_archive(spark: SparkSession, quote_documents: DataFrame, accepted: DataFrame, root: str) -> DataFrame:
    """Store the ``accepted`` documents that are newer than the archive; return the archive."""
    store_newer(spark, quote_documents, accepted, root)
    stored = read_archive(spark, root)
    return stored if stored is not None else spark.createDataFrame([], ARCHIVE_SCHEMA)
