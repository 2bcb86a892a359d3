"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from barnacle.session import ensure_checkpoint_dir, warehouse_root

ROWS_AT_ONCE = 250


def with_python_columns(df: DataFrame, compute: Callable[..., dict], schema: str, *inputs: Column | str) -> DataFrame:
    """``df`` with the columns of ``schema`` that ``compute`` derives from ``inputs``.

    ``compute`` gets one Arrow array per input for some hundred rows and returns
    values by column name.  Only the inputs travel to Python; all other columns
    stay as they are, but a column of the same name (in any case) is replaced.
    """
    fields = T.StructType.fromDDL(schema)
    arrow_types = [(f.name, to_arrow_type(f.dataType)) for f in fields]

    def part(*arrays: pa.Array) -> pa.Array:
        values = compute(*arrays)
        return pa.StructArray.from_arrays([pa.array(values[n], t) for n, t in arrow_types], names=[n for n, _ in arrow_types])

    def batch(*arrays: pa.Array) -> pa.Array:
        # In small parts, so that few texts are held as Python objects at a time.
        starts = range(0, max(len(arrays[0]), 1), ROWS_AT_ONCE)
        return pa.concat_arrays([part(*(x.slice(start, ROWS_AT_ONCE) for x in arrays)) for start in starts])

    # Declared non-deterministic so that the optimizer never runs it twice for a filter.
    run = F.arrow_udf(batch, returnType=fields).asNondeterministic()
    made = f"_made_{uuid.uuid4().hex[:8]}"
    taken = {f.name.lower() for f in fields}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.withColumn(made, run(*inputs)).select(*kept, *[F.col(f"{made}.{f.name}") for f in fields])


def utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null counts as empty."""
    return (x or b"" for x in texts.cast(pa.binary()).to_pylist())


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not used before, for files that this run writes in the shared warehouse folder."""
    return f"{warehouse_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's checkpoint folder and read back, so that lost executors never repeat its work."""
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_binary_files(df: DataFrame, column: str, folder: str, rows_per_file: int = 0) -> None:
    """Writes the binary ``column`` of all rows, one value after the other, to files in ``folder``.

    Every value must end in a zero byte.  Spark's text writer copies values
    byte by byte and ends each with a separator, so that last byte is left to
    the separator.  Its committer keeps the files whole when executors are lost.
    """
    body = F.expr(f"cast(substring({column}, 1, octet_length({column}) - 1) as string)")
    df.select(body.alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", rows_per_file).text(folder)
