"""Decoding and triage of landed quote documents.

A document is parsed once into a top-level ``map<string,string>``: nested
objects stay as JSON text, so one bad series entry never hides the rest of
the document.  The series object is parsed into ``map<string,string>``
(keeping repeated keys) and each entry into a struct of text fields only
when a job needs the bars.  Every step is a built-in JVM expression; rows
are never shuffled to be decoded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barnacle import schemas as S
from barnacle.session import bounded_broadcast, ensure_checkpoint_dir
from barnacle.sources.landing import file_symbol


# Stands behind a body while it is parsed, to show that nothing closed the list before its end.
_END = "end of the document"


def _objects(body: Column) -> Column:
    """All JSON objects of a body, and one that marks its end: two if the body is one complete object and nothing else."""
    marked = F.concat(F.lit("["), body, F.lit(f',{{"{_END}":""}}]'))
    return F.from_json(marked, "array<map<string,string>>", {"allowSingleQuotes": "false"})


def _only_object(objects: Column) -> Column:
    complete = (F.size(objects) == 2) & F.map_contains_key(F.get(objects, F.lit(1)), _END)
    return F.when(complete, F.get(objects, F.lit(0)))


def _series_text(body: Column, top: Column) -> Column:
    """The series as JSON text; NULL where the body writes it as a text rather than an object.

    Parsed values do not tell the two apart, so the sign after the key decides.
    """
    written = F.regexp_extract(body, rf'"{re.escape(S.SERIES_KEY)}"\s*:\s*(.)', 1)
    return F.when(written != '"', top[S.SERIES_KEY])


def status_expr(http_status: Column, body: Column, top: Column, entry_count: Column) -> Column:
    """Status of a document, the first rule that applies.

    http_error: a failed call (status other than 200) or no body at all;
    corrupt: not one complete JSON object (blank, HTML, truncated, trailing text);
    error / rate_limited: a top-level ``Error Message`` / ``Note`` key;
    empty: no series object, or one without entries; ok otherwise.
    """
    failed_call = (http_status.isNotNull() & (http_status != 200)) | body.isNull()
    complete_object = top.isNotNull() & body.rlike(r"^\s*\{") & body.rlike(r"\}\s*$")
    return (
        F.when(failed_call, F.lit(S.HTTP_ERROR))
        .when(~complete_object, F.lit(S.CORRUPT))
        .when(F.map_contains_key(top, S.ERROR_KEY), F.lit(S.ERROR))
        .when(F.map_contains_key(top, S.NOTE_KEY), F.lit(S.RATE_LIMITED))
        .when(F.coalesce(entry_count, F.lit(0)) <= 0, F.lit(S.EMPTY))
        .otherwise(F.lit(S.OK))
    )


def spread(docs: DataFrame) -> DataFrame:
    """Spread landed rows over the cluster before the CPU-heavy decode.

    A landing table stored as a few large files can have fewer splits than
    there are cores; its rows are then redistributed round-robin.  A table
    with enough splits (the normal case at scale) is left where it is read.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < cores:
        return docs.repartition(cores)
    return docs


def one_copy(docs: DataFrame) -> DataFrame:
    """Landed rows with each doc_id once.

    Ids that landed more than once are found without reading bodies.  Only
    their rows are shuffled; all others stay where they are read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    repeated = docs.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    repeated = bounded_broadcast(repeated.checkpoint())
    once = docs.join(repeated, "doc_id", "left_anti")
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def _pin(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``value`` as column ``name`` through a one-element explode.

    The optimizer neither copies a generator's expression into later
    operators nor pushes filters on its output below it, so an expensive
    parse written this way runs exactly once per row, after any spread.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def decode(docs: DataFrame, keep: list[str] | None = None, with_series: bool = True) -> DataFrame:
    """Add ``symbol``, ``status``, ``top`` (top-level map) and ``series`` to landed rows.

    ``keep`` names the landed columns to carry along (all by default).  Each
    body is parsed once and, with ``with_series``, its series once into a map
    of entries.  Without it only the series' keys are read (values are skipped,
    not copied) into ``series_keys``, which is all a status needs.
    Rows are not de-duplicated here; repeated deliveries are identical and
    are collapsed by the jobs on their small projected outputs.
    """
    keep = keep if keep is not None else docs.columns
    cols = list(dict.fromkeys(keep + ["http_status", "body", "file_path"]))
    parsed = _pin(docs.select(*cols), _objects(F.col("body")), "_objects")
    parsed = _pin(parsed, _only_object(F.col("_objects")), "top").drop("_objects")
    series = _series_text(F.col("body"), F.col("top"))
    if with_series:
        parsed = _pin(parsed, F.from_json(series, "map<string,string>"), "series")
        count = F.size(F.col("series"))
    else:
        parsed = _pin(parsed, F.json_object_keys(series), "series_keys")
        count = F.size(F.col("series_keys"))
    return parsed.withColumn("symbol", file_symbol(F.col("file_path"))).withColumn(
        "status", status_expr(F.col("http_status"), F.col("body"), F.col("top"), count)
    )


def requests(docs: DataFrame) -> DataFrame:
    """One row per distinct doc_id: doc_id, symbol, fetched_at, landed_at; bodies are not read."""
    small = docs.select("doc_id", file_symbol(F.col("file_path")).alias("symbol"), "fetched_at", "landed_at")
    return small.dropDuplicates(["doc_id"])


def triage(docs: DataFrame) -> DataFrame:
    """One row per distinct doc_id: doc_id, symbol, fetched_at, landed_at, status.

    Decoding runs where the rows are read; only the small projection is
    de-duplicated, with partial aggregation before the shuffle.
    """
    decoded = decode(spread(docs), ["doc_id", "fetched_at", "landed_at"], with_series=False)
    return decoded.select("doc_id", "symbol", "fetched_at", "landed_at", "status").dropDuplicates(
        ["doc_id"]
    )


def entries(decoded: DataFrame, extra: list[str]) -> DataFrame:
    """One row per series entry of decoded documents (a repeated key gives two rows).

    Columns: ``extra`` columns, ``date_key`` and the five leaves as text
    (``open_text`` ... ``volume_text``), NULL when absent.
    """
    exploded = decoded.select(*extra, F.explode("series").alias("date_key", "entry_json"))
    # json_tuple reads all five fields of an entry in one parse.
    fields = F.json_tuple(F.col("entry_json"), *[raw for _, raw in S.BAR_FIELDS])
    return exploded.select(*extra, "date_key", fields.alias(*[f"{name}_text" for name, _ in S.BAR_FIELDS]))


def repeated_keys(series: Column) -> Column:
    """True when a series object writes some entry key more than once (checked per document)."""
    return F.size(F.array_distinct(F.map_keys(series))) != F.size(series)
