"""From raw documents to token ids: drop poor and repeated documents and benchmark leaks, mask personal data, encode.

Every stage takes and returns documents; :func:`run` stores what each one
keeps before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barnacle.llm import bpe, decision_list, decontamination, personal_data, simhash
from barnacle.llm.columns import materialize
from barnacle.llm.queries import table, vocabulary_file


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole ``row``, so that columns which operators add clash with none of the documents'."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are very short, repeat themselves, or that the learned quality rules reject."""
    rules = decision_list.learn_from(docs, table(spark, tables, "labels"))
    counted = decision_list.with_text_counts(packed(docs))
    return counted.filter(~decision_list.too_short_or_repetitive() & decision_list.verdict(rules)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.  Rows under one id are one document."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.filter("doc_id > component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    found = decontamination.find_items(packed(docs), table(spark, tables, "benchmark"))
    return found.filter(F.size("found_items") == 0).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces personal data by its kind and brings ``n_chars`` up to date."""
    found = personal_data.find_personal_data(packed(docs), personal_data.learn_spans(docs))
    masked = personal_data.mask_personal_data(found)
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return masked.select(*[new.get(f.name, F.col(f"row.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema])


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of every document."""
    ids = bpe.encode_documents(docs.select("doc_id", "text"), vocabulary_file("word_bpe_49k.json"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the stored ``documents``."""
    docs = table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables))
    return docs
