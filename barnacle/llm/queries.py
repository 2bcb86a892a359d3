"""The text operators applied to stored tables.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``labels`` and ``benchmark`` as Parquet, and returns one row per
document, page or find.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barnacle.llm import bpe, decision_list, decontamination, language_id, line_quality, personal_data, repeats, sharding, simhash, token_files, warc
from barnacle.llm.columns import new_folder


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names, which every executor needs."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, by the checksum of their ids, that models do not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Stores all pages as web archives and reads the archives back: each page's payload and the record it became."""
    folder = new_folder(spark, "archives")
    warc.write_archives(table(spark, tables, "pages"), folder)
    number = {x: F.substring_index(x, ":", -1).cast("long") for x in ("record_id", "refers_to")}
    read = warc.read_archives(spark, folder)
    return read.select(number["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", number["refers_to"].alias("refers_to"), "target_uri")


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes every document with the word vocabulary and decodes the ids again: their number and digests of both."""
    words = vocabulary_file("word_bpe_49k.json")
    encoded = bpe.encode_documents(table(spark, tables, "documents").select("doc_id", "text"), words).drop("text")
    decoded = bpe.decode_documents(encoded, words)
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """Assigns every document to one of equal shards by its id, with the shard it would have if one were added."""
    text = F.coalesce("text", F.lit(""))
    key = F.col("doc_id")
    docs = table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(key, [1.0] * shards).alias("shard"),
        sharding.rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return sharding.number_slots(docs, "shard")


def apply_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts words, symbols and repetition of every document, and applies rules learned from the quality labels."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    rules = decision_list.learn_from(docs, table(spark, tables, "labels"))
    failed = decision_list.too_short_or_repetitive()
    counted = decision_list.with_text_counts(docs).drop("text")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & decision_list.verdict(rules))


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicts the language of every document; ``decided`` is false where two languages fit about as well."""
    docs = table(spark, tables, "documents").select("doc_id", "text", "lang")
    languages = language_id.learn_languages(docs.filter(~held_out()))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = language_id.identify_language(docs.select("doc_id", "text", held_out().alias("held_out"), lettered.alias("lettered")), languages)
    named = F.when(F.col("lettered") & F.col("best_language").isNotNull(), F.col("best_language")).otherwise("und")
    return found.select("doc_id", "held_out", named.alias("lang_pred"), F.col("margin").alias("score"), (F.col("lettered") & F.col("language").isNotNull()).alias("decided"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Scores the quality of every document from its lines."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    labels = table(spark, tables, "labels").filter(~held_out())
    model = line_quality.learn_line_quality(docs, labels)
    scored = line_quality.score_quality(docs.withColumn("held_out", held_out()), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item, with the share of the item that is there."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, table(spark, tables, "benchmark")).select("doc_id", F.explode("found_items").alias("found"))
    return found.select("doc_id", "found.item_id", "found.containment")


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(table(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def store_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the token ids of all documents to compact files and reads them back: place, number and checksum of each document's ids."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables, "documents"), folder, vocabulary_file("byte_bpe_50k.json"))
    read = token_files.read_token_files(spark, folder)
    return read.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the patterns find, and all spans."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined("pattern_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Removes from every document the passages of 20 words or more that occur earlier: numbers of words and a digest of the kept text."""
    kept = repeats.remove_repeats(table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
