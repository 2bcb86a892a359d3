"""Language identification by compression.

A text is compressed once per language, each time with a dictionary of that
language's own text.  The language whose dictionary helps most wins; when the
runner-up is about as good, the text is left undecided.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barnacle.llm.columns import utf8_bytes, with_python_columns

BLOCK_BYTES = 4096
LEVEL = 9
# How many times the wanted number of texts is ranked, as some are equal.
SPARE = 20


def lower(text: bytes) -> bytes:
    return text.decode("utf-8", "replace").lower().encode("utf-8")


class LanguageDictionaries:
    """Raw-content dictionaries by language, the most common first; compressors are built once per process."""

    def __init__(self, content: dict[str, bytes]) -> None:
        self.content = content

    def __getstate__(self) -> dict:
        return {"content": self.content}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in self.content.values():
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK_BYTES, dict_size=len(content), write_content_size=False, write_dict_id=False
            )
            words.precompute_compress(compression_params=how)
            made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=how))
        return made

    def sizes(self, text: bytes) -> list[int]:
        """Compressed bytes of the whole text, in lower case, by language.

        Blocks are compressed on their own, so that the end of a long text
        leans on the dictionary as much as its start.
        """
        total, text = [0] * len(self.content), lower(text)
        for at in range(0, len(text), BLOCK_BYTES):
            block = text[at : at + BLOCK_BYTES]
            for i, compressor in enumerate(self.compressors):
                total[i] += len(compressor.compress(block))
        return total

    def classify(self, text: bytes) -> tuple[str | None, float]:
        """The language of the smallest size (ties: the more common one), and how far the next one is behind, from 0 to 1."""
        if not text or not self.content:
            return None, 0.0
        (best, name), *others = sorted(zip(self.sizes(text), self.content, strict=True), key=lambda x: x[0])
        return name, (others[0][0] - best) / others[0][0] if others else 1.0


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rows_per_language: int = 300, dictionary_bytes: int = 1 << 16) -> LanguageDictionaries:
    """Dictionaries from at most ``rows_per_language`` different labelled texts a language, those with the smallest hashes.

    A dictionary holds equal shares of these texts, ``dictionary_bytes`` at
    most.  Each share begins at a place set by the text's hash and goes on from
    the beginning after its end, so a common header fills no dictionary.  Rows
    without a language or text teach nothing.
    """
    known = docs.filter(F.col(lang).isNotNull() & (F.octet_length(text) > 0)).select(
        F.col(key).alias("_key"), F.col(lang).alias("_lang"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    common = {x["_lang"]: x["count"] for x in known.groupBy("_lang").count().orderBy(F.desc("count"), "_lang").collect()}
    if not common:
        return LanguageDictionaries({})
    # Only rows that can be among the chosen reach the task that ranks their language.
    sizes = F.create_map(*[F.lit(x) for pair in common.items() for x in pair])
    low = F.shiftrightunsigned("_hash", 11) / 2.0**53 * sizes[F.col("_lang")] < SPARE * rows_per_language
    order = Window.partitionBy("_lang").orderBy("_hash", "_key")
    different = known.filter(low).groupBy("_lang", "_hash").agg(F.min("_key").alias("_key"))
    chosen = different.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= rows_per_language).select("_key", "_lang", "_hash")
    place = F.pmod("_hash", F.length("_text")).cast("int")
    turned = F.left(F.concat(F.substr("_text", place + 1), F.lit("\n"), F.left("_text", place)), F.lit(dictionary_bytes))
    texts = known.join(F.broadcast(chosen), ["_key", "_lang", "_hash"]).select("_key", "_lang", turned.alias("_text"))
    by_language: dict[str, list[bytes]] = {}
    for row in texts.dropDuplicates(["_key", "_lang"]).orderBy("_key").collect():
        by_language.setdefault(row["_lang"], []).append(lower(row["_text"].encode()))
    return LanguageDictionaries({x: b"\n".join(shares(by_language[x], dictionary_bytes)) for x in common if x in by_language})


def shares(texts: list[bytes], total: int) -> Iterable[bytes]:
    """The texts cut so that together they fit ``total`` bytes; what short ones leave goes to the longer ones."""
    for i, text in enumerate(sorted(texts, key=len)):
        part = text[: total // (len(texts) - i)]
        total -= len(part) + 1
        yield part


def identify_language(docs: DataFrame, dictionaries: LanguageDictionaries, text: str = "text", min_margin: float = 0.01) -> DataFrame:
    """``docs`` with ``best_language``, its ``margin`` over the next one, and ``language``.

    ``language`` is null where the margin is below ``min_margin``.  Null and
    empty texts have no language and margin 0.
    """

    def classify(texts: pa.Array) -> dict:
        found = [dictionaries.classify(x) for x in utf8_bytes(texts)]
        return {"best_language": [x for x, _ in found], "margin": [x for _, x in found]}

    named = with_python_columns(docs, classify, "best_language string, margin double", F.col(text))
    return named.withColumn("language", F.when(F.col("margin") >= min_margin, F.col("best_language")))
