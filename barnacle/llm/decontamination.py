"""Finds benchmark items inside documents.

An item counts as found when a document contains at least a given share of its
word shingles.  Documents may be thousands of times longer than items, so
their similarity as sets says nothing; containment does.

Items are partitioned by size.  An item's MinHash sketch is its smallest
shingle hashes, just as many as its partition needs: if at most ``missing`` of
an item's shingles may be absent, ``missing + 1`` of them cannot all be.  So a
document that meets no sketch contains no item, and nothing is lost to chance.
Documents that meet a sketch are compared with the item shingle by shingle.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barnacle.llm.columns import with_python_columns

WORDS = re.compile(r"\w+")
SHINGLE = 5
Shingle = tuple[str, ...]


def shingles(words: list[str], length: int) -> Iterator[Shingle]:
    """All runs of ``length`` words."""
    return zip(*(islice(words, i, None) for i in range(length)), strict=False)


def words_of(text: str | None) -> list[str]:
    """Words in lower case, without punctuation, so that a reformatted copy still matches."""
    return WORDS.findall((text or "").lower())


def min_hashes(items: set[Shingle], n: int) -> list[Shingle]:
    """The ``n`` shingles of the smallest hashes."""
    return sorted(items, key=lambda x: (xxhash.xxh64_intdigest(" ".join(x)), x))[:n]


@dataclass
class SizePartition:
    """Items of similar size: shingle length, the items by sketch shingle, and each item's id and shingles.

    ``known`` holds the shingles of all items of this shingle length, of other sizes too.
    """

    length: int
    sketch: dict[Shingle, list[int]]
    items: dict[int, tuple[int, set[Shingle]]]
    known: set[Shingle]


def partition_items(items: list[tuple[int, str]], share: float) -> list[SizePartition]:
    """Sketches by partition.  Sizes double from one partition to the next.

    Items shorter than a shingle form partitions of their own, with their
    whole text as the only shingle.  Items without words are never found.
    """
    grouped: dict[tuple[int, int], dict[int, tuple[int, set[Shingle]]]] = defaultdict(dict)
    for at, (key, text) in enumerate(items):
        words = words_of(text)
        if words:
            length = min(SHINGLE, len(words))
            found = set(shingles(words, length))
            grouped[length, len(found).bit_length()][at] = (key, found)
    made, known = [], defaultdict(set)
    for (length, _), group in sorted(grouped.items()):
        largest = max(len(found) for _, found in group.values())
        hashes = largest - math.ceil(share * largest - 1e-9) + 1
        sketch: dict[Shingle, list[int]] = defaultdict(list)
        for at, (_, found) in group.items():
            for x in min_hashes(found, hashes):
                sketch[x].append(at)
            known[length] |= found
        made.append(SizePartition(length, dict(sketch), group, known[length]))
    return made


def search(text: str | None, partitions: list[SizePartition], share: float) -> list[dict]:
    """The items that ``text`` contains, with the exact share of their shingles found in it.

    Of a text's shingles only those of some item are kept, so a long text takes little memory.
    """
    words, found, by_length = words_of(text), [], {}
    for part in partitions:
        own = by_length.get(part.length)
        if own is None:
            own = by_length[part.length] = part.known.intersection(shingles(words, part.length))
        for at in {at for x in part.sketch.keys() & own for at in part.sketch[x]}:
            key, item = part.items[at]
            contained = len(item & own) / len(item)
            if contained >= share - 1e-9:
                found.append({"item_id": key, "containment": contained})
    return sorted(found, key=lambda x: x["item_id"])


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", share: float = 0.8, block_chars: int = 2_000_000) -> DataFrame:
    """``docs`` with ``found_items``: the benchmark items in the whole text, and how much of each.

    The benchmark is searched in blocks of about ``block_chars`` characters,
    each sent to the tasks, so a larger benchmark takes more passes and no
    more memory.  Items of equal text are found alike; null texts contain
    nothing.  Item ids are whole numbers, and rows without one are left out.
    """
    given = benchmark.select(F.col(item).cast("long").alias("_id"), F.col(item_text).alias("_text")).dropna().distinct()
    chars = given.agg(F.sum(F.length("_text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "found_items"]
    made = f"_found_{uuid.uuid4().hex[:8]}"
    found = [F.array().cast("array<struct<item_id: bigint, containment: double>>")]
    for block in range(blocks):
        rows = given.filter(F.pmod(F.xxhash64("_id", "_text"), F.lit(blocks)) == block).orderBy("_id", "_text").collect()
        partitions = partition_items([(r["_id"], r["_text"]) for r in rows], share)

        def match(texts: pa.Array, partitions: list[SizePartition] = partitions) -> dict:
            return {f"{made}_{block}": [search(x, partitions, share) for x in texts.to_pylist()]}

        docs = with_python_columns(docs, match, f"{made}_{block} array<struct<item_id: bigint, containment: double>>", F.col(text))
        found.append(F.col(f"{made}_{block}"))
    return docs.select(*kept, F.concat(*found).alias("found_items"))
