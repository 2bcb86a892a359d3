"""Removal of passages that occur earlier in the corpus, by seed and extend.

Seeds are winnowed: of all short runs of words in a window, the one with the
smallest hash is chosen, so that equal windows have the same seed at the same
place.  Only seeds that occur more than once are followed up.  Each is extended
to both sides by all windows that belong to it, and a window counts as
repeated if the same words occur at an earlier place.  Overlapping repeated
windows make one maximal repeat.

A place is a document's id and a position; equal ids with different texts are
told apart by a checksum of the text in the upper half of the position.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barnacle.llm.columns import materialize, utf8_bytes, with_python_columns

SEED_WORDS = 8
WORDS_AT_ONCE = 1 << 16
# A key with more than this share of the rows is joined where the rows are; there are at most as many as the reciprocal.
HOT_SHARE = 1e-3


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, parted by ASCII white space, some ten thousand at a time."""
    while len(words := text.split(None, WORDS_AT_ONCE)) > WORDS_AT_ONCE:
        text = words.pop()
        yield words
    yield words


def word_hashes(text: bytes) -> np.ndarray:
    return np.concatenate([np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) for words in word_blocks(text)])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` words: a sum with an odd factor per place, then mixed."""
    n = max(len(hashes) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total += hashes[i : i + n] * np.uint64(xxhash.xxh3_64_intdigest(str(i)) | 1)
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def seeds_of_windows(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all possible seeds, and for every window the position of its own: the first of the smallest."""
    seeds = run_hashes(hashes, SEED_WORDS)
    per_window = window - SEED_WORDS + 1
    if len(seeds) < per_window:
        return seeds, np.zeros(0, np.int64)
    return seeds, sliding_window_view(seeds, per_window).argmin(axis=1) + np.arange(len(seeds) - per_window + 1)


def checksum(text: Column) -> Column:
    return F.shiftright(F.crc32(F.coalesce(text, F.lit("")).cast("binary")), 1)


def places(text: bytes, positions: np.ndarray) -> np.ndarray:
    return positions.astype(np.int64) + ((zlib.crc32(text) >> 1) << 32)


def with_seeds(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with the ``seeds`` of their texts and the place of each (``at``)."""

    def find(texts: pa.Array) -> dict:
        out: dict[str, list] = {"seeds": [], "at": []}
        for text in utf8_bytes(texts):
            seeds, own = seeds_of_windows(word_hashes(text), window)
            chosen = np.unique(own)
            out["seeds"].append(seeds[chosen].view(np.int64))
            out["at"].append(places(text, chosen))
        return out

    return with_python_columns(docs, find, "seeds array<long>, at array<long>", "text")


def with_windows(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with the hashes of all ``windows`` whose seed is at one of the places ``seeded``, and the place of each (``at``)."""

    def extend(texts: pa.Array, seeded: pa.Array) -> dict:
        out: dict[str, list] = {"windows": [], "at": []}
        for text, known in zip(utf8_bytes(texts), seeded):
            hashes = word_hashes(text)
            _, own = seeds_of_windows(hashes, window)
            repeated = np.zeros(len(hashes), bool)
            repeated[known.values.to_numpy() & 0xFFFFFFFF] = True
            starts = np.flatnonzero(repeated[own])
            out["windows"].append(run_hashes(hashes, window)[starts].view(np.int64))
            out["at"].append(places(text, starts))
        return out

    return with_python_columns(docs, extend, "windows array<long>, at array<long>", "text", "seeded")


def join_counted(rows: DataFrame, counted: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``counted``, which has one row per key with the number ``n`` of rows that have it.

    Rows with very frequent keys stay where they are; the others are shuffled.
    """
    limit = (counted.agg(F.sum("n")).first()[0] or 0) * HOT_SHARE
    hot = F.broadcast(counted.filter(F.col("n") > limit))
    cold = rows.join(hot.select(key), key, "left_anti").join(counted.filter(F.col("n") <= limit), key)
    return rows.join(hot, key).unionByName(cold)


def gathered(rows: DataFrame, name: str) -> DataFrame:
    """All places ``at`` of each document as one list."""
    return rows.groupBy("id", F.shiftright("at", 32).alias("checksum")).agg(F.collect_list("at").alias(name))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``id``, ``checksum`` and the list ``repeated`` of places at which a window starts that occurs earlier, for ``docs`` with ``id`` and ``text``."""
    seeds = materialize(with_seeds(docs, window).select("id", "seeds", "at"))
    common = materialize(seeds.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("n")).filter("n > 1"))
    each = seeds.select("id", F.inline(F.arrays_zip(F.col("seeds").alias("seed"), "at")))
    seeded = materialize(gathered(join_counted(each, common, "seed"), "seeded"))
    found = with_windows(join_documents(docs, seeded, "inner"), window)
    windows = materialize(found.select("id", F.inline(F.arrays_zip(F.col("windows").alias("window"), "at"))))
    place = F.struct("id", "at")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = join_counted(windows, materialize(first), "window").filter(F.col("first") < place)
    return materialize(gathered(later, "repeated"))


def join_documents(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Documents with the lists that :func:`gathered` made for them."""
    lists = lists.withColumnsRenamed({"id": "_id", "checksum": "_checksum"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (checksum(F.col("text")) == F.col("_checksum"))
    return docs.join(lists, same, how).drop("_id", "_checksum")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_words``, ``n_removed``, the maximal ``repeats`` and the ``kept`` text.

    A word goes if it lies in a run of ``window`` words that also starts
    earlier: in a document with a smaller key, or before in the same one.  What
    goes is decided on the texts as given.  ``repeats`` has the first word and
    the word after the last of each removed passage; ``kept`` has all other
    words, joined by single spaces.  A null text has no words and a null key is
    the smallest.  Rows equal in key and text are one document; if only the
    keys are equal, a checksum of the texts decides which comes first.
    """
    if window < SEED_WORDS:
        raise ValueError(f"a window has at least {SEED_WORDS} words")
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def remove(texts: pa.Array, repeated: pa.Array) -> dict:
        out: dict[str, list] = {"n_words": [], "n_removed": [], "repeats": [], "kept": []}
        for whole, places_ in zip(utf8_bytes(texts), repeated):
            words = whole.split()
            border = np.zeros(len(words) + 1, np.int64)
            if places_.is_valid:
                starts = places_.values.to_numpy() & 0xFFFFFFFF
                np.add.at(border, starts, 1)
                np.add.at(border, starts + window, -1)
            gone = np.concatenate([[0], np.cumsum(border)[:-1] > 0, [0]]).astype(np.int8)
            first, after = np.flatnonzero(np.diff(gone) == 1), np.flatnonzero(np.diff(gone) == -1)
            ends = [0, *np.stack([first, after], axis=1).ravel().tolist(), len(words)]
            out["n_words"].append(len(words))
            out["n_removed"].append(int((after - first).sum()))
            out["repeats"].append([{"start": a, "end": b} for a, b in zip(first.tolist(), after.tolist())])
            out["kept"].append(b" ".join(b" ".join(words[a:b]) for a, b in zip(ends[::2], ends[1::2]) if a < b).decode())
        return out

    marked = join_documents(docs, repeated_windows(docs, window), "left")
    schema = "n_words long, n_removed long, repeats array<struct<start: long, end: long>>, kept string"
    return with_python_columns(marked, remove, schema, "text", "repeated").select(F.col("id").alias(key), "n_words", "n_removed", "repeats", "kept")
