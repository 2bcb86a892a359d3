"""Compact binary files of token ids, in document order.

Ids are written in one canonical Huffman code, made from their counts in the
whole corpus and limited in length so that a table decodes it.  A file is a
sequence of blocks that are read on their own.  A block holds

* a header: magic, byte length, number of documents, number of ids, number of code bytes,
* each document's key and number of ids,
* the bit offset of every 256th id, from which decoding can start,
* the codes, and a zero byte.

The folder ``code`` beside the blocks holds the length of each id's code.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from barnacle.llm.columns import materialize, utf8_bytes, with_python_columns, write_binary_files
from barnacle.llm.vocabulary import read_vocabulary, spell

MAGIC = b"IDS1"
HEADER = struct.Struct("<4sQIQQ")
STRIDE = 256
MAX_BITS = 18
BLOCK_IDS = 1 << 19
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def byte_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The fast encoder for a byte-level tokenizer file; its ids are those of the ``tokenizers`` library."""
    words, special = read_vocabulary(vocabulary)
    ranks = {spell(word): i for word, i in words.items()}
    return tiktoken.Encoding(vocabulary, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def library_encoding(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def encode_text(text: str, vocabulary: str) -> np.ndarray:
    try:
        return byte_encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern matcher gives up on white space that runs over about a million characters
        return np.array(library_encoding(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


def id_type(vocabulary: str, end_id: int) -> str:
    """The smallest little-endian number that holds every id."""
    return "<u2" if max(byte_encoding(vocabulary).max_token_value, end_id) < 1 << 16 else "<u4"


def with_packed_ids(docs: DataFrame, vocabulary: str, text: str, end_id: int) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole text and the end id as numbers of :func:`id_type` in a row."""
    kind = id_type(vocabulary, end_id)

    def encode(texts: pa.Array) -> dict:
        ids = [np.append(encode_text(x.decode("utf-8"), vocabulary), np.uint32(end_id)).astype(kind) for x in utf8_bytes(texts)]
        return {"ids": [x.tobytes() for x in ids]}

    return with_python_columns(docs, encode, "ids binary", F.col(text))


def count_ids(packed: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in all rows; the result is as long as the largest id, not as the corpus."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
            own[: len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], schema=schema)

    rows = packed.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol of the shortest code with no length above ``most``, by package-merge; 0 for symbols that do not occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} symbols do not fit codes of {most} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weights, packages, levels = counts[used], np.zeros(0, np.int64), []
    for _ in range(most):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for single in reversed(levels):
        n = int(single[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


class HuffmanCode:
    """The canonical code for given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.uint64)
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        spans = np.left_shift(1, MAX_BITS - lengths[used].astype(np.int64))
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = starts >> (MAX_BITS - lengths[used].astype(np.int64))
        # Whatever MAX_BITS bits come next tell the id and its length.
        self.table = np.zeros(1 << MAX_BITS, np.int64)
        self.table[: spans.sum()] = np.repeat(used.astype(np.int64) << 8 | lengths[used], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of all ids in a row, and the bit offset of every ``STRIDE``-th."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        at = ends - size
        word, shift = (at >> np.uint64(5)).astype(np.int64), np.uint64(64) - (at & np.uint64(31)) - size
        value = self.codes[ids] << shift
        out = np.zeros(int(ends[-1] >> np.uint64(5)) + 2 if len(ids) else 0, np.uint64)
        if len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))  # codes share no bit, so adding them up joins them
            out[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
            out[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
        return out.astype(">u4").tobytes(), at[::STRIDE]

    def decode(self, code: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids; all stretches between offsets are decoded side by side."""
        data = np.frombuffer(code + bytes(8), np.uint8).astype(np.int64)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        ids, at = np.zeros((len(offsets), STRIDE), np.uint32), offsets.astype(np.int64)
        last = len(window) - 1
        for i in range(min(STRIDE, n)):
            found = self.table[(window[np.minimum(at >> 3, last)] >> (32 - MAX_BITS - (at & 7))) & ((1 << MAX_BITS) - 1)]
            ids[:, i] = found >> 8
            at += found & 255
        return ids.reshape(-1)[:n]


def make_block(keys: list[int], ids: list[np.ndarray], code: HuffmanCode) -> bytes:
    joined = np.concatenate(ids)
    bits, offsets = code.encode(joined)
    sizes = np.array([len(x) for x in ids], "<u8")
    body = np.array(keys, "<i8").tobytes() + sizes.tobytes() + offsets.astype("<u8").tobytes() + bits + b"\0"
    return HEADER.pack(MAGIC, HEADER.size + len(body), len(keys), len(joined), len(bits)) + body


def read_blocks(stream: io.BufferedIOBase, code: HuffmanCode) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, sizes and all ids of each block; a damaged or cut block raises ``ValueError``."""
    while head := stream.read(HEADER.size):
        if len(head) < HEADER.size or head[:4] != MAGIC:
            raise ValueError("not a block of token ids")
        _, size, n_docs, n_ids, n_bytes = HEADER.unpack(head)
        body = stream.read(size - HEADER.size)
        n_offsets = -(-n_ids // STRIDE)
        if len(body) != size - HEADER.size or len(body) != 16 * n_docs + 8 * n_offsets + n_bytes + 1:
            raise ValueError("the block ends early")
        keys, sizes = np.frombuffer(body, "<i8", n_docs), np.frombuffer(body, "<u8", n_docs, 8 * n_docs).astype(np.int64)
        offsets = np.frombuffer(body, "<u8", n_offsets, 16 * n_docs)
        yield keys, sizes, code.decode(body[16 * n_docs + 8 * n_offsets : -1], offsets, n_ids)


def count_stored(file: pa.Buffer) -> int:
    """The number of ids in a file, from the headers of its blocks."""
    at = total = 0
    while at < len(file):
        _, size, _, n, _ = HEADER.unpack_from(file, at)
        at, total = at + size, total + n
    return total


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id", text: str = "text", end_id: int = 2, ids_per_file: int = 10_000_000) -> None:
    """Writes the ids of all documents to ``folder``, in ascending order of the whole-number ``key``.

    ``end_id`` closes each document, so a null or empty text has one id.  Rows
    without a key come first, under the smallest number.
    """
    keyed = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("key"), F.col(text).alias("text"))
    packed = materialize(with_packed_ids(keyed, vocabulary, "text", end_id).select("key", "ids"))
    kind = id_type(vocabulary, end_id)
    counts = count_ids(packed, kind)
    lengths = code_lengths(counts)
    saved = docs.sparkSession.createDataFrame([(lengths.tobytes() + b"\0",)], "code binary")
    write_binary_files(saved, "code", f"{folder}/code")
    schema = pa.schema([("block", pa.binary())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, keys, ids, n = HuffmanCode(lengths), [], [], 0
        for batch in batches:
            for own_key, own_ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys.append(own_key)
                ids.append(np.frombuffer(own_ids, kind))
                n += len(ids[-1])
                if n >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([{"block": make_block(keys, ids, code)}], schema)
                    keys, ids, n = [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([{"block": make_block(keys, ids, code)}], schema)

    files = 1 + int(counts.sum()) // ids_per_file
    ordered = packed.repartitionByRange(files, "key").sortWithinPartitions("key")
    write_binary_files(ordered.mapInArrow(blocks, "block binary"), "block", f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian 32-bit numbers in a row.
    """
    saved = spark.read.format("binaryFile").load(f"{folder}/code").filter("length > 0").select("content").first()
    lengths = np.frombuffer(bytes(saved["content"])[:-1], np.uint8)
    types = {"file": pa.int64(), "key": pa.int64(), "within": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                before = 0
                for keys, sizes, ids in read_blocks(io.BytesIO(memoryview(content.as_buffer())), code):
                    ends = np.cumsum(sizes)
                    own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - sizes, ends, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), file)), pa.array(keys), pa.array(before + ends - sizes), pa.array(sizes), pa.array(own, pa.binary())], schema=pa.schema(types))
                    before += int(ends[-1])

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                yield pa.RecordBatch.from_pydict({"file": [file], "total": [count_stored(content.as_buffer())]})

    files = spark.read.format("binaryFile").load(f"{folder}/blocks")
    files = files.select(F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file"), "content")
    # One row per file, to be added up in the order of the files.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.mapInArrow(sizes, "file long, total long").select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_base"))
    rows = files.mapInArrow(read, "file long, key long, within long, n_tokens long, ids binary")
    return rows.join(F.broadcast(bases), "file").select("key", (F.col("_base") + F.col("within")).alias("start"), "n_tokens", "ids")
