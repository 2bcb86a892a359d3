"""Byte-pair encoding of whole documents, and decoding, exactly as the ``tokenizers`` library does it.

For vocabularies that drop white space and mark the ends of words, such as
``word_bpe_49k.json``.  A text longer than a leaf is cut into a tree of
halves, whose ends are encoded in parallel, and put together again by
:func:`join`.  Texts of plain Latin letters take this way as a whole, with a
faster encoder for the same ids.  Other texts are the sum of their white-space
separated parts, of which the long ones take it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barnacle.llm.columns import utf8_bytes, with_python_columns
from barnacle.llm.vocabulary import read_vocabulary, spell

LEAF_CHARS = 4096
LEAVES_AT_ONCE = 4
# Below this number of leaves, threads cost more than they save.
PARALLEL_LEAVES = 16
CACHED_PARTS = 100_000
WORD_END = "</w>"
# In plain text a zero byte can stand for the end-of-word mark.
MARK = "\0"
# Anything but common Latin letters and ASCII, and whatever could be a special token.
UNUSUAL = re.compile(r"[^\t\n\r -~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017e]|<\|")
# In plain text, what parts words other than white space: a short form such as 's, one digit, or a run of signs.
SIGNS = re.compile(r"[!-@\[-`{-~](?:(?<=')(?:[stmd]|re|ve|ll)|(?<=\d)|(?:[^\w\s]|_)*)")


class Tokens(NamedTuple):
    """Ids in text order, and the first and the end character of what each stands for."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def part(self, first: int, end: int | None = None) -> Tokens:
        return Tokens(*(x[first:end] for x in self))

    def moved(self, by: int) -> Tokens:
        return Tokens(self.ids, self.starts + by, self.ends + by)

    def places(self, first: int, end: int) -> list[tuple[int, tuple[int, int, int]]]:
        """The tokens from ``first`` to ``end`` that begin with a whole character, each with its index.

        Of several tokens within one character, the later ones have no place of their own.
        """
        before = [self.ends[first - 1] if first else 0, *self.ends[first : end - 1].tolist()]
        rows = zip(*(x[first:end].tolist() for x in self), strict=True)
        return [(i, row) for i, (row, free) in enumerate(zip(rows, before, strict=False), first) if row[1] >= free]


Encode = Callable[[list[str]], list[Tokens]]


def join(text: str, left: Tokens, right: Tokens, cut: int, encode: Encode, margin: int) -> Tokens:
    """The encoding of ``text`` from those of its two sides, which meet at ``cut``.

    A window around the cut is encoded anew and grows until it has a token in
    common with either side, id and place alike, at least ``margin`` characters
    from the cut.  Byte pairs merge by neighbours alone, so from such a token
    outwards the side's own tokens hold.  If there is none, the window reaches
    the end of that side and replaces it.
    """
    reach = 2 * margin
    while True:
        first = max(int(np.searchsorted(left.starts, cut - reach, "right")) - 1, 0)
        last = int(np.searchsorted(right.ends, cut + reach))
        start = int(left.starts[first]) if first else 0
        end = int(right.ends[last]) if last < len(right.ids) - 1 else len(text)
        window = encode([text[start:end]])[0].moved(start)
        # The last token of a window that ends early may carry an end-of-word mark, so it never counts.
        size = len(window.ids)
        known = {row: i for i, row in window.places(0, size if end == len(text) else size - 1)}
        head = (0, 0) if start == 0 else next(((i, known[x]) for i, x in left.places(first, len(left.ids)) if x[2] <= cut - margin and x in known), None)
        tail = (len(right.ids), size) if end == len(text) else next(((i, known[x]) for i, x in reversed(right.places(0, last + 1)) if x[1] >= cut + margin and x in known), None)
        if head and tail:
            parts = left.part(0, head[0]), window.part(head[1], tail[1]), right.part(tail[0])
            return Tokens(*map(np.concatenate, zip(*parts, strict=True)))
        reach *= 2


def encode_long(text: str, encode: Encode, margin: int, leaf: int) -> np.ndarray:
    """The ids of a long text, by way of a tree of halves.

    All leaves are encoded in one parallel call, then neighbours are joined,
    level by level.  No leaf begins with an end-of-word mark.
    """
    cuts = [a + (text[a] == MARK) for a in range(0, len(text), leaf)]
    bounds = [(a, b) for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True) if a < b]
    nodes = [(a, b, part) for (a, b), part in zip(bounds, encode([text[a:b] for a, b in bounds]), strict=True)]
    while len(nodes) > 1:
        level = []
        for (start, cut, left), (_, end, right) in zip(nodes[::2], nodes[1::2], strict=False):
            level.append((start, end, join(text[start:end], left, right.moved(cut - start), cut - start, encode, margin)))
        nodes = level + nodes[len(level) * 2 :]
    return nodes[0][2].ids if nodes else np.array([], np.int32)


class PartEncoder:
    """Encodes texts part by part and remembers the parts."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        whole, parts = self.ids(["Of\n it  "]), self.ids(["Of", "it"])
        if whole[0] != parts[0] + parts[1]:
            raise ValueError(f"{path} keeps white space, so texts cannot be encoded part by part")
        # A special token may lie across a cut, so no agreement counts that close to one.
        self.margin = 1 + max((len(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()), default=8)
        self.known: dict[bytes, bytes] = {}
        marked = {spell(x.removesuffix(WORD_END)) + MARK.encode() * x.endswith(WORD_END): i for x, i in read_vocabulary(path)[0].items()}
        self.plain = tiktoken.Encoding(path, pat_str=r"[^\x00]+\x00?", mergeable_ranks=marked, special_tokens={})
        self.lengths = np.zeros(max(marked.values()) + 1, np.int32)
        self.lengths[list(marked.values())] = [len(x) for x in marked]
        self.threads = ThreadPoolExecutor(LEAVES_AT_ONCE)

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def tokens(self, texts: list[str]) -> list[Tokens]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [Tokens(np.array(x.ids, np.int32), *np.array(x.offsets, np.int32).reshape(-1, 2).T) for x in found]

    def plain_tokens(self, texts: list[str]) -> list[Tokens]:
        """The tokens of plain texts whose words end in :data:`MARK`."""
        return list(self.threads.map(self.one_plain, texts)) if len(texts) >= PARALLEL_LEAVES else list(map(self.one_plain, texts))

    def one_plain(self, text: str) -> Tokens:
        ids = self.plain.encode_to_numpy(text).view(np.int32)
        ends = np.cumsum(self.lengths[ids], dtype=np.int32)
        starts = ends - self.lengths[ids]
        if not text.isascii():
            number = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80, dtype=np.int32)
            starts, ends = number[starts] - 1, number[ends - 1]
        return Tokens(ids, starts, ends)

    def plain_ids(self, text: str) -> np.ndarray:
        marked = MARK.join([*SIGNS.sub(r" \g<0> ", text.lower()).split(), ""])
        return encode_long(marked, self.plain_tokens, self.margin, LEAF_CHARS) if len(marked) > LEAF_CHARS else self.plain.encode_to_numpy(marked)

    def learn(self, parts: Iterable[bytes]) -> None:
        new = [x for x in parts if x not in self.known]
        short = [x for x in new if len(x) <= 2 * LEAF_CHARS]
        for part, ids in zip(short, self.ids([x.decode("utf-8") for x in short]), strict=True):
            self.known[part] = np.array(ids, np.int32).tobytes()
        for part in new:
            if len(part) > 2 * LEAF_CHARS:
                self.known[part] = encode_long(part.decode("utf-8"), self.tokens, self.margin, LEAF_CHARS).tobytes()

    def encode(self, texts: Iterable[bytes]) -> pa.Array:
        """The ids of each text, as an Arrow array of lists."""
        found = []
        for text in texts:
            content = text.decode("utf-8")
            if not UNUSUAL.search(content):
                found.append(self.plain_ids(content).tobytes())
                continue
            parts = text.split()
            if len(self.known) > CACHED_PARTS:
                self.known.clear()
            self.learn(set(parts))
            found.append(b"".join(map(self.known.__getitem__, parts)))
        ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))


@lru_cache(maxsize=4)
def encoder(path: str) -> PartEncoder:
    """The encoder of a vocabulary file, loaded once per process."""
    return PartEncoder(path)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ``ids`` of the whole text, without added special tokens.

    ``vocabulary`` is a tokenizer file that every executor can read.  A null
    or blank text has no ids; special tokens written in a text count as such.
    """
    return with_python_columns(docs, lambda texts: {ids: encoder(vocabulary).encode(utf8_bytes(texts))}, f"{ids} array<int>", F.col(text))


def decode_documents(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the token ids stand for, special tokens included; null ids give an empty text."""

    def decoded(lists: pa.Array) -> dict:
        found = [x or [] for x in lists.to_pylist()]
        return {text: encoder(vocabulary).tokenizer.decode_batch(found, skip_special_tokens=False)}

    return with_python_columns(docs, decoded, f"{text} string", F.col(ids))
