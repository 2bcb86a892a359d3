"""The trie of conversation beginnings: which conversations share their first turns, and what storing these once would save.

Conversations are sorted by the digests of their turns, so that those with a
common beginning lie together.  In each part of the sorted table, neighbours
are joined by union-find in the order of falling common depth: every join of
two groups is a branching node, and between two joins a group climbs towards
the root one node at a time.  Nodes that reach over the border of a part give
partial figures, at most one per part and depth, which are merged in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barnacle.llm.columns import materialize, with_python_columns
from barnacle.session import bounded_broadcast

DIGEST = 16
TURNS_PER_PART = 500_000
WORD = r"[^\x20\x09-\x0D]+"

# A node, or what one part knows of it: then ``owner`` is the first part that the node reaches into.
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, spoken long, "
    "stored long, ends_sha256 string, ends binary, part int, owner int, parent_owner int"
)


def turn_lists(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: a digest of role and text, and the number of words, of each.

    A null turn number comes first, a null role or text counts as empty, and
    turns with one number are ordered by their digests.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    small = conversations.select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    ordered = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words")))
    return small.groupBy("conv_id").agg(ordered.alias("turns"))


def common_depth(a: bytes, b: bytes) -> int:
    """How many first turns two conversations share."""
    end = min(len(a), len(b))
    for start in range(0, end, DIGEST):
        if a[start : start + DIGEST] != b[start : start + DIGEST]:
            return start // DIGEST
    return end // DIGEST


class Group:
    """A connected group of neighbours, standing at the node that is their deepest common beginning so far."""

    __slots__ = ("depth", "words", "low", "n", "first", "spoken", "stored", "leaves", "children", "ends", "waiting", "high")

    def __init__(self, place: int, words: list[int], n: int, first: int, leaf: bool, ends: bytes) -> None:
        self.depth, self.words, self.low, self.high = len(words), words, place, place
        self.n, self.first, self.leaves, self.ends = n, first, int(leaf), ends
        self.spoken = self.stored = self.children = 0
        self.waiting: list[list] = []

    def take(self, other: Group) -> None:
        """Joins a group that stands at the same node."""
        self.n += other.n
        self.first = min(self.first, other.first)
        self.spoken += other.spoken
        self.stored += other.stored
        self.leaves += other.leaves
        self.children += other.children
        self.ends = self.ends or other.ends
        self.low, self.high = min(self.low, other.low), max(self.high, other.high)
        if len(self.waiting) < len(other.waiting):
            self.waiting, other.waiting = other.waiting, self.waiting
        self.waiting += other.waiting


@dataclass(frozen=True)
class Border:
    """A part of the sorted table: the turns that its first conversation shares with the one before it (-1: none is), and with the part's last."""

    before: int
    within: int


def owner(borders: list[Border], part: int, depth: int) -> int:
    """The first part that a node reaches into, given one where it lies on the way to the last conversation."""
    while min(borders[part].before, borders[part].within) >= depth:
        part -= 1
    return part


def part_nodes(part: int, runs: list[tuple[bytes, list[int], int, int, bytes]], borders: list[Border]) -> list[list]:
    """Rows of :data:`NODES` for one part of the sorted table.

    ``runs`` are its different conversations in order: digests, words of each
    turn, how many there are, their smallest id and all ids.
    """
    before, after = borders[part].before, borders[part + 1].before if part + 1 < len(borders) else -1
    last = len(runs) - 1
    shared = [common_depth(a[0], b[0]) for a, b in zip(runs, runs[1:])]
    follows = [*shared, after]
    groups = [Group(i, words, n, first, follows[i] < len(words), ends) for i, (_, words, n, first, ends) in enumerate(runs)]
    above = list(range(len(runs)))
    rows: list[list] = []

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    def climb(g: Group, depth: int) -> None:
        """Finishes the nodes of ``g`` below ``depth``."""
        while g.depth > depth:
            new = g.low > 0 or g.depth > before
            open_end = g.high == last and g.depth <= after
            words = g.words[g.depth - 1] if g.depth else 0
            g.spoken += g.n * words
            g.stored += words if new else 0
            row = [g.first, g.depth, None, g.n, g.children, g.leaves, g.spoken, g.stored, None, None, None, None, None]
            if new and not open_end:
                row[8] = hashlib.sha256(g.ends).hexdigest()
                for child in g.waiting:
                    child[2] = g.first
            else:
                row[9:12] = g.ends, part, part if new else owner(borders, part - 1, g.depth)
                # Children on the border as well find their parent when partial nodes are merged.
                for child in g.waiting:
                    child[12] = row[11]
            rows.append(row)
            g.waiting, g.children, g.ends, g.depth = [row], int(new), b"", g.depth - 1

    for i in sorted(range(last), key=lambda i: -shared[i]):
        left, right = groups[a := top(i)], groups[b := top(i + 1)]
        climb(left, shared[i])
        climb(right, shared[i])
        left.take(right)
        above[b] = a
    climb(groups[top(0)], -1)
    return rows


ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _nodes(rows: list[list]) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in NODES.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW_TYPES[t]) for c, t in zip(zip(*rows), types)], names=names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def forests(number: dict[int, int], borders: list[Border]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows part, digests, words, conv_id, sorted in this order, into the nodes of every part; ``number`` counts parts with rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, group in groupby(_rows(batches), key=lambda r: r[0]):
            runs = []
            for digests, equal in groupby(group, key=lambda r: r[1]):
                first = next(equal)
                ids = [first[3], *(r[3] for r in equal)]
                runs.append((digests, first[2], len(ids), ids[0], ",".join(map(str, ids)).encode()))
            rows = part_nodes(number[part], runs, borders)
            for start in range(0, len(rows), 50_000):
                yield _nodes(rows[start : start + 50_000])

    return run


def merge_partial(borders: list[Border]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merges rows of :data:`NODES` sorted by owner, depth and part into one row per node, a part at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (part, depth), group in groupby(_rows(batches), key=lambda r: (r[11], r[1])):
            total, first, digest, some = [0] * 5, None, hashlib.sha256(), False
            for r in group:
                total = [a + b for a, b in zip(total, r[3:8])]
                first = r[0] if first is None else min(first, r[0])
                if r[9]:
                    digest.update(b"," + r[9] if some else r[9])
                    some = True
            parent = owner(borders, part, depth - 1) if depth else None
            yield _nodes([[first, depth, None, *total, digest.hexdigest(), None, None, part, parent]])

    return run


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per different beginning of the ``turns`` of conversations, from the empty one (depth 0) on.

    ``conv_id`` is the smallest id among the conversations that begin so and
    ``parent_conv_id`` that of the beginning one turn shorter.  ``n_convs``
    counts the conversations, ``n_children`` the beginnings one turn longer
    and ``n_leaves`` those in the subtree that nothing continues.
    ``saved_tokens`` is the number of words saved if every turn of the subtree
    were stored once.  ``ends_sha256`` is the digest of the ids, in order and
    joined by commas, of the conversations that end here.

    Takes rows as :func:`turn_lists` gives them, one per id; null turns count
    as none, and rows without an id are left out.  An empty table has no nodes.  Many equal conversations are dealt
    to several parts by their ids.
    """
    turns = F.coalesce("turns", F.array().cast(sequences.schema["turns"].dataType))
    digests = F.unhex(F.array_join(F.transform(turns, lambda t: t["digest"]), ""))
    keyed = materialize(sequences.filter("conv_id is not null").select("conv_id", digests.alias("digests"), F.transform(turns, lambda t: t["words"]).alias("words")))
    size = keyed.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    parts = max(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TURNS_PER_PART))
    sorted_parts = materialize(keyed.repartitionByRange(parts, "digests", "conv_id").select(F.spark_partition_id().alias("part"), "digests", "words", "conv_id"))

    # One row per part, however many conversations it holds.
    ends = sorted_parts.groupBy("part").agg(F.min("digests").alias("low"), F.max("digests").alias("high"))
    ends = ends.select("part", "low", "high", F.lag("high").over(Window.orderBy("part")).alias("last"))

    def common(lasts: pa.Array, lows: pa.Array, highs: pa.Array) -> dict:
        ways = list(zip(lasts.to_pylist(), lows.to_pylist(), highs.to_pylist()))
        return {"before": [-1 if last is None else common_depth(last, low) for last, low, _ in ways], "within": [common_depth(low, high) for _, low, high in ways]}

    found = with_python_columns(ends, common, "before int, within int", "last", "low", "high").select("part", "before", "within").collect()
    if not found:
        return _figures(sorted_parts.sparkSession.createDataFrame([], NODES))
    # Parts without rows do not count.
    number = {part: i for i, part in enumerate(sorted(r["part"] for r in found))}
    borders = [Border(r["before"], r["within"]) for r in sorted(found)]
    rows = sorted_parts.repartition(parts, "part").sortWithinPartitions("part", "digests", "conv_id")
    nodes = materialize(rows.mapInArrow(forests(number, borders), NODES))
    partial = nodes.filter("owner is not null").repartition("owner", "depth").sortWithinPartitions("owner", "depth", "part")
    merged = materialize(partial.mapInArrow(merge_partial(borders), NODES))
    ids = bounded_broadcast(merged.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent")))
    whole = nodes.filter("owner is null").unionByName(merged)
    joined = whole.join(ids, ["parent_owner", "depth"], "left")
    return _figures(joined.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")))


def _figures(nodes: DataFrame) -> DataFrame:
    saved = (F.col("spoken") - F.col("stored")).alias("saved_tokens")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved, "ends_sha256")
