"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Candidates come from the generalised pigeonhole principle.  The 64 bits are
divided into groups; if every group g differed in more than t(g) bits, with
the t(g) + 1 adding up to the allowed distance plus 1, two fingerprints would
be too far apart.  So close ones agree in some group up to its own threshold.
Bits that tend to change together share a group, and the thresholds are those
for which the fewest candidates are expected.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barnacle.llm.columns import materialize, utf8_bytes, with_python_columns
from barnacle.llm.components import connected_components

BITS = 64
SEED = 42
BLOCK = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text: bits set in over half of its shingles' hashes, 0 without words."""
    words = text.lower().split()
    n = max(len(words) - shingle + 1, min(len(words), 1))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, BLOCK):
        runs = (b" ".join(words[i : i + shingle]) for i in range(start, min(n, start + BLOCK)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in runs), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with the ``fingerprint`` of the whole text.  Case is ignored for A to Z; null counts as empty."""

    def fingerprints(texts: pa.Array) -> dict:
        return {"fingerprint": [simhash(x, shingle) for x in utf8_bytes(texts)]}

    return with_python_columns(docs, fingerprints, "fingerprint long", F.col(text))


@dataclass(frozen=True)
class BitGroup:
    """Bits compared together, and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int

    def probes(self, number: int) -> Column:
        """What a fingerprint has in these bits, and all values that differ from it in up to ``threshold`` of them."""
        own = F.col("fingerprint").bitwiseAND(signed(sum(1 << b for b in self.bits)))
        masks = F.array(*map(F.lit, flips(self.bits, self.threshold)))
        return F.transform(masks, lambda m: F.struct(F.lit(number).alias("g"), own.bitwiseXOR(m).alias("key")))


def signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def flips(bits: tuple[int, ...], most: int) -> list[int]:
    return [signed(sum(1 << b for b in chosen)) for n in range(most + 1) for chosen in combinations(bits, n)]


def group_bits(table: np.ndarray, groups: int) -> list[tuple[int, ...]]:
    """Divides the bits into groups of near equal size, each gathering bits that are correlated with it.

    ``table`` has a row per sampled fingerprint and a column per bit.
    """
    spread = table - table.mean(axis=0)
    scale = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    related = np.abs(spread.T @ spread) / np.outer(scale, scale)
    np.fill_diagonal(related, 0)
    left, made = list(range(BITS)), []
    for size in [len(x) for x in np.array_split(left, groups)]:
        own = [max(left, key=lambda b: related[b, left].max())]
        left.remove(own[0])
        while len(own) < size:
            own.append(max(left, key=lambda b: related[b, own].sum()))
            left.remove(own[-1])
        made.append(tuple(sorted(own)))
    return made


def agreement(table: np.ndarray, bits: tuple[int, ...], most: int) -> np.ndarray:
    """Estimated share of pairs that differ in at most 0, 1, ... ``most`` of the bits.

    The larger of what sampled pairs show and what independent bits would give,
    as a sample cannot show rare agreement.
    """
    part = table[:, bits]
    differ = 2 * part.mean(axis=0) * (1 - part.mean(axis=0))
    chance = np.array([1.0] + [0.0] * most)
    for p in differ:
        chance = chance * (1 - p) + np.concatenate([[0], chance[:-1]]) * p
    half = len(part) // 2
    apart = (part[:half] != part[half : 2 * half]).sum(axis=1)
    seen = np.array([(apart <= t).sum() for t in range(most + 1)]) / max(half, 1)
    return np.maximum(np.cumsum(chance), seen)


def plan_groups(sample: np.ndarray, distance: int, rows: int) -> list[BitGroup]:
    """Groups and thresholds with the least expected work for ``rows`` fingerprints.

    Work is probes made plus candidates met.  For every number of groups,
    dynamic programming hands out ``distance + 1`` units; a group with u units
    has threshold u - 1, and one without any is not probed.
    """
    table = np.unpackbits(sample.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    best: tuple[float, list[BitGroup]] = (float("inf"), [])
    for n in range(1, distance + 3):
        plans: dict[int, tuple[float, list[BitGroup]]] = {0: (0.0, [])}
        for bits in group_bits(table, n):
            share = agreement(table, bits, distance)
            wider = dict(plans)
            for used, (cost, chosen) in plans.items():
                for units in range(1, distance + 2 - used):
                    probes = rows * sum(comb(len(bits), i) for i in range(units))
                    total = cost + probes + share[units - 1] * rows * rows / 2
                    if total < wider.get(used + units, (float("inf"),))[0]:
                        wider[used + units] = (total, [*chosen, BitGroup(bits, units - 1)])
            plans = wider
        best = min(best, plans[distance + 1], key=lambda x: x[0])
    return best[1]


def link_fingerprints(prints: DataFrame, distance: int = 2, small: int = 32, sample_rows: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints of column ``fingerprint`` within ``distance`` bits, directly or by way of others.

    Fingerprints with a common probe are candidates.  Up to ``small`` of them
    are compared pair by pair.  Larger sets, as thousands of near copies make,
    would give too many pairs: there :func:`link_by_midpoints` does the same
    job with rows in proportion to the set.  ``sample_rows`` fingerprints
    serve to plan the groups; the plan changes the work, never the links.
    """
    rows = prints.count()
    sample = np.array([x[0] for x in prints.orderBy(F.xxhash64("fingerprint")).limit(sample_rows).collect()], np.int64)
    if rows < 2:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    probes = [g.probes(i) for i, g in enumerate(plan_groups(sample, distance, rows))]
    probed = prints.select("fingerprint", F.explode(F.concat(*probes)).alias("probe")).select("fingerprint", "probe.g", "probe.key")
    met = probed.withColumn("n", F.count("*").over(Window.partitionBy("g", "key"))).filter("n > 1")
    met = materialize(met)
    few, many = met.filter(F.col("n") <= small), met.filter(F.col("n") > small)
    left, right = few.withColumnRenamed("fingerprint", "a"), few.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = left.join(right, ["g", "key"]).filter((F.col("a") < F.col("b")) & near).select("a", "b")
    return pairs.unionByName(link_by_midpoints(many.select("fingerprint").distinct(), distance))


def link_by_midpoints(prints: DataFrame, distance: int) -> DataFrame:
    """Links that join all fingerprints within ``distance`` bits, without comparing pairs.

    Two fingerprints are that close exactly if some value lies within half the
    distance, rounded up, of one and within the rest of the other.  So each
    one names all values within the larger half, and those that name the same
    value are linked to the smallest among them that is within the rest.
    """
    far = (distance + 1) // 2
    rest = len(flips(tuple(range(BITS)), distance - far))
    masks = flips(tuple(range(BITS)), far)
    named = prints.select("fingerprint", F.posexplode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("i", "value"))
    named = named.select("fingerprint", "value", F.when(F.col("i") < rest, F.col("fingerprint")).alias("near"))
    smallest = F.min("near").over(Window.partitionBy("value"))
    return named.select(F.col("fingerprint").alias("a"), smallest.alias("b")).filter("a != b").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: its key, ``fingerprint``, and ``component_id``.

    ``component_id`` is the smallest key among all documents that can be
    reached over fingerprints at most ``distance`` bits apart.  Texts without
    words have fingerprint 0 and are linked like any other.  Null keys are
    passed over as ids, and a component of nothing else has the id null.
    """
    marked = materialize(with_fingerprints(docs.select(key, text), text, shingle).select(key, "fingerprint"))
    classes = materialize(marked.groupBy("fingerprint").agg(F.min(key).alias("_first")))
    parts = connected_components(link_fingerprints(classes.select("fingerprint"), distance))
    rooted = parts.join(classes, parts["node"] == classes["fingerprint"]).select("root", "fingerprint", "_first")
    lowest = rooted.groupBy("root").agg(F.min("_first").alias("_lowest"))
    moved = rooted.join(lowest, "root").select("fingerprint", "_lowest")
    ids = classes.join(moved, "fingerprint", "left").select("fingerprint", F.coalesce("_lowest", "_first").alias("component_id"))
    return marked.join(ids, "fingerprint").select(key, "fingerprint", "component_id")
