"""Spelling variants: rare words that one wrong, missing or extra letter parts from a much more frequent word.

Near words are found by dynamic programming over sorted lists of words.  A
word is compared with the list from its start to its end; the rows of the edit
matrix are kept for the letters that the next entry shares with the last one,
and where a beginning is more than one edit away, all entries with that
beginning are skipped.  The lists are parts of the vocabulary: two words that
differ in one place agree either in their first or in their last half.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barnacle.llm.columns import materialize

LETTERS = "A-Za-zÀ-ÿ"
# A list beyond this length is gone through by several tasks, each for a share of its words.
LONG_LIST = 20_000
LAST = "\U0010ffff"


def words_of(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 6) -> DataFrame:
    """``key`` and ``word`` of every run of at least ``shortest`` letters in the whole texts, A to Z in lower case.

    A null text has no words.
    """
    runs = docs.select(key, F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))).alias("word"))
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    lowered = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", capitals, capitals.lower())).otherwise(F.col("word"))
    return runs.select(key, lowered.alias("word"))


def in_lists(vocabulary: DataFrame, shortest: int) -> DataFrame:
    """Every word in the lists where words one edit away from it can be.

    A list is for words of some length and the next: words that agree in the
    first half of the shorter one, or in the rest.  ``asks`` marks the rows
    whose word is compared with the list.
    """
    length = F.length("word")

    def both(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        start = F.concat(shorter.cast("string"), F.lit("<"), F.left("word", half))
        end = F.concat(shorter.cast("string"), F.lit(">"), F.right("word", shorter - half))
        return [F.struct(x.alias("list"), shorter.alias("shorter")) for x in (start, end)]

    placed = vocabulary.select("word", "n", F.explode(F.array(*both(length), *both(length - 1))).alias("place"))
    rows = placed.select("word", "n", "place.*").filter(F.col("shorter") >= shortest)
    long = rows.groupBy("list").agg(F.ceil(F.count("*") / LONG_LIST).cast("int").alias("parts")).filter("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(long, "list", "left").select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    asks = (length == F.col("shorter")) & (F.pmod(F.xxhash64("word"), parts) == F.col("part"))
    return dealt.select("list", "part", "word", "n", asks.alias("asks"))


def shared_letters(words: list[str]) -> list[int]:
    """How many first letters each word shares with the one before it."""
    return [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]


def one_edit_apart(words: list[str], shared: list[int], query: str) -> Iterator[int]:
    """Positions of the words that are exactly one edit from ``query``.

    The words are sorted and as long as the query or one letter longer;
    ``shared`` comes from :func:`shared_letters`.
    """
    letters = f"\0{query}\0\0\0"
    # rows[t]: edits between the first t letters of the entry and the first t-1, t and t+1 of the query.
    rows = [(2, 0, 1)]
    i = 0
    while i < len(words):
        word = words[i]
        del rows[shared[i] + 1 :]
        left, same, right = rows[-1]
        for t in range(len(rows) - 1, len(word)):
            letter = word[t]
            left = min(same + 1, left + (letter != letters[t]))
            same = min(same + (letter != letters[t + 1]), right + 1, left + 1)
            right = min(right + (letter != letters[t + 2]), same + 1)
            if left > 1 and same > 1 and right > 1:
                i = bisect_left(words, word[: t + 1] + LAST, i + 1)
                break
            rows.append((left, same, right))
        else:
            if rows[-1][len(query) - len(word) + 1] == 1:
                yield i
            i += 1


NEAR = "word string, n_near long, fewer long, other string"


def near_in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by list, part and word: how many near words each word has in a list, and the most frequent of them."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    found: list[tuple] = []
    for (name, _), group in groupby(rows(), key=lambda r: r[:2]):
        entries = [r[2:] for r in group]
        if len(entries) > 1:
            found += _near_words(name, entries)
        if len(found) > 10_000:
            yield _table(found)
            found = []
    if found:
        yield _table(found)


def _table(found: list[tuple]) -> pa.RecordBatch:
    types = [("word", pa.string()), ("n_near", pa.int64()), ("fewer", pa.int64()), ("other", pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, (_, t) in zip(zip(*found), types)], names=[n for n, _ in types])


def _near_words(name: str, entries: list[tuple[str, int, bool]]) -> Iterator[tuple]:
    """Per word with near words in list ``name``: their number, and count (negative) and text of the best of them."""
    words = [word for word, _, _ in entries]
    shared = shared_letters(words)
    shorter, by_end, _ = name.partition(">")
    half = int(shorter) // 2 if by_end else 0
    near: dict[int, list[int]] = defaultdict(list)
    for a, (query, _, asks) in enumerate(entries):
        for b in one_edit_apart(words, shared, query) if asks else ():
            # Of two words of one length the first one asks; pairs that agree in the first half are met in its list.
            if (len(words[b]) > len(query) or a < b) and not (by_end and words[b][:half] == query[:half]):
                near[a].append(b)
                near[b].append(a)
    return ((words[a], len(found), *min((-entries[b][1], words[b]) for b in found)) for a, found in near.items())


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for rows ``word``, ``form``: where following forms from word to word ends.

    Every round doubles the steps taken, so there are few.  Forms must not lead in a circle.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = materialize(reached.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        reached = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """One row per different ``word`` of at least ``shortest`` letters that occurs ``least`` times or more.

    ``n`` counts its rows and ``n_near`` the words exactly one inserted,
    deleted or replaced letter away.  ``form`` is the most frequent of these
    (of equals, the first in code-point order), with its count ``form_n``, if
    it is at least ``times`` as frequent as the word; otherwise both are null.
    ``root`` is where following the forms ends, the word itself if it has none.
    Null words do not count, and other columns are not looked at.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    counted = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(counted.filter(F.col("n") >= least))
    # Few bytes but much work, so the number of tasks is not left to the size of the data.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = in_lists(vocabulary, shortest).repartition(tasks, "list", "part").sortWithinPartitions("list", "part", "word")
    near = lists.mapInArrow(near_in_lists, NEAR).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct("fewer", "other")).alias("best"))
    frequent = -F.col("best.fewer") >= times * F.col("n")
    joined = materialize(vocabulary.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, -F.col("best.fewer")).alias("form_n")))
    roots = last_forms(joined.filter("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
