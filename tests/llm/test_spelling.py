"""Spelling variants against a brute-force comparison of all words, on words made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from barnacle.llm import spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(counts: Counter, shortest: int = 6, least: int = 5, times: int = 5) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= shortest and n >= least}
    # Words one edit apart are equal once each has lost at most one letter.
    alike = defaultdict(set)
    for w in words:
        for x in {w, *(w[:i] + w[i + 1 :] for i in range(len(w)))}:
            alike[x].add(w)
    near = defaultdict(set)
    for group in alike.values():
        for w in group:
            near[w].update(v for v in group if v not in near[w] and edits(v, w) == 1)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= times * words[w] else None

    def root(w: str) -> str:
        while form[w] is not None:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def found(words) -> dict[str, tuple]:
    got = spelling.spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len({r["word"] for r in got}) == len(got)
    return {r["word"]: tuple(r)[1:] for r in got}


@pytest.mark.parametrize("long_list", [20_000, 40])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(spelling, "LONG_LIST", long_list)
    pick = random.Random(7)
    counts: Counter = Counter({None: 9, "": 9, "short": 50})
    for _ in range(60):
        # Few letters, so that many words are near each other, also by doubled letters.
        word = "".join(pick.choices("abé", k=pick.randint(5, 9)))
        for size in (500, 90, 12, 5, 4):
            counts[word] += size
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", pick.choice("abéz"), word[at] + pick.choice("abéz")]) + word[at + 1 :]
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, times int")
    assert found(rows.selectExpr("word", "explode(sequence(1, times)) AS n")) == expected(counts)


def test_empty_tables_and_words_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Ähnlich ÄHNLICH,ähnlich9abcdef x_Lengthy", "a"), (2, None, "b"), (None, "été", "c")], "doc_id long, text string, word string")
    assert [r["word"] for r in spelling.words_of(docs).collect()] == ["Ähnlich", "Ähnlich", "ähnlich", "abcdef", "lengthy"]
    assert found(spelling.words_of(docs.limit(0))) == {}
    with pytest.raises(ValueError, match="frequent"):
        spelling.spelling_variants(docs, times=1)
