"""Removal of repeated passages against a brute-force search, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from barnacle.llm import repeats


def expected(docs: list[tuple], window: int) -> list[tuple]:
    seen, out = set(), []
    for key, text in docs:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out.append((key, len(words), sum(gone), kept))
    return out


def found(docs, window: int = 20) -> list[tuple]:
    rows = repeats.remove_repeats(docs, window=window).collect()
    for r in rows:
        assert sum(x["end"] - x["start"] for x in r["repeats"]) == r["n_removed"]
    return [(r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in rows]


@pytest.mark.parametrize(("window", "hot"), [(20, 1e-3), (8, 1.0)])
def test_removed_words_equal_those_of_a_plain_search(spark, monkeypatch, window, hot):
    monkeypatch.setattr(repeats, "HOT_SHARE", hot)
    monkeypatch.setattr(repeats, "WORDS_AT_ONCE", 50)
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["é x", "Ａ"]
    passages = [pick.choices(vocabulary, k=n) for n in (19, 20, 21, 45, 300)]
    docs = [(None, " ".join(passages[3])), (0, None), (1, ""), (2, "spam " * 90), (3, " ".join(passages[0]))]
    for i in range(4, 120):
        parts = [x for p in pick.choices(passages, k=pick.randint(0, 3)) for x in (p[pick.randint(0, 3):], pick.choices(vocabulary, k=pick.randint(0, 30)))]
        docs.append((i, pick.choice([" ", "\n", "\t \v"]).join(w for part in parts for w in part)))
    docs += [(i, docs[50][1]) for i in range(120, 160)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, seeds string")
    assert sorted(found(frame.repartition(5), window), key=str) == sorted(expected(docs, window), key=str)


def test_repeated_rows_are_one_document_and_equal_keys_may_have_other_texts(spark):
    text = " ".join(map(str, range(30)))
    frame = spark.createDataFrame([(1, text), (1, text), (1, f"{text} more"), (2, "a b")], "doc_id long, text string")
    removed = sorted((n, gone) for _, n, gone, _ in found(frame))
    assert removed in ([(2, 0), (30, 0), (30, 0), (31, 30)], [(2, 0), (30, 30), (30, 30), (31, 0)])
    assert found(frame.limit(0)) == []
