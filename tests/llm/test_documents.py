"""Sharding, grouping, searching and scoring, against brute force on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from barnacle.llm import components, decision_list, decontamination, language_id, line_quality, personal_data, sharding, simhash

ENGLISH = "the of and to in that is was for it with as his on be at by had not are but from or have an they which".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er".split()


def prose(pick: random.Random, words: list[str], n: int = 120) -> str:
    return "\n".join(" ".join(pick.choices(words, k=12)).capitalize() + "." for _ in range(n // 12))


def docs_of(spark, texts, **more):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def test_shards_follow_weights_and_grow_without_other_moves(spark):
    weights = [1.0, 2.0, 0.0, 1.0]
    keys = spark.range(40_000).select(F.col("id").alias("k"), sharding.rendezvous_shard(F.col("id"), weights).alias("s"), sharding.rendezvous_shard(F.col("id"), [*weights, 1.0]).alias("grown"))
    rows = keys.collect()
    share = Counter(r["s"] for r in rows)
    assert share[2] == 0 and abs(share[1] / 20_000 - 1) < 0.05 and abs(share[0] / 10_000 - 1) < 0.05
    assert all(r["grown"] in (r["s"], 4) for r in rows)


def test_slots_have_no_gaps_even_with_one_hot_key_and_nulls(spark):
    rows = [(None if i % 7 == 0 else 5 if i % 3 else i, i % 11) for i in range(3000)] + [(5, 1)] * 500
    frame = spark.createDataFrame(rows, "k long, slot long").select("k", F.col("slot").alias("v"), sharding.rendezvous_shard(F.col("k"), [1.0] * 5).alias("s"))
    slots = defaultdict(list)
    for r in sharding.number_slots(frame, "s", buckets=16).collect():
        slots[r["s"]].append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sum(map(len, slots.values())) == len(rows)
    assert sharding.number_slots(frame.limit(0), "s").count() == 0


def test_shards_need_a_weight():
    with pytest.raises(ValueError, match="weight"):
        sharding.rendezvous_shard(None, [0.0])


def roots(links, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in nodes}


def test_components_of_paths_stars_and_rings(spark):
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(pick.randint(1000, 1100), pick.randint(1000, 1100)) for _ in range(60)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame([*links, (7, 7)], "a long, b long")).collect()}
    assert found == roots(links, {x for a, b in links for x in (a, b) if a != b})


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_close_fingerprints_share_a_component(spark, distance):
    pick = random.Random(distance)
    prints = {pick.getrandbits(64) for _ in range(40)} | {0}
    for _ in range(150):  # near copies, and copies of copies
        x = pick.choice(sorted(prints))
        prints.add(x ^ sum({1 << pick.randrange(64) for _ in range(pick.randint(1, 4))}))
    prints = sorted(x - (1 << 64) if x >> 63 else x for x in prints)
    true = roots([(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance], prints)
    frame = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    for small in (1, 32):  # all by midpoints, or nearly all by pairs
        links = simhash.link_fingerprints(frame, distance, small=small)
        found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
        assert {x: found.get(x, x) for x in prints} == true


def test_near_duplicates_of_odd_texts(spark):
    text = prose(random.Random(1), ENGLISH, 600)
    frame = docs_of(spark, [None, "", "  ", text, text.upper(), "other words here", text + " end"])
    found = {r["doc_id"]: r for r in simhash.near_duplicates(frame).collect()}
    assert [found[i]["component_id"] for i in range(6)] == [0, 0, 0, 3, 3, 5]
    assert found[0]["fingerprint"] == 0
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def test_benchmark_items_are_found_exactly_by_containment(spark):
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [" ".join(pick.choices(vocabulary, k=k)) for k in (3, 6, 9, 20, 40, 80)] + ["", None]
    texts = [None, ""]
    for i in range(200):
        words = pick.choices(vocabulary, k=300)
        part = (items[i % 6]).split()
        for _ in range(i % 4):  # some copies have changed words
            part[pick.randrange(len(part))] = "changed"
        texts.append(" ".join(words[:100] + part + words[100:]).upper() if i % 2 else " ".join(words[:100] + part))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            words, own = (item or "").split(), (text or "").lower().split()
            if words:
                n = min(5, len(words))
                runs = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}
                inside = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)}
                if len(runs & inside) >= 0.8 * len(runs) - 1e-9:
                    expected.add((d, i))
    for block in (2_000_000, 200):
        found = decontamination.find_items(docs_of(spark, texts), benchmark, block_chars=block)
        assert {(r["doc_id"], x["item_id"]) for r in found.collect() for x in r["found_items"]} == expected
    assert len(expected) > 60
    assert decontamination.find_items(docs_of(spark, texts), benchmark.limit(0)).filter(F.size("found_items") > 0).count() == 0


def test_repeated_words_against_brute_force():
    pick = random.Random(3)
    for _ in range(500):
        words = [pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randint(0, 12))]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i, w in enumerate(windows) for k in range(3) if windows.count(w) > 1}
        assert decision_list.repeated_words(words) == len(covered)


def test_learned_rules_reject_junk_and_keep_prose(spark):
    pick = random.Random(6)
    good = [prose(pick, [f"{x}{y}" for x in ENGLISH for y in ENGLISH]) for _ in range(150)]
    bad = [x.replace(" ", "### ") for x in good[:60]]
    frame = docs_of(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(210)], "doc_id long, quality int")
    rules = decision_list.learn_from(frame, labels)
    assert decision_list.describe(rules)
    verdicts = {r["doc_id"]: r["v"] for r in decision_list.with_text_counts(frame).select("doc_id", decision_list.verdict(rules).alias("v")).collect()}
    assert all(verdicts[i] == (i < 150) for i in range(210))
    assert decision_list.learn_from(frame, labels.limit(0)) == []


def test_lines_are_scored_as_by_summing_over_all_labellings():
    lines = line_quality.split_lines([b"one line\nTWO!! LINES!!\n\nfour", b"", b"a a a a"])
    rng = np.random.default_rng(0)
    model = line_quality.LineModel(rng.normal(size=lines.features.shape[1]), rng.normal(size=(2, 2)))
    alone, good = lines.features @ model.weights, model.good_lines(lines)
    for start, n in zip(lines.starts, lines.counts, strict=True):
        total, marks = 0.0, np.zeros(n)
        for code in range(1 << n):
            states = [code >> i & 1 for i in range(n)]
            weight = np.exp(sum(alone[start + i] * s for i, s in enumerate(states)) + sum(model.links[a, b] for a, b in zip(states, states[1:], strict=False)))
            total, marks = total + weight, marks + weight * np.array(states)
        assert np.allclose(good[start : start + n], marks / total)


def test_line_quality_on_held_out_documents(spark):
    pick = random.Random(8)
    good = [prose(pick, ENGLISH + GERMAN) for _ in range(120)]
    bad = [re.sub(r"(\w+)", r"\1 \1 \1", x) for x in good[:60]] + [x.upper().replace(" ", "!! ") for x in good[60:]]
    frame = docs_of(spark, [*good, *bad, None, "", "x" * 100_000])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 240, 2)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in line_quality.score_quality(frame, line_quality.learn_line_quality(frame, labels)).collect()}
    assert all(0 <= x <= 1 for x in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i < 120) for i in range(1, 240, 2)]) > 0.97
    unlearned = line_quality.score_quality(frame, line_quality.learn_line_quality(frame, labels.limit(0)))
    assert {r["score"] for r in unlearned.collect()} == {0.5}


def test_languages_of_held_out_texts(spark):
    pick = random.Random(9)
    texts = [(i, prose(pick, (ENGLISH, GERMAN)[i % 2]), ("en", "de")[i % 2]) for i in range(80)]
    frame = spark.createDataFrame([*texts, (80, None, "en"), (81, "", None)], "doc_id long, text string, lang string")
    learned = language_id.learn_languages(frame.filter("doc_id < 40"))
    rows = {r["doc_id"]: r for r in language_id.identify_language(frame, learned).collect()}
    assert all(rows[i]["language"] == lang for i, _, lang in texts)
    assert rows[80]["best_language"] is None and rows[81]["language"] is None
    half = docs_of(spark, [texts[0][1] + texts[1][1]])
    assert language_id.identify_language(half, learned, min_margin=0.5).first()["language"] is None
    assert language_id.identify_language(frame, language_id.learn_languages(frame.limit(0))).filter("language is not null").count() == 0


# Addresses and numbers below are made up for the tests.
def test_patterns_equal_plain_regular_expressions():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]", "ip": r"[0-9]+(\.[0-9]+){3}"}
    pick = random.Random(10)
    for _ in range(20_000):
        text = "".join(pick.choices(["1", "42", "255", "@", ".", "-", "+", "(", " ", "a", "b.c", "a@b.c", "10.0.0.1", "é", "+1 (2"], k=pick.randint(1, 14)))
        found = personal_data.pattern_spans(text)
        for kind, pattern in patterns.items():
            plain = [m for m in re.finditer(pattern, text)]
            if kind == "phone":
                plain = [m for m in plain if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
            if kind == "ip":
                plain = [m for m in plain if all(int(x) <= 255 for x in m[0].split("."))]
            assert [(s.start, s.end) for s in found if s.kind == kind] == [m.span() for m in plain], text


def test_model_finds_other_spellings_and_leaves_numbers_alone(spark):
    pick = random.Random(11)
    texts = []
    for _ in range(150):
        n = f"{pick.randrange(10**10):010}"
        data = [f"+1 ({n[:3]}) 555-{n[3:7]}", f"u{n[:3]}@mail{n[4]}.example.com", ".".join(str(pick.randrange(256)) for _ in range(4)), "4952935900253052", f"item {n[:6]}", f"{n}{n[:4]}"]
        texts.append(f"they said {pick.choice(data)} and {pick.choice(data)} then")
    new = ["call (911) 555-1477 now", "version 3.0 of 2024 has 57556957388065 parts", "write to a.b@mail7.example.org please", None, ""]
    frame = docs_of(spark, texts + new)
    found = personal_data.find_personal_data(frame, personal_data.learn_spans(frame))
    rows = {r["doc_id"]: r for r in personal_data.mask_personal_data(found).collect()}
    assert [rows[150 + i]["text"] for i in range(5)] == ["call <phone> now", new[1], "write to <email> please", None, ""]
    assert rows[150]["pattern_spans"] == []
    untrained = personal_data.find_personal_data(frame, personal_data.learn_spans(frame.limit(0)))
    assert untrained.filter("spans != pattern_spans and size(spans) > size(pattern_spans)").count() == 0


def test_rare_kinds_are_learned_among_many_plain_numbers(spark):
    pick = random.Random(12)
    texts = [" so ".join(f"item {pick.randrange(10**5, 10**9)}" for _ in range(20)) for _ in range(300)]
    texts += ["\n".join(f"row {i} has {i * 7919}" for i in range(5000)), *["see page 1234567 of it"] * 300]
    texts += [f"call +1 ({pick.randrange(200, 999)}) 555-{pick.randrange(10**4):04} now" for _ in range(3)]
    new = ["call (911) 555-1477 now", "item 57556957 is sold"]
    frame = docs_of(spark, texts + new)
    learned = personal_data.learn_spans(frame)
    found = personal_data.mask_personal_data(personal_data.find_personal_data(frame, learned))
    rows = {r["doc_id"]: r["text"] for r in found.filter(F.col("doc_id") >= len(texts)).collect()}
    assert [rows[len(texts) + i] for i in range(2)] == ["call <phone> now", new[1]]


def test_numbers_with_wide_or_unusual_gaps_are_found():
    pick = random.Random(13)
    texts = [f"they said +1 ({pick.randrange(200, 999)}) 555-{pick.randrange(10**4):04} then" for _ in range(120)]
    texts += ["pay 4952935900253052 then", "pay 4111 1111 1111 1111 then", "write to a.b@mail7.example.org then", "host 10.1.2.3 then"] * 10
    texts += [f"row {pick.randrange(10**6)}  {pick.randrange(10**4)}\n{pick.randrange(10**8)} of 2024 then" for _ in range(150)]
    model = personal_data.fit([(*x, 1.0) for text in texts for x in personal_data.make_examples(text)])
    numbers = ["415 - 555 - 1234", "06\xa012\xa034\xa056\xa078", "415\t555\t1234", "415  555  1234", "( 415 ) 555 - 1234", "06 - 12 - 34 - 56 - 78"]
    for number in [*numbers, "4111\xa01111\xa01111\xa01111", "4111  1111  1111  1111"]:
        text = f"call {number} now"
        assert [text[s.start : s.end] for s in model.find(text, 2.0)] == [number], number
    for text in ["sold 57\xa0556\xa0957 of them", "in 2019  2020  2021 too", "at 2024-01-02 12:30:45 or so", "rows 10 11 12 13 14 15 too", "3 - 4 - 5 and 1 / 2"]:
        assert model.find(text, 2.0) == [], text
    column = [f"{pick.randrange(200, 999)}-555-{pick.randrange(10**4):04}" for _ in range(1000)]
    text = "\n".join(column)
    assert [text[s.start : s.end] for s in model.find(text, 2.0)] == column
