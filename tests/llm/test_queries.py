"""The queries over stored tables, each against a plain version in Python on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from barnacle.llm import queries
from barnacle.llm.columns import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts() -> list[str | None]:
    pick = random.Random(11)
    words = ["river", "Stone", "été", "12", "#tag", "a|b", "ünder", "light", "日本", "x y", "walks", "<|endoftext|>"]
    texts = [None, "", " \n\t ", "one", "One  ONE\x0bone", "😀 👍🏽 é", "é" * 9000]
    for _ in range(40):
        text = " ".join(pick.choices(words, k=pick.randint(1, 120)))
        texts += [text, text, text.replace("river", "River", 1) + " end", text.replace(" ", "\n", 9)]
    # Invented contact data, card numbers and addresses.
    parts = ["ann@example.org", "a@b", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "٣.٤.٥.٦", "and"]
    return texts + [" ".join(pick.choices(parts, k=12)) for _ in range(30)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts(), 3))


@pytest.fixture(scope="module")
def tables(spark, texts) -> str:
    folder = new_folder(spark, "made-up")
    docs = spark.createDataFrame([(i, x, "en") for i, x in texts.items()], "doc_id long, text string, lang string")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id page_id", "'u' url", "text html").write.parquet(f"{folder}/pages.parquet")
    docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality").limit(60).write.parquet(f"{folder}/labels.parquet")
    return folder


def rows_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_pages_come_back_from_their_archives(spark, tables, texts):
    rows, first = rows_by_id(queries.archive_pages(spark, tables), "page_id"), {}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        size = len((text or "").encode())
        original = first.setdefault(text, i) if size >= 100 else i
        expected = (size, sha(text or ""), "response" if original == i else "revisit", None if original == i else original)
        assert tuple(rows[i][c] for c in ("payload_bytes", "payload_digest", "record_type", "refers_to")) == expected


def test_token_ids_are_those_of_the_library(spark, tables, texts):
    words, whole = (Tokenizer.from_file(queries.vocabulary_file(x)) for x in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    rows, stored, start = rows_by_id(queries.tokenize_documents(spark, tables)), rows_by_id(queries.store_token_files(spark, tables)), 0
    assert rows.keys() == stored.keys() == texts.keys()
    for i, text in texts.items():
        ids = words.encode(text or "", add_special_tokens=False).ids
        decoded = words.decode(ids, skip_special_tokens=False)
        assert tuple(rows[i]) == (i, len(ids), sha(" ".join(map(str, ids))), sha(decoded))
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(stored[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_documents_lie_in_the_shard_with_the_best_draw(spark, tables, texts):
    def best(key: int, shards: int) -> int:
        name = xxhash.xxh64_intdigest(str(key), 42)
        draws = [((xxhash.xxh64_intdigest(i.to_bytes(4, "little"), name) >> 11) + 0.5) / 2.0**53 for i in range(shards)]
        return max(range(shards), key=lambda i: -1 / math.log(draws[i]))

    rows = rows_by_id(queries.shard_documents(spark, tables))
    for i, text in texts.items():
        content = (text or "").encode()
        r = rows[i]
        assert (r["size"], r["text_crc32"], r["shard"], r["grown_shard"]) == (len(content) + 8, zlib.crc32(content), best(i, 24), best(i, 25))
    for shard, n in Counter(r["shard"] for r in rows.values()).items():
        assert sorted(r["slot"] for r in rows.values() if r["shard"] == shard) == list(range(n))


def test_text_counts(spark, tables, texts):
    rows = rows_by_id(queries.apply_quality_rules(spark, tables))
    for i, text in texts.items():
        text, seen, repeated_lines = text or "", set(), 0
        words = WORD.findall(text)
        for line in text.split("\n"):
            repeated_lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(repeated))
        r = rows[i]
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_fingerprints_and_their_components(spark, tables, texts):
    def fingerprint(text: str) -> int:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[j : j + 3]) for j in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(x or "") for i, x in texts.items()}
    lowest = {i: i for i in prints}
    for _ in prints:
        nearer = {i: min(lowest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if nearer == lowest:
            break
        lowest = nearer
    rows = rows_by_id(queries.group_near_duplicates(spark, tables))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in rows.items()} == {i: (f"{prints[i]:016x}", lowest[i]) for i in prints}


def test_personal_data_by_patterns(spark, tables, texts):
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def digits(x: str) -> str:
        return re.sub("[^0-9]", "", x)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    rows = rows_by_id(queries.find_personal_data(spark, tables))
    for i, text in texts.items():
        found = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if good(m[0])] for k, (p, good) in kinds.items()}
        assert [rows[i][f"n_{k}"] for k in kinds] == [len(x) for x in found.values()]
        spans = [x for k in kinds for x in found[k]]
        assert rows[i]["base_sha256"] == sha(",".join(spans))
        assert set(spans) <= set(rows[i]["spans"].split(","))


def test_repeated_passages_go(spark, tables, texts):
    rows, seen = rows_by_id(queries.remove_repeated_passages(spark, tables)), set()
    for i, text in texts.items():
        words, gone = WORD.findall(text or ""), set()
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(x for j, x in enumerate(words) if j not in gone)
        assert tuple(rows[i])[:4] == (i, len(words), len(gone), sha(kept))
