"""Round trips of archives, token files and encodings, on small texts made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barnacle.llm import bpe, token_files, warc

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " \n\t ", "a", "Plain words, twice.\nPlain words, twice.", "é́ß 日本 🙂 \x00\x1c\x85x", "<|endoftext|> in the text", "it's 123  x" * 50, "ab" * 20_000, "word " * 5000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "own") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, IDS string")


def test_archives_hold_every_page_and_name_the_first_copy(spark, scratch_dir):
    long, short = "same page " * 20, "tiny"
    pages = [(7, "http://a/7", long), (3, "http://a/ 3\r\n", long), (9, None, long), (4, "u", short), (5, "u", short), (6, "u", None), (8, "u", "é" * 70_000)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, record string")
    warc.write_archives(frame, f"{scratch_dir}/a", records_per_file=2)
    rows = {int(r["record_id"].rpartition(":")[2]): r for r in warc.read_archives(spark, f"{scratch_dir}/a").collect()}
    assert len(rows) == len(pages)
    for key, _, html in pages:
        body = (html or "").encode()
        assert (rows[key]["payload_bytes"], rows[key]["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        assert rows[key]["refers_to"] == ("urn:page:3" if key in (7, 9) else None)
        assert rows[key]["record_type"] == ("revisit" if key in (7, 9) else "response")


def test_archives_of_no_pages_are_empty(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/a")
    assert warc.read_archives(spark, f"{scratch_dir}/a").count() == 0


def test_damaged_records_are_refused():
    good = warc.make_record("1", "u", b"payload" * 30_000, None, "2020-01-01T00:00:00Z")
    assert [r["payload_bytes"] for r in warc.read_records(io.BytesIO(good * 2))] == [210_000] * 2
    text = gzip.decompress(good)
    for bad in (good[:-30], gzip.compress(text.replace(b"payload", b"pAyload", 1)), gzip.compress(text[:-9] + b"\r\n\r\n"), gzip.compress(text + b"more")):
        with pytest.raises((ValueError, zlib.error)):
            list(warc.read_records(io.BytesIO(bad)))


def test_encoding_and_decoding_equal_the_library(odd_docs):
    library = Tokenizer.from_file(WORDS)
    encoded = bpe.encode_documents(odd_docs, WORDS)
    assert encoded.columns == ["doc_id", "text", "ids"]  # the column IDS gives way
    for row in bpe.decode_documents(encoded, WORDS).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_halves_of_unsplit_text_join_to_the_whole_encoding():
    encoder, pick = bpe.PartEncoder(WORDS), random.Random(5)
    pieces = ["a", "ha", "'", "'s", "!", "é", "é", "9", "ing", "<|endoftext|>", "日本", "\x85"]
    for _ in range(400):
        text = "".join(pick.choices(pieces, weights=[pick.random() ** 3 + 0.01 for _ in pieces], k=pick.randint(1, 300)))
        for leaf in (17, 40):
            assert bpe.encode_long(text, encoder.tokens, encoder.margin, leaf).tolist() == encoder.ids([text])[0], repr(text)


def test_long_documents_go_through_the_tree(monkeypatch):
    encoder, pick = bpe.PartEncoder(WORDS), random.Random(6)
    pieces = [" ", "\n\t", "a", "the", "ing", "'", "'s", "!?", "é", "Ünder", "ſ", "9", "_", "straße", "İ"]
    for leaf in (2, 17, 40):
        monkeypatch.setattr(bpe, "LEAF_CHARS", leaf)
        for _ in range(300):
            text = "".join(pick.choices(pieces, weights=[pick.random() ** 3 + 0.01 for _ in pieces], k=pick.randint(1, 300)))
            assert encoder.encode([text.encode()]).to_pylist()[0] == encoder.ids([text])[0], repr(text)


def test_vocabularies_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="white space"):
        bpe.PartEncoder(BYTES)


def test_token_files_hold_all_ids_in_order(spark, odd_docs, scratch_dir):
    shuffled = odd_docs.orderBy("text")
    token_files.write_token_files(shuffled, f"{scratch_dir}/t", BYTES, ids_per_file=3000)
    library, start = Tokenizer.from_file(BYTES), 0
    rows = {r["key"]: r for r in token_files.read_token_files(spark, f"{scratch_dir}/t").collect()}
    for key, text in enumerate(ODD_TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(rows[key]["ids"], "<u4").tolist() == ids
        assert (rows[key]["start"], rows[key]["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_token_files_of_no_documents_are_empty(spark, odd_docs, scratch_dir):
    token_files.write_token_files(odd_docs.limit(0), f"{scratch_dir}/t", BYTES)
    assert token_files.read_token_files(spark, f"{scratch_dir}/t").count() == 0


@pytest.mark.parametrize("counts", [[0, 5], [1, 1], [1, 1, 2, 3, 5, 8, 13, 21, 34, 55], [2**i for i in range(40)], [0, 1, 0, 7, 7, 7]])
def test_code_lengths_are_limited_and_optimal(counts):
    lengths = token_files.code_lengths(np.array(counts), 12).astype(int)
    used = lengths[np.array(counts) > 0]
    assert used.min() >= 1 and used.max() <= 12 and (2.0**-used).sum() <= 1
    if len(used) == 10:  # Fibonacci counts give the deepest tree: one symbol a level
        assert sorted(used) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 3000)
    code = token_files.HuffmanCode(lengths.astype(np.uint8))
    assert (code.decode(*code.encode(ids), 3000) == ids).all()


def test_long_white_space_is_encoded():
    assert len(token_files.encode_text(" " * 1_500_000, BYTES)) > 0
