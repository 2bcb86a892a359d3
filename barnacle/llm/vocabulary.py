"""Reading byte-level vocabularies from tokenizer files."""

from __future__ import annotations

import json

# Tokens spell printable bytes as themselves and all others as characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
OTHERS = [x for x in range(256) if x not in PRINTABLE]
BYTE_OF = {chr(x): x for x in PRINTABLE} | {chr(256 + i): x for i, x in enumerate(OTHERS)}


def read_vocabulary(path: str) -> tuple[dict[str, int], dict[str, int]]:
    """The ids of ordinary and of special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    return {word: i for word, i in content["model"]["vocab"].items() if word not in special}, special


def spell(token: str) -> bytes:
    """The bytes that an ordinary token stands for."""
    return bytes(BYTE_OF[c] for c in token)
