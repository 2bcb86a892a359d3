"""Finds personal data: by fixed patterns, and by a model that also knows them in other spellings.

The model is a semi-Markov conditional random field.  It scores whole
candidate spans (how many digits, which separators, valid check digits, what
stands beside them) and dynamic programming picks the boundaries and kinds
that fit best together.  It learns from the spans that the patterns find, and
from copies of them in other spellings.  What the patterns find always stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barnacle.llm.columns import with_python_columns

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts finds the same addresses without trying each digit.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Stretches of words with a digit or an at sign, the only places that are searched for candidates.
# Short white space of any kind and words of nothing but separators do not end them.
REGION = re.compile(r"(?<!\S)(?:[+(]\s{1,3})?[^\s0-9@]*+[0-9@]\S*+(?:\s{1,3}(?:[-\u2010-\u2015/.()+]+\s{1,3}){0,2}[^\s0-9@]*+[0-9@]\S*+)*+")
# Separators in a row are one piece, so that wide ones leave as much room for digits.
PIECE = re.compile(r"[A-Za-z0-9]+|(?:(?![+(])[\W_])+|.", re.DOTALL)
MAX_PIECES = 16
N_FEATURES = 26
MAX_CHARS = 80
CONTEXT = 40
REGION_CHARS = 4000
WIDE = (" - ", "\xa0", "  ", "\t", " / ", "\u202f", " . ", "\n")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def valid_address(text: str) -> bool:
    return all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in text.split("."))


def pattern_spans(text: str) -> list[Span]:
    """The spans of the fixed patterns, by kind and place.  Kinds may overlap each other."""
    found, end = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.append(Span("email", start, end := match.end()))
    if DIGIT.search(text):
        found += [Span("ip", *m.span()) for m in ADDRESS.finditer(text) if valid_address(m[0])]
        for match in CARD.finditer(text):
            if 16 <= len(match[0]) and 16 <= len(digits := re.sub("[ -]", "", match[0])) <= 19 and luhn(digits):
                found.append(Span("card", *match.span()))
        found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15] if "+" in text else []
    return found


def features(text: str, start: int, end: int) -> list[float]:
    """What a whole candidate span looks like, and what stands beside it."""
    span, before, after = text[start:end], text[start - 1 : start], text[end : end + 1]
    digits = "".join(DIGIT.findall(span))
    n, letters = len(digits), sum(map(str.isalpha, span))
    host = span.rpartition("@")[2]
    parts = span.split(".")
    address = len(parts) == 4 and all(x.isascii() and x.isdigit() for x in parts) and valid_address(span)
    numbers = not letters and "@" not in span
    groups = [len(x) for x in re.findall("[0-9]+", span)]
    spaced = len(span.split(None, 1)) > 1
    return [
        1.0,
        span.count("@") == 1 and span[0] != "@" and "." in host and not spaced and host[-1:].isalnum(),
        "@" in span,
        address,
        numbers and 16 <= n <= 19 and luhn(digits),
        numbers and 16 <= n <= 19,
        numbers and 10 <= n <= 15 and len(groups) >= 3 and groups[-3:] == [3, 3, 4],
        numbers and 8 <= n <= 15,
        numbers and digits[0] == "0" and groups == [2, 2, 2, 2, 2],
        numbers and len(groups) > 1 and set(groups[1:]) == {3},
        numbers and span[0] == "+",
        numbers and "(" in span and ")" in span,
        span.count("(") != span.count(")"),
        numbers and len(groups) == 1,
        n < 8,
        n > 19,
        letters > 0,
        letters > 0 and spaced,
        before.isalnum() or before in ("@", "+", "(", "_"),
        after.isalnum() or after in ("@", "_"),
        not (before == "" or before.isspace()),
        text[end : end + 2][-1:].isalnum() and after in (".", "-"),
        text[max(start - 2, 0) : start][:1].isdigit() and before in (" ", "-", "."),
        text[end : end + 2][-1:].isdigit() and after in (" ", "-", "."),
        "\n" in span,
        len(span) / MAX_CHARS,
    ]


class Region(NamedTuple):
    """A stretch of text with its candidate spans as pairs of piece boundaries."""

    cuts: list[int]
    spans: list[tuple[int, int]]
    features: np.ndarray


def make_region(text: str, start: int, end: int) -> Region:
    """Candidates start and end at a letter, digit, plus or bracket, hold a digit or at sign, and are bounded in length."""
    cuts = [start, *(start + m.end() for m in PIECE.finditer(text[start:end]))]
    starts = [i for i, a in enumerate(cuts[:-1]) if text[a].isalnum() or text[a] in "+("]
    spans = [
        (i, j)
        for i in starts
        for j in range(i + 1, min(i + MAX_PIECES, len(cuts) - 1) + 1)
        if text[cuts[j] - 1].isalnum() and 6 <= cuts[j] - cuts[i] <= MAX_CHARS and re.search("[0-9@]", text[cuts[i] : cuts[j]])
    ]
    return Region(cuts, spans, np.array([features(text, cuts[i], cuts[j]) for i, j in spans], float).reshape(len(spans), N_FEATURES))


class SpanModel:
    """``weights`` has a row per feature and a column per kind.  Text outside spans scores 0."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights

    def best(self, region: Region) -> list[tuple[int, int, int, float]]:
        """The best set of spans that do not overlap: first and last cut, kind, and score."""
        scores = region.features @ self.weights
        ending: dict[int, list[int]] = {}
        for at, (_, j) in enumerate(region.spans):
            ending.setdefault(j, []).append(at)
        total, choice = [0.0] * len(region.cuts), [-1] * len(region.cuts)
        for j in range(1, len(region.cuts)):
            total[j] = total[j - 1]
            for at in ending.get(j, ()):
                if (score := total[region.spans[at][0]] + scores[at].max()) > total[j]:
                    total[j], choice[j] = score, at
        found, j = [], len(region.cuts) - 1
        while j > 0:
            if choice[j] < 0:
                j -= 1
                continue
            at = choice[j]
            i, kind = region.spans[at][0], int(scores[at].argmax())
            found.append((i, j, kind, float(scores[at, kind])))
            j = i
        return found[::-1]

    def find(self, text: str, min_score: float) -> list[Span]:
        found = []
        for match in REGION.finditer(text):
            start, end = match.span()
            while end - start >= 6:
                # Long regions are searched in steps.  What starts near the end of a step is left to the next one.
                stop = min(start + REGION_CHARS, end)
                region = make_region(text, start, stop)
                start = sure = end if stop == end else stop - 2 * MAX_CHARS
                for i, j, k, score in self.best(region):
                    if region.cuts[i] < sure:
                        start = max(start, region.cuts[j])
                        found += [Span(KINDS[k], region.cuts[i], region.cuts[j])] if score >= min_score else []
        return found


def expected(region: Region, scores: np.ndarray) -> np.ndarray:
    """The chance of each candidate and kind under all sets of spans, by the forward and backward sums."""
    n = len(region.cuts)
    forward, backward = np.full(n, -np.inf), np.full(n, -np.inf)
    forward[0] = backward[-1] = 0
    either = np.logaddexp.reduce(scores, axis=1)
    ending: list[list[int]] = [[] for _ in range(n)]
    starting: list[list[int]] = [[] for _ in range(n)]
    for at, (i, j) in enumerate(region.spans):
        ending[j].append(at)
        starting[i].append(at)
    for j in range(1, n):
        forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[region.spans[at][0]] + either[at] for at in ending[j])])
    for i in range(n - 2, -1, -1):
        backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[region.spans[at][1]] + either[at] for at in starting[i])])
    around = np.array([forward[i] + backward[j] for i, j in region.spans]) - forward[-1]
    return np.exp(scores + around[:, None])


def fit(examples: list[tuple[Region, dict[tuple[int, int], int], float]], steps: int = 60, rate: float = 0.5, decay: float = 1e-3) -> SpanModel:
    """Maximum likelihood: true minus expected features.  ``examples`` give each region's true spans with their kinds, and its weight."""
    examples = [x for x in examples if x[0].spans]
    total = sum(x[2] for x in examples)
    weights = np.zeros((N_FEATURES, len(KINDS)))
    weights[0] = -2
    moments = np.zeros((2, *weights.shape))
    truth = []
    for region, spans, _ in examples:
        marks = np.zeros((len(region.spans), len(KINDS)))
        for at, span in enumerate(region.spans):
            if span in spans:
                marks[at, spans[span]] = 1
        truth.append(marks)
    for step in range(1, (steps if examples else 0) + 1):
        slope = sum(w * (r.features.T @ (t - expected(r, r.features @ weights))) for (r, _, w), t in zip(examples, truth, strict=True)) / total
        slope -= decay * weights
        moments[0] = 0.8 * moments[0] + 0.2 * slope
        moments[1] = 0.95 * moments[1] + 0.05 * slope**2
        weights = weights + rate * (moments[0] / (1 - 0.8**step)) / (np.sqrt(moments[1] / (1 - 0.95**step)) + 1e-8)
    return SpanModel(weights)


def respell(text: str, span: Span) -> list[str]:
    """The same datum as the patterns do not know it: a phone number without its plus, a card number with dots, and either with wide or unusual gaps."""
    found = text[span.start : span.end]
    digits, choice = "".join(DIGIT.findall(found)), crc32(found.encode())
    gap = WIDE[choice % len(WIDE)]
    if span.kind == "phone":
        threes = gap.join(filter(None, [digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]]))
        pairs = gap.join(re.findall("..", f"0{digits[-9:]:0>9}"))
        return [found[1:], (threes, f"+{threes}", pairs)[choice // len(WIDE) % 3]]
    return [x.join(re.findall("[0-9]{1,4}", digits)) for x in (".", gap)] if span.kind == "card" else []


def make_examples(text: str) -> list[tuple[Region, dict[tuple[int, int], int]]]:
    """The regions of a text with the spans of the patterns; where kinds overlap, the first of ``KINDS`` counts."""
    spans: list[Span] = []
    for span in pattern_spans(text):
        if all(span.end <= x.start or span.start >= x.end for x in spans):
            spans.append(span)
    made = []
    for match in REGION.finditer(text):
        inside = [x for x in spans if match.start() <= x.start and x.end <= match.end()]
        versions = [(text, match.span(), inside)]
        for x in inside:
            for other in respell(text, x):
                gap = len(other) - (x.end - x.start)
                moved = [Span(y.kind, y.start + gap * (y.start > x.start), y.end + gap * (y.end >= x.end)) for y in inside]
                versions.append((text[: x.start] + other + text[x.end :], (match.start(), match.end() + gap), moved))
        for content, place, true in versions:
            region = make_region(content, *place)
            at = {cut: i for i, cut in enumerate(region.cuts)}
            made.append((region, {(at[x.start], at[x.end]): KINDS.index(x.kind) for x in true if x.start in at and x.end in at}))
    return made


def excerpts(text: str, plain: bool, most: int) -> list[dict]:
    """Different stretches of a text to learn from, by what the patterns find in them; with ``plain`` also those where they find nothing.

    ``nth`` numbers those of one kind, at most ``most``, in an order that has nothing to do with their place.
    """
    spans = sorted(pattern_spans(text), key=lambda s: s.start)
    starts = [s.start for s in spans]

    def around(start: int, end: int) -> str:
        # Wide enough that no span is cut, as its rest would pass for an ordinary number.
        start, end = max(start - CONTEXT, 0), end + CONTEXT
        first, last = bisect_right(starts, start) - 1, bisect_left(starts, end) - 1
        return text[spans[first].start if first >= 0 and spans[first].end > start else start : max(end, spans[last].end if last >= 0 else 0)]

    found: dict[str, dict[str, str]] = {}
    for s in spans:
        found.setdefault(s.kind, {}).setdefault(text[s.start : s.end], around(s.start, s.end))
    for match in REGION.finditer(text) if plain else ():
        for start in range(*match.span(), MAX_CHARS):
            part = around(start, min(start + MAX_CHARS, match.end()))
            if not pattern_spans(part):
                found.setdefault("", {}).setdefault(text[start : min(start + MAX_CHARS, match.end())], part)
    order = {kind: sorted(parts, key=lambda x: crc32(x.encode()))[:most] for kind, parts in found.items()}
    return [{"kind": kind, "datum": x, "nth": i, "part": found[kind][x]} for kind, data in order.items() for i, x in enumerate(data)]


def learn_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = 1000, max_regions: int = 1500) -> SpanModel:
    """Fits the model on at most ``max_regions`` different stretches of text: half without personal data, and as many of each kind.

    Those with personal data come from all texts, so that rare kinds are
    learned as well, and each kind weighs the same; those without come from the ``max_rows`` texts with a
    digit or at sign whose hashed keys are smallest.  Every text gives one
    before any gives a second.  Without such texts the model finds nothing.
    """
    some = docs.filter(F.col(text).rlike("[0-9@]")).select(F.col(key).alias("_key")).orderBy(F.xxhash64("_key"), "_key").limit(max_rows).distinct()
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).filter(F.col("_text").rlike("[0-9@]"))
    texts = texts.join(F.broadcast(some.withColumn("_plain", F.lit(True))), "_key", "left")

    def parts(found: pa.Array, plain: pa.Array) -> dict:
        return {"parts": [excerpts(x, bool(p), max_regions) for x, p in zip(found.to_pylist(), plain.to_pylist(), strict=True)]}

    schema = "parts array<struct<kind: string, datum: string, nth: int, part: string>>"
    every = with_python_columns(texts, parts, schema, "_text", "_plain").select(F.inline("parts")).filter(F.length("part") < 400)
    different = every.groupBy("kind", "datum").agg(F.min(F.struct("nth", "part")).alias("first")).select("kind", "datum", "first.*")
    most = {kind: max_regions // 2 // (len(KINDS) if kind else 1) for kind in ("", *KINDS)}
    # Only the chosen stretches leave the tasks, and nothing of them is stored.
    place = F.row_number().over(Window.partitionBy("kind").orderBy("nth", F.xxhash64("datum"), "datum")).alias("place")
    first = different.select("kind", "part", place).filter(F.col("place") <= most[""])
    found = sorted(first.filter((F.col("kind") == "") | (F.col("place") <= most[KINDS[0]])).collect(), key=lambda r: r["place"])
    examples = []
    for kind, at_most in most.items():
        chosen = [row["part"] for row in found if row["kind"] == kind]
        examples += [(*example, at_most / len(chosen)) for part in chosen for example in make_examples(part)]
    return fit(examples)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None, text: str = "text", min_score: float = 2.0) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans``, each a list of kind, start and end in characters of the whole text.

    ``spans`` holds the pattern spans, and those of the model that score at
    least ``min_score`` and overlap none of them; both lists are in order of
    kind, then place.  Null texts hold nothing.
    """
    kind = "array<struct<kind: string, start: int, end: int>>"

    def find(texts: pa.Array) -> dict:
        fixed, every = [], []
        for x in texts.to_pylist():
            own = pattern_spans(x or "")
            more = model.find(x, min_score) if model and x else []
            more = [s for s in more if all(s.end <= o.start or s.start >= o.end for o in own)]
            fixed.append([s._asdict() for s in own])
            every.append([s._asdict() for s in sorted(own + more, key=lambda s: (KINDS.index(s.kind), s.start))])
        return {"pattern_spans": fixed, "spans": every}

    return with_python_columns(docs, find, f"pattern_spans {kind}, spans {kind}", F.col(text))


def mask_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in angle brackets; overlapping spans become one, named for the first."""

    def mask(texts: pa.Array, lists: pa.Array) -> dict:
        masked = []
        for x, found in zip(texts.to_pylist(), lists.to_pylist(), strict=True):
            parts, end = [], 0
            for span in sorted(found or [], key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= end:
                    parts += [x[end : span["start"]], f"<{span['kind']}>"]
                end = max(end, span["end"])
            masked.append(None if x is None else "".join(parts) + x[end:])
        return {text: masked}

    order = docs.columns
    return with_python_columns(docs, mask, f"`{text}` string", F.col(text), F.col(spans)).select(*[F.col(f"`{c}`") for c in order])
