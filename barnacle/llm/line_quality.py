"""Document quality from its lines, by a linear-chain conditional random field.

Every line is good or bad.  Its own features and those of the lines beside it
speak for either, and neighbouring lines tend to agree.  The marginal chances
of all lines, weighted by line length, make up the document's score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barnacle.llm.columns import utf8_bytes, with_python_columns

SYMBOLS = re.compile(rb"[^\w\s.,;:'\"()-]", re.ASCII)
CAPITALS = re.compile(rb"[A-Z]")
DIGITS = re.compile(rb"[0-9]")
LETTERS = bytes(range(0x80, 0x100))  # bytes of letters beyond ASCII count as no symbol
N_FEATURES = 9


def line_features(line: bytes, earlier: set[bytes]) -> tuple[float, ...]:
    """What one line looks like: length, word length, repetition, symbols, capitals, digits, and whether it came before."""
    words = line.split()
    n, size = len(words) or 1, len(line) or 1
    plain = line.translate(None, LETTERS)
    again = line in earlier
    earlier.add(line)
    return (
        min(len(words), 50) / 50,
        min(size / n, 20) / 20,
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        min(len(SYMBOLS.findall(plain)) / n, 3) / 3,
        len(CAPITALS.findall(plain)) / size,
        len(DIGITS.findall(plain)) / size,
        float(again and len(words) > 0),
        float(not words),
    )


@dataclass
class Lines:
    """The lines of many documents in one table: features with those of both neighbours, lengths, and each document's first line."""

    features: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def split_lines(texts: list[bytes]) -> Lines:
    """All lines of all texts; an empty text has one empty line."""
    own, lengths, counts = [], [], []
    for text in texts:
        lines, earlier = text.split(b"\n"), set()
        own += [line_features(x, earlier) for x in lines]
        lengths += [len(x) + 1 for x in lines]
        counts.append(len(lines))
    table = np.array(own, np.float64).reshape(-1, N_FEATURES)
    n = np.array(counts, np.int64)
    starts = np.cumsum(n) - n
    before, after = np.roll(table, 1, axis=0), np.roll(table, -1, axis=0)
    before[starts], after[starts + n - 1] = 0, 0
    return Lines(np.hstack([table, before, after, np.ones((len(table), 1))]), np.array(lengths, float), starts, n)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class LineModel:
    """``weights`` score a line as good against bad; ``links[i, j]`` scores state j after state i (1: good)."""

    weights: np.ndarray
    links: np.ndarray

    def messages(self, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each line alone, with all lines before it, and of all lines after it.

        Chains run side by side: step t handles line t of every document that has one.
        """
        alone = lines.features @ self.weights
        forward, backward = alone.copy(), np.zeros(len(alone))
        order = np.argsort(-lines.counts, kind="stable")
        starts, counts = lines.starts[order], lines.counts[order]
        active = np.searchsorted(-counts, -np.arange(1, (counts.max() if len(counts) else 0) + 1), side="right")
        (bb, bg), (gb, gg) = self.links
        for t in range(1, len(active)):
            at = starts[: active[t]] + t
            a = forward[at - 1]
            forward[at] += np.logaddexp(gg + a, bg) - np.logaddexp(gb + a, bb)
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            b = alone[at] + backward[at]
            backward[at - 1] = np.logaddexp(gg + b, gb) - np.logaddexp(bg + b, bb)
        return alone, forward, backward

    def good_lines(self, lines: Lines) -> np.ndarray:
        """The chance of every line to be good, given its whole document."""
        _, forward, backward = self.messages(lines)
        return sigmoid(forward + backward)

    def scores(self, lines: Lines) -> np.ndarray:
        """The mean chance of a document's lines, weighted by their lengths."""
        if not len(lines.starts):
            return np.zeros(0)
        good = np.add.reduceat(self.good_lines(lines) * lines.lengths, lines.starts)
        return np.clip(good / np.add.reduceat(lines.lengths, lines.starts), 0, 1)


def fit(lines: Lines, good: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Maximum likelihood, where every line takes its document's label.

    Both labels weigh the same in total, and a long document no more than a
    short one.  Gradients are observed minus expected feature counts.
    """
    share = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1)) / lines.counts
    label, weight = np.repeat(good, lines.counts).astype(float), np.repeat(share, lines.counts)
    model = LineModel(np.zeros(lines.features.shape[1]), np.zeros((2, 2)))
    later = np.ones(len(label), bool)
    later[lines.starts] = False
    later = np.flatnonzero(later)
    moments = np.zeros((2, len(model.weights) + 4))
    for step in range(1, steps + 1):
        alone, forward, backward = model.messages(lines)
        slope = lines.features.T @ (weight * (label - sigmoid(forward + backward)))
        a, b = forward[later - 1], alone[later] + backward[later]
        (bb, bg), (gb, gg) = model.links
        pairs = np.array([bb + 0 * a, bg + b, gb + a, gg + a + b])
        joint = np.exp(pairs - np.logaddexp.reduce(pairs, axis=0))
        seen = np.array([1 - label[later], 0 * a, 0 * a, label[later]])
        slope = np.concatenate([slope, (seen - joint) @ weight[later]]) - decay * np.concatenate([model.weights, model.links.ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        model = LineModel(model.weights + move[:-4], model.links + move[-4:].reshape(2, 2))
    return model


def learn_line_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality", max_rows: int = 4000) -> LineModel:
    """Fits the model on at most ``max_rows`` labelled documents, half of them bad if there are as many.

    Of each label those with the smallest hashed keys are taken.  Without
    labelled documents every score is 0.5.
    """
    named = labels.filter(F.col(good).isNotNull()).groupBy(F.col(key).alias("_key")).agg((F.min(good) > 0).alias("_good"))
    present = named.join(docs.select(F.col(key).alias("_key")).distinct(), "_key")
    halves = [present.filter(F.col("_good") == x).orderBy(F.xxhash64("_key"), "_key").limit(max_rows // 2) for x in (False, True)]
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    rows = texts.join(F.broadcast(halves[0].unionByName(halves[1])), "_key").dropDuplicates(["_key"]).toPandas().sort_values("_key")
    return fit(split_lines([x.encode() for x in rows["_text"]]), rows["_good"].to_numpy(bool))


def score_quality(docs: DataFrame, model: LineModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a quality ``score`` from 0 to 1 of the whole text; a null text counts as empty."""

    def scored(texts: pa.Array) -> dict:
        return {score: model.scores(split_lines(list(utf8_bytes(texts))))}

    return with_python_columns(docs, scored, f"{score} double", F.col(text))
