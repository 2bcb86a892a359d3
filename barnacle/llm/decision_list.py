"""Quality rules learned from labelled documents, as an ordered list of threshold conditions.

Sequential covering: grow a conjunction of thresholds that picks out labelled
bad documents, prune it on rows it was not grown on, keep it if it is precise,
take away what it covers, and go on.  The list is readable and becomes one
Spark conditional expression.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barnacle.llm.columns import utf8_bytes, with_python_columns

SYMBOLS = re.compile(rb"[#*$%&|<>]")
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long"

# What conditions may look at; each is 0 for a text without words.
MEASURES = {
    "words": "n_words",
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
    "capital_share": "n_capitals / word_chars",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, the first one included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found, total, covered = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def count_text(text: bytes) -> tuple[int, ...]:
    """The columns of ``COUNTS`` for one text.  Words end at ASCII white space."""
    words = text.split()
    joined = b"".join(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (
        len(words),
        len(joined.decode("utf-8")),
        len(SYMBOLS.findall(joined)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(joined) - len(joined.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word, symbol and repetition counts of the whole text; a null text counts as empty."""
    names = [x.split()[0] for x in COUNTS.split(", ")]

    def counts(texts: pa.Array) -> dict:
        rows = [count_text(x) for x in utf8_bytes(texts)]
        return {n: [r[i] for r in rows] for i, n in enumerate(names)}

    return with_python_columns(docs, counts, COUNTS, F.col(text))


def measured(name: str) -> Column:
    """A measure of ``MEASURES`` over the count columns."""
    count, _, total = MEASURES[name].partition(" / ")
    value = F.try_divide(F.col(count), F.col(total)) if total else F.col(count).cast("double")
    return F.coalesce(value, F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.measure]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = measured(self.measure)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    """``among`` narrowed to the rows for which all conditions hold."""
    for condition in rule:
        among = among & condition.holds(rows)
    return among


def halfway(values: np.ndarray, cuts: int) -> np.ndarray:
    """Up to ``cuts`` thresholds, each halfway between a quantile and the next larger value."""
    distinct = np.unique(values)
    at = np.searchsorted(distinct, np.unique(np.quantile(values, np.linspace(0, 1, cuts), method="lower")))
    at = at[at < len(distinct) - 1]
    return (distinct[at] + distinct[at + 1]) / 2


def grow(rows: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray, cuts: int, longest: int) -> Rule:
    """Adds the condition of the highest information gain until no good row is covered or none gains."""
    rule: Rule = ()
    while len(rule) < longest and (among & ~bad).any():
        p, n = (among & bad).sum(), (among & ~bad).sum()
        best, gain = None, 1e-9
        for measure, values in rows.items():
            for threshold in halfway(values[among], cuts):
                over = among & (values > threshold)
                over_p, over_n = (over & bad).sum(), (over & ~bad).sum()
                for above, q, m in ((True, over_p, over_n), (False, p - over_p, n - over_n)):
                    if q and (g := q * (np.log2(q / (q + m)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(measure, above, float(threshold)), g
        if best is None:
            break
        rule += (best,)
        among = among & best.holds(rows)
    return rule


def prune(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray) -> tuple[Rule, float]:
    """The leading part of ``rule`` with the best precision on unseen rows, and that precision (Laplace estimate)."""

    def precision(part: Rule) -> float:
        hit = covered(part, rows, among)
        return ((hit & bad).sum() + 1) / (hit.sum() + 2)

    return max(((rule[:i], precision(rule[:i])) for i in range(1, len(rule) + 1)), key=lambda x: x[1], default=((), 0.0))


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, cuts: int = 64, longest: int = 4, most: int = 20) -> list[Rule]:
    """Rules for bad rows, in the order found.  Every third row is held back for pruning."""
    held = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most and (left & ~held & bad).any():
        rule, right = prune(grow(rows, bad, left & ~held, cuts, longest), rows, bad, left & held)
        if not rule or right < precision:
            break
        rules.append(rule)
        left &= ~covered(rule, rows, left)
    return rules


def learn_from(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality", max_rows: int = 20_000, **how: float) -> list[Rule]:
    """Learns rules from the documents whose label ``good`` is 0 or 1.

    At most ``max_rows`` labels are used, those whose hashed keys are smallest,
    so the choice is the same on every run and small enough to broadcast.
    Without bad documents among them the list is empty.
    """
    named = labels.filter(F.col(good).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(good).alias("_good"))
    chosen = named.orderBy(F.xxhash64("_key"), "_key").limit(max_rows)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    sample = with_text_counts(texts, "_text").select("_key", "_good", *[measured(n).alias(n) for n in MEASURES])
    rows = sample.toPandas().sort_values(["_key", "_good", *MEASURES], ignore_index=True)
    return learn_rules({n: rows[n].to_numpy(float) for n in MEASURES}, (rows["_good"] == 0).to_numpy(bool), **how)


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects: one conditional expression, tested in the order of the list."""
    chain = F
    for rule in rules:
        hit = rule[0].column()
        for condition in rule[1:]:
            hit = hit & condition.column()
        chain = chain.when(hit, F.lit(False))
    return chain.otherwise(F.lit(True)) if rules else F.lit(True)


def describe(rules: list[Rule]) -> list[str]:
    """The rules in words, in order."""
    return ["reject if " + " and ".join(f"{c.measure} {'>' if c.above else '<='} {c.threshold:.4g}" for c in r) for r in rules]


def too_short_or_repetitive() -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
