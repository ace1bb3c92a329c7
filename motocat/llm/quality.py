"""Document quality by weak supervision.

No single rule decides.  Each rule votes that a document is good or bad, or
abstains; expectation-maximisation over the vote patterns of the whole corpus
estimates how often each rule is right; and a document stays when the
probability that it is good, given its votes, reaches ``KEEP_FROM``.

Only vote patterns are counted, so the model sees every document while the
driver receives at most 3 ** (number of rules) counts, however large the corpus.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motocat.llm.words import WHITE_SPACE, utf8

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 3
MIN_WORDS = 50
KEEP_FROM = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_shouts", "n_distinct_words"]


def repeated_window_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside any window of ``size`` words that the text has twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def count_text(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(text) - len(text.translate(None, CAPITALS)),
        text.count(b"!!"),
        len(set(words)),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    rows = [count_text(text) for text in utf8(texts)]
    columns = zip(*rows) if rows else [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def _rule(bad: Column, good: Column | None = None) -> Column:
    """0 votes bad, 1 votes good, 2 abstains."""
    vote = F.when(bad, 0)
    return (vote if good is None else vote.when(good, 1)).otherwise(2)


def votes(c: Column) -> list[Column]:
    """The rules' votes on a struct of ``COUNTS``.

    Most rules only know one fault and abstain when they do not find it.
    """
    words = F.greatest(c["n_words"], F.lit(1))
    symbols, repeats = c["n_symbols"] / words, c["n_repeat_words"] / words
    capitals = c["n_capitals"] / F.greatest(c["word_chars"], F.lit(1))
    return [
        # Symbols instead of prose: markup rests, tables of fragments.
        _rule(symbols > 0.25),
        # The same phrases again and again.
        _rule(repeats > 0.3),
        # A small vocabulary: in prose of any length it grows with about the square root of the words.
        _rule(c["n_distinct_words"] < 3 * F.sqrt(words)),
        # Repeated lines; one notice at both ends of a short text is no fault.
        _rule((c["n_dup_lines"] > 2) & (c["n_dup_lines"] > 0.3 * c["n_lines"])),
        # Text in capitals.
        _rule(capitals > 0.4),
        # Exclamation runs.
        _rule(c["n_shouts"] > 0.2 * words),
        # Words far longer or shorter than prose has.
        _rule(~(c["word_chars"] / words).between(2, 15)),
        # Plain running text.
        _rule(F.lit(False), (symbols < 0.1) & (repeats <= 0.3) & (capitals < 0.1)),
    ]


def base_failed(c: Column) -> Column:
    """Too short, or over half of its words in repeated windows."""
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > 50 * c["n_words"])


# Before any document is seen: how often a rule votes bad, votes good or
# abstains on bad and on good documents.
FIRST_GUESS = np.array([[0.40, 0.10, 0.50], [0.02, 0.48, 0.50]])
GUESS_WEIGHT = 0.01


@dataclass
class VoteModel:
    """Share of good documents, and each rule's vote rates on bad and on good ones."""

    prior: float
    rates: np.ndarray  # [class, rule, vote]

    def odds(self) -> tuple[float, np.ndarray]:
        """Log odds of "good" before the votes, and what each rule's vote adds."""
        return float(np.log(self.prior / (1 - self.prior))), np.log(self.rates[1] / self.rates[0])

    def probability(self, rule_votes: list[Column]) -> Column:
        """Probability that a document with these votes is good."""
        start, added = self.odds()
        odds = reduce(lambda total, x: total + x, [
            F.when(vote == 0, float(w[0])).when(vote == 1, float(w[1])).otherwise(float(w[2]))
            for vote, w in zip(rule_votes, added)], F.lit(start))
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over distinct vote patterns and their counts.

    The first guess keeps the weight of a hundredth of the corpus, so a rule
    that hardly votes stays near it.  No patterns give the first guess.
    """
    n_rules = patterns.shape[1]
    model = VoteModel(0.9, np.repeat(FIRST_GUESS[:, None, :], n_rules, axis=1))
    belief = GUESS_WEIGHT * counts.sum()
    if not belief:
        return model
    cast = np.eye(3)[patterns]  # [pattern, rule, vote]
    for _ in range(rounds):
        start, added = model.odds()
        good = 1 / (1 + np.exp(-(start + (cast * added).sum(axis=(1, 2)))))
        mass = np.stack([1 - good, good]) * counts
        rates = np.einsum("cp,prv->crv", mass, cast) + belief * FIRST_GUESS[:, None, :]
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (mass[1].sum() + 0.9 * belief) / (counts.sum() + belief)
        moved = np.abs(rates - model.rates).max()
        model = VoteModel(float(prior), rates)
        if moved < 1e-6:
            break
    return model


def learn(counted: DataFrame, counts: str = "counts") -> VoteModel:
    """Fit the rules' accuracies on all documents of ``counted`` that pass the base checks."""
    c = F.col(counts)
    names = [f"v{i}" for i in range(len(votes(c)))]
    # Failed documents are left out here; as a filter Spark would move it down and count every text twice.
    rows = (counted.select(base_failed(c).alias("failed"), *[v.alias(n) for v, n in zip(votes(c), names)])
            .groupBy("failed", *names).count().collect())  # at most 2 * 3 ** len(names) rows
    table = np.array([tuple(r)[1:] for r in rows if not r["failed"]], dtype=np.int64).reshape(-1, len(names) + 1)
    return fit_votes(table[:, :-1], table[:, -1])


def judged(counted: DataFrame, model: VoteModel, counts: str = "counts") -> DataFrame:
    """Add ``base_failed``, ``quality`` (a probability) and ``kept``."""
    c = F.col(counts)
    return (counted.withColumn("base_failed", base_failed(c))
            .withColumn("quality", model.probability(votes(c)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents worth training on, with their own columns.

    Null and empty texts have no words and go; repeated rows share one fate.
    The corpus is read twice, once to learn and once to filter, and is never
    shuffled.  An empty table stays empty.
    """
    counts = text_counts(F.col(text))
    model = learn(docs.select(counts.alias("counts")))
    own = docs.columns
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"), counts.alias("counts"))
    return judged(packed, model).where("kept").select(*[F.col("doc")[c].alias(c) for c in own])
