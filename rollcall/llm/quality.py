"""Text quality from rules that vote, weighed by how accurate each proves to be.

All-must-pass filters lose good texts to the weakest rule.  Here each rule
votes good or bad, or abstains, and expectation-maximisation estimates from
all documents how often each vote is right, without labels.  A document is
kept when the posterior probability of good quality is at least one half and
it passes two base conditions: 20 words, and at most 30 % of its words in
8-word windows that occur more than once.

There are at most 3 to the power of the rule count different votes, so the
estimation runs on the exact count of each pattern over the whole corpus.

NULL and empty texts have no words and fail the base.  Repeated rows vote
each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import id_and_text, table, written
from rollcall.llm.hashing import SPACE, window_hashes, word_hashes

MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT_WINDOW = 20, 30, 8
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_symbol_lines",
           "n_distinct_words", "n_letters", "n_echoes"]
_SYMBOL_LINE = re.compile(r"[#*$%&|<>][^\n]*")


def _bytes_in(*values: int) -> np.ndarray:
    return np.isin(np.arange(256), values)


_SYMBOLS = _bytes_in(*b"#*$%&|<>")
#: The first byte of each code point; of these, ASCII letters and all beyond ASCII count as letters.
_FIRST = ~_bytes_in(*range(128, 192))
_LETTERS = _bytes_in(*range(65, 91), *range(97, 123), *range(192, 256))


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


#: Rule, its measure, and the ranges in which it votes good and bad; elsewhere it abstains.
RULES = {
    "length": (lambda: F.col("n_words"), (50, None), (None, 30)),
    "symbols": (lambda: _share("n_symbols", "n_words"), (None, 0.02), (0.1, None)),
    "symbol_lines": (lambda: _share("n_symbol_lines", "n_lines"), (None, 0.1), (0.4, None)),
    "letters": (lambda: _share("n_letters", "word_chars"), (0.93, None), (None, 0.8)),
    "repeated_lines": (lambda: _share("n_dup_lines", "n_lines"), (None, 0.1), (0.3, None)),
    "repeated_words": (lambda: _share("n_repeat_words", "n_words"), (None, 0.1), (0.3, None)),
    "distinct_words": (lambda: _share("n_distinct_words", "n_words"), (0.3, None), (None, 0.2)),
    "echoes": (lambda: _share("n_echoes", "n_words"), (None, 0.05), (0.3, None)),
}


def text_counts(text: str) -> list[int]:
    """The counts named by ``_COUNTS`` for one whole text."""
    data = text.encode()
    words, kinds = word_hashes(data), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    windows = window_hashes(words, REPEAT_WINDOW)
    repeated = 0
    if len(windows) > 1:
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        if len(starts):
            repeated = int(np.minimum(np.diff(starts, append=starts[-1] + REPEAT_WINDOW), REPEAT_WINDOW).sum())
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return [len(words), int(kinds[_FIRST & ~SPACE].sum()), int(kinds[_SYMBOLS].sum()), len(lines) - len(set(lines)),
            repeated, len(lines), len(_SYMBOL_LINE.findall(text)), len(np.unique(words)), int(kinds[_LETTERS].sum()),
            int((words[1:] == words[:-1]).sum())]


def count_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the counts of every row's text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(x.as_py()) for x in batch["text"]], np.int64).reshape(-1, len(_COUNTS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counts.T.copy())], ["doc_id", *_COUNTS])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        count, ", ".join(["doc_id long", *(f"{c} long" for c in _COUNTS)]))


def _vote(measure: Column, good: tuple | None, bad: tuple | None) -> Column:
    def inside(limits):
        low, high = limits
        return (F.lit(True) if low is None else measure >= low) & (F.lit(True) if high is None else measure <= high)

    vote = F.lit(0)
    for limits, value in ((good, 1), (bad, -1)):
        if limits:
            vote = F.when(inside(limits), F.lit(value)).otherwise(vote)
    return vote


def posteriors(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """The probability of good quality for each pattern of votes (1 good, -1 bad, 0 abstains).

    Starting from the majority of votes, the steps alternate between each
    pattern's probability and, weighed by it, the share of good documents and
    each rule's share of right votes on good and on bad ones.  A rule is taken
    to be right more often than not, and one made-up right and wrong vote keep
    shares off 0 and 1.
    """
    good = 1 / (1 + np.exp(-votes.sum(axis=1, dtype=float)))
    for _ in range(steps):
        in_good, in_bad = counts * good, counts * (1 - good)
        prior = (in_good.sum() + 1) / (counts.sum() + 2)
        up, down = votes > 0, votes < 0
        right_good = (in_good @ up + 1) / (in_good @ (up | down) + 2)
        right_bad = (in_bad @ down + 1) / (in_bad @ (up | down) + 2)
        # A good vote must be likelier on good documents than on bad ones.
        right_bad = np.maximum(right_bad, 1 - right_good + 1e-6)
        odds = (np.log(prior / (1 - prior)) + up @ np.log(right_good / (1 - right_bad))
                + down @ np.log((1 - right_good) / right_bad))
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(updated - good).max(initial=0) < 1e-9:
            break
        good = updated
    return good


def judge_quality(docs: DataFrame, rules: dict = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's counts, ``base_failed``, the posterior ``quality`` and ``kept``."""
    spark = docs.sparkSession
    counted = written(count_texts(docs, id_col, text_col), "text-counts")
    voted = counted.withColumn("votes", F.array(*[_vote(measure(), good, bad) for measure, good, bad in rules.values()]))
    patterns = voted.groupBy("votes").count().collect()  # at most 3 ** len(rules) rows
    quality = posteriors(np.array([r["votes"] for r in patterns]).reshape(-1, len(rules)),
                         np.array([r["count"] for r in patterns], float))
    weighed = spark.createDataFrame([(r["votes"], float(q)) for r, q in zip(patterns, quality)],
                                    "votes array<int>, quality double")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (voted.join(F.broadcast(weighed), "votes").withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop("votes"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and quality decision."""
    return judge_quality(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
