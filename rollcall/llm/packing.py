"""Training batches with the least padding.

Sequences of one batch are padded to one length.  The lengths offered are
chosen by dynamic programming over the histogram of all sequence lengths, so
that no other choice of as many lengths pads less; sequences are then dealt
into batches of at most ``batch_tokens`` padded tokens inside each length.

Documents longer than ``max_length`` are cut into pieces of that length, so
no token is lost.  Missing and non-positive lengths count as 0 and stand in the
shortest bucket.  Repeated rows are sequences of their own; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.ranking import ordinal_within
from rollcall.llm.common import table, written
from rollcall.llm.tokens import token_counts, tokenizer_path

MAX_LENGTH, STEP, N_BUCKETS, BATCH_TOKENS = 8192, 8, 16, 65_536


def best_lengths(counts: Sequence[int], n_buckets: int) -> list[int]:
    """The bucket lengths, as 1-based positions of ``counts``, that pad least.

    ``counts[k]`` sequences have length ``k + 1``.  With ``cost[j]`` the least
    padded total of all sequences up to length ``j``, a bucket ``(i, j]`` adds
    its number of sequences times ``j``.
    """
    top = max((k + 1 for k, c in enumerate(counts) if c), default=1)
    below = np.concatenate([[0], np.cumsum(np.asarray(counts[:top], float))])
    lengths = np.arange(top + 1)
    reach = np.where(lengths[:, None] < lengths[None, :],
                     (below[None, :] - below[:, None]) * lengths[None, :], np.inf)
    cost, cuts = np.where(lengths == 0, 0.0, np.inf), []
    best, chosen = np.inf, []
    for _ in range(n_buckets):
        total = cost[:, None] + reach
        cuts.append(total.argmin(axis=0))
        cost = total.min(axis=0)
        if cost[top] < best:
            best, chosen, end = cost[top], [], top
            for cut in reversed(cuts):
                chosen.append(int(end))
                end = cut[end]
    return chosen[::-1]


def pack(lengths: DataFrame, max_length: int = MAX_LENGTH, step: int = STEP, n_buckets: int = N_BUCKETS,
         batch_tokens: int = BATCH_TOKENS, id_col: str = "doc_id", length_col: str = "n_tokens") -> DataFrame:
    """``doc_id, start, length, padded_length, batch, slot`` for every sequence.

    ``start`` is the piece's first token in its document.  Padded lengths are
    multiples of ``step``; a batch is named by its padded length and number.
    The histogram has at most ``max_length / step`` rows.
    """
    size = F.greatest(F.coalesce(F.col(length_col).cast("long"), F.lit(0)), F.lit(0))
    pieces = written(
        lengths.select(F.col(id_col).alias("doc_id"), size.alias("n"))
        .withColumn("start", F.explode(F.expr(f"sequence(0L, greatest(n - 1, 0L), {max_length}L)")))
        .select("doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(max_length)).alias("length")), "pieces")
    steps = F.greatest(F.ceil(F.col("length") / step), F.lit(1))
    counts = [0] * -(-max_length // step)
    for row in pieces.groupBy(steps.alias("steps")).count().collect():
        counts[row["steps"] - 1] = row["count"]
    padded = F.lit(None).cast("long")
    for length in reversed(best_lengths(counts, n_buckets)):
        padded = F.when(F.col("length") <= length * step, F.lit(length * step).cast("long")).otherwise(padded)
    placed = ordinal_within(pieces.withColumn("padded_length", padded)
                            .withColumn("mixed", F.xxhash64("doc_id", "start")),
                            ["padded_length"], ["mixed", "doc_id", "start"])
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    return placed.select("doc_id", "start", "length", "padded_length",
                         F.floor((F.col("ordinal") - 1) / per_batch).alias("batch"),
                         ((F.col("ordinal") - 1) % per_batch).alias("slot"))


def training_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences in batches of least padding."""
    return pack(token_counts(table(spark, tables_dir, "documents"), tokenizer_path()))
