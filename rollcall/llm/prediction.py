"""The probability of texts under a byte model learned from the corpus.

Prediction by partial matching: a byte is predicted from the ``ORDER`` bytes
before it.  If a context has never been followed by that byte, the model
escapes to the context that is one byte shorter, where all bytes known from the
longer one are excluded.  A context that was followed by ``d`` different bytes
in ``n`` places gives a byte seen ``m`` times ``(2m - 1) / 2n`` and the escape
``d / 2n``; below the empty context all bytes left are equally likely.

The context trie holds the counts of the whole training text.  It is cut into
subtrees by the three nearest bytes, and each task evaluates a few of them; only
the counts of contexts of up to two bytes, at most 2**24 numbers, are sent to
all.  Blocks of documents ask for the contexts and words that they hold, each
once, and get their logarithms back.

Texts are read as tokens: words in lower case (A to Z), then one end.  The model
predicts the words' bytes with one space between words and a line end after the
last.  ``base_score`` is that of a plain word model, for comparison: the sum of
``log10((c + 1) / (N + V + 1))`` over the tokens, with ``c`` a token's count,
``N`` the number of tokens and ``V`` that of different tokens in the training
texts.  Words are told apart by 64-bit hashes.

NULL and empty texts are a single end.  Repeated rows count, and are scored, as
often as they occur.  Without training texts all bytes are equally likely.  An
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import hand_back_memory, id_and_text, table, written
from rollcall.llm.hashing import SPACE, word_hashes

#: Bytes of context, bytes of text that share one request, and bytes handled at a time.
ORDER, BLOCK_BYTES, CHUNK_BYTES = 5, 32_000_000, 1_000_000
#: Context keys that one task evaluates, and the longest contexts whose counts all tasks hold.
TRIE_KEYS, SHORT = 1_000_000, 2
_END, _SPACE, _SYMBOLS = 10, 32, 256
#: Tokens have negative keys, contexts others; this one ends a text.
END_TOKEN = -1
_BLOCK = "block long, doc_id long, learned boolean, text string, key long, n long"


def _token_bytes(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Context keys of all predicted bytes and hashes of all tokens, with the number of each in every text.

    A key holds the byte in its lowest place and the context above it, the
    nearest byte highest.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    gap = SPACE[data]
    after_gap = np.concatenate([[True], gap[:-1]])
    n_words = np.diff(np.cumsum(~gap & after_gap)[ends], prepend=0)
    kept = ~gap | ~after_gap  # each word and the one separator behind it
    kept[ends[n_words == 0]] = True
    sizes = np.diff(np.cumsum(kept)[ends], prepend=0)
    symbols = np.where(gap, _SPACE, data)[kept]
    symbols[np.cumsum(sizes) - 1] = _END

    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(symbols)) + order * (owner + 1)
    stream = np.full(len(symbols) + order * len(texts), _END, np.uint64)
    stream[place] = symbols
    keys = stream[order:].copy()
    for back in range(1, order + 1):
        keys |= stream[order - back:len(stream) - back] << np.uint64(8 * (order + 1 - back))
    tokens = np.zeros(n_words.sum() + len(texts), np.int64)
    tokens[np.cumsum(n_words + 1) - 1] = END_TOKEN
    tokens[tokens == 0] = np.minimum((word_hashes(data.tobytes()) | np.uint64(1 << 63)).view(np.int64), END_TOKEN - 1)
    return keys[place - order].view(np.int64), tokens, sizes, n_words + 1


def _chunks(rows: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    """Rows whose last value is a text, in lists of about ``size`` bytes."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.empty(0, np.int64)
    return keys[firsts], np.add.reduceat(counts, firsts) if len(keys) else counts


def _requests(order: int):
    """A task that passes its texts on as one block and counts what the block holds."""
    names = [c.split()[0] for c in _BLOCK.split(", ")]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.int64()]

    def batch_of(size: int, **columns) -> pa.RecordBatch:
        block = np.full(size, TaskContext.get().partitionId())
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in zip(names, types)], names
        ).set_column(0, "block", pa.array(block, pa.int64()))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i, learned, text.as_py()) for b in batches
                for i, learned, text in zip(b["doc_id"].to_pylist(), b["learned"].to_pylist(), b["text"]))
        found = []
        for chunk in _chunks(rows, CHUNK_BYTES):
            ids, learned, texts = zip(*chunk)
            yield batch_of(len(ids), doc_id=ids, learned=learned, text=texts)
            keys, tokens, n_bytes, n_tokens = _token_bytes([t.encode() for t in texts], order)
            for values, sizes in ((keys, n_bytes), (tokens, n_tokens)):
                counted = np.repeat(learned, sizes)
                for part, weight in ((values[counted], 1), (values[~counted], 0)):
                    distinct, times = np.unique(part, return_counts=True)
                    found.append((distinct, times * weight))
            if len(found) > 32:
                found = [_summed(*zip(*found))]
        if found:
            keys, counts = _summed(*zip(*found))
            for start in range(0, len(keys), 100_000):
                part = slice(start, start + 100_000)
                yield batch_of(len(keys[part]), key=keys[part], n=counts[part])
            del keys, counts
        found.clear()
        hand_back_memory()

    return task


def _shortened(keys: np.ndarray, size: int, order: int) -> np.ndarray:
    """Keys with the nearest ``size`` bytes of their contexts."""
    farther = ((1 << 8 * (order - size)) - 1) << 8
    return keys & ~farther


def trie_chances(keys: np.ndarray, counts: np.ndarray, short: list[tuple[np.ndarray, np.ndarray]], order: int) -> np.ndarray:
    """The probability of each key's byte in its context.

    ``keys`` holds whole subtrees.  ``short`` has the keys and counts of the
    levels nearest the root, beginning with the empty context.
    """
    def places(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(values, wanted), max(len(values) - 1, 0))
        return at, values[at] == wanted if len(values) else np.zeros(len(wanted), bool)

    def looked_up(values: np.ndarray, at: np.ndarray, known: np.ndarray) -> np.ndarray:
        return np.where(known, values[at] if len(values) else 0.0, 0.0)

    learned = counts > 0
    chance, passed, weight_before, level_before = np.full(len(keys), 1 / _SYMBOLS), None, None, None
    for size in range(order + 1):
        nodes, times = short[size] if size < len(short) else _summed(
            [_shortened(keys[learned], size, order)], [counts[learned]])
        weights = 2.0 * times - 1
        contexts, of = np.unique(nodes & ~(_SYMBOLS - 1), return_inverse=True)
        total, different = np.bincount(of, weights, len(contexts)), np.bincount(of, minlength=len(contexts))
        own = _shortened(keys, size, order)
        weight = looked_up(weights, *places(nodes, own))
        context, seen = places(contexts, own & ~(_SYMBOLS - 1))
        if size == 0:
            passed = np.full(len(keys), 1 / max(_SYMBOLS - len(nodes), 1))
        elif len(contexts):
            # What is left of the shorter context without the bytes that this one knows.
            nodes_before, weights_before, contexts_before, total_before, different_before = level_before
            shorter = np.searchsorted(contexts_before, _shortened(contexts, size - 1, order))
            known = np.bincount(of, weights_before[np.searchsorted(nodes_before, _shortened(nodes, size - 1, order))])
            more = different_before[shorter] - different
            left = np.maximum(total_before[shorter] - known + more, 1)
            escaped = np.where(more > 0, more / left, 1.0)
            further = np.where(weight_before > 0, weight_before / left[context], escaped[context] * passed)
            passed = np.where(seen, further, passed)
        all_weight = np.maximum(looked_up(total + different, context, seen), 1)
        here = np.where(weight > 0, weight / all_weight, looked_up(different, context, seen) / all_weight * passed)
        chance = np.where(seen, here, chance)
        weight_before, level_before = weight, (nodes, weights, contexts, total, different)
    return chance


def context_trie(grams: DataFrame, order: int = ORDER, trie_keys: int = TRIE_KEYS) -> DataFrame:
    """``key, log10_p`` for every (context, byte) key, given ``key`` and its training count ``n``.

    A key holds the byte in its lowest place and the context above it, the
    nearest byte highest.  Keys with the count 0 are only asked for.
    """
    size = min(SHORT, order)
    nearest = F.col("key").bitwiseAND(~(((1 << 8 * (order - size)) - 1) << 8))
    rows = grams.where("n > 0").groupBy(nearest.alias("key")).agg(F.sum("n").alias("n")).toArrow()  # at most 2**24 rows
    held = _summed([rows["key"].to_numpy()], [rows["n"].to_numpy()])
    short = [_summed([_shortened(held[0], k, order)], [held[1]]) for k in range(size + 1)]
    shared = grams.sparkSession.sparkContext.broadcast(short)

    def evaluated(subtrees: pa.Table) -> pa.Table:
        keys = subtrees["key"].to_numpy()
        chance = trie_chances(keys, subtrees["n"].to_numpy(), shared.value, order)
        return pa.table({"key": keys, "log10_p": np.log10(chance)})

    n_tasks = max(1, -(-grams.count() // trie_keys))
    subtree = F.shiftright("key", max(8 * (order - SHORT), 8))
    return grams.groupBy(F.pmod(F.xxhash64(subtree), F.lit(n_tasks)).alias("subtrees")).applyInArrow(
        evaluated, "key long, log10_p double")


def _scored(order: int, unknown: float):
    """The sums over each text of one block, given the answers to the block's requests.

    Tokens of a value below ``unknown`` are not in the training texts.
    """
    def task(docs: pa.Table, answers: pa.Table) -> pa.Table:
        asked, values = answers["key"].to_numpy(), answers["value"].to_numpy()
        del answers
        order_of = np.argsort(asked)
        asked, values = asked[order_of], values[order_of]
        del order_of
        out = []
        rows = ((i, text.as_py()) for i, text in zip(docs["doc_id"].to_pylist(), docs["text"]))
        for chunk in _chunks(rows, CHUNK_BYTES):
            ids, texts = zip(*chunk)
            keys, tokens, n_bytes, n_tokens = _token_bytes([t.encode() for t in texts], order)
            first_token = np.cumsum(n_tokens) - n_tokens
            base = values[np.searchsorted(asked, tokens)]
            out.append(pa.table({
                "doc_id": pa.array(ids, pa.int64()), "n_tokens": n_tokens.astype(np.int64),
                "n_known": np.add.reduceat((base > unknown).astype(np.int64), first_token),
                "base_score": np.add.reduceat(base, first_token),
                "score": np.add.reduceat(values[np.searchsorted(asked, keys)], np.cumsum(n_bytes) - n_bytes)}))
        del asked, values
        hand_back_memory()
        return pa.concat_tables(out)

    return task


def score_texts(docs: DataFrame, learned: Column | None = None, order: int = ORDER, block_bytes: int = BLOCK_BYTES,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    The model learns from the rows where ``learned``, a condition on
    ``doc_id`` and ``text``, is true; by default from all.  ``order`` may be 6
    at most.  Scores are base-10 logarithms.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn(
        "learned", F.coalesce(F.lit(True) if learned is None else learned, F.lit(False)))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = written(texts.select("doc_id", "learned", "text").coalesce(max(1, -(-n_bytes // block_bytes)))
                     .mapInArrow(_requests(order), _BLOCK), "blocks", "zstd")
    asked = blocks.where("key IS NOT NULL").select(F.col("block").alias("of_block"), "key", "n")
    totals = written(asked.groupBy("key").agg(F.sum("n").alias("n")), "counts", "zstd")
    words, grams = totals.where("key < 0"), totals.where("key >= 0")
    train_tokens, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    all_tokens = float(train_tokens + different + 1)
    answers = words.select("key", F.log10((F.col("n") + 1) / all_tokens).alias("value")).unionByName(
        context_trie(grams, order).withColumnRenamed("log10_p", "value"))
    unknown = math.log10(1.5 / all_tokens)
    scored = (blocks.where("key IS NULL").select("block", "doc_id", "text").groupBy("block")
              .cogroup(asked.drop("n").join(answers, "key").groupBy("of_block"))
              .applyInArrow(lambda d, a: _scored(order, unknown)(d, a),
                            "doc_id long, n_tokens long, n_known long, base_score double, score double"))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a byte model and a word model of the other documents."""
    scored = score_texts(table(spark, tables_dir, "documents"), ~is_held_out(F.col("doc_id")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
