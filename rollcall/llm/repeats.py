"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of ``depth`` bytes (200) that also starts
anywhere else, in the same document or another one; strings are judged on the
input, overlaps count, and no string crosses two documents.

The suffixes are sorted bucket by bucket, and only those that can repeat:

1. Every string has an anchor, a position chosen by its content
   (:func:`rollcall.llm.suffixes.anchors`), so equal strings have equal anchor
   hashes.  An anchor that occurs once rules out all strings it serves.
2. For each anchor that occurs again, the bytes of the strings it serves form
   a context.  Equal contexts are counted before they are shuffled and kept
   once, however many documents share a passage.
3. Buckets of contexts are sorted with a difference cover
   (:func:`rollcall.llm.suffixes.repeated_starts`), which finds the strings
   that different contexts share.  An anchor with too many different contexts
   for one task compares its strings by a key of each instead.

NULL texts are empty.  Repeated rows count as copies of each other, so both
lose all of a text of 200 bytes or more.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import hand_back_memory, id_and_text, table, with_text_key, written
from rollcall.llm.suffixes import anchors, repeated_starts

DEPTH = 200
#: Bytes of text whose anchors, and bytes of contexts whose suffixes, one task compares.
TEXT_PER_BUCKET, CONTEXTS_PER_BUCKET = 32_000_000, 2_000_000
#: Different contexts of one anchor that are sorted in its bucket.
CONTEXTS_PER_ANCHOR = 2000
_FLUSH = 500_000
_FOUND = "text_key long, places array<int>"
_ANCHORS = f"bucket long, keys binary, sizes binary, hashes binary, positions binary, {_FOUND}"


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """The first index of each run of equal values."""
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])) if len(
        sorted_values) else np.empty(0, np.int64)


def _by_text(keys: np.ndarray, places: np.ndarray) -> tuple[list[int], list[list[int]]]:
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    firsts = _runs(keys)
    return keys[firsts].tolist(), [p.tolist() for p in np.split(places, firsts[1:])] if len(firsts) else []


def _anchor_rows(bits: int, depth: int):
    """A task that settles the anchors repeated within it and passes one of each on to its bucket."""
    names = [c.split()[0] for c in _ANCHORS.split(", ")]
    types = [pa.int64()] + [pa.binary()] * 4 + [pa.int64(), pa.list_(pa.int32())]

    def flush(keys: list[int], found: list[tuple]) -> pa.RecordBatch:
        hashes = np.concatenate([f[1] for f in found])
        owner = np.repeat(np.array(keys, np.int64), [len(f[1]) for f in found])
        position = np.concatenate([f[0] for f in found]).astype(np.int32)
        order = np.argsort(hashes, kind="stable")
        hashes, owner, position = hashes[order], owner[order], position[order]
        firsts = _runs(hashes)
        times = np.diff(np.append(firsts, len(hashes)))
        again = np.repeat(times > 1, times)
        rows = [(None,) * 5 + r for r in zip(*_by_text(owner[again], position[again]))]
        # An anchor settled here is passed on without its text: position -1.
        hashes, owner, position = hashes[firsts], np.where(times > 1, 0, owner[firsts]), np.where(
            times > 1, -1, position[firsts]).astype(np.int32)
        bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
        low = ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
        order = np.lexsort((owner, bucket))
        for part in np.split(order, _runs(bucket[order])[1:]):
            if len(part):
                owners, sizes = np.unique(owner[part], return_counts=True)
                rows.append((int(bucket[part[0]]), owners.tobytes(), sizes.astype(np.uint32).tobytes(),
                             low[part].tobytes(), position[part].tobytes(), None, None))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found, held = {}, [], 0
        for batch in batches:
            for key, text in zip(batch["text_key"].to_pylist(), batch["text"]):
                if key in seen:
                    continue
                at, hashes, _ = anchors(text.as_py().encode(), depth)
                if len(at):
                    seen[key] = True
                    found.append((at, hashes))
                    held += len(at)
                if held >= _FLUSH:
                    yield flush(list(seen), found)
                    seen, found, held = {}, [], 0
                    hand_back_memory()
        if found:
            yield flush(list(seen), found)
        del seen, found
        hand_back_memory()

    return task


def _repeated_anchors(bucket: pa.Table) -> pa.Table:
    """The anchors of one bucket that occur more than once, by text."""
    def joined(name, dtype):
        return np.concatenate([np.frombuffer(b.as_py(), dtype) for b in bucket[name]])

    owner = np.repeat(joined("keys", np.int64), joined("sizes", np.uint32))
    hashes, position = joined("hashes", np.uint32), joined("positions", np.int32)
    order = np.lexsort((position, owner, hashes))
    owner, hashes, position = owner[order], hashes[order], position[order]
    # Copies of one text in several tasks bring the same anchor again; that is no repeat.
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]) | (position[1:] != position[:-1])
    owner, hashes, position = owner[new], hashes[new], position[new]
    firsts = _runs(hashes)
    times = np.diff(np.append(firsts, len(hashes)))
    # One settled entry means at least two texts.
    settled = np.logical_or.reduceat(position < 0, firsts) if len(firsts) else np.empty(0, bool)
    again = np.repeat((times > 1) | settled, times) & (position >= 0)
    keys, places = _by_text(owner[again], position[again])
    del owner, hashes, position, order, new, settled, again
    hand_back_memory()
    return pa.table({"text_key": pa.array(keys, pa.int64()), "places": pa.array(places, pa.list_(pa.int32()))})


def _contexts_of(text: bytes, places: list[int], depth: int) -> Iterator[tuple[int, int, bytes, int]]:
    """Anchor hash, key, bytes and first start of each context at the given anchor positions."""
    at, hashes, firsts = anchors(text, depth)
    wanted = np.isin(at, places)
    ends = np.append(firsts[1:], len(text) - depth + 1)
    for anchor, first, end in zip(hashes[wanted].view(np.int64).tolist(), firsts[wanted].tolist(), ends[wanted].tolist()):
        context = text[first:end - 1 + depth]
        yield anchor, int.from_bytes(hashlib.blake2b(context, digest_size=8).digest(), "little", signed=True), context, first


def _context_tasks(depth: int):
    """Two tasks over ``text_key, text, places``: distinct contexts with their count, and where contexts stand."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held):
            return pa.RecordBatch.from_arrays(
                [pa.array([v[0] for v in held.values()], pa.int64()), pa.array(list(held), pa.int64()),
                 pa.array([v[1] for v in held.values()], pa.binary()), pa.array([v[2] for v in held.values()], pa.int64())],
                ["anchor", "context_key", "context", "times"])

        held = {}
        for batch in batches:
            for text, places in zip(batch["text"], batch["places"]):
                for anchor, key, context, _ in _contexts_of(text.as_py().encode(), places.as_py(), depth):
                    if key in held:
                        held[key][2] += 1
                    else:
                        held[key] = [anchor, context, 1]
                if len(held) > 50_000:
                    yield flush(held)
                    held = {}
                    hand_back_memory()
        if held:
            yield flush(held)
        del held
        hand_back_memory()

    def standings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(text_key, key, first)
                    for text_key, text, places in zip(batch["text_key"].to_pylist(), batch["text"], batch["places"])
                    for _, key, _, first in _contexts_of(text.as_py().encode(), places.as_py(), depth)]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["text_key", "context_key", "first"])

    return contexts, standings


def _spans(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).view(np.int8))).tolist()
    return [{"from": a, "to": b} for a, b in zip(edges[::2], edges[1::2])]


_REPEATED = "context_key long, starts array<struct<from:long,to:long>>"
_SPAN_LIST = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))


def _sorted_bucket(depth: int):
    """The repeated starts of each context in one bucket, as half-open ranges."""
    def task(bucket: pa.Table) -> pa.Table:
        times, anchor = bucket["times"].to_numpy(), bucket["anchor"].to_numpy()
        contexts = [c.as_py() for c in bucket["context"]]
        _, which, n = np.unique(anchor, return_inverse=True, return_counts=True)
        flags = [np.full(len(c) - depth + 1, t > 1) for c, t in zip(contexts, times)]
        shared = np.flatnonzero(n[which] > 1).tolist()
        if shared:
            data = np.frombuffer(b"".join(contexts[i] for i in shared), np.uint8)
            bases = np.concatenate([[0], np.cumsum([len(contexts[i]) for i in shared])[:-1]])
            starts = np.concatenate([base + np.arange(len(flags[i])) for base, i in zip(bases, shared)])
            found = np.split(repeated_starts(data, starts, depth), np.cumsum([len(flags[i]) for i in shared])[:-1])
            for i, more in zip(shared, found):
                flags[i] |= more
        spans = [_spans(f) for f in flags]
        kept = [i for i, s in enumerate(spans) if s]
        return pa.table({"context_key": bucket["context_key"].take(pa.array(kept, pa.int64())),
                         "starts": pa.array([spans[i] for i in kept], _SPAN_LIST)})

    return task


def _string_keys(depth: int):
    """A key for each string of each context, for anchors with too many contexts for one task."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, context, times in zip(batch["context_key"].to_pylist(), batch["context"], batch["times"].to_pylist()):
                text = context.as_py()
                keys = [hashlib.blake2b(text[i:i + depth], digest_size=16).digest() for i in range(len(text) - depth + 1)]
                n = len(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array(keys, pa.binary()),
                     pa.array([times] * n, pa.int64())], ["context_key", "start", "string_key", "times"])

    return task


def _cut(depth: int):
    """The digest of each text without its repeated strings."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text_key, text, ranges in zip(batch["text_key"].to_pylist(), batch["text"], batch["ranges"].to_pylist()):
                data, kept, removed, n_spans, end = text.as_py().encode(), [], 0, 0, 0
                for start, stop in sorted((r["from"], r["to"] - 1 + depth) for r in ranges):
                    if start > end or not n_spans:
                        kept.append(data[end:start])
                        n_spans += 1
                        end = start
                    removed += max(0, stop - end)
                    end = max(end, stop)
                kept.append(data[end:])
                rest = b"".join(kept)
                rows.append((text_key, removed, n_spans, hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)],
                ["text_key", "n_removed", "n_spans", "kept_sha256", "kept"])

    return task


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.sha2(text, 256))


def _judged_texts(docs: DataFrame, depth: int, id_col: str, text_col: str, text_per_bucket: int,
                  contexts_per_bucket: int, contexts_per_anchor: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows' sizes and digests, the number of copies of each text, and what is left of texts that are cut."""
    texts = id_and_text(docs, id_col, text_col).withColumn("sha256", F.sha2("text", 256)).withColumn(
        "text_key", F.xxhash64("sha256"))
    rows = written(texts.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"), "sha256"),
                   "text-digests")
    copies = rows.groupBy("text_key").agg(F.count("*").alias("copies"), F.min(F.struct(
        F.col("doc_id").isNotNull().alias("named"), "doc_id")).alias("of"))
    n_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(32, (n_bytes // text_per_bucket).bit_length())

    found = written(texts.where(F.octet_length("text") >= depth).select("text_key", "text")
                    .mapInArrow(_anchor_rows(bits, depth), _ANCHORS), "anchors")
    elsewhere = found.where("bucket IS NOT NULL").select("bucket", "keys", "sizes", "hashes", "positions").groupBy(
        "bucket").applyInArrow(_repeated_anchors, _FOUND)
    places = (found.where("bucket IS NULL").select("text_key", "places").unionByName(elsewhere)
              .groupBy("text_key").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))
    chosen = places.join(copies, "text_key").select("text_key", "places", "copies", F.col("of.doc_id").alias("of_id"))
    # One text of each class of copies is searched; fully repeated rows may bring it twice, which changes nothing.
    searched = written(texts.select("doc_id", "text_key", "text").alias("t").join(
        chosen.alias("c"), F.expr("t.text_key = c.text_key AND t.doc_id <=> c.of_id")).select(
        "t.text_key", "text", "places", "copies"), "searched")

    contexts, standings = _context_tasks(depth)
    distinct = written(searched.select("text", "places").mapInArrow(
        contexts, "anchor long, context_key long, context binary, times long")
        .groupBy("anchor", "context_key").agg(F.first("context").alias("context"), F.sum("times").alias("times")), "contexts")
    per_anchor = distinct.groupBy("anchor").agg(F.count("*").alias("n"))
    crowded = per_anchor.where(F.col("n") > contexts_per_anchor).select("anchor")
    total = distinct.agg(F.sum(F.octet_length("context"))).first()[0] or 0
    n_buckets = max(1, -(-total // contexts_per_bucket))
    repeated = (distinct.join(crowded, "anchor", "left_anti")
                .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n_buckets)).alias("bucket"))
                .applyInArrow(lambda t: _sorted_bucket(depth)(t), _REPEATED))
    strings = distinct.join(crowded, "anchor", "left_semi").select("context_key", "context", "times").mapInArrow(
        _string_keys(depth), "context_key long, start long, string_key binary, times long")
    again = strings.groupBy("string_key").agg(F.sum("times").alias("n")).where("n > 1").select("string_key")
    repeated = written(repeated.unionByName(strings.join(again, "string_key").groupBy("context_key").agg(
        F.collect_list(F.struct(F.col("start").alias("from"), (F.col("start") + 1).alias("to"))).alias("starts"))), "repeated")

    standing = searched.where("copies = 1").select("text_key", "text", "places").mapInArrow(
        standings, "text_key long, context_key long, first long")
    ranges = standing.join(repeated, "context_key").groupBy("text_key").agg(F.flatten(F.collect_list(F.transform(
        "starts", lambda s: F.struct((s["from"] + F.col("first")).alias("from"), (s["to"] + F.col("first")).alias("to"))
    ))).alias("ranges"))
    cut = searched.where("copies = 1").select("text_key", "text").join(ranges, "text_key").mapInArrow(
        _cut(depth), "text_key long, n_removed long, n_spans long, kept_sha256 string, kept string")

    return rows, copies.select("text_key", "copies"), cut


def remove_repeats(docs: DataFrame, depth: int = DEPTH, id_col: str = "doc_id", text_col: str = "text",
                   text_per_bucket: int = TEXT_PER_BUCKET, contexts_per_bucket: int = CONTEXTS_PER_BUCKET,
                   contexts_per_anchor: int = CONTEXTS_PER_ANCHOR) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row."""
    rows, copies, cut = _judged_texts(docs, depth, id_col, text_col, text_per_bucket, contexts_per_bucket,
                                      contexts_per_anchor)
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= depth)
    return rows.join(copies, "text_key").join(cut.drop("kept"), "text_key", "left").select(
        "doc_id", "n_bytes",
        F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"))


def without_repeats(docs: DataFrame, depth: int = DEPTH, id_col: str = "doc_id", text_col: str = "text",
                    text_per_bucket: int = TEXT_PER_BUCKET, contexts_per_bucket: int = CONTEXTS_PER_BUCKET,
                    contexts_per_anchor: int = CONTEXTS_PER_ANCHOR) -> DataFrame:
    """``docs`` with the repeated strings cut out of the text; rows that lose all of it go.

    Characters of which a cut leaves only some bytes go too.  Other columns
    stay as they are.
    """
    rows, copies, cut = _judged_texts(docs, depth, id_col, text_col, text_per_bucket, contexts_per_bucket,
                                      contexts_per_anchor)
    whole = rows.where(F.col("n_bytes") >= depth).select("text_key").distinct().join(
        copies.where("copies > 1"), "text_key").select("text_key", F.lit("").alias("kept"))
    changed = cut.select("text_key", "kept").unionByName(whole).withColumnRenamed(
        "text_key", "text_key_").withColumnRenamed("kept", "kept_")
    joined = with_text_key(docs, _text_key, text_col).join(changed, "text_key_", "left")
    return joined.where("kept_ IS NULL OR kept_ <> ''").select(
        *[F.coalesce("kept_", text_col).alias(c) if c == text_col else F.col(c) for c in docs.columns])


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to strings of 200 bytes that occur again."""
    return remove_repeats(table(spark, tables_dir, "documents"))
