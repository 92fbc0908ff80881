"""Groups of documents that share at least 80 % of their five-word shingles.

An exact set-similarity join.  It never forms all pairs, loses no link between
different texts, and finds a document's group in these steps:

1. Documents with the same shingle set form one class, whatever their number.
2. A class can only have a partner if at most a fifth of its shingles are found
   nowhere else.  Shingles below a bound of the hash range are gathered by
   value to see which occur in a single class; that many lone shingles rule
   most classes out for certain.  Small sets use a wider range, and the range
   narrows with size, so a partner, which is at most a quarter larger, has all
   shingles that this test counts.
3. Of the classes left, partners share a shingle among the rarest fifth of
   each.  These shingles connect classes to candidate groups.
4. Each candidate group is joined with matrix products
   (:mod:`rollcall.llm.prefix_tree`).  Groups too large for one task are cut
   into blocks: each block is joined with itself and one common set, and then
   the sets outside the group's largest component meet all blocks.

Words are lower-cased (A to Z) and separated by ASCII white space.  A text of
one to four words is a single shingle.  NULL, empty and wordless texts have no
shingles and form no links.  Repeated rows get a row each; a group is named by
its smallest non-NULL document id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.common import connected_components, hand_back_memory, id_and_text, table, with_text_key, written
from rollcall.llm.hashing import shingle_set
from rollcall.llm.prefix_tree import similar_links

#: Bytes of text whose shingles one task compares, and shingles that one task joins.
TEXT_PER_BUCKET, TREE_SHINGLES = 64_000_000, 3_000_000
#: Shingles gathered before they are passed on.
_FLUSH = 1_000_000
_SIGNATURE = ("doc_id long, text_key long, set_key long, n_shingles long, n_tested long, n_shared long, "
              "bucket long, owners binary, sizes binary, shingles binary")


def _tested_below(size: float) -> np.uint64:
    """The bound of the hash range in which sets of ``size`` shingles are compared."""
    return np.uint64(min(2**64 - 1, int((0.3 + 2 / max(size, 1) ** 0.5) * 2**64)))


def _set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for a set: its hashes, mixed by position, in one sum."""
    places = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (shingles ^ places) * np.uint64(0xBF58476D1CE4E5B9)
    return int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64).astype(np.int64)) or 1


def _signatures(bits: int):
    """A task that turns texts into document rows and, for each hash bucket, the shingles to compare.

    Shingles that several sets of one task share are settled there and passed
    on once without an owner (key 0), so a passage in very many documents
    reaches its bucket once from each task.
    """
    columns = [c.split()[0] for c in _SIGNATURE.split(", ")]

    def flush(sets: dict[int, np.ndarray], docs: list[tuple]) -> pa.RecordBatch:
        keys = np.array(list(sets), np.int64)
        limits = [_tested_below(len(s)) for s in sets.values()]
        parts = [s[:np.searchsorted(s, limit)] for s, limit in zip(sets.values(), limits)]
        owner = np.repeat(np.arange(len(keys)), [len(p) for p in parts])
        flat = np.concatenate([np.empty(0, np.uint64), *parts])
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        new = np.ones(len(flat), bool)
        new[1:] = flat[1:] != flat[:-1]
        run = np.cumsum(new) - 1
        times = np.bincount(run) if len(run) else run
        shared = np.bincount(owner[times[run] > 1], minlength=len(keys)) if len(run) else np.zeros(len(keys), int)
        flat, owner = flat[new], np.where(times[run[new]] > 1, -1, owner[new]) if len(run) else owner
        bucket = (flat >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(flat), np.int64)
        low = ((flat << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
        rows, seen = [], set()
        at = {key: i for i, key in enumerate(sets)}
        for doc_id, text_key, key, size in docs:
            i = at.get(key)
            own = key is not None and key not in seen
            seen.add(key)
            # Only shingles that a partner a quarter larger would also show count as tested.
            tested = int(np.searchsorted(sets[key], _tested_below(1.25 * size + 1))) if own else 0
            rows.append((doc_id, text_key, key, size, tested, int(shared[i]) if own else 0, None, None, None, None))
        order = np.lexsort((owner, bucket))
        bucket, owner, low = bucket[order], owner[order], low[order]
        for piece in np.split(np.arange(len(bucket)), np.flatnonzero(np.diff(bucket)) + 1):
            if len(piece):
                owners, sizes = np.unique(owner[piece], return_counts=True)
                named = np.where(owners < 0, 0, keys[owners])
                rows.append((None,) * 6 + (int(bucket[piece[0]]), named.tobytes(), sizes.astype(np.uint32).tobytes(),
                                           low[piece].tobytes()))
        types = [pa.int64()] * 7 + [pa.binary()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, docs, held = {}, [], 0
        for batch in batches:
            for doc_id, text_key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
                shingles = shingle_set(text.as_py().encode().lower())
                key = _set_key(shingles) if len(shingles) else None
                docs.append((doc_id, text_key, key, len(shingles)))
                if key is not None and key not in sets:
                    sets[key] = shingles
                    held += len(shingles)
                if held >= _FLUSH:
                    yield flush(sets, docs)
                    sets, docs, held = {}, [], 0
                    hand_back_memory()
        if docs:
            yield flush(sets, docs)
        del sets, docs
        hand_back_memory()

    return task


def _shared_in_bucket(bucket: pa.Table) -> pa.Table:
    """For each set, how many of its shingles in one bucket other sets have too."""
    def joined(name, dtype):
        return np.concatenate([np.frombuffer(b.as_py(), dtype) for b in bucket[name]])

    owner = np.repeat(joined("owners", np.int64), joined("sizes", np.uint32))
    shingles = joined("shingles", np.uint32)
    order = np.lexsort((owner, shingles))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    owner, shingles = owner[new], shingles[new]  # one entry for each set and shingle
    more = np.zeros(len(owner), bool)
    more[1:] = shingles[1:] == shingles[:-1]
    more[:-1] |= more[1:]
    # An entry without owner stands for several sets, so it makes any other entry shared.
    keys, counts = np.unique(owner[more & (owner != 0)], return_counts=True)
    del owner, shingles, order, new, more
    hand_back_memory()
    return pa.table({"set_key": keys, "n_shared": counts.astype(np.int64)})


def _tree_links(group: pa.Table) -> pa.Table:
    """The similarity links that connect the sets of one group."""
    keys = group["set_key"].to_numpy()
    shingles = group["shingles"].combine_chunks()
    sets = np.split(shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())[:-1])
    stored = group["stored"].to_numpy() if "stored" in group.column_names else None
    known = group["component"].to_numpy() if "component" in group.column_names else keys
    links = np.array(similar_links(sets, known, stored), np.int64).reshape(-1, 2)
    if len(shingles.flatten()) > 100_000:
        del sets
        hand_back_memory()
    return pa.table({"a": keys[links[:, 0]], "b": keys[links[:, 1]]})


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """``set_key, candidate``: sets that share one of their rarest shingles have the same candidate."""
    each = sets.select("set_key", "n_shingles", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("times"), F.min("set_key").alias("first")).where("times > 1")
    found = each.join(common, "shingle")
    within = Window.partitionBy("set_key")
    # Lone shingles are the rarest of all, then come the shared ones by their number of sets.
    position = F.row_number().over(within.orderBy("times", "shingle")) + F.col("n_shingles") - F.count("*").over(within)
    rarest = found.withColumn("position", position).where("5 * (position - 1) <= n_shingles")
    return connected_components(rarest.select(F.col("set_key").alias("a"), F.col("first").alias("b")).distinct()).select(
        F.col("node").alias("set_key"), F.col("component").alias("candidate"))


def _links(sets: DataFrame, tree_shingles: int) -> DataFrame:
    """``a, b`` links that connect all similar sets."""
    grouped = written(sets.join(_candidate_groups(sets), "set_key"), "candidates")
    sizes = grouped.groupBy("candidate").agg(
        F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / tree_shingles).alias("n_blocks"),
        F.min("set_key").alias("common")).where("n > 1")
    placed = grouped.join(sizes, "candidate").withColumn("block", F.pmod(F.xxhash64("set_key"), "n_blocks"))
    everywhere = (F.col("set_key") == F.col("common")) & (F.col("n_blocks") > 1)
    own = placed.withColumn("block", F.explode(F.when(everywhere, F.expr("sequence(0L, n_blocks - 1)"))
                                               .otherwise(F.array("block"))))
    schema = "a long, b long"
    links = written(own.groupBy("candidate", "block").applyInArrow(lambda g: _tree_links(g), schema), "set-links")
    large = placed.where("n_blocks > 1")
    if large.isEmpty():
        return links
    # Sets outside the largest component of a large group may still have links across blocks.
    known = connected_components(links)
    labelled = written(large.join(known.select(F.col("node").alias("set_key"), "component"), "set_key", "left")
                       .withColumn("component", F.coalesce("component", "set_key")), "blocks")
    largest = (labelled.groupBy("candidate", "component").agg(F.count("*").alias("n"))
               .groupBy("candidate").agg(F.max(F.struct("n", "component"))["component"].alias("largest")))
    apart = labelled.join(largest, "candidate").where("component <> largest")
    counts = apart.groupBy("candidate").agg(F.ceil(F.sum("n_shingles") / tree_shingles).alias("n_apart"))
    columns = ["candidate", "set_key", "shingles", "component", "stored", "stored_block", "block"]
    stored = (apart.join(counts, "candidate").withColumn("stored", F.lit(True))
              .withColumn("stored_block", F.pmod(F.xxhash64("set_key", F.lit(1)), "n_apart"))
              .withColumn("block", F.explode(F.expr("sequence(0L, n_blocks - 1)"))).select(columns))
    probing = (labelled.join(counts, "candidate").withColumn("stored", F.lit(False))
               .withColumn("stored_block", F.explode(F.expr("sequence(0L, n_apart - 1)"))).select(columns))
    across = stored.unionByName(probing).groupBy("candidate", "stored_block", "block").applyInArrow(
        lambda g: _tree_links(g), schema)
    return links.unionByName(written(across, "set-links"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, text_per_bucket: int, tree_shingles: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, component`` for every row; no component without shingles."""
    texts = id_and_text(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(32, max(0, (n_bytes // text_per_bucket).bit_length()))
    signed = written(texts.mapInArrow(_signatures(bits), _SIGNATURE), "signatures")
    rows = signed.where("bucket IS NULL").select("doc_id", "text_key", "set_key", "n_shingles", "n_tested", "n_shared")

    elsewhere = signed.where("bucket IS NOT NULL").select("bucket", "owners", "sizes", "shingles").groupBy(
        "bucket").applyInArrow(_shared_in_bucket, "set_key long, n_shared long")
    own = rows.where("set_key IS NOT NULL").select("set_key", "n_shingles", "n_tested", "n_shared",
                                                   F.struct("doc_id", "text_key").alias("of"))
    others = elsewhere.select("set_key", F.lit(None).cast("long").alias("n_shingles"),
                              F.lit(None).cast("long").alias("n_tested"), "n_shared",
                              F.lit(None).cast("struct<doc_id:long,text_key:long>").alias("of"))
    classes = own.unionByName(others).groupBy("set_key").agg(
        F.max("n_shingles").alias("n_shingles"), F.max("n_tested").alias("n_tested"),
        F.sum("n_shared").alias("n_shared"), F.min("of").alias("of"))
    hopeful = classes.where("5 * (n_tested - n_shared) <= n_shingles").select(
        "of.doc_id", "of.text_key", "set_key")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py().encode().lower()).view(np.int64) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["set_key"], pa.array([len(f) for f in found], pa.int64()),
                                              pa.array(found, pa.list_(pa.int64()))],
                                             ["set_key", "n_shingles", "shingles"])

    chosen = texts.alias("t").join(hopeful.alias("h"), F.expr("t.doc_id <=> h.doc_id AND t.text_key = h.text_key"))
    sets = written(chosen.select("set_key", "text").mapInArrow(
        sets_of, "set_key long, n_shingles long, shingles array<long>").dropDuplicates(["set_key"]), "sets")

    linked = connected_components(_links(sets, tree_shingles))
    return rows.join(linked.select(F.col("node").alias("set_key"), "component"), "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "set_key").alias("component"))


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 text_per_bucket: int = TEXT_PER_BUCKET, tree_shingles: int = TREE_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row."""
    rows = _grouped(docs, id_col, text_col, text_per_bucket, tree_shingles)
    least = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             text_per_bucket: int = TEXT_PER_BUCKET, tree_shingles: int = TREE_SHINGLES) -> DataFrame:
    """One row of ``docs``, all columns as they are, of each group: that of the smallest id.

    Documents without words are in no group and stay; rows that repeat both
    id and text count as one document.
    """
    rows = _grouped(docs, id_col, text_col, text_per_bucket, tree_shingles)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("kept")
    kept = rows.where("component IS NOT NULL").groupBy("component").agg(first).select("kept.doc_id", "kept.text_key")
    kept = kept.unionByName(rows.where("component IS NULL").select("doc_id", "text_key"))
    keys = kept.select(F.xxhash64("doc_id", "text_key").alias("text_key_")).distinct()
    keyed = with_text_key(docs, lambda text: F.xxhash64(F.col(id_col).cast("long"), F.xxhash64(text)), text_col)
    return keyed.join(keys, "text_key_", "left_semi").dropDuplicates(["text_key_"]).select(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return join_similar(table(spark, tables_dir, "documents"))
