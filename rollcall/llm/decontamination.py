"""Documents that hold an item of a benchmark.

A document leaks an item when some window of the item's length in words is
similar to it.  The similarity is the weight of the shared five-word shingles
over that of all, at least 0.8.  A shingle of the item weighs 1 over the number
of items that hold it, any other one weighs 1.  A window may reach over either
end of the document, so items that are cut off there are found too; only its
words inside the document count.  No similar window is missed:

1. The heaviest shingles of an item are its anchors, as many as it takes for
   the others to weigh less than 0.8 of the item.  Every similar window holds
   one of them.
2. Around each anchor found in a document, the stretch that its windows cover
   has to hold 0.8 of the item's weight.
3. In the stretches that do, the similarity of every window is computed.

Everything is DataFrame expressions.  Words are lower-cased and separated by
ASCII white space.  Copies of a text are searched once.  NULL, empty and shorter
texts leak nothing; items of fewer than five words, NULL ones included, are too
short to tell a leak from ordinary language and are left out; repeated items
report under their smallest id; repeated rows of a document are reported once
each.  Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.common import WORD_BREAKS, id_and_text, table, with_text_key, written

SIMILARITY = 0.8
#: Allowance for the rounding of added weights.
ROUNDING = 1e-9
#: Shingles of a benchmark that is sent to every executor; a larger one is shuffled.
BROADCAST_SHINGLES = 1_000_000


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), WORD_BREAKS), lambda w: w != "")


def shingles_of(words: str) -> Column:
    """The hash of each five-word shingle of a column of words, in order.

    The words must be a column of their own: an expression would be computed
    again for every shingle.
    """
    words = F.col(words)
    starts = F.when(F.size(words) >= 5, F.sequence(F.lit(1), F.size(words) - 4)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(5)]))


def _weight_of(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0.0), lambda total, s: total + s["weight"])


def _prepared_items(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item_key, item_id, n_words, shingles, total``: the weighted shingles, heaviest first, and their sum."""
    worded = items.select(F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("words")).where(
        F.size("words") >= 5).groupBy("words").agg(F.min("item_id").alias("item_id"))
    each = worded.select("item_id", F.size("words").alias("n_words"), F.xxhash64("words").alias("item_key"),
                         F.explode(F.array_distinct(shingles_of("words"))).alias("shingle"))
    weight = each.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    return each.join(weight, "shingle").groupBy("item_key").agg(
        F.first("item_id").alias("item_id"), F.first("n_words").alias("n_words"),
        F.sort_array(F.collect_list(F.struct("weight", "shingle")), asc=False).alias("shingles")).withColumn(
        "total", _weight_of(F.col("shingles")))


def _anchors(prepared: DataFrame, similarity: float) -> DataFrame:
    """``shingle, item_key, n_words``: the heaviest shingles, one of which every similar window holds."""
    heavier = Window.partitionBy("item_key").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (prepared.select("item_key", "n_words", "total", F.posexplode("shingles").alias("place", "s"))
            .withColumn("before", F.coalesce(F.sum("s.weight").over(heavier), F.lit(0.0)))
            .where(F.col("before") <= (1 - similarity + 2 * ROUNDING) * F.col("total"))
            .select("s.shingle", "item_key", "n_words"))


def _window_similarities(stretches: DataFrame) -> DataFrame:
    """``text_key, item_id, start, n_words, similarity`` of every window that starts in a stretch's first ``n_words`` words.

    Of a shingle that a window holds several times, the last one counts.
    """
    weights = F.map_from_entries(F.transform("shingles", lambda s: F.struct(s["shingle"], s["weight"])))
    marked = stretches.withColumn("weights", weights).withColumn("marks", F.transform("found", lambda s, i: F.struct(
        F.try_element_at("weights", s).alias("weight"),
        F.array_position(F.slice("found", i + 2, F.col("n_words")), s).alias("gap"), i.alias("place"))))

    def judged(start: Column) -> Column:
        first = F.greatest(start, F.lit(0)) - F.col("origin")
        last = start + F.col("n_words") - 5 - F.col("origin")
        single = F.filter(F.slice("marks", first + 1, F.greatest(last - first + 1, F.lit(0))),
                          lambda m: (m["gap"] == 0) | (m["place"] + m["gap"] > last))
        shared = F.aggregate(single, F.lit(0.0), lambda total, m: total + F.coalesce(m["weight"], F.lit(0.0)))
        others = F.aggregate(single, F.lit(0), lambda total, m: total + F.when(m["weight"].isNull(), 1).otherwise(0))
        return F.struct(start.alias("start"), F.round(shared / (F.col("total") + others), 12).alias("similarity"))

    starts = F.sequence(F.col("first"), F.col("first") + F.col("n_words") - 1)
    begin, end = F.greatest("w.start", F.lit(0)), F.least(F.col("w.start") + F.col("n_words"), F.col("length"))
    return marked.select("text_key", "item_id", "n_words", "length", F.explode(F.transform(starts, judged)).alias("w")).select(
        "text_key", "item_id", begin.alias("start"), (end - begin).alias("n_words"), "w.similarity")


def _leaking_texts(texts: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """``text_key, item_id, best``: the best window of each distinct text and leaked item."""
    prepared = written(_prepared_items(items, "item_id", "text"), "items")
    small = (prepared.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= BROADCAST_SHINGLES

    def bounded(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    placed = (texts.select("doc_id", "text_key", words_of(F.col("text")).alias("words"))
              .select("doc_id", "text_key", F.posexplode(shingles_of("words")).alias("at", "shingle")))
    # The windows that hold an anchor start in one or two cells of n_words words each.
    cells = F.sequence(F.floor((F.col("at") - F.col("n_words") + 5) / F.col("n_words")).cast("int"),
                       F.floor(F.col("at") / F.col("n_words")).cast("int"))
    hits = written(placed.join(bounded(_anchors(prepared, similarity)), "shingle")
                   .select("doc_id", "text_key", "item_key", "n_words", F.explode(cells).alias("cell")).distinct()
                   .select("doc_id", "text_key", F.struct("item_key", "n_words", (F.col("cell") * F.col("n_words")).alias("first"))
                           .alias("cell")), "hits")
    searched = hits.groupBy("text_key").agg(F.collect_set("cell").alias("cells"), F.min("doc_id").alias("of_id"))
    found = texts.alias("t").join(searched.alias("s"), F.expr("t.text_key = s.text_key AND t.doc_id <=> s.of_id"))

    def stretch(cell: Column) -> Column:
        origin = F.greatest(cell["first"], F.lit(0))
        return F.struct(cell["item_key"].alias("item_key"), cell["first"].alias("first"), origin.alias("origin"),
                        F.slice("found", origin + 1, cell["first"] + 2 * cell["n_words"] - 5 - origin).alias("found"))

    stretches = (found.select("t.text_key", "cells", words_of(F.col("text")).alias("words"))
                 .select("text_key", "cells", F.size("words").alias("length"), shingles_of("words").alias("found"))
                 .select("text_key", "length", F.explode(F.transform("cells", stretch)).alias("stretch"))
                 .select("text_key", "length", "stretch.*").join(bounded(prepared), "item_key"))
    held = _weight_of(F.filter("shingles", lambda s: F.array_contains("found", s["shingle"])))
    judged = _window_similarities(stretches.where(held >= (similarity - 2 * ROUNDING) * F.col("total")))
    return judged.where(F.col("similarity") >= similarity - ROUNDING).groupBy("text_key", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best"))


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, start_word, n_words, similarity``: the best window of each document and leaked item."""
    texts = id_and_text(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    best = _leaking_texts(texts, items, similarity)
    return texts.select("doc_id", "text_key").join(best, "text_key").select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.n_words", "best.similarity")


def without_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, that hold no item."""
    texts = id_and_text(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    leaking = _leaking_texts(texts, items, similarity).select(F.col("text_key").alias("text_key_")).distinct()
    return with_text_key(docs, F.xxhash64, text_col).join(leaking, "text_key_", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
