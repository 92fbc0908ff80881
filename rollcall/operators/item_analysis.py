"""Item analysis: bin students around each question's difficulty and profile responses.

Students and questions share one scale.  For each question of a form the
students who sat it are placed in a few ability bins centred near the
question's difficulty, and each bin gets the count and share of every
response.  All questions of all forms run in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import DEFAULT_TZ, local_midnight_utc
from rollcall.functions.lookups import MAX_BROADCAST_ROWS
from rollcall.functions.ranking import spread
from rollcall.operators.scores import CORRECT_MARK, response_mark

# Labels of bins relative to the question, when the bin offset and count differ in parity.
LABELS_ODD = ("Exceptionally below", "Exceedingly below", "Very below", "Below", "Similar",
              "Above", "Very above", "Exceedingly above", "Exceptionally above",
              "Extraordinarily above", "Astronomically above")
# The same labels with "Similar" split in two, used when the parities agree.
LABELS_EVEN = ("Exceptionally below", "Exceedingly below", "Very below", "Below",
               "Slightly below", "Slightly above", "Above", "Very above", "Exceedingly above",
               "Exceptionally above", "Extraordinarily above", "Astronomically above")
# Responses every bin reports, zero-filled.
RESPONSES = (CORRECT_MARK, "A", "B", "C", "D", "E")
# (rows above, bin count, bin width): larger cohorts get more, narrower bins.
BIN_SIZES = ((500, 5, 10.0), (400, 4, 14.0))
DEFAULT_BINS = (3, 18.0)
# Forms need more than this many sittings in range to be analysed.
MIN_SITTINGS = 3


def _bins_for(n: Column) -> tuple[Column, Column]:
    k = F.lit(DEFAULT_BINS[0])
    w = F.lit(DEFAULT_BINS[1])
    for above, kk, ww in reversed(BIN_SIZES):
        k = F.when(n > above, F.lit(kk)).otherwise(k)
        w = F.when(n > above, F.lit(ww)).otherwise(w)
    return k, w


def sittings_in_range(sittings: DataFrame, start: str, end: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sittings completed strictly between two local midnights, with a scale score."""
    lo, hi = local_midnight_utc(start, tz), local_midnight_utc(end, tz)
    return sittings.where((F.col("completed") > lo) & (F.col("completed") < hi)
                          & F.col("scale_score").isNotNull())


def question_bins(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Bin parameters per (form, question).

    ``rows`` are the in-range sittings crossed with their form's questions
    (``form_id, question, scale_score, difficulty``).  n counts the form's
    rows; o is the half-even rounded 2*mean(scale - d)/w.  One small row per
    question results.
    """
    stats = (rows.groupBy("form_id", "question", "difficulty")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.avg(F.col("scale_score") - F.col("difficulty")).alias("gap")))
    k, w = _bins_for(F.col("n"))
    p = stats.withColumn("k", k).withColumn("w", w)
    p = p.withColumn("o", F.rint(F.lit(2.0) * F.col("gap") / F.col("w")).cast("int"))
    p = p.withColumn("e0", F.col("difficulty") - (F.col("k") - F.col("o")) * F.col("w") / F.lit(2.0))
    offset = F.lit(5) + F.floor((F.col("o") - F.col("k")) / F.lit(2.0)).cast("int")
    return (p.withColumn("label_offset", offset)
            .withColumn("odd", F.pmod(F.col("o") - F.col("k"), F.lit(2)) == 1)
            .select("form_id", "question", "difficulty", "n", "k", "w", "o", "e0",
                    "label_offset", "odd"))


def bin_label(params_offset: Column, odd: Column, i: Column) -> Column:
    idx_odd = F.least(F.greatest(params_offset + i, F.lit(0)), F.lit(len(LABELS_ODD) - 1))
    idx_even = F.least(F.greatest(params_offset + i, F.lit(0)), F.lit(len(LABELS_EVEN) - 1))
    return F.when(odd, F.get(F.array(*map(F.lit, LABELS_ODD)), idx_odd)).otherwise(
        F.get(F.array(*map(F.lit, LABELS_EVEN)), idx_even))


def _expanded(sittings: DataFrame, items: DataFrame, start: str, end: str,
              tz: str) -> DataFrame:
    """In-range sittings crossed with their form's catalogue questions.

    The catalogue is bounded by the tests on offer, so the planner
    broadcasts it; each sitting's response to a question is read from its
    own responses, marked once for each sitting, with no shuffle.
    """
    s = spread(sittings_in_range(sittings, start, end, tz).select(
        "sitting_id", "form_id", "scale_score", "responses")).select(
        "sitting_id", "form_id", "scale_score", F.col("responses.question").alias("answered"),
        F.transform("responses", lambda r: response_mark(r["outcome"], r["answer"])).alias("marks"))
    q = items.select("form_id", F.col("position").alias("question"), "difficulty")
    rows = s.join(q, "form_id", "inner")
    place = F.array_position("answered", F.col("question")).cast("int") - 1
    return rows.withColumn("response", F.get("marks", place)).drop("answered", "marks")


def _bounded_params(params: DataFrame, items: DataFrame) -> DataFrame:
    """Broadcast the bin parameters when the catalogue bounds them.

    There is at most one parameter row per catalogue question, so counting
    the (small) catalogue bounds the parameters without computing them; the
    sittings-by-questions rows then stay where they are instead of being
    shuffled to meet their parameters.
    """
    if items.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        return F.broadcast(params)
    return params


def _binned(rows: DataFrame, params: DataFrame) -> DataFrame:
    joined = rows.join(params.drop("difficulty"), ["form_id", "question"], "inner")
    edges_passed = F.aggregate(
        F.sequence(F.lit(1), F.col("k") - 1), F.lit(0),
        lambda acc, i: acc + F.when(
            F.col("scale_score") >= F.col("difficulty") - (F.col("k") - F.col("o")) * F.col("w")
            / F.lit(2.0) + i * F.col("w"), 1).otherwise(0))
    b = joined.withColumn("bin", edges_passed)
    return b.withColumn("label", bin_label(F.col("label_offset"), F.col("odd"), F.col("bin")))


def ability_bins(sittings: DataFrame, items: DataFrame, start: str, end: str,
                 tz: str = DEFAULT_TZ) -> DataFrame:
    """Each in-range sitting's ability bin for every question of its form."""
    rows = _expanded(sittings, items, start, end, tz)
    params = _bounded_params(question_bins(rows, items), items)
    return _binned(rows, params).select("sitting_id", "form_id", "question", "scale_score",
                                        "bin", "label")


def response_profile(sittings: DataFrame, items: DataFrame, start: str, end: str,
                     tz: str = DEFAULT_TZ, min_sittings: int | None = None) -> DataFrame:
    """Count and share of each response per question and ability bin.

    Every bin of every question appears with every listed response, zero
    filled; other and missing responses count only in the bin total.  With
    ``min_sittings`` only forms with more than that many in-range sittings
    are profiled.
    """
    rows = _expanded(sittings, items, start, end, tz)
    params = question_bins(rows, items)
    if min_sittings is not None:
        params = params.where(F.col("n") > min_sittings)
    binned = _binned(rows, _bounded_params(params, items))
    counts = (binned.groupBy("form_id", "question", "bin")
              .agg(F.count(F.lit(1)).alias("bin_total"),
                   *[F.count(F.when(F.col("response") == r, 1)).alias(f"_c{i}")
                     for i, r in enumerate(RESPONSES)]))
    grid = params.select("form_id", "question", "label_offset", "odd",
                         F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    grid = grid.withColumn("label", bin_label(F.col("label_offset"), F.col("odd"), F.col("bin")))
    full = grid.join(counts, ["form_id", "question", "bin"], "left")
    per_response = F.array(*[F.struct(F.lit(r).alias("response"),
                                      F.coalesce(F.col(f"_c{i}"), F.lit(0)).alias("count"))
                             for i, r in enumerate(RESPONSES)])
    out = full.select("form_id", "question", "bin", "label",
                      F.coalesce("bin_total", F.lit(0)).alias("bin_total"),
                      F.inline(per_response))
    percent = F.when(F.col("bin_total") > 0,
                     F.lit(100.0) * F.col("count") / F.col("bin_total")).otherwise(F.lit(0.0))
    return out.select("form_id", "question", "bin", "label", "response",
                      F.col("count").cast("long").alias("count"),
                      F.col("bin_total").cast("long").alias("bin_total"),
                      percent.alias("percent"))


def item_analysis(sittings: DataFrame, items: DataFrame, start: str, end: str,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Response profiles of every question of every form with more than three sittings."""
    return response_profile(sittings, items, start, end, tz, min_sittings=MIN_SITTINGS)
