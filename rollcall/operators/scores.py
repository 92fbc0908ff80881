"""Standardised test scores: norm categories, flat score rows and latest scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import DEFAULT_TZ, epoch_seconds, local_time
from rollcall.functions.text import first_int

# Upper bounds (exclusive) of the norm-referenced categories, on z.
CATEGORY_BOUNDS = ((-1.75, "Very low"), (-0.75, "Low"), (0.75, "Average"), (1.75, "High"))
TOP_CATEGORY = "Very high"
# Norm tables run from level 1 to this level.
MAX_NORM_LEVEL = 10
# Families of the wide latest-score table, in column order.
WIDE_FAMILIES = ("Maths", "Reading", "Science")
CORRECT_MARK = "✓"


def norm_rows(tests: DataFrame) -> DataFrame:
    """(test_id, level, mean, sd) of every test's norm table."""
    return (tests.select("test_id", F.explode("norms").alias("n"))
            .select("test_id", F.col("n.level").cast("int").alias("level"),
                    F.col("n.mean").alias("mean"), F.col("n.sd").alias("sd")))


def category_of(z: Column) -> Column:
    out = None
    for bound, name in CATEGORY_BOUNDS:
        out = F.when(z < bound, name) if out is None else out.when(z < bound, name)
    return F.when(z.isNotNull(), out.otherwise(TOP_CATEGORY))


def test_level(year_level: Column, completed: Column, tz: str = DEFAULT_TZ) -> Column:
    """Norm level: the first number of the year level, one lower when tested Jan-Apr.

    Early-year testing measures the previous year's learning.  Capped at the
    top norm level; NULL without digits or a completion time.
    """
    month = F.month(local_time(completed, tz))
    level = first_int(year_level) - (month <= 4).cast("int")
    return F.when(level > MAX_NORM_LEVEL, MAX_NORM_LEVEL).otherwise(level)


def with_norm_category(sittings: DataFrame, tests: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Adds ``level``, ``z`` and ``category``.

    The norm table has one row per test and level, so it is bounded by the
    catalogue; the planner broadcasts it by size.
    """
    norms = norm_rows(tests)
    leveled = sittings.withColumn("level", test_level(F.col("year_level"), F.col("completed"), tz))
    joined = leveled.join(norms, ["test_id", "level"], "left")
    z = F.try_divide(F.col("scale_score") - F.col("mean"), F.col("sd"))
    return (joined.withColumn("z", z).withColumn("category", category_of(F.col("z")))
            .drop("mean", "sd"))


def norm_categories(sittings: DataFrame, tests: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Norm-referenced category of each sitting's scale score."""
    return (with_norm_category(sittings, tests, tz)
            .select("sitting_id", "school_id", "username", "test_id", "level", "z", "category"))


def sitting_scores(sittings: DataFrame, tests: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One flat score row per completed sitting, with family, local time and category.

    The family comes from the catalogue; tests missing from it keep their name.
    """
    families = tests.select("test_id", "family")
    done = sittings.where(F.col("completed").isNotNull())
    scored = with_norm_category(done, tests, tz).join(families, "test_id", "left")
    return scored.select("sitting_id", "school_id", "username",
                         local_time("completed", tz).alias("time"), "year_level", "scale_score",
                         "score_error", "raw_score", "form_name",
                         F.coalesce("family", "test_name").alias("test"), "category")


def backfill_year_level(scores: DataFrame, students_typed: DataFrame, as_of: str) -> DataFrame:
    """Keep scores of active students; fill blank levels from the current level.

    A blank level becomes the student's current level less the years since
    the test.  Categories are not recomputed.
    """
    active = (students_typed.where(F.col("status") == "Active")
              .select("school_id", F.col("student_code").alias("username"),
                      F.col("year_level").alias("_current")))
    years_since = F.year(F.lit(as_of).cast("date")) - F.year("time")
    filled = F.coalesce(F.col("year_level"),
                        F.concat(F.lit("Year "), (F.col("_current") - years_since).cast("string")))
    return (scores.join(active, ["school_id", "username"], "inner")
            .select("sitting_id", "school_id", "username", "time", filled.alias("year_level"),
                    "scale_score", "test", "category"))


def level_at_test() -> Column:
    """The year level held when a sitting was last updated, from its level history.

    The first history entry, in stored order, with start < t < end (both
    strict) gives the level; the lookup is an array filter, no join.
    """
    t = epoch_seconds("updated")
    hit = F.get(F.filter("year_history", lambda h: (h["start_sec"] < t) & (h["end_sec"] > t)), 0)
    return hit["value"]


def year_level_at_test(sittings: DataFrame) -> DataFrame:
    """Each sitting's year level at the time it was last updated."""
    return sittings.select("sitting_id", "updated", level_at_test().alias("year_level_at_test"))


def response_mark(outcome: Column, answer: Column) -> Column:
    """A tick for a correct response, otherwise the chosen answer."""
    return F.when(outcome == "correct", F.lit(CORRECT_MARK)).otherwise(answer)


def sitting_responses(sittings: DataFrame) -> DataFrame:
    """One response per question of each sitting."""
    return (sittings.select("sitting_id", "form_id", F.explode("responses").alias("r"))
            .select("sitting_id", "form_id", F.col("r.question").alias("question"),
                    response_mark(F.col("r.outcome"), F.col("r.answer")).alias("response")))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each student's most recent score row per test family.

    Ties on time go to the greatest sitting id.  Spark turns the rank-one
    filter into a group limit, applied before the shuffle as well.
    """
    w = (Window.partitionBy("school_id", "username", "test")
         .orderBy(F.col("time").desc_nulls_last(), F.col("sitting_id").desc()))
    return scores.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def latest_scores_wide(scores: DataFrame, families: Sequence[str] = WIDE_FAMILIES,
                       fields: Sequence[str] = ("time", "year_level", "scale_score",
                                                "category")) -> DataFrame:
    """Each student's latest score per family as one row with a column group per family.

    The latest row per family is found inside one aggregation keyed by
    student (``max_by`` on (time, sitting_id)), so the table needs a single
    shuffle instead of a ranking pass followed by a pivot.  Students with
    scores of other families only have NULL in every group.
    """
    order = F.struct("time", "sitting_id")
    aggs = []
    for fam in families:
        pick = F.max_by(F.when(F.col("test") == fam, F.struct(*fields)),
                        F.when(F.col("test") == fam, order)).alias(fam)
        aggs.append(pick)
    wide = scores.groupBy("school_id", "username").agg(*aggs)
    cols = [F.col(f"{fam}.{f}").alias(f"{fam.lower()}_{f}") for fam in families for f in fields]
    return wide.select("school_id", "username", *cols)


def score_growth(sittings: DataFrame, tests: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each scored sitting's gain over the student's previous one in the same test family.

    Takes one row per sitting.  Sittings follow each other by local time, then
    by id; a student's first one in a family has no predecessor and gives no
    row.  ``z_change`` is NULL where either sitting has no norm.
    """
    scored = sittings.where("completed IS NOT NULL AND scale_score IS NOT NULL")
    rows = (with_norm_category(scored, tests, tz).join(tests.select("test_id", "family"), "test_id", "left")
            .select("sitting_id", "school_id", "username", F.coalesce("family", "test_name").alias("test"),
                    local_time("completed", tz).alias("time"), "scale_score", "z"))
    w = Window.partitionBy("school_id", "username", "test").orderBy("time", "sitting_id")
    previous = F.lag(F.struct("sitting_id", "time", "scale_score", "z")).over(w)
    return (rows.withColumn("previous", previous).where("previous IS NOT NULL")
            .select("sitting_id", "school_id", "username", "test", "time",
                    F.col("previous.sitting_id").alias("previous_sitting_id"),
                    F.date_diff(F.to_date("time"), F.to_date("previous.time")).alias("days"), "scale_score",
                    (F.col("scale_score") - F.col("previous.scale_score")).alias("gain"),
                    (F.col("z") - F.col("previous.z")).alias("z_change")))


def score_timeline(scores: DataFrame, students_typed: DataFrame) -> DataFrame:
    """Chart points of each active student's scores: fractional level, scale and error."""
    active = (students_typed.where(F.col("status") == "Active")
              .select("school_id", F.col("student_code").alias("username"),
                      F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
                      F.col("year_level").alias("current_level"), "form_group"))
    level = first_int("year_level")
    x = level - 1 + F.dayofyear("time") / F.lit(365.0)
    return (scores.join(active, ["school_id", "username"], "inner")
            .where(level.isNotNull())
            .select("sitting_id", "school_id", "username", "test", x.alias("x"), "scale_score",
                    "score_error", "full_name", F.col("current_level").alias("year_level"),
                    "form_group"))


def score_percentiles(sittings: DataFrame, tests: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Where each score stands among all students of its level who took the same test, across schools.

    The percentile is the share of lower scores plus half the equal ones,
    exactly.  Scale scores come from the forms' tables, one for each raw score,
    so a test has as many different scores as its forms have questions: the
    sittings are counted per score, and only those counts are put in order.
    Takes one row per sitting.
    """
    rows = with_norm_category(sittings.where(F.col("scale_score").isNotNull()), tests, tz).where("level IS NOT NULL").select(
        "sitting_id", "school_id", "username", "test_id", "level", "scale_score")
    group = ["test_id", "level"]
    counts = rows.groupBy(*group, "scale_score").agg(F.count("*").alias("equal"))
    ordered = Window.partitionBy(*group).orderBy("scale_score")
    standing = (counts.withColumn("up_to", F.sum("equal").over(ordered))
                .withColumn("group_size", F.sum("equal").over(Window.partitionBy(*group)))
                .withColumn("percentile", 100 * (F.col("up_to") - F.col("equal") / 2) / F.col("group_size")))
    return rows.join(standing, [*group, "scale_score"]).select(*rows.columns, "group_size", "percentile")


def last_updated(sittings: DataFrame) -> DataFrame:
    """One row per sitting id: of a repeated sitting the row updated last."""
    order = F.struct(F.col("updated"), F.xxhash64(*sittings.columns))
    row = F.struct(*[c for c in sittings.columns if c != "sitting_id"])
    return sittings.groupBy("sitting_id").agg(F.max_by(row, order).alias("row")).select("sitting_id", "row.*")
