"""Chart data and letter tables built on test scores: norm bands, group reports, parent letters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import title_case
from rollcall.operators import scores as sc

# Standard normal quantiles of the chart's percentiles 5, 25, 75 and 95.
NORM_PERCENTILES = ((5, -1.6448536269514722), (25, -0.6744897501960817),
                    (75, 0.6744897501960817), (95, 1.6448536269514722))
# Chart x position of a level's norm point (level - 1 + this), the last x and the value range.
NORM_X_OFFSET = 0.84
CHART_END_X = 10.0
CHART_FLOOR, CHART_CEILING = 0.0, 200.0
BAND_NAMES = ("Very low", "Low", "Average", "High", "Very high")

# Plain wording of each score category in letters home.
CATEGORY_WORDING = {
    "Very low": "Well below expected level",
    "Low": "Below expected level",
    "Average": "At expected level",
    "High": "Above expected level",
    "Very high": "Well above expected level",
}
# National-test goal set for each score category.
CATEGORY_GOAL = {
    "Very low": "At National Standard",
    "Low": "Above National Standard",
    "Average": "Above National Standard",
    "High": "Well Above National Standard",
    "Very high": "Well Above National Standard",
}
LETTER_TESTS = ("Maths", "Reading")
RECENT_WEEKS = 26
NO_TEST = "No test completed"
NOT_APPLICABLE = "N/a"


def norm_bands(tests: DataFrame) -> DataFrame:
    """Chart bands of norm percentiles across year levels, per test.

    Each level's norm (mean, sd) gives the 5th, 25th, 75th and 95th
    percentiles at x = level - 1 + 0.84; the series is extended to x = 10 by
    ``last + 0.16 * (last - previous)``.  The four curves split 0-200 into
    five bands: one row per (test, x, band) with its lower and upper value.
    """
    pts = (tests.where(F.size("norms") > 0)
           .select("test_id", "test_name", F.inline("norms"))
           .select("test_id", "test_name",
                   (F.col("level") - 1 + NORM_X_OFFSET).alias("x"),
                   *[(F.col("mean") + z * F.col("sd")).alias(f"p{p}") for p, z in NORM_PERCENTILES]))
    w = Window.partitionBy("test_id").orderBy(F.col("x").desc())
    ranked = pts.withColumn("_r", F.row_number().over(w))
    last = ranked.where("_r = 1").alias("l")
    prev = ranked.where("_r = 2").alias("p")
    ext = (last.join(prev, "test_id", "inner")
           .select("test_id", F.col("l.test_name").alias("test_name"),
                   F.lit(CHART_END_X).alias("x"),
                   *[(F.col(f"l.p{p}") + (CHART_END_X - F.col("l.x"))
                      * (F.col(f"l.p{p}") - F.col(f"p.p{p}")) / (F.col("l.x") - F.col("p.x")))
                     .alias(f"p{p}") for p, _ in NORM_PERCENTILES]))
    curve = pts.unionByName(ext)
    edges = ([F.lit(CHART_FLOOR)] + [F.col(f"p{p}") for p, _ in NORM_PERCENTILES]
             + [F.lit(CHART_CEILING)])
    bands = F.array(*[F.struct(F.lit(i + 1).alias("band"), F.lit(name).alias("band_name"),
                               edges[i].alias("lower"), edges[i + 1].alias("upper"))
                      for i, name in enumerate(BAND_NAMES)])
    return curve.select("test_id", "test_name", "x", F.inline(bands))


def sitting_group_report(sittings: DataFrame, questions: int, test_id: int, form_id: int) -> DataFrame:
    """Wide group report of one form: identity, level at test, one column per question, scores.

    ``questions`` is the form's question count from the catalogue; question
    columns ``q1`` .. ``q<n>`` hold a tick for a correct answer, else the
    chosen answer.  Only completed sittings appear.
    """
    form = sittings.where((F.col("test_id") == test_id) & (F.col("form_id") == form_id)
                          & F.col("completed").isNotNull())
    marks = F.map_from_entries(F.transform(
        "responses", lambda r: F.struct(r["question"], sc.response_mark(r["outcome"], r["answer"]))))
    wide = form.select("sitting_id", "school_id", "username", "completed",
                       sc.level_at_test().alias("year_level"), marks.alias("_m"),
                       "raw_score", "scale_score", "stanine", "percentile")
    cols = [F.try_element_at("_m", F.lit(q)).alias(f"q{q}") for q in range(1, questions + 1)]
    return wide.select("sitting_id", "school_id", "username", "completed", "year_level", *cols,
                       "raw_score", "scale_score", "stanine", "percentile")


def parent_letter_table(scores: DataFrame, students_typed: DataFrame, as_of: str,
                        households: DataFrame | None = None,
                        tests: Sequence[str] = LETTER_TESTS) -> DataFrame:
    """Per household, each student's latest recent score per test with goal and plain wording.

    Scores older than 26 weeks before ``as_of`` are ignored; the latest
    remaining per (student, test) is kept and pivoted by test.  Students
    come with preferred name, title-cased surname and year level; with
    ``households`` (school_id, student_code, household_title, adult_email)
    there is a row per household and one for a student without any,
    otherwise one per student.  Gaps read
    'No test completed' for dates and 'N/a' for wording and goals.
    """
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {RECENT_WEEKS * 7} DAYS")
    recent = scores.where((F.col("time") > cutoff) & F.col("test").isin(*tests))
    wording = F.create_map(*[F.lit(x) for kv in CATEGORY_WORDING.items() for x in kv])
    goal = F.create_map(*[F.lit(x) for kv in CATEGORY_GOAL.items() for x in kv])
    order = F.struct("time", "sitting_id")
    aggs = []
    for t in tests:
        hit = F.col("test") == t
        aggs.append(F.max_by(F.when(hit, F.struct("time", "category")), F.when(hit, order)).alias(t))
    wide = recent.groupBy("school_id", "username").agg(*aggs)
    cols = []
    for t in tests:
        key = t.lower()
        cat = F.col(f"{t}.category")
        cols += [F.coalesce(F.date_format(f"{t}.time", "yyyy-MM-dd"), F.lit(NO_TEST))
                 .alias(f"{key}_completed"),
                 F.coalesce(F.try_element_at(wording, cat), F.lit(NOT_APPLICABLE))
                 .alias(f"{key}_category"),
                 F.coalesce(F.try_element_at(goal, cat), F.lit(NOT_APPLICABLE))
                 .alias(f"{key}_goal")]
    people = students_typed.select("school_id", F.col("student_code").alias("username"),
                                   "preferred_name", title_case(F.col("last_name")).alias("last_name"),
                                   "year_level")
    out = people.join(wide, ["school_id", "username"], "inner")
    if households is not None:
        out = out.join(households.withColumnRenamed("student_code", "username"),
                       ["school_id", "username"], "left")
    return out.select("school_id", "username", "preferred_name", "last_name", "year_level",
                      *[c for c in out.columns if c in ("household_title", "adult_email")], *cols)
