"""Assessment catalogue, candidate, test-score and item-analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import catalog as cat
from rollcall.operators import dimensions as dims
from rollcall.operators import growth as gro
from rollcall.operators import item_analysis as ia
from rollcall.operators import scores as sc
from rollcall.sources.tables import Tables

#: Date range of the item analysis (local midnights, exclusive).
ANALYSIS_START, ANALYSIS_END = "2020-01-01", "2024-12-31"
#: Reference date for year-level backfill and recency.
AS_OF = "2024-12-31"
#: Test and date range of the completed-sittings listing.
LISTED_TEST, LISTED_START, LISTED_END = "Maths Adaptive 3rd Series", "2021-01-01", "2021-12-31"


def test_form_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per test form with its test's name, family and report type."""
    return cat.test_form_catalog(Tables(spark, tables_dir).test_catalog)[0]


def item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All questions of all forms with test and form ids and names."""
    return cat.item_catalog(Tables(spark, tables_dir).test_catalog)


def item_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question key per form."""
    return cat.item_key(item_catalog(spark, tables_dir))


def candidate_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing portal candidates flattened to one row each."""
    return cat.candidate_details(Tables(spark, tables_dir).candidates)


def sitting_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sitting assigned to a candidate with its status and local dates."""
    return cat.sitting_status(Tables(spark, tables_dir).candidates)


def completed_sittings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sitting ids of one test completed within a date range, per form."""
    return cat.completed_sittings(Tables(spark, tables_dir).candidates, LISTED_TEST,
                                  LISTED_START, LISTED_END)


def attach_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sitting summaries with their response sets attached by sitting id.

    The portal delivers summaries and response sets separately; here both
    come from the sittings export.  Of a repeated sitting the row updated
    last gives both, so a summary never meets another row's responses.
    """
    latest = sc.last_updated(Tables(spark, tables_dir).test_sittings)
    return cat.attach_responses(latest.drop("responses"), latest.select("sitting_id", "responses"))[0]


def norm_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Norm-referenced category of each sitting's scale score."""
    t = Tables(spark, tables_dir)
    return sc.norm_categories(t.test_sittings, t.test_catalog)


def sitting_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat score row per completed sitting."""
    t = Tables(spark, tables_dir)
    return sc.sitting_scores(t.test_sittings, t.test_catalog)


def backfill_year_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of active students with blank year levels filled."""
    t = Tables(spark, tables_dir)
    return sc.backfill_year_level(sc.sitting_scores(t.test_sittings, t.test_catalog),
                                  dims.students_dim(t.students), AS_OF)


def year_level_at_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year level each student held when the sitting was last updated."""
    return sc.year_level_at_test(Tables(spark, tables_dir).test_sittings)


def sitting_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One response per question of each sitting."""
    return sc.sitting_responses(Tables(spark, tables_dir).test_sittings)


def latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's most recent score per test family."""
    return sc.latest_scores(sitting_scores(spark, tables_dir))


def latest_scores_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest Maths, Reading and Science scores as one row per student."""
    return sc.latest_scores_wide(sitting_scores(spark, tables_dir))


def score_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain from one sitting to the next per student and test family."""
    t = Tables(spark, tables_dir)
    return sc.score_growth(sc.last_updated(t.test_sittings), t.test_catalog)


def class_at_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classes each student was enrolled in on the day of a test."""
    t = Tables(spark, tables_dir)
    return gro.class_at_test(sc.last_updated(t.test_sittings), t.test_catalog, t.enrolments, t.classes)


def score_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile of each score among all students of its level who took the same test."""
    t = Tables(spark, tables_dir)
    return sc.score_percentiles(sc.last_updated(t.test_sittings), t.test_catalog)


def class_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean test growth of each class, small classes pulled towards their school's mean."""
    return gro.class_growth(score_growth(spark, tables_dir), class_at_test(spark, tables_dir))


def score_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart points of active students' scores over school years."""
    t = Tables(spark, tables_dir)
    return sc.score_timeline(sc.sitting_scores(t.test_sittings, t.test_catalog),
                             dims.students_dim(t.students))


def ability_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ability bin of each in-range sitting for every question of its form."""
    t = Tables(spark, tables_dir)
    return ia.ability_bins(t.test_sittings, cat.item_catalog(t.test_catalog),
                           ANALYSIS_START, ANALYSIS_END)


def response_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response counts and shares per question and ability bin."""
    t = Tables(spark, tables_dir)
    return ia.response_profile(t.test_sittings, cat.item_catalog(t.test_catalog),
                               ANALYSIS_START, ANALYSIS_END)


def item_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response profiles for every question of every busy form."""
    t = Tables(spark, tables_dir)
    return ia.item_analysis(t.test_sittings, cat.item_catalog(t.test_catalog),
                            ANALYSIS_START, ANALYSIS_END)
