"""Roster reconciliation and import-table queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import dimensions as dims
from rollcall.operators import roster as ro
from rollcall.operators import scores as sc
from rollcall.sources.tables import Tables

#: Current school year of the roster.
CURRENT_YEAR = 2024
#: Academic groups whose enrolments give class tags.
TAG_GROUPS = ("2024 Academic", "2023 Academic")
#: Reference date for result recency.
AS_OF = "2024-12-31"
#: Email domain of the learning platform.
PLATFORM_DOMAIN = "students.example.invalid"


def import_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active students in the test portal's import layout."""
    return ro.import_roster(dims.students_dim(Tables(spark, tables_dir).students))


def core_class_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, English and Maths class tag per active student."""
    t = Tables(spark, tables_dir)
    enrol = dims.enrolments_dim(t.enrolments, dims.classes_dim(t.classes))
    return ro.core_class_tags(dims.students_dim(t.students), enrol, CURRENT_YEAR)


def enrolment_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class tags of long enough enrolments in the chosen academic groups."""
    return ro.enrolment_tags(Tables(spark, tables_dir).enrolments, TAG_GROUPS)


def retained_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing portal tags to keep."""
    return ro.retained_tags(Tables(spark, tables_dir).candidates)


def _latest(t: Tables) -> DataFrame:
    return sc.latest_scores(sc.sitting_scores(t.test_sittings, t.test_catalog))


def retest_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retest tags for active students without a recent Maths or Reading result."""
    t = Tables(spark, tables_dir)
    return ro.retest_tags(ro.import_roster(dims.students_dim(t.students)), _latest(t), AS_OF)


def _tag_sources(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    roster = ro.import_roster(dims.students_dim(t.students))
    return (roster, ro.enrolment_tags(t.enrolments, TAG_GROUPS), ro.retained_tags(t.candidates),
            ro.retest_tags(roster, _latest(t), AS_OF))


def student_tag_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's tags joined in source order."""
    _, enrol, kept, retest = _tag_sources(Tables(spark, tables_dir))
    return ro.student_tag_lists(enrol, kept, retest)


def tag_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct tag in use at each school."""
    _, enrol, kept, retest = _tag_sources(Tables(spark, tables_dir))
    return ro.tag_vocabulary(enrol, kept, retest)


def roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add, update and unenrol actions for the test portal."""
    t = Tables(spark, tables_dir)
    roster, enrol, kept, retest = _tag_sources(t)
    return ro.roster_changes(roster, t.candidates, ro.student_tag_lists(enrol, kept, retest))


def import_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster changes split into numbered import files."""
    return ro.import_batches(roster_changes(spark, tables_dir))


def learning_platform_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learning-platform import rows per active student and class."""
    t = Tables(spark, tables_dir)
    return ro.learning_platform_import(dims.students_dim(t.students),
                                       dims.class_enrolments(t.enrolments, t.classes),
                                       PLATFORM_DOMAIN, CURRENT_YEAR)


def sports_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active students in the sports-carnival import layout."""
    return ro.sports_import(Tables(spark, tables_dir).students)
