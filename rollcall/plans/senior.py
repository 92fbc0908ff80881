"""Senior certificate queries over the portal's yearly exports.

``senior_exports`` holds one struct column for each kind of export, filled on
that kind's lines; ``senior_results`` holds the external results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import senior as sen
from rollcall.sources.exports import scan_pipe_report
from rollcall.sources.tables import Tables


def export_lines(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """The lines of one kind of export with its own columns."""
    lines = Tables(spark, tables_dir).senior_exports.where(F.col(kind).isNotNull())
    return lines.select("school_id", "source_file", f"{kind}.*")


def portal_report(spark: SparkSession, root: str, layout: str) -> DataFrame:
    """Lines of one kind of pipe-delimited report under ``<root>/<layout>``.

    ``school_id=<id>`` and ``source_file=<name>`` folders name the school and
    the export.  A long report is saved in numbered parts (``part=<n>``
    folders); ``line`` orders the lines through all parts.
    """
    lines = scan_pipe_report(spark, f"{root}/{layout}", layout, path_columns=["school_id", "source_file", "part"])
    part = F.coalesce(F.col("part").try_cast("bigint"), F.lit(0))
    return lines.withColumns({
        "line": F.shiftleft(part, 32) + F.col("line"),
        "school_id": F.col("school_id").cast("bigint")}).drop("path", "part")


def senior_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal details of all years, blanks filled, surname renamed."""
    return sen.senior_students(export_lines(spark, tables_dir, "details"))


def school_score_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School-assessed results as a share of their maximum."""
    return sen.school_score_shares(export_lines(spark, tables_dir, "school_score"))


def moderation_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moderated score lookup keyed by year, subject, graded assessment and school score."""
    points = export_lines(spark, tables_dir, "moderation")
    return sen.moderation_lookup(sen.stack_yearly_exports(points, "moderated coursework scores"))


def canonical_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unit name of programs and results with its canonical score and program subject."""
    names = (export_lines(spark, tables_dir, "program").select("unit_name")
             .unionByName(Tables(spark, tables_dir).senior_results.select("unit_name")).distinct())
    bare = F.regexp_replace("unit_name", " [1-4]$", "")
    return names.select("unit_name", sen.canonical_subject(bare).alias("score_subject"),
                        sen.canonical_subject(bare, sen.PROGRAM_ALIASES).alias("program_subject"))


def moderated_school_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School scores joined to their moderated values."""
    return sen.moderated_school_scores(school_score_shares(spark, tables_dir), moderation_lookup(spark, tables_dir))


def gat_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """General-test components with the year level of that year."""
    lines = export_lines(spark, tables_dir, "general_test").withColumnRenamed("student_number", "cand_num")
    return sen.gat_scores(lines, senior_students(spark, tables_dir))


def study_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First study score per unit, student and year."""
    return sen.study_scores(Tables(spark, tables_dir).senior_results.withColumnRenamed("line_no", "line"))


def subject_dux(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student tied on a unit's top study score in a year."""
    return sen.subject_dux(study_scores(spark, tables_dir))


def final_unit_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final-unit classes with canonical subject names and trimmed class codes."""
    return sen.final_unit_programs(export_lines(spark, tables_dir, "program"))


def predicted_vs_achieved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and achieved scores with student details and class teachers."""
    return sen.predicted_vs_achieved(export_lines(spark, tables_dir, "prediction"), senior_students(spark, tables_dir),
                                     final_unit_programs(spark, tables_dir))
