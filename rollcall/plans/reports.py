"""Report-grade queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import dimensions as dims
from rollcall.operators import reports as rep
from rollcall.sources.tables import Tables


def _typed_dims(t: Tables) -> tuple[DataFrame, DataFrame]:
    classes_typed = dims.classes_dim(t.classes)
    return classes_typed, dims.enrolments_dim(t.enrolments, classes_typed)


def reporting_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting date of every semester-report file; files without a year are rejected."""
    return rep.reporting_periods(Tables(spark, tables_dir).semester_reports)


REPORT_ROW_COLUMNS = ["school_id", "student_code", "class_code", "assessment_type",
                      "assessment_area", "result", "source_file", "type"]


def route_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semester-report rows tagged with each report rule they satisfy."""
    return (rep.route_by_rules(Tables(spark, tables_dir).semester_reports)
            .select(*REPORT_ROW_COLUMNS))


def standardise_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed semester-report rows with whole-value grade substitutions applied."""
    routed = rep.route_by_rules(Tables(spark, tables_dir).semester_reports)
    return rep.standardise_values(routed).select(*REPORT_ROW_COLUMNS)


def score_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed, standardised semester-report rows with their rule's score."""
    routed = rep.standardise_values(rep.route_by_rules(Tables(spark, tables_dir).semester_reports))
    return (rep.score_grades(routed)
            .select("school_id", "student_code", "class_code", "assessment_area", "result",
                    "source_file", "type", "score"))


def unmapped_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct grade texts of routed report rows missing from their rule's scale."""
    routed = rep.standardise_values(rep.route_by_rules(Tables(spark, tables_dir).semester_reports))
    return rep.unmapped_grades(routed)


def task_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learning-task rows resolved to their classes."""
    t = Tables(spark, tables_dir)
    _, enrol = _typed_dims(t)
    return (rep.resolve_task_classes(t.learning_tasks, enrol)
            .select("school_id", "student_code", "task_name", "code", "is_subject_wide",
                    "result", "year", "class_code", "source_file"))


def learning_task_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learning-task grades in the results layout."""
    t = Tables(spark, tables_dir)
    classes_typed, enrol = _typed_dims(t)
    return rep.learning_task_results(t.learning_tasks, enrol, classes_typed)


def semester_report_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semester-report grades in the results layout."""
    t = Tables(spark, tables_dir)
    return rep.semester_report_results(t.semester_reports, dims.classes_dim(t.classes))


def results_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scored results from learning tasks and semester reports."""
    t = Tables(spark, tables_dir)
    classes_typed, enrol = _typed_dims(t)
    return rep.results_fact(rep.learning_task_results(t.learning_tasks, enrol, classes_typed),
                            rep.semester_report_results(t.semester_reports, classes_typed))


def results_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's mean score per reporting date, learning area and type."""
    return rep.results_summary(results_fact(spark, tables_dir))


def reportable_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learning-task rows that feed a report."""
    return rep.reportable_tasks(Tables(spark, tables_dir).learning_tasks)



def results_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result and student totals for every combination of school, year, learning area and type."""
    return rep.results_rollup(results_fact(spark, tables_dir))
