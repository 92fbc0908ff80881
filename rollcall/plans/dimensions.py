"""Student, class, subject and enrolment queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import dimensions as dims
from rollcall.sources.tables import Tables


def classes_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed classes with one academic year per class export file."""
    return dims.classes_dim(Tables(spark, tables_dir).classes)


def subjects_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per subject code with its latest name and learning area."""
    return dims.subjects_dim(classes_dim(spark, tables_dir))


def class_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class membership with its class's name, faculty and teacher."""
    t = Tables(spark, tables_dir)
    return dims.class_enrolments(t.enrolments, t.classes)


def enrolments_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated enrolments with a year per export file and their subject."""
    t = Tables(spark, tables_dir)
    return dims.enrolments_dim(t.enrolments, dims.classes_dim(t.classes))


def students_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and former students with typed fields and title-cased names."""
    return dims.students_dim(Tables(spark, tables_dir).students)
