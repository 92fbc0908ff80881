"""Attendance queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import attendance as att
from rollcall.sources.tables import Tables


def attendance_halfdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Morning and afternoon half-days with their attendance value."""
    return att.attendance_halfdays(Tables(spark, tables_dir).attendance)


def attendance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's attendance rate per day."""
    return att.attendance_daily(Tables(spark, tables_dir).attendance)


def absence_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's unbroken spells of full-day absence."""
    return att.absence_spells(attendance_daily(spark, tables_dir))
