"""Writing assessment queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import writing as wr
from rollcall.sources.tables import Tables


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return wr.writing_sittings_flat(t.writing_sittings, t.test_catalog)


def writing_sittings_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed writing sittings flattened with flag, score, scale, band and criteria."""
    return _flat(spark, tables_dir).drop("test_id")


def writing_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One writing result per student and test date."""
    return wr.writing_scores(_flat(spark, tables_dir))


def criteria_scales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale value of each criterion score of the writing test."""
    return wr.criteria_scales(Tables(spark, tables_dir).test_catalog)


def writing_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Criterion scores of OK writing sittings with their scale values."""
    t = Tables(spark, tables_dir)
    return wr.writing_criteria(wr.writing_sittings_flat(t.writing_sittings, t.test_catalog),
                               wr.criteria_scales(t.test_catalog))
