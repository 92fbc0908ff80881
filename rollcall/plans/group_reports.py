"""Group-report queries over the landed lines of downloaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import group_reports as gr
from rollcall.sources.tables import Tables


def merge_group_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sittings of all group reports, each once however many downloads hold it."""
    return gr.merge_group_reports(gr.landed_sittings(Tables(spark, tables_dir).group_reports))


def group_report_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's latest group-report score per test with its norm category."""
    merged = merge_group_reports(spark, tables_dir)
    return gr.group_report_scores(merged, Tables(spark, tables_dir).test_catalog, latest_only=True)
