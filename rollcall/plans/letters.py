"""Chart data, group reports and letters home over a folder of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import catalog as cat
from rollcall.operators import dimensions as dims
from rollcall.operators import letters as let
from rollcall.operators import scores as sc
from rollcall.plans.assessments import AS_OF
from rollcall.sources.sinks import read_export_csv, write_csv
from rollcall.sources.tables import Tables

#: Test and form of the wide group report.
GROUP_REPORT_TEST, GROUP_REPORT_FORM = "Maths Adaptive 3rd Series", "Test 1"


def norm_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart bands of every test's norm percentiles across year levels."""
    return let.norm_bands(Tables(spark, tables_dir).test_catalog)


def sitting_group_report(spark: SparkSession, tables_dir: str,
                         test_name: str = GROUP_REPORT_TEST,
                         form_name: str = GROUP_REPORT_FORM) -> DataFrame:
    """Wide group report of one form with a column per question.

    The catalogue is a small, fixed table; the form's id and question count
    are read from it to fix the report's columns before the sittings are
    touched.
    """
    t = Tables(spark, tables_dir)
    items = cat.item_catalog(t.test_catalog).where(
        (F.col("test_name") == test_name) & (F.col("form_name") == form_name))
    form = items.groupBy("test_id", "form_id").agg(F.max("position").alias("n")).collect()
    if not form:
        raise LookupError(f"no form {form_name!r} of test {test_name!r} in the catalogue")
    row = form[0]
    return let.sitting_group_report(t.test_sittings, int(row["n"]), int(row["test_id"]),
                                    int(row["form_id"]))


def parent_letter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each household's student with the latest recent Maths and Reading result, wording and goals.

    Students without a household in the export keep one row, without title
    and address, so that nobody goes without a letter.
    """
    t = Tables(spark, tables_dir)
    scores = sc.sitting_scores(t.test_sittings, t.test_catalog)
    students = dims.students_dim(t.students, statuses=("Active",))
    households = t.households.select("school_id", "student_code", "household_title",
                                     F.col("adult_1_email").alias("adult_email")).distinct()
    return let.parent_letter_table(scores, students, AS_OF, households)


def parent_letters_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the letter table as a mail-merge CSV per school; return it read back."""
    from rollcall.plans.jobs import job_dir
    out = out_dir or job_dir(spark, "parent_letters")
    table = parent_letter_table(spark, tables_dir)
    path = os.path.join(out, "parent_letters")
    write_csv(table.repartitionByRange("school_id", "username"), path)
    return read_export_csv(spark, path, table.schema).select(*table.columns)
