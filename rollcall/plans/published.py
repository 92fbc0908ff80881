"""Published tables: what a warehouse or a dashboard reads, replaced whole by each run.

Every job writes its tables as new versions under an output folder (see
:mod:`rollcall.sources.sinks`).  ``out_dir`` defaults to a folder per job under
the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import national as nat
from rollcall.operators import reports as rep
from rollcall.operators import senior as sen
from rollcall.operators.catalog import form_rows
from rollcall.plans import assessments, attendance, dimensions, national, reports, senior, writing
from rollcall.plans.jobs import job_dir
from rollcall.sources.sinks import publish_table, read_published
from rollcall.sources.tables import Tables

#: Year of the student profile, and the enrolment group of the current year.
PROFILE_YEAR, CURRENT_GROUP = 2024, "2024 Academic"
#: Norm categories of students who may need support.
SUPPORT_CATEGORIES = ("Low", "Very low")

#: Declared columns of the published tables, and the columns each is clustered by.
PUBLISHED_TABLES = {
    "students": (
        "student_code string, school_id bigint, first_name string, preferred_name string, last_name string, "
        "gender string, year_level int, form_group string, status string, date_of_birth date, house string",
        ["status", "student_code", "year_level", "gender"]),
    "current_enrolments": (
        "school_id bigint, class_code string, student_code string", ["class_code", "student_code"]),
    "results": (
        "school_id bigint, time date, learning_area string, subject string, class_code string, teacher string, "
        "student_code string, result_name string, result_grade string, result_score double, type string",
        ["student_code", "type", "learning_area", "time"]),
    "national_outcomes": (
        "aps_year int, school_id bigint, reporting_test string, first_name string, second_name string, "
        "surname string, cases_id string, home_group string, date_of_birth date, gender string, lbote string, "
        "atsi string, " + ", ".join(
            f"{d} double, {d}_band int, {d}_top_two boolean, {d}_bottom_two boolean"
            for d in ("reading", "writing", "spelling", "numeracy", "grammar_punctuation")),
        ["aps_year", "reporting_test", "cases_id"]),
    "general_tests": (
        "school_id bigint, year int, student_number string, student_name string, std_com double, std_ahu double, "
        "std_mst double, year_level string", ["student_number", "year"]),
    "test_scores": (
        "sitting_id bigint, school_id bigint, username string, time timestamp_ntz, year_level string, "
        "scale_score double, test string, category string", ["test", "username", "time", "year_level"]),
    "latest_test_scores": (
        "school_id bigint, username string, " + ", ".join(
            f"{f}_time timestamp_ntz, {f}_year_level string, {f}_scale_score double, {f}_category string"
            for f in ("maths", "reading", "science")), ["username"]),
    "writing_scores": (
        "school_id bigint, username string, test_date date, year_level int, effective_level int, flag string, "
        "score int, scale double, band string, response string",
        ["flag", "username", "effective_level", "test_date"]),
    "writing_criteria": (
        "sitting_id bigint, school_id bigint, username string, date timestamp_ntz, criterion string, score int, "
        "scale double", ["criterion", "username", "date"]),
}


def _publish(df: DataFrame, path: str, columns: str, cluster_by: list[str]) -> int:
    """Publish ``df`` with its declared columns; return the row count that readers see."""
    types = dict(c.split() for c in columns.split(", "))
    rows = publish_table(df.select(*types), path, cluster_by, partition_by=(), casts=types)
    found = read_published(df.sparkSession, path, columns).count()
    if found != rows:
        raise RuntimeError(f"{path}: wrote {rows} rows but {found} are readable")
    return rows


def _general_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """General-test results of students with personal details of the same year."""
    lines = senior.export_lines(spark, tables_dir, "general_test").withColumnRenamed("student_number", "cand_num")
    details = sen.stack_yearly_exports(senior.export_lines(spark, tables_dir, "details"), "personal details summary")
    return sen.gat_scores(lines, details).withColumnRenamed("cand_num", "student_number")


def publish_tables_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the school tables besides the results summary; return each one's clustering and row count."""
    out = out_dir or job_dir(spark, "published_tables")
    enrolments = Tables(spark, tables_dir).enrolments.where(F.col("academic_group") == CURRENT_GROUP)
    tables = {
        "students": dimensions.students_dim(spark, tables_dir),
        "current_enrolments": enrolments,
        "results": reports.results_fact(spark, tables_dir),
        "national_outcomes": national.outcomes_combined(spark, tables_dir).withColumn(
            "date_of_birth", F.try_to_date("date_of_birth")),
        "general_tests": _general_tests(spark, tables_dir),
        "test_scores": assessments.backfill_year_level(spark, tables_dir),
        "latest_test_scores": assessments.latest_scores_wide(spark, tables_dir),
        "writing_scores": writing.writing_scores(spark, tables_dir),
        "writing_criteria": writing.writing_criteria(spark, tables_dir),
    }
    rows = []
    for name, df in tables.items():
        columns, cluster_by = PUBLISHED_TABLES[name]
        rows.append((name, ",".join(cluster_by), _publish(df, os.path.join(out, name), columns, cluster_by)))
    return spark.createDataFrame(rows, "table_name string, clustered_by string, row_count bigint")


def import_rejects_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything the loads set aside, with the reason and the number of rows.

    Report files without a year in their name, form ids that the catalogue
    lists again, and repeated test attempts in national-test payloads.
    """
    out = out_dir or job_dir(spark, "import_rejects")
    t = Tables(spark, tables_dir)
    files = t.semester_reports.groupBy("school_id", "source_file").agg(F.count(F.lit(1)).alias("row_count"))

    def joined(*columns: str):
        return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("item")

    undated = files.where(rep.reporting_period("source_file").isNull()).select(
        F.lit("no year").alias("reason"), joined("school_id", "source_file"), "school_id", "row_count")
    forms = (form_rows(t.test_catalog).groupBy(F.col("form.form_id").alias("form_id"))
             .agg((F.count("form.form_id") - 1).alias("row_count")).where("row_count > 0")
             .select(F.lit("repeated form").alias("reason"), joined("form_id"),
                     F.lit(None).cast("bigint").alias("school_id"), "row_count"))
    attempts = nat.repeated_attempts(t.national_payloads).select(
        F.lit("repeated attempt").alias("reason"), joined("payload_id", "student_id", "domain"), "school_id",
        F.col("attempts").alias("row_count"))
    rejects = undated.unionByName(forms).unionByName(attempts)
    path = os.path.join(out, "import_rejects")
    publish_table(rejects, path, ["reason", "item"], partition_by=())
    return read_published(spark, path, rejects.schema)


def student_profile_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per active student with this year's attendance and grades and the latest test scores.

    Every part is first reduced to one row per student, so none multiplies or
    drops a student; what is not known is NULL.
    """
    out = out_dir or job_dir(spark, "student_profile")
    keys = ["school_id", "student_code"]
    present = (attendance.attendance_daily(spark, tables_dir).where(F.year("date") == PROFILE_YEAR)
               .groupBy(*keys).agg(F.avg("rate").alias("attendance_rate")))
    grades = (reports.results_summary(spark, tables_dir).where(F.year("time") == PROFILE_YEAR)
              .groupBy(*keys).agg(F.avg("academic").alias("academic"), F.avg("work_habits").alias("work_habits")))
    tests = assessments.latest_scores_wide(spark, tables_dir).select(
        "school_id", F.col("username").alias("student_code"), "maths_scale_score", "maths_category",
        "reading_scale_score", "reading_category")
    latest = F.max_by(F.struct("scale", "band"), F.struct("test_date", "scale", "band"))
    essays = (writing.writing_scores(spark, tables_dir).groupBy("school_id", F.col("username").alias("student_code"))
              .agg(latest.alias("w"))
              .select(*keys, F.col("w.scale").alias("writing_scale"), F.col("w.band").alias("writing_band")))
    profile = dimensions.students_dim(spark, tables_dir).where("status = 'Active'").select(
        *keys, "year_level", "form_group")
    for part in (present, grades, tests, essays):
        profile = profile.join(part, keys, "left")
    path = os.path.join(out, "student_profile")
    publish_table(profile, path, keys, partition_by=())
    return read_published(spark, path, profile.schema)


def class_profile_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per class of this year with its students' attendance, results and latest test scores.

    Students come from :func:`student_profile_job`, each counted once in a
    class however often the enrolment is repeated.  ``academic`` is the mean
    of all academic results under the class code.  A class without students
    has a count of 0; what is not known is NULL.
    """
    out = out_dir or job_dir(spark, "class_profile")
    classes = dimensions.classes_dim(spark, tables_dir).where(F.col("year") == PROFILE_YEAR).select(
        "class_id", "school_id", "class_code", "subject_name", "faculty_name", "teacher")
    students = student_profile_job(spark, tables_dir, out)
    needs_support = (F.coalesce(F.col("maths_category").isin(*SUPPORT_CATEGORIES), F.lit(False))
                     | F.coalesce(F.col("reading_category").isin(*SUPPORT_CATEGORIES), F.lit(False)))
    members = (Tables(spark, tables_dir).enrolments.select("school_id", "class_id", "student_code").distinct()
               .join(students, ["school_id", "student_code"]).groupBy("school_id", "class_id")
               .agg(F.count("*").alias("students"), F.avg("attendance_rate").alias("attendance_rate"),
                    F.avg("maths_scale_score").alias("maths_scale_score"),
                    F.avg("reading_scale_score").alias("reading_scale_score"),
                    F.count_if(needs_support).alias("needs_support")))
    results = (reports.results_fact(spark, tables_dir)
               .where((F.col("type") == "Academic") & (F.year("time") == PROFILE_YEAR))
               .groupBy("school_id", "class_code").agg(F.avg("result_score").alias("academic")))
    profile = (classes.join(members, ["school_id", "class_id"], "left").join(results, ["school_id", "class_code"], "left")
               .select(*classes.columns, F.coalesce("students", F.lit(0)).alias("students"), "attendance_rate", "academic",
                       "maths_scale_score", "reading_scale_score",
                       F.coalesce("needs_support", F.lit(0)).alias("needs_support")))
    path = os.path.join(out, "class_profile")
    publish_table(profile, path, ["school_id", "class_id"], partition_by=())
    return read_published(spark, path, profile.schema)


def senior_exports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       reports_root: str | None = None) -> DataFrame:
    """The certificate portal's yearly exports to published tables; returns the study scores.

    Personal details, programs and external results are read from the
    portal's pipe-delimited reports under ``reports_root`` (see
    :func:`rollcall.plans.senior.portal_report`), or without one from the
    landed tables.  Side tables: personal details, school scores with their
    share and moderated value, general tests, final-unit programs, and
    predicted scores with student and teacher.
    """
    out = out_dir or job_dir(spark, "senior_exports")

    def published(df: DataFrame, name: str, cluster_by: list[str]) -> DataFrame:
        path = os.path.join(out, name)
        publish_table(df, path, cluster_by, partition_by=())
        return read_published(spark, path, df.schema)

    def lines(kind: str) -> DataFrame:
        return senior.export_lines(spark, tables_dir, kind)

    if reports_root is None:
        details, programs = lines("details"), lines("program")
        results = Tables(spark, tables_dir).senior_results.withColumnRenamed("line_no", "line")
    else:
        details, programs, results = (senior.portal_report(spark, reports_root, layout)
                                      for layout in ("personal_details", "school_program", "external_results"))
    students = published(sen.senior_students(details), "personal_details", ["student_number", "year"])
    units = published(sen.final_unit_programs(programs), "final_unit_programs", ["class_group", "year"])
    published(senior.moderated_school_scores(spark, tables_dir), "school_scores", ["student_number", "year"])
    general_tests = lines("general_test").withColumnRenamed("student_number", "cand_num")
    published(sen.gat_scores(general_tests, students), "general_tests", ["cand_num", "year"])
    published(sen.predicted_vs_achieved(lines("prediction"), students, units), "predicted_scores",
              ["student_number", "year"])
    scores = sen.subject_dux(sen.study_scores(results)).select(
        "school_id", "year", "unit_name", "student_number", "unit_code", "class_code", "teacher_code",
        F.col("study_score_value").alias("study_score"), "is_subject_dux")
    return published(scores, "study_scores", ["school_id", "unit_name", "student_number"])
