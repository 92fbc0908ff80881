"""Student, class, subject and enrolment tables from the roster exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import tail_int, title_case


def _per_file_year(df: DataFrame, year_expr) -> DataFrame:
    """One academic year per (school_id, source_file): the half-even rounded mean.

    A per-file aggregate is tiny (one row per export file); joining it back
    lets the planner broadcast it instead of shuffling the rows by file,
    which would put a whole large file in one task.
    """
    return (df.groupBy("school_id", "source_file")
            .agg(F.rint(F.avg(year_expr)).cast("int").alias("year")))


def classes_dim(classes: DataFrame) -> DataFrame:
    """Typed classes with one academic year per class export file.

    The year of a file is the mean calendar year of its class starts,
    rounded half to even; ``teacher`` is the class manager.
    """
    years = _per_file_year(classes, F.year("start"))
    return (classes.join(years, ["school_id", "source_file"], "left")
            .select("class_id", "school_id", "class_code", "name", "faculty_name",
                    "subject_code", "subject_name", "year_level_short",
                    F.col("manager_code").alias("teacher"), "start", "finish",
                    "year", "source_file"))


def subjects_dim(classes_typed: DataFrame) -> DataFrame:
    """One row per subject code; name and learning area of the latest class row.

    "Latest" is the greatest (year, class_id), a total order, so the winner
    does not depend on file or row order.
    """
    return (classes_typed.where(F.col("subject_code").isNotNull())
            .groupBy("school_id", "subject_code")
            .agg(F.max_by(F.struct("subject_name", "faculty_name"),
                          F.struct("year", "class_id")).alias("w"))
            .select("school_id", "subject_code",
                    F.col("w.subject_name").alias("subject_name"),
                    F.col("w.faculty_name").alias("learning_area")))


def class_enrolments(enrolments: DataFrame, classes: DataFrame) -> DataFrame:
    """Each class membership with its class's name, faculty and teacher.

    Memberships of classes missing from the class export are dropped.
    """
    c = classes.select("school_id", "class_id", F.col("name").alias("class_name"),
                       "faculty_name", F.col("manager_code").alias("teacher"))
    return (enrolments.join(c, ["school_id", "class_id"], "inner")
            .select("school_id", "student_code", "class_id", "class_code", "class_name",
                    "faculty_name", "teacher", "academic_group", "start", "finish"))


def class_subjects(classes_typed: DataFrame) -> DataFrame:
    """Subject and learning area per (school_id, year, class_code).

    A class code can repeat within a school and year; the class with the
    greatest ``class_id`` gives the values.
    """
    return (classes_typed.groupBy("school_id", "year", "class_code")
            .agg(F.max_by(F.struct("subject_code", "faculty_name"), F.col("class_id")).alias("w"))
            .select("school_id", "year", "class_code",
                    F.col("w.subject_code").alias("subject_code"),
                    F.col("w.faculty_name").alias("learning_area")))


def enrolments_dim(enrolments: DataFrame, classes_typed: DataFrame) -> DataFrame:
    """Deduplicated enrolments with one year per export file and their subject.

    The year of a file is the half-even rounded mean of each row's
    (start year + finish year) / 2.  Overlapping exports repeat rows; one row
    per (school, student, class, year) is kept, the one with the latest
    finish (an open-ended enrolment ranks last).
    """
    mid_year = (F.year("start") + F.year("finish")) / F.lit(2.0)
    years = _per_file_year(enrolments, mid_year)
    subjects = class_subjects(classes_typed)
    keyed = (enrolments.join(years, ["school_id", "source_file"], "left")
             .join(subjects, ["school_id", "year", "class_code"], "left"))
    w = (Window.partitionBy("school_id", "student_code", "class_code", "year")
         .orderBy(F.col("finish").desc_nulls_last(), F.col("start").desc_nulls_last(),
                  F.col("source_file").desc(), F.col("teacher_code").desc_nulls_last(),
                  F.col("academic_group").desc_nulls_last()))
    return (keyed.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select("school_id", "student_code", "class_code", "year", "subject_code",
                    "learning_area", "start", "finish", "teacher_code", "academic_group"))


def students_dim(students: DataFrame, statuses=("Active", "Left")) -> DataFrame:
    """Current and former students with names title-cased and fields typed.

    Birth dates are day/month/year text with or without leading zeros;
    impossible or empty dates become NULL.  The year level is the number in
    the last two characters of the level text.
    """
    return (students.where(F.col("status").isin(*statuses))
            .select("student_code", "school_id",
                    title_case("first_name").alias("first_name"),
                    title_case("preferred_name").alias("preferred_name"),
                    title_case("last_name").alias("last_name"),
                    "gender",
                    tail_int("year_level", 2).alias("year_level"),
                    "form_group", "status",
                    F.try_to_date(F.trim("date_of_birth"), "d/M/yyyy").alias("date_of_birth"),
                    "house"))


def resolve_cycles(cycles: DataFrame, requests: DataFrame) -> DataFrame:
    """Find cycle ids for requests by name, title, (year, name) or relevance.

    ``cycles`` has ``school_id, kind, cycle_id, name, year, is_relevant,
    position``; ``requests`` has ``school_id, kind`` and any of ``name``,
    ``year`` and ``relevant`` (NULL fields are not tested).  The first
    matching cycle by ``position`` wins, so the answer is deterministic.
    """
    req = requests.withColumn("_req", F.monotonically_increasing_id())
    c = cycles.alias("c")
    r = req.alias("r")
    cond = ((F.col("r.school_id") == F.col("c.school_id")) & (F.col("r.kind") == F.col("c.kind"))
            & (F.col("r.name").isNull() | (F.col("r.name") == F.col("c.name")))
            & (F.col("r.year").isNull() | (F.col("r.year") == F.col("c.year")))
            & (F.col("r.relevant").isNull() | (F.col("r.relevant") == F.col("c.is_relevant"))))
    matched = (r.join(c, cond, "left")
               .groupBy(F.col("r._req"), F.col("r.school_id"), F.col("r.kind"), F.col("r.name"),
                        F.col("r.year"), F.col("r.relevant"))
               .agg(F.min_by(F.col("c.cycle_id"), F.col("c.position")).alias("cycle_id")))
    return matched.drop("_req")


def current_enrolments(enrolments: DataFrame, cycles: DataFrame) -> DataFrame:
    """(class, student) pairs of each school's first academic cycle marked relevant."""
    first = (cycles.where((F.col("kind") == "academic") & F.col("is_relevant"))
             .groupBy("school_id").agg(F.min_by("name", "position").alias("academic_group")))
    return (enrolments.join(first, ["school_id", "academic_group"], "left_semi")
            .select("school_id", "class_code", "student_code").distinct())


_RESERVED = r'[<>:"/\\|?*]'


def sanitise_file_name(c) -> F.Column:
    """Drop characters that file systems reserve and collapse repeated spaces."""
    return F.regexp_replace(F.regexp_replace(c, _RESERVED, ""), " {2,}", " ")


def pending_exports(cycles: DataFrame, manifest: DataFrame, force: str | None = None) -> DataFrame:
    """Cycles whose expected export file is absent from ``manifest``, plus forced ones.

    The expected file of a cycle is ``<name>.csv`` with reserved characters
    removed.  Report cycles count only with ``type = 1``.  ``force`` is
    ``'all'``, ``'current'`` (the relevant cycles) or ``'first'`` (the first
    listed per school and kind).
    """
    eligible = cycles.where((F.col("kind") != "report") | (F.col("type") == 1))
    expected = eligible.withColumn(
        "file_name", F.concat(sanitise_file_name(F.col("name")), F.lit(".csv")))
    missing = expected.join(manifest.select("school_id", "file_name"),
                            ["school_id", "file_name"], "left_anti")
    if force == "all":
        forced = expected
    elif force == "current":
        forced = expected.where(F.col("is_relevant"))
    elif force == "first":
        w = Window.partitionBy("school_id", "kind").orderBy("position")
        forced = expected.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    else:
        forced = expected.limit(0)
    return missing.unionByName(forced).distinct()
