"""Roster reconciliation with the test portal and import tables for other systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.lookups import map_lookup
from rollcall.functions.ranking import ordinal_within
from rollcall.functions.text import title_case

MATHS_CLASS = r"^1?[0-9]MAT"
ENGLISH_CLASS = r"^1?[0-9](ENG|EAL)"
TAG_CLASS = r"^1?[0-9](MAT|ENG|EAL)[A-H]$"
MIN_ENROLMENT_DAYS = 30
RETAINED_SUBSTRINGS = ("utor", "xtension")
# Retest tag per test family, in the order they are listed.
RETEST_TAGS = (("Maths", "Maths adaptive"), ("Reading", "Reading adaptive"))
RECENT_DAYS = 90
BATCH_SIZE = 500
PLATFORM_CLASS = r"^([0-9]{1,2}[A-Z]{3})"
# House colours of the sports carnival.
HOUSE_COLOURS = {"Banksia": "Red", "Wattle": "Yellow", "Grevillea": "Green", "Acacia": "Blue"}


def import_roster(students_typed: DataFrame) -> DataFrame:
    """Active students in the portal's import layout; passwords are never filled."""
    return (students_typed.where(F.col("status") == "Active")
            .select("school_id", F.col("student_code").alias("username"),
                    F.col("student_code").alias("unique_id"),
                    title_case("last_name").alias("family_name"),
                    F.col("first_name").alias("given_name"),
                    F.date_format("date_of_birth", "dd-MM-yyyy").alias("dob"), "gender",
                    F.col("year_level").alias("school_year"),
                    F.lit(None).cast("string").alias("password")))


def core_class_tags(students_typed: DataFrame, enrolments_typed: DataFrame,
                    year: int) -> DataFrame:
    """Form, English and Maths class per active student from one year's enrolments.

    Per student and subject the class with the latest start wins (ties to
    the greatest code); the tag is ``form,english,maths``, NULL when a part
    is missing.
    """
    e = enrolments_typed.where(F.col("year") == year)
    is_maths = F.col("class_code").rlike(MATHS_CLASS)
    is_english = ~is_maths & F.col("class_code").rlike(ENGLISH_CLASS)
    order = F.struct("start", "class_code")
    picked = (e.where(is_maths | is_english)
              .groupBy("school_id", F.col("student_code").alias("username"))
              .agg(F.max_by(F.when(is_english, F.col("class_code")), F.when(is_english, order))
                   .alias("english"),
                   F.max_by(F.when(is_maths, F.col("class_code")), F.when(is_maths, order))
                   .alias("maths")))
    roster = (students_typed.where(F.col("status") == "Active")
              .select("school_id", F.col("student_code").alias("username"), "form_group"))
    return (roster.join(picked, ["school_id", "username"], "inner")
            .select("school_id", "username", "form_group", "english", "maths",
                    F.concat("form_group", F.lit(","), "english", F.lit(","), "maths")
                    .alias("core_tag")))


def enrolment_tags(enrolments: DataFrame, groups: Sequence[str],
                   pattern: str = TAG_CLASS, min_days: int = MIN_ENROLMENT_DAYS) -> DataFrame:
    """``<class> <teacher> <start year>`` tags of enrolments longer than ``min_days``."""
    long_enough = F.col("finish") > F.col("start") + F.make_dt_interval(F.lit(min_days))
    tag = F.concat_ws(" ", "class_code", F.coalesce("teacher_code", F.lit("")),
                      F.year("start").cast("string"))
    return (enrolments.where(F.col("academic_group").isin(*groups) & long_enough
                             & F.col("class_code").rlike(pattern))
            .select("school_id", F.col("student_code").alias("username"), tag.alias("tag"))
            .distinct())


def retained_tags(candidates: DataFrame,
                  substrings: Sequence[str] = RETAINED_SUBSTRINGS) -> DataFrame:
    """Existing portal tags containing a configured substring, once per substring.

    The substrings are a literal array tested per tag, so no join is needed.
    """
    subs = F.array(*[F.lit(s) for s in substrings])
    t = candidates.select("school_id", "username", F.explode("tags").alias("t"))
    return (t.select("school_id", "username", F.col("t.name").alias("tag"),
                     F.explode(F.filter(subs, lambda s: F.col("t.name").contains(s)))
                     .alias("substring")))


def retest_tags(roster: DataFrame, latest: DataFrame, as_of: str,
                days: int = RECENT_DAYS) -> DataFrame:
    """Retest tags for roster students without a recent Maths or Reading result.

    ``as_of`` is a local date; a result exactly ``days`` old is not recent.
    """
    cutoff = F.lit(f"{as_of} 00:00:00").cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    recent = (latest.where(F.col("time") > cutoff)
              .select("school_id", "username", "test").distinct())
    wanted = F.array(*[F.struct(F.lit(f).alias("test"), F.lit(t).alias("tag"))
                       for f, t in RETEST_TAGS])
    need = roster.select("school_id", "username", F.inline(wanted))
    return (need.join(recent, ["school_id", "username", "test"], "left_anti")
            .select("school_id", "username", "tag"))


def student_tag_lists(enrolment: DataFrame, retained: DataFrame, retest: DataFrame) -> DataFrame:
    """Each student's tags joined with ', ': enrolment, retained, Maths, then Reading.

    Within a source tags sort by text; duplicates stay.  A student's list
    is bounded by their own tags.
    """
    ranked = (enrolment.select("school_id", "username", "tag", F.lit(0).alias("src"))
              .unionByName(retained.select("school_id", "username", "tag", F.lit(1).alias("src")))
              .unionByName(retest.select(
                  "school_id", "username", "tag",
                  (F.lit(2) + F.when(F.col("tag") == RETEST_TAGS[0][1], 0).otherwise(1))
                  .alias("src"))))
    return (ranked.groupBy("school_id", "username")
            .agg(F.array_sort(F.collect_list(F.struct("src", "tag"))).alias("t"))
            .select("school_id", "username",
                    F.array_join(F.transform("t", lambda x: x["tag"]), ", ").alias("tags")))


def tag_vocabulary(*tag_tables: DataFrame) -> DataFrame:
    """Every distinct tag of a school, sorted by code point and joined with ','.

    Tags are made distinct per school first, so the list gathered per school
    is bounded by its vocabulary, not by its rows.
    """
    tags = None
    for t in tag_tables:
        part = t.select("school_id", "tag")
        tags = part if tags is None else tags.unionByName(part)
    return (tags.distinct().groupBy("school_id")
            .agg(F.array_join(F.array_sort(F.collect_list("tag")), ",").alias("vocabulary")))


def roster_changes(roster: DataFrame, candidates: DataFrame, tag_lists: DataFrame) -> DataFrame:
    """Add, update or unenrol actions bringing portal candidates in line with the roster.

    Membership alone decides: a roster student without an account is added,
    one with an account updated, an account without a roster student
    unenrolled.  One full outer join on (school, username).
    """
    accounts = (candidates.groupBy("school_id", "username")
                .agg(F.min("candidate_id").alias("candidate_id")))
    r = roster.select("school_id", "username", "family_name", "given_name", "dob", "school_year",
                      F.lit(True).alias("_in_roster"))
    joined = (r.join(accounts, ["school_id", "username"], "full_outer")
              .join(tag_lists, ["school_id", "username"], "left"))
    action = (F.when(F.col("_in_roster").isNull(), "unenrol")
              .when(F.col("candidate_id").isNull(), "add").otherwise("update"))
    tags = F.when(F.col("_in_roster").isNull(), F.lit("")).otherwise(F.coalesce("tags", F.lit("")))
    return joined.select("school_id", "username", action.alias("action"), "candidate_id",
                         "family_name", "given_name", "dob", "school_year", tags.alias("tags"))


def import_batches(changes: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Import files of at most ``size`` rows: updates numbered by username, one file of
    new students and one of unenrolments per school.

    Update rows are numbered with :func:`ordinal_within`, so a large school's
    updates are spread over many tasks.
    """
    updates = ordinal_within(changes.where(F.col("action") == "update"), ["school_id"],
                             ["username"], "_ord")
    upd = updates.select("school_id", "username", F.lit("update").alias("file_kind"),
                         (F.floor((F.col("_ord") - 1) / size) + 1).cast("int").alias("batch"))
    others = (changes.where(F.col("action") != "update")
              .select("school_id", "username",
                      F.when(F.col("action") == "add", "new").otherwise("unenrol").alias("file_kind"),
                      F.lit(1).alias("batch")))
    return upd.unionByName(others)


def learning_platform_import(students_typed: DataFrame, class_enrolments: DataFrame,
                             domain: str, year: int, pattern: str = PLATFORM_CLASS) -> DataFrame:
    """One row per active student, class prefix and teacher for a learning platform."""
    active = (students_typed.where(F.col("status") == "Active")
              .select("school_id", "student_code", "first_name", "last_name"))
    prefix = F.regexp_extract("class_code", pattern, 1)
    classes = (class_enrolments.where((F.year("start") == year) & (prefix != ""))
               .select("school_id", "student_code", prefix.alias("class_name"), "teacher"))
    return (active.join(classes, ["school_id", "student_code"], "inner")
            .select("school_id", "student_code",
                    F.concat("student_code", F.lit("@" + domain)).alias("email"),
                    "first_name", "last_name", "class_name", "teacher")
            .dropDuplicates(["school_id", "student_code", "class_name", "teacher"]))


def sports_import(students: DataFrame, house_colours=HOUSE_COLOURS) -> DataFrame:
    """Active students in the sports-carnival layout with house colours."""
    return (students.where(F.col("status") == "Active")
            .select("student_code", title_case("first_name").alias("first_name"),
                    title_case("last_name").alias("last_name"),
                    F.substring("gender", 1, 1).alias("gender"),
                    F.col("year_level").substr(F.lit(6), F.length("year_level")).alias("year_level"),
                    map_lookup(house_colours, F.col("house")).alias("house"),
                    F.try_to_date(F.trim("date_of_birth"), "d/M/yyyy").alias("date_of_birth"),
                    "form_group"))
