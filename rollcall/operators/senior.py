"""Senior certificate results: yearly exports stacked, scores shared, moderated and ranked.

The certificate portal delivers one export per kind and year, named
``<stem> <year>.csv``.  These operators stack them, type them and join them
into the school's senior tables: personal details, school-assessed scores
with their moderated values, general-test components, study scores with
each subject's dux, final-unit programs and predicted against achieved
scores.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.lookups import map_lookup
from rollcall.functions.text import base_name, title_case

# Subjects whose moderation chart omits the prefix that school scores carry.
MODERATION_PREFIXES = {
    "MATHEMATICAL METHODS": "MATHS: MATHEMATICAL METHODS",
    "FURTHER MATHEMATICS": "MATHS: FURTHER MATHEMATICS",
    "GENERAL MATHEMATICS": "MATHS: GENERAL MATHEMATICS",
    "SPECIALIST MATHEMATICS": "MATHS: SPECIALIST MATHEMATICS",
    "FRENCH": "LANGUAGES: FRENCH",
    "CHINESE FIRST LANGUAGE": "LANGUAGES: CHINESE FIRST LANGUAGE",
    "CHINESE SECOND LANGUAGE": "LANGUAGES: CHINESE SECOND LANGUAGE",
    "CHINESE SECOND LANGUAGE ADVANCED": "LANGUAGES: CHINESE SECOND LANGUAGE ADVANCED",
}

# Canonical subject names of title-cased program and score unit names.
PROGRAM_ALIASES = {
    "English (Eal)": "English (EAL)",
    "Algorithmics (Hess)": "Algorithmics (HESS)",
    "Health And Human Development": "Health and Human Development",
    "Applied Comp: Software Development": "Applied Computing: Software Development",
    "Computing: Software Development": "Applied Computing: Software Development",
    "Software Development": "Applied Computing: Software Development",
    "Chinese Second Lang. Adv.": "Chinese Second Language Advanced",
    "History: Revolutions": "History Revolutions",
    "Mathematical Methods (Cas)": "Mathematical Methods",
    "Food And Technology": "Food Studies",
    "Computing: Informatics": "Applied Computing: Data Analytics",
}
# Score unit names also fold the retired Further Mathematics into General Mathematics.
SCORE_ALIASES = {**PROGRAM_ALIASES, "Further Mathematics": "General Mathematics"}

# A study score is a plain number; other texts (ungraded, withheld) mean no score.
STUDY_SCORE = r"^[0-9]+(\.[0-9]+)?$"

MATHS_PREFIX, LANGUAGES_PREFIX = "MATHS", "LANGUAGES"


def stack_yearly_exports(exports: DataFrame, stem: str) -> DataFrame:
    """Keep rows of files named ``<stem> <year>.csv`` and add that ``year``; ignore other files."""
    pattern = "^" + stem.replace(" ", r"\s") + r" ([0-9]{4})\.csv$"
    year = F.regexp_extract(base_name(F.col("source_file")), pattern, 1)
    return exports.where(year != "").withColumn("year", year.cast("int"))


def canonical_subject(name: Column, aliases: Mapping[str, str] = SCORE_ALIASES) -> Column:
    """Drop a ``MATHS: `` or ``LANGUAGES: `` prefix, title-case, then apply the aliases."""
    bare = (F.when(F.substring(name, 1, 5) == MATHS_PREFIX, F.substring(name, 8, 1 << 20))
            .when(F.substring(name, 1, 9) == LANGUAGES_PREFIX, F.substring(name, 12, 1 << 20))
            .otherwise(name))
    titled = title_case(bare)
    return F.coalesce(map_lookup(aliases, titled), titled)


def senior_students(details: DataFrame) -> DataFrame:
    """Personal details of all years, blanks filled with empty text, surname and first name renamed."""
    stacked = stack_yearly_exports(details, "personal details summary")
    text_cols = [c for c, t in stacked.dtypes if t == "string" and c != "source_file"]
    return (stacked.fillna("", subset=text_cols)
            .withColumnRenamed("family_name", "surname"))


def school_score_shares(scores: DataFrame) -> DataFrame:
    """School-assessed results with their share of the maximum (0-1); student names trimmed."""
    stacked = stack_yearly_exports(scores, "school scores")
    share = F.try_divide(F.col("result").try_cast("double"), F.col("max_score").try_cast("int"))
    return (stacked.withColumn("student_name", F.trim("student_name"))
            .withColumn("result_percentage", share))


def moderation_lookup(points: DataFrame) -> DataFrame:
    """Distinct moderated scores keyed by (year, prefixed subject, ``<GA number> - <GA name>``, school score)."""
    subject = F.coalesce(map_lookup(MODERATION_PREFIXES, F.col("subject")), F.col("subject"))
    return (points.select("school_id", "year", subject.alias("subject"),
                          F.concat_ws(" - ", F.col("ga_number").cast("string"), "ga_name").alias("ga"),
                          F.col("school_score").cast("string").alias("school_score"),
                          "moderated_score")
            .distinct())


def moderated_school_scores(shares: DataFrame, lookup: DataFrame) -> DataFrame:
    """School scores with their moderated value, matched on year, raw unit name, GA and score text.

    The unit name is made canonical only after the match, which needs the
    portal's raw name.
    """
    s = shares.alias("s")
    m = lookup.alias("m")
    cond = ((F.col("s.school_id") == F.col("m.school_id")) & (F.col("s.year") == F.col("m.year"))
            & (F.col("s.unit_name") == F.col("m.subject")) & (F.col("s.ga") == F.col("m.ga"))
            & (F.col("s.result") == F.col("m.school_score")))
    joined = s.join(m, cond, "left")
    return joined.select(
        *[f"s.{c}" for c in shares.columns if c != "unit_name"],
        canonical_subject(F.col("s.unit_name")).alias("unit_name"),
        F.col("m.school_score").alias("school_score"),
        F.col("m.moderated_score").alias("moderated_score"))


def gat_scores(gat: DataFrame, students: DataFrame) -> DataFrame:
    """General-test components with the year level the student had that year.

    The candidate number column may be spelt ``cand_num`` or ``candnum``.
    """
    cand = "cand_num" if "cand_num" in gat.columns else "candnum"
    g = stack_yearly_exports(gat, "gat scores").withColumnRenamed(cand, "cand_num")
    levels = students.select("school_id", "year", F.col("student_number").alias("cand_num"),
                             "year_level")
    return (g.join(levels, ["school_id", "year", "cand_num"], "inner")
            .select("school_id", "year", "cand_num", "student_name", "std_com", "std_ahu",
                    "std_mst", "year_level"))


def study_scores(external: DataFrame) -> DataFrame:
    """First study score per (year, unit, student), with scores that are not numbers blanked.

    The unit name loses its last character (the unit number) and is
    trimmed.  ``line`` orders the rows of a file and the first row wins; of
    repeated line numbers the one with the greater unit, class, teacher and
    score is taken.
    """
    stacked = stack_yearly_exports(external, "external scores")
    unit = F.trim(F.expr("substring(unit_name, 1, length(unit_name) - 1)"))
    ties = [c for c in ("unit_code", "class_code", "teacher_code") if c in external.columns] + ["study_score_value"]
    w = (Window.partitionBy("school_id", "year", "unit_name", "student_number")
         .orderBy("line", *[F.col(c).desc_nulls_last() for c in ties], F.xxhash64(*external.columns)))
    value = F.when(F.col("study_score").rlike(STUDY_SCORE), F.col("study_score").try_cast("double"))
    return (stacked.withColumn("unit_name", unit).withColumn("study_score_value", value)
            .withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n"))


def subject_dux(scores: DataFrame) -> DataFrame:
    """Flag every student tied on the top study score of a unit in a year; no scores means no dux."""
    top = F.max("study_score_value").over(Window.partitionBy("school_id", "year", "unit_code"))
    return scores.withColumn("is_subject_dux",
                             F.coalesce(F.col("study_score_value") == top, F.lit(False)))


def final_unit_programs(programs: DataFrame) -> DataFrame:
    """Final-unit (name ending in 4) enrolments with a canonical subject and trimmed class code."""
    stacked = stack_yearly_exports(programs, "school program summary")
    text_cols = [c for c, t in stacked.dtypes if t == "string" and c != "source_file"]
    final = stacked.fillna("", subset=text_cols).where(F.col("unit_name").endswith("4"))
    subject = F.expr("substring(unit_name, 1, length(unit_name) - 2)")
    return (final.withColumn("subject", canonical_subject(subject, PROGRAM_ALIASES))
            .withColumn("class_group", F.trim("class_code")))


def predicted_vs_achieved(predicted: DataFrame, students: DataFrame,
                          programs: DataFrame) -> DataFrame:
    """Predicted and achieved scores with the student's details and the class teacher.

    Students match on (year, surname, first name); when namesakes match
    several students every match is kept and ``namesakes`` counts them.
    The teacher comes from the final-unit program of that subject and class.
    """
    p = (stack_yearly_exports(predicted, "predicted scores")
         .withColumn("class_group", F.trim("class_group")))
    people = students.select("school_id", "year", "surname", "first_name", "student_number",
                             "external_id", "gender")
    name_keys = ["school_id", "year", "surname", "first_name"]
    counts = people.groupBy(*name_keys).agg(F.count(F.lit(1)).alias("namesakes"))
    matched = (p.join(people, name_keys, "inner").join(counts, name_keys, "inner"))
    teachers = (programs.select("school_id", "year", "subject", "class_group", "teacher_code",
                                "teacher_name").distinct())
    out = matched.join(teachers, ["school_id", "year", "subject", "class_group"], "left")
    return out.select("school_id", "year", "subject", F.col("surname").alias("last_name"),
                      "first_name", "year_level", F.col("class_group").alias("class"),
                      "achieved", "predicted", "student_number",
                      F.col("external_id").alias("student_code"), "gender",
                      F.col("teacher_code").alias("teacher"), "teacher_name", "namesakes")
