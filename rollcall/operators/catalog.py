"""Assessment catalogue (tests, forms, items) and test-portal candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import DEFAULT_TZ, local_date, local_midnight_utc


def form_rows(tests: DataFrame) -> DataFrame:
    """Every (test, form) of the catalogue with the form's position in its test."""
    return tests.select("test_id", "test_name", "family", "report_type",
                        F.posexplode("forms").alias("form_position", "form"))


def test_form_catalog(tests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per form id with its test's name, family and report type.

    A form id listed under two tests keeps the first test by ``test_id``; the
    other listings are returned as rejects.  The catalogue holds a handful
    of tests, so the window here runs over a few hundred rows.
    """
    rows = form_rows(tests).select(
        "test_id", F.col("form.form_id").alias("form_id"), "test_name", "family", "report_type",
        F.col("form.form_name").alias("form_name"), F.col("form_position").cast("int"))
    ranked = rows.withColumn("_n", F.row_number().over(
        Window.partitionBy("form_id").orderBy("test_id", "form_position")))
    keep = ranked.where("_n = 1").drop("_n")
    rejects = ranked.where("_n > 1").drop("_n")
    return keep, rejects


def item_catalog(tests: DataFrame) -> DataFrame:
    """All questions of all forms, labelled with test and form ids and names."""
    forms = form_rows(tests)
    return (forms.select("test_id", "test_name", F.col("form.form_id").alias("form_id"),
                         F.col("form.form_name").alias("form_name"),
                         F.explode("form.items").alias("item"))
            .select("test_id", "test_name", "form_id", "form_name",
                    F.col("item.position").cast("int").alias("position"),
                    F.col("item.classification").alias("classification"),
                    F.col("item.difficulty").alias("difficulty")))


def item_key(items: DataFrame) -> DataFrame:
    """Question key per form: number, strand, difficulty and a zero placeholder."""
    return items.select("form_id", F.col("position").alias("question"),
                        F.col("classification").alias("strand"), "difficulty",
                        F.lit(0.0).alias("percentage_correct"))


def candidate_details(candidates: DataFrame) -> DataFrame:
    """Existing portal candidates flattened to one row each.

    Tags are joined with ',' in stored order; enrolment status becomes a
    word; unfinished sittings are listed as ``test form``.  Passwords are
    never read.
    """
    status = (F.when(F.col("enrolled") == 1, "Enrolled")
              .when(F.col("enrolled") == 0, "Unenrolled").otherwise("Pre-enrolled"))
    tags = F.coalesce(F.array_join(F.transform("tags", lambda t: t["name"]), ","), F.lit(""))
    open_sittings = F.filter("sittings", lambda s: s["completed"].isNull())
    unfinished = F.coalesce(F.array_join(F.transform(
        open_sittings, lambda s: F.concat_ws(" ", s["test_name"], s["form_name"])), ","), F.lit(""))
    return candidates.select("candidate_id", "school_id", "username", "family_name", "given_name",
                             "middle_name", "dob_string", "gender", tags.alias("tags"),
                             "unique_id", status.alias("status"), "year_label",
                             unfinished.alias("unfinished"))


def sitting_status(candidates: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per sitting assigned to a candidate, Completed or Incomplete, local dates."""
    s = candidates.select("candidate_id", "username", F.explode("sittings").alias("s"))
    return s.select(
        "candidate_id", "username", F.col("s.sitting_id").alias("sitting_id"),
        F.col("s.test_name").alias("test_name"), F.col("s.form_name").alias("form_name"),
        F.when(F.col("s.completed").isNotNull(), "Completed").otherwise("Incomplete").alias("status"),
        F.date_format(local_date("s.created", tz), "dd-MM-yyyy").alias("assigned"),
        F.date_format(local_date("s.completed", tz), "dd-MM-yyyy").alias("completed_on"))


def completed_sittings(candidates: DataFrame, test_name: str, start: str, end: str,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """Ids of one test's sittings completed between two local midnights, both included."""
    s = candidates.select(F.explode("sittings").alias("s")).select("s.*")
    lo, hi = local_midnight_utc(start, tz), local_midnight_utc(end, tz)
    return (s.where((F.col("test_name") == test_name) & (F.col("completed") >= lo)
                    & (F.col("completed") <= hi))
            .select("form_id", "sitting_id").distinct())


def attach_responses(sittings: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add each sitting's response set by sitting id; sittings without one are rejects.

    ``responses`` holds one response set per ``sitting_id``; both sides are
    keyed by sitting, so this is a plain shuffled equi-join.
    """
    joined = sittings.join(responses, "sitting_id", "left")
    return (joined.where(F.col("responses").isNotNull()),
            joined.where(F.col("responses").isNull()).drop("responses"))
