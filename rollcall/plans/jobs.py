"""End-to-end jobs: landed exports in, published tables out.

Each job reads the export tables it needs with their declared schemas,
runs the operators of one subject area and writes every table it produces
under an output folder as a new version (see :mod:`rollcall.sources.sinks`):
a rerun replaces what readers see and deletes nothing.  Later steps read the written stages back rather than recomputing
them, so each stage's lineage is cut and a lost executor only reruns the
current stage.  A job returns its main table, read from what it wrote.

``out_dir`` defaults to a folder per job under the session's checkpoint
folder, which on a cluster is shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import attendance as att
from rollcall.operators import calibration as cal
from rollcall.operators import catalog as cat
from rollcall.operators import dimensions as dims
from rollcall.operators import item_analysis as ia
from rollcall.operators import national as nat
from rollcall.operators import reports as rep
from rollcall.operators import roster as ro
from rollcall.operators import scores as sc
from rollcall.operators import writing as wr
from rollcall.plans import assessments, reports, roster
from rollcall.session import ensure_checkpoint_dir
from rollcall.sources.exports import (scan_csv_exports, scan_positional_csv, scan_script_payloads,
                                      skipped_exports)
from rollcall.sources.sinks import (RESULTS_HEADINGS, export_csv, new_version, publish_table, read_export_csv,
                                    read_published, write_import_files, write_table)
from rollcall.sources.tables import SCHEMAS, Tables

#: Columns of the half-day attendance export in file order, then its folders.
HALF_DAY_LAYOUT = ("student_code string, date string, year_level string, am int, pm int, "
                   "school_id bigint, source_file string")

#: Declared types of the national outcome exports, by snake-cased heading.
OUTCOME_EXPORT_TYPES = {
    c.split()[0]: c.split()[1] for c in SCHEMAS["national_outcomes"].split(", ")
    if c.split()[0] not in ("school_id", "source_file")}


def job_dir(spark: SparkSession, name: str) -> str:
    """The default output folder of a job: ``<checkpoint folder>/rollcall-jobs/<name>``."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "rollcall-jobs", name)


def _stage(df: DataFrame, path: str, cluster_by=(), partition_by=("school_id",)) -> tuple[DataFrame, int]:
    """Write a stage as a new version and read it back with the same schema and column order."""
    written, rows = write_table(df, path, cluster_by, partition_by)
    back = df.sparkSession.read.schema(df.schema).parquet(written)
    return back.select(*df.columns), rows


def _write_counts(spark: SparkSession, out: str, counts: dict[str, int]) -> None:
    counted = spark.createDataFrame(sorted(counts.items()), "table string, rows bigint")
    write_table(counted.coalesce(1), os.path.join(out, "row_counts"), partition_by=())


def school_results_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report and learning-task exports, classes and enrolments to the results tables.

    Writes the rejected report files (no year in the name), the grades no
    rule's scale knows, the typed class and enrolment stages, the results
    fact and the published results summary clustered by student, time and
    learning area, plus a table of the row counts written.  Returns the
    summary.
    """
    out = out_dir or job_dir(spark, "school_results")
    t = Tables(spark, tables_dir)
    counts: dict[str, int] = {}
    periods = rep.reporting_periods(t.semester_reports)
    _, counts["rejected_report_files"] = _stage(
        periods.where("rejected").select("school_id", "source_file"),
        os.path.join(out, "rejected_report_files"))
    classes_typed, counts["classes"] = _stage(dims.classes_dim(t.classes),
                                              os.path.join(out, "classes"), ["class_code"])
    enrol, counts["enrolments"] = _stage(dims.enrolments_dim(t.enrolments, classes_typed),
                                         os.path.join(out, "enrolments"), ["student_code"])
    routed = rep.standardise_values(rep.route_by_rules(t.semester_reports))
    _, counts["unmapped_grades"] = _stage(rep.unmapped_grades(routed),
                                          os.path.join(out, "unmapped_grades"))
    fact = rep.results_fact(rep.learning_task_results(t.learning_tasks, enrol, classes_typed),
                            rep.semester_report_results(t.semester_reports, classes_typed))
    fact, counts["results_fact"] = _stage(fact, os.path.join(out, "results_fact"),
                                          ["student_code", "time"])
    summary = rep.results_summary(fact)
    counts["results_summary"] = publish_table(summary, os.path.join(out, "results_summary"),
                                              ["student_code", "time", "learning_area"])
    _write_counts(spark, out, counts)
    return (read_published(spark, os.path.join(out, "results_summary"), summary.schema)
            .select(*summary.columns))


def report_folder_scan(spark: SparkSession, exports_root: str, out_dir: str | None = None) -> DataFrame:
    """The report rows of a mixed folder of CSV exports, every text as written.

    Files that lack a report column are skipped whole and listed with their
    missing columns in ``skipped_exports``.  ``school_id`` and ``source_file``
    come from the folders above each file.
    """
    out = out_dir or job_dir(spark, "report_folder")
    columns = ("student_code", "class_code", "assessment_type", "assessment_area", "result")
    write_table(skipped_exports(spark, exports_root, columns), os.path.join(out, "skipped_exports"), partition_by=())
    rows = scan_csv_exports(spark, exports_root, dict.fromkeys(columns, "string"),
                            path_columns={"school_id": "bigint"}, required=columns, literal=True)
    return rows.select("student_code", "school_id", *columns[1:], "source_file")


def attendance_summary_job(spark: SparkSession, exports_root: str,
                           out_dir: str | None = None) -> DataFrame:
    """Half-day attendance CSV exports to a daily attendance rate per student.

    The exports are read by column position, skipping each file's header
    line; ``school_id`` and ``source_file`` come from the folders
    ``school_id=<id>/source_file=<name>`` that hold them.
    """
    out = out_dir or job_dir(spark, "attendance_summary")
    raw = scan_positional_csv(spark, exports_root, HALF_DAY_LAYOUT)
    daily, rows = _stage(att.attendance_daily(raw), os.path.join(out, "attendance_daily"),
                         ["student_code", "date"])
    _write_counts(spark, out, {"attendance_daily": rows})
    return daily


def student_tables_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Student, class and enrolment exports to the typed student, class, subject and enrolment tables."""
    out = out_dir or job_dir(spark, "student_tables")
    t = Tables(spark, tables_dir)
    counts: dict[str, int] = {}
    students, counts["students"] = _stage(dims.students_dim(t.students),
                                          os.path.join(out, "students"), ["student_code"])
    classes_typed, counts["classes"] = _stage(dims.classes_dim(t.classes),
                                              os.path.join(out, "classes"), ["class_code"])
    _, counts["subjects"] = _stage(dims.subjects_dim(classes_typed), os.path.join(out, "subjects"),
                                   ["subject_code"])
    _, counts["enrolments"] = _stage(dims.enrolments_dim(t.enrolments, classes_typed),
                                     os.path.join(out, "enrolments"), ["student_code"])
    _write_counts(spark, out, counts)
    return students


def test_scores_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sittings and catalogue to the scores table and each student's latest score per family.

    The scores table holds active students' scores with blank year levels
    filled; the latest tables are taken from all scores, as they were
    recorded.
    """
    out = out_dir or job_dir(spark, "test_scores")
    t = Tables(spark, tables_dir)
    counts: dict[str, int] = {}
    scores, counts["sitting_scores"] = _stage(sc.sitting_scores(t.test_sittings, t.test_catalog),
                                              os.path.join(out, "sitting_scores"), ["username"])
    _, counts["scores"] = _stage(
        sc.backfill_year_level(scores, dims.students_dim(t.students), assessments.AS_OF),
        os.path.join(out, "scores"), ["username"])
    latest, counts["latest_scores"] = _stage(sc.latest_scores(scores),
                                             os.path.join(out, "latest_scores"), ["username"])
    wide, counts["latest_scores_wide"] = _stage(sc.latest_scores_wide(latest),
                                                os.path.join(out, "latest_scores_wide"),
                                                ["username"])
    _write_counts(spark, out, counts)
    return wide


def item_calibration(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Difficulty of every question estimated from the answers alone.

    Writes the answers, each round's largest change and each sitting's ability under ``out_dir``.
    """
    out = out_dir or job_dir(spark, "item_calibration")
    latest = sc.last_updated(Tables(spark, tables_dir).test_sittings)
    path, _ = write_table(cal.answers_of(latest), f"{out}/answers", partition_by=())
    run = new_version()

    def write_round(number: int, change: float) -> None:
        row = spark.createDataFrame([(change,)], "largest_change double")
        row.coalesce(1).write.parquet(f"{out}/rounds/run={run}/round={number}")

    questions, abilities = cal.calibrate_items(spark.read.parquet(path), write_round)
    write_table(abilities, f"{out}/abilities", partition_by=())
    return questions


def item_analysis_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sittings and catalogue to response profiles by ability bin for every busy form."""
    out = out_dir or job_dir(spark, "item_analysis")
    t = Tables(spark, tables_dir)
    counts: dict[str, int] = {}
    forms, _ = cat.test_form_catalog(t.test_catalog)
    _, counts["test_forms"] = _stage(forms, os.path.join(out, "test_forms"), partition_by=())
    items, counts["item_catalog"] = _stage(cat.item_catalog(t.test_catalog),
                                           os.path.join(out, "item_catalog"), partition_by=())
    _, counts["sitting_responses"] = _stage(sc.sitting_responses(t.test_sittings),
                                            os.path.join(out, "sitting_responses"),
                                            partition_by=())
    profile, counts["item_analysis"] = _stage(
        ia.item_analysis(t.test_sittings, items, assessments.ANALYSIS_START,
                         assessments.ANALYSIS_END),
        os.path.join(out, "item_analysis"), ["question", "bin"], partition_by=("form_id",))
    _write_counts(spark, out, counts)
    return profile


def roster_updates_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Roster, enrolments, portal candidates and latest scores to tagged import rows and files.

    Writes the roster changes, the update files of at most 500 rows numbered
    from 1 and the one new-students file (CSV, one folder per school, file
    kind and batch), and each school's tag vocabulary.  No output carries a
    password.
    """
    out = out_dir or job_dir(spark, "roster_updates")
    t = Tables(spark, tables_dir)
    counts: dict[str, int] = {}
    roster_rows = ro.import_roster(dims.students_dim(t.students))
    latest = sc.latest_scores(sc.sitting_scores(t.test_sittings, t.test_catalog))
    enrol_tags, counts["enrolment_tags"] = _stage(
        ro.enrolment_tags(t.enrolments, roster.TAG_GROUPS), os.path.join(out, "enrolment_tags"))
    kept, counts["retained_tags"] = _stage(ro.retained_tags(t.candidates),
                                           os.path.join(out, "retained_tags"))
    retest, counts["retest_tags"] = _stage(ro.retest_tags(roster_rows, latest, roster.AS_OF),
                                           os.path.join(out, "retest_tags"))
    _, counts["tag_vocabulary"] = _stage(ro.tag_vocabulary(enrol_tags, kept, retest),
                                         os.path.join(out, "tag_vocabulary"))
    changes, counts["roster_changes"] = _stage(
        ro.roster_changes(roster_rows, t.candidates,
                          ro.student_tag_lists(enrol_tags, kept, retest)),
        os.path.join(out, "roster_changes"), ["username"])
    batches = ro.import_batches(changes)
    files = batches.join(changes, ["school_id", "username"], "inner")
    counts["import_files"] = write_import_files(files, os.path.join(out, "import_files"))
    _write_counts(spark, out, counts)
    return changes


def writing_tables_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writing sittings to per-student writing scores and the long criterion table."""
    out = out_dir or job_dir(spark, "writing_tables")
    t = Tables(spark, tables_dir)
    counts: dict[str, int] = {}
    flat, counts["writing_sittings"] = _stage(
        wr.writing_sittings_flat(t.writing_sittings, t.test_catalog),
        os.path.join(out, "writing_sittings"), ["username"])
    scores, counts["writing_scores"] = _stage(wr.writing_scores(flat),
                                              os.path.join(out, "writing_scores"), ["username"])
    _, counts["writing_criteria"] = _stage(
        wr.writing_criteria(flat, wr.criteria_scales(t.test_catalog)),
        os.path.join(out, "writing_criteria"), ["username"])
    _write_counts(spark, out, counts)
    return scores


def national_outcomes_job(spark: SparkSession, exports_root: str,
                          out_dir: str | None = None) -> DataFrame:
    """National-test outcome CSV exports of all years to banded outcomes and each student's latest.

    Files are aligned by heading name (older files carry ``_nb`` headings);
    ``school_id`` comes from the ``school_id=<id>`` folder above each file.
    """
    out = out_dir or job_dir(spark, "national_outcomes")
    raw = scan_csv_exports(spark, exports_root, OUTCOME_EXPORT_TYPES,
                           path_columns={"school_id": "bigint"})
    counts: dict[str, int] = {}
    combined, counts["outcomes_combined"] = _stage(nat.outcomes_combined(raw),
                                                   os.path.join(out, "outcomes_combined"),
                                                   ["aps_year"])
    _, counts["outcomes_latest"] = _stage(nat.outcomes_latest(combined),
                                          os.path.join(out, "outcomes_latest"), ["aps_year"])
    _write_counts(spark, out, counts)
    return combined


def national_questions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           scripts_root: str | None = None) -> DataFrame:
    """National-test payloads to domain, question, response and band tables, curves and summary.

    Payloads are decoded once from the script files under ``scripts_root``, or
    without one taken from the landed table.
    """
    out = out_dir or job_dir(spark, "national_questions")
    counts: dict[str, int] = {}
    if scripts_root is None:
        payloads = Tables(spark, tables_dir).national_payloads
    else:
        scripts = scan_script_payloads(spark, scripts_root, SCHEMAS["national_payloads"]).drop("path")
        payloads, counts["payloads"] = _stage(scripts, os.path.join(out, "payloads"), partition_by=())
    _, counts["domains"] = _stage(nat.domain_catalog(payloads), os.path.join(out, "domains"))
    questions, counts["questions"] = _stage(nat.question_catalog(payloads),
                                            os.path.join(out, "questions"), partition_by=())
    responses, counts["responses"] = _stage(nat.attempt_responses(payloads),
                                            os.path.join(out, "responses"))
    _, counts["band_cutoffs"] = _stage(nat.band_cutoffs(payloads), os.path.join(out, "band_cutoffs"),
                                       partition_by=())
    scored, counts["scored_responses"] = _stage(nat.scored_responses(responses, questions),
                                                os.path.join(out, "scored_responses"),
                                                ["payload_id"])
    curves, counts["curves"] = _stage(nat.fit_domain_curves(scored), os.path.join(out, "curves"),
                                      partition_by=())
    summary, counts["question_summary"] = _stage(
        nat.question_summary(nat.expected_scores(scored, curves), questions),
        os.path.join(out, "question_summary"), partition_by=())
    _write_counts(spark, out, counts)
    return summary


#: Declared types of the results fact export, under its native headings.
RESULTS_EXPORT_SCHEMA = (
    "Time date, LearningArea string, SubjectName string, ClassCode string, TeacherCode string, "
    "StudentCode string, ResultName string, ResultGrade string, ResultScore double, Type string, "
    "school_id bigint")

#: Types the published results summary is cast to, by column name.
SUMMARY_TYPES = {"school_id": "bigint", "time": "date", "learning_area": "string",
                 "student_code": "string", "academic": "double", "standards": "double",
                 "work_habits": "double"}


def reports_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the results fact as CSV under its native headings, one folder per school.

    Returns the written files read back with those headings and their
    declared types.
    """
    out = out_dir or job_dir(spark, "reports_csv")
    fact = reports.results_fact(spark, tables_dir)
    path = os.path.join(out, "results_fact_csv")
    export_csv(fact, path, RESULTS_HEADINGS)
    back = read_export_csv(spark, path, RESULTS_EXPORT_SCHEMA)
    return back.select("school_id", *RESULTS_HEADINGS.values())


def publish_results_summary(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Replace the published results summary with a typed copy clustered by student, time and area.

    The row count observed while writing is stored beside the table in
    ``row_counts``; returns the published table.
    """
    out = out_dir or job_dir(spark, "published_summary")
    summary = reports.results_summary(spark, tables_dir)
    path = os.path.join(out, "results_summary")
    rows = publish_table(summary, path, ["student_code", "time", "learning_area"],
                         casts=SUMMARY_TYPES)
    _write_counts(spark, out, {"results_summary": rows})
    schema = ", ".join(f"{c} {t}" for c, t in SUMMARY_TYPES.items())
    return read_published(spark, path, schema).select(*SUMMARY_TYPES)
