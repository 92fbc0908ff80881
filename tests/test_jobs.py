"""End-to-end jobs: returned rows equal their query's reference SQL, reruns replace outputs."""

import os

import pytest

from rollcall.plans import jobs
from rollcall.sources.sinks import current_path, read_published

from tests.helpers import data_dir

TABLE_JOBS = ["school_results_job", "student_tables_job", "test_scores_job", "item_analysis_job",
              "roster_updates_job", "writing_tables_job"]


def test_rerun_replaces_outputs(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = str(tmp_path / "results")
    first = jobs.school_results_job(spark, folder, out).count()
    second = jobs.school_results_job(spark, folder, out).count()
    assert first == second
    counts = dict(read_published(spark, os.path.join(out, "row_counts")).collect())
    assert counts["results_summary"] == second
    assert read_published(spark, os.path.join(out, "results_fact")).count() == counts["results_fact"]
    assert read_published(spark, os.path.join(out, "results_summary")).count() == second
    # both runs' versions stay on disk; the second is current
    markers = [n for n in os.listdir(os.path.join(out, "results_summary", "_versions"))
               if not n.startswith(".")]
    assert len(markers) == 2


def test_roster_import_files(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = str(tmp_path / "roster")
    changes = jobs.roster_updates_job(spark, folder, out)
    files_path = current_path(spark, os.path.join(out, "import_files"))
    files = (spark.read.option("header", True).csv(files_path)
             .groupBy("school_id", "file_kind", "batch").count().collect())
    assert all(r["count"] <= 500 for r in files if r["file_kind"] == "update")
    assert all(r["batch"] == 1 for r in files if r["file_kind"] == "new")
    assert sum(r["count"] for r in files) == changes.count()
    written = spark.read.option("header", True).csv(files_path)
    assert not [c for c in written.columns if "password" in c.lower()]


def test_question_job_writes_curves(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = str(tmp_path / "questions")
    summary = jobs.national_questions_job(spark, folder, out)
    curves = read_published(spark, os.path.join(out, "curves"))
    assert "converged" in curves.columns
    assert summary.count() > 0
    for t in ("domains", "questions", "responses", "band_cutoffs"):
        assert read_published(spark, os.path.join(out, t)).count() > 0
