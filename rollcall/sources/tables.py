"""Declared schemas of the landed export tables and their reader.

Exports are landed as one Parquet table per kind under a folder.  Every
school-owned table carries ``school_id``; most carry ``source_file``, the
name of the export file a row came from.  Reading with a declared schema
keeps types fixed whatever the files hold and lets Parquet prune columns and
push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_ARR = "array"

SCHEMAS: dict[str, str] = {
    "students": (
        "student_code string, school_id bigint, first_name string, preferred_name string, "
        "last_name string, gender string, year_level string, form_group string, status string, "
        "date_of_birth string, house string, source_file string"),
    "classes": (
        "class_id bigint, school_id bigint, class_code string, name string, faculty_name string, "
        "start timestamp_ntz, finish timestamp_ntz, subject_code string, subject_name string, "
        "year_level_short string, manager_code string, source_file string"),
    "enrolments": (
        "student_code string, school_id bigint, student_name string, form_group string, "
        "start timestamp_ntz, finish timestamp_ntz, year_level string, class_id bigint, "
        "class_code string, teacher_code string, academic_group string, source_file string"),
    "group_reports": (
        "source_file string, line_no int, school_id bigint, report_name string, username string, family_name string, "
        "given_name string, gender string, completed string, year_level_at_test string, score int, scale double, "
        "stanine int"),
    "semester_reports": (
        "student_code string, school_id bigint, class_code string, assessment_type string, "
        "assessment_area string, result string, source_file string"),
    "learning_tasks": (
        "student_code string, school_id bigint, code string, is_subject_wide string, "
        "task_name string, result string, component_type string, is_included_in_report string, "
        "report_cycle_name string, source_file string"),
    "attendance": (
        "student_code string, school_id bigint, date string, year_level string, am int, pm int, "
        "source_file string"),
    "test_catalog": (
        "test_id bigint, test_name string, family string, report_type string, "
        "forms array<struct<form_id: bigint, form_name: string, "
        "items: array<struct<classification: string, difficulty: double, position: bigint>>, "
        "scale_scores: array<struct<band: string, scale: double>>>>, "
        "norms array<struct<level: bigint, mean: double, sd: double>>, "
        "criteria array<struct<criterion: string, scales: array<string>>>"),
    "test_sittings": (
        "sitting_id bigint, school_id bigint, username string, test_id bigint, form_id bigint, "
        "test_name string, form_name string, created timestamp_ntz, completed timestamp_ntz, "
        "updated timestamp_ntz, year_level string, "
        "year_history array<struct<start_sec: bigint, end_sec: bigint, value: string>>, "
        "scale_score double, score_error double, raw_score int, stanine int, percentile int, "
        "responses array<struct<question: int, outcome: string, answer: string>>"),
    "writing_sittings": (
        "sitting_id bigint, school_id bigint, test_id bigint, form_id bigint, completed bigint, "
        "user struct<username: string, given_name: string, family_name: string, gender: string, "
        "year_level: string, tags: array<string>>, "
        "responses array<struct<score: int, score_reason: string, text: array<string>, "
        "result: struct<flagged_code: string, prompt_code: string, "
        "dimensional_scores: array<int>>>>"),
    "national_outcomes": (
        "aps_year int, school_id bigint, reporting_test string, first_name string, "
        "second_name string, surname string, reading double, reading_nb double, writing double, "
        "writing_nb double, spelling double, spelling_nb double, numeracy double, "
        "numeracy_nb double, grammar_punctuation double, grammar_punctuation_nb double, "
        "home_group string, date_of_birth string, gender string, lbote string, atsi string, "
        "cases_id string, source_file string"),
    "national_payloads": (
        "payload_id bigint, school_id bigint, source_file string, foreword string, "
        "domains array<struct<domain_id: string, domain_name: string>>, "
        "questions array<struct<question_id: string, event_identifier: string, difficulty: double, "
        "domain: string, subdomain: string, descriptor: string, exemplar_item: string>>, "
        "attempts array<struct<event_identifier: string, discipline_id: string, "
        "scaled_score: double, domain: struct<domain_name: string>, "
        "student: struct<student_id: string, test_level: int, first_name: string, "
        "last_name: string, metadata: struct<school_student_id: string>>, "
        "answers: array<struct<correct: boolean, question_no: int, question_id: string, "
        "question_identifier: string, performance: string, writing_response: string>>>>, "
        "bands array<struct<level: int, discipline_id: string, band: int, "
        "band_start_point: double, score_cut_point: double>>"),
    "candidates": (
        "candidate_id bigint, school_id bigint, username string, family_name string, "
        "given_name string, middle_name string, dob_string string, gender string, "
        "tags array<struct<name: string>>, unique_id string, enrolled int, year_label string, "
        "sittings array<struct<sitting_id: bigint, test_id: bigint, form_id: bigint, "
        "test_name: string, form_name: string, created: timestamp_ntz, "
        "completed: timestamp_ntz>>"),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, d).students``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
