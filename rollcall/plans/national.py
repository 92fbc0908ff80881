"""National test outcome and payload queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import national as nat
from rollcall.sources.tables import Tables


def outcome_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Achievement band of every domain score."""
    return nat.outcome_bands(Tables(spark, tables_dir).national_outcomes)


def band_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-two and bottom-two band flags of every domain score."""
    return nat.band_flags(outcome_bands(spark, tables_dir))


def outcomes_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All years of outcomes with score, band and flags per domain."""
    return nat.outcomes_combined(Tables(spark, tables_dir).national_outcomes)


def outcomes_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's outcomes from their latest test year."""
    return nat.outcomes_latest(outcomes_combined(spark, tables_dir))


def domain_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain list of every payload."""
    return nat.domain_catalog(Tables(spark, tables_dir).national_payloads)


def question_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question metadata of every payload with exemplar image links."""
    return nat.question_catalog(Tables(spark, tables_dir).national_payloads)


def attempt_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per answer of every attempt."""
    return nat.attempt_responses(Tables(spark, tables_dir).national_payloads)


def band_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct band cut points per level and discipline."""
    return nat.band_cutoffs(Tables(spark, tables_dir).national_payloads)


def _scored(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    payloads = Tables(spark, tables_dir).national_payloads
    questions = nat.question_catalog(payloads)
    return nat.scored_responses(nat.attempt_responses(payloads), questions), questions


def scored_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answer with its difficulty, ability gap and 0/1 correctness."""
    return _scored(spark, tables_dir)[0]


def fit_domain_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic curve per payload and non-writing domain."""
    return nat.fit_domain_curves(_scored(spark, tables_dir)[0])


def expected_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected chance of a correct answer and residual for every modelled answer."""
    scored, _ = _scored(spark, tables_dir)
    return nat.expected_scores(scored, nat.fit_domain_curves(scored))


def question_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: attempts, share correct, expected, residual and relative difficulty."""
    scored, questions = _scored(spark, tables_dir)
    expected = nat.expected_scores(scored, nat.fit_domain_curves(scored))
    return nat.question_summary(expected, questions)


def outcome_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload attempts reshaped to the outcomes layout."""
    return nat.outcome_levels(Tables(spark, tables_dir).national_payloads)[0]


def outcome_student_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student behind each outcome row, also where the row came without a student code."""
    t = Tables(spark, tables_dir)
    return nat.outcome_student_match(t.national_outcomes, t.students)
