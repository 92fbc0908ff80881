"""Report rules: which export rows feed which result type, and how grades score.

A rule is an AND of exact ``column = text`` tests, a result type, an
optional date suffix for rows that carry only a year, the behaviour columns
it reads (progress reports) and a scale from grade text to score.  A grade
mapped to ``None`` is known but has no score.  Rules are plain data, so a
school can pass its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rule:
    type: str
    filters: tuple[tuple[str, str], ...] = ()
    scale: Mapping[str, float | None] = field(default_factory=dict)
    time_suffix: tuple[int, int] | None = None   # (month, day) added to a file year
    columns: tuple[str, ...] = ()                 # behaviour columns (progress reports)


# Scale of academic achievement grades, best to worst.
ACADEMIC_SCALE = {
    "Outstanding": 1.0,
    "Excellent": 0.85,
    "Very Good": 0.7,
    "Good": 0.6,
    "Satisfactory": 0.5,
    "Below Standard": 0.4,
    "Unsatisfactory": 0.2,
}

# Grades that are known but carry no score.
ACADEMIC_UNSCORED = ("Not Shown", "Did Not Complete", "Modified Assessment")

# Achievement standard levels '1.0' to '12.0' in halves score as their number.
STANDARDS_SCALE = {f"{h / 2:.1f}": h / 2 for h in range(2, 25)}

# Work habit frequency words.
WORK_HABITS_SCALE = {
    "Rarely": 0.25,
    "Sometimes": 0.5,
    "Usually": 0.75,
    "Consistently": 1.0,
}


def _with_unscored(scale: Mapping[str, float], unscored: Sequence[str]) -> dict:
    out: dict[str, float | None] = dict(scale)
    for g in unscored:
        out[g] = None
    return out


REPORT_RULES: tuple[Rule, ...] = (
    Rule("Academic", (("assessment_type", "Assessment Tasks"),),
         _with_unscored(ACADEMIC_SCALE, ACADEMIC_UNSCORED)),
    Rule("Standards", (("assessment_type", "Achievement Standards"),), STANDARDS_SCALE),
    Rule("Work Habits", (("assessment_type", "Work Habits"),),
         _with_unscored(WORK_HABITS_SCALE, ("Not Shown",))),
)

_TASK_BASE = (("component_type", "Academic Achievement"), ("is_included_in_report", "True"))

LEARNING_TASK_RULES: tuple[Rule, ...] = (
    Rule("Academic", _TASK_BASE + (("report_cycle_name", "Semester 1 End of Semester"),),
         ACADEMIC_SCALE, time_suffix=(6, 30)),
    Rule("Academic", _TASK_BASE + (("report_cycle_name", "Semester 2 End of Semester"),),
         ACADEMIC_SCALE, time_suffix=(12, 31)),
)

# Whole-value substitutions applied before scoring, by column.
REPLACEMENTS: dict[str, dict[str, str]] = {
    "result": {"Needs Improvement": "Below Standard"},
    "subject_name": {"11 Computing": "11 Applied Computing"},
}

# Progress-report behaviour columns and their frequency scale.
PROGRESS_RULES: tuple[Rule, ...] = (
    Rule("Work Habits", (), WORK_HABITS_SCALE,
         columns=("Behaviour", "Effort", "Homework", "Organisation")),
)

# Learning-task cycles whose tasks feed a report.
REPORTABLE_CYCLES = (
    "Semester 1 End of Semester",
    "Semester 2 End of Semester",
    "Term 1 Progress",
    "Term 3 Progress",
)

# Result types of the summary, with their column names.
SUMMARY_TYPES = {"Academic": "academic", "Standards": "standards", "Work Habits": "work_habits"}
