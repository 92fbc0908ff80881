"""School report grades: reporting periods, rule routing, scoring and summaries.

The results fact has ten columns (time, learning area, subject, class,
teacher, student, result name, grade, score and type) plus ``school_id``.
Learning tasks, semester reports and progress reports each become rows of
it; the summary averages scores per student, period, learning area and type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.lookups import MAX_BROADCAST_ROWS, map_lookup
from rollcall.functions.numeric import exact_units, mean_of_units
from rollcall.functions.ranking import spread
from rollcall.functions.text import base_name, year_in_name
from rollcall.operators.rules import (LEARNING_TASK_RULES, PROGRESS_RULES, REPLACEMENTS,
                                      REPORT_RULES, REPORTABLE_CYCLES, SUMMARY_TYPES, Rule)

RESULT_COLUMNS = ["school_id", "time", "learning_area", "subject", "class_code", "teacher",
                  "student_code", "result_name", "result_grade", "result_score", "type"]

SUMMARY_KEYS = ["school_id", "time", "learning_area", "student_code"]

RULE_INDEX = "_rule"

_SEMESTER = r"(?i)sem[a-z ]*(1|2|one|two)"
_INTERIM = r"[Ii]nterim|[Pp]rogress|[Mm]id"
_TERM = r"(?i)ter[a-z ]*([1-4]|one|two|three|four)"
_ONE = ("1", "one")
_TERM_NUMBERS = {"1": 1, "2": 2, "3": 3, "4": 4, "one": 1, "two": 2, "three": 3, "four": 4}


def reporting_period(source_file: Column | str) -> Column:
    """The reporting date a report file's base name implies, NULL without a year.

    Semester 1 and 2 end on 30 June and 31 December, or on 31 March and
    30 September for interim, progress and mid-semester files; terms 1-4 end
    at the quarter ends; anything else is 31 December.  Numbers may be words.
    Every date is a quarter end, so the expression picks a quarter and takes
    the last day of its third month; each pattern is matched once.
    """
    sf = F.col(source_file) if isinstance(source_file, str) else source_file
    name = base_name(sf)
    sem = F.lower(F.regexp_extract(name, _SEMESTER, 1))
    term = F.lower(F.regexp_extract(name, _TERM, 1))
    interim = name.rlike(_INTERIM)
    first_half = sem.isin(*_ONE)
    quarter = (F.when(sem != "", F.when(interim, F.when(first_half, 1).otherwise(3))
                      .otherwise(F.when(first_half, 2).otherwise(4)))
               .otherwise(F.coalesce(map_lookup(_TERM_NUMBERS, term, "int"), F.lit(4))))
    return F.last_day(F.make_date(year_in_name(sf), quarter * 3, F.lit(1)))


def reporting_periods(reports: DataFrame) -> DataFrame:
    """One row per report file: its reporting date, or rejected when it has no year."""
    files = reports.select("school_id", "source_file").distinct()
    period = reporting_period("source_file")
    return files.select("school_id", "source_file", period.alias("period"),
                        period.isNull().alias("rejected"))


def _predicate(df: DataFrame, rule: Rule) -> Column:
    tests = []
    for column, value in rule.filters:
        if column not in df.columns:
            return F.lit(False)
        tests.append(F.col(column) == F.lit(value))
    if not tests:
        return F.lit(True)
    return reduce(lambda a, b: a & b, tests)


def route_by_rules(rows: DataFrame, rules: Sequence[Rule] = REPORT_RULES) -> DataFrame:
    """Tag rows with every rule they satisfy, one output row per (row, rule).

    All rules are tested in one scan: the indexes of the matching rules form
    an array that is exploded, so unmatched rows vanish and a row matching
    two rules appears twice.  The OR of the predicates is applied first as a
    plain filter so that Parquet can skip data that no rule reads.  Adds
    ``type`` and the rule's position as ``_rule``.
    """
    preds = [_predicate(rows, r) for r in rules]
    any_rule = reduce(lambda a, b: a | b, preds)
    hits = F.array_compact(F.array(*[F.when(p, F.lit(i)) for i, p in enumerate(preds)]))
    routed = rows.where(any_rule).withColumn(RULE_INDEX, F.explode(hits))
    rule_type = F.lit(None).cast("string")
    for i, r in enumerate(rules):
        rule_type = F.when(F.col(RULE_INDEX) == i, F.lit(r.type)).otherwise(rule_type)
    return routed.withColumn("type", rule_type)


def standardise_values(rows: DataFrame,
                       replacements: Mapping[str, Mapping[str, str]] = REPLACEMENTS) -> DataFrame:
    """Whole-value substitution per column; absent columns are ignored.

    Each value is looked up once, so a replaced value is never replaced
    again.  NULL stays NULL.
    """
    out = rows
    for column, mapping in replacements.items():
        if column in rows.columns and mapping:
            out = out.withColumn(column, F.coalesce(map_lookup(mapping, F.col(column)),
                                                    F.col(column)))
    return out


def score_grades(rows: DataFrame, rules: Sequence[Rule] = REPORT_RULES,
                 grade: str = "result", into: str = "score") -> DataFrame:
    """Score each routed row's exact grade text on its rule's scale.

    Unknown grades, NULL grades and grades known without a score keep their
    row with a NULL score.  Each scale is a literal map in the plan, so
    scoring needs no join.
    """
    score = F.lit(None).cast("double")
    for i, r in enumerate(rules):
        score = F.when(F.col(RULE_INDEX) == i,
                       map_lookup(r.scale, F.col(grade), "double")).otherwise(score)
    return rows.withColumn(into, score)


def unmapped_grades(routed: DataFrame, rules: Sequence[Rule] = REPORT_RULES,
                    grade: str = "result") -> DataFrame:
    """Distinct (school, type, grade) whose grade is missing from its rule's scale.

    Grades known without a score are on the scale and are not listed.
    """
    missing = F.lit(False)
    for i, r in enumerate(rules):
        keys = F.array(*[F.lit(k) for k in r.scale]) if r.scale else F.array().cast("array<string>")
        missing = F.when(F.col(RULE_INDEX) == i, ~F.array_contains(keys, F.col(grade))).otherwise(missing)
    return (routed.where(F.col(grade).isNotNull() & missing)
            .select("school_id", "type", F.col(grade).alias("result")).distinct())


def resolve_task_classes(tasks: DataFrame, enrolments_typed: DataFrame) -> DataFrame:
    """Resolve each learning-task row to the classes it belongs to.

    A subject-wide task (``is_subject_wide`` exactly ``'True'``) names a
    subject: it goes to every class of that subject the student is enrolled
    in that year, or keeps one row with a NULL class.  Any other task names
    its class directly.  The year is the first 2ddd of the file name.  The
    two halves are separate equi-joins; the class-code half needs no join
    because its class is the code itself.
    """
    t = tasks.withColumn("year", year_in_name("source_file"))
    subject_wide = F.coalesce(F.col("is_subject_wide") == "True", F.lit(False))
    direct = t.where(~subject_wide).withColumn("class_code", F.col("code"))
    classes = (enrolments_typed.where(F.col("subject_code").isNotNull())
               .select("school_id", "student_code", "year",
                       F.col("subject_code").alias("code"), "class_code"))
    wide = t.where(subject_wide).join(classes, ["school_id", "student_code", "year", "code"], "left")
    return direct.unionByName(wide)


def _class_details(classes_typed: DataFrame) -> DataFrame:
    return classes_typed.select("school_id", "class_code", "year",
                                F.col("subject_name").alias("subject"),
                                F.col("faculty_name").alias("learning_area"),
                                "teacher")


def _rule_time(rules: Sequence[Rule], year: Column) -> Column:
    month = F.lit(None).cast("int")
    day = F.lit(None).cast("int")
    for i, r in enumerate(rules):
        if r.time_suffix:
            month = F.when(F.col(RULE_INDEX) == i, F.lit(r.time_suffix[0])).otherwise(month)
            day = F.when(F.col(RULE_INDEX) == i, F.lit(r.time_suffix[1])).otherwise(day)
    return F.make_date(year, month, day)


def learning_task_results(tasks: DataFrame, enrolments_typed: DataFrame,
                          classes_typed: DataFrame,
                          rules: Sequence[Rule] = LEARNING_TASK_RULES,
                          replacements: Mapping[str, Mapping[str, str]] = REPLACEMENTS) -> DataFrame:
    """Learning-task grades in the results layout.

    Rows are routed first, so only reportable tasks reach the enrolment join;
    then classes are resolved, grades standardised and scored, dated at the
    file year plus the rule's suffix, and given subject, area and teacher
    from the class of that code and year (several classes multiply rows).
    """
    routed = route_by_rules(tasks, rules)
    resolved = resolve_task_classes(routed, enrolments_typed)
    scored = score_grades(standardise_values(resolved, {"result": replacements.get("result", {})}),
                          rules)
    dated = scored.withColumn("time", _rule_time(rules, F.col("year")))
    joined = dated.join(_class_details(classes_typed), ["school_id", "class_code", "year"], "left")
    return joined.select("school_id", "time", "learning_area", "subject", "class_code", "teacher",
                         "student_code", F.col("task_name").alias("result_name"),
                         F.col("result").alias("result_grade"),
                         F.col("score").alias("result_score"), "type")


def _with_period(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``time``, the reporting date of each row's file; rows of files without a year go.

    Many rows share few file names, so each name is dated once and joined
    back.  With more names than a broadcast may hold, each row dates its own.
    """
    names = files.select("source_file").distinct()
    if names.limit(MAX_BROADCAST_ROWS + 1).count() > MAX_BROADCAST_ROWS:
        return rows.withColumn("time", reporting_period("source_file")).where("time IS NOT NULL")
    dated = names.withColumn("time", reporting_period("source_file")).where("time IS NOT NULL")
    return rows.join(F.broadcast(dated), "source_file")


def semester_report_results(reports: DataFrame, classes_typed: DataFrame,
                            rules: Sequence[Rule] = REPORT_RULES,
                            replacements: Mapping[str, Mapping[str, str]] = REPLACEMENTS) -> DataFrame:
    """Semester-report grades in the results layout.

    The reporting date comes from the file name; files without a year are
    left out.  Rows are spread over the cores first
    when the scan yields fewer partitions than cores (a few large files).  Routed rows are standardised and
    scored, then joined to the class of that code and calendar year.
    """
    scored = score_grades(standardise_values(route_by_rules(spread(reports), rules), replacements),
                          rules)
    dated = _with_period(scored, reports).withColumn("year", F.year("time"))
    joined = dated.join(_class_details(classes_typed), ["school_id", "class_code", "year"], "left")
    return joined.select("school_id", "time", "learning_area", "subject", "class_code", "teacher",
                         "student_code", F.col("assessment_area").alias("result_name"),
                         F.col("result").alias("result_grade"),
                         F.col("score").alias("result_score"), "type")


def progress_report_results(progress: DataFrame, classes_typed: DataFrame,
                            rules: Sequence[Rule] = PROGRESS_RULES) -> DataFrame:
    """Progress-report behaviour columns, unpivoted per rule and scored.

    ``progress`` has ``school_id, student_code, class_code, teacher,
    source_file`` and one column per behaviour.  Every rule contributes the
    behaviours it names that the file has; a NULL cell (behaviour absent
    from that file) is dropped and a blank cell kept.  The teacher comes from
    the file; subject and area from the class of that code and year.
    """
    parts = []
    for i, r in enumerate(rules):
        present = [c for c in r.columns if c in progress.columns]
        if not present:
            continue
        entries = F.array(*[F.struct(F.lit(c).alias("result_name"),
                                     F.col(c).cast("string").alias("result_grade"))
                            for c in present])
        part = (progress.where(_predicate(progress, r))
                .select("school_id", "student_code", "class_code", "teacher", "source_file",
                        F.inline(entries))
                .where(F.col("result_grade").isNotNull())
                .withColumn(RULE_INDEX, F.lit(i)).withColumn("type", F.lit(r.type)))
        parts.append(part)
    if not parts:
        raise ValueError("no progress rule reads a column of this export")
    rows = reduce(DataFrame.unionByName, parts)
    scored = score_grades(rows, rules, grade="result_grade", into="result_score")
    dated = (scored.withColumn("time", reporting_period("source_file"))
             .where(F.col("time").isNotNull()).withColumn("year", F.year("time")))
    cls = _class_details(classes_typed).drop("teacher")
    joined = dated.join(cls, ["school_id", "class_code", "year"], "left")
    return joined.select(*RESULT_COLUMNS)


def results_fact(*parts: DataFrame) -> DataFrame:
    """All scored results in one long table; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), [p.select(*RESULT_COLUMNS) for p in parts])


def result_sums(results: DataFrame, types: Mapping[str, str] = SUMMARY_TYPES) -> DataFrame:
    """Exact score total and count per summary key, one pair of columns per type.

    Rows with a NULL key or score are ignored.  One shuffle: conditional
    aggregates replace a pivot, with partial aggregation before the exchange.
    """
    valid = results.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in SUMMARY_KEYS])
                          & F.col("result_score").isNotNull()
                          & F.col("type").isin(*types))
    aggs = []
    for t, c in types.items():
        units = F.when(F.col("type") == t, exact_units(F.col("result_score")))
        aggs += [F.sum(units).alias(f"{c}_total"), F.count(units).alias(f"{c}_count")]
    return valid.groupBy(*SUMMARY_KEYS).agg(*aggs)


def add_sums(sums: DataFrame) -> DataFrame:
    """Sums of separate sets of results, added up to one row per summary key."""
    return sums.groupBy(*SUMMARY_KEYS).agg(
        *[F.sum(c).alias(c) for c in sums.columns if c not in SUMMARY_KEYS])


def summary_means(sums: DataFrame, types: Mapping[str, str] = SUMMARY_TYPES) -> DataFrame:
    """Mean score per summary key and type, rounded half to even at two places."""
    means = [mean_of_units(F.col(f"{c}_total"), F.col(f"{c}_count")).alias(c) for c in types.values()]
    return sums.select(*SUMMARY_KEYS, *means)


def results_summary(results: DataFrame, types: Mapping[str, str] = SUMMARY_TYPES) -> DataFrame:
    """Mean score per (school, time, learning area, student), one column per type."""
    return summary_means(result_sums(results, types), types)


def reportable_tasks(tasks: DataFrame, cycles: Sequence[str] = REPORTABLE_CYCLES) -> DataFrame:
    """Learning tasks that feed a report: included, not a comment, in a named cycle."""
    return tasks.where((F.col("is_included_in_report") == "True")
                       & ~F.col("component_type").eqNullSafe("Comment")
                       & F.col("report_cycle_name").isin(*cycles))


def results_rollup(results: DataFrame) -> DataFrame:
    """Result and student totals for every subset of school, year, learning area and type.

    Students are counted without a distinct count: results are first added up
    to one row per student and values, and of each student's rows with equal
    values in a subset only the first counts the student there.  These counts
    add up before subsets are formed, so no row is held for each student and
    subset.  A student belongs to one school, so totals across schools are
    sums of the schools' own.  ``grouped_by`` names the columns of the subset,
    which tells a missing learning area from a column left out.
    """
    inner = ["year", "learning_area", "type"]
    measures = [F.sum(c).alias(c) for c in ("results", "scored_results")]
    per_value = (results.withColumn("year", F.year("time")).groupBy("school_id", "student_code", *inner)
                 .agg(F.count("*").alias("results"), F.count("result_score").alias("scored_results")))
    subsets = [[c for i, c in enumerate(inner) if mask >> i & 1] for mask in range(2 ** len(inner))]
    types = dict(per_value.dtypes)
    # Every subset begins one of the turns of the columns, and each turn is sorted once for all its subsets.
    firsts, counts = per_value, {frozenset(inner): F.count("*")}
    for turn in range(len(inner)):
        order = inner[turn:] + inner[:turn]
        for n in range(min(turn, 1), len(inner)):
            place = F.row_number().over(Window.partitionBy("school_id", "student_code", *order[:n]).orderBy(*order[n:]))
            flag = f"first_{turn}_{n}"
            firsts = firsts.withColumn(flag, place == 1)
            counts[frozenset(order[:n])] = F.count_if(flag)
    students = [f"students_{i}" for i in range(len(subsets))]
    by_value = firsts.groupBy("school_id", *inner).agg(
        *measures, *[counts[frozenset(s)].alias(name) for s, name in zip(subsets, students)])
    of = [F.struct(F.lit(",".join(s)).alias("columns"), *[
        (F.col(c) if c in s else F.lit(None).cast(types[c])).alias(c) for c in inner]) for s in subsets]
    spread = F.inline(F.array(*[F.struct(o.alias("of"), F.col(name).alias("students")) for o, name in zip(of, students)]))
    by_school = (by_value.select("school_id", "results", "scored_results", spread)
                 .groupBy("school_id", "of").agg(*measures, F.sum("students").alias("students")))
    overall = by_school.groupBy("of").agg(*measures, F.sum("students").alias("students"))
    with_school = by_school.withColumn("grouped_by", F.concat_ws(",", F.lit("school_id"), F.nullif("of.columns", F.lit(""))))
    without = overall.withColumn("grouped_by", F.col("of.columns")).withColumn(
        "school_id", F.lit(None).cast(types["school_id"]))
    return with_school.unionByName(without).select(
        "grouped_by", "school_id", *[f"of.{c}" for c in inner], "results", "scored_results", "students")
