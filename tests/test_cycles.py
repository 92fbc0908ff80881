"""Cycle lookup, current enrolments and pending exports on small hand-built tables."""

from rollcall.operators import dimensions as dims

CYCLES = ("school_id bigint, kind string, cycle_id bigint, name string, year int, "
          "is_relevant boolean, position int, type int")


def _cycles(spark):
    return spark.createDataFrame([
        (1, "academic", 10, "2024 Academic", 2024, True, 1, None),
        (1, "academic", 11, "2024 Academic Late", 2024, True, 2, None),
        (1, "academic", 12, "2023 Academic", 2023, False, 3, None),
        (1, "report", 20, "2024 Semester 1", 2024, False, 1, 1),
        (1, "report", 21, "2024 Semester: 2?", 2024, False, 2, 1),
        (1, "report", 22, "2024  Staff  Notes", 2024, False, 3, 2),
        (2, "academic", 30, "2024 Academic", 2024, False, 1, None),
    ], CYCLES)


def test_resolve_first_match_wins(spark):
    req = spark.createDataFrame([
        (1, "academic", None, None, True), (1, "report", "2024 Semester 1", 2024, None),
        (1, "report", "Nope", None, None), (2, "academic", None, None, True),
        (1, "academic", None, None, True),
    ], "school_id bigint, kind string, name string, year int, relevant boolean")
    got = sorted((r["school_id"], r["kind"], r["name"], r["cycle_id"])
                 for r in dims.resolve_cycles(_cycles(spark), req).collect())
    assert got == sorted([(1, "academic", None, 10), (1, "academic", None, 10),
                          (1, "report", "2024 Semester 1", 20), (1, "report", "Nope", None),
                          (2, "academic", None, None)])


def test_current_enrolments_first_relevant(spark):
    enrol = spark.createDataFrame([
        (1, "2024 Academic", "7A", "S1"), (1, "2024 Academic", "7A", "S1"),
        (1, "2024 Academic Late", "7B", "S2"), (1, "2023 Academic", "7C", "S3"),
        (2, "2024 Academic", "8A", "S4"),
    ], "school_id bigint, academic_group string, class_code string, student_code string")
    got = sorted(tuple(r) for r in dims.current_enrolments(enrol, _cycles(spark)).collect())
    assert got == [(1, "7A", "S1")]


def test_pending_exports_names_and_force(spark):
    manifest = spark.createDataFrame([(1, "2024 Semester 1.csv")], "school_id bigint, file_name string")
    reports = _cycles(spark).where("kind = 'report'")
    missing = sorted(r["file_name"] for r in dims.pending_exports(reports, manifest).collect())
    assert missing == ["2024 Semester 2.csv"]
    forced = sorted(r["file_name"] for r in dims.pending_exports(reports, manifest, "first").collect())
    assert forced == ["2024 Semester 1.csv", "2024 Semester 2.csv"]
    everything = dims.pending_exports(reports, manifest, "all").count()
    assert everything == 2
