"""Norm bands, group reports and letter tables against straightforward Python recomputations."""

import datetime as dt

from rollcall.operators import letters as let
from rollcall.operators import scores as sc
from rollcall.plans import letters
from rollcall.sources.tables import Tables

from tests.helpers import data_dir


def test_norm_bands_by_hand(spark):
    folder = data_dir("sf0.001")
    tests = Tables(spark, folder).test_catalog.collect()
    got = {(r["test_id"], round(r["x"], 6), r["band"]): (r["lower"], r["upper"])
           for r in letters.norm_bands(spark, folder).collect()}
    expected_rows = 0
    for t in tests:
        norms = sorted(t["norms"], key=lambda n: n["level"])
        if not norms:
            continue
        curves = [(n["level"] - 1 + 0.84, [n["mean"] + z * n["sd"] for _, z in let.NORM_PERCENTILES])
                  for n in norms]
        (x1, last), (x0, prev) = curves[-1], curves[-2]
        curves.append((10.0, [a + (10.0 - x1) * (a - b) / (x1 - x0) for a, b in zip(last, prev)]))
        for x, ps in curves:
            edges = [0.0] + ps + [200.0]
            for band in range(1, 6):
                lo, hi = got[(t["test_id"], round(x, 6), band)]
                assert abs(lo - edges[band - 1]) < 1e-9 and abs(hi - edges[band]) < 1e-9
                expected_rows += 1
    assert expected_rows == len(got)


def test_group_report_by_hand(spark):
    folder = data_dir("odd")
    df = letters.sitting_group_report(spark, folder, "Maths Adaptive 3rd Series", "Test 1")
    got = sorted(repr((r["sitting_id"], [r[f"q{q}"] for q in range(1, 41)], r["scale_score"]))
                 for r in df.collect())
    sittings = [s for s in Tables(spark, folder).test_sittings.collect()
                if s["form_name"] == "Test 1" and s["test_name"] == "Maths Adaptive 3rd Series"
                and s["completed"] is not None]
    want = []
    for s in sittings:
        marks = {r["question"]: ("✓" if r["outcome"] == "correct" else r["answer"])
                 for r in s["responses"]}
        want.append(repr((s["sitting_id"], [marks.get(q) for q in range(1, 41)], s["scale_score"])))
    assert got == sorted(want)


def test_letters_for_every_household(spark):
    # Names and addresses are made up for the test.
    scores = spark.sql("SELECT 1L sitting_id, 7L school_id, u username, TIMESTAMP_NTZ '2024-11-05 09:00:00' time, "
                       "'Maths' test, 'High' category FROM VALUES ('A1'), ('A2') AS t(u)")
    students = spark.sql("SELECT 7L school_id, u student_code, 'Ka' preferred_name, 'lee' last_name, 8 year_level "
                         "FROM VALUES ('A1'), ('A2'), ('A3') AS t(u)")
    households = spark.sql("SELECT 7L school_id, 'A1' student_code, h household_title, NULL adult_email "
                           "FROM VALUES ('Ms Lee'), ('Mr Ode') AS t(h)")
    got = let.parent_letter_table(scores, students, "2024-12-31", households).collect()
    assert sorted((r["username"], r["household_title"] or "") for r in got) == [
        ("A1", "Mr Ode"), ("A1", "Ms Lee"), ("A2", "")]


def test_parent_letters_by_hand(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    scores = sc.sitting_scores(t.test_sittings, t.test_catalog).collect()
    got = {(r["school_id"], r["username"]): r for r in letters.parent_letter_table(spark, folder).collect()}
    cutoff = dt.datetime(2024, 12, 31) - dt.timedelta(weeks=26)
    latest = {}
    for s in scores:
        if s["test"] in ("Maths", "Reading") and s["time"] > cutoff:
            key = (s["school_id"], s["username"], s["test"])
            if key not in latest or (s["time"], s["sitting_id"]) > (latest[key]["time"], latest[key]["sitting_id"]):
                latest[key] = s
    active = {(r["school_id"], r["student_code"]) for r in t.students.collect() if r["status"] == "Active"}
    want_keys = {(k[0], k[1]) for k in latest} & active
    assert set(got) == want_keys
    for (school, user, test), s in latest.items():
        if (school, user) in got:
            row = got[(school, user)]
            assert row[f"{test.lower()}_completed"] == s["time"].strftime("%Y-%m-%d")
            assert row[f"{test.lower()}_category"] == let.CATEGORY_WORDING.get(s["category"], "N/a")
