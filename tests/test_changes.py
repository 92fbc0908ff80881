"""Changes between table versions and nearest-name matches on small rows made up for the tests."""

import random

from rollcall.operators.changes import differing_ranges, version_changes
from rollcall.operators.national import match_quality, nearest_students

SCHEMA = "school long, day int, who string, x double, y double"


def test_changes_turn_the_old_version_into_the_new_one(spark):
    rng = random.Random(4)
    old = {(s, d, f"p{i}"): (rng.choice([None, 1.0, 2.0]), rng.choice([None, 1.0])) for s in range(3) for d in range(5)
           for i in range(6)}
    new = dict(old)
    for key in rng.sample(sorted(old), 12):
        if key[0] != 2:  # nothing changes in one school
            new.pop(key)
    new |= {k: (v[1], v[0]) for k, v in new.items() if k[0] == 0 and k[1] < 2}  # values swap, NULLs too
    new |= {(0, 7, "new"): (None, None)}
    frames = [spark.createDataFrame([(*k, *v) for k, v in rows.items()], SCHEMA) for rows in (old, new)]
    rows = version_changes(*frames, ["school", "day", "who"], ["school", "day"]).collect()
    want = {k: ("added" if k not in old else "removed" if k not in new else "changed",
                old.get(k, (None, None)), new.get(k, (None, None))) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {(r["school"], r["day"], r["who"]): (r["change"], (r["old_x"], r["old_y"]), (r["new_x"], r["new_y"]))
            for r in rows} == want
    ranges = {tuple(r) for r in differing_ranges(*frames, ["school", "day"]).collect()}
    assert ranges == {k[:2] for k in want}
    assert version_changes(frames[0], frames[0], ["school", "day", "who"], ["school"]).count() == 0
    assert version_changes(frames[0].limit(0), frames[1], ["school", "day", "who"], ["school"]).count() == len(new)


def test_nearest_students(spark):
    students = spark.createDataFrame(
        [(1, "S1", "Lotor", "Ann", "3/04/2010"), (1, "S2", "Lotor", "Anna", "03/04/2010"), (1, "S1", "Lotor", "Ann", "3/04/2010"),
         (2, "S3", "Lotor", "Ann", "3/04/2010"), (1, "S4", "Meles", "Bo", "31/02/2010"), (1, "S5", None, "Cy", "1/01/2010")],
        "school_id long, student_code string, last_name string, first_name string, date_of_birth string")
    rows = [(" LOTR", "ann", "2010-04-03", "S1"), ("Lotor", "Annn", "2010-04-03", "S2"), ("Ltr", "An", "2010-04-03", "S1"),
            ("Lotor", "Ann", "2010-04-04", "S1"), ("Meles", "Bo", None, "S4"), (None, "Ann", "2010-04-03", None)]
    outcomes = spark.createDataFrame([(2023, 1, "YR7P", *r) for r in rows + rows[:1]],
                                     "aps_year int, school_id long, reporting_test string, surname string, first_name string, "
                                     "date_of_birth string, cases_id string")
    matched = nearest_students(outcomes, students)
    got = sorted((r["surname"] or "", r["first_name"], r["date_of_birth"] or "", r["student_code"], r["match"], r["distance"])
                 for r in matched.collect())
    assert got == sorted([(" LOTR", "ann", "2010-04-03", "S1", "found", 1)] * 2 + [
        ("Lotor", "Annn", "2010-04-03", None, "ambiguous", 1), ("Ltr", "An", "2010-04-03", None, "none", None),
        ("Lotor", "Ann", "2010-04-04", None, "none", None), ("Meles", "Bo", "", None, "none", None),
        ("", "Ann", "2010-04-03", None, "none", None)])
    quality = match_quality(matched).first()
    assert (quality["known"], quality["found"], quality["right"], quality["precision"]) == (6, 2, 2, 1.0)
