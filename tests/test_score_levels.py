"""Hand-worked norm levels, wide scores of other families, and repeated sittings."""

import datetime as dt

from pyspark.sql import functions as F

from rollcall.operators import scores as sc
from rollcall.plans import assessments, senior


def _utc(*parts):
    return dt.datetime(*parts)


def test_norm_level(spark):
    rows = [("Year 9", _utc(2023, 8, 1), 9), ("Year 9", _utc(2023, 3, 1), 8), (None, _utc(2023, 8, 1), None),
            ("Prep", _utc(2023, 8, 1), None), ("Year 9", None, None), ("Year 12", _utc(2023, 8, 1), 10),
            ("Year 11", _utc(2023, 3, 1), 10), (None, None, None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, y string, c timestamp_ntz, want int")
    got = df.select("want", sc.test_level(F.col("y"), F.col("c").cast("timestamp")).alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_other_families_keep_the_student(spark):
    row = (1, 1, "ana", _utc(2023, 8, 1), "Year 9", 110.0, "Writing", None)
    scores = spark.createDataFrame([row], "sitting_id long, school_id long, username string, time timestamp, "
                                          "year_level string, scale_score double, test string, category string")
    wide = sc.latest_scores_wide(scores).collect()
    assert len(wide) == 1 and wide[0]["username"] == "ana" and wide[0]["maths_time"] is None


def test_repeated_sitting_keeps_one_row(spark, odd):
    tables = assessments.Tables(spark, odd)
    rows = {}
    for r in tables.test_sittings.collect():
        rows.setdefault(r["sitting_id"], []).append(r)
    got = assessments.attach_responses(spark, odd).collect()
    assert len({r["sitting_id"] for r in got}) == len(got)
    for r in got:
        assert any(r["responses"] == s["responses"] and r["scale_score"] == s["scale_score"]
                   and r["updated"] == s["updated"] for s in rows[r["sitting_id"]])


def test_senior_exports_keep_every_year(spark, tmp_path):
    lines = spark.createDataFrame(
        [(f"personal details summary {y}.csv", 1, ("7", "Lee")) for y in (2018, 2026)],
        "source_file string, school_id long, details struct<student_number:string,family_name:string>")
    lines.write.parquet(str(tmp_path / "senior_exports.parquet"))
    assert {r["year"] for r in senior.senior_students(spark, str(tmp_path)).collect()} == {2018, 2026}
