"""Hand-worked cases for thresholds and rules, on tiny tables built by the tests."""

import math

from pyspark.sql import functions as F

from rollcall.operators import attendance as att
from rollcall.operators import documents as doc
from rollcall.operators import letters as let
from rollcall.operators import logistic as lg
from rollcall.operators import national as nat
from rollcall.operators import reports as rep
from rollcall.operators import roster as ro
from rollcall.operators import scores as sc


def test_summary_rounds_half_even_on_the_exact_mean(spark):
    rows = [(1, "2022-06-30", "Maths", "S1", s, "Academic") for s in (0.5, 0.75, None)]
    fact = spark.createDataFrame(rows, "school_id bigint, time string, learning_area string, "
                                       "student_code string, result_score double, type string")
    got = rep.results_summary(fact.withColumn("time", F.to_date("time"))).collect()
    assert [r["academic"] for r in got] == [0.62]


def test_rollup_counts_students_before_it_forms_subsets(spark):
    rows = [(1, "S1", "2022-06-30", "Maths", "Academic", 0.5), (1, "S1", "2022-06-30", "Maths", "Academic", 0.5),
            (1, "S1", "2023-06-30", None, "Academic", None), (1, None, "2023-06-30", "Maths", "Effort", 0.5),
            (1, None, "2022-06-30", None, "Effort", 0.5), (2, "S1", "2022-06-30", "Maths", "Effort", 0.5)]
    fact = spark.createDataFrame(rows, "school_id bigint, student_code string, time string, learning_area string, "
                                       "type string, result_score double").withColumn("time", F.to_date("time"))
    rollup = rep.results_rollup(fact)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in rollup.collect()}
    assert got["", None, None, None, None] == (6, 5, 3)
    assert got["school_id", 1, None, None, None] == (5, 4, 2)
    assert got["learning_area", None, None, None, None] == (2, 1, 2)
    assert got["year,type", None, 2022, None, "Effort"] == (2, 2, 2)
    assert got["school_id,year,learning_area,type", 1, 2022, "Maths", "Academic"] == (2, 2, 1)
    above, _ = rollup._jdf.queryExecution().optimizedPlan().toString().split("Generate", 1)
    assert "student_code" not in above


def test_attendance_codes(spark):
    rows = [(1, "S1", "2023-02-01", "Year 7", 100, 200, "f"),
            (1, "S2", "2023-02-01", "Year 7", 100, 804, "f"),
            (1, "S3", "2023-02-01", "Year 7", 804, 999, "f")]
    df = spark.createDataFrame(rows, "school_id bigint, student_code string, date string, "
                                     "year_level string, am int, pm int, source_file string")
    got = {r["student_code"]: r["rate"] for r in att.attendance_daily(df).collect()}
    assert got == {"S1": 0.5, "S2": 1.0}


def test_band_edges_and_flags(spark):
    df = spark.createDataFrame([(s,) for s in (425.9, 426.0, 582.0, 700.0, None)], "s double")
    band = nat.band_of(F.col("s"), F.lit(7))
    rows = df.select(band.alias("b"), nat.top_two(band, F.lit(7)).alias("top"),
                     nat.bottom_two(band, F.lit(7)).alias("bottom")).collect()
    assert [(r["b"], r["top"], r["bottom"]) for r in rows] == [
        (4, False, True), (5, False, True), (8, True, False), (9, True, False), (None, None, None)]


def test_each_outcome_band_is_worked_out_once(spark):
    texts, scores = ", ".join(f"{c} string" for c in nat.IDENTITY), [c for c, _ in nat.DOMAINS]
    numbers = ", ".join(f"{c} double, {c}_nb double" for c in scores)
    row = dict.fromkeys(nat.IDENTITY) | {"reporting_test": "YR7P"} | {x: None for c in scores for x in (c, f"{c}_nb")}
    rows = [row, row, row | {"reporting_test": None, "reading_nb": 582.0}, row | {"reading": 582.0, "reading_nb": 1.0}]
    schema = f"{texts}, {numbers}"
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    combined = nat.outcomes_combined(df)
    assert sorted(map(str, (tuple(r) for r in combined.select(
        "reading", "reading_band", "reading_top_two", "reading_bottom_two", "writing_band").collect()))) == [
        "(582.0, 8, None, None, None)", "(582.0, 8, True, False, None)", *["(None, None, None, None, None)"] * 2]
    flags, bands = combined._jdf.queryExecution().optimizedPlan().toString().split("\n", 1)
    assert "lambdafunction" not in flags and "lambdafunction" in bands


def test_logistic_hand_case(spark):
    rows = [(1, -100.0, y) for y in (1, 0, 0, 0)] + [(1, 100.0, y) for y in (1, 1, 1, 0)]
    df = spark.createDataFrame(rows, "g int, x double, y int")
    for fit in (lg.fit_logistic(df, ["g"]), lg.fit_logistic_per_group(df, ["g"])):
        r = fit.first()
        assert r["converged"]
        assert abs(r["intercept"]) < 1e-9
        assert math.isclose(r["slope"], math.log(3) / 100, rel_tol=1e-9)


def test_chart_circle(spark):
    pages = spark.createDataFrame(
        [('<area shape="circle" class="plot-1" coords="355,197,3" />'
          '<area shape="circle" class="plot-2" coords="100,100,3" />', "100")],
        "body string, max_score string")
    r = doc.moderation_points(pages, F.col("max_score")).first()
    assert (r["school_score"], r["moderated_score"]) == (50, 50.0)


def test_norm_band_extension(spark):
    tests = spark.createDataFrame(
        [(1, "T", [(9, 140.0, 0.0), (10, 145.0, 0.0)])],
        "test_id bigint, test_name string, norms array<struct<level: bigint, mean: double, sd: double>>")
    at_ten = [r for r in let.norm_bands(tests).collect() if r["x"] == 10.0]
    assert {round(r["upper"], 9) for r in at_ten if r["band"] < 5} == {145.8}


def test_year_level_at_test_is_strict(spark):
    df = spark.createDataFrame(
        [(1, 20, [(10, 20, "7"), (20, 30, "8")]), (2, 21, [(10, 20, "7"), (20, 30, "8")])],
        "sitting_id bigint, t bigint, "
        "year_history array<struct<start_sec: bigint, end_sec: bigint, value: string>>")
    df = df.withColumn("updated", F.timestamp_seconds("t").cast("timestamp_ntz"))
    got = {r["sitting_id"]: r["year_level_at_test"] for r in sc.year_level_at_test(df).collect()}
    assert got == {1: None, 2: "8"}


def test_roster_actions_and_batches(spark):
    roster = spark.createDataFrame(
        [(1, "A", "Ay", "Al", "01-01-2010", 8), (1, "B", "Bee", "Bo", "02-02-2010", 8)],
        "school_id bigint, username string, family_name string, given_name string, dob string, "
        "school_year int")
    accounts = spark.createDataFrame([(1, "B", 11), (1, "C", 12)],
                                     "school_id bigint, username string, candidate_id bigint")
    tags = spark.createDataFrame([(1, "C", "7A")], "school_id bigint, username string, tags string")
    got = {r["username"]: (r["action"], r["tags"])
           for r in ro.roster_changes(roster, accounts, tags).collect()}
    assert got == {"A": ("add", ""), "B": ("update", ""), "C": ("unenrol", "")}
    updates = spark.range(1001).select(F.lit(1).cast("bigint").alias("school_id"),
                                       F.format_string("U%04d", "id").alias("username"),
                                       F.lit("update").alias("action"))
    sizes = sorted(r["count"] for r in ro.import_batches(updates).groupBy("batch").count().collect())
    assert sizes == [1, 500, 500]


def test_enrolment_length_and_result_age_thresholds(spark):
    enrol = spark.createDataFrame(
        [(1, "S1", "7MATA", "T1", "2024 Academic", "2024-02-01 00:00:00", "2024-03-02 00:00:00"),
         (1, "S2", "7MATA", "T1", "2024 Academic", "2024-02-01 00:00:00", "2024-03-02 00:00:01")],
        "school_id bigint, student_code string, class_code string, teacher_code string, "
        "academic_group string, start string, finish string")
    enrol = enrol.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("start", "finish")})
    tags = ro.enrolment_tags(enrol, ["2024 Academic"]).collect()
    assert [(r["username"], r["tag"]) for r in tags] == [("S2", "7MATA T1 2024")]
    roster = spark.createDataFrame([(1, "S1")], "school_id bigint, username string")
    latest = spark.createDataFrame(
        [(1, "S1", "Maths", "2024-10-02 00:00:00"), (1, "S1", "Reading", "2024-10-02 00:00:01")],
        "school_id bigint, username string, test string, time string") \
        .withColumn("time", F.col("time").cast("timestamp_ntz"))
    got = [r["tag"] for r in ro.retest_tags(roster, latest, "2024-12-31").collect()]
    assert got == ["Maths adaptive"]


def test_class_file_year_is_half_even_mean_of_starts(spark):
    from rollcall.operators import dimensions as dims
    rows = [(1, 1, "7A", "f1.csv", "2022-02-01"), (2, 1, "7B", "f1.csv", "2023-02-01"),
            (3, 1, "7A", "f2.csv", "2023-02-01"), (4, 1, "7B", "f2.csv", "2024-02-01")]
    classes = spark.createDataFrame(rows, "class_id bigint, school_id bigint, class_code string, "
                                          "source_file string, start string")
    classes = classes.select(
        "class_id", "school_id", "class_code", "source_file",
        F.col("start").cast("timestamp_ntz").alias("start"),
        F.col("start").cast("timestamp_ntz").alias("finish"),
        *[F.lit(None).cast("string").alias(c) for c in
          ("name", "faculty_name", "subject_code", "subject_name", "year_level_short", "manager_code")])
    got = {r["source_file"]: r["year"] for r in dims.classes_dim(classes).collect()}
    assert got == {"f1.csv": 2022, "f2.csv": 2024}


def test_rows_route_once_per_matching_rule(spark):
    from rollcall.operators.rules import Rule
    rules = (Rule("A", (("kind", "x"),), {"Good": 1.0}), Rule("B", (("area", "m"),), {"Good": 0.5}))
    rows = spark.createDataFrame([("r1", "x", "m", "Good"), ("r2", "y", "n", "Good")],
                                 "id string, kind string, area string, result string")
    routed = rep.score_grades(rep.route_by_rules(rows, rules), rules)
    got = sorted((r["id"], r["type"], r["score"]) for r in routed.collect())
    assert got == [("r1", "A", 1.0), ("r1", "B", 0.5)]


def test_known_unscored_and_unknown_grades(spark):
    rows = spark.createDataFrame(
        [(1, "S1", "7A", "Assessment Tasks", "Essay", g, "2023 Semester 1.csv")
         for g in ("Good", "Not Shown", "Superb")],
        "school_id bigint, student_code string, class_code string, assessment_type string, "
        "assessment_area string, result string, source_file string")
    routed = rep.standardise_values(rep.route_by_rules(rows))
    scores = {r["result"]: r["score"] for r in rep.score_grades(routed).collect()}
    assert scores == {"Good": 0.6, "Not Shown": None, "Superb": None}
    assert [r["result"] for r in rep.unmapped_grades(routed).collect()] == ["Superb"]


def test_item_analysis_needs_more_than_three_sittings(spark):
    from rollcall.operators import item_analysis as ia
    sittings = spark.createDataFrame(
        [(i, form, 120.0 + i, [(1, "correct", "A")]) for form, n in ((10, 3), (20, 4))
         for i in range(n)],
        "sitting_id bigint, form_id bigint, scale_score double, "
        "responses array<struct<question: int, outcome: string, answer: string>>"
    ).withColumn("sitting_id", F.col("sitting_id") + F.col("form_id") * 100) \
     .withColumn("completed", F.lit("2023-05-01 01:00:00").cast("timestamp_ntz"))
    items = spark.createDataFrame([(10, 1, 125.0), (20, 1, 125.0)],
                                  "form_id bigint, position int, difficulty double")
    forms = {r["form_id"] for r in ia.item_analysis(sittings, items, "2023-01-01", "2023-12-31").collect()}
    assert forms == {20}


def test_ability_bins_centred_on_the_question(spark):
    from rollcall.operators import item_analysis as ia
    scales = [120.0] * 49 + [140.0] * 49 + [100.0, 160.0]
    sittings = spark.createDataFrame(
        [(i, 10, s, [(1, "correct", "A")]) for i, s in enumerate(scales)],
        "sitting_id bigint, form_id bigint, scale_score double, "
        "responses array<struct<question: int, outcome: string, answer: string>>"
    ).withColumn("completed", F.lit("2023-05-01 01:00:00").cast("timestamp_ntz"))
    items = spark.createDataFrame([(10, 1, 130.0)], "form_id bigint, position int, difficulty double")
    got = {(r["scale_score"], r["bin"], r["label"])
           for r in ia.ability_bins(sittings, items, "2023-01-01", "2023-12-31").collect()}
    assert got == {(120.0, 0, "Below"), (100.0, 0, "Below"), (140.0, 2, "Above"), (160.0, 2, "Above")}


def test_ability_bins_shifted_below_the_question(spark):
    from rollcall.operators import item_analysis as ia
    scales = [111.0] * 49 + [131.0] * 49 + [120.0, 122.0]
    sittings = spark.createDataFrame(
        [(i, 10, s, [(1, "incorrect", "B")]) for i, s in enumerate(scales)],
        "sitting_id bigint, form_id bigint, scale_score double, "
        "responses array<struct<question: int, outcome: string, answer: string>>"
    ).withColumn("completed", F.lit("2023-05-01 01:00:00").cast("timestamp_ntz"))
    items = spark.createDataFrame([(10, 1, 130.0)], "form_id bigint, position int, difficulty double")
    got = {(r["scale_score"], r["bin"], r["label"])
           for r in ia.ability_bins(sittings, items, "2023-01-01", "2023-12-31").collect()}
    assert got == {(111.0, 0, "Below"), (120.0, 1, "Slightly below"), (122.0, 1, "Slightly below"),
                   (131.0, 2, "Slightly above")}


def test_relative_difficulty_labels(spark):
    expected = spark.createDataFrame(
        [(1, "Q1", "E", -50.0, 1, 0.5, 0.5), (1, "Q2", "E", 50.0, 0, 0.5, -0.5),
         (1, "Q3", "E", -50.5, 0, 0.5, -0.5)],
        "payload_id bigint, question_id string, event_identifier string, delta double, y int, "
        "expected double, error double")
    questions = spark.createDataFrame(
        [(1, q, "E", "Numeracy", None, None, 500.0) for q in ("Q1", "Q2", "Q3")],
        "payload_id bigint, question_id string, event_identifier string, domain string, "
        "subdomain string, descriptor string, difficulty double")
    got = {r["question_id"]: r["relative"] for r in nat.question_summary(expected, questions).collect()}
    assert got == {"Q1": "At-level", "Q2": "Easier", "Q3": "Harder"}
