"""Senior certificate operators on small hand-built exports (names and scores made up for the test)."""

from pyspark.sql import functions as F

from rollcall.operators import senior as sen


def test_canonical_subject(spark):
    df = spark.createDataFrame([("MATHS: MATHEMATICAL METHODS (CAS)",), ("LANGUAGES: FRENCH",),
                                ("ENGLISH (EAL)",), ("FURTHER MATHEMATICS",), ("HISTORY: REVOLUTIONS",),
                                (None,)], "n string")
    got = [tuple(r) for r in df.select(sen.canonical_subject(F.col("n")),
                                       sen.canonical_subject(F.col("n"), sen.PROGRAM_ALIASES)).collect()]
    assert got == [("Mathematical Methods", "Mathematical Methods"), ("French", "French"),
                   ("English (EAL)", "English (EAL)"), ("General Mathematics", "Further Mathematics"),
                   ("History Revolutions", "History Revolutions"), (None, None)]


def test_study_scores_and_dux(spark):
    rows = [
        (1, 1, "S1", "ENGLISH 4", "EN4", "40", "external scores 2023.csv"),
        (1, 2, "S1", "ENGLISH 3", "EN4", "30", "external scores 2023.csv"),
        (1, 3, "S2", "ENGLISH 4", "EN4", "40", "external scores 2023.csv"),
        (1, 4, "S3", "ENGLISH 4", "EN4", "UN", "external scores 2023.csv"),
        (1, 5, "S4", "ENGLISH 4", "EN4", "nan", "external scores 2024.csv"),
        (1, 6, "S5", "MUSIC 4", "MU4", "wh", "external scores 2023.csv"),
        (1, 7, "S1", "ENGLISH 4", "EN4", "50", "external scores.csv"),
    ]
    ext = spark.createDataFrame(rows, "school_id bigint, line bigint, student_number string, "
                                      "unit_name string, unit_code string, study_score string, "
                                      "source_file string")
    got = sorted((r["year"], r["student_number"], r["unit_name"], r["study_score_value"], r["is_subject_dux"])
                 for r in sen.subject_dux(sen.study_scores(ext)).collect())
    assert got == [(2023, "S1", "ENGLISH", 40.0, True), (2023, "S2", "ENGLISH", 40.0, True),
                   (2023, "S3", "ENGLISH", None, False), (2023, "S5", "MUSIC", None, False),
                   (2024, "S4", "ENGLISH", None, False)]


def test_moderated_scores_match_on_text(spark):
    shares = sen.school_score_shares(spark.createDataFrame([
        (1, "S1", " Ann Lee ", "MM4", "MATHS: MATHEMATICAL METHODS", "1 - SAC", "58", "100", "school scores 2023.csv"),
        (1, "S2", "Bo Chan", "MM4", "MATHS: MATHEMATICAL METHODS", "1 - SAC", "58.0", "100", "school scores 2023.csv"),
        (1, "S3", "Cy Dee", "MM4", "MATHS: MATHEMATICAL METHODS", "1 - SAC", "x", "0", "school scores 2023.csv"),
    ], "school_id bigint, student_number string, student_name string, unit_code string, unit_name string, "
       "ga string, result string, max_score string, source_file string")
        .withColumns({c: F.lit(None).cast("string") for c in
                      ("focus_area", "class", "siar", "siar_max_score", "unit", "siar_score")}))
    points = spark.createDataFrame([(1, 2023, "MATHEMATICAL METHODS", 1, "SAC", 58, 57.4),
                                    (1, 2023, "MATHEMATICAL METHODS", 1, "SAC", 58, 57.4)],
                                   "school_id bigint, year int, subject string, ga_number int, "
                                   "ga_name string, school_score int, moderated_score double")
    got = sorted((r["student_number"], r["student_name"], r["unit_name"], r["result_percentage"],
                  r["moderated_score"])
                 for r in sen.moderated_school_scores(shares, sen.moderation_lookup(points)).collect())
    assert got == [("S1", "Ann Lee", "Mathematical Methods", 0.58, 57.4),
                   ("S2", "Bo Chan", "Mathematical Methods", 0.58, None),
                   ("S3", "Cy Dee", "Mathematical Methods", None, None)]
