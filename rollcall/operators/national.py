"""National test outcomes (bands and flags) and question-level payload analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.lookups import map_lookup
from rollcall.functions.ranking import spread
from rollcall.operators.logistic import fit_logistic_per_group

# Outcome domains: (column, display name).
DOMAINS = (("reading", "Reading"), ("writing", "Writing"), ("spelling", "Spelling"),
           ("numeracy", "Numeracy"), ("grammar_punctuation", "Grammar and Punctuation"))
# Scale scores at which each achievement band starts above band 1.
BAND_CUTS = (270, 322, 374, 426, 478, 530, 582, 634, 686)
# Reported band range of each year level.
BAND_RANGE = {3: (1, 6), 5: (3, 8), 7: (4, 9), 9: (5, 10)}
# Lowest band of the top two and highest band of the bottom two, per year level.
TOP_TWO_FROM = {3: 5, 5: 7, 7: 8, 9: 9}
BOTTOM_TWO_TO = {3: 2, 5: 4, 7: 5, 9: 6}
IMAGE_PREFIX = "https://items.example.invalid/"
# Relative difficulty of a question by the mean ability gap of its answers.
HARDER_BELOW, AT_LEVEL_BELOW = -50.0, 50.0
NON_MODELLED_DOMAIN = "Writing"


def _level_lookup(mapping: dict[int, int], level: Column) -> Column:
    out = None
    for lv, v in mapping.items():
        out = F.when(level == lv, F.lit(v)) if out is None else out.when(level == lv, F.lit(v))
    return out


def test_year_level(reporting_test: Column) -> Column:
    """The year level of a test code: its third character ('YR7P' gives 7)."""
    return F.substring(reporting_test, 3, 1).try_cast("int")


def band_of(score: Column, level: Column) -> Column:
    """1 plus the number of cuts at or below the score, clamped to the level's range."""
    cuts = F.array(*[F.lit(float(c)) for c in BAND_CUTS])
    raw = F.lit(1) + F.size(F.filter(cuts, lambda c: c <= score))
    lo, hi = _level_lookup({k: v[0] for k, v in BAND_RANGE.items()}, level), \
        _level_lookup({k: v[1] for k, v in BAND_RANGE.items()}, level)
    clamped = F.when(lo.isNotNull(), F.least(F.greatest(raw, lo), hi)).otherwise(raw)
    return F.when(score.isNotNull(), clamped)


def top_two(band: Column, level: Column) -> Column:
    return F.when(band.isNotNull(), band >= _level_lookup(TOP_TWO_FROM, level))


def bottom_two(band: Column, level: Column) -> Column:
    return F.when(band.isNotNull(), band <= _level_lookup(BOTTOM_TWO_TO, level))


def domain_score(col: str) -> Column:
    """The domain's score, or its older ``_nb`` heading when NULL."""
    return F.coalesce(F.col(col), F.col(f"{col}_nb"))


def outcome_bands(outcomes: DataFrame) -> DataFrame:
    """One row per outcome row and domain with its score and achievement band."""
    entries = F.array(*[F.struct(F.lit(name).alias("domain"), domain_score(c).alias("score"))
                        for c, name in DOMAINS])
    rows = outcomes.select("aps_year", "school_id", "cases_id", "reporting_test",
                           F.inline(entries))
    return rows.withColumn("band", band_of(F.col("score"), test_year_level(F.col("reporting_test"))))


def band_flags(banded: DataFrame) -> DataFrame:
    """Whether each banded score is in the top or bottom two bands of its level."""
    level = test_year_level(F.col("reporting_test"))
    return banded.select("aps_year", "school_id", "cases_id", "reporting_test", "domain", "band",
                         top_two(F.col("band"), level).alias("top_two"),
                         bottom_two(F.col("band"), level).alias("bottom_two"))


IDENTITY = ["aps_year", "school_id", "reporting_test", "first_name", "second_name", "surname",
            "cases_id", "home_group", "date_of_birth", "gender", "lbote", "atsi"]


def outcomes_combined(outcomes: DataFrame) -> DataFrame:
    """All years of outcomes in one wide table: score, band and flags per domain.

    Scores, then bands, then flags: each step reads columns of the one before,
    so no score is parsed and no band worked out more than once.
    """
    level = F.col("_level")
    scores = outcomes.select(*IDENTITY, test_year_level(F.col("reporting_test")).alias("_level"),
                             *[domain_score(c).alias(c) for c, _ in DOMAINS])
    banded = scores.select("*", *[band_of(F.col(c), level).alias(f"{c}_band") for c, _ in DOMAINS])
    cols = []
    for c, _ in DOMAINS:
        band = F.col(f"{c}_band")
        cols += [F.col(c), band, top_two(band, level).alias(f"{c}_top_two"),
                 bottom_two(band, level).alias(f"{c}_bottom_two")]
    return banded.select(*IDENTITY, *cols)


def outcomes_latest(combined: DataFrame) -> DataFrame:
    """Each student's outcomes from their latest test year; rows without an id all stay."""
    w = Window.partitionBy("school_id", "cases_id").orderBy(F.col("aps_year").desc())
    with_id = (combined.where(F.col("cases_id").isNotNull())
               .withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n"))
    return with_id.unionByName(combined.where(F.col("cases_id").isNull()))


def domain_catalog(payloads: DataFrame) -> DataFrame:
    return (payloads.select("payload_id", "school_id", F.explode("domains").alias("d"))
            .select("payload_id", "school_id", F.col("d.domain_id").alias("domain_id"),
                    F.col("d.domain_name").alias("domain_name")))


def question_catalog(payloads: DataFrame, image_prefix: str = IMAGE_PREFIX) -> DataFrame:
    q = payloads.select("payload_id", F.inline("questions"))
    image = F.right(F.col("exemplar_item"), F.lit(9))
    return q.select("payload_id", "question_id", "event_identifier", "difficulty", "domain",
                    "subdomain", "descriptor", "exemplar_item", image.alias("image_name"),
                    F.concat(F.lit(image_prefix), image).alias("image_url"))


def attempt_responses(payloads: DataFrame) -> DataFrame:
    """One row per answer of every attempt, with attempt and student fields.

    A payload holds every attempt of a school, year and level, so its rows
    are spread over the cores before they are multiplied into answers.
    """
    a = spread(payloads.select("payload_id", "school_id", "attempts")).select(
        "payload_id", "school_id", F.explode("attempts").alias("a"))
    ans = a.select("payload_id", "school_id", "a.event_identifier", "a.discipline_id",
                   "a.scaled_score", F.col("a.domain.domain_name").alias("domain_name"),
                   F.col("a.student").alias("st"), F.explode("a.answers").alias("r"))
    return ans.select(
        "payload_id", "school_id", "event_identifier", "discipline_id", "scaled_score",
        "domain_name", F.col("st.student_id").alias("student_id"),
        F.col("st.test_level").alias("test_level"), F.col("st.first_name").alias("first_name"),
        F.col("st.last_name").alias("last_name"),
        F.coalesce(F.col("st.metadata.school_student_id"), F.lit("")).alias("school_student_id"),
        F.col("r.correct").alias("correct"), F.col("r.question_no").alias("question_no"),
        F.col("r.question_id").alias("question_id"),
        F.col("r.question_identifier").alias("question_identifier"),
        F.col("r.performance").alias("performance"),
        F.col("r.writing_response").alias("writing_response"))


def band_cutoffs(payloads: DataFrame) -> DataFrame:
    """Distinct band cut points per level and discipline, with the domain name."""
    bands = payloads.select(F.inline("bands")).distinct()
    names = domain_catalog(payloads).select(F.col("domain_id").alias("discipline_id"),
                                            "domain_name").distinct()
    return (bands.join(names, "discipline_id", "inner")
            .select("level", "discipline_id", "band", "band_start_point", "score_cut_point",
                    "domain_name"))


def scored_responses(responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Each answer with its question's difficulty, the ability gap and 0/1 correctness."""
    q = questions.select("payload_id", "question_id", "event_identifier", "difficulty")
    j = responses.join(q, ["payload_id", "question_id", "event_identifier"], "inner")
    return j.select("payload_id", "school_id", "question_id", "event_identifier", "domain_name",
                    "student_id", "scaled_score", "difficulty",
                    (F.col("scaled_score") - F.col("difficulty")).alias("delta"),
                    F.when(F.col("correct"), 1).otherwise(0).alias("y"))


def fit_domain_curves(scored: DataFrame) -> DataFrame:
    """Logistic curve of correctness on ability gap per payload and non-writing domain.

    A group's answers all come from one payload document, so a group is
    bounded by one document and is fitted inside one task after a single
    shuffle.
    """
    data = scored.where(~F.col("domain_name").eqNullSafe(NON_MODELLED_DOMAIN))
    return fit_logistic_per_group(
        data.select("payload_id", "domain_name", F.col("delta").alias("x"), "y"),
        ["payload_id", "domain_name"])


def expected_scores(scored: DataFrame, curves: DataFrame) -> DataFrame:
    """Expected chance of a correct answer and the residual for every modelled answer."""
    fits = curves.where("converged").select("payload_id", "domain_name", "intercept", "slope")
    j = scored.join(fits, ["payload_id", "domain_name"], "inner")
    expected = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("intercept")
                                                 + F.col("slope") * F.col("delta"))))
    return j.select("payload_id", "question_id", "event_identifier", "domain_name", "student_id",
                    "delta", "y", expected.alias("expected"),
                    (F.col("y") - expected).alias("error"))


def question_summary(expected: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question: attempts, share correct, mean expected and residual, relative label."""
    keys = ["payload_id", "question_id", "event_identifier"]
    agg = expected.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg("y").alias("share_correct"),
        F.avg("expected").alias("mean_expected"), F.avg("error").alias("mean_error"),
        F.avg("delta").alias("mean_delta"))
    meta = questions.select(*keys, "domain", "subdomain", "descriptor", "difficulty")
    relative = (F.when(F.col("mean_delta") < HARDER_BELOW, "Harder")
                .when(F.col("mean_delta") < AT_LEVEL_BELOW, "At-level").otherwise("Easier"))
    return (agg.join(meta, keys, "inner")
            .select(*keys, "domain", "subdomain", "descriptor", "difficulty", "count",
                    "share_correct", "mean_expected", "mean_error", "mean_delta",
                    relative.alias("relative")))


def _outcome_column(domain_name: Column) -> Column:
    """Domain name as its outcomes heading: upper case, 'AND' written '&'."""
    return F.regexp_replace(F.upper(domain_name), r"\bAND\b", "&")


# Outcomes headings of the payload domains and their column names.
OUTCOME_HEADINGS = (("READING", "reading"), ("WRITING", "writing"), ("SPELLING", "spelling"),
                    ("NUMERACY", "numeracy"), ("GRAMMAR & PUNCTUATION", "grammar_punctuation"))


def outcome_levels(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payload attempts in the outcomes layout, one row per student and payload.

    Returns the table and its rejects: a (payload, student, domain) with
    more than one attempt leaves its cell NULL and is listed.
    """
    a = payloads.select("payload_id", "school_id", "foreword", F.explode("attempts").alias("a"))
    rows = a.select("payload_id", "school_id",
                    F.right("foreword", F.lit(4)).try_cast("int").alias("aps_year"),
                    F.col("a.student.student_id").alias("student_id"),
                    F.col("a.student.test_level").alias("test_level"),
                    F.col("a.student.first_name").alias("first_name"),
                    F.col("a.student.last_name").alias("surname"),
                    _outcome_column(F.col("a.domain.domain_name")).alias("heading"),
                    F.col("a.scaled_score").alias("scaled_score"))
    keys = ["payload_id", "school_id", "student_id"]
    aggs = [F.max("aps_year").alias("aps_year"),
            F.concat(F.lit("YR"), F.max("test_level").cast("string"), F.lit("O")).alias("reporting_test"),
            F.max("first_name").alias("first_name"), F.max("surname").alias("surname")]
    for heading, col in OUTCOME_HEADINGS:
        hit = F.col("heading") == heading
        aggs.append(F.when(F.count(F.when(hit, 1)) == 1,
                           F.max(F.when(hit, F.col("scaled_score")))).alias(col))
    table = rows.groupBy(*keys).agg(*aggs).select(
        "payload_id", "school_id", "student_id", "aps_year", "reporting_test", "first_name",
        "surname", *[c for _, c in OUTCOME_HEADINGS])
    rejects = (rows.groupBy(*keys, "heading").agg(F.count(F.lit(1)).alias("attempts"))
               .where("attempts > 1"))
    return table, rejects


def repeated_attempts(payloads: DataFrame) -> DataFrame:
    """Every (payload, student, domain column) with more than one attempt, and how many.

    These leave a gap in :func:`outcome_levels`.  A missing student id counts
    as empty text; domains without an outcomes column are left out.
    """
    column = map_lookup(dict(OUTCOME_HEADINGS), _outcome_column(F.col("a.domain.domain_name")))
    return (payloads.select("payload_id", "school_id", F.explode("attempts").alias("a"))
            .select("payload_id", "school_id", F.coalesce("a.student.student_id", F.lit("")).alias("student_id"),
                    column.alias("domain"))
            .where("domain IS NOT NULL").groupBy("payload_id", "student_id", "domain")
            .agg(F.min("school_id").alias("school_id"), F.count(F.lit(1)).alias("attempts")).where("attempts > 1"))


def outcome_student_match(outcomes: DataFrame, students: DataFrame) -> DataFrame:
    """Each outcome row with the student code it came with or the one its details lead to.

    Rows without a code are looked up by school, surname, first name and date
    of birth among students of any status.  One candidate is taken, several
    make the row ambiguous.  Names compare without outer spaces and case.
    The students are reduced to one row per key first, so no outcome row is
    multiplied.
    """
    def folded(name: str) -> Column:
        return F.lower(F.upper(F.trim(name)))

    people = (students.select("school_id", folded("last_name").alias("_last"), folded("first_name").alias("_first"),
                              F.try_to_date(F.trim("date_of_birth"), "d/M/yyyy").alias("_born"), "student_code")
              .dropna().groupBy("school_id", "_last", "_first", "_born")
              .agg(F.min("student_code").alias("_least"), F.max("student_code").alias("_greatest")))
    keyed = (outcomes.withColumn("_last", folded("surname")).withColumn("_first", folded("first_name"))
             .withColumn("_born", F.try_to_date(F.trim("date_of_birth"), "yyyy-MM-dd")))
    given = F.coalesce(F.trim("cases_id") != "", F.lit(False))
    single = F.col("_least") == F.col("_greatest")
    return keyed.join(people, ["school_id", "_last", "_first", "_born"], "left").select(
        "aps_year", "school_id", "reporting_test", "surname", "first_name", "date_of_birth", "cases_id",
        F.when(given, F.col("cases_id")).when(single, F.col("_least")).alias("student_code"),
        F.when(given, "given").when(single, "found").when(F.col("_least").isNotNull(), "ambiguous")
        .otherwise("none").alias("match"))


def nearest_students(outcomes: DataFrame, students: DataFrame, farthest: int = 2) -> DataFrame:
    """The student whose name is nearest to each outcome row's, for rows whose names are misspelt.

    Candidates are the students of the same school born on the same day, so
    names are compared within a handful of students.  The distance is the
    number of letters to insert, delete or replace in surname and first name,
    without case and outer spaces.  Several nearest students make a row
    ambiguous; none within ``farthest`` leaves it without a match.  The code that
    a row came with is never used, so :func:`match_quality` can judge by it.
    """
    def folded(name: str) -> Column:
        return F.lower(F.upper(F.trim(name)))

    names = outcomes.select("*", folded("surname").alias("_last"), folded("first_name").alias("_first"),
                            F.try_to_date(F.trim("date_of_birth"), "yyyy-MM-dd").alias("_born"))
    people = students.select("school_id", F.try_to_date(F.trim("date_of_birth"), "d/M/yyyy").alias("_born"),
                             folded("last_name").alias("_their_last"), folded("first_name").alias("_their_first"),
                             F.col("student_code").alias("_code")).dropna()
    key = ["school_id", "_born", "_last", "_first"]
    distance = F.levenshtein("_last", "_their_last") + F.levenshtein("_first", "_their_first")
    near = (names.select(*key).dropna().distinct().join(people, ["school_id", "_born"])
            .withColumn("_distance", distance).where(F.col("_distance") <= farthest).groupBy(*key)
            .agg(F.min(F.struct("_distance", "_code")).alias("_least"),
                 F.max(F.struct((-F.col("_distance")).alias("_nearness"), "_code")).alias("_greatest")))
    single = F.col("_least._code") == F.col("_greatest._code")
    return names.join(near, key, "left").select(
        "aps_year", "school_id", "reporting_test", "surname", "first_name", "date_of_birth", "cases_id",
        F.when(single, F.col("_least._code")).alias("student_code"),
        F.when(F.col("_least").isNull(), "none").when(single, "found").otherwise("ambiguous").alias("match"),
        F.col("_least._distance").alias("distance"))


def match_quality(matched: DataFrame) -> DataFrame:
    """Precision and recall of the found student codes, over rows that came with a code."""
    known = matched.where(F.trim("cases_id") != "")
    right = F.count_if(F.col("student_code") == F.trim("cases_id"))
    return known.agg(F.count("*").alias("known"), F.count("student_code").alias("found"), right.alias("right")).select(
        "known", "found", "right", F.try_divide("right", "found").alias("precision"),
        F.try_divide("right", "known").alias("recall"))
