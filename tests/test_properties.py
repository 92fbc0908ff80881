"""Properties: results do not depend on partitioning, bands rise with scores, actions partition users."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.functions.text import title_case
from rollcall.operators import dimensions as dims
from rollcall.operators import national as nat
from rollcall.operators import reports as rep
from rollcall.plans import roster
from rollcall.sources.tables import Tables

from tests.helpers import data_dir


def _summary(t, reports, tasks):
    classes = dims.classes_dim(t.classes)
    enrol = dims.enrolments_dim(t.enrolments, classes)
    fact = rep.results_fact(rep.learning_task_results(tasks, enrol, classes),
                            rep.semester_report_results(reports, classes))
    return Counter(tuple(r) for r in rep.results_summary(fact).collect())


def test_summary_ignores_partitioning(spark):
    t = Tables(spark, data_dir("odd"))
    plain = _summary(t, t.semester_reports, t.learning_tasks)
    shuffled = _summary(t, t.semester_reports.repartition(7, "student_code").sortWithinPartitions(F.rand(3)),
                        t.learning_tasks.repartition(5))
    assert plain == shuffled


def test_bands_never_fall_as_scores_rise(spark):
    scores = [float(s) for s in range(150, 851, 3)]
    df = spark.createDataFrame([(lvl, s) for lvl in (3, 5, 7, 9) for s in scores], "lvl int, s double")
    rows = df.select("lvl", "s", nat.band_of(F.col("s"), F.col("lvl")).alias("b")).collect()
    for lvl in (3, 5, 7, 9):
        bands = [r["b"] for r in sorted((r for r in rows if r["lvl"] == lvl), key=lambda r: r["s"])]
        assert bands == sorted(bands)
        low, high = nat.BAND_RANGE[lvl]
        assert bands[0] == low and bands[-1] == high


def test_actions_partition_usernames(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    changes = roster.roster_changes(spark, folder).collect()
    keys = Counter((r["school_id"], r["username"]) for r in changes)
    assert max(keys.values()) == 1
    active = {(r["school_id"], r["student_code"]) for r in t.students.collect() if r["status"] == "Active"}
    accounts = {(r["school_id"], r["username"]) for r in t.candidates.collect()}
    assert set(keys) == active | accounts
    for r in changes:
        k = (r["school_id"], r["username"])
        want = "unenrol" if k not in active else ("update" if k in accounts else "add")
        assert r["action"] == want


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZéÖ' -(1", max_size=12), min_size=1, max_size=8))
def test_title_case_matches_python(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(title_case(F.col("w"))).collect()]
    assert got == [w.title() for w in words]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(st.sampled_from([0.2, 0.25, 0.4, 0.5, 0.6, 0.7, 0.75, 0.85, 1.0, 7.5, 3.5]),
                         min_size=1, max_size=9), min_size=1, max_size=6))
def test_mean_is_rounded_half_even_exactly(spark, groups):
    from decimal import ROUND_HALF_EVEN, Decimal

    from rollcall.functions.numeric import mean_half_even
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, v double").repartition(3)
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(mean_half_even(F.col("v")).alias("m")).collect()}
    for g, values in enumerate(groups):
        exact = sum(Decimal(str(v)) for v in values) / len(values)
        assert got[g] == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
