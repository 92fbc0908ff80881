"""The two logistic fits agree, and groups without a finite optimum are flagged."""

import math

from rollcall.operators import logistic as lg
from rollcall.operators import national as nat
from rollcall.sources.tables import Tables

from tests.helpers import data_dir


def _by_key(df):
    return {(r["g"],): r for r in df.collect()}


def test_hand_cases(spark):
    rows = []
    rows += [("sep", float(x), 1 if x > 5 else 0) for x in range(10)]   # complete separation
    rows += [("one", float(x), 1) for x in range(5)]                    # a single outcome
    rows += [("flat", 3.0, y) for y in (0, 1, 0, 1)]                    # a single x value
    rows += [("ok", float(x), y) for x, y in ((0, 0), (1, 0), (2, 1), (3, 0), (4, 1), (5, 1))]
    df = spark.createDataFrame(rows, "g string, x double, y int")
    agg = _by_key(lg.fit_logistic(df, ["g"]))
    per = _by_key(lg.fit_logistic_per_group(df, ["g"]))
    for g in ("sep", "one", "flat"):
        assert not agg[(g,)]["converged"] and not per[(g,)]["converged"]
        assert per[(g,)]["slope"] is None
    a, p = agg[("ok",)], per[("ok",)]
    assert a["converged"] and p["converged"] and a["n"] == p["n"] == 6
    for c in ("intercept", "slope", "var_intercept", "cov", "var_slope"):
        assert math.isclose(a[c], p[c], rel_tol=1e-9, abs_tol=1e-12)


def test_domain_curves_agree(spark):
    payloads = Tables(spark, data_dir("sf0.01")).national_payloads
    scored = nat.scored_responses(nat.attempt_responses(payloads), nat.question_catalog(payloads))
    data = scored.where("domain_name IS DISTINCT FROM 'Writing'").selectExpr(
        "payload_id", "domain_name", "delta AS x", "y")
    keys = ["payload_id", "domain_name"]
    agg = {(r["payload_id"], r["domain_name"]): r for r in lg.fit_logistic(data, keys).collect()}
    per = {(r["payload_id"], r["domain_name"]): r for r in nat.fit_domain_curves(scored).collect()}
    assert set(agg) == set(per)
    for k, a in agg.items():
        p = per[k]
        assert a["converged"] == p["converged"] and a["n"] == p["n"]
        if a["converged"]:
            for c in ("intercept", "slope", "var_intercept", "cov", "var_slope"):
                assert math.isclose(a[c], p[c], rel_tol=1e-7, abs_tol=1e-10), (k, c)


def test_domain_curves_match_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression
    from pyspark.sql import functions as F

    payloads = Tables(spark, data_dir("sf0.01")).national_payloads
    scored = nat.scored_responses(nat.attempt_responses(payloads), nat.question_catalog(payloads))
    fits = (nat.fit_domain_curves(scored).where("converged").orderBy(F.col("n").desc()).limit(3)
            .collect())
    assert fits
    for f in fits:
        group = (scored.where((F.col("payload_id") == f["payload_id"])
                              & (F.col("domain_name") == f["domain_name"]))
                 .select(F.col("delta").alias("x"), F.col("y").cast("double").alias("label")))
        data = VectorAssembler(inputCols=["x"], outputCol="features").transform(group)
        model = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=100,
                                            tol=1e-12).fit(data)
        assert math.isclose(model.intercept, f["intercept"], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(model.coefficients[0], f["slope"], rel_tol=1e-6, abs_tol=1e-9)
        se_slope, se_intercept = model.summary.coefficientStandardErrors
        assert math.isclose(se_slope ** 2, f["var_slope"], rel_tol=1e-5)
        assert math.isclose(se_intercept ** 2, f["var_intercept"], rel_tol=1e-5)
