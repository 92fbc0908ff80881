"""Grouped logistic regression of a 0/1 outcome on one covariate, fitted in Spark.

Every group is fitted at once.  A Newton step needs five sums per group
(``y-p``, ``(y-p)x``, ``w``, ``wx``, ``wx^2`` with ``w = p(1-p)``), which one
``groupBy().agg()`` computes with map-side partial aggregation; the 2x2
system is solved per group as column arithmetic.  The coefficient table has
one row per group and is checkpointed each step so its lineage stays flat.
This suits groups of any size.

When each group is known to be bounded (all its rows come from one
document), :func:`fit_logistic_per_group` gives the same fit with a single
shuffle: each group's Newton steps run inside one task with NumPy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import ensure_checkpoint_dir

MAX_STEPS = 35
TOLERANCE = 1e-8


def _sigmoid(eta):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def _sums(data: DataFrame, coef: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    joined = data.join(coef, keys, "inner")
    p = _sigmoid(F.col("b0") + F.col("b1") * F.col(x))
    w = p * (F.lit(1.0) - p)
    r = F.col(y) - p
    return joined.groupBy(*keys).agg(
        F.first("b0").alias("b0"), F.first("b1").alias("b1"),
        F.sum(r).alias("g0"), F.sum(r * F.col(x)).alias("g1"),
        F.sum(w).alias("h00"), F.sum(w * F.col(x)).alias("h01"),
        F.sum(w * F.col(x) * F.col(x)).alias("h11"))


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` computing it once: the reliable checkpoint rereads its input, so cache it first."""
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out


def _det():
    return F.col("h00") * F.col("h11") - F.col("h01") * F.col("h01")


def fit_logistic(data: DataFrame, keys: list[str], x: str = "x", y: str = "y",
                 max_steps: int = MAX_STEPS, tol: float = TOLERANCE) -> DataFrame:
    """Maximum-likelihood logistic fit of ``y`` on ``x`` with an intercept, per group.

    Returns ``keys, n, intercept, slope, var_intercept, cov, var_slope,
    converged``.  The covariance is the inverse observed information at the
    optimum.  Groups with no finite optimum (one outcome only, (quasi-)
    complete separation, a single ``x`` value) and groups that do not
    converge get ``converged = false`` and NULL numbers.

    A finite optimum exists exactly when the outcomes overlap in ``x``: the
    smallest ``x`` with y = 1 lies below the largest with y = 0 and vice
    versa.  That test runs in the first aggregation, so hopeless groups never
    enter the Newton loop.
    """
    data = data.select(*keys, F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y))
    data = data.persist()
    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col(y) == 1, F.col(x))).alias("min1"),
        F.max(F.when(F.col(y) == 1, F.col(x))).alias("max1"),
        F.min(F.when(F.col(y) == 0, F.col(x))).alias("min0"),
        F.max(F.when(F.col(y) == 0, F.col(x))).alias("max0"))
    stats = stats.withColumn("fittable", F.coalesce(
        (F.col("min1") < F.col("max0")) & (F.col("min0") < F.col("max1")), F.lit(False)))
    stats = _materialise(stats)
    coef = (stats.where("fittable").select(*keys)
            .withColumn("b0", F.lit(0.0)).withColumn("b1", F.lit(0.0))
            .withColumn("done", F.lit(False)))
    step = 0
    while step < max_steps:
        active = coef.where(~F.col("done")).select(*keys, "b0", "b1")
        s = _sums(data, active, keys, x, y)
        det = _det()
        d0 = (F.col("h11") * F.col("g0") - F.col("h01") * F.col("g1")) / det
        d1 = (F.col("h00") * F.col("g1") - F.col("h01") * F.col("g0")) / det
        upd = s.select(*keys, (F.col("b0") + d0).alias("nb0"), (F.col("b1") + d1).alias("nb1"),
                       (F.greatest(F.abs(d0), F.abs(d1)) < tol).alias("ndone"))
        coef = (coef.join(upd, keys, "left")
                .select(*keys,
                        F.coalesce("nb0", "b0").alias("b0"), F.coalesce("nb1", "b1").alias("b1"),
                        F.coalesce("ndone", "done").alias("done")))
        coef = _materialise(coef)
        step += 1
        if coef.where(~F.col("done")).limit(1).count() == 0:
            break
    final = _sums(data, coef.where("done").select(*keys, "b0", "b1"), keys, x, y)
    det = _det()
    fitted = final.select(*keys, F.col("b0").alias("intercept"), F.col("b1").alias("slope"),
                          (F.col("h11") / det).alias("var_intercept"),
                          (-F.col("h01") / det).alias("cov"),
                          (F.col("h00") / det).alias("var_slope"))
    out = stats.select(*keys, "n").join(fitted, keys, "left")
    result = out.select(*keys, "n", "intercept", "slope", "var_intercept", "cov", "var_slope",
                        F.col("intercept").isNotNull().alias("converged"))
    result = _materialise(result)
    data.unpersist()
    return result


def _newton_numpy(xs, ys, max_steps: int, tol: float):
    """Newton's method for one group: (intercept, slope, covariance entries, converged)."""
    import numpy as np
    b0 = b1 = 0.0
    for _ in range(max_steps):
        p = 1.0 / (1.0 + np.exp(-(b0 + b1 * xs)))
        w, r = p * (1.0 - p), ys - p
        g0, g1 = r.sum(), (r * xs).sum()
        h00, h01, h11 = w.sum(), (w * xs).sum(), (w * xs * xs).sum()
        det = h00 * h11 - h01 * h01
        if not det:
            return None
        d0, d1 = (h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det
        b0, b1 = b0 + d0, b1 + d1
        if max(abs(d0), abs(d1)) < tol:
            p = 1.0 / (1.0 + np.exp(-(b0 + b1 * xs)))
            w = p * (1.0 - p)
            h00, h01, h11 = w.sum(), (w * xs).sum(), (w * xs * xs).sum()
            det = h00 * h11 - h01 * h01
            return b0, b1, h11 / det, -h01 / det, h00 / det
    return None


def fit_logistic_per_group(data: DataFrame, keys: list[str], x: str = "x", y: str = "y",
                           max_steps: int = MAX_STEPS, tol: float = TOLERANCE) -> DataFrame:
    """The same fit as :func:`fit_logistic`, each group solved inside one task.

    For groups known to be bounded (each comes from one document, say) this
    needs a single shuffle instead of one aggregation per Newton step: rows
    are grouped by ``keys`` and each group's Newton iterations run on its
    columns with NumPy.  Groups without a finite optimum, or that do not
    converge, get ``converged = false`` and NULL numbers, as in
    :func:`fit_logistic`.
    """
    import numpy as np
    import pandas as pd

    key_types = dict(data.dtypes)
    schema = (", ".join(f"{k} {key_types[k]}" for k in keys)
              + ", n long, intercept double, slope double, var_intercept double, cov double, "
                "var_slope double, converged boolean")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        xs = pdf[x].to_numpy(dtype=float)
        ys = pdf[y].to_numpy(dtype=float)
        ones, zeros = xs[ys == 1], xs[ys == 0]
        fittable = (len(ones) > 0 and len(zeros) > 0 and ones.min() < zeros.max()
                    and zeros.min() < ones.max())
        res = _newton_numpy(xs, ys, max_steps, tol) if fittable else None
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row["n"] = [len(pdf)]
        for name, i in (("intercept", 0), ("slope", 1), ("var_intercept", 2), ("cov", 3),
                        ("var_slope", 4)):
            row[name] = [float(res[i]) if res else np.nan]
        row["converged"] = [res is not None]
        return pd.DataFrame(row)

    # An explicit partition count keeps the Python stage spread over every core; adaptive
    # execution would otherwise merge a small input into one partition and one worker.
    parallelism = data.sparkSession.sparkContext.defaultParallelism
    fitted = (data.select(*keys, F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y))
              .repartition(parallelism, *keys)
              .groupBy(*keys).applyInPandas(fit, schema))
    nulls = {c: F.when(F.col("converged"), F.col(c))
             for c in ("intercept", "slope", "var_intercept", "cov", "var_slope")}
    return fitted.withColumns(nulls)
