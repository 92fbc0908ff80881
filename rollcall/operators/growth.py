"""Test scores and growth by the classes that students were in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import DEFAULT_TZ, local_date


def class_at_test(sittings: DataFrame, tests: DataFrame, enrolments: DataFrame, classes: DataFrame,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """The classes whose enrolment covers the local day of each completed sitting.

    Takes one row per sitting.  An enrolment runs from its start date to its
    finish date, both included, or on if it has no finish.  Sittings meet the
    enrolments of their own student only (an equi-join, some tens of rows a
    student), where the exact range test follows.  A class gives one row a
    sitting however many of its enrolments cover the day; classes missing
    from the class table and students without a code give none.
    """
    taken = (sittings.where(F.col("completed").isNotNull()).join(tests.select("test_id", "family"), "test_id", "left")
             .select("sitting_id", "school_id", "username", F.coalesce("family", "test_name").alias("test"),
                     local_date("completed", tz).alias("test_date"), "scale_score"))
    spans = enrolments.select("school_id", F.col("student_code").alias("username"), "class_id",
                              F.to_date("start").alias("first_day"), F.to_date("finish").alias("last_day")).distinct()
    covers = F.col("test_date").between(F.col("first_day"), F.coalesce("last_day", "test_date"))
    inside = (taken.join(spans, ["school_id", "username"]).where(covers)
              .drop("first_day", "last_day").dropDuplicates(["sitting_id", "class_id"]))
    details = classes.select("school_id", "class_id", "class_code", F.col("name").alias("class_name"), "faculty_name",
                             F.col("manager_code").alias("teacher")).dropDuplicates(["school_id", "class_id"])
    return inside.join(details, ["school_id", "class_id"]).select(
        "sitting_id", "class_id", "school_id", "username", "test", "test_date", "scale_score", "class_code", "class_name",
        "faculty_name", "teacher")


def class_growth(growth: DataFrame, at_test: DataFrame) -> DataFrame:
    """Mean norm-referenced gain of each class and test, pulled towards its school's mean.

    Small classes have extreme means by chance.  The variance of gains within
    classes and that between classes of a school say how much of a class's
    distance from the school mean to believe::

        estimate = m + (c - m) * between / (between + within / n)

    with ``c`` the class mean of ``n`` gains and ``m`` the mean of all gains.
    Gains are added up once, per class; schools are sums over their classes.
    Where a variance cannot be estimated the estimate is the school's mean.
    """
    gains = growth.where(F.col("z_change").isNotNull()).select("sitting_id", "z_change").join(
        at_test.select("sitting_id", "school_id", "class_id", "test"), "sitting_id")
    n, c = F.col("gains"), F.col("mean_gain")
    by_class = gains.groupBy("school_id", "test", "class_id").agg(
        F.count("*").alias("gains"), F.avg("z_change").alias("mean_gain"),
        (F.var_pop("z_change") * F.count("*")).alias("spread"))
    by_school = by_class.groupBy("school_id", "test").agg(
        F.sum("gains").alias("all_gains"), F.count("*").alias("classes"), (F.sum(n * c) / F.sum("gains")).alias("school_mean"),
        F.sum("spread").alias("spread_within"), F.sum(n * n).alias("squares"),
        # Weighted spread of the class means around the school mean.
        F.sum(n * c * c).alias("class_squares"))
    within = F.try_divide("spread_within", F.col("all_gains") - F.col("classes"))
    apart = F.col("class_squares") - F.col("all_gains") * F.col("school_mean") * F.col("school_mean")
    between = F.try_divide(apart - (F.col("classes") - 1) * F.col("within"),
                           F.col("all_gains") - F.col("squares") / F.col("all_gains"))
    variances = by_school.withColumn("within", within).withColumn("between", between).select(
        "school_id", "test", "school_mean", "within",
        F.when(F.col("between").isNotNull(), F.greatest("between", F.lit(0.0))).alias("between"))
    pull = F.try_divide("between", F.col("between") + F.col("within") / n)
    return by_class.join(variances, ["school_id", "test"]).select(
        "class_id", "test", "school_id", "gains", "mean_gain", "school_mean",
        (F.col("school_mean") + (c - F.col("school_mean")) * F.coalesce(pull, F.lit(0.0))).alias("estimate"))
