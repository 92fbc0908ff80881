"""Half-day attendance codes to daily attendance rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Half-day codes that count as present.
PRESENT_CODES = (100, 600, 602, 603, 604, 606, 608, 609, 611, 612, 613, 614, 620, 624,
                 111, 112, 113, 114, 116, 117, 118, 119)
# Half-day codes that count as absent.
ABSENT_CODES = (200, 203, 204, 205, 208, 210, 211, 212, 300, 400, 401, 500, 805, 806, 807)
# Exempt codes carry no value; they win over absent.
EXEMPT_CODES = (626, 901, 902, 903, 904, 919, 929, 701, 702, 801, 804)


def half_day_value(code: Column, present: Sequence[int] = PRESENT_CODES,
                   absent: Sequence[int] = ABSENT_CODES,
                   exempt: Sequence[int] = EXEMPT_CODES) -> Column:
    """1 for present, 0 for absent, NULL for exempt, unknown and NULL codes."""
    return (F.when(code.isin(*exempt), F.lit(None).cast("int"))
            .when(code.isin(*present), F.lit(1))
            .when(code.isin(*absent), F.lit(0)))


def attendance_halfdays(attendance: DataFrame) -> DataFrame:
    """Two rows per attendance row, morning and afternoon, with their value."""
    halves = F.array(F.struct(F.lit("AM").alias("half"), F.col("am").alias("code")),
                     F.struct(F.lit("PM").alias("half"), F.col("pm").alias("code")))
    return (attendance.select("school_id", "student_code",
                              F.try_to_date("date").alias("date"), F.inline(halves))
            .withColumn("value", half_day_value(F.col("code"))))


def attendance_sums(attendance: DataFrame) -> DataFrame:
    """Sum ``s`` and count ``n`` of the valued half-days per school, date and student.

    Each export row contributes the sum and count of its two valued halves,
    so the rows are never doubled before the shuffle and the partial
    aggregate runs map-side.  Sums of separate sets of rows add up.
    """
    am = half_day_value(F.col("am"))
    pm = half_day_value(F.col("pm"))
    rows = (attendance.select("school_id", "student_code",
                              F.try_to_date("date").alias("date"),
                              (F.coalesce(am, F.lit(0)) + F.coalesce(pm, F.lit(0))).alias("s"),
                              (am.isNotNull().cast("int") + pm.isNotNull().cast("int")).alias("n"))
            .where(F.col("date").isNotNull() & F.col("student_code").isNotNull()
                   & (F.col("n") > 0)))
    return add_attendance(rows)


def add_attendance(sums: DataFrame) -> DataFrame:
    """Sums of separate sets of rows, added up to one row per school, date and student."""
    return sums.groupBy("school_id", "date", "student_code").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))


def attendance_rates(sums: DataFrame) -> DataFrame:
    return sums.select("school_id", "date", "student_code", (F.col("s") / F.col("n")).alias("rate"))


def attendance_daily(attendance: DataFrame) -> DataFrame:
    """Each student's attendance rate per day: the mean of the valued half-days.

    Repeated and overlapping rows weigh in the mean; days with no valued
    half-day give no row.
    """
    return attendance_rates(attendance_sums(attendance))


def absence_spells(daily: DataFrame) -> DataFrame:
    """Each student's unbroken runs of full-day absence, from daily attendance rates.

    Only a day on which the student attended ends a spell; weekends, holidays
    and days without a valued half-day neither count nor split it.
    ``school_days`` counts the days, from first to last, on which anyone in
    the school has a rate: the school's own calendar, one row per school day.
    """
    by_day = Window.partitionBy("school_id", "student_code").orderBy("date")
    absent = F.col("rate") == 0
    spells = (daily.withColumn("attended_before", F.count_if(~absent).over(by_day)).where(absent)
              .groupBy("school_id", "student_code", "attended_before")
              .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("days_absent")))
    dates = daily.select("school_id", "date").distinct()
    calendar = dates.withColumn("number", F.row_number().over(Window.partitionBy("school_id").orderBy("date")))
    first = calendar.select("school_id", F.col("date").alias("first_day"), F.col("number").alias("first_number"))
    last = calendar.select("school_id", F.col("date").alias("last_day"), F.col("number").alias("last_number"))
    return spells.join(first, ["school_id", "first_day"]).join(last, ["school_id", "last_day"]).select(
        "school_id", "student_code", "first_day", "last_day", "days_absent",
        (F.col("last_number") - F.col("first_number") + 1).cast("long").alias("school_days"))
