"""Reporting dates from file names, against a plain-Python statement of the rule."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.operators.reports import reporting_period

WORDS = {"1": 1, "2": 2, "3": 3, "4": 4, "one": 1, "two": 2, "three": 3, "four": 4}


def expected(path: str):
    name = re.split(r"[/\\]", path)[-1]
    year = re.search(r"(2[0-9]{3})", name)
    if not year:
        return None
    y = int(year.group(1))
    sem = re.search(r"(?i)sem[a-z ]*(1|2|one|two)", name)
    term = re.search(r"(?i)ter[a-z ]*([1-4]|one|two|three|four)", name)
    interim = re.search(r"[Ii]nterim|[Pp]rogress|[Mm]id", name) is not None
    if sem:
        first = sem.group(1).lower() in ("1", "one")
        month = (3 if first else 9) if interim else (6 if first else 12)
    elif term:
        month = 3 * WORDS[term.group(1).lower()]
    else:
        month = 12
    nxt = dt.date(y + (month == 12), month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


PIECES = st.sampled_from(["2023", "2019", "1999", "Semester", "Sem", "semester", "1", "2", "One",
                          "Two", "Term", "term", "3", "Four", "three", "Interim", "Progress", "Mid",
                          "Reports", "Final", "x", "/", "\\", "old", " "])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(PIECES, min_size=1, max_size=7).map(" ".join), min_size=1, max_size=10))
def test_reporting_period_matches_rule(spark, names):
    files = [n + ".csv" for n in names]
    df = spark.createDataFrame([(f,) for f in files], "source_file string")
    got = [r[0] for r in df.select(reporting_period(F.col("source_file"))).collect()]
    assert got == [expected(f) for f in files]
