"""Estimated difficulties against their defining equations and against those behind simulated answers."""

import collections
import math
import random

import pytest

from rollcall.operators.calibration import calibrate_items

SCHEMA = "form_id long, sitting_id long, questions array<int>, correct array<double>"


def test_equations_hold_for_any_answers(spark):
    rng = random.Random(7)
    rows = [(f, 100 * f + i, qs := rng.choices(range(1, 7), k=rng.randint(1, 8)), [float(rng.random() < q / 7) for q in qs])
            for f in (1, 2) for i in range(30)]
    rows += [(3, 1, [1, 2], [1.0, 1.0]), (3, 2, [1], [1.0]), (4, 1, [5], [0.0])]  # all right, all wrong
    rounds = []
    questions, abilities = calibrate_items(spark.createDataFrame(rows, SCHEMA).repartition(3), lambda n, c: rounds.append((n, c)))
    d = {(r["form_id"], r["question"]): r["difficulty"] for r in questions.collect()}
    a = {(r["form_id"], r["sitting_id"]): r["ability"] for r in abilities.collect()}
    residual = collections.Counter()
    for form, sitting, qs, ys in rows:
        for q, y in zip(qs, ys):
            p = 1 / (1 + math.exp(d[form, q] - a[form, sitting]))
            residual["a", form, sitting] += y - p
            residual["d", form, q] += p - y
    assert all(v == pytest.approx(residual["a", *k], abs=1e-6) for k, v in a.items())
    assert all(v == pytest.approx(residual["d", *k], abs=1e-6) for k, v in d.items())
    assert [n for n, _ in rounds] == list(range(1, len(rounds) + 1)) and rounds[-1][1] < 1e-8


def test_recovers_simulated_difficulties(spark):
    rng = random.Random(11)
    true = {q: (q - 8) / 4 for q in range(1, 16)}
    rows = []
    for i in range(3000):
        ability = rng.gauss(0, 1)
        rows.append((1, i, list(true), [float(rng.random() < 1 / (1 + math.exp(d - ability))) for d in true.values()]))
    questions, _ = calibrate_items(spark.createDataFrame(rows, SCHEMA))
    found = {r["question"]: r["difficulty"] for r in questions.collect()}
    assert max(abs(found[q] - d) for q, d in true.items()) < 0.25
    assert sorted(found, key=found.get) == list(true)
