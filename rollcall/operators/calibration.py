"""Question difficulties and student abilities estimated from the answers alone."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest change of a difficulty at which the estimates stand, and rounds at most.
TOLERANCE, MAX_ROUNDS = 1e-8, 60
_ROUND = "form_id long, question int, other int, value double"


def answers_of(sittings: DataFrame) -> DataFrame:
    """``form_id, sitting_id, questions, correct`` of each completed sitting with answers; takes one row per sitting."""
    given = F.filter("responses", lambda r: r["question"].isNotNull())
    right = F.transform("given", lambda r: F.coalesce(r["outcome"] == "correct", F.lit(False)).cast("double"))
    return (sittings.where("completed IS NOT NULL").withColumn("given", given).where(F.size("given") > 0)
            .select("form_id", "sitting_id", F.col("given.question").alias("questions"), right.alias("correct")))


def _abilities(difficulty: np.ndarray, correct: np.ndarray, sitting: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ability of each of ``n`` sittings given the difficulties, and the chance of each answer to be correct."""
    ability = np.zeros(n)
    for _ in range(100):
        p = 1 / (1 + np.exp(difficulty - ability[sitting]))
        step = (np.bincount(sitting, correct - p, n) - ability) / (1 + np.bincount(sitting, p * (1 - p), n))
        ability += np.clip(step, -2, 2)
        if np.abs(step).max(initial=0) < 1e-12:
            break
    return ability, 1 / (1 + np.exp(difficulty - ability[sitting]))


def _by_form(batches: Iterator[pa.RecordBatch], difficulties: dict) -> Iterator[tuple]:
    """Each batch's answers form by form, with the sittings' abilities under the given difficulties."""
    for batch in batches:
        forms, sizes = batch["form_id"].to_numpy(zero_copy_only=False), batch["questions"].value_lengths().to_numpy()
        sitting = np.repeat(np.arange(len(batch)), sizes)
        question, correct = batch["questions"].flatten().to_numpy(), batch["correct"].flatten().to_numpy()
        for form in np.unique(forms).tolist():
            rows = np.flatnonzero(forms == form)
            own = np.flatnonzero(forms[sitting] == form)
            place = np.searchsorted(rows, sitting[own])
            names, values = difficulties[form]
            at = np.searchsorted(names, question[own])
            ability, p = _abilities(values[at], correct[own], place, len(rows))
            yield batch, form, rows, place, names, at, correct[own], ability, p


def _slopes(difficulties: Callable[[], dict]):
    """Sums over sittings for one Newton step: the answers' residuals (``other`` NULL) and the curvature."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for _, form, rows, place, names, at, correct, _, p in _by_form(batches, difficulties()):
            n = len(names)
            weight = np.zeros((len(rows), n))
            np.add.at(weight, (place, at), p * (1 - p))
            # A sitting's ability follows the difficulties, which takes this much of the curvature back.
            curve = np.diag(weight.sum(axis=0)) - weight.T @ (weight / (1 + weight.sum(axis=1))[:, None])
            slope, total = sums.get(form, (np.zeros(n), np.zeros((n, n))))
            sums[form] = slope + np.bincount(at, p - correct, n), total + curve
        for form, (slope, curve) in sums.items():
            names = difficulties()[form][0]
            n = len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([form] * (n + n * n), pa.int64()), pa.array([*names, *np.repeat(names, n)], pa.int32()),
                 pa.array([*[None] * n, *np.tile(names, n).tolist()], pa.int32()),
                 pa.array(np.concatenate([slope, curve.ravel()]))], [c.split()[0] for c in _ROUND.split(", ")])

    return task


def calibrate_items(answers: DataFrame, write_round: Callable[[int, float], None] = lambda number, change: None,
                    tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """Difficulty of each question and ability of each sitting, on one scale for each form.

    An answer is correct with the chance ``1 / (1 + exp(difficulty - ability))``.
    The estimates are the only ones where each ability is the sum of its
    sitting's residuals (answer less chance) and each difficulty the sum of
    its question's, negated; they exist for any answers.

    Difficulties and abilities are estimated in turn.  Each round finds every
    sitting's ability under the current difficulties inside its task, and adds up
    what one Newton step for the difficulties needs: a matrix over a form's
    questions, whose number the test catalogue bounds.  ``write_round`` gets each
    round's number and largest change.

    ``answers`` comes from :func:`answers_of`, best from a written table as each
    round reads it.  Returns ``form_id, question, answers, share_correct,
    difficulty`` and ``form_id, sitting_id, ability``.
    """
    spark = answers.sparkSession
    pairs = F.explode(F.arrays_zip("questions", "correct")).alias("a")
    questions = answers.select("form_id", pairs).groupBy("form_id", F.col("a.questions").alias("question")).agg(
        F.count("*").alias("answers"), F.avg("a.correct").alias("share_correct")).orderBy("form_id", "question")
    held = questions.collect()  # one row per question of the catalogue
    names = {form: np.array([r["question"] for r in held if r["form_id"] == form]) for form in {r["form_id"] for r in held}}
    current = {form: (q, np.zeros(len(q))) for form, q in names.items()}
    for number in range(1, MAX_ROUNDS + 1):
        shared = spark.sparkContext.broadcast(current)
        sums = answers.mapInArrow(_slopes(lambda shared=shared: shared.value), _ROUND).groupBy(
            "form_id", "question", "other").agg(F.sum("value").alias("value")).toArrow().to_pandas()
        change, following = 0.0, {}
        for form, rows in sums.groupby("form_id"):
            q, d = current[form]
            slope, curve = np.zeros(len(q)), np.eye(len(q))
            at = np.searchsorted(q, rows["question"])
            single = rows["other"].isna().to_numpy()
            value = rows["value"].to_numpy()
            slope[at[single]] = value[single]
            curve[at[~single], np.searchsorted(q, rows["other"][~single])] += value[~single]
            step = np.clip(np.linalg.solve(curve, slope - d), -2, 2)
            following[form] = q, d + step
            change = max(change, float(np.abs(step).max()))
        current = following
        write_round(number, change)
        if change < tolerance:
            break
    found = [(form, int(q), float(d)) for form, (qs, ds) in current.items() for q, d in zip(qs, ds)]
    difficulty = spark.createDataFrame(found, "form_id long, question int, difficulty double")
    shared = spark.sparkContext.broadcast(current)

    def abilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, rows, *_, ability, _ in _by_form(batches, shared.value):
            chosen = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([chosen["form_id"], chosen["sitting_id"], pa.array(ability)],
                                             ["form_id", "sitting_id", "ability"])

    return (spark.createDataFrame(held, questions.schema).join(difficulty, ["form_id", "question"]),
            answers.mapInArrow(abilities, "form_id long, sitting_id long, ability double"))
