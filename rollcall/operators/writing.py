"""Writing assessment: flat sitting rows, per-student scores and criterion scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import DEFAULT_TZ, from_epoch_local
from rollcall.functions.text import first_int, title_case

# Criterion columns of the flat table, in order.
CRITERIA = ("oe", "re", "ts", "id", "voc", "para", "sent", "spunc", "pins", "sp")
# Criteria shared by every prompt, after its leading ones.
_SHARED = ("id", "voc", "para", "sent", "spunc", "pins", "sp")
# Leading criteria of the dimensional scores by prompt; other prompts use DEFAULT_LEAD.
PROMPT_LEAD = {"Write_D": ("oe",), "Write_C": ("re", "ts")}
DEFAULT_LEAD = ("oe", "ts")
OK_FLAG = "OK"


def _criterion_score(name: str, prompt: Column, scores: Column) -> Column:
    """The dimensional score at this criterion's position for the prompt, else NULL."""
    out = None
    for code, lead in PROMPT_LEAD.items():
        order = lead + _SHARED
        value = F.get(scores, order.index(name)) if name in order else F.lit(None).cast("int")
        out = F.when(prompt == code, value) if out is None else out.when(prompt == code, value)
    order = DEFAULT_LEAD + _SHARED
    default = F.get(scores, order.index(name)) if name in order else F.lit(None).cast("int")
    return out.otherwise(default)


def writing_sittings_flat(sittings: DataFrame, tests: DataFrame,
                          tz: str = DEFAULT_TZ) -> DataFrame:
    """Completed writing sittings flattened from their second response (the task).

    The first response is a practice item.  The flag is the marking result's
    flag, else the response's score reason; only OK rows carry a score, the
    form's scale and band at that score, and criterion scores read by
    position for the prompt.  Keeps ``test_id`` for the criterion scales.
    """
    scales = (tests.select(F.explode("forms").alias("f"))
              .select(F.col("f.form_id").alias("form_id"),
                      F.col("f.scale_scores").alias("scale_scores")))
    r = F.get(F.col("responses"), 1)
    base = (sittings.where(F.col("completed").isNotNull())
            .select("sitting_id", "school_id", "test_id", "form_id", "completed", "user",
                    r.alias("r")))
    flag = F.when(F.col("r.result").isNotNull(), F.col("r.result.flagged_code")) \
        .otherwise(F.col("r.score_reason"))
    base = base.withColumn("flag", flag).join(scales, "form_id", "left")
    ok = F.col("flag") == OK_FLAG
    score = F.when(ok, F.col("r.score"))
    level = F.get(F.col("scale_scores"), score)
    prompt = F.col("r.result.prompt_code")
    dims = F.col("r.result.dimensional_scores")
    crit = [F.when(ok, _criterion_score(c, prompt, dims)).alias(c) for c in CRITERIA]
    return base.select(
        "sitting_id", "school_id", "test_id",
        F.col("user.username").alias("username"), F.col("user.given_name").alias("given_name"),
        F.col("user.family_name").alias("family_name"),
        title_case(F.col("user.gender")).alias("gender"),
        F.col("user.year_level").alias("year_level"),
        F.array_join(F.col("user.tags"), ",").alias("tags"),
        from_epoch_local("completed", tz).alias("date"), "flag", score.alias("score"),
        F.when(ok, level["scale"]).alias("scale"), F.when(ok, level["band"]).alias("band"),
        *crit,
        F.coalesce(F.get(F.col("r.text"), 0), F.lit("")).alias("response"))


def writing_scores(flat: DataFrame) -> DataFrame:
    """One writing result per student and test date: the smallest sitting id wins.

    The effective level is one lower for tests in January to April.
    """
    dated = flat.withColumn("test_date", F.to_date("date"))
    w = Window.partitionBy("school_id", "username", "test_date").orderBy("sitting_id")
    first = dated.withColumn("_n", F.row_number().over(w)).where("_n = 1")
    level = first_int("year_level")
    effective = level - F.when(F.month("date") <= 4, 1).otherwise(0)
    return first.select("school_id", "username", "test_date", level.alias("year_level"),
                        effective.alias("effective_level"), "flag", "score", "scale", "band",
                        "response")


def criteria_scales(tests: DataFrame) -> DataFrame:
    """(test, criterion, score, scale text) from each criterion's ordered scale list."""
    c = tests.select("test_id", F.explode("criteria").alias("c"))
    return (c.select("test_id", F.col("c.criterion").alias("criterion"),
                     F.posexplode("c.scales").alias("score", "scale"))
            .select("test_id", "criterion", F.col("score").cast("int"), "scale"))


def writing_criteria(flat: DataFrame, scales: DataFrame) -> DataFrame:
    """Long table of criterion scores of OK sittings with each score's scale value."""
    ok = flat.where(F.col("flag") == OK_FLAG).select(
        "sitting_id", "school_id", "test_id", "username", "date", *CRITERIA).distinct()
    entries = F.array(*[F.struct(F.lit(c.upper()).alias("criterion"), F.col(c).alias("score"))
                        for c in CRITERIA])
    long = (ok.select("sitting_id", "school_id", "test_id", "username", "date", F.inline(entries))
            .where(F.col("score").isNotNull()))
    return (long.join(scales, ["test_id", "criterion", "score"], "inner")
            .select("sitting_id", "school_id", "username", "date", "criterion", "score",
                    F.col("scale").try_cast("double").alias("scale")))
