"""What questionnaires say over time and about each other: brand awareness by month, drivers of satisfaction.

Both read the long answers that the raw processing steps leave after
screening. Awareness is a weighted share with a margin of error from the
effective number of respondents, so months are only called different where
chance doesn't explain it. The drivers come from a regression that needs one
pass: Spark sums the products of scores, and a system of three equations is
solved from the exact sums.
"""

from __future__ import annotations

from fractions import Fraction
from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.functions.periods import month_start
from cpgspark.plans.research import raw_processing_parts
from cpgspark.sources.tables import Tables

Z = 1.96  # standard errors on either side of a 95% interval
OVERALL, DRIVERS = "q_overall", ("q_quality", "q_value", "q_service")
AWARENESS = "q_brands_aware"


def awareness_by_month(answers: DataFrame, codes: list[str]) -> DataFrame:
    """Share of respondents aware of each code per month, with its margin and the change from the month before.

    ``answers`` has a row (month, response_id, code, weight) per valid choice.
    A month's base are the respondents with any choice; ``codes`` are reported
    for every month with a base, also those that nobody chose. Change and
    significance are null if the month before has no base.
    """
    weight = F.col("weight")
    people = answers.groupBy("month", "response_id").agg(F.max("weight").alias("weight"))
    base = people.groupBy("month").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum(weight).alias("total"), (F.sum(weight) * F.sum(weight) / F.sum(weight * weight)).alias("effective")
    ).withColumn("code", F.explode(F.lit(codes)))
    chosen = answers.dropDuplicates(["month", "response_id", "code"]).groupBy("month", "code").agg(F.sum(weight).alias("chosen"))
    share = base.join(chosen, ["month", "code"], "left").withColumn("p", F.coalesce("chosen", F.lit(0.0)) / F.col("total"))
    share = share.select("month", "code", "respondents", "p", (F.greatest(F.col("p") * (1 - F.col("p")), F.lit(0.0)) / F.col("effective")).alias("variance"))
    earlier = share.select(F.add_months("month", 1).alias("month"), "code", F.col("p").alias("p0"), F.col("variance").alias("variance0"))
    change = F.col("p") - F.col("p0")
    return share.join(earlier, ["month", "code"], "left").select(
        "month", "code", "respondents", F.round("p", 6).alias("awareness"), F.round(Z * F.sqrt("variance"), 6).alias("margin"),
        F.round(change, 6).alias("change"), (F.abs(change) > Z * F.sqrt(F.col("variance") + F.col("variance0"))).alias("significant"),
    )


def brand_awareness_tracking(responses: DataFrame, codebook: DataFrame) -> DataFrame:
    """Weighted awareness of every brand in the codebook, month by month over all surveys."""
    valid = (F.col("question") == AWARENESS) & (F.col("status") == "valid") & F.col("weight").isNotNull()
    answers = raw_processing_parts(responses, codebook)["answers"].where(valid).select("response_id", "code", "weight")
    started = responses.select("response_id", month_start(F.col("started_at")).alias("month"))
    brands = codebook.where((F.col("question") == AWARENESS) & ~F.col("is_missing")).select("code").distinct()
    return awareness_by_month(answers.join(started, "response_id"), sorted(r["code"] for r in brands.collect()))


def least_squares(n: int, sums: dict[str, int], products: dict[tuple[str, str], int], y: str, xs: tuple[str, ...]) -> tuple[dict[str, float], float] | None:
    """Slopes of ``y`` on ``xs`` with an intercept, and R squared, from whole-number sums.

    Fractions keep every digit, so a system without a unique solution is told
    apart from one that is merely close to it: the result is None then, and
    also if ``y`` doesn't vary.
    """
    about = lambda a, b: Fraction(n * products[min(a, b), max(a, b)] - sums[a] * sums[b])
    rows = [[about(a, b) for b in xs] + [about(a, y)] for a in xs]
    for k in range(len(xs)):
        pivot = next((r for r in range(k, len(xs)) if rows[r][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [v / rows[k][k] for v in rows[k]]
        rows = [r if i == k else [v - r[k] * w for v, w in zip(r, rows[k])] for i, r in enumerate(rows)]
    if not about(y, y):
        return None
    slopes = {x: r[-1] for x, r in zip(xs, rows)}
    return {x: float(b) for x, b in slopes.items()}, float(sum(b * about(x, y) for x, b in slopes.items()) / about(y, y))


def satisfaction_drivers(responses: DataFrame, codebook: DataFrame) -> DataFrame:
    """How strongly each rating drives overall satisfaction.

    ``importance`` is the slope in standard deviations, which makes ratings
    comparable. Only responses with a valid score for all four questions count.
    """
    questions = (OVERALL, *DRIVERS)
    answers = raw_processing_parts(responses, codebook)["answers"].where((F.col("status") == "valid") & F.col("score").isNotNull())
    score = lambda q: F.max(F.when(F.col("question") == q, F.col("score").cast("long"))).alias(q)
    scores = answers.where(F.col("question").isin(*questions)).groupBy("response_id").agg(*[score(q) for q in questions]).dropna()
    pairs = [(a, b) for a in questions for b in questions if a <= b]
    total: list[Column] = [F.sum(q).alias(q) for q in questions] + [F.sum(F.col(a) * F.col(b)).alias(f"{a} {b}") for a, b in pairs]
    found = scores.agg(F.count(F.lit(1)).alias("n"), *total).first()
    n, sums = found["n"], {q: found[q] or 0 for q in questions}
    products = {(a, b): found[f"{a} {b}"] or 0 for a, b in pairs}
    fit = least_squares(n, sums, products, OVERALL, DRIVERS)
    deviation = lambda q: sqrt(n * products[q, q] - sums[q] ** 2)
    rows = [(q, fit[0][q], fit[0][q] * deviation(q) / deviation(OVERALL), n, fit[1]) if fit else (q, None, None, n, None) for q in DRIVERS]
    return responses.sparkSession.createDataFrame(rows, "question string, coefficient double, importance double, respondents long, r_squared double")


# ---------------------------------------------------------------- entry points

def run_brand_awareness_tracking(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return brand_awareness_tracking(t.survey_responses, t.survey_codebook)


def run_satisfaction_drivers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return satisfaction_drivers(t.survey_responses, t.survey_codebook)
