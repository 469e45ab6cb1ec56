"""Consumer research: raw questionnaire exports through to weighted tables.

Raw steps, in order: drop repeat submissions, screen out speeders and
unfinished responses, reshape wide answers into long rows, recode them
with the codebook, and weight respondents to target age shares (or rake
to age and gender margins). Cross-tabs and score summaries read the
weighted long answers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.operators.dedup import latest_per_key
from cpgspark.operators.ranking import median_from_counts
from cpgspark.plans.members import member_rfm
from cpgspark.session import job_dir
from cpgspark.sources.sinks import write_table
from cpgspark.sources.tables import Tables

GRID = ("q_overall", "q_value", "q_quality", "q_service")
SINGLE = ("q_overall", "q_value", "q_quality", "q_service", "q_recommend")
MULTI = ("q_brands_aware", "q_channels")
SCORED = GRID

# Age cells (label, lowest age, highest age or None) and their target shares.
AGE_CELLS = (("18-29", 18, 29), ("30-44", 30, 44), ("45-59", 45, 59), ("60+", 60, None))
AGE_TARGETS = {"18-29": 0.25, "30-44": 0.30, "45-59": 0.25, "60+": 0.20}
# Gender target shares for raking.
GENDER_TARGETS = {"F": 0.52, "M": 0.48}


def kept_responses(responses: DataFrame) -> DataFrame:
    """Drop repeat submissions: per survey and member, the latest started
    (ties: larger response id). Responses without a member are all kept."""
    members = responses.where(F.col("member_id").isNotNull())
    latest = latest_per_key(members, ["survey_code", "member_id"], [F.col("started_at").desc(), F.col("response_id").desc()])
    return latest.unionByName(responses.where(F.col("member_id").isNull()))


def survey_screen(responses: DataFrame, speed_ratio: float = 0.5) -> DataFrame:
    """Flags per response: speeder (duration below ``speed_ratio`` x the
    median duration of its survey's finished responses), straight-liner
    (grid complete, no 99, all equal) and incomplete (not submitted or a
    grid answer missing). The median comes from a histogram of durations,
    never from one group's raw rows."""
    finished = responses.where(F.col("submitted_at").isNotNull() & F.col("duration_s").isNotNull())
    hist = finished.groupBy("survey_code", "duration_s").agg(F.count(F.lit(1)).alias("_n"))
    med = median_from_counts(hist, ["survey_code"], "duration_s", "_n")
    df = responses.join(med, "survey_code", "left")
    grid = [F.col(q) for q in GRID]
    complete = F.lit(True)
    for g in grid:
        complete = complete & g.isNotNull()
    no_99 = F.lit(True)
    for g in grid:
        no_99 = no_99 & (g != 99)
    all_equal = F.lit(True)
    for g in grid[1:]:
        all_equal = all_equal & (g == grid[0])
    return df.select(
        "response_id",
        F.coalesce(F.col("duration_s") < speed_ratio * F.col("median"), F.lit(False)).alias("speeder"),
        F.coalesce(complete & no_99 & all_equal, F.lit(False)).alias("straight_liner"),
        (F.col("submitted_at").isNull() | ~complete).alias("incomplete"),
    )


def survey_reshape(responses: DataFrame) -> DataFrame:
    """Wide answers to one row per response, question and selected code."""
    singles = responses.select(
        "response_id",
        F.explode(F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).cast("string").alias("code")) for q in SINGLE])).alias("a"),
    ).select("response_id", "a.question", "a.code")
    multis = responses.select(
        "response_id",
        F.explode(F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("text")) for q in MULTI])).alias("a"),
    ).select("response_id", "a.question", F.explode(F.split(F.col("a.text"), ";")).alias("code"))
    multis = multis.select("response_id", "question", F.trim(F.col("code")).alias("code"))
    both = singles.unionByName(multis).where(F.col("code").isNotNull() & (F.col("code") != ""))
    return both.dropDuplicates(["response_id", "question", "code"])


def survey_recode(answers: DataFrame, codebook: DataFrame) -> DataFrame:
    """Label, score and status (valid, missing, unknown) from the codebook."""
    book = codebook.dropDuplicates(["question", "code"]).select(
        "question", "code", "label", "score", F.col("is_missing").alias("_missing"), F.lit(True).alias("_found")
    )
    df = answers.join(book, ["question", "code"], "left")
    status = F.when(F.col("_found").isNull(), "unknown").when(F.col("_missing"), "missing").otherwise("valid")
    return df.select("response_id", "question", "code", "label", F.col("score").cast("int").alias("score"), status.alias("status"))


def age_cell(age_text: Column) -> Column:
    """Age cell from the first run of digits in the text; under 18 or none is ``unknown``."""
    digits = F.regexp_extract(age_text, r"(\d+)", 1)
    age = F.when(digits != "", digits.try_cast("int"))
    cell = F.lit("unknown")
    for label, lo, hi in reversed(AGE_CELLS):
        cond = age >= lo if hi is None else age.between(lo, hi)
        cell = F.when(cond, label).otherwise(cell)
    return F.when(age.isNull(), "unknown").otherwise(cell)


def _targets(spark: SparkSession, shares: dict[str, float], col: str) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in shares.items()], f"{col} string, _target double")


def survey_weighting(responses: DataFrame, targets: dict[str, float] = AGE_TARGETS) -> DataFrame:
    """Post-stratification weight = target share / sample share of the age cell.

    Both shares are taken over target cells that have respondents, so the
    weights average 1 over weighted respondents; unknown cells get null.
    """
    spark = responses.sparkSession
    kept = kept_responses(responses).select("response_id", age_cell(F.col("age_text")).alias("cell"))
    counts = kept.groupBy("cell").agg(F.count(F.lit(1)).alias("_n"))
    t = _targets(spark, targets, "cell").join(counts, "cell")
    all_cells = Window.partitionBy()
    # one row per target cell, so this window is tiny
    t = t.select(
        "cell",
        ((F.col("_target") / F.sum("_target").over(all_cells)) / (F.col("_n") / F.sum("_n").over(all_cells))).alias("weight"),
    )
    return kept.join(F.broadcast(t), "cell", "left").select("response_id", "cell", "weight")


def gender_code(text: Column) -> Column:
    g = F.upper(F.trim(text))
    return F.when(g.isin("F", "女"), "F").when(g.isin("M", "男"), "M").otherwise("other")


def rake_factors(counts: list[tuple[str, str, int]], age_t: dict[str, float], gender_t: dict[str, float]):
    """Iterative proportional fitting on the age x gender count table.

    The table has one entry per (age cell, gender) pair, so its size is
    fixed by the target definitions, not by the data. Returns age and
    gender factors whose product, scaled to mean 1, meets both margins.
    """
    ages = sorted({a for a, _, _ in counts})
    gens = sorted({g for _, g, _ in counts})
    n = {(a, g): c for a, g, c in counts}
    at = {a: age_t[a] for a in ages}
    gt = {g: gender_t[g] for g in gens}
    sa, sg = sum(at.values()), sum(gt.values())
    at = {a: v / sa for a, v in at.items()}
    gt = {g: v / sg for g, v in gt.items()}
    fa = {a: 1.0 for a in ages}
    fg = {g: 1.0 for g in gens}
    total = float(sum(n.values()))
    for _ in range(100000):
        for a in ages:
            cur = sum(n.get((a, g), 0) * fa[a] * fg[g] for g in gens)
            if cur > 0:
                fa[a] *= at[a] * total / cur
        for g in gens:
            cur = sum(n.get((a, g), 0) * fa[a] * fg[g] for a in ages)
            if cur > 0:
                fg[g] *= gt[g] * total / cur
        err = max(abs(sum(n.get((a, g), 0) * fa[a] * fg[g] for g in gens) / total - at[a]) for a in ages)
        if err < 1e-12:
            break
    else:
        raise ValueError(f"the margins can't be met together; the ages still miss theirs by {err:.2g}")
    scale = total / sum(n.get((a, g), 0) * fa[a] * fg[g] for a in ages for g in gens)
    return {a: fa[a] * scale for a in ages}, fg


def survey_raking(responses: DataFrame, age_t: dict[str, float] = AGE_TARGETS, gender_t: dict[str, float] = GENDER_TARGETS) -> DataFrame:
    """Weights matching the age and the gender target margins at once.

    Only respondents with a known age cell and gender F or M take part.
    Spark counts the respondents per (age cell, gender); the fitting runs
    on that fixed-size table and the factors are joined back.
    """
    spark = responses.sparkSession
    kept = kept_responses(responses).select(
        "response_id", age_cell(F.col("age_text")).alias("cell"), gender_code(F.col("gender_text")).alias("gender")
    ).where(F.col("cell").isin(list(age_t)) & F.col("gender").isin(list(gender_t)))
    counts = [(r["cell"], r["gender"], r["n"]) for r in kept.groupBy("cell", "gender").agg(F.count(F.lit(1)).alias("n")).collect()]
    if not counts:
        return kept.select("response_id", F.lit(None).cast("double").alias("weight"))
    fa, fg = rake_factors(counts, age_t, gender_t)
    factors = spark.createDataFrame(
        [(a, g, fa[a] * fg[g]) for a in fa for g in fg], "cell string, gender string, weight double"
    )
    return kept.join(F.broadcast(factors), ["cell", "gender"]).select("response_id", "weight")


def raw_processing_parts(responses: DataFrame, codebook: DataFrame) -> dict[str, DataFrame]:
    """Every table of the raw-steps job, lazily."""
    kept = kept_responses(responses)
    flags = survey_screen(kept)
    screened = kept.join(flags, "response_id")
    passed = screened.where(~F.col("speeder") & ~F.col("incomplete"))
    weights = survey_weighting(responses)
    long = survey_recode(survey_reshape(passed), codebook)
    answers = long.join(weights.select("response_id", "weight"), "response_id", "left")
    return {
        "screened": screened.select(*responses.columns, "speeder", "straight_liner", "incomplete"),
        "answers": answers.select("response_id", "question", "code", "label", "score", "status", "weight"),
        "weights": weights,
        "quarantine": screened.where(F.col("speeder") | F.col("incomplete")),
    }


def survey_raw_processing(responses: DataFrame, codebook: DataFrame, target: str) -> DataFrame:
    """Write the screened respondents, long answers, weights and excluded
    responses under ``target``; returns the long answers read back."""
    parts = raw_processing_parts(responses, codebook)
    for name, df in parts.items():
        write_table(df, f"{target}/{name}")
    spark = responses.sparkSession
    return spark.read.schema(parts["answers"].schema).parquet(f"{target}/answers")


def weighted_answers(responses: DataFrame, codebook: DataFrame) -> DataFrame:
    """Valid long answers with a weight, with the respondent's age cell."""
    parts = raw_processing_parts(responses, codebook)
    cells = parts["weights"].select("response_id", "cell")
    return parts["answers"].where((F.col("status") == "valid") & F.col("weight").isNotNull()).join(cells, "response_id")


def survey_crosstab(responses: DataFrame, codebook: DataFrame) -> DataFrame:
    """Respondents, weighted count and weighted share per question, code and age cell.

    The base is the summed weight of respondents with any valid answer to
    the question in the cell, so multi-select shares may add up above 1.
    """
    a = weighted_answers(responses, codebook)
    per = a.groupBy("question", "code", "cell").agg(
        F.count_distinct("response_id").alias("n"), F.sum("weight").alias("weighted")
    )
    base = a.select("question", "cell", "response_id", "weight").dropDuplicates(["question", "cell", "response_id"]).groupBy(
        "question", "cell"
    ).agg(F.sum("weight").alias("_base"))
    return per.join(base, ["question", "cell"]).select(
        "question", "code", "cell", "n", "weighted", (F.col("weighted") / F.col("_base")).alias("share")
    )


def survey_scores(responses: DataFrame, codebook: DataFrame, top: int = 4, bottom: int = 2) -> DataFrame:
    """Weighted mean, top-box, bottom-box, net box and effective base per scored question and cell."""
    a = weighted_answers(responses, codebook).where(F.col("score").isNotNull() & F.col("question").isin(list(SCORED)))
    w = F.col("weight")
    agg = a.groupBy("question", "cell").agg(
        F.sum(w).alias("_w"), F.sum(w * F.col("score")).alias("_ws"), F.sum(w * w).alias("_w2"),
        F.sum(F.when(F.col("score") >= top, w).otherwise(0.0)).alias("_top"),
        F.sum(F.when(F.col("score") <= bottom, w).otherwise(0.0)).alias("_bottom"),
    )
    return agg.select(
        "question", "cell",
        (F.col("_ws") / F.col("_w")).alias("mean"),
        (F.col("_top") / F.col("_w")).alias("top_box"),
        (F.col("_bottom") / F.col("_w")).alias("bottom_box"),
        ((F.col("_top") - F.col("_bottom")) / F.col("_w")).alias("net_box"),
        (F.col("_w") * F.col("_w") / F.col("_w2")).alias("effective_base"),
    )


def nps_by_member_value(responses: DataFrame, order_lines: DataFrame, as_of: date) -> DataFrame:
    """Net promoter score of surveyed members grouped by their RFM monetary score."""
    kept = kept_responses(responses)
    flags = survey_screen(kept)
    ok = kept.join(flags, "response_id").where(~F.col("speeder") & ~F.col("incomplete"))
    ok = ok.where(F.col("member_id").isNotNull() & F.col("q_recommend").isNotNull())
    rfm = member_rfm(order_lines, as_of).select("member_id", "m_score")
    df = ok.join(rfm, "member_id", "left")
    agg = df.groupBy("m_score").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count(F.when(F.col("q_recommend") >= 9, 1)).alias("promoters"),
        F.count(F.when(F.col("q_recommend") <= 6, 1)).alias("detractors"),
    )
    return agg.withColumn("nps", 100.0 * (F.col("promoters") - F.col("detractors")) / F.col("respondents"))


# ---------------------------------------------------------------- entry points

def run_survey_screen(spark: SparkSession, base: str) -> DataFrame:
    return survey_screen(Tables(spark, base).survey_responses)


def run_survey_reshape(spark: SparkSession, base: str) -> DataFrame:
    return survey_reshape(Tables(spark, base).survey_responses)


def run_survey_recode(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return survey_recode(survey_reshape(t.survey_responses), t.survey_codebook)


def run_survey_weighting(spark: SparkSession, base: str) -> DataFrame:
    return survey_weighting(Tables(spark, base).survey_responses)


def run_survey_raking(spark: SparkSession, base: str) -> DataFrame:
    return survey_raking(Tables(spark, base).survey_responses)


def run_survey_raw_processing(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return survey_raw_processing(t.survey_responses, t.survey_codebook, job_dir(spark, "survey", base))


def run_survey_crosstab(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return survey_crosstab(t.survey_responses, t.survey_codebook)


def run_survey_scores(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return survey_scores(t.survey_responses, t.survey_codebook)


def run_nps_by_member_value(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return nps_by_member_value(t.survey_responses, t.order_lines, date(2024, 12, 31))
