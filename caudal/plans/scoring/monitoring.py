"""Score monitoring: discriminatory power (AUC and KS) and population drift (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log, try_divide, when, year

from caudal.functions.credit import has_valid_dpd, is_default
from caudal.functions.labels import bucketize
from caudal.functions.values import sum_columns, sum_or_zero
from caudal.operators.combine import union_by_name
from caudal.plans.scoring.features import join_valid_credit_scores
from caudal.sources.schemas import CUSTOMERS, LOANS
from caudal.sources.tables import read_tables

# The lowest score of each risk band.
SCORE_BANDS = {"E": 300, "D": 420, "C": 520, "B": 620, "A": 720}
# Added to every band's count to avoid log(0) for empty bands.
SMOOTHING = 0.5


def count_outcomes_by_score(
    loans: DataFrame, by: Sequence[str], score: Column, defaulted: Column
) -> DataFrame:
    """Count the defaulted (``bad``) and non-defaulted (``good``) loans per group and ``score``."""
    return loans.groupBy(*by, score.alias("score")).agg(
        count_if(defaulted).alias("bad"), count_if(~defaulted).alias("good")
    )


def compute_discrimination_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ``auc`` and Kolmogorov-Smirnov ``ks`` per group from the output of ``count_outcomes_by_score``.

    Lower scores mean higher risk. Loan pairs are counted with cumulative sums and never materialized. Each window
    partition has one row per distinct score, so the score must have bounded cardinality. Both metrics are null
    unless the group contains both good and bad loans.
    """
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy("score")

    def share_of_total(count: Column, count_col: str) -> Column:
        return try_divide(count, F.sum(count_col).over(group_window))

    cumulative_good = F.sum("good").over(cumulative_window)
    cumulative_bad = F.sum("bad").over(cumulative_window)
    good_share_above = 1 - share_of_total(cumulative_good - col("good") / 2, "good")
    score_stats = counts.withColumns(
        {
            "area": share_of_total(col("bad"), "bad") * good_share_above,
            "distance": F.abs(
                share_of_total(cumulative_bad, "bad")
                - share_of_total(cumulative_good, "good")
            ),
        }
    )
    return score_stats.groupBy(*by).agg(
        sum_or_zero(col("bad") + col("good")).alias("loans"),
        sum_or_zero("bad").alias("defaults"),
        F.sum("area").alias("auc"),
        F.max("distance").alias("ks"),
    )


def compute_population_stability(scored: DataFrame, first_vintage: int) -> DataFrame:
    """Compute the population stability index (PSI) over score bands, per country and vintage.

    The baseline is all of the country's loans disbursed before ``first_vintage``.
    """
    score_band = bucketize("credit_score", SCORE_BANDS)
    vintages = (
        scored.filter(
            col("country_code").isNotNull() & col("disbursement_date").isNotNull()
        )
        .groupBy("country_code", year("disbursement_date").alias("vintage"))
        .agg(
            F.count("*").alias("loans"),
            *[count_if(score_band == band).alias(band) for band in SCORE_BANDS]
        )
    )

    def baseline_total(count_col: str) -> Column:
        baseline_count = when(col("vintage") < first_vintage, col(count_col)).otherwise(
            0
        )
        return F.sum(baseline_count).over(Window.partitionBy("country_code"))

    def psi_term(band: str) -> Column:
        actual_share = (col(band) + SMOOTHING) / (
            col("loans") + SMOOTHING * len(SCORE_BANDS)
        )
        baseline_share = (baseline_total(band) + SMOOTHING) / (
            baseline_total("loans") + SMOOTHING * len(SCORE_BANDS)
        )
        return (actual_share - baseline_share) * log(actual_share / baseline_share)

    psi = when(baseline_total("loans") > 0, sum(map(psi_term, SCORE_BANDS)))
    return vintages.select(
        "country_code",
        "vintage",
        "loans",
        baseline_total("loans").alias("baseline_loans"),
        psi.alias("psi"),
    ).filter(col("vintage") >= first_vintage)


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the existing credit score against observed defaults, per loan product and overall."""
    scored = join_valid_credit_scores(
        *read_tables(spark, data_dir, LOANS, CUSTOMERS)
    ).filter(has_valid_dpd())
    counts = count_outcomes_by_score(
        scored, ["product_type"], col("credit_score"), is_default()
    )
    by_product = compute_discrimination_metrics(counts, ["product_type"])
    overall = compute_discrimination_metrics(
        counts.groupBy("score").agg(*sum_columns("bad", "good")), []
    )
    return union_by_name(
        [
            by_product.select(lit(False).alias("is_total"), "*"),
            overall.withColumn("is_total", lit(True)),
        ]
    )


def score_drift(
    spark: SparkSession, data_dir: str, *, first_vintage: int = 2024
) -> DataFrame:
    """Measure each vintage's credit score drift from the loans disbursed before ``first_vintage``, per country."""
    return compute_population_stability(
        join_valid_credit_scores(*read_tables(spark, data_dir, LOANS, CUSTOMERS)),
        first_vintage,
    )
