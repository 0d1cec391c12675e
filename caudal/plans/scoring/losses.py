"""Expected credit losses from the approved model, and its calibration against observed defaults."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from caudal.functions.credit import has_valid_dpd, is_default
from caudal.functions.labels import recode, normalize_label
from caudal.functions.values import is_positive, sum_or_zero
from caudal.plans.scoring.batch import score_loan_book

# Planning assumptions: the share of a defaulted balance that is not recovered. Collateral lowers it.
LOSS_GIVEN_DEFAULT = {
    "Consumo": 0.65,
    "Hipoteca": 0.20,
    "Vehiculo": 0.40,
    "Comercial": 0.45,
    "Tarjeta": 0.80,
}


def compute_expected_losses(
    scored: DataFrame, lgd_by_product: Mapping[str, float] = LOSS_GIVEN_DEFAULT
) -> DataFrame:
    """Sum balance times probability of default times loss given default (LGD), per country and product.

    Non-performing loans have a probability of default of 1. Products are matched case-insensitively, and unknown
    products get the highest LGD.
    """
    default_probability = when(is_default(), 1.0).otherwise(col("probability"))
    lgd = recode(
        normalize_label("product_type", lgd_by_product),
        lgd_by_product,
        max(lgd_by_product.values()),
    )
    loss = col("outstanding_balance") * default_probability * lgd
    return (
        scored.filter(is_positive("outstanding_balance"))
        .groupBy("country_code", "product_type")
        .agg(
            count("*").alias("loans"),
            F.sum("outstanding_balance").alias("balance"),
            sum_or_zero(when(is_default(), loss)).alias("defaulted_loss"),
            F.sum(loss).alias("expected_loss"),
            (F.sum(loss) / F.sum("outstanding_balance")).alias("loss_rate"),
        )
    )


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compute the predicted and observed default rates and the Brier score per risk band and ``imputed`` flag."""
    outcome = is_default().cast("double")
    return (
        scored.filter(has_valid_dpd())
        .groupBy("risk_band", "imputed")
        .agg(
            count("*").alias("loans"),
            count_if(is_default()).alias("defaults"),
            avg("probability").alias("predicted_rate"),
            avg(outcome).alias("observed_rate"),
            avg((col("probability") - outcome) ** 2).alias("brier"),
        )
    )


def expected_credit_loss(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Estimate expected credit losses for provisioning, per country and product, from the approved default model."""
    return compute_expected_losses(score_loan_book(spark, data_dir, model_path))


def score_calibration(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Compare each risk band's observed default rate with the rate predicted by the approved model."""
    return compute_calibration(score_loan_book(spark, data_dir, model_path))
