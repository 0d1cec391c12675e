"""Expected loan balances according to the repayment schedule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caudal import bank
from caudal.functions.credit import repayment_schedule
from caudal.sources.schemas import LOANS
from caudal.sources.tables import read_table


def loan_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = bank.AS_OF_DATE,
    speed: float = 1.0,
    markup: float = 1.0
) -> DataFrame:
    """Compute each loan's scheduled balance and instalment using straight-line amortization over 30-day months."""
    schedule_columns = repayment_schedule(as_of, speed, markup)
    return (
        read_table(spark, data_dir, LOANS)
        .withColumns(schedule_columns)
        .select("loan_id", *schedule_columns)
    )
