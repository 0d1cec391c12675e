"""Spine tables: one numbered row per entity to generate, with its country's settings attached."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit

from caudal.functions.money import to_cents
from caudal.functions.values import is_positive
from caudal.operators.numbering import explode_by_count
from caudal.plans.synthesis.profile import PORTFOLIO_PER_LOAN
from caudal.sources.schemas import COUNTRIES, LOANS
from caudal.sources.tables import read_tables

COUNTRY_ORDER = ("country_order", "country_code")


def build_spine(countries: DataFrame, row_count: Column) -> DataFrame:
    """Generate ``row_count`` rows per country, numbered globally by ``row_id`` and per country by ``local_no``."""
    return explode_by_count(countries, row_count, COUNTRY_ORDER).withColumnRenamed(
        "global_no", "row_id"
    )


def build_spine_like(
    countries: DataFrame, reference_df: DataFrame, size_agg: Column | None = None
) -> DataFrame:
    """Build a spine sized per country by the row count of ``reference_df``, or by ``size_agg`` if given."""
    sizes = reference_df.groupBy("country_code").agg(
        (count("*") if size_agg is None else size_agg).alias("size")
    )
    return build_spine(countries.join(sizes, "country_code"), col("size"))


def expand_entities(
    spark: SparkSession, data_dir: str, *, slot: int = PORTFOLIO_PER_LOAN
) -> DataFrame:
    """Build a loan spine with one numbered row per full ``slot`` amount of each country's outstanding balance."""
    countries, loans = read_tables(spark, data_dir, COUNTRIES, LOANS)
    slot_count = call_function(
        "div", F.sum(to_cents("outstanding_balance")), lit(slot * 100)
    )
    spine = build_spine_like(
        countries, loans.filter(is_positive("outstanding_balance")), slot_count
    )
    return spine.select("country_code", "local_no", col("row_id").alias("global_no"))
