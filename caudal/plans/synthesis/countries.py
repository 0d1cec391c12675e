"""Default country settings, used when no country table exists yet."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, inline, lit

from caudal.sources.schemas import TABLE_COLUMNS, COUNTRIES, to_ddl


def load_standard_countries(spark: SparkSession) -> DataFrame:
    """Load the default settings: 2,400 customers, 136 branches and 52,200 loans across eight countries.

    The country table is read from ``standard_countries.json``, which defines cities, target sizes, price
    levels, baseline non-performing loan (NPL) ratios and bounding boxes.
    """
    json_text = (resources.files(__package__) / "standard_countries.json").read_text(
        encoding="utf-8"
    )
    rows = from_json(
        lit(json_text),
        f"array<struct<{to_ddl(TABLE_COLUMNS[COUNTRIES])}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(inline(rows))


def scale_countries(countries: DataFrame, factor: float) -> DataFrame:
    """Multiply each country's customer count and base portfolio by ``factor``. Branch counts are unchanged."""
    return countries.withColumns(
        {
            "customers": F.round(col("customers") * factor).cast("long"),
            "base_portfolio": col("base_portfolio") * factor,
        }
    )
