"""Column-level security. A policy maps each role's columns to mask functions; unlisted columns are set to null."""

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, pmod, sha2, substring

from caudal.functions.labels import case_when
from caudal.operators.bounded import collect_distinct_values
from caudal.sources.schemas import TABLE_COLUMNS, CUSTOMERS, GRANTS
from caudal.sources.tables import read_tables

MaskFunction = Callable[[Column], Column]
MaskingPolicy = Mapping[str, Mapping[str, MaskFunction]]

MAX_ROLES = 1_000
SALT_CONFIG_KEY = "spark.caudal.masking.secret"


def keep(value: Column) -> Column:
    """Return the value unmasked."""
    return value


def initial(value: Column) -> Column:
    """Mask all but the first character, using a fixed suffix to hide the length."""
    return concat(substring(value, 1, 1), lit("***"))


def mask_by_bucketing(width: int) -> MaskFunction:
    """Return a mask that rounds a number down to a multiple of ``width``."""
    return lambda value: value - pmod(value, lit(width))


def mask_by_tokenizing(salt: str) -> MaskFunction:
    """Return a mask that applies a salted hash. Tokens are deterministic, so masked tables can still be joined."""
    salt_digest = hashlib.sha256(salt.encode()).hexdigest()
    return lambda value: sha2(concat(lit(salt_digest), value), 256)


CUSTOMER_POLICY: MaskingPolicy = {
    "auditor": dict.fromkeys(["customer_token", *TABLE_COLUMNS[CUSTOMERS]], keep),
    "analista": {
        "customer_token": keep,
        "customer_name": initial,
        "segment": keep,
        "country_code": keep,
        "credit_score": mask_by_bucketing(50),
        "risk_profile": keep,
    },
}


def mask_columns(
    df: DataFrame,
    policy: MaskingPolicy,
    roles: Sequence[str],
    passthrough_columns: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return each row once per role, tagged with ``role_name`` and masked for that role. The table is scanned once."""

    def mask_column(name: str) -> Column:
        if name in passthrough_columns:
            return col(name)
        masked_by_role = {
            role: masks[name](col(name))
            for role, masks in policy.items()
            if name in masks
        }
        return (
            case_when("role_name", masked_by_role)
            if masked_by_role
            else lit(None).cast(df.schema[name].dataType)
        ).alias(name)

    exploded_df = df.withColumn(
        "role_name", explode(lit(list(roles)).cast("array<string>"))
    )
    return exploded_df.select("role_name", *map(mask_column, df.columns))


def column_masking(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: MaskingPolicy = CUSTOMER_POLICY,
    salt: str | None = None,
) -> DataFrame:
    """Return the customer table for each role, with columns unchanged, masked, tokenized, bucketed or set to null.

    If ``salt`` is omitted, the session's ``spark.caudal.masking.secret`` is used. There is no default, because anyone
    who knows the salt can brute-force ids from their tokens.
    """
    salt = salt or spark.conf.get(SALT_CONFIG_KEY, None)
    if not salt:
        raise ValueError(
            f"masking needs a secret: pass a salt or set {SALT_CONFIG_KEY}"
        )
    customers_df, grants_df = read_tables(spark, data_dir, CUSTOMERS, GRANTS)
    token = mask_by_tokenizing(salt)(col("customer_id"))
    tokenized_df = customers_df.select(
        "row_id", token.alias("customer_token"), *customers_df.drop("row_id").columns
    )
    return mask_columns(
        tokenized_df, policy, collect_distinct_values(grants_df, "role_name", MAX_ROLES)
    )
