"""Publish the risk measures to the catalog so that SQL users can query them by any combination of dimensions.

The schema contains the ``loan_facts`` view (dimensions and additive measures), one scalar function per ratio, and the
``risk_measures`` table function, which combines them::

    USE risk;
    SELECT segment, npl_ratio FROM risk_measures(array('segment'), only_kyc_status => array('Vencido'));

For any other filter or grouping, query the view directly::

    SELECT vintage, npl_ratio(sum(npl_balance), sum(balance)) FROM loan_facts WHERE vintage > 2022 GROUP BY vintage;

No data is copied. The view reads the loan book's files directly, so results reflect the data at query time.
"""

from pyspark.sql import DataFrame, SparkSession

from caudal import bank
from caudal.functions.values import quoted
from caudal.plans.risk.metrics import (
    RATIO_TEMPLATE,
    RATIO_NUMERATORS,
    exposure_expressions,
)
from caudal.session import clone_session
from caudal.sources.catalog import Schema
from caudal.sources.files import HadoopFolder
from caudal.sources.schemas import CUSTOMERS, LOANS
from caudal.sources.storage import resolve_output_folder
from caudal.sources.tables import table_path

DIMENSIONS = {
    "country_code": "loan.country_code",
    "product_type": "loan.product_type",
    "vintage": "year(loan.disbursement_date)",
    "segment": "borrower.segment",
    "kyc_status": "borrower.kyc_status",
    "relationship_manager": "borrower.relationship_manager",
}

_MEASURES = ", ".join(["loans", "balance", *RATIO_NUMERATORS])
STANDARD_REPORT_SQL = f"""
    SELECT 'total' AS question, string(NULL) AS value_1, string(NULL) AS value_2, {_MEASURES}
    FROM risk_measures()
    UNION ALL
    SELECT 'by_manager', relationship_manager, NULL, {_MEASURES}
    FROM risk_measures(array('relationship_manager'))
    UNION ALL
    SELECT 'by_market', country_code, segment, {_MEASURES}
    FROM risk_measures(array('country_code', 'segment'))
    UNION ALL
    SELECT 'expired_kyc', product_type, string(vintage), {_MEASURES}
    FROM risk_measures(array('product_type', 'vintage'), only_kyc_status => array('Vencido'))
"""


def _facts_view_sql(data_uri: str, npl_days: int, mora_days: int) -> str:
    """Return the DDL for the ``loan_facts`` view.

    As in ``lookup``, the join is null-safe because Spark can only split a skewed customer key in that form.
    """
    loans, customers = (
        f"parquet.{quoted(table_path(data_uri, table))}" for table in (LOANS, CUSTOMERS)
    )
    columns = {**DIMENSIONS, **exposure_expressions(npl_days, mora_days)}
    return f"""
        CREATE OR REPLACE VIEW loan_facts
        COMMENT 'Each loan of known delinquency. Non-performing is over {npl_days:d} days, mora over {mora_days:d}.'
        AS SELECT loan.loan_id, {", ".join(f"{expr} AS {name}" for name, expr in columns.items())}
        FROM {loans} loan
        LEFT JOIN (
            SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY row_id) AS place
            FROM {customers} WHERE customer_id IS NOT NULL
        ) borrower ON loan.customer_id <=> borrower.customer_id AND borrower.place = 1
        WHERE loan.days_past_due >= 0
    """


def _ratio_function_sql(name: str, numerator: str) -> str:
    return f"""
        CREATE OR REPLACE FUNCTION {name}({numerator} DOUBLE, balance DOUBLE) RETURNS DOUBLE
        COMMENT 'The share of the summed balance that is {numerator}; null without a balance.'
        RETURN {RATIO_TEMPLATE.format(part=numerator)}
    """


def _measures_function_sql() -> str:
    """Return the DDL for the ``risk_measures`` table function.

    A row of zeros is unioned into the grand total so that it is returned even when no loans match.
    """
    filter_params = ", ".join(
        f"only_{name} ARRAY<STRING> DEFAULT NULL" for name in DIMENSIONS
    )
    predicate = " AND ".join(
        map(
            "(only_{0} IS NULL OR array_contains(only_{0}, string({0})))".format,
            DIMENSIONS,
        )
    )
    dim_exprs = ", ".join(
        f"if(array_contains(dimensions, '{name}'), {name}, NULL) AS {name}"
        for name in DIMENSIONS
    )
    dim_names = ", ".join(DIMENSIONS)
    measures = list(exposure_expressions())
    ratios = ", ".join(
        f"{name}({numerator}, balance) AS {name}"
        for name, numerator in RATIO_NUMERATORS.items()
    )
    return f"""
        CREATE OR REPLACE FUNCTION risk_measures(dimensions ARRAY<STRING> DEFAULT array(), {filter_params}) RETURNS TABLE
        COMMENT 'The measures per combination of the chosen dimensions, of the loans with the listed values.'
        RETURN SELECT {dim_names}, loans, balance, {ratios}
        FROM (
            SELECT {dim_names}, {", ".join(f"sum({measure}) AS {measure}" for measure in measures)}
            FROM (
                SELECT {dim_exprs}, {", ".join(measures)} FROM loan_facts WHERE {predicate}
                UNION ALL
                SELECT {", ".join(["NULL"] * len(DIMENSIONS) + ["0"] * len(measures))} WHERE cardinality(dimensions) = 0
            )
            GROUP BY {dim_names}
        )
    """


def publish_measures(
    spark: SparkSession,
    data_dir: str,
    schema: str,
    schema_location: str,
    npl_days: int = bank.NPL_DAYS,
    mora_days: int = bank.DELINQUENCY_DAYS,
) -> SparkSession:
    """Create or replace the view and functions in ``schema``, and return a cloned session that uses that schema."""
    session = clone_session(spark, {})
    Schema(session, schema, schema_location).use()
    session.sql(
        _facts_view_sql(HadoopFolder(spark, data_dir).address(), npl_days, mora_days)
    )
    for name, numerator in RATIO_NUMERATORS.items():
        session.sql(_ratio_function_sql(name, numerator))
    session.sql(_measures_function_sql())
    return session


def publish_risk_measures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schema: str = "risk",
    npl_days: int = bank.NPL_DAYS,
    mora_days: int = bank.DELINQUENCY_DAYS,
    question: str | None = None,
) -> DataFrame:
    """Publish the non-performing loan (NPL) and delinquency measures to the catalog and run a SQL query on them.

    ``question`` is the query to run. It defaults to the standard report, which covers the whole loan book, each
    relationship manager, each country and segment, and the loans of borrowers with expired KYC.
    """
    session = publish_measures(
        spark,
        data_dir,
        schema,
        resolve_output_folder(spark, out_dir),
        npl_days,
        mora_days,
    )
    return session.sql(question or STANDARD_REPORT_SQL)
