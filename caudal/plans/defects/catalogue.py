"""The 21 standard defects. Defect n is detected by rule n of the data quality scorecard."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub

from caudal import bank
from caudal.functions.labels import customer_key
from caudal.functions.values import nan_to_null
from caudal.plans.defects.injectors import (
    Defect,
    inject_case_drift,
    inject_constants,
    inject_derived_value,
    inject_duplicate_keys,
    inject_nulls,
    inject_orphan_keys,
    inject_out_of_range,
    inject_wrong_category,
)
from caudal.sources.schemas import BRANCHES, CUSTOMERS, KPIS, LOANS, TRANSACTIONS

FIRST_ORPHAN_NUMBER = 900_000


def standard_defects(table: str, prefix: str = bank.ID_PREFIX) -> dict[int, Defect]:
    """Return the defects for a bank table, keyed by number in the order they are applied."""
    has_growth = nan_to_null("yoy_portfolio_growth").isNotNull()
    defects_by_table = {
        CUSTOMERS: {
            1: inject_nulls(10, "country_code"),
            2: inject_constants(6, {"acquisition_date": date(2027, 3, 15)}),
            3: inject_duplicate_keys(5, "customer_id"),
            4: inject_case_drift(15, "segment"),
            5: inject_constants(18, {"credit_score": 150}, {"credit_score": 950}),
        },
        BRANCHES: {
            6: inject_nulls(8, "country_code"),
            7: inject_duplicate_keys(3, "branch_id"),
            8: inject_case_drift(10, "branch_type"),
        },
        TRANSACTIONS: {
            9: inject_constants(150, {"amount": 0.0, "status": bank.APPROVED}),
            10: inject_nulls(30, "transaction_date"),
            11: inject_orphan_keys(
                60,
                "customer_id",
                lambda n: customer_key("XX", n + FIRST_ORPHAN_NUMBER, prefix),
            ),
            12: inject_derived_value(25, "amount", -F.abs("amount")),
        },
        LOANS: {
            13: inject_out_of_range(8, "days_past_due", -29, 0),
            14: inject_derived_value(
                4, "maturity_date", date_sub("disbursement_date", 180)
            ),
            15: inject_out_of_range(
                10,
                "outstanding_balance",
                1.25,
                1.80,
                times=nan_to_null("original_amount"),
            ),
            16: inject_nulls(5, "interest_rate"),
            17: inject_wrong_category(12, "dpd_bucket", bank.DPD_BUCKETS),
        },
        KPIS: {
            18: inject_out_of_range(8, "npl_ratio", 1.5, 3.0),
            19: inject_constants(5, {"total_portfolio": 0.0}),
            20: inject_constants(
                3,
                {"yoy_portfolio_growth": bank.GROWTH_PLACEHOLDER},
                eligible=has_growth,
            ),
            21: inject_constants(6, {"country_code": "DESCONOCIDO"}),
        },
    }
    return defects_by_table[table]
