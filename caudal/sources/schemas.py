"""Declared schemas for all input tables.

``row_id`` is a row's unique position in its extract; lower values are earlier. The source systems do not enforce
constraints on business keys, so any key may be null, duplicated or orphaned.
"""

from collections.abc import Mapping

COUNTRIES = "dim_paises"
CUSTOMERS = "dim_clientes"
BRANCHES = "dim_sucursales"
TRANSACTIONS = "fact_transacciones"
LOANS = "fact_cartera_creditos"
KPIS = "fact_kpis_diarios"
LANDED_LINES = "raw_transacciones"
LEDGER = "core_movimientos"
LOAN_CHANGES = "cambios_cartera"
GRANTS = "permisos_acceso"
TRACK_DOCS = "track_docs"
STEP_TOGGLES = "step_toggles"

BANK_TABLES = (CUSTOMERS, BRANCHES, TRANSACTIONS, LOANS, KPIS)

TRANSACTION_FIELDS = {
    "transaction_id": "string",
    "customer_id": "string",
    "branch_id": "string",
    "transaction_date": "date",
    "amount": "double",
    "transaction_type": "string",
    "channel": "string",
    "product": "string",
    "currency": "string",
    "status": "string",
}

LOAN_FIELDS = {
    "loan_id": "string",
    "customer_id": "string",
    "product_type": "string",
    "disbursement_date": "date",
    "maturity_date": "date",
    "original_amount": "double",
    "outstanding_balance": "double",
    "monthly_payment": "double",
    "days_past_due": "bigint",
    "dpd_bucket": "string",
    "status": "string",
    "interest_rate": "double",
    "country_code": "string",
}

TABLE_COLUMNS = {
    COUNTRIES: {
        "country_code": "string",
        "country_order": "int",
        "country_name": "string",
        "cities": "array<string>",
        "customers": "bigint",
        "branches": "bigint",
        "base_portfolio": "double",
        "amount_factor": "double",
        "npl_base": "double",
        "lat_min": "double",
        "lat_max": "double",
        "lon_min": "double",
        "lon_max": "double",
    },
    CUSTOMERS: {
        "row_id": "bigint",
        "customer_id": "string",
        "customer_name": "string",
        "segment": "string",
        "country_code": "string",
        "country_name": "string",
        "city": "string",
        "credit_score": "bigint",
        "risk_profile": "string",
        "kyc_status": "string",
        "acquisition_date": "date",
        "relationship_manager": "string",
    },
    BRANCHES: {
        "row_id": "bigint",
        "branch_id": "string",
        "branch_name": "string",
        "city": "string",
        "country_code": "string",
        "country_name": "string",
        "branch_type": "string",
        "region": "string",
        "latitude": "double",
        "longitude": "double",
    },
    TRANSACTIONS: {"row_id": "bigint", **TRANSACTION_FIELDS, "load_date": "date"},
    LOANS: {"row_id": "bigint", **LOAN_FIELDS},
    KPIS: {
        "row_id": "bigint",
        "kpi_date": "date",
        "country_code": "string",
        "country_name": "string",
        "total_portfolio": "double",
        "npl_ratio": "double",
        "new_disbursements": "double",
        "collections": "double",
        "provision_expense": "double",
        "active_customers": "bigint",
        "new_customers": "bigint",
        "yoy_portfolio_growth": "double",
    },
    LANDED_LINES: {
        "line_id": "bigint",
        "file_name": "string",
        "batch_date": "date",
        "raw_line": "string",
    },
    LEDGER: {
        "entry_id": "bigint",
        "transaction_id": "string",
        "customer_id": "string",
        "counterparty_id": "string",
        "branch_id": "string",
        "value_date": "date",
        "posted_at": "timestamp",
        "amount": "decimal(18,2)",
        "memo": "string",
    },
    LOAN_CHANGES: {
        "change_id": "bigint",
        "op": "string",
        "effective_date": "date",
        "batch_date": "date",
        **LOAN_FIELDS,
    },
    GRANTS: {
        "grant_id": "bigint",
        "principal": "string",
        "role_name": "string",
        "country_code": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    TRACK_DOCS: {"doc_id": "bigint", "body": "string"},
    STEP_TOGGLES: {
        "toggle_id": "bigint",
        "user_id": "bigint",
        "doc_id": "bigint",
        "track_id": "string",
        "step_id": "string",
        "toggled_at": "timestamp",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
