"""Tests that column masking and row-level security enforce the grants and the masking policy."""

from datetime import date

import pytest

from caudal import bank, jobs
from caudal.plans.governance.masking import SALT_CONFIG_KEY, keep
from caudal.sources.schemas import CUSTOMERS, GRANTS
from tests.support import (
    collect_dicts,
    make_session,
    read_input_rows,
    collect_tuples,
    write_tables,
)


def grant(
    principal: str, role: str, country_code: str | None, until: date | None = None
) -> dict:
    validity = {"valid_from": bank.AS_OF_DATE, "valid_to": until}
    return {
        "principal": principal,
        "role_name": role,
        "country_code": country_code,
        **validity,
    }


def expected_view_for_role(role: str, customer: dict) -> dict:
    if role == "auditor":
        return customer
    masked_row = dict.fromkeys(customer) | {"row_id": customer["row_id"]}
    if role == "analista":
        name = customer["customer_name"]
        score = customer["credit_score"]
        masked_row |= {
            column: customer[column]
            for column in ("segment", "country_code", "risk_profile")
        }
        masked_row["customer_name"] = None if name is None else f"{name[:1]}***"
        masked_row["credit_score"] = None if score is None else score // 50 * 50
    return masked_row


def test_masking_applies_the_policy_for_each_role(spark, awkward):
    customers = {row["row_id"]: row for row in read_input_rows(awkward, CUSTOMERS)}
    roles = {row["role_name"] for row in read_input_rows(awkward, GRANTS)}
    rows, id_token_pairs = (
        collect_dicts(jobs.column_masking(spark, awkward, salt="made up for the test")),
        set(),
    )
    assert (
        len(rows)
        == len({(row["role_name"], row["row_id"]) for row in rows})
        == len(roles) * len(customers)
    )
    for row in rows:
        role, token, customer = (
            row.pop("role_name"),
            row.pop("customer_token"),
            customers[row["row_id"]],
        )
        assert row == expected_view_for_role(role, customer)
        assert (token is not None) == (
            role in ("auditor", "analista") and customer["customer_id"] is not None
        )
        id_token_pairs |= {(customer["customer_id"], token)} if token else set()
    assert (
        len(id_token_pairs)
        == len({key for key, _ in id_token_pairs})
        == len({token for _, token in id_token_pairs})
    )
    assert not any(key and key in token for key, token in id_token_pairs)


@pytest.mark.parametrize("salt", [None, ""])
def test_masking_requires_a_salt(spark, awkward, salt):
    with pytest.raises(ValueError, match="secret"):
        jobs.column_masking(spark, awkward, salt=salt)


def test_policy_and_salt_are_configurable(spark, awkward):
    def collect_masked(session, **kwargs) -> list[dict]:
        masked_df = jobs.column_masking(
            session, awkward, policy={"soporte": {"customer_token": keep}}, **kwargs
        )
        return collect_dicts(
            masked_df.filter("customer_token IS NOT NULL").orderBy("row_id")
        )

    # These salts are dummy test values.
    masked_rows = collect_masked(spark, salt="pepper")
    visible_columns = {
        name for row in masked_rows for name in row if row[name] is not None
    }
    assert visible_columns == {"role_name", "row_id", "customer_token"}
    assert (
        collect_masked(make_session(spark, {SALT_CONFIG_KEY: "pepper"})) == masked_rows
    )
    assert not {row["customer_token"] for row in masked_rows} & {
        row["customer_token"] for row in collect_masked(spark, salt="clove")
    }


def test_rows_are_filtered_by_principal_and_grant_validity(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_clientes=[
            {"customer_id": code, "country_code": code} for code in ("NI", "CR")
        ],
        fact_transacciones=[
            {"customer_id": customer_id} for customer_id in ("NI", "CR", None)
        ],
        permisos_acceso=[
            grant("all", "soporte", "*"),
            grant("one", "soporte", "CR", until=bank.AS_OF_DATE),
            grant("none", "soporte", None),
        ],
    )

    def get_visible_ids(principal: str, day: date = bank.AS_OF_DATE) -> list[int]:
        filtered_df = jobs.row_filtering(spark, data_dir, principal=principal, day=day)
        return [row_id for (row_id,) in collect_tuples(filtered_df, "row_id")]

    assert get_visible_ids("all") == [1, 2, 3]
    assert get_visible_ids("one") == [2]
    assert (
        get_visible_ids("one", date(2026, 5, 1))
        == get_visible_ids("all", date(2026, 4, 29))
        == []
    )
    assert get_visible_ids("none") == get_visible_ids("stranger") == []


def test_extracts_are_partitioned_by_principal_and_removed_when_grants_expire(
    spark, tmp_path
):
    grants = [grant("mixed", "auditor", "NI"), grant("mixed", "analista", "*")]
    grants.append(grant("leaver", "auditor", "CR", until=bank.AS_OF_DATE))
    data_dir = write_tables(
        tmp_path / "data",
        dim_clientes=[{"customer_id": "C", "customer_name": "Cliente"}],
        fact_cartera_creditos=[
            {"loan_id": code, "customer_id": "C", "country_code": code}
            for code in ("NI", "CR")
        ],
        permisos_acceso=grants,
    )
    extracts_dir = tmp_path / "loan_extracts"
    jobs.secure_loan_extracts(spark, data_dir, str(tmp_path))
    extract_df = spark.read.parquet(str(extracts_dir / "principal=mixed"))
    assert collect_tuples(extract_df, "loan_id", "customer_id", "customer_name") == [
        ("CR", None, None),
        ("NI", "C", "Cliente"),
    ]

    next_day = date(2026, 5, 1)
    jobs.secure_loan_extracts(spark, data_dir, str(tmp_path), day=next_day)
    assert [
        partition_dir.name for partition_dir in extracts_dir.glob("principal=*")
    ] == ["principal=mixed"]
    audit_log = collect_tuples(
        spark.read.parquet(str(tmp_path / "loan_extract_log")),
        "day",
        "principal",
        "row_count",
    )
    assert audit_log == [
        (bank.AS_OF_DATE, "leaver", 1),
        (bank.AS_OF_DATE, "mixed", 2),
        (next_day, "mixed", 2),
    ]
