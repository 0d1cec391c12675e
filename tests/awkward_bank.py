"""A small bank made up for the tests, in which the rare cases are common.

Values are drawn from a few choices that sit on and beside every limit, so that ties, repeated keys, nulls
and boundary cases meet in all combinations. One id of each kind holds about a third of its table.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from caudal import bank
from caudal.sources.records import FIELDS, CSV_HEADER
from tests.support import NAN, write_tables

AMOUNTS = [
    0.0,
    -5.0,
    0.004,
    1.005,
    2.675,
    100.0,
    100.0,
    100.01,
    6999.99,
    7000.0,
    9999.99,
    9999.995,
    10000.0,
]
COUNTRY_CODES = ["NI", "NI", "NI", "CR", "CR", "PA", "ni", " CR ", "XX", "", "*", None]
COUNTRY_NAMES = ["Nicaragua", "Costa Rica", "Panamá", "panamá", None]
DAYS_PAST_DUE = [None, -1, 0, 0, 0, 1, 30, 31, 60, 61, 90, 91, 400]


def make_country(code: str, order: int, name: str, **overrides) -> dict:
    bounding_box = {
        "lat_min": 10.0,
        "lat_max": 12.0,
        "lon_min": -87.0,
        "lon_max": -83.0,
    }
    scale_params = {
        "customers": 30,
        "branches": 12,
        "base_portfolio": 1e6,
        "amount_factor": 1.0,
        "npl_base": 0.04,
    }
    base_fields = {
        "country_code": code,
        "country_order": order,
        "country_name": name,
        "cities": ["Alba", "Ñame"],
    }
    return base_fields | bounding_box | scale_params | overrides


COUNTRIES = [
    make_country("NI", 1, "Nicaragua"),
    make_country("PA", 2, "Panamá"),
    make_country("CR", 2, "Costa Rica"),
]


class EdgeCaseBankGenerator(random.Random):
    def label(self, allowed_values) -> str | None:
        value = self.choice(list(allowed_values))
        return self.choice(
            [value] * 12
            + [value.lower(), value.upper(), f" {value} ", f"{value}\t", "", None]
        )

    def key(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}-{0 if self.random() < 1 / 3 else self.randrange(cardinality):03d}"

    def often(self, value):
        return value if self.random() < 0.92 else None

    def number(self, choices: list[float]) -> float | None:
        return self.choice([*choices, NAN, None])

    def day(self, start_date: date, num_days: int) -> date:
        return start_date + timedelta(days=self.randrange(num_days))

    def customer_id(self) -> str | None:
        return self.often(
            self.choice([self.key("C", 45)] * 20 + ["c-001", "", "Ç-😀", "￮"])
        )

    def customer(self) -> dict:
        return {
            "customer_id": self.customer_id(),
            "customer_name": self.choice(["Ana", "Ágata", "😀 Sol", " Luz", "", None]),
            "segment": self.label(["Retail"] * 6 + list(bank.SEGMENTS)),
            "country_code": self.choice(COUNTRY_CODES + ["NI"] * 8),
            "country_name": self.choice(COUNTRY_NAMES),
            "city": self.often("Alba"),
            "credit_score": self.choice(
                [None, -1, 299, 300, 419, 420, 520, 619, 620, 720, 850, 851]
            ),
            "risk_profile": self.label(bank.RISK_PROFILES),
            "kyc_status": self.label(bank.KYC_STATUSES),
            "acquisition_date": self.choice(
                [None, date(2012, 2, 29), bank.AS_OF_DATE, date(2026, 5, 1)]
            ),
            "relationship_manager": self.often("Gestor"),
        }

    def branch(self) -> dict:
        return {
            "branch_id": self.key("SUC-NI", 6),
            "country_code": self.choice(COUNTRY_CODES),
            "country_name": self.choice(COUNTRY_NAMES),
            "branch_type": self.label(bank.BRANCH_TYPES),
            "region": self.label(bank.REGIONS),
            "latitude": self.number([0.0, -0.0, 12.5]),
        }

    def transaction_fields(self) -> dict:
        return {
            "transaction_id": self.key("TX", 900),
            "customer_id": self.customer_id(),
            "branch_id": self.often(self.key("SUC-NI", 8)),
            "transaction_date": self.often(
                self.day(
                    self.choice([date(2026, 3, 25)] * 9 + [date(2024, 12, 25)]), 12
                )
            ),
            "amount": self.number(AMOUNTS),
            "transaction_type": self.label(["Pago"] * 8 + list(bank.TRANSACTION_TYPES)),
            "channel": self.label(["App"] * 5 + list(bank.CHANNELS)),
            "product": self.often("Cuenta_Ahorros"),
            "currency": "USD",
            "status": self.label([bank.APPROVED] * 8 + list(bank.TRANSACTION_STATUSES)),
        }

    def transaction(self) -> dict:
        return self.transaction_fields() | {
            "load_date": self.day(date(2026, 3, 26), 14)
        }

    def entry(self, transaction: dict) -> dict:
        day = transaction["transaction_date"] or bank.AS_OF_DATE
        delay = timedelta(
            hours=self.choice([0, 0, 23, 48, 72, 168]),
            microseconds=self.choice([-1, 0, 0, 1]),
        )
        amount = transaction["amount"] if transaction["amount"] in AMOUNTS else 10_000
        return {
            "transaction_id": self.choice(
                [transaction["transaction_id"]] * 2 + ["FEE", None, None]
            ),
            "customer_id": transaction["customer_id"],
            "counterparty_id": self.choice(
                [None, transaction["customer_id"], f"C-{self.randrange(70):03d}"]
            ),
            "branch_id": transaction["branch_id"],
            "value_date": self.day(day - timedelta(days=1), 6),
            "posted_at": datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
            + delay,
            "amount": Decimal(f"{amount:.2f}")
            + Decimal(self.choice([0, 0, 0, 1, -1, 2])) / 100,
        }

    def loan(self, loan_number: int) -> dict:
        disbursement_date = self.choice(
            [date(2021, 5, 1), date(2023, 12, 31), date(2024, 1, 1), date(2026, 5, 9)]
        )
        return {
            "loan_id": f"L-{loan_number:03d}",
            "customer_id": self.customer_id(),
            "product_type": self.label(bank.LOAN_PRODUCTS[:2]),
            "disbursement_date": self.often(disbursement_date),
            "maturity_date": self.often(
                disbursement_date + timedelta(days=self.choice([-1, 0, 1, 360, 1800]))
            ),
            "original_amount": self.number([100.0, 100.0, 0.0, 1.005, 50_000.0]),
            "outstanding_balance": self.number(
                [0.0, 0.004, 120.0, 120.01, 24_999.995, 50_000.0, -8.0]
            ),
            "monthly_payment": self.number([10.0]),
            "days_past_due": self.choice(DAYS_PAST_DUE),
            "dpd_bucket": self.label(["Al_Dia"] * 6 + list(bank.DPD_BUCKETS)),
            "status": self.label(["Vigente"] * 6 + list(bank.LOAN_STATUSES)),
            "interest_rate": self.number([0.08, 0.2, 0.48]),
            "country_code": self.choice(COUNTRY_CODES),
        }

    def change(self) -> dict:
        op = self.choice("IUUUDd")
        loan = self.loan(self.choice([0, self.randrange(20), self.randrange(260)]))
        effective_date = self.day(
            self.choice([date(2026, month, 1) for month in range(5, 10)])
            - timedelta(days=2),
            4,
        )
        cdc_fields = {
            "op": op,
            "effective_date": effective_date,
            "batch_date": self.day(date(2026, 5, 2), 40),
        }
        return cdc_fields | (
            {"loan_id": loan["loan_id"]} if op == "D" and self.random() < 0.8 else loan
        )

    def kpi(self) -> dict:
        start_date = self.choice(
            [
                date(2024, 2, 27),
                date(2024, 12, 30),
                date(2025, 2, 27),
                date(2023, 2, 27),
            ]
        )
        return {
            "kpi_date": self.day(start_date, 4),
            "country_code": self.choice(COUNTRY_CODES),
            "country_name": self.choice(COUNTRY_NAMES),
            "total_portfolio": self.number([0.0, -1.0, 100.0, 110.0, 200.0, 250.0]),
            "npl_ratio": self.number([-0.01, 0.0, 0.05, 0.07, 1.0, 1.01]),
            "new_disbursements": self.number([0.0, 5.0]),
            "collections": self.number([3.0]),
            "provision_expense": self.number([1.0]),
            "yoy_portfolio_growth": self.number([0.04, 999.99, 999.98]),
        }

    def landed_line(self) -> dict:
        batch_date = self.day(date(2026, 5, 2), 7)
        extension = self.choice(["csv", "jsonl"])
        record = self.transaction_fields() | {
            "transaction_id": self.choice([self.key("TX", 60)] * 9 + ["", None]),
            "amount": self.choice([*AMOUNTS, 7, None, "N/D", "1,250.00"]),
            "transaction_date": self.choice(
                ["2026-04-30", "2026-05-01"] * 5 + ["2026-02-30", "2026-5-1", None]
            ),
            "product": self.choice(["Ahorro", 'plan, "más"', " #1\\ ", None]),
        }
        if extension == "csv":
            values = [
                "" if record[name] is None else str(record[name]) for name in FIELDS
            ]
            quoted_values = ['"' + value.replace('"', '""') + '"' for value in values]
            line = ",".join(
                q if "," in v or self.random() < 0.2 else v
                for v, q in zip(values, quoted_values, strict=True)
            )
        else:
            extra_fields = self.choice(
                [{}, {}, {"zeta": None, "alfa": {"amount": "x"}}]
            )
            json_items = [
                item
                for item in (record | extra_fields).items()
                if item[1] is not None or self.random() < 0.5
            ]
            line = json.dumps(
                dict(self.sample(json_items, len(json_items))),
                ensure_ascii=self.random() < 0.5,
            )
        corrupt_lines = [
            line[:-1],
            line[:40],
            line + ",",
            line + line,
            f"[{line}]",
            f" {line} ",
            "",
            " ",
            "null",
            CSV_HEADER,
        ]
        line = self.choice(corrupt_lines) if self.random() < 0.25 else line
        return {
            "file_name": f"tx {batch_date:%m%d}=%.{extension}",
            "batch_date": batch_date,
            "raw_line": line,
        }

    def grant(self) -> dict:
        return {
            "principal": self.choice(
                ["riesgo_regional", "riesgo_regional", "mesa/ayuda", "007", ""]
            ),
            "role_name": self.choice(["auditor", "Auditor", "analista", "soporte"]),
            "country_code": self.choice(
                [code for code in COUNTRY_CODES if code != "*"]
            ),
            "valid_from": self.day(date(2026, 4, 28), 4),
            "valid_to": self.choice([None, self.day(date(2026, 4, 29), 3)]),
        }

    def track(self) -> dict | None:
        steps = [
            self.often({"id": self.often(f"s{step_number}"), "stepNumber": step_number})
            for step_number in range(8)
        ]
        fields = {
            "id": self.choice(["datos", "datos", "riesgo", "análisis"]),
            "title": 'Título "1"\n😀',
            "estimatedMinutes": 105,
            "participantCount": self.choice([None, 0, 12]),
            "steps": self.choice([None, [], steps[:3], steps]),
            "faq": self.choice([None, [{"question": "¿Qué?", "answer": "Eso"}]]),
            "owner": {"steps": [1]},
        }
        return self.often(
            {name: value for name, value in fields.items() if self.random() < 0.9}
        )

    def document(self) -> dict:
        catalogue = {"tracks": [self.track() for _ in range(self.randrange(5))]}
        body = json.dumps(
            catalogue, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        corrupt_bodies = [
            body[:-1],
            body + "}",
            f"{body},{body}",
            f"[{body}]",
            body.replace('"', "'"),
            "",
            "{}",
        ]
        return {"body": self.choice(corrupt_bodies) if self.random() < 0.4 else body}

    def toggle(self) -> dict:
        return {
            "user_id": self.choice([1, 2, 3]),
            "doc_id": self.choice([1, self.randrange(130), self.randrange(130)]),
            "track_id": self.choice(["datos", "datos", "DATOS", "riesgo", "análisis"]),
            "step_id": f"s{self.randrange(9)}",
            "toggled_at": datetime(2026, 1, 1, tzinfo=timezone.utc),
        }

    def rows(
        self, id_column: str, records: list[dict], num_duplicates: int = 0
    ) -> list[dict]:
        """Assign non-contiguous ids, add ``num_duplicates`` duplicates (half of them of a single row) and shuffle."""
        rows_with_ids = [{id_column: 3 * i + 1, **row} for i, row in enumerate(records)]
        rows_with_ids += self.choices(
            rows_with_ids, k=num_duplicates // 2
        ) + rows_with_ids[:1] * (num_duplicates // 2)
        return self.sample(rows_with_ids, len(rows_with_ids))


def write_edge_case_bank(output_dir: Path, seed: int = 1) -> str:
    generator = EdgeCaseBankGenerator(seed)
    transactions = generator.rows(
        "row_id", [generator.transaction() for _ in range(2_000)]
    )
    wildcard_grant = {
        "principal": "007",
        "role_name": "analista",
        "country_code": "*",
        "valid_from": bank.AS_OF_DATE,
    }
    return write_tables(
        output_dir,
        dim_paises=COUNTRIES,
        dim_clientes=generator.rows(
            "row_id", [generator.customer() for _ in range(160)]
        ),
        dim_sucursales=generator.rows(
            "row_id", [generator.branch() for _ in range(14)]
        ),
        fact_transacciones=transactions,
        fact_cartera_creditos=generator.rows(
            "row_id", [generator.loan(i) for i in range(240)]
        ),
        fact_kpis_diarios=generator.rows(
            "row_id", [generator.kpi() for _ in range(200)]
        ),
        raw_transacciones=generator.rows(
            "line_id", [generator.landed_line() for _ in range(700)]
        ),
        core_movimientos=generator.rows(
            "entry_id", [generator.entry(txn) for txn in transactions[:900]], 600
        ),
        cambios_cartera=generator.rows(
            "change_id", [generator.change() for _ in range(500)], 300
        ),
        permisos_acceso=generator.rows(
            "grant_id", [wildcard_grant, *(generator.grant() for _ in range(30))]
        ),
        track_docs=generator.rows("doc_id", [generator.document() for _ in range(40)]),
        step_toggles=generator.rows(
            "toggle_id", [generator.toggle() for _ in range(1_500)], 400
        ),
    )
