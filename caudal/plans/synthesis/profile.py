"""Distribution parameters for synthetic bank data.

All ranges are half-open: the lower bound is inclusive and the upper bound is exclusive.
"""

from datetime import date
from typing import NamedTuple

Range = tuple[float, float]


class SegmentProfile(NamedTuple):
    weight: float
    active_days_in_30: int
    base_amount: float


class RiskProfile(NamedTuple):
    weight: float
    score: Range
    bucket_weights: tuple[float, ...]


class ProductProfile(NamedTuple):
    weight: float
    term_months: tuple[int, ...]
    principal: Range
    rate: Range


# Customer segments: share of customers, active days per 30 days, and median transaction amount in USD.
SEGMENTS = {
    "Retail": SegmentProfile(0.55, 8, 350),
    "PYME": SegmentProfile(0.25, 15, 5_000),
    "Corporativo": SegmentProfile(0.10, 25, 50_000),
    "Premium": SegmentProfile(0.10, 12, 8_000),
}
DEFAULT_SEGMENT = SEGMENTS["Retail"]

# Risk profiles: share of customers, credit score range, and the probability of each delinquency bucket.
RISK_PROFILES = {
    "A": RiskProfile(0.30, (720, 850), (0.90, 0.06, 0.025, 0.01, 0.005)),
    "B": RiskProfile(0.35, (620, 720), (0.82, 0.10, 0.045, 0.025, 0.01)),
    "C": RiskProfile(0.20, (520, 620), (0.65, 0.16, 0.09, 0.065, 0.035)),
    "D": RiskProfile(0.10, (420, 520), (0.42, 0.22, 0.16, 0.12, 0.08)),
    "E": RiskProfile(0.05, (300, 420), (0.20, 0.18, 0.16, 0.18, 0.28)),
}

# Loan products: share of loans, available terms in months, principal range in USD, and annual interest rate range.
PRODUCTS = {
    "Consumo": ProductProfile(
        0.38, (12, 24, 36, 48, 60), (2_000, 25_000), (0.14, 0.32)
    ),
    "Hipoteca": ProductProfile(
        0.22, (120, 180, 240, 300), (40_000, 250_000), (0.08, 0.15)
    ),
    "Vehiculo": ProductProfile(0.18, (24, 36, 48, 60), (8_000, 45_000), (0.10, 0.20)),
    "Comercial": ProductProfile(0.14, (12, 24, 36), (10_000, 500_000), (0.10, 0.25)),
    "Tarjeta": ProductProfile(0.08, (12,), (500, 10_000), (0.24, 0.48)),
}

# Sampling weights for categorical columns that are not uniformly distributed.
KYC_WEIGHTS = {"Vigente": 0.80, "Vencido": 0.12, "Pendiente": 0.08}
BRANCH_TYPE_WEIGHTS = {
    "Sucursal": 0.40,
    "Agencia": 0.30,
    "Corresponsal": 0.20,
    "Digital": 0.10,
}
CHANNEL_WEIGHTS = {
    "Sucursal": 0.25,
    "App": 0.35,
    "ATM": 0.18,
    "Web": 0.15,
    "Corresponsal": 0.07,
}
STATUS_WEIGHTS = {"Aprobada": 0.88, "Rechazada": 0.08, "Pendiente": 0.04}

# Customers. Manager names are fictitious.
MANAGERS = (
    "Irene Valdosa",
    "Tomás Berrocal",
    "Lucía Ferrán",
    "Néstor Olmedal",
    "Celia Arrabal",
    "Hugo Zelada",
)
ACQUISITION_START_DATE = date(2010, 1, 1)
ACQUISITION_DAYS = 5_110

# Transactions.
MAX_TRANSACTIONS_PER_DAY = 3
AMOUNT_LOG_STDDEV = 0.6
MIN_AMOUNT = 1.0
CURRENCY = "USD"
FALLBACK_BRANCH_COUNT = 5

# Loans.
PORTFOLIO_PER_LOAN = 25_000
DISBURSEMENT_START_DATE = date(2020, 1, 1)
DISBURSEMENT_DAYS = 1_825
REPAYMENT_SPEED = (0.8, 1.2)
INSTALMENT_MARKUP = (1.0, 1.05)
BUCKET_DPD_RANGES = {
    "Al_Dia": (0, 1),
    "1-30": (1, 30),
    "31-60": (31, 60),
    "61-90": (61, 90),
    "Mayor_90": (91, 730),
}

# Daily KPIs.
PORTFOLIO_NOISE = 0.03
NPL_NOISE = 0.003
MIN_NPL_RATIO = 0.005
DISBURSED_SHARE = (0.008, 0.025)
COLLECTED_SHARE = (0.005, 0.015)
PROVISIONED_SHARE = (0.15, 0.30)
ACTIVE_SHARE = (0.75, 0.95)
NEW_CUSTOMERS = (0, 8)
GROWTH_NOISE = 0.02


def get_field_by_label(profiles: dict[str, NamedTuple], field_name: str) -> dict:
    """Map each label in ``profiles`` to the value of the given field."""
    return {label: getattr(entry, field_name) for label, entry in profiles.items()}
