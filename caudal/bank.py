"""Banking domain constants: reporting dates, code lists and delinquency thresholds."""

from datetime import date
from fractions import Fraction

AS_OF_DATE = date(2026, 4, 30)
TRANSACTIONS_START_DATE = date(2025, 1, 1)
KPIS_START_DATE = date(2024, 1, 1)

ID_PREFIX = "BANK"
HOME_COUNTRY = "NI"
DEFAULT_RISK_PROFILE = "B"

APPROVED = "Aprobada"
REJECTED = "Rechazada"
PAYMENT = "Pago"
KYC_VALID = "Vigente"

# Canonical labels, spelled as in the source systems.
SEGMENTS = ("Retail", "PYME", "Corporativo", "Premium")
RISK_PROFILES = ("A", "B", "C", "D", "E")
KYC_STATUSES = (KYC_VALID, "Vencido", "Pendiente")
BRANCH_TYPES = ("Sucursal", "Agencia", "Corresponsal", "Digital")
REGIONS = ("Norte", "Centro", "Sur", "Capital")
TRANSACTION_TYPES = ("Débito", "Crédito", "Transferencia", PAYMENT)
TRANSACTION_STATUSES = (APPROVED, REJECTED, "Pendiente")
CHANNELS = ("Sucursal", "App", "ATM", "Web", "Corresponsal")
DIGITAL_CHANNELS = ("App", "Web")
ACCOUNT_PRODUCTS = (
    "Cuenta_Ahorros",
    "Cuenta_Corriente",
    "Tarjeta_Credito",
    "Deposito_Plazo",
)
LOAN_PRODUCTS = ("Consumo", "Hipoteca", "Vehiculo", "Comercial", "Tarjeta")

# Inclusive lower bound, in days past due (DPD), of each delinquency bucket and loan status.
DPD_BUCKETS = {"Al_Dia": 0, "1-30": 1, "31-60": 31, "61-90": 61, "Mayor_90": 91}
LOAN_STATUSES = {"Vigente": 0, "Vencido": 31, "Castigado": 91}

# A loan is delinquent (en mora) or non-performing when it is more than this many days past due.
DELINQUENCY_DAYS = 30
NPL_DAYS = 90
DAYS_PER_LOAN_MONTH = 30

MIN_SCORE = 300
MAX_SCORE = 850
MAX_BALANCE_TO_PRINCIPAL = Fraction("1.2")
GROWTH_PLACEHOLDER = 999.99

# Portfolio plan assumptions: linear yearly growth and monthly seasonal factors, starting with January.
YEARLY_GROWTH = 0.04
MONTHLY_SEASONALITY = (
    0.95,
    0.90,
    0.97,
    1.00,
    1.02,
    1.00,
    1.03,
    1.01,
    0.98,
    1.00,
    1.04,
    1.08,
)
