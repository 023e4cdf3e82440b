"""Business lookup rules as plain data, and the column expressions over them.

The value lists below must stay exactly as the business defines them; they
decide status groups, failure categories, payment method categories and
corridor names across every table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payout status groups: upper-cased provider status -> group. Anything else,
# NULL included, is UNMAPPED.
PAYOUT_STATUS_GROUPS: dict[str, list[str]] = {
    "COMPLETED": ["PAID", "COMPLETED", "SUCCESS", "DELIVERED"],
    "FAILED": ["FAILED", "REJECTED", "PAYOUT_NOT_PROCESSED", "ERROR_SENDING_PAYOUT_REQUEST"],
    "CANCELLED": ["CANCELLED", "CANCELLATION_IN_PROGRESS"],
    "IN_PROGRESS": ["PAYABLE", "IN_PROGRESS", "PENDING", "TO_BE_PROCESSED", "TRANSMITTED",
                    "WIRE_RELEASED", "WIRE_CONFIRMED"],
    "ON_HOLD": ["ON_HOLD", "HOLD_BY_COMPLIANCE", "HOLD_BY_PAYER"],
}
UNMAPPED = "UNMAPPED"
FINAL_STATUS_GROUPS = ["COMPLETED", "FAILED", "CANCELLED"]

# Failure categories of a payment's detailed status. Anything else, NONE
# included, is OTHER.
FAILURE_CATEGORIES: dict[str, list[str]] = {
    "INSUFFICIENT_FUNDS": ["FAILED_DUE_TO_INSUFFICIENT_FUNDS",
                           "FAILED_DUE_TO_EARLY_INSUFFICIENT_FUNDS_CHECK",
                           "FAILED_DUE_TO_BALANCE_STALE",
                           "FAILED_DUE_TO_BALANCE_NOT_PRESENT"],
    "FRAUD_RISK": ["FAILED_DUE_TO_SUSPECTED_FRAUD_BY_PROCESSOR",
                   "FAILED_DUE_TO_STOLEN_CARD",
                   "FAILED_DUE_TO_REPORTED_LOST"],
    "AUTHENTICATION": ["FAILED_DUE_TO_3DS_CHALLENGE_FAILED",
                       "PENDING_USER_ACTION_3DS_CHALLENGE"],
    "INVALID_CARD": ["FAILED_DUE_TO_CVV_ERROR",
                     "FAILED_DUE_TO_EXPIRED_CARD",
                     "FAILED_DUE_TO_CARD_INVALID"],
    "PROVIDER_OR_BANK": ["FAILED_DUE_TO_BANK_REJECTION",
                         "FAILED_DUE_TO_REJECTION_BY_PROVIDER",
                         "FAILED_DUE_TO_PROVIDER_ERROR",
                         "FAILED_DUE_TO_TERMINAL_ERROR",
                         "FAILED_DUE_TO_EXTERNAL_CALL_FAILURE",
                         "FAILED_TRANSACTION_EXPIRED_BY_PROVIDER"],
    "INVALID_REQUEST": ["FAILED_DUE_TO_INVALID_AMOUNT",
                        "FAILED_DUE_TO_INVALID_TRANSACTION",
                        "FAILED_DUE_TO_INVALID_MERCHANT",
                        "FAILED_DUE_TO_CASH_CODE_EXPIRE"],
    "UNKNOWN_REASON": ["FAILED_DUE_TO_UNMAPPED_REASON"],
}
OTHER = "OTHER"
# The category counts of the conversion mart; OTHER also takes UNKNOWN_REASON.
CONVERSION_FAILURE_COLUMNS = ["INSUFFICIENT_FUNDS", "FRAUD_RISK", "AUTHENTICATION",
                              "INVALID_CARD", "PROVIDER_OR_BANK", "INVALID_REQUEST", "OTHER"]
RECOVERABLE_CATEGORIES = ["INSUFFICIENT_FUNDS", "AUTHENTICATION", "PROVIDER_OR_BANK"]

# Payment method -> category; anything else is UNKNOWN.
PAYMENT_METHOD_CATEGORIES: dict[str, str] = {
    "CARD": "CARD",
    "APPLE_PAY": "DIGITAL_WALLET",
    "WALLET_POC": "DIGITAL_WALLET",
    "CASH": "CASH",
    "ACH": "BANK_TRANSFER",
}
# Methods whose payments report the state the request came from.
STATE_REPORTING_METHODS = ["CASH", "ACH"]

# Destination countries: code -> (name, subregion); anything else is Unknown.
COUNTRIES: dict[str, tuple[str, str]] = {
    "MX": ("Mexico", "North America"),
    "GT": ("Guatemala", "Central America"),
    "HN": ("Honduras", "Central America"),
    "SV": ("El Salvador", "Central America"),
    "NI": ("Nicaragua", "Central America"),
    "CR": ("Costa Rica", "Central America"),
    "DO": ("Dominican Republic", "Caribbean"),
    "CO": ("Colombia", "South America"),
    "EC": ("Ecuador", "South America"),
    "PE": ("Peru", "South America"),
    "BR": ("Brazil", "South America"),
}
UNKNOWN_COUNTRY = "Unknown"

# Amounts closer than one cent reconcile.
CENT = Decimal("0.01")

# Accepted code values of the staged extracts.
PAYMENT_CURRENCIES = ["USD"]
PAYMENT_STATUSES = ["SUCCESSFUL", "FAILED", "REFUNDED", "PENDING_USER_ACTION", "STARTED"]
PAYMENT_METHODS = ["CARD", "APPLE_PAY", "CASH", "WALLET_POC", "ACH"]
DESTINATION_COUNTRIES = ["MX", "GT", "HN", "CO", "SV", "NI", "DO", "EC", "PE", "BR", "CR"]
DESTINATION_CURRENCIES = ["MXN", "GTQ", "HNL", "COP", "USD", "DOP", "PEN", "BRL", "CRC"]
DISBURSEMENT_METHODS = ["BANK", "CASH", "WALLET", "CASH DELIVERY"]


def _mapping(col: Column, groups: dict[str, list[str]], default: Column) -> Column:
    expr = None
    for group, members in groups.items():
        cond = col.isin(members)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(default)


def status_group(status: Column) -> Column:
    """Payout status group of an upper-cased status; NULL and unknown are UNMAPPED."""
    return _mapping(status, PAYOUT_STATUS_GROUPS, F.lit(UNMAPPED))


def is_final_group(group: Column) -> Column:
    return group.isin(FINAL_STATUS_GROUPS)


def detail_category(detail: Column) -> Column:
    """Failure category of a detailed status alone; unknown details are OTHER."""
    return _mapping(detail, FAILURE_CATEGORIES, F.lit(OTHER))


def failure_category(status: Column, detail: Column) -> Column:
    """Failure category of a payment: NULL unless the status is FAILED or NULL.

    ``detail`` is the upper-cased detail with NULL already written as NONE.
    """
    return F.when(status.isNotNull() & (status != F.lit("FAILED")), F.lit(None).cast("string")) \
        .otherwise(detail_category(detail))


def method_or_unknown(method: Column) -> Column:
    return F.coalesce(method, F.lit("UNKNOWN"))


def method_category(method: Column) -> Column:
    expr = None
    for m, cat in PAYMENT_METHOD_CATEGORIES.items():
        expr = F.when(method == m, F.lit(cat)) if expr is None else expr.when(method == m, F.lit(cat))
    return expr.otherwise(F.lit("UNKNOWN"))


def reports_request_state(method: Column) -> Column:
    return F.coalesce(method.isin(STATE_REPORTING_METHODS), F.lit(False))


def country_name(code: Column) -> Column:
    expr = None
    for c, (name, _) in COUNTRIES.items():
        expr = F.when(code == c, F.lit(name)) if expr is None else expr.when(code == c, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_COUNTRY))


def subregion(code: Column) -> Column:
    by_region: dict[str, list[str]] = {}
    for c, (_, region) in COUNTRIES.items():
        by_region.setdefault(region, []).append(c)
    return _mapping(code, by_region, F.lit(UNKNOWN_COUNTRY))


def corridor_name(country: Column, currency: Column) -> Column:
    """``MX-MXN`` style label; NULL when either part is NULL."""
    return F.concat(country, F.lit("-"), currency)


def mismatch_type(payment_amount: Column, principal: Column, fee: Column, diff: Column) -> Column:
    """Classify a payment against principal + fee of its last receipt; first rule wins.

    A NULL comparison falls through to the next rule.
    """
    return (
        F.when(F.abs(diff) < F.lit(CENT), F.lit(None).cast("string"))
        .when((payment_amount <= 0) | (principal < 0), F.lit("NEGATIVE_OR_ZERO_AMOUNT"))
        .when((diff > 0) & (fee == 0), F.lit("FEE_NOT_RECORDED"))
        .when(diff < 0, F.lit("RECEIPT_HIGHER"))
        .otherwise(F.lit("OTHER"))
    )


# SQL spellings of the same rules, for reference queries in DuckDB.
def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def sql_status_group(col: str) -> str:
    arms = " ".join(f"WHEN {col} IN ({_quoted(m)}) THEN '{g}'" for g, m in PAYOUT_STATUS_GROUPS.items())
    return f"CASE {arms} ELSE '{UNMAPPED}' END"


def sql_failure_category(status: str, detail: str) -> str:
    arms = " ".join(f"WHEN {detail} IN ({_quoted(m)}) THEN '{c}'" for c, m in FAILURE_CATEGORIES.items())
    return (f"CASE WHEN {status} IS NOT NULL AND {status} <> 'FAILED' THEN NULL {arms} "
            f"ELSE '{OTHER}' END")


def sql_method_category(col: str) -> str:
    arms = " ".join(f"WHEN {col} = '{m}' THEN '{c}'" for m, c in PAYMENT_METHOD_CATEGORIES.items())
    return f"CASE {arms} ELSE 'UNKNOWN' END"


def sql_country_name(col: str) -> str:
    arms = " ".join(f"WHEN {col} = '{c}' THEN '{n}'" for c, (n, _) in COUNTRIES.items())
    return f"CASE {arms} ELSE '{UNKNOWN_COUNTRY}' END"


def sql_subregion(col: str) -> str:
    arms = " ".join(f"WHEN {col} = '{c}' THEN '{r}'" for c, (_, r) in COUNTRIES.items())
    return f"CASE {arms} ELSE '{UNKNOWN_COUNTRY}' END"
