"""Small hand-built extracts: six payments, five receipts, four payouts.

All rows are made up for the tests. Expected figures were worked out by hand
from the business rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from remitflow.sources.extracts import Extracts
from remitflow.sources.schemas import DISBURSEMENTS_SCHEMA, PAYMENTS_SCHEMA, RECEIPTS_SCHEMA


def ts(month: int, day: int, hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hh, mm, ss, tzinfo=dt.timezone.utc)


def D(x) -> Decimal:
    return Decimal(str(x))


def payment(pid, user, method, status, amount, created, detail=None, disputed=False, updated=None):
    detail = detail if detail is not None else (None if status.upper() == "REFUNDED" else status)
    return (pid, D(amount), "USD", user, status, detail, None, None, method, None,
            "TX" if method == "CASH" else None, disputed, created,
            updated or created + dt.timedelta(seconds=2))


def receipt(rid, pid, user, country, currency, rate, principal, fee, promo, created):
    delivered = (D(principal) + D(promo)) * D(rate)
    return (rid, country, currency, D(principal), D(fee), D(rate), D(promo), delivered, user, pid,
            "D" + rid[1:], f"{user}-b", created)


def payout(rid, user, status, country, currency, amount, created, updated):
    return ("D" + rid[1:], user, "BANK", status, status, None, amount, "PROVIDER 1",
            "DESTINATION_1", country, currency, created, updated)


def hand_case(spark: SparkSession) -> Extracts:
    p1 = payment("P1", "u1", "CARD", "SUCCESSFUL", "102.99", ts(1, 10, 10, 0))
    payments = [
        p1,
        payment("P1", "u1", "CARD", "STARTED", "102.99", ts(1, 10, 10, 0),
                updated=ts(1, 10, 9, 59)),
        payment("P2", "u1", "card", "successful", "202.99", ts(2, 5, 9, 0), disputed=True),
        payment("P3", "u2", "CARD", "FAILED", "50.00", ts(1, 10, 11, 0),
                detail="FAILED_DUE_TO_STOLEN_CARD"),
        payment("P4", "u2", "CASH", "SUCCESSFUL", "80.00", ts(2, 5, 12, 0)),
        payment("P5", "u3", "CARD", "REFUNDED", "42.99", ts(1, 10, 13, 0)),
        payment("P6", "u3", "CARD", "SUCCESSFUL", "62.99", ts(2, 5, 14, 0)),
    ]
    receipts = [
        receipt("R1", "P1", "u1", "MX", "MXN", 17, 100, "2.99", 0, ts(1, 10, 10, 0, 5)),
        receipt("R2", "P2", "u1", "MX", "MXN", 17, 200, 0, 5, ts(2, 5, 9, 0, 5)),
        receipt("R3", "P2", "u1", "MX", "MXN", 17, 200, 0, 5, ts(2, 5, 9, 30, 0)),
        receipt("R4", "P5", "u3", "CR", "CRC", 500, 40, "2.99", 0, ts(1, 10, 13, 0, 5)),
        receipt("R5", "P6", "u3", "MX", "MXN", 17, 60, "2.99", 0, ts(2, 5, 14, 0, 5)),
    ]
    payouts = [
        payout("R1", "u1", "Success", "MX", "MXN", D(1700), ts(1, 10, 10, 0, 30), ts(1, 10, 10, 10, 29)),
        payout("R2", "u1", "Failed", "MX", "MXN", D(3485), ts(2, 5, 9, 0, 30), None),
        payout("R3", "u1", "PAID", "MX", "MXN", D(3485), ts(2, 5, 9, 30, 30), ts(2, 5, 9, 50, 30)),
        payout("R4", "u3", "CANCELLED", "CR", "CRC", D(20000), ts(1, 10, 13, 0, 30), ts(1, 10, 12, 59, 0)),
    ]
    return Extracts(
        payments=spark.createDataFrame(payments, PAYMENTS_SCHEMA),
        receipts=spark.createDataFrame(receipts, RECEIPTS_SCHEMA),
        disbursements=spark.createDataFrame(payouts, DISBURSEMENTS_SCHEMA),
    )
