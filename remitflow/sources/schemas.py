"""Fixed schemas of the three raw extracts, in file column order.

Schemas are declared, never inferred: inference reads money as integers.
Money is decimal(24,9), which keeps nine decimals through sums and
differences; only ``id`` is required.
"""

from pyspark.sql.types import (BooleanType, DecimalType, LongType, StringType,
                               StructField, StructType, TimestampType)

MONEY = DecimalType(24, 9)


def _schema(*fields):
    return StructType([StructField(name, typ, name != "id") for name, typ in fields])


PAYMENTS_SCHEMA = _schema(
    ("id", StringType()),
    ("amount", MONEY),
    ("currency", StringType()),
    ("user_id", StringType()),
    ("status", StringType()),
    ("detailed_status", StringType()),
    ("error_code", StringType()),
    ("reason", StringType()),
    ("type", StringType()),
    ("total_intents", LongType()),
    ("location_of_request_state_code", StringType()),
    ("has_dispute_chargeback", BooleanType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

RECEIPTS_SCHEMA = _schema(
    ("id", StringType()),
    ("destination_country_code", StringType()),
    ("destination_currency", StringType()),
    ("amount_charged", MONEY),
    ("fee", MONEY),
    ("exchange_rate", MONEY),
    ("promotion_amount", MONEY),
    ("destination_amount", MONEY),
    ("user_id", StringType()),
    ("payment_id", StringType()),
    ("disbursement_id", StringType()),
    ("beneficiary_id", StringType()),
    ("created_at", TimestampType()),
)

DISBURSEMENTS_SCHEMA = _schema(
    ("id", StringType()),
    ("user_id", StringType()),
    ("type", StringType()),
    ("status", StringType()),
    ("raw_status", StringType()),
    ("provider_status", StringType()),
    ("amount", MONEY),
    ("disbursement_provider", StringType()),
    ("payer_destination_name", StringType()),
    ("destination_country", StringType()),
    ("destination_currency", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

MARKET_RATES_SCHEMA = _schema(
    ("id", LongType()),
    ("currency", StringType()),
    ("rate", MONEY),
    ("quoted_at", TimestampType()),
)

SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "receipts": RECEIPTS_SCHEMA,
    "disbursements": DISBURSEMENTS_SCHEMA,
    "market_rates": MARKET_RATES_SCHEMA,
}
