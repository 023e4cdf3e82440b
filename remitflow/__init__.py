"""remitflow: analytics for cross-border money transfers, built on Spark.

Raw payments, payout receipts and payout attempts are deduplicated and
normalized, retried payouts are resolved so that money is counted once, and a
star schema with finance, conversion, payout, cohort, sender, risk and
data-quality marts is derived from them. A metric layer answers named business
metrics at any reachable grain, and data checks and profiles report on the
health of the extracts. Everything is a lazy DataFrame transformation.
"""

from remitflow.plans.model import RemittanceModel
from remitflow.session import build_session, ensure_utc

__all__ = ["RemittanceModel", "build_session", "ensure_utc"]
