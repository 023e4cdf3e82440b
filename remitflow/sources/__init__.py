"""Raw extracts in, derived tables out."""

from remitflow.sources.schemas import (DISBURSEMENTS_SCHEMA, PAYMENTS_SCHEMA,
                                       RECEIPTS_SCHEMA)
from remitflow.sources.extracts import (Extracts, load_extracts, read_disbursements,
                                        read_extract, read_payments, read_receipts)
from remitflow.sources.sinks import publish_view, write_table

__all__ = ["PAYMENTS_SCHEMA", "RECEIPTS_SCHEMA", "DISBURSEMENTS_SCHEMA", "Extracts",
           "load_extracts", "read_extract", "read_payments", "read_receipts",
           "read_disbursements", "publish_view", "write_table"]
