"""Payment history: a type 2 status history and incremental merges of new extracts.

Both follow the staging rule: a version wins when it is newer by
``updated_at``, then ``created_at``, NULLs lowest. Merges touch only the
payments that occur in the new batch; every other stored row passes through
an anti-join unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.operators import latest_by_key
from remitflow.plans.staging import stage_payments

HISTORY_COLUMNS = ["payment_id", "status", "valid_from", "valid_to", "is_current"]


def _versions(raw: DataFrame) -> DataFrame:
    """One row per (id, updated_at) with a non-NULL updated_at; copies collapse."""
    rows = raw.filter(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    kept = latest_by_key(rows, ["id", "updated_at"], ["created_at"])
    return kept.select(F.col("id").alias("payment_id"), F.upper("status").alias("status"),
                       F.col("updated_at").alias("valid_from"))


def _close(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("payment_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return versions.select("payment_id", "status", "valid_from", nxt.alias("valid_to"),
                           nxt.isNull().alias("is_current"))


def payment_status_history(raw_payments: DataFrame) -> DataFrame:
    """Status history with validity intervals; the newest version is current."""
    return _close(_versions(raw_payments))


def append_status_history(history: DataFrame, new_raw_payments: DataFrame) -> DataFrame:
    """Add the versions of a later extract and close the rows they supersede.

    Only payments present in the new extract are recomputed. A version already
    in the history keeps its stored status, so applying an extract twice
    changes nothing.
    """
    new = _versions(new_raw_payments)
    touched = new.select("payment_id").distinct()
    untouched = history.join(touched, "payment_id", "left_anti")
    old = history.join(touched, "payment_id", "left_semi").select("payment_id", "status", "valid_from")
    fresh = new.join(old.select("payment_id", "valid_from"), ["payment_id", "valid_from"], "left_anti")
    return untouched.select(*HISTORY_COLUMNS).unionByName(_close(old.unionByName(fresh)))


def merge_staged_payments(staged: DataFrame, new_raw_payments: DataFrame) -> DataFrame:
    """Upsert a newly arrived raw extract into staged payments by ``payment_id``.

    A stored row is replaced only by a version that ranks higher under the
    staging rule; merging the same batch again yields the same table.
    """
    batch = stage_payments(new_raw_payments)
    keys = batch.select("payment_id")
    untouched = staged.join(keys, "payment_id", "left_anti")
    contested = staged.join(keys.distinct(), "payment_id", "left_semi").unionByName(batch)
    winners = latest_by_key(contested, ["payment_id"], ["updated_at", "created_at"])
    return untouched.unionByName(winners)


# Reference SQL (DuckDB) for the status history.
PAYMENT_STATUS_HISTORY_SQL = """SELECT payment_id, status, valid_from,
       lead(valid_from) OVER (PARTITION BY payment_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY payment_id ORDER BY valid_from) IS NULL AS is_current
FROM (SELECT id AS payment_id, upper(status) AS status, updated_at AS valid_from
      FROM payments WHERE id IS NOT NULL AND updated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY created_at DESC NULLS LAST,
          amount ASC NULLS FIRST, currency ASC NULLS FIRST, user_id ASC NULLS FIRST,
          status ASC NULLS FIRST, detailed_status ASC NULLS FIRST, error_code ASC NULLS FIRST,
          reason ASC NULLS FIRST, type ASC NULLS FIRST, total_intents ASC NULLS FIRST,
          location_of_request_state_code ASC NULLS FIRST, has_dispute_chargeback ASC NULLS FIRST) = 1)"""
