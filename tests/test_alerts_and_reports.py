"""Split amounts against a search over all sets of payments, and check reports on planted defects."""

import datetime as dt
import os
import random
from decimal import Decimal

from handmade import hand_case, payment
from remitflow import jobs
from remitflow.plans import monitoring
from remitflow.plans.staging import stage_payments
from remitflow.sources.schemas import PAYMENTS_SCHEMA

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def plain_cases(rows, limit, hours):
    """Join all payments that lie in one split, then splits that share a payment."""
    found = []
    for user in {u for u, _, _ in rows}:
        own = sorted((at, usd) for u, at, usd in rows if u == user and 0 < usd < limit)
        spans = []
        for first, _ in own:
            part = [(at, usd) for at, usd in own if first <= at < first + dt.timedelta(hours=hours)]
            if sum(usd for _, usd in part) >= limit:
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], part[-1][0])
                else:
                    spans.append([first, part[-1][0]])
        for low, high in spans:
            usd = [x for at, x in own if low <= at <= high]
            found.append((user, low, high, len(usd), sum(usd)))
    return sorted(found)


def test_split_amounts_equal_a_full_search(spark):
    rng = random.Random(12)
    rows = [(f"u{rng.randrange(12)}", START + dt.timedelta(minutes=rng.randrange(60 * 24 * 20) // 30 * 30),
             Decimal(rng.choice([50, 300, 400, 999, 1000, 2500]))) for _ in range(700)]
    frame = spark.createDataFrame([payment(f"P{i}", u, "CARD", "SUCCESSFUL", usd, at)
                                   for i, (u, at, usd) in enumerate(rows)], PAYMENTS_SCHEMA)
    for hours in (24, 5):
        got = monitoring.structuring_alerts(stage_payments(frame), 1000, hours).collect()
        cases = sorted((r["user_id"], r["first_payment_at"].astimezone(dt.timezone.utc),
                        r["last_payment_at"].astimezone(dt.timezone.utc), r["payments_count"], r["amount_usd"]) for r in got)
        assert cases == plain_cases(rows, 1000, hours)


def test_check_reports_name_planted_defects(spark, scratch):
    made = hand_case(spark)
    # Made up for the test: an unknown method, and a receipt whose payment does not exist.
    odd = spark.createDataFrame([payment("P9", "u9", "SHELLS", "SUCCESSFUL", "5.00", START)], PAYMENTS_SCHEMA)
    orphan = made.receipts.where("id = 'R5'").selectExpr(
        "'R9' AS id", *[c if c != "payment_id" else "'missing' AS payment_id" for c in made.receipts.columns[1:]])
    made.payments.unionByName(odd).write.parquet(os.path.join(scratch, "payments.parquet"))
    made.receipts.unionByName(orphan).write.parquet(os.path.join(scratch, "receipts.parquet"))
    made.disbursements.write.parquet(os.path.join(scratch, "disbursements.parquet"))
    staged = {r["test_name"]: r for r in jobs.staging_check_report(spark, scratch).collect()}
    assert staged["accepted_values_stg_payments_payment_method"]["failures"] == 1
    assert staged["unique_stg_payments_payment_id"]["status"] == "pass"
    assert staged["relationship_stg_receipts_payment_id__stg_payments"]["failures"] == 1
    full = {r["test_name"]: r for r in jobs.data_check_report(spark, scratch).collect()}
    assert {name: r["failures"] for name, r in full.items() if name in staged} == {
        name: r["failures"] for name, r in staged.items()}
    assert full["unique_payments_id"]["failures"] == 1  # P1 has an earlier version
    assert full["check_mart_grains"]["status"] == "pass"
