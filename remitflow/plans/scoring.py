"""Dispute risk: a logistic regression learned from the payments' own dispute flag.

Features are known when a payment is made: method, amount, hour, weekday and
whether the sender's state is on record. What becomes of the payment later
(its final status, its payouts) is no feature. No payment is scored by a model
that has seen its own flag: the payments are dealt into two halves, and each
half is scored by the model of the other. The classes are not reweighted, so
a score is a chance: on average it equals the share of disputed payments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.session import checkpoint_dir

CATEGORICAL = ["payment_method", "hour_band", "weekday"]
NUMERIC = ["log_amount", "state_reported"]


def dispute_features(fct_payments: DataFrame) -> DataFrame:
    """One row per payment with model features and the dispute label."""
    amount = F.coalesce(F.col("amount_usd").cast("double"), F.lit(0.0))
    return fct_payments.select(
        "payment_id",
        F.coalesce("payment_method", F.lit("UNKNOWN")).alias("payment_method"),
        F.coalesce((F.hour("created_at") / 6).cast("int").cast("string"), F.lit("NONE")).alias("hour_band"),
        F.coalesce(F.weekday("created_at").cast("string"), F.lit("NONE")).alias("weekday"),
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.col("request_state_code").isNotNull().cast("double").alias("state_reported"),
        F.col("has_dispute_chargeback").cast("double").alias("label"),
    )


def dispute_pipeline(reg_param: float = 0.001) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*idx, enc, vec, lr])


def dispute_risk_scores(features: DataFrame) -> DataFrame:
    """Score every payment: payment_id, dispute_score, is_disputed.

    The features are checkpointed once, so fitting the indexers and the
    iterations of the regression read them instead of recomputing the model.
    With too few payments for two halves, all scores are the share of disputes.
    """
    checkpoint_dir(features.sparkSession)
    half = F.crc32(F.col("payment_id").cast("binary")) % 2
    features = features.withColumn("half", half).checkpoint()
    sizes = {r["half"]: r["count"] for r in features.groupBy("half").count().collect()}
    disputed = (F.col("label") == 1).alias("is_disputed")
    if len(sizes) < 2:
        share = features.agg(F.avg("label").alias("dispute_score"))
        return features.crossJoin(share).select("payment_id", "dispute_score", disputed)
    scored = [dispute_pipeline().fit(features.filter(F.col("half") != side))
              .transform(features.filter(F.col("half") == side)) for side in sizes]
    return reduce(DataFrame.unionByName, scored).select(
        "payment_id", vector_to_array("probability")[1].alias("dispute_score"), disputed)
