"""A model of the chance that a purchase order arrives after its promised date.

Trained with Spark ML on received POs promised before a cut-off date, using
only what is known when the PO is placed: the supplier's past lateness
(a smoothed late share from the training rows), its declared reliability,
the promised lead time and the ordered quantity.  Scoring covers the
received POs promised from the cut-off on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "supplier_late_logit", "reliability", "reliability_unusable", "lead_days", "log_qty", "supplier_seen",
]
# Declared scores outside this range are data errors, not probabilities.
USABLE_SCORE_RANGE = (0.4, 0.99)
PRIOR_WEIGHT = 20.0


def labelled_receipts(valid_pos: DataFrame, suppliers: DataFrame) -> DataFrame:
    sup = suppliers.select("supplier_id", "reliability_score")
    return (
        valid_pos.filter(F.col("received_date").isNotNull())
        .join(sup, "supplier_id", "left")
        .withColumn("late", F.col("received_date") > F.col("promised_date"))
    )


def supplier_lateness(train: DataFrame) -> DataFrame:
    """Late count and PO count per supplier in the training rows."""
    return train.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("late").cast("int")).alias("late_n")
    )


def featurize(rows: DataFrame, per_supplier: DataFrame, prior: float) -> DataFrame:
    smoothed = (F.coalesce("late_n", F.lit(0)) + F.lit(PRIOR_WEIGHT * prior)) / (
        F.coalesce("n", F.lit(0)) + F.lit(PRIOR_WEIGHT)
    )
    rel = F.col("reliability_score")
    usable = rel.between(*USABLE_SCORE_RANGE)
    return rows.join(per_supplier, "supplier_id", "left").select(
        "*",
        F.log(smoothed / (1 - smoothed)).alias("supplier_late_logit"),
        F.when(usable, rel).otherwise(F.lit(0.8)).alias("reliability"),
        (~F.coalesce(usable, F.lit(False))).cast("double").alias("reliability_unusable"),
        F.datediff("promised_date", "order_date").cast("double").alias("lead_days"),
        F.log1p(F.greatest(F.col("ordered_qty"), F.lit(0)).cast("double")).alias("log_qty"),
        F.col("n").isNotNull().cast("double").alias("supplier_seen"),
        F.col("late").cast("double").alias("label"),
    )


def train_and_score(
    valid_pos: DataFrame, suppliers: DataFrame, cutoff: dt.date, model_path: str | None = None
) -> DataFrame:
    """Fit on POs promised before ``cutoff``; return ``(po_id, late_probability, late)`` for the rest."""
    rows = labelled_receipts(valid_pos, suppliers)
    train = rows.filter(F.col("promised_date") < F.lit(cutoff))
    test = rows.filter(F.col("promised_date") >= F.lit(cutoff))
    per_supplier = supplier_lateness(train)
    prior = train.agg(F.avg(F.col("late").cast("double"))).first()[0] or 0.0
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(maxIter=100, regParam=1e-3, featuresCol="features", labelCol="label"),
        ]
    )
    model: PipelineModel = pipeline.fit(featurize(train, per_supplier, prior))
    if model_path:
        model.write().overwrite().save(f"{model_path}/pipeline")
        per_supplier.withColumn("prior", F.lit(prior)).write.mode("overwrite").parquet(f"{model_path}/supplier_lateness")
    scored = model.transform(featurize(test, per_supplier, prior))
    return scored.select(
        "po_id", vector_to_array("probability")[1].alias("late_probability"), "late"
    )
