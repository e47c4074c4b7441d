"""Churn model: logistic regression on snapshot features, trained with Spark ML.

Training is distributed (L-BFGS over tree aggregates); scoring is a projection.
Skewed features (spend, order counts) are log-scaled before standardization.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["recency_days", "frequency", "monetary_value", "avg_order_value", "days_active", "return_rate"]


def _model_inputs(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("recency_days").cast("double").alias("_f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("_f_frequency"),
        F.log1p(F.greatest(F.col("monetary_value").cast("double"), F.lit(0.0))).alias("_f_monetary"),
        F.log1p(F.greatest(F.col("avg_order_value").cast("double"), F.lit(0.0))).alias("_f_aov"),
        F.log1p(F.col("days_active").cast("double")).alias("_f_days"),
        F.coalesce(F.col("return_rate").cast("double"), F.lit(0.0)).alias("_f_returns"),
    )


_INPUTS = ["_f_recency", "_f_frequency", "_f_monetary", "_f_aov", "_f_days", "_f_returns"]


def training_set(features: DataFrame, target: DataFrame) -> DataFrame:
    """Features joined to a known churn target, one row per customer."""
    return features.join(target.where(F.col("churned").isNotNull()).select("customer_id", "churned"),
                         "customer_id").select("customer_id", *FEATURES, "churned")


def train(train_rows: DataFrame, reg: float = 0.01) -> PipelineModel:
    data = _model_inputs(train_rows).withColumn("label", F.col("churned").cast("double"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=_INPUTS, outputCol="_x", handleInvalid="keep"),
        LogisticRegression(featuresCol="_x", labelCol="label", regParam=reg, maxIter=20),
    ])
    return pipe.fit(data)


def score(model: PipelineModel, features: DataFrame, snapshot, threshold: float = 0.5) -> DataFrame:
    """churn_score in [0, 1] as decimal(5,4) and churn_label = score >= threshold."""
    out = model.transform(_model_inputs(features))
    p = F.round(vector_to_array("probability")[1], 4).cast("decimal(5,4)")
    return out.select(
        "customer_id",
        F.lit(snapshot).cast("date").alias("snapshot_date"),
        p.alias("churn_score"),
        (p >= F.lit(threshold)).alias("churn_label"),
        vector_to_array("probability")[1].alias("_p"),
    )


def auc(scored: DataFrame, target: DataFrame) -> float | None:
    rows = scored.join(target.where(F.col("churned").isNotNull()), "customer_id").select(
        F.col("_p").alias("rawPrediction"), F.col("churned").cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(rows)


def evaluation_metrics(scored: DataFrame, target: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and row count over customers with a known outcome."""
    rows = scored.join(target.where(F.col("churned").isNotNull()).select("customer_id", "churned"), "customer_id")
    pred, actual = F.col("churn_label"), F.col("churned")
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred == actual).alias("correct"),
        F.count_if(pred & actual).alias("tp"),
        F.count_if(pred).alias("pp"),
        F.count_if(actual).alias("ap"),
    )


def run_row(spark, metrics: dict, parameters: dict, model_name: str = "churn_model") -> DataFrame:
    """One model_runs row with metrics and parameters as JSON text."""
    return spark.createDataFrame(
        [(str(uuid.uuid4()), model_name, None, json.dumps(metrics), json.dumps(parameters), "completed")],
        "run_id string, model_name string, mlflow_run_id string, metrics string, parameters string, status string",
    ).select("run_id", "model_name", F.current_timestamp().alias("run_date"), "mlflow_run_id", "metrics",
             "parameters", "status")


def metrics_dict(m) -> dict:
    n, correct, tp, pp, ap = (int(m[k]) for k in ("n", "correct", "tp", "pp", "ap"))
    return {
        "accuracy": correct / n if n else None,
        "precision": tp / pp if pp else None,
        "recall": tp / ap if ap else None,
        "n": n,
    }
